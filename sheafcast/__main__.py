"""Entry point for ``python -m sheafcast`` and for ``spark-submit``."""

from sheafcast.cli import main

if __name__ == "__main__":
    main()
