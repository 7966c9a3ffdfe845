"""Job discovery. A job is a public function in ``plans`` or ``streaming`` that takes (spark, data_dir)."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from sheafcast import plans, streaming


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in alphabetical order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    jobs = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
    return dict(sorted(jobs.items()))
