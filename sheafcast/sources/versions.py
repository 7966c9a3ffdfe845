"""Track a stored table's numbered version folders and resolve its current snapshot."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_extract

from sheafcast.filesystem import glob_paths, read_text, write_text

# Lists the live version folders, one per line, for external tools. The library treats it only as a listing hint.
POINTER_FILE = "_CURRENT"
# Suffix for a version that compacts all deltas since the last full version.
COMPACTED = "folded"

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-(full|append|upsert)(?:-([\w-]+))?$")
_VERSION_DIGITS = 6


class Version(NamedTuple):
    """A single write to a table."""

    number: int
    kind: str
    is_folded: bool
    path: str


class VersionLog:
    """The versions in a table's folder. A version is committed once Spark writes its ``_SUCCESS`` marker."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def live(self) -> list[Version]:
        """Return the latest full version and subsequent deltas, using the pointer file to skip superseded ones."""
        pointer = read_text(self._spark, f"{self._folder}/{POINTER_FILE}") or ""
        numbers = [
            match[1]
            for match in map(_VERSION_NAME_PATTERN.match, pointer.splitlines())
            if match
        ]
        live = (
            self._live_among([*numbers, *_globs_above(int(numbers[-1]))])
            if numbers
            else []
        )
        return live if live and live[0].kind == "full" else self._live_among(["*"])

    def superseded(self) -> list[Version]:
        """Return the versions, committed or not, that new readers no longer need."""
        live = self.live()
        return [
            v
            for v in self._find(["*"])
            if live and v.number < live[-1].number and v not in live
        ]

    def next_path(self, kind: str) -> str:
        """Return the path for a new version, numbered above all others, including those from interrupted writes."""
        max_live = max((version.number for version in self.live()), default=0)
        max_number = max(
            (version.number for version in self._find(_globs_above(max_live))),
            default=max_live,
        )
        return f"{self._folder}/v{max_number + 1:0{_VERSION_DIGITS}d}-{kind}"

    def update_pointer(self) -> None:
        """Record the live versions in the pointer file after a write."""
        content = "".join(
            f"{version.path.rpartition('/')[2]}\n" for version in self.live()
        )
        write_text(self._spark, f"{self._folder}/{POINTER_FILE}", content)

    def _live_among(self, number_globs: Sequence[str]) -> list[Version]:
        live = []
        for version in self._find(number_globs, "/_SUCCESS"):
            n_retained = (
                0 if version.kind == "full" else 1 if version.is_folded else len(live)
            )
            live = [*live[:n_retained], version]
        return live

    def _find(self, number_globs: Sequence[str], marker: str = "") -> list[Version]:
        paths = glob_paths(
            self._spark, self._folder, f"v{{{','.join(number_globs)}}}-*{marker}"
        )
        matches = filter(
            None,
            (_VERSION_NAME_PATTERN.search(path.removesuffix(marker)) for path in paths),
        )
        return sorted(
            Version(int(match[1]), match[2], match[3] == COMPACTED, match.string)
            for match in matches
        )


def row_version() -> Column:
    """Return each row's version number, parsed from its file path, for scans that span several versions."""
    return regexp_extract("_metadata.file_path", r".*/v(\d+)-[^/]*/", 1).cast("int")


def _globs_above(number: int) -> list[str]:
    """Return globs matching all greater numbers: those with a higher digit after a shared prefix, or more digits."""
    digits = f"{number:0{_VERSION_DIGITS}d}"
    globs = ["[0-9]" * (len(digits) + 1) + "*"]
    for i, digit in enumerate(digits):
        if digit != "9":
            globs.append(
                f"{digits[:i]}[{int(digit) + 1}-9]" + "[0-9]" * len(digits[i + 1 :])
            )
    return globs
