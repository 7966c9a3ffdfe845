"""Supported file formats, and the read and write options that round-trip any text losslessly."""

FORMAT_BY_EXTENSION = {
    ".csv": "csv",
    ".json": "json",
    ".jsonl": "json",
    ".parquet": "parquet",
}

_CSV_OPTIONS = {"header": "true", "escape": '"'}
WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
READ_OPTIONS = {
    # A custom null marker preserves a quoted "" as an empty string; an empty field still reads as null.
    # Files with mismatched headers are rejected rather than read by column position.
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "nullValue": "\x00null\x00", "enforceSchema": "false"},
    "json": {},
    "parquet": {},
}


def infer_format(path: str) -> str | None:
    """Return the file format for the path's extension, or None if it is not recognized."""
    _, dot, extension = path.rstrip("/").rpartition(".")
    return FORMAT_BY_EXTENSION.get(dot + extension)
