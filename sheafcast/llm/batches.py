"""Helpers for running vectorized code over a text column in chunks with small, predictable memory use."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Intermediate arrays take about 20x the size of a chunk's text. Only a single oversized text yields a larger chunk.
_CHUNK_BYTES = 1 << 20
# Per-row overhead, so that chunks of many short texts stay small too.
_ROW_BYTES = 256


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split the batches into chunks holding about 1 MB of ``text_col`` each, preserving row order."""
    for batch in batches:
        for start, end in _chunk_ranges(batch[text_col]):
            yield batch[start:end]


def iter_rows(batches: Iterable[pa.RecordBatch], text_col: str) -> Iterator[dict]:
    """Iterate over the rows as dicts, materializing one chunk from :func:`iter_chunks` at a time."""
    return (
        row for chunk in iter_chunks(batches, text_col) for row in chunk.to_pylist()
    )


def rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema, text_col: str
) -> Iterator[pa.RecordBatch]:
    """Group row dicts into record batches. The inverse of :func:`iter_rows`."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[text_col] or "") + _ROW_BYTES
        if n_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of whole texts, passing nulls as empty strings."""
    return _make_chunked_udf(func, "string", result_type)


def make_binary_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF like :func:`make_text_udf`, but for a binary column."""
    return _make_chunked_udf(func, "binary", result_type)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields to ``df`` as columns, replacing existing columns of the same name."""
    row = F.col("row")
    for name in field_names:
        row = row.withField(name, F.col("added")[name])
    return (
        df.select(F.struct("*").alias("row"), struct.alias("added"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _make_chunked_udf(
    func: Callable, input_type: str, result_type: str
) -> Callable[[Column | str], Column]:
    @arrow_udf(result_type)
    def chunked_udf(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in _chunk_ranges(texts)]
        )

    # Mark as nondeterministic, or Spark inlines the UDF into every filter on its result and evaluates each copy.
    nondeterministic_udf = chunked_udf.asNondeterministic()
    return lambda col: nondeterministic_udf(
        (F.col(col) if isinstance(col, str) else col).cast(input_type)
    )


def _chunk_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // _CHUNK_BYTES
    split_points = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return zip([0, *split_points], [*split_points, len(texts)])
