"""Forward fill, lags and rolling means over series that are too long for one task.

A window partitioned by series puts a whole series into one task. Instead, all rows are numbered by a distributed sort
and split into equal-sized *chunks*, regardless of series boundaries or time skew. Each chunk gets two things from the
preceding data: copies of the last few rows (the *lookback*), and one *seed* row with the last non-null value before
those and the series' first row number. The features are then computed with ordinary windows over each chunk.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    last,
    max_by,
    sequence,
    when,
)

from sheafcast.functions.tails import LAGS, WINDOWS
from sheafcast.operators.ordering import add_row_numbers
from sheafcast.operators.windows import SeriesSpec, add_lags_and_means
from sheafcast.runtime import task_count

# Use several chunks per task so that hash partitioning distributes them evenly.
_CHUNKS_PER_TASK = 16
# Minimum chunk size, as a multiple of the lookback.
_MIN_CHUNK_LOOKBACKS = 8


def add_long_series_features(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    chunk_size: int | None = None,
) -> DataFrame:
    """Add ``seq_no``, ``filled_value``, ``lag_k`` and ``mean_w`` to the rows of each series, ordered by ``order_by``.

    ``seq_no`` starts at 1. ``filled_value`` is ``value_col`` forward-filled without limit, and lags and means are
    computed over it by :func:`~sheafcast.operators.windows.add_lags_and_means`. ``chunk_size`` doesn't affect
    the result. By default it is derived from the number of tasks, which also bounds the number of seed rows.
    """
    lookback = max([1, *lags, *(length - 1 for length in windows)])
    numbered_df = add_row_numbers(df, [*keys, *order_by], "_number")
    chunk_size = max(
        chunk_size or _balanced_chunk_size(numbered_df, lookback), lookback
    )
    own_chunk, last_chunk = (
        expr(f"(_number + {offset}) div {chunk_size}") for offset in (0, lookback)
    )
    exploded_df = numbered_df.withColumn(
        "_chunk", explode(sequence(own_chunk, last_chunk))
    )
    seeds_df = _build_chunk_seeds(
        numbered_df.withColumn("_chunk", last_chunk + 1), keys, value_col
    )
    chunks_df = exploded_df.withColumn(
        "_is_own", col("_chunk") == own_chunk
    ).unionByName(seeds_df, allowMissingColumns=True)

    spec = SeriesSpec([*keys, "_chunk"], "_number", "filled_value")
    running_window = spec.in_time_order().rowsBetween(Window.unboundedPreceding, 0)
    seq_no = col("_number") - F.min("_number").over(running_window) + 1
    filled_df = chunks_df.withColumns(
        {
            "seq_no": seq_no,
            "filled_value": last(value_col, ignorenulls=True).over(running_window),
        }
    )
    return (
        add_lags_and_means(filled_df, spec, lags, windows)
        .filter("_is_own")
        .drop("_number", "_chunk", "_is_own")
    )


def _balanced_chunk_size(df: DataFrame, lookback: int) -> int:
    n_rows = df.count()
    n_chunks = _CHUNKS_PER_TASK * task_count(df.sparkSession, n_rows + 1)
    return max(math.ceil(n_rows / n_chunks), _MIN_CHUNK_LOOKBACKS * lookback)


def _build_chunk_seeds(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build each chunk's seed row. In ``df``, ``_chunk`` is the first later chunk whose lookback excludes the row.

    A seed has its series' first row number, so it sorts before the lookback rows and is never used as a lag.
    """
    last_non_null = max_by(value_col, when(isnotnull(value_col), col("_number")))
    summary_df = df.groupBy(*keys, "_chunk").agg(
        F.min("_number").alias("_number"), last_non_null.alias(value_col)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    seed_columns = {
        "_number": F.min("_number").over(running_window),
        value_col: last(value_col, ignorenulls=True).over(running_window),
    }
    return summary_df.withColumns(seed_columns)
