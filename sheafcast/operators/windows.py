"""Lags, rolling means, gap filling, differencing and holdout splits for any keyed time series.

All functions expect one row per key and period, so window partition size is bounded by the date range.
They partition by the same keys, so chaining them requires only one shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import comb
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from sheafcast.functions.labels import SERIES_KEYS
from sheafcast.functions.months import month_diff
from sheafcast.functions.tails import LAGS, WINDOWS

# Fill gaps in chunks of this many periods so that an outlier date cannot create a huge array.
_CHUNK_PERIODS = 4096


@dataclass(frozen=True)
class SeriesSpec:
    """The key, time and value columns of a time series, and its frequency."""

    keys: Sequence[str]
    time: str
    value: str
    frequency: Literal["month", "day"] = "month"

    def __post_init__(self):
        if self.frequency not in ("month", "day"):
            raise ValueError(
                f"The frequency must be 'month' or 'day', not {self.frequency!r}."
            )

    def in_time_order(self) -> WindowSpec:
        """Return a window partitioned by the series keys and ordered by ascending time."""
        return Window.partitionBy(*self.keys).orderBy(self.time)

    def periods_until(self, end_date: Column) -> Column:
        """Return the number of periods from the row's date to ``end_date``."""
        return (
            month_diff(self.time, end_date)
            if self.frequency == "month"
            else datediff(end_date, self.time)
        )

    def moved_by(self, periods: Column) -> Column:
        """Return the row's date shifted forward by ``periods``."""
        return (add_months if self.frequency == "month" else date_add)(
            self.time, periods
        )

    def earlier_value_sql(self, offset: int) -> str:
        """Return a SQL expression for the value lagged by ``offset`` rows within the series."""
        if offset == 0:
            return f"`{self.value}`"
        keys = ", ".join(f"`{key}`" for key in self.keys)
        return f"lag(`{self.value}`, {offset}) OVER (PARTITION BY {keys} ORDER BY `{self.time}`)"


PRODUCTION_SPEC = SeriesSpec(SERIES_KEYS, "month_start", "production")


def add_lags_and_means(
    df: DataFrame,
    spec: SeriesSpec = PRODUCTION_SPEC,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    include_current: bool = True,
) -> DataFrame:
    """Add ``lag_k``, the value lagged by k rows, and ``mean_w``, the rolling mean over w rows.

    The rolling window ends at the current row, or at the previous row if ``include_current`` is false.
    The mean is null if the window is incomplete or contains a null.
    """
    start_offset = 0 if include_current else 1
    offsets = {*lags, *range(start_offset, start_offset + max(windows, default=0))}
    mean_exprs = [
        f"({' + '.join(f'_back_{start_offset + i}' for i in range(window_size))}) / {window_size} AS mean_{window_size}"
        for window_size in windows
    ]
    return _add_lag_expressions(
        df,
        spec,
        offsets,
        [f"_back_{offset} AS lag_{offset}" for offset in lags] + mean_exprs,
    )


def add_differences(
    df: DataFrame, spec: SeriesSpec = PRODUCTION_SPEC, period: int = 12
) -> DataFrame:
    """Add the first difference (``diff_1``), the seasonal difference at lag ``period`` (``diff_period``)
    and the difference of order ``period`` (``diff_repeated``).
    """
    # The signed binomial coefficients sum to 0, so subtracting the current value from each term is
    # mathematically equivalent and makes the result exactly 0 for a run of constant values.
    repeated_diff_sql = " + ".join(
        f"{(-1) ** k * comb(period, k)}D * (_back_{k} - _back_0)"
        for k in range(1, period + 1)
    )
    diff_exprs = [
        "_back_0 - _back_1 AS diff_1",
        f"_back_0 - _back_{period} AS diff_period",
        f"{repeated_diff_sql} AS diff_repeated",
    ]
    return _add_lag_expressions(df, spec, set(range(period + 1)), diff_exprs)


def fill_calendar(df: DataFrame, spec: SeriesSpec = PRODUCTION_SPEC) -> DataFrame:
    """Forward-fill the missing periods between each series' first and last rows.

    ``source_time`` is the date of the source row, and ``is_filled`` flags the inserted rows.
    """
    next_time = lead(spec.time).over(spec.in_time_order())
    with_gaps = df.withColumn(
        "_gap", coalesce(spec.periods_until(next_time) - 1, lit(0))
    )
    chunks = with_gaps.withColumn(
        "_from", explode(sequence(lit(0), "_gap", lit(_CHUNK_PERIODS)))
    )
    chunk_end = least("_gap", col("_from") + (_CHUNK_PERIODS - 1))
    exploded = chunks.withColumn("_age", explode(sequence("_from", chunk_end, lit(1))))
    offset = col("_age")
    filled = exploded.withColumns(
        {
            "source_time": col(spec.time),
            spec.time: spec.moved_by(offset),
            "is_filled": offset > 0,
        }
    )
    return filled.drop("_gap", "_from", "_age")


def hold_out_last(
    df: DataFrame, holdout_size: int, min_rows: int, spec: SeriesSpec = PRODUCTION_SPEC
) -> DataFrame:
    """Keep series with at least ``min_rows`` rows and assign their last ``holdout_size`` rows to the test set.

    ``split`` is 'test' for holdout rows and 'train' otherwise. ``step`` numbers the holdout rows from 1.
    """
    ordered_window = spec.in_time_order()
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = df.withColumns(
        {
            "_size": count("*").over(full_window),
            "_row": row_number().over(ordered_window),
        }
    )
    step = (col("_row") - col("_size") + holdout_size).cast("int")
    split_cols = {
        "split": when(step > 0, "test").otherwise("train"),
        "step": when(step > 0, step),
    }
    return (
        numbered.filter(col("_size") >= min_rows)
        .withColumns(split_cols)
        .drop("_size", "_row")
    )


def _add_lag_expressions(
    df: DataFrame, spec: SeriesSpec, offsets: set[int], expressions: list[str]
) -> DataFrame:
    """Add columns from SQL expressions that reference ``_back_k``, the value lagged by k rows.

    Summing lags is cheaper than using sliding window frames, which Spark re-aggregates for every row.
    """
    lag_exprs = {
        f"_back_{offset}": spec.earlier_value_sql(offset) for offset in sorted(offsets)
    }
    with_lags = df.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in lag_exprs.items()]
    )
    return with_lags.selectExpr("*", *expressions).drop(*lag_exprs)
