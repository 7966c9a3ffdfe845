"""Aggregations to one row per series: month and value arrays, trailing values, and length and gap statistics.

Arrays hold one element per distinct month in the valid year range, so at most 2,400 elements.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from sheafcast.functions.labels import SERIES_KEYS, SERIES_MONTH_KEYS
from sheafcast.functions.months import month_diff
from sheafcast.functions.tails import TAIL_LENGTH, take_last
from sheafcast.operators.latest import latest_per_key
from sheafcast.operators.panel import DELIVERY_ORDER, SIDE_MEASURES, dated_rows

# A per-series model requires at least two years of data: one for training and one for the holdout.
MIN_MONTHS = 24
HOLDOUT_MONTHS = 12


def build_series_state(history: DataFrame) -> DataFrame:
    """Aggregate the history into the per-series input for forecasting. Spark prunes unused columns.

    ``months`` and ``values`` hold the full history, oldest first; ``last_values`` holds the trailing values.
    Any side measures present are averaged over the full history, defaulting to 0 if all values are null.
    """
    measure_cols = [name for name in SIDE_MEASURES if name in history.columns]
    series = history.groupBy(SERIES_KEYS).agg(
        sort_array(collect_list(struct("month_start", "production"))).alias("_points"),
        count("*").alias("n_rows"),
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        *[coalesce(avg(name), lit(0.0)).alias(name) for name in measure_cols],
    )
    values = col("_points.production")
    array_cols = {
        "months": col("_points.month_start"),
        "values": values,
        "last_values": take_last(values, TAIL_LENGTH),
    }
    return series.withColumns(array_cols).drop("_points")


def build_regular_series(history: DataFrame) -> DataFrame:
    """Return each series' forward-filled ``values`` for all ``n_months`` from ``first_month`` to its last month."""
    filled = flatten(zip_with("values", _months_to_next("months"), array_repeat))
    n_months = month_diff("first_month", "last_month") + 1
    return build_series_state(history).select(
        *SERIES_KEYS, "first_month", n_months.alias("n_months"), filled.alias("values")
    )


def build_eligible_series(feed: DataFrame) -> DataFrame:
    """Apply :func:`build_regular_series` to the series that :func:`series_profile` marks eligible, in one feed scan.

    Months with null production count towards the series length, so they are filtered out only after counting.
    """
    dated = dated_rows(feed).withColumn("_observed", isnotnull("production"))
    deduplicated = latest_per_key(
        dated, SERIES_MONTH_KEYS, ["_observed", *DELIVERY_ORDER], keep=["production"]
    )
    with_counts = deduplicated.withColumn(
        "_n_dated", count("*").over(Window.partitionBy(SERIES_KEYS))
    )
    history = with_counts.filter(
        isnotnull("production") & (col("_n_dated") >= MIN_MONTHS)
    )
    return build_regular_series(history).filter(col("n_months") >= MIN_MONTHS)


def series_profile(feed: DataFrame) -> DataFrame:
    """Return each series' length and gap statistics, and whether it is ``eligible`` for a per-series model."""
    observed_month = when(isnotnull("production"), col("month_start"))
    series = (
        dated_rows(feed)
        .groupBy(SERIES_KEYS)
        .agg(
            size(collect_set("month_start")).cast("bigint").alias("n_months"),
            sort_array(collect_set(observed_month)).alias("observed"),
            F.min(observed_month).alias("first_month"),
            F.max(observed_month).alias("last_month"),
        )
    )
    n_calendar = coalesce(month_diff("first_month", "last_month") + 1, lit(0))
    return series.select(
        *SERIES_KEYS,
        "n_months",
        size("observed").cast("bigint").alias("n_observed"),
        "first_month",
        "last_month",
        n_calendar.cast("bigint").alias("n_calendar"),
        zeroifnull(array_max(_months_to_next("observed")) - 1)
        .cast("bigint")
        .alias("longest_gap"),
        ((col("n_months") >= MIN_MONTHS) & (n_calendar >= MIN_MONTHS)).alias(
            "eligible"
        ),
    )


def _months_to_next(months_col: str) -> Column:
    """Return the number of months from each element of a sorted array to the next, or 1 for the last."""
    next_months = F.slice(months_col, 2, size(months_col))
    return zip_with(
        months_col,
        next_months,
        lambda month, next_month: coalesce(month_diff(month, next_month), lit(1)),
    )
