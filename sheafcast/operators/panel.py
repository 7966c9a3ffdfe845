"""Validation and deduplication of the monthly feed, producing one row per series and month.

Three views of the feed differ in which rows they treat as valid:

* the **panel**, for training, requires finite, non-negative production;
* the **history**, for forecasting, also allows negative production;
* the **reported months**, for evaluation, allow any production and replace non-finite values with null.

Each view drops invalid rows first, then keeps the latest delivery. Deduplication uses partial aggregation
before the shuffle and leaves at most 2,400 rows per series, so later per-series processing is not skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from sheafcast.functions.labels import SERIES_KEYS, SERIES_MONTH_KEYS
from sheafcast.functions.months import (
    FIRST_YEAR,
    LAST_YEAR,
    MONTH_NAMES,
    month_start_from_name,
)
from sheafcast.functions.numbers import finite_or_null
from sheafcast.operators.latest import latest_per_key
from sheafcast.sources.schemas import require_columns

DELIVERY_ORDER = ["loaded_at", "row_id"]
SIDE_MEASURES = ["harvested", "crop_yield"]
# Maximum feed rows of a single series that one task may process, including duplicates and revisions.
MAX_SERIES_ROWS = 100_000

# Validation predicates keyed by reject reason, in order of precedence.
_DATED_CHECKS = {
    "no_key": "crop IS NOT NULL AND district IS NOT NULL",
    "bad_year": f"yr BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
    "bad_month": f"month_name IN {tuple(MONTH_NAMES)}",
}
_OBSERVED_CHECKS = _DATED_CHECKS | {
    "no_production": "abs(production) < double('infinity')"
}
_USABLE_CHECKS = _OBSERVED_CHECKS | {"negative": "production >= 0"}


def reject_reason() -> Column:
    """Return the reason a feed row is excluded from the panel, or null if it is valid."""
    cases = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{reason}'"
        for reason, check in _USABLE_CHECKS.items()
    )
    return expr(f"CASE {cases} END")


def repartition_by_series(feed_df: DataFrame) -> DataFrame:
    """Drop rows with null series keys and repartition by series, so deduplication and lags share a shuffle and sort.

    Intended for jobs over all series, as it costs an extra scan of the two key columns. If any series is too large
    for one task, repartitioning is skipped and revisions are partially aggregated before the shuffle as usual.
    """
    keyed_df = feed_df.filter(_DATED_CHECKS["no_key"])
    (max_rows,) = (
        keyed_df.groupBy(SERIES_KEYS).count().agg(zeroifnull(F.max("count"))).first()
    )
    return (
        keyed_df.repartition(*SERIES_KEYS) if max_rows <= MAX_SERIES_ROWS else keyed_df
    )


def dated_rows(feed_df: DataFrame) -> DataFrame:
    """Return feed rows with a valid series and month, adding ``month_start`` and nulling non-finite measures."""
    return _apply_checks(feed_df, _DATED_CHECKS)


def observed_rows(feed_df: DataFrame) -> DataFrame:
    """Return the :func:`dated_rows` with finite production."""
    return _apply_checks(feed_df, _OBSERVED_CHECKS)


def usable_rows(feed_df: DataFrame) -> DataFrame:
    """Return the :func:`dated_rows` with finite, non-negative production."""
    return _apply_checks(feed_df, _USABLE_CHECKS)


def monthly_panel(feed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the panel: series keys, ``month_start``, and the latest valid ``production`` and ``extra_columns``."""
    return _get_latest_deliveries(usable_rows(feed_df), extra_columns)


def monthly_history(feed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the forecasting history, with the same schema as :func:`monthly_panel`."""
    return _get_latest_deliveries(observed_rows(feed_df), extra_columns)


def reported_months(feed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the reported months for evaluation, with the same schema as :func:`monthly_panel`."""
    return _get_latest_deliveries(dated_rows(feed_df), extra_columns)


def _apply_checks(feed_df: DataFrame, checks: dict[str, str]) -> DataFrame:
    feed_columns = feed_df.columns
    require_columns(
        feed_columns,
        ["crop", "district", "yr", "month_name", "production", *DELIVERY_ORDER],
        "The feed",
    )
    measures = [
        (
            finite_or_null(name)
            if name in feed_columns
            else lit(None).cast("double").alias(name)
        )
        for name in ("production", *SIDE_MEASURES)
    ]
    valid_df = feed_df.filter(" AND ".join(checks.values()))
    return valid_df.select(
        "crop",
        "district",
        month_start_from_name().alias("month_start"),
        *measures,
        *DELIVERY_ORDER,
    )


def _get_latest_deliveries(df: DataFrame, extra_columns: tuple[str, ...]) -> DataFrame:
    return latest_per_key(
        df, SERIES_MONTH_KEYS, DELIVERY_ORDER, keep=["production", *extra_columns]
    )
