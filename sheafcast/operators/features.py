"""Feature engineering for the global models: monthly features, label encoding and scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, inline, isnotnull, zeroifnull

from sheafcast.functions.labels import SERIES_KEYS, SERIES_MONTH_KEYS
from sheafcast.functions.months import calendar_features
from sheafcast.functions.tails import LAG_COLUMNS, MEAN_COLUMNS
from sheafcast.operators.broadcasts import within_broadcast_limit
from sheafcast.operators.ordering import add_row_numbers
from sheafcast.operators.panel import (
    SIDE_MEASURES,
    monthly_panel,
    reported_months,
    usable_rows,
)
from sheafcast.operators.questions import salted_lookup
from sheafcast.operators.windows import add_lags_and_means
from sheafcast.runtime import force_sort_merge_join, stage

CODE_COLUMNS = ["crop_code", "district_code"]
# The model inputs in order, and the five of them that are standardised.
INPUTS = [
    "yr",
    "month_sin",
    "month_cos",
    *LAG_COLUMNS,
    *MEAN_COLUMNS,
    *SIDE_MEASURES,
    *CODE_COLUMNS,
]
SCALED_INPUTS = ["yr", "month_sin", "month_cos", *SIDE_MEASURES]

FEATURE_COLUMNS = [
    *SERIES_MONTH_KEYS,
    "yr",
    "production",
    *SIDE_MEASURES,
    "month_sin",
    "month_cos",
    *LAG_COLUMNS,
    *MEAN_COLUMNS,
]


def add_row_features(monthly_df: DataFrame) -> DataFrame:
    """Add the row-level calendar features and fill nulls in ``SIDE_MEASURES`` with 0."""
    return monthly_df.fillna(0.0, SIDE_MEASURES).withColumns(
        calendar_features("month_start")
    )


def add_features(monthly_df: DataFrame) -> DataFrame:
    """Add all features to a DataFrame with one row per series and month. Rolling means include the current row."""
    return add_row_features(add_lags_and_means(monthly_df))


def build_training_features(feed_df: DataFrame) -> DataFrame:
    """Build training features from the panel. Rows without a valid target are dropped before computing lags."""
    return add_features(monthly_panel(feed_df, *SIDE_MEASURES)).select(FEATURE_COLUMNS)


def build_scoring_features(
    feed_df: DataFrame, extra_df: DataFrame | None = None
) -> DataFrame:
    """Build evaluation features. Months with a null target are dropped only after computing lags.

    ``extra_df``, which must have at most one row per series and month, is left-joined while the monthly
    rows are still partitioned by that key. This avoids shuffling the wide feature rows.
    """
    monthly_df = reported_months(feed_df, *SIDE_MEASURES)
    columns = FEATURE_COLUMNS
    if extra_df is not None:
        monthly_df = monthly_df.join(
            force_sort_merge_join(extra_df), SERIES_MONTH_KEYS, "left"
        )
        columns = [*columns, *extra_df.drop(*SERIES_MONTH_KEYS).columns]
    return add_features(monthly_df).filter(isnotnull("production")).select(columns)


def assign_label_codes(feed_df: DataFrame) -> DataFrame:
    """Return (kind, label, code) for the panel's crops and districts, each indexed from 0 in code point order."""
    return index_labels(usable_rows(feed_df), SERIES_KEYS)


def index_labels(df: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Return (kind, label, code) for each column's distinct non-null values, indexed from 0 in code point order."""
    labels_df = (
        df.unpivot([], list(label_columns), "kind", "label")
        .filter(isnotnull("label"))
        .distinct()
    )
    numbered_df = add_row_numbers(labels_df, ["kind", "label"], "_number")
    offsets_df = numbered_df.groupBy("kind").agg(F.min("_number").alias("_first"))
    # Safe to broadcast: there is only one row per label column.
    codes_df = numbered_df.join(broadcast(offsets_df), "kind").selectExpr(
        "kind", "label", "_number - _first AS code"
    )
    return stage(codes_df, "label-codes")


def add_label_codes(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add crop and district codes to rows with series keys, dropping rows with an unknown label.

    Each lookup table is measured and broadcast separately, so crops are still broadcast when districts
    exceed the limit. A table that is too large is joined with the other label as the salt, which spreads
    a skewed crop or district across many tasks.
    """
    by_kind = codes_df.filter(col("kind").isin(SERIES_KEYS)).groupBy("kind")
    can_broadcast = dict(
        by_kind.agg(within_broadcast_limit(codes_df.sparkSession)).collect()
    )
    for kind, salt_col in (SERIES_KEYS, reversed(SERIES_KEYS)):
        lookup_df = codes_df.filter(col("kind") == kind).selectExpr(
            f"label AS {kind}", f"code AS {kind}_code"
        )
        if can_broadcast.get(kind, True):
            df = df.join(broadcast(lookup_df), kind)
        else:
            df = salted_lookup(df, salt_col, lookup_df, [kind]).filter(
                isnotnull(f"{kind}_code")
            )
    return df


def compute_scaler_statistics(
    train_df: DataFrame, columns: Sequence[str] = SCALED_INPUTS
) -> DataFrame:
    """Return (feature, n_rows, center, spread) for each scaled feature, or no rows if ``train_df`` is empty.

    ``spread`` is the population standard deviation, or 1 for a constant feature. By contrast, MLlib's
    scaler uses the sample standard deviation and zeroes constant features.
    """
    stats_sql = ", ".join(
        f"""struct('{name}' AS feature, count(*) AS n_rows, avg({name}) AS center,
                   if(min({name}) = max({name}), 1D, stddev_pop({name})) AS spread)"""
        for name in columns
    )
    return (
        train_df.selectExpr(f"array({stats_sql}) AS inputs")
        .select(inline("inputs"))
        .filter("n_rows > 0")
    )


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that stores the (center, spread) of each scaled feature."""

    statistics: dict[str, tuple[float, float]]

    @classmethod
    def from_statistics(cls, statistics_df: DataFrame) -> "Scaler":
        """Create a scaler by collecting the five rows from :func:`compute_scaler_statistics`."""
        return cls(
            {row.feature: (row.center, row.spread) for row in statistics_df.collect()}
        )

    def of(self, name: str) -> tuple[float, float]:
        """Return the (center, spread) of a feature, or (0, 1) if it is not scaled."""
        return self.statistics.get(name, (0.0, 1.0))

    def apply(self, name: str) -> Column:
        """Return the feature with nulls replaced by 0, standardised if it is in ``SCALED_INPUTS``."""
        value = zeroifnull(name)
        center, spread = self.of(name)
        return (value - center) / spread if name in SCALED_INPUTS else value
