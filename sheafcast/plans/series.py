"""Jobs that prepare time series for forecasting.

If ``history_dir`` is given, a job reads the history that :func:`build_bucketed_history` wrote there, which avoids
both the feed scan and the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession

from sheafcast.functions.labels import SERIES_KEYS, SERIES_MONTH_KEYS
from sheafcast.functions.tails import LAG_COLUMNS, MEAN_COLUMNS, lag_features
from sheafcast.operators.panel import SIDE_MEASURES, monthly_history
from sheafcast.operators.series import (
    HOLDOUT_MONTHS,
    MIN_MONTHS,
    series_profile,
    build_series_state,
)
from sheafcast.operators.windows import (
    add_differences,
    add_lags_and_means,
    fill_calendar,
    hold_out_last,
)
from sheafcast.sources.buckets import BucketedTable
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import read_table


def build_bucketed_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_buckets: int = 0,
) -> DataFrame:
    """Write ``bucketed_history``, bucketed and sorted by series, for downstream jobs to reuse.

    ``n_buckets`` defaults to the number of shuffle partitions. Returns each gap-filled series with its lags,
    rolling means and differences, computed from the stored table without a shuffle.
    """
    table = _bucketed_history_table(spark, OutputFolder(spark, output_dir).path)
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    history_df = table.replace(
        _load_history(spark, data_dir, None, *SIDE_MEASURES),
        SERIES_KEYS,
        ["month_start"],
        n_buckets,
    ).read()
    return add_differences(add_lags_and_means(fill_calendar(history_df))).selectExpr(
        *SERIES_MONTH_KEYS,
        "production",
        "is_filled",
        *LAG_COLUMNS,
        *MEAN_COLUMNS,
        "diff_1",
        "diff_period AS diff_year",
    )


def fill_series_calendar(
    spark: SparkSession, data_dir: str, *, history_dir: str | None = None
) -> DataFrame:
    """Resample every series to a regular monthly calendar, forward-filling production over gaps."""
    return fill_calendar(_load_history(spark, data_dir, history_dir)).withColumnRenamed(
        "source_time", "source_month"
    )


def series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' length and gaps. A per-series model requires 24 reported months and a 24-month span."""
    return series_profile(read_table(spark, data_dir, "monthly_harvest"))


def series_tail_state(
    spark: SparkSession, data_dir: str, *, history_dir: str | None = None
) -> DataFrame:
    """Aggregate each series into its initial forecast state: latest lags, rolling means and long-run averages."""
    state_df = build_series_state(
        _load_history(spark, data_dir, history_dir, *SIDE_MEASURES)
    )
    return state_df.withColumns(lag_features("last_values")).select(
        *SERIES_KEYS,
        "n_rows",
        "last_month",
        *LAG_COLUMNS,
        *MEAN_COLUMNS,
        *SIDE_MEASURES,
        "last_values",
    )


def series_differences(
    spark: SparkSession, data_dir: str, *, history_dir: str | None = None
) -> DataFrame:
    """Compute month-over-month, year-over-year and 12th-order differences for every gap-filled series."""
    return add_differences(
        fill_series_calendar(spark, data_dir, history_dir=history_dir)
    ).selectExpr(
        *SERIES_MONTH_KEYS,
        "production",
        "diff_1",
        "diff_period AS diff_year",
        "diff_repeated AS diff_order_12",
    )


def holdout_last_months(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout: int = HOLDOUT_MONTHS,
    history_dir: str | None = None,
) -> DataFrame:
    """Split each gap-filled series of at least two years into train and test, holding out its last months."""
    split_df = hold_out_last(
        fill_series_calendar(spark, data_dir, history_dir=history_dir),
        holdout,
        MIN_MONTHS,
    )
    return split_df.select(*SERIES_MONTH_KEYS, "production", "split", "step")


def _load_history(
    spark: SparkSession, data_dir: str, history_dir: str | None, *measures: str
) -> DataFrame:
    if history_dir:
        return (
            _bucketed_history_table(spark, history_dir)
            .read()
            .select(*SERIES_MONTH_KEYS, "production", *measures)
        )
    return monthly_history(read_table(spark, data_dir, "monthly_harvest"), *measures)


def _bucketed_history_table(spark: SparkSession, folder: str) -> BucketedTable:
    return BucketedTable(spark, f"{folder}/bucketed_history.parquet")
