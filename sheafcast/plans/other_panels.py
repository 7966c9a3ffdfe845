"""Jobs that apply the panel operators to other keys, measures and frequencies: monthly sales, daily and raw events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnotnull,
    isnull,
    to_date,
    trunc,
)

from sheafcast.functions.numbers import finite_or_null, is_finite
from sheafcast.functions.tails import LAG_COLUMNS, MEAN_COLUMNS
from sheafcast.operators.long_series import add_long_series_features
from sheafcast.operators.windows import SeriesSpec, add_lags_and_means, fill_calendar
from sheafcast.sources.tables import read_table

REVENUE_SPEC = SeriesSpec(["segment", "nation_name"], "month_start", "revenue")
EVENT_VALUES_SPEC = SeriesSpec(
    ["user_id", "event_type"], "event_day", "day_value", frequency="day"
)


def orders_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lags and rolling means of monthly order revenue per market segment and nation."""
    orders, customers, nations = (
        read_table(spark, data_dir, name) for name in ("orders", "customer", "nation")
    )
    # Pre-aggregate by month so that high-volume customers do not skew the join.
    customer_totals = (
        orders.filter(isnotnull("o_orderdate") & is_finite("o_totalprice"))
        .groupBy(
            col("o_custkey").alias("c_custkey"),
            trunc(to_date("o_orderdate"), "month").alias("month_start"),
        )
        .agg(count("*").alias("n_orders"), F.sum("o_totalprice").alias("revenue"))
    )
    aggregations = [
        F.sum("n_orders").alias("n_orders"),
        F.sum("revenue").alias("revenue"),
    ]
    segment_nation_totals = (
        customer_totals.join(customers.filter(isnotnull("c_mktsegment")), "c_custkey")
        .groupBy(
            col("c_mktsegment").alias("segment"),
            col("c_nationkey").alias("n_nationkey"),
            "month_start",
        )
        .agg(*aggregations)
    )
    with_nation_names = segment_nation_totals.join(
        nations.withColumnRenamed("n_name", "nation_name"), "n_nationkey"
    )
    return add_lags_and_means(
        with_nation_names.groupBy(*REVENUE_SPEC.keys, REVENUE_SPEC.time).agg(
            *aggregations
        ),
        REVENUE_SPEC,
    )


def events_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill daily event totals per user and type, then add 1- and 7-day lags and a 7-day rolling mean."""
    events = (
        read_table(spark, data_dir, "events")
        .drop("event_id")
        .dropna()
        .filter(is_finite("value"))
    )
    daily_totals = events.groupBy(
        *EVENT_VALUES_SPEC.keys, to_date("ts").alias("event_day")
    ).agg(F.sum("value").alias("day_value"))
    filled = fill_calendar(daily_totals, EVENT_VALUES_SPEC).drop("source_time")
    return add_lags_and_means(filled, EVENT_VALUES_SPEC, lags=(1, 7), windows=(7,))


def long_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill raw readings per event type and add lags and rolling means, without any task processing a whole series.

    Readings are ordered by timestamp, event id, then value. Non-finite values are treated as null and sort last among ties.
    """
    events = read_table(spark, data_dir, "events").dropna(subset=["event_type", "ts"])
    readings = events.select("event_type", "ts", "event_id", finite_or_null("value"))
    order_by = ["ts", "event_id", asc_nulls_last("value")]
    features = add_long_series_features(readings, ["event_type"], order_by, "value")
    return features.withColumn("is_missing", isnull("value")).select(
        "event_type",
        "seq_no",
        "event_id",
        "is_missing",
        "filled_value",
        *LAG_COLUMNS,
        *MEAN_COLUMNS
    )
