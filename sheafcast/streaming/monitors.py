"""Streaming jobs that incrementally maintain forecast error and request demand metrics.

Each job stores one row of running totals per group, plus a state table of the records counted so far. A micro-batch
looks up only its own keys and rewrites the totals, so its cost is independent of group size. The totals are exact sums:
rounding errors do not accumulate, and the metrics are bit-identical for any ordering or batching of the rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    sqrt,
    to_date,
    try_divide,
)

from sheafcast.functions.labels import SERIES_KEYS, series_key
from sheafcast.functions.months import month_start_from_name
from sheafcast.operators.champions import LOG_ORDER, PREDICTION_KEY, current_predictions
from sheafcast.operators.exact_sums import (
    merge_partial_sums,
    to_partial_sums,
    finalize_sum,
)
from sheafcast.operators.questions import salted_lookup
from sheafcast.plans.saved import SavedModels
from sheafcast.runtime import held
from sheafcast.sources.layouts import YearKeyHashLayout
from sheafcast.sources.store import OutputFolder, Table
from sheafcast.streaming.micro_batches import TriggerConfig, merge_new_files


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each model's error per crop and year in ``yearly_errors``; a rescored month replaces the earlier row."""
    output = OutputFolder(spark, output_dir)
    year = F.year("month_start")
    predictions_table = output.table(
        "current_predictions",
        PREDICTION_KEY,
        layout=YearKeyHashLayout(SERIES_KEYS, year),
    )
    errors_table = output.table("yearly_errors", ["crop", "model_name", "yr"])
    metrics = {
        "n_pairs": finalize_sum("pairs").cast("long"),
        "mae": try_divide(finalize_sum("absolute"), finalize_sum("pairs")),
        "rmse": sqrt(try_divide(finalize_sum("squared"), finalize_sum("pairs"))),
    }

    def with_previous_error(incoming_df: DataFrame) -> DataFrame:
        if not predictions_table.exists():
            return incoming_df.withColumn("displaced", lit(None).cast("double"))
        return predictions_table.newer(
            incoming_df, LOG_ORDER, carry=["error"]
        ).withColumnRenamed("error", "displaced")

    def merge_batch(batch_df: DataFrame) -> None:
        with (
            held(current_predictions(batch_df, *LOG_ORDER)) as incoming_df,
            held(
                with_previous_error(incoming_df).withColumn(
                    "error", expr("actual - predicted")
                )
            ) as updates_df,
        ):
            if updates_df.count() or not predictions_table.exists():
                _apply_deltas_idempotently(
                    errors_table,
                    _compute_error_deltas(
                        updates_df.withColumn("yr", year), errors_table.key
                    ),
                    metrics,
                    ahead_of=predictions_table,
                )
                predictions_table.upsert(updates_df.drop("displaced"))

    totals_df = merge_new_files(
        errors_table, data_dir, "prediction_log", merge_batch, pace
    )
    return totals_df.filter("n_pairs > 0").select(*errors_table.key, *metrics)


def stream_request_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count total, invalid and unmapped (no champion model) requests per day and crop in ``request_demand``.

    Requests are deduplicated across batches, so late or redelivered requests are counted exactly once.
    """
    output = OutputFolder(spark, output_dir)
    seen_table = output.table("seen_requests", ["request_id"], growing=["request_id"])
    demand_table = output.table("request_demand", ["request_day", "crop"])
    champions_df = (
        SavedModels(spark, data_dir, model_dir)
        .champion_map()
        .select("series_key", "best_model")
    )
    count_conditions = {
        "n_requests": lit(True),
        "n_invalid": col("is_invalid"),
        "n_unmapped": expr("NOT is_invalid AND best_model IS NULL"),
    }
    metrics = {name: finalize_sum(name).cast("long") for name in count_conditions}

    def merge_batch(batch_df: DataFrame) -> None:
        requests_df = batch_df.filter(isnotnull("crop")).select(
            "request_id",
            to_date("received_at").alias("request_day"),
            "crop",
            series_key().alias("series_key"),
            (isnull("district") | month_start_from_name().isNull()).alias("is_invalid"),
        )
        with held(
            salted_lookup(
                seen_table.missing(requests_df.distinct()),
                "request_id",
                champions_df,
                ["series_key"],
            )
        ) as new_requests_df:
            if new_requests_df.count() or not seen_table.exists():
                _apply_deltas_idempotently(
                    demand_table,
                    to_partial_sums(
                        new_requests_df, demand_table.key, **count_conditions
                    ),
                    metrics,
                    ahead_of=seen_table,
                )
                seen_table.append(new_requests_df)

    return merge_new_files(
        demand_table, data_dir, "forecast_requests", merge_batch, pace
    ).select(*demand_table.key, *metrics)


def _compute_error_deltas(updates_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return partial sums that add each row's ``error`` and retract its previous (``displaced``) one, skipping nulls."""
    signed_df = updates_df.selectExpr(
        *group_keys, "stack(2, 1, error, -1, displaced) AS (sign, error)"
    ).filter(isnotnull("error"))
    error = col("error")
    return to_partial_sums(
        signed_df,
        group_keys,
        col("sign"),
        pairs=lit(1),
        absolute=F.abs(error),
        squared=error * error,
    )


def _apply_deltas_idempotently(
    totals_table: Table,
    deltas_df: DataFrame,
    metrics: dict[str, Column],
    ahead_of: Table,
) -> None:
    """Add a micro-batch's deltas to ``totals_table``. The caller must then commit a new version of ``ahead_of``.

    The ``basis`` column records the version of ``ahead_of`` that the deltas were computed against. A batch replayed
    after a failure between the two writes matches that version and is skipped; one replayed after both has no deltas.
    """
    base_version = max(
        (version.number for version in ahead_of.live_versions()), default=0
    )
    if totals_table.exists():
        existing_df = totals_table.read()
        if not existing_df.filter(col("basis") == base_version).isEmpty():
            return
        deltas_df = deltas_df.unionByName(existing_df.select(deltas_df.columns))
    totals_table.replace(
        merge_partial_sums(deltas_df, totals_table.key).withColumns(
            metrics | {"basis": lit(base_version).cast("long")}
        )
    )
