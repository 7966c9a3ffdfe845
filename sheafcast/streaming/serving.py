"""Streaming job that serves forecast requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bround, col, expr, isnotnull, when

from sheafcast.operators.answers import answer_one_shot, build_one_shot_inputs
from sheafcast.operators.bodies import REQUEST_FIELDS, validate_bodies
from sheafcast.operators.questions import prune_to_requested_series
from sheafcast.plans.saved import SavedModels
from sheafcast.runtime import checkpoint, held
from sheafcast.sources.store import OutputFolder
from sheafcast.streaming.micro_batches import TriggerConfig, merge_new_files


def serve_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append exactly one reply per JSON request to ``replies``: a one-shot forecast or a typed error.

    ``reply_code`` is 200 on success, 400 for an invalid body, or 500 for a series without history. Models and
    series are loaded once, when the stream starts.
    """
    replies_table = OutputFolder(spark, output_dir).table(
        "replies", ["message_id"], growing=["message_id"]
    )
    saved_models = SavedModels(spark, data_dir, model_dir)
    models = saved_models.regressors()
    series_df = checkpoint(build_one_shot_inputs(saved_models.served_series()))

    def process_batch(batch_df: DataFrame) -> None:
        bodies_df = validate_bodies(replies_table.missing(batch_df))
        reply_code = (
            when(isnotnull("refusal"), 400)
            .when(col("status") == "ok", 200)
            .otherwise(500)
        )
        with held(
            bodies_df.selectExpr(
                "message_id", "nullif(status, 'ok') AS refusal", *REQUEST_FIELDS
            )
        ) as requests_df:
            replies_df = answer_one_shot(
                requests_df,
                "message_id",
                prune_to_requested_series(series_df, requests_df),
                models,
            ).select(
                "message_id",
                reply_code.alias("reply_code"),
                expr("coalesce(refusal, nullif(status, 'ok')) AS error_name"),
                *REQUEST_FIELDS,
                bround("predicted", 2).alias("predicted_production"),
            )
            replies_table.append(replies_df)

    return merge_new_files(
        replies_table, data_dir, "request_bodies", process_batch, pace
    )
