"""Jobs that validate, serve and count forecast requests.

``requests`` (a DataFrame or a path) overrides the request table in the data directory, and
``model_dir`` overrides the directory that models are loaded from.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    size,
    theta_sketch_agg,
    theta_sketch_estimate,
    to_date,
    xxhash64,
)

from sheafcast.functions.labels import BOOSTED, SERIES_KEYS, SERIES_MONTH_KEYS
from sheafcast.functions.months import calendar_features, month_start_from_name
from sheafcast.functions.tails import LAG_COLUMNS, MEAN_COLUMNS
from sheafcast.models.regressors import forecast_by_model_name, rename_inputs
from sheafcast.operators.answers import (
    answer_with_forecasters,
    lenient_month_start,
    answer_one_shot,
    build_one_shot_inputs,
    answer_from_history,
    answer_recursively,
)
from sheafcast.operators.bodies import REQUEST_FIELDS, validate_bodies
from sheafcast.operators.panel import monthly_history
from sheafcast.operators.questions import salted_lookup, prune_to_requested_series
from sheafcast.operators.series import build_regular_series, build_series_state
from sheafcast.plans.saved import SavedModels
from sheafcast.runtime import checkpoint
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import read_table

# Distinct counts are exact up to 2 ** _SKETCH_BITS, with a standard error of 0.8% above that.
_SKETCH_BITS = 14


def answer_requests_one_shot(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each request in a single step from the latest history, using its series' champion model.

    The requested date only sets the year and month features. An unknown month name defaults to January.
    """
    requests_df = _requests(spark, data_dir, requests)
    saved_models = SavedModels(spark, data_dir, model_dir, requests_df)
    series_df = build_one_shot_inputs(saved_models.served_series())
    answers_df = answer_one_shot(
        requests_df, "request_id", series_df, saved_models.regressors()
    )
    return answers_df.select(
        "request_id", "status", "model_name", "accuracy", "predicted"
    )


def answer_requests_recursive(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each request recursively, feeding the boosted model's monthly predictions back in as inputs."""
    requests_df = _requests(spark, data_dir, requests)
    saved_models = SavedModels(spark, data_dir, model_dir, requests_df)
    model = saved_models.regressors([BOOSTED])[BOOSTED]
    answers_df = answer_recursively(requests_df, saved_models.coded_series(), model)
    return answers_df.select("request_id", "status", "horizon", "answer")


def answer_requests_series_models(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast each request with its saved per-series model, or return actuals for past months."""
    requests_df = _requests(spark, data_dir, requests)
    saved_models = SavedModels(spark, data_dir, model_dir, requests_df)
    series_df = build_regular_series(monthly_history(saved_models.feed))
    answers_df = answer_with_forecasters(
        requests_df, series_df, saved_models.forecasters()
    )
    return answers_df.select(
        "request_id", "status", "model_name", "horizon", "answer", "aligned_answer"
    )


def lookup_past_production(
    spark: SparkSession, data_dir: str, *, requests: DataFrame | str | None = None
) -> DataFrame:
    """Look up production as of each requested month, falling back to the latest earlier month."""
    requests_df = _requests(spark, data_dir, requests)
    feed_df = prune_to_requested_series(
        read_table(spark, data_dir, "monthly_harvest"), requests_df
    )
    answers_df = answer_from_history(
        requests_df, build_series_state(monthly_history(feed_df))
    )
    return answers_df.select(
        "request_id", "status", "source_month", "production", "age_months"
    )


def validate_request_bodies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw JSON requests into typed fields and write invalid ones to ``refused_bodies`` with their status."""
    bodies_df = checkpoint(
        validate_bodies(read_table(spark, data_dir, "request_bodies"))
    )
    rejected_df = bodies_df.filter("status != 'ok'").select(
        "message_id", "status", "missing", "body_text"
    )
    OutputFolder(spark, output_dir).table("refused_bodies").replace(rejected_df)
    return bodies_df.select("message_id", "status", "missing", *REQUEST_FIELDS)


def what_if_forecasts(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compare one-shot forecasts with and without the caller's lag and rolling mean overrides.

    An override replaces only that feature; other features are not recomputed from it.
    """
    bodies_df = validate_bodies(read_table(spark, data_dir, "request_bodies"))
    requests_df = checkpoint(
        bodies_df.filter("status = 'ok' AND size(overrides) > 0").drop("body_text")
    )
    saved_models = SavedModels(spark, data_dir, model_dir, requests_df)
    override_cols = {name: f"supplied_{name}" for name in (*LAG_COLUMNS, *MEAN_COLUMNS)}
    features_df = (
        salted_lookup(
            requests_df,
            "message_id",
            build_one_shot_inputs(saved_models.served_series()),
            SERIES_KEYS,
        )
        .filter(isnotnull("model_name"))
        .withColumns(calendar_features(lenient_month_start()))
        .withColumns(
            {
                column: expr(f"coalesce(overrides['{name}'], {name})")
                for name, column in override_cols.items()
            }
        )
    )
    models = saved_models.regressors()
    what_if_models = {
        name: rename_inputs(model, override_cols) for name, model in models.items()
    }
    return features_df.select(
        "message_id",
        "model_name",
        size("overrides").alias("n_overrides"),
        forecast_by_model_name(models).alias("base_forecast"),
        forecast_by_model_name(what_if_models).alias("what_if_forecast"),
    )


def approx_requested_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily distinct counts of requested series and forecasts, to size precomputation."""
    requests_df = read_table(spark, data_dir, "forecast_requests").withColumn(
        "month_start", month_start_from_name()
    )
    approx_counts = [
        theta_sketch_estimate(
            theta_sketch_agg(xxhash64(*key_cols), _SKETCH_BITS)
        ).alias(name)
        for name, key_cols in (
            ("approx_series", SERIES_KEYS),
            ("approx_forecasts", SERIES_MONTH_KEYS),
        )
    ]
    by_day = requests_df.dropna(subset=SERIES_MONTH_KEYS).groupBy(
        to_date("received_at").alias("request_day")
    )
    return by_day.agg(count("*").alias("n_rows"), *approx_counts)


def _requests(
    spark: SparkSession, data_dir: str, override: DataFrame | str | None
) -> DataFrame:
    """Read and deduplicate the requests. Retries are exact duplicates, so this leaves one row per request."""
    return (
        read_table(spark, data_dir, "forecast_requests", override)
        .select("request_id", *REQUEST_FIELDS)
        .distinct()
    )
