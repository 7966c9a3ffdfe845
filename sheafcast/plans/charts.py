"""Chart data jobs that compute predictions only for the requested series."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit, lower, upper, when

from sheafcast.functions.labels import BOOSTED, FOREST, LINEAR, SERIES_KEYS
from sheafcast.functions.months import SPLITS
from sheafcast.models.per_series import (
    REPORT_METHODS,
    explode_chart_months,
    split_at_date,
    fit_by_model_name,
)
from sheafcast.models.regressors import prediction_column
from sheafcast.operators.panel import monthly_history
from sheafcast.operators.questions import salted_lookup, prune_to_requested_series
from sheafcast.operators.series import build_regular_series
from sheafcast.plans.saved import SavedModels
from sheafcast.runtime import force_sort_merge_join, stage
from sheafcast.sources.schemas import get_schema
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import read_table

# Model names accepted in requests (case-insensitive).
_SAVED_MODELS = {"linear": LINEAR, "random forest": FOREST, "boosted": BOOSTED}
_REFITTED_MODELS = [name.lower() for name in REPORT_METHODS]
CHART_MODELS = [*_SAVED_MODELS, *_REFITTED_MODELS]

_CHART_KEY = ["model_used", *SERIES_KEYS]


def requested_timelines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests: DataFrame | str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write actual and predicted production for each requested series and model to ``requested_timelines``.

    A request specifies 'linear', 'random forest' or 'boosted' for a saved global model, or 'arima' or 'sarima'
    for a model fitted on the months before the test period. Duplicate requests share one chart and are counted
    in ``n_requests``. Requests that produce no chart are written to ``refused_timelines`` with a ``reason`` of
    'unknown_model' or 'no_data'.
    """
    output = OutputFolder(spark, output_dir)
    requests_df = read_table(spark, data_dir, "report_requests", requests).withColumn(
        "model_used", lower("model_name")
    )
    is_supported = col("model_used").isin(CHART_MODELS)
    counts = (
        requests_df.filter(is_supported)
        .dropna(subset=SERIES_KEYS)
        .groupBy(_CHART_KEY)
        .agg(count("*").alias("n_requests"))
    )
    charts = stage(counts, "charts")
    saved_model_charts = charts.filter(col("model_used").isin(*_SAVED_MODELS))
    refit_charts = charts.filter(col("model_used").isin(_REFITTED_MODELS))

    point_dfs = [
        _refitted_points(read_table(spark, data_dir, "monthly_harvest"), refit_charts)
    ]
    if model_names := [
        name for (name,) in saved_model_charts.select("model_used").distinct().collect()
    ]:
        point_dfs.append(
            _scored_points(
                SavedModels(spark, data_dir, model_dir, saved_model_charts),
                saved_model_charts,
                model_names,
            )
        )
    columns = [
        *_CHART_KEY,
        "month_start",
        "n_requests",
        SPLITS.of().alias("split"),
        "production",
        "predicted",
    ]
    timelines = output.publish(
        "requested_timelines",
        reduce(DataFrame.union, (df.select(columns) for df in point_dfs)),
    )

    published_keys = (
        timelines.select(_CHART_KEY).distinct().withColumn("is_drawn", lit(True))
    )
    rejected = salted_lookup(
        requests_df, "report_id", published_keys, _CHART_KEY
    ).filter(isnull("is_drawn"))
    reason = when(is_supported, "no_data").otherwise("unknown_model").alias("reason")
    output.table("refused_timelines").replace(
        rejected.select("report_id", "model_name", *SERIES_KEYS, reason)
    )
    return timelines


def build_single_request(
    spark: SparkSession, model_name: str | None, crop: str, district: str
) -> DataFrame:
    """Create a single-row request DataFrame for one chart or report."""
    return spark.createDataFrame(
        [(1, model_name, crop, district)], get_schema("report_requests")
    )


def _scored_points(
    saved_models: SavedModels, charts: DataFrame, model_names: Collection[str]
) -> DataFrame:
    models = saved_models.regressors([_SAVED_MODELS[name] for name in model_names])
    prediction_cols = [
        prediction_column(models[_SAVED_MODELS[name]], col("model_used") == name)
        for name in model_names
    ]
    months = saved_models.scorable_months().join(
        force_sort_merge_join(charts), SERIES_KEYS
    )
    return months.withColumn("predicted", coalesce(*prediction_cols))


def _refitted_points(feed: DataFrame, charts: DataFrame) -> DataFrame:
    split_series = split_at_date(
        build_regular_series(monthly_history(prune_to_requested_series(feed, charts)))
    )
    fit_inputs = split_series.join(
        force_sort_merge_join(charts), SERIES_KEYS
    ).withColumn("model_name", upper("model_used"))
    return explode_chart_months(fit_by_model_name(fit_inputs, REPORT_METHODS))
