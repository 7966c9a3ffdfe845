"""Jobs that produce chart data and on-demand evaluation reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lower,
    map_from_entries,
    struct,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from sheafcast.functions.errors import Errors
from sheafcast.functions.labels import (
    PREDICTION_COLUMNS,
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
    extract_model_name,
    series_key,
)
from sheafcast.functions.months import SPLITS
from sheafcast.models.per_series import REPORT_METHODS, split_at_date, fit_by_model_name
from sheafcast.models.regressors import prediction_column, predict_with_each_model
from sheafcast.operators.champions import SERIES_MODEL, filter_test_months
from sheafcast.operators.panel import monthly_history
from sheafcast.operators.questions import (
    answer_distinct_queries,
    prune_to_requested_series,
)
from sheafcast.operators.series import MIN_MONTHS, build_regular_series
from sheafcast.plans.saved import SavedModels
from sheafcast.runtime import force_sort_merge_join
from sheafcast.sources.store import OutputFolder
from sheafcast.sources.tables import read_table

_REFITTED_NAMES = [name.lower() for name in REPORT_METHODS]


def actual_vs_predicted_global(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    crops: Sequence[str] = (),
    districts: Sequence[str] = (),
) -> DataFrame:
    """Write ``global_timelines``: actual monthly production with one prediction column per saved global model.

    ``crops`` and ``districts`` filter the series.
    """
    saved_models = SavedModels(spark, data_dir, model_dir)
    prediction_columns = [
        prediction_column(model).alias(PREDICTION_COLUMNS[name])
        for name, model in saved_models.regressors().items()
    ]
    features = saved_models.scorable_months(crops, districts)
    timelines = features.select(
        *SERIES_MONTH_KEYS,
        SPLITS.of().alias("split"),
        "production",
        *prediction_columns,
    )
    return OutputFolder(spark, output_dir).publish("global_timelines", timelines)


def evaluation_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: DataFrame | str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Report the test errors and accuracy of a saved global model for each requested series.

    A request gives the model name as free text, or omits it to use the series' champion model. Requests for
    'arima' or 'sarima' get the status 'series_model'; :func:`evaluation_reports_series` handles those.
    """
    report_requests = read_table(spark, data_dir, "report_requests", requests)
    saved_models = SavedModels(spark, data_dir, model_dir, report_requests)
    metric_aliases = {
        "mape": "mape_masked",
        "low_volume": "low_volume",
        "accuracy": "volume_accuracy",
    }

    def score_series(series: DataFrame) -> DataFrame:
        test_features = filter_test_months(saved_models.scorable_months()).join(
            series, SERIES_KEYS, "left_semi"
        )
        scores = (
            predict_with_each_model(
                test_features, saved_models.regressors(), SERIES_KEYS
            )
            .groupBy(SERIES_MODEL)
            .agg(
                struct(
                    *Errors.over_rows().columns("mae", "rmse", **metric_aliases)
                ).alias("score")
            )
        )
        scores_by_model = map_from_entries(
            collect_list(struct("model_name", "score"))
        ).alias("scores")
        scored_series = series.join(
            scores.groupBy(SERIES_KEYS).agg(scores_by_model), SERIES_KEYS, "left"
        )
        champions = saved_models.champion_map().select("series_key", "best_model")
        return scored_series.withColumn("series_key", series_key()).join(
            champions, "series_key", "left"
        )

    reports = answer_distinct_queries(
        report_requests, "report_id", SERIES_KEYS, score_series
    )
    model_name = coalesce("model_name", "best_model")
    status = (
        when(model_name.isNull(), "no_mapping")
        .when(isnull("scores"), "no_data")
        .when(lower(model_name).isin(_REFITTED_NAMES), "series_model")
        .when(extract_model_name(model_name).isNull(), "bad_model")
        .otherwise("ok")
    )
    return (
        reports.withColumn("status", status)
        .withColumn(
            "model_used", when(col("status") == "ok", extract_model_name(model_name))
        )
        .withColumn("score", try_element_at("scores", "model_used"))
        .select("report_id", "status", "model_used", "score.*")
    )


def evaluation_reports_series(
    spark: SparkSession, data_dir: str, *, requests: DataFrame | str | None = None
) -> DataFrame:
    """Build the reports for 'arima' and 'sarima' requests by fitting on the months before the test period.

    The orders are (5,1,0) and (1,1,1)(1,1,1,12). A series needs at least two years of training data and one
    test month. Requests are deduplicated, so each series is fitted only once per model.
    """
    report_requests = read_table(spark, data_dir, "report_requests", requests).filter(
        lower("model_name").isin(_REFITTED_NAMES)
    )
    feed = prune_to_requested_series(
        read_table(spark, data_dir, "monthly_harvest"), report_requests
    )
    split_series = split_at_date(
        build_regular_series(monthly_history(feed)), min_train=0
    )
    has_enough_data = expr(f"n_train >= {MIN_MONTHS} AND n_test >= 1")

    def refit_and_score(queries: DataFrame) -> DataFrame:
        series = queries.join(
            force_sort_merge_join(split_series), SERIES_KEYS
        ).withColumn("train", when(has_enough_data, col("train")))
        metrics = Errors.over_arrays().columns(
            "mae", "rmse", accuracy="volume_accuracy"
        )
        return fit_by_model_name(series, REPORT_METHODS).select(
            *queries.columns, "n_train", "n_test", "forecasts", *metrics
        )

    reports = answer_distinct_queries(
        report_requests.withColumn("model_name", upper("model_name")),
        "report_id",
        SERIES_MODEL,
        refit_and_score,
    )
    return reports.select(
        "report_id",
        col("model_name").alias("model_used"),
        *[
            zeroifnull(name).cast("bigint").alias(name)
            for name in ("n_train", "n_test")
        ],
        when(has_enough_data, "ok").otherwise("no_data").alias("status"),
        *["forecasts", "mae", "rmse", "accuracy"],
    )
