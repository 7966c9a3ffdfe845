"""Jobs that fit a separate forecasting model to each series. All of them use the gap-filled history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr, isnotnull

from sheafcast.functions.errors import Errors, scaled_error, twelfth_difference_scale
from sheafcast.functions.labels import (
    ADDITIVE,
    ARIMA,
    SARIMA,
    SERIES_KEYS,
    SERIES_MODELS,
    SERIES_MONTH_KEYS,
    matches_series_filter,
    series_key,
)
from sheafcast.models.forecaster import Order
from sheafcast.models.per_series import (
    AUTOMATIC_METHODS,
    BENCHMARK_METHODS,
    REPORT_METHODS,
    explode_chart_months,
    explode_test_months,
    split_at_date,
    hold_out_last_months,
    fit_all_methods,
)
from sheafcast.operators.champions import (
    SERIES_MODEL,
    deduplicate_by_series_key,
    select_best_model,
)
from sheafcast.operators.panel import repartition_by_series, monthly_history
from sheafcast.operators.questions import prune_to_requested_series
from sheafcast.operators.series import (
    HOLDOUT_MONTHS,
    build_eligible_series,
    build_regular_series,
    series_profile,
)
from sheafcast.runtime import checkpoint, run_concurrently
from sheafcast.sources.schemas import FORECASTER_TYPES
from sheafcast.sources.store import OutputFolder, Table
from sheafcast.sources.tables import read_table

_HOLDOUT_ERRORS = ["mae", "rmse", "mape", "mase"]
_SAVED_COLUMNS = ["model_name", "trained_through", *FORECASTER_TYPES]


def train_series_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three models to every eligible series and save the one that scores best on the holdout year.

    The best models are upserted into ``series_models``. ``series_performance.csv`` lists their
    error metrics and ``series_wins`` counts them per method.
    """
    output = OutputFolder(spark, output_dir)
    best_fits = _select_best_fits(
        build_eligible_series(
            repartition_by_series(read_table(spark, data_dir, "monthly_harvest"))
        )
    )
    run_concurrently(
        spark,
        lambda: _upsert_best_fits(
            best_fits, output.table("series_models", ["series_key"])
        ),
        lambda: output.file("series_performance.csv").replace(
            best_fits.select(*SERIES_KEYS, "best_model", *_HOLDOUT_ERRORS)
        ),
        lambda: output.table("series_wins").replace(
            best_fits.groupBy("best_model").agg(count("*").alias("n_series"))
        ),
    )
    return best_fits.select(
        *SERIES_KEYS,
        "n_train",
        "trained_through",
        "best_model",
        "forecasts",
        *_HOLDOUT_ERRORS,
    )


def refresh_series_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train only the series whose saved model is missing or stale.

    The output folder's ``series_models`` is initialized from the data folder's. Returns the series
    that were trained, so a second run returns no rows.
    """
    model_table = OutputFolder(spark, output_dir).table("series_models", ["series_key"])
    if not model_table.exists():
        model_table.replace(read_table(spark, data_dir, "series_models"))
    feed = read_table(spark, data_dir, "monthly_harvest")
    profile = series_profile(feed).withColumn("series_key", series_key())
    # Checkpoint because the two consumers select different columns, so each would otherwise re-profile the whole feed.
    eligible = checkpoint(
        profile.filter("eligible").select(*SERIES_KEYS, "series_key", "last_month")
    )
    backlog = _build_backlog(eligible, model_table.read()).filter(
        "status IN ('missing', 'stale')"
    )
    pending = checkpoint(
        eligible.join(backlog, "series_key").selectExpr(
            *SERIES_KEYS, "status AS reason"
        )
    )
    best_fits = _select_best_fits(
        build_regular_series(
            monthly_history(prune_to_requested_series(feed, pending))
        ).join(pending, SERIES_KEYS, "left_semi")
    )
    _upsert_best_fits(best_fits, model_table)
    return best_fits.join(pending, SERIES_KEYS).select(
        *SERIES_KEYS, "reason", "trained_through", "best_model", *_HOLDOUT_ERRORS
    )


def compare_series_methods(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout: int = HOLDOUT_MONTHS,
    crops: Sequence[str] = (),
    districts: Sequence[str] = (),
) -> DataFrame:
    """Return the holdout error metrics of all three forecasting methods without saving any models.

    ``crops`` and ``districts`` filter the series to compare.
    """
    series = _load_regular_series(spark, data_dir, crops, districts)
    return _fit_and_score(series, holdout).select(
        *SERIES_MODEL, "n_train", "mean_actual", "forecasts", *_HOLDOUT_ERRORS
    )


def arima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a non-seasonal ARIMA order for every series of two years or more, and forecast its last year."""
    order_columns = [f"orders.{name}" for name in Order._fields[:3]]
    return _forecast_holdout_months(spark, data_dir, ARIMA).select(
        *SERIES_MONTH_KEYS, "production", *order_columns, "forecast"
    )


def sarima_order_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a seasonal ARIMA order for every series of two years or more, and forecast its last year."""
    return _forecast_holdout_months(spark, data_dir, SARIMA).select(
        *SERIES_MONTH_KEYS, "production", "orders.*", "forecast"
    )


def additive_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a piecewise linear trend and yearly seasonality to every series of two years or more, and forecast its last year."""
    forecasts = _forecast_holdout_months(spark, data_dir, ADDITIVE).withColumn(
        "trend", expr("intercept + slope * step")
    )
    return forecasts.selectExpr(
        *SERIES_MONTH_KEYS,
        "production",
        "trend",
        "forecast - trend AS seasonal",
        "forecast",
    )


def fit_fixed_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(1,1,1) to every series with two years before the test period, and forecast that period."""
    fits = fit_all_methods(
        split_at_date(_load_regular_series(spark, data_dir)).filter("n_test > 0"),
        {ARIMA: BENCHMARK_METHODS[ARIMA]},
    )
    # The saved AR coefficients include the differencing, so coefficient a is stored as the pair (1 + a, -a).
    return explode_test_months(fits).selectExpr(
        *SERIES_MONTH_KEYS, "production", "0 - ar[1] AS ar", "ma[0] AS ma", "forecast"
    )


def fit_fixed_sarima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit order (0,1,1)(0,1,0,12) to every series with two years before the test period, and forecast that period."""
    fits = fit_all_methods(
        split_at_date(_load_regular_series(spark, data_dir)).filter("n_test > 0"),
        {SARIMA: BENCHMARK_METHODS[SARIMA]},
    )
    return explode_test_months(fits).selectExpr(
        *SERIES_MONTH_KEYS, "production", "ma[0] AS ma", "forecast"
    )


def actual_vs_fitted_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    crops: Sequence[str] = (),
    districts: Sequence[str] = (),
) -> DataFrame:
    """Write ``arima_timelines``: actual production with ARIMA(5,1,0) fitted values and forecasts.

    Training months, except the first six, get one-step-ahead fitted values; test months get forecasts.
    ``crops`` and ``districts`` filter the series.
    """
    timelines = _build_timelines(
        _load_regular_series(spark, data_dir, crops, districts), ARIMA
    )
    return OutputFolder(spark, output_dir).publish("arima_timelines", timelines)


def actual_vs_fitted_seasonal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    crops: Sequence[str] = (),
    districts: Sequence[str] = (),
) -> DataFrame:
    """Write ``sarima_timelines``: actual production with SARIMA(1,1,1)(1,1,1,12) fitted values and forecasts.

    Training months, except the first fourteen, get one-step-ahead fitted values; test months get forecasts.
    ``crops`` and ``districts`` filter the series.
    """
    timelines = _build_timelines(
        _load_regular_series(spark, data_dir, crops, districts), SARIMA
    )
    return OutputFolder(spark, output_dir).publish("sarima_timelines", timelines)


def series_model_backlog(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Report which per-series models are missing, stale, orphaned or share a key, to support incremental training."""
    eligible = series_profile(read_table(spark, data_dir, "monthly_harvest")).filter(
        "eligible"
    )
    return _build_backlog(
        eligible, read_table(spark, model_dir or data_dir, "series_models")
    )


def _load_regular_series(
    spark: SparkSession,
    data_dir: str,
    crops: Sequence[str] = (),
    districts: Sequence[str] = (),
) -> DataFrame:
    feed = read_table(spark, data_dir, "monthly_harvest")
    return build_regular_series(
        monthly_history(feed.filter(matches_series_filter(crops, districts)))
    )


def _forecast_holdout_months(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    return explode_test_months(
        fit_all_methods(
            hold_out_last_months(_load_regular_series(spark, data_dir)),
            {name: AUTOMATIC_METHODS[name]},
        )
    )


def _build_timelines(series: DataFrame, name: str) -> DataFrame:
    predictions = explode_chart_months(
        fit_all_methods(split_at_date(series), {name: REPORT_METHODS[name]})
    )
    return predictions.selectExpr(
        *SERIES_MONTH_KEYS,
        "production",
        "if(is_train, 'fitted', 'forecast') AS kind",
        "predicted",
    )


def _select_best_fits(series: DataFrame) -> DataFrame:
    """Return the best successful fit for each regular series."""
    successful_fits = _fit_and_score(series, HOLDOUT_MONTHS).filter(
        isnotnull("intercept")
    )
    candidates = successful_fits.select(
        *SERIES_KEYS, *_SAVED_COLUMNS, "n_train", "forecasts", *_HOLDOUT_ERRORS
    )
    return checkpoint(select_best_model(candidates, SERIES_MODELS))


def _upsert_best_fits(best_fits: DataFrame, model_table: Table) -> None:
    model_table.upsert(
        deduplicate_by_series_key(
            best_fits.withColumnRenamed("best_model", "model_name"), _SAVED_COLUMNS
        )
    )


def _fit_and_score(series: DataFrame, holdout: int) -> DataFrame:
    fits = fit_all_methods(hold_out_last_months(series, holdout), AUTOMATIC_METHODS)
    scored_fits = fits.select(
        "*", *Errors.over_arrays().columns("mae", "rmse", mape="mape_epsilon")
    )
    return scored_fits.withColumns(
        {
            "n_train": col("n_train").cast("bigint"),
            "mean_actual": Errors.over_arrays("actuals", "actuals").mean_actual(),
            "mase": scaled_error("mae", twelfth_difference_scale("actuals")),
        }
    )


def _build_backlog(eligible: DataFrame, saved_models: DataFrame) -> DataFrame:
    expected_models = eligible.groupBy(series_key().alias("series_key")).agg(
        count("*").alias("n_series"),
        add_months(F.max("last_month"), -HOLDOUT_MONTHS).alias("due_through"),
    )
    status = """CASE WHEN n_series IS NULL THEN 'orphan' WHEN n_series > 1 THEN 'shared_key'
                     WHEN trained_through IS NULL THEN 'missing' WHEN trained_through < due_through THEN 'stale'
                     ELSE 'current' END"""
    return expected_models.join(
        saved_models.select("series_key", "trained_through"), "series_key", "full"
    ).selectExpr(
        "series_key",
        f"{status} AS status",
        "coalesce(n_series, 0) AS n_series",
        "due_through",
        "trained_through",
    )
