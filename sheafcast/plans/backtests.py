"""Backtesting jobs that forecast from historical origins to measure realistic out-of-sample error."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_repeat,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
)

from sheafcast.functions.errors import Errors
from sheafcast.functions.labels import ARIMA, SERIES_KEYS, SERIES_MONTH_KEYS
from sheafcast.functions.months import SPLITS, calendar_features
from sheafcast.functions.tails import take_last, lag_features
from sheafcast.models.per_series import (
    REPORT_METHODS,
    explode_test_months,
    split_at_date,
    hold_out_last_months,
    fit_all_methods,
)
from sheafcast.models.recursion import recursive_months
from sheafcast.models.regressors import forecast_by_model_name
from sheafcast.operators.champions import best_candidate, collect_ranked_candidates
from sheafcast.operators.features import add_label_codes
from sheafcast.operators.panel import SIDE_MEASURES, monthly_history
from sheafcast.operators.series import build_regular_series, build_series_state
from sheafcast.plans.saved import SavedModels
from sheafcast.runtime import force_sort_merge_join
from sheafcast.sources.tables import read_table

ORIGINS = tuple(date(year, 1, 1) for year in range(2020, 2024))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three naive baselines on each series' last year as a benchmark for fitted models."""
    split_series = hold_out_last_months(
        build_regular_series(
            monthly_history(read_table(spark, data_dir, "monthly_harvest"))
        )
    )
    lag_cols = lag_features("last_year")
    baselines = {
        "last_value": array_repeat(lag_cols["lag_1"], 12),
        "last_year": col("last_year"),
        "mean_12": array_repeat(lag_cols["mean_12"], 12),
    }
    forecasts = split_series.withColumn(
        "last_year", take_last("train", 12)
    ).withColumns(baselines)
    scores = forecasts.unpivot(
        [*SERIES_KEYS, "actuals"], list(baselines), "model_name", "forecasts"
    ).select(*SERIES_KEYS, "model_name", *Errors.over_arrays().columns("mae", "rmse"))
    ranked = scores.groupBy(SERIES_KEYS).agg(
        collect_ranked_candidates(baselines, "mae", "rmse").alias("candidates")
    )
    return (
        ranked.withColumn("best", best_candidate("candidates", least_scale=1.0))
        .select("*", inline("candidates"))
        .selectExpr(
            *SERIES_KEYS,
            "model_name AS baseline",
            "mae",
            "rmse",
            "rank = best.rank AS is_best",
        )
    )


def rolling_origin_backtest(
    spark: SparkSession, data_dir: str, *, origins: Sequence[date] = ORIGINS
) -> DataFrame:
    """Refit ARIMA(5,1,0) at each origin and report MAE by crop and horizon over the following year.

    ``naive_mae`` is the error of the seasonal naive forecast, which repeats the previous year.
    """
    series = build_regular_series(
        monthly_history(read_table(spark, data_dir, "monthly_harvest"))
    )
    folds = split_at_date(
        series.withColumn("origin", explode(lit(list(origins)))), col("origin")
    ).filter("n_test > 0")
    one_year_folds = folds.withColumns(
        {"actuals": F.slice("actuals", 1, 12), "n_test": least("n_test", lit(12))}
    )
    test_months = explode_test_months(
        fit_all_methods(one_year_folds, {ARIMA: REPORT_METHODS[ARIMA]})
    )
    return (
        test_months.withColumn("year_before", expr("element_at(train, step - 13)"))
        .groupBy("crop", "origin", "step")
        .agg(
            count("*").alias("n_series"),
            Errors.over_rows("production", "forecast").mae().alias("mae"),
            Errors.over_rows("production", "year_before").mae().alias("naive_mae"),
        )
    )


def recursive_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    origin: date = SPLITS.test_from,
    months_ahead: int = 24,
) -> DataFrame:
    """Report MAE by horizon for each saved global model's recursive and one-shot forecasts.

    Both use the history before ``origin`` and cover only series with data for the month immediately before it.
    """
    saved_models = SavedModels(spark, data_dir, model_dir)
    models = saved_models.regressors()
    history = monthly_history(saved_models.feed, *SIDE_MEASURES)
    month = col("month_start")
    cutoff = lit(origin)
    state = build_series_state(history.filter(month < cutoff)).filter(
        col("last_month") == add_months(cutoff, -1)
    )
    series = add_label_codes(state, saved_models.codes).withColumns(
        lag_features("last_values", whole_windows_only=True)
    )
    forecasts = recursive_months(
        series.withColumn("model_name", explode(lit(list(models)))),
        models,
        months_ahead,
    )
    actuals = history.filter(
        (month >= cutoff) & (month < add_months(cutoff, months_ahead))
    )
    return (
        forecasts.join(
            force_sort_merge_join(actuals.select(*SERIES_MONTH_KEYS, "production")),
            SERIES_MONTH_KEYS,
        )
        .withColumns(calendar_features(month))
        .withColumn("one_shot", forecast_by_model_name(models))
        .groupBy("model_name", "step")
        .agg(
            count("*").alias("n_series"),
            Errors.over_rows("production", "forecast").mae().alias("recursive_mae"),
            Errors.over_rows("production", "one_shot").mae().alias("one_shot_mae"),
        )
    )
