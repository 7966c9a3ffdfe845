"""Answer batches of forecast requests using one-shot, recursive or per-series forecasts, or a history lookup.

A request specifies ``crop``, ``district``, ``yr`` and ``month_name``. Every request gets an output row
with a ``status``, so an invalid request never fails the batch. Requests are deduplicated into distinct
queries, and each series is forecast once, up to its latest requested month.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from sheafcast.functions.labels import (
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
    series_key,
    resolve_serving_model,
)
from sheafcast.functions.months import (
    calendar_features,
    parse_month_name,
    month_start,
    month_diff,
    month_start_from_name,
)
from sheafcast.functions.projection import forecast_array
from sheafcast.functions.tails import lag_features
from sheafcast.models.recursion import recursive_path
from sheafcast.models.regressors import Regressor, forecast_by_model_name
from sheafcast.operators.questions import SALT_MASK_COLUMN, answer_distinct_queries
from sheafcast.runtime import force_sort_merge_join

_IS_BAD_REQUEST = "crop IS NULL OR district IS NULL OR month_start IS NULL"


def add_champions(series_df: DataFrame, champion_map: DataFrame) -> DataFrame:
    """Add each series' serving ``model_name`` and its published ``accuracy``, which is 0 for unmapped series."""
    champions_df = champion_map.select("series_key", "best_model", "accuracy")
    joined_df = series_df.withColumn("series_key", series_key()).join(
        champions_df, "series_key", "left"
    )
    serving_cols = {
        "model_name": resolve_serving_model(col("best_model")),
        "accuracy": zeroifnull("accuracy"),
    }
    return joined_df.withColumns(serving_cols).drop("series_key", "best_model")


def build_one_shot_inputs(state_df: DataFrame) -> DataFrame:
    """Replace each series' array columns with the lag and rolling mean features used by one-shot forecasts."""
    feature_cols = lag_features("last_values", whole_windows_only=True)
    return state_df.withColumns(feature_cols).drop("months", "values", "last_values")


def lenient_month_start() -> Column:
    """Return the target month of a one-shot request, defaulting to January for an unrecognized month name."""
    return month_start(col("yr"), coalesce(parse_month_name(col("month_name")), lit(1)))


def answer_one_shot(
    requests_df: DataFrame,
    request_id_col: str,
    series_df: DataFrame,
    models: Mapping[str, Regressor],
) -> DataFrame:
    """Predict the requested month directly from the series' latest values, regardless of the horizon.

    ``series_df`` holds the output of :func:`build_one_shot_inputs`, label codes and champion models.
    Adds ``status``, ``model_name``, ``accuracy`` and ``predicted``.
    """

    def answer_queries(queries_df: DataFrame) -> DataFrame:
        features_df = queries_df.join(
            force_sort_merge_join(series_df), SERIES_KEYS
        ).withColumns(calendar_features("month_start"))
        return features_df.select(
            *queries_df.columns,
            "model_name",
            "accuracy",
            forecast_by_model_name(models).alias("predicted"),
        )

    answered_df = answer_distinct_queries(
        requests_df.withColumn("month_start", lenient_month_start()),
        request_id_col,
        SERIES_MONTH_KEYS,
        answer_queries,
    )
    status_sql = f"CASE WHEN {_IS_BAD_REQUEST} THEN 'bad_request' WHEN predicted IS NULL THEN 'no_history' ELSE 'ok' END"
    return answered_df.withColumn("status", expr(status_sql))


def answer_recursively(
    requests_df: DataFrame, state_df: DataFrame, model: Regressor
) -> DataFrame:
    """Forecast recursively from the series' end to the requested month. Adds ``status``, ``horizon`` and ``answer``.

    Months up to the series' end return their actual production, falling back to the series' last value if missing.
    """

    def answer_queries(queries_df: DataFrame) -> DataFrame:
        series_df = (
            _group_queries_by_series(queries_df)
            .join(force_sort_merge_join(state_df), SERIES_KEYS)
            .withColumn("model_name", lit(model.name))
        )
        forecasts_df = series_df.withColumn(
            "path",
            recursive_path({model.name: model}, month_diff("last_month", "furthest")),
        )
        horizon = greatest(month_diff("last_month", "month_start"), lit(0))
        exploded_df = _explode_queries(forecasts_df).withColumn("horizon", horizon)
        actual_sql = "coalesce(get(`values`, int(array_position(months, month_start)) - 1), element_at(`values`, -1))"
        return exploded_df.selectExpr(
            *queries_df.columns,
            "if(horizon = 0, 'actual', 'forecast') AS status",
            "horizon",
            f"if(horizon = 0, {actual_sql}, get(path, horizon - 1)) AS answer",
        )

    return _answer_strictly(requests_df, answer_queries, otherwise="no_history")


def answer_with_forecasters(
    requests_df: DataFrame, series_df: DataFrame, forecasters_df: DataFrame
) -> DataFrame:
    """Return actuals from the regular series, or forecasts from its saved forecaster for months after its end.

    ``answer`` measures the horizon from the series' last month. A forecaster's training data may end
    earlier than that, so ``aligned_answer`` measures the horizon from ``trained_through`` instead.
    """

    def answer_queries(queries_df: DataFrame) -> DataFrame:
        with_forecasters_df = (
            _group_queries_by_series(queries_df)
            .withColumn("series_key", series_key())
            .join(forecasters_df, "series_key")
        )
        history_df = series_df.withColumn(
            "last_month", add_months("first_month", col("n_months") - 1)
        )
        max_horizon = month_diff(least("last_month", "trained_through"), "furthest")
        steps = when(col("furthest") > col("last_month"), max_horizon)
        joined_df = with_forecasters_df.join(
            force_sort_merge_join(history_df), SERIES_KEYS, "left"
        )
        forecasts_df = joined_df.withColumn("steps", steps).withColumn(
            "path", forecast_array("steps")
        )
        month_offsets = {
            "position": month_diff("first_month", "month_start"),
            "ahead": month_diff("last_month", "month_start"),
            "aligned": month_diff("trained_through", "month_start"),
        }
        return (
            _explode_queries(forecasts_df)
            .withColumns(month_offsets)
            .selectExpr(
                *queries_df.columns,
                "CASE WHEN ahead > 0 THEN 'forecast' WHEN position >= 0 THEN 'actual' ELSE 'no_history' END AS status",
                "if(ahead > 0, model_name, NULL) AS model_name",
                "if(position >= 0, greatest(ahead, 0), NULL) AS horizon",
                "if(ahead > 0, get(path, ahead - 1), get(`values`, position)) AS answer",
                "if(ahead > 0, get(path, aligned - 1), NULL) AS aligned_answer",
            )
        )

    return _answer_strictly(requests_df, answer_queries, otherwise="no_model")


def answer_from_history(requests_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """As-of join each request to the ``production`` of the latest month at or before it, given as ``source_month``."""

    def answer_queries(queries_df: DataFrame) -> DataFrame:
        exploded_df = _explode_queries(
            _group_queries_by_series(queries_df).join(
                force_sort_merge_join(state_df), SERIES_KEYS
            )
        )
        indexed_df = exploded_df.withColumn(
            "position", expr("size(filter(months, month -> month <= month_start)) - 1")
        )
        status_sql = """CASE WHEN position < 0 THEN 'before' WHEN source_month = month_start THEN 'exact'
                         WHEN month_start < last_month THEN 'gap' ELSE 'after' END"""
        return indexed_df.withColumn("source_month", get("months", "position")).select(
            *queries_df.columns,
            expr(status_sql).alias("status"),
            "source_month",
            get("values", "position").alias("production"),
            month_diff("source_month", "month_start").alias("age_months"),
        )

    return _answer_strictly(requests_df, answer_queries, otherwise="no_history")


def _answer_strictly(
    requests_df: DataFrame, answer_fn: Callable[[DataFrame], DataFrame], otherwise: str
) -> DataFrame:
    """Answer requests using strict month name parsing; valid requests with no result get the status ``otherwise``."""
    answered_df = answer_distinct_queries(
        requests_df.withColumn("month_start", month_start_from_name()),
        "request_id",
        SERIES_MONTH_KEYS,
        answer_fn,
    )
    status_sql = (
        f"if({_IS_BAD_REQUEST}, 'bad_request', coalesce(status, '{otherwise}'))"
    )
    return answered_df.withColumn("status", expr(status_sql))


def _group_queries_by_series(queries_df: DataFrame) -> DataFrame:
    """Collect each series' queries (at most one per plausible month) and its latest requested month, ``furthest``."""
    return queries_df.groupBy(SERIES_KEYS).agg(
        collect_list(struct("month_start", SALT_MASK_COLUMN)).alias("questions"),
        F.max("month_start").alias("furthest"),
    )


def _explode_queries(series_df: DataFrame) -> DataFrame:
    return series_df.select("*", inline("questions"))
