"""Evaluation of logged predictions and champion model selection for each series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    bool_or,
    col,
    collect_list,
    count,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
)

from sheafcast.functions.errors import Errors
from sheafcast.functions.labels import (
    GLOBAL_MODELS,
    SERIES_KEYS,
    SERIES_MODELS,
    SERIES_MONTH_KEYS,
    series_key,
)
from sheafcast.functions.months import SPLITS
from sheafcast.functions.numbers import finite_or_null
from sheafcast.operators.latest import latest_per_key

SERIES_MODEL = [*SERIES_KEYS, "model_name"]
PREDICTION_KEY = [*SERIES_MONTH_KEYS, "model_name"]
LOG_ORDER = ["logged_at", "log_id"]
CHAMPION_COLUMNS = ["series_key", "best_model", "mae", "accuracy"]

# Errors within this relative tolerance are tied, so the order of a distributed sum cannot affect model selection.
TIE_TOLERANCE = 1e-9


def current_predictions(log_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest logged row per series, month and model, with non-finite values replaced by null."""
    measures = {name: finite_or_null(name) for name in ("actual", "predicted")}
    valid_df = log_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in PREDICTION_KEY)
    ).withColumns(measures)
    return latest_per_key(
        valid_df, PREDICTION_KEY, LOG_ORDER, keep=[*measures, *extra_columns]
    )


def pairs(predictions_df: DataFrame) -> DataFrame:
    """Return the current predictions that can be evaluated: those with both an actual and a predicted value."""
    return predictions_df.filter("actual IS NOT NULL AND predicted IS NOT NULL")


def filter_test_months(df: DataFrame) -> DataFrame:
    """Return the rows whose month is in the test period."""
    return df.filter(col("month_start") >= SPLITS.test_from)


def collect_ranked_candidates(model_priority: Sequence[str], *columns: str) -> Column:
    """Collect a series' rows, one per model, into an array ordered by ``model_priority``."""
    rank = array_position(lit(list(model_priority)), col("model_name")).alias("rank")
    return sort_array(collect_list(struct(rank, "model_name", *columns)))


def best_candidate(
    candidates_col: str, metric: str = "mae", least_scale: float = 0.0
) -> Column:
    """Return the first ranked candidate whose error is within the tie tolerance of the minimum.

    The tolerance is relative to the minimum error, or to ``least_scale`` if that is greater.
    """
    min_error = array_min(f"{candidates_col}.{metric}")
    threshold = min_error + greatest(min_error, lit(least_scale)) * TIE_TOLERANCE
    return get(
        F.filter(candidates_col, lambda candidate: candidate[metric] <= threshold), 0
    )


def select_best_model(scores_df: DataFrame, model_priority: Sequence[str]) -> DataFrame:
    """Reduce one row per series and model to each series' ``best_model``, its metrics and ``n_models``."""
    metrics = [name for name in scores_df.columns if name not in SERIES_MODEL]
    series_df = scores_df.groupBy(SERIES_KEYS).agg(
        collect_ranked_candidates(model_priority, *metrics).alias("candidates")
    )
    return series_df.withColumn("best", best_candidate("candidates")).selectExpr(
        *SERIES_KEYS,
        "best.model_name AS best_model",
        "bigint(size(candidates)) AS n_models",
        *[f"best.{name}" for name in metrics],
    )


def select_global_champions(predictions_df: DataFrame) -> DataFrame:
    """Select the global model with the lowest test error per series, with its ``mae``, ``accuracy`` and ``n_test``."""
    test_df = filter_test_months(pairs(predictions_df)).filter(
        col("model_name").isin(GLOBAL_MODELS)
    )
    metrics = Errors.over_rows().columns("mae", accuracy="plain_accuracy")
    return select_best_model(
        test_df.groupBy(SERIES_MODEL).agg(*metrics, count("*").alias("n_test")),
        GLOBAL_MODELS,
    )


def select_series_champions(predictions_df: DataFrame) -> DataFrame:
    """Select the per-series model with the lowest error, excluding any with a null prediction for a known actual."""
    eval_df = predictions_df.filter(
        col("model_name").isin(SERIES_MODELS) & isnotnull("actual")
    )
    metrics = Errors.over_rows().columns("mae", "rmse", mape="mape_epsilon")
    scores_df = eval_df.groupBy(SERIES_MODEL).agg(
        *metrics, bool_or(isnull("predicted")).alias("failed")
    )
    return select_best_model(
        scores_df.filter("NOT failed").drop("failed"), SERIES_MODELS
    )


def deduplicate_by_series_key(
    series_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``series_key`` for publishing. On a collision, keep the series whose crop sorts last."""
    return latest_per_key(
        series_df.withColumn("series_key", series_key()),
        ["series_key"],
        ["crop"],
        keep=columns,
    )


def find_series_key_collisions(series_df: DataFrame) -> DataFrame:
    """Return each key shared by multiple series, along with those series (at most one per underscore in the key)."""
    members = sort_array(collect_list(struct(*SERIES_KEYS))).alias("series")
    return (
        series_df.groupBy(series_key().alias("series_key"))
        .agg(members)
        .filter("size(series) > 1")
    )
