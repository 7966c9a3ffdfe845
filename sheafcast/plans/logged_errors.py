"""Jobs that evaluate models from the prediction log. If a month was rescored, only its latest record is used.

Jobs that also read the feed accept a ``log_dir``, for a log stored outside the data folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from sheafcast.functions.errors import Errors, scaled_error, twelfth_difference_scale
from sheafcast.functions.labels import (
    PREDICTION_COLUMNS,
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
)
from sheafcast.functions.months import SPLITS
from sheafcast.operators.champions import (
    PREDICTION_KEY,
    SERIES_MODEL,
    current_predictions,
    filter_test_months,
    pairs,
)
from sheafcast.operators.ordering import approx_quantiles
from sheafcast.operators.panel import monthly_history
from sheafcast.operators.windows import add_differences, fill_calendar
from sheafcast.runtime import force_sort_merge_join
from sheafcast.sources.tables import read_table


def prediction_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and both MAPE variants over test months for every series and model."""
    return (
        filter_test_months(_load_prediction_pairs(spark, data_dir))
        .groupBy(SERIES_MODEL)
        .agg(
            count("*").alias("n_pairs"),
            count_if(col("actual") != 0).alias("n_nonzero"),
            *Errors.over_rows().columns("mae", "rmse", "mape_masked", "mape_epsilon"),
        )
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy as a percentage per series and model, with a more lenient formula for low-volume series."""
    metrics = Errors.over_rows().columns(
        "mean_actual", "mae", "plain_accuracy", "low_volume", "volume_accuracy"
    )
    return (
        filter_test_months(_load_prediction_pairs(spark, data_dir))
        .groupBy(SERIES_MODEL)
        .agg(*metrics)
    )


def scaled_errors(
    spark: SparkSession, data_dir: str, *, log_dir: str | None = None
) -> DataFrame:
    """Compute each model's test MASE per series, so that errors are comparable across small and large series.

    The three scales are the mean absolute month-over-month and year-over-year changes before the test period,
    and the mean absolute twelfth-order difference of the test actuals.
    """
    scores = (
        filter_test_months(_load_prediction_pairs(spark, log_dir or data_dir))
        .groupBy(SERIES_MODEL)
        .agg(
            Errors.over_rows().mae().alias("mae"),
            sort_array(collect_list(struct("month_start", "actual")))["actual"].alias(
                "actuals"
            ),
        )
    )
    filled = fill_calendar(
        monthly_history(read_table(spark, data_dir, "monthly_harvest"))
    )
    mean_changes = (
        add_differences(filled.filter(col("month_start") < SPLITS.test_from))
        .groupBy(SERIES_KEYS)
        .agg(
            avg(F.abs("diff_1")).alias("monthly_change"),
            avg(F.abs("diff_period")).alias("yearly_change"),
        )
    )
    scale_by_metric = {
        "mase_naive": "monthly_change",
        "mase_seasonal": "yearly_change",
        "mase_order_12": "twelfth_difference",
    }
    scores_with_scales = scores.withColumn(
        "twelfth_difference", twelfth_difference_scale("actuals")
    ).join(mean_changes, SERIES_KEYS, "left")
    mase_columns = [
        scaled_error("mae", col(scale)).alias(name)
        for name, scale in scale_by_metric.items()
    ]
    return scores_with_scales.select(*SERIES_MODEL, "mae", *mase_columns)


def errors_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's errors across all series by train, validation and test split, to detect overfitting."""
    return (
        _load_prediction_pairs(spark, data_dir)
        .groupBy("model_name", SPLITS.of().alias("split"))
        .agg(
            count("*").alias("n_pairs"),
            count_distinct(*SERIES_KEYS).alias("n_series"),
            *Errors.over_rows().columns("mae", "rmse", mape="mape_masked"),
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and the maximum of absolute error per model and split, since large series skew the mean."""
    errors = _load_prediction_pairs(spark, data_dir).withColumn(
        "error", expr("abs(actual - predicted)")
    )
    return errors.groupBy("model_name", SPLITS.of().alias("split")).agg(
        count("*").alias("n_pairs"),
        F.max("error").alias("max_error"),
        *approx_quantiles("error"),
    )


def align_predictions(
    spark: SparkSession, data_dir: str, *, log_dir: str | None = None
) -> DataFrame:
    """Pivot logged predictions by model and join them to the current history of every logged series, for charts."""
    prediction_log = read_table(spark, log_dir or data_dir, "prediction_log")
    pivot_columns = [
        F.max(when(col("model_name") == name, col("predicted"))).alias(column)
        for name, column in PREDICTION_COLUMNS.items()
    ]
    pivoted = (
        current_predictions(prediction_log)
        .groupBy(SERIES_MONTH_KEYS)
        .agg(*pivot_columns)
    )
    logged_series = (
        prediction_log.dropna(subset=PREDICTION_KEY).select(SERIES_KEYS).distinct()
    )
    history = monthly_history(read_table(spark, data_dir, "monthly_harvest")).join(
        logged_series, SERIES_KEYS, "left_semi"
    )
    return history.join(force_sort_merge_join(pivoted), SERIES_MONTH_KEYS, "left")


def _load_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs(current_predictions(read_table(spark, data_dir, "prediction_log")))
