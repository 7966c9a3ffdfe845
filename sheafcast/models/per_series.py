"""Fit one forecaster per series.

Spark builds one row per series, splits it into training and test months, repartitions the rows
across the cluster, and then generates and scores the forecasts. Only parameter estimation runs
in NumPy, on one batch of series at a time within each task.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    month,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sheafcast.functions.labels import ADDITIVE, ARIMA, SARIMA
from sheafcast.functions.months import SPLITS, month_diff
from sheafcast.functions.projection import forecast_array
from sheafcast.models.additive import fit_additive
from sheafcast.models.arima import fit_changes_regression, fit_fixed_order, search_order
from sheafcast.models.forecaster import Forecaster, Order
from sheafcast.operators.series import HOLDOUT_MONTHS, MIN_MONTHS
from sheafcast.runtime import repartition_in_waves
from sheafcast.sources.schemas import FORECASTER_FIELDS

# A fit method takes a batch of training series and the month number of each series' last value.
FitMethod = Callable[[Sequence[np.ndarray], np.ndarray], list[Forecaster]]

# Limits the working memory of a fit, which is roughly a dozen times the size of its input series.
_BATCH_SERIES = 2048
# Each batch costs thousands of NumPy calls regardless of its size, so give each task enough input for full batches.
_TASK_INPUT_BYTES = 32 << 20


def make_fixed_order_method(order: Order) -> FitMethod:
    """Return a method that fits the same seasonal ARIMA order to every series."""
    if order == Order(order.order_p, 1):
        return lambda batch, _: fit_changes_regression(batch, order.order_p)
    return lambda batch, _: fit_fixed_order(batch, order)


# Candidate methods for model selection, methods refitted for reports, and simple benchmark methods.
AUTOMATIC_METHODS: dict[str, FitMethod] = {
    ARIMA: lambda batch, _: search_order(batch, seasonal=False),
    SARIMA: lambda batch, _: search_order(batch, seasonal=True),
    ADDITIVE: fit_additive,
}
REPORT_METHODS = {
    ARIMA: make_fixed_order_method(Order(5, 1, 0)),
    SARIMA: make_fixed_order_method(Order(1, 1, 1, 1, 1, 1)),
}
BENCHMARK_METHODS = {
    ARIMA: make_fixed_order_method(Order(1, 1, 1)),
    SARIMA: make_fixed_order_method(Order(0, 1, 1, 0, 1, 0)),
}


def hold_out_last_months(
    series_df: DataFrame, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Hold out the last months of each regular series with at least two years of data and one year before the holdout.

    Like :func:`split_at_date`, this adds ``train``, ``actuals``, ``n_train`` and ``trained_through``.
    """
    if holdout_months < 1:
        raise ValueError("The holdout must be at least one month long.")
    eligible_df = series_df.where(
        col("n_months") >= max(MIN_MONTHS, holdout_months + 12)
    )
    return _split_train_test(eligible_df, col("n_months") - holdout_months)


def split_at_date(
    series_df: DataFrame,
    first_test_month: Column | date = SPLITS.test_from,
    min_train: int = MIN_MONTHS,
) -> DataFrame:
    """Split each regular series at a date, keeping those with at least ``min_train`` training months."""
    n_train = greatest(
        lit(0), least("n_months", month_diff("first_month", lit(first_test_month)))
    )
    return _split_train_test(series_df.where(n_train >= min_train), n_train)


def fit_all_methods(split_df: DataFrame, methods: Mapping[str, FitMethod]) -> DataFrame:
    """Fit every method to every split series by calling :func:`fit_by_model_name` on one row per series and method."""
    return fit_by_model_name(
        split_df.withColumn("model_name", explode(lit(list(methods)))), methods
    )


def fit_by_model_name(
    split_df: DataFrame, methods: Mapping[str, FitMethod]
) -> DataFrame:
    """Fit the method selected by each row's ``model_name`` to its ``train`` values.

    Adds the :class:`Forecaster` fields and ``forecasts``, with one forecast per value in ``actuals``.
    These are null if ``train`` is null or the fit failed; a failure never affects other rows.
    """
    orders_ddl = ", ".join(f"{name}: int" for name in Order._fields)
    fit_schema = StructType.fromDDL(
        f"{FORECASTER_FIELDS}, orders struct<{orders_ddl}>, errors array<double>"
    )
    arrow_type = to_arrow_type(fit_schema)

    @arrow_udf(fit_schema)
    def fit_forecasters(
        model_names: pa.Array, train_series: pa.Array, last_months: pa.Array
    ) -> pa.Array:
        names, series, months = (
            array.to_numpy(zero_copy_only=False)
            for array in (model_names, train_series, last_months)
        )
        fits = {}
        for name, method in methods.items():
            indices = np.flatnonzero(
                (names == name) & train_series.is_valid().to_numpy(zero_copy_only=False)
            )
            # Sort by length: methods vectorize over series of similar length, so a mixed batch would fragment.
            indices = indices[
                np.argsort([len(values) for values in series[indices]], kind="stable")
            ]
            for start in range(0, len(indices), _BATCH_SERIES):
                batch_indices = indices[start : start + _BATCH_SERIES]
                fits.update(
                    zip(
                        batch_indices,
                        fit_or_none(
                            method, series[batch_indices], months[batch_indices]
                        ),
                    )
                )
        return pa.array([fits.get(idx) for idx in range(len(names))], arrow_type)

    # Mark the UDF nondeterministic so that Spark does not inline it into downstream filters and fit twice.
    fit_col = fit_forecasters.asNondeterministic()(
        "model_name", "train", month("trained_through")
    )
    sorted_df = repartition_in_waves(split_df, _TASK_INPUT_BYTES).sortWithinPartitions(
        "model_name", size("train")
    )
    fitted_df = sorted_df.withColumn("_fit", fit_col).select("*", "_fit.*").drop("_fit")
    return fitted_df.withColumn("forecasts", forecast_array("n_test"))


def fit_or_none(
    method: FitMethod, series: Sequence[np.ndarray], last_months: np.ndarray
) -> list[Forecaster | None]:
    """Fit a batch of series, returning None for each one whose fit fails or contains non-finite values."""
    try:
        with np.errstate(all="ignore"):
            fits = method(series, last_months)
    except (ArithmeticError, IndexError, ValueError):
        if len(series) == 1:
            return [None]
        halves = slice(len(series) // 2), slice(len(series) // 2, None)
        return [
            fit
            for half in halves
            for fit in fit_or_none(method, series[half], last_months[half])
        ]
    return [fit if _is_finite(fit) else None for fit in fits]


def explode_test_months(fitted_df: DataFrame) -> DataFrame:
    """Return one row per fit and test month, with ``step``, ``month_start``, ``production`` and ``forecast``."""
    return fitted_df.selectExpr(
        "*", "posexplode(actuals) AS (position, production)"
    ).selectExpr(
        "* EXCEPT (position)",
        "position + 1 AS step",
        "add_months(trained_through, position + 1) AS month_start",
        "get(forecasts, position) AS forecast",
    )


def explode_all_months(fitted_df: DataFrame) -> DataFrame:
    """Return one row per fit and month, with a zero-based ``position``, ``month_start`` and ``production``.

    ``predicted`` is the one-step-ahead fitted value where ``is_train`` is true, and the forecast otherwise.
    """
    monthly_df = fitted_df.selectExpr(
        "*", "posexplode(concat(train, actuals)) AS (position, production)"
    )
    return monthly_df.selectExpr(
        "*",
        "add_months(first_month, position) AS month_start",
        "position < n_train AS is_train",
        "if(position < n_train, production - get(errors, position), get(forecasts, position - n_train)) AS predicted",
    )


def explode_chart_months(fitted_df: DataFrame) -> DataFrame:
    """Apply :func:`explode_all_months` to ARIMA fits, setting ``predicted`` to null during the warm-up period."""
    n_warmup = expr("orders.order_p + orders.order_d + 12 * orders.season_d")
    return explode_all_months(fitted_df).withColumn(
        "predicted", when(col("position") >= n_warmup, col("predicted"))
    )


def _split_train_test(series_df: DataFrame, n_train: Column) -> DataFrame:
    return series_df.withColumn("n_train", n_train).selectExpr(
        "* EXCEPT (`values`)",
        "n_months - n_train AS n_test",
        "slice(`values`, 1, n_train) AS train",
        "slice(`values`, n_train + 1, n_months) AS actuals",
        "add_months(first_month, n_train - 1) AS trained_through",
    )


def _is_finite(fit: Forecaster) -> bool:
    return all(np.isfinite(values).all() for values in fit._replace(orders=()))
