"""Forecast error metrics, defined once for both grouped rows and array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    avg,
    coalesce,
    col,
    get,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

# Added to the denominator in the MAPE variant that includes zero actuals.
MAPE_EPSILON = 1e-8
# A series with a mean below this many tonnes is low-volume; its accuracy uses a 5 t smoothing term.
LOW_VOLUME_TONNES = 10.0
LOW_VOLUME_SMOOTHING = 5.0
# Scales below this threshold are floating-point noise and must not be used to scale errors.
MIN_SCALE = 1e-6

ErrorTerm = Callable[[Column, Column], Column]


class Errors:
    """Builds error metrics from a function that averages a term of (actual, predicted), ignoring nulls."""

    def __init__(self, mean_fn: Callable[[ErrorTerm], Column]):
        self._mean = mean_fn

    @classmethod
    def over_rows(
        cls, actual_col: str = "actual", predicted_col: str = "predicted"
    ) -> "Errors":
        """Build metrics as aggregate expressions, for use in ``groupBy(...).agg``."""
        cols = col(actual_col), col(predicted_col)
        return cls(lambda term: avg(term(*cols)))

    @classmethod
    def over_arrays(
        cls, actual_col: str = "actuals", predicted_col: str = "forecasts"
    ) -> "Errors":
        """Build metrics over two array columns of equal length. Metrics are null if either array is null."""

        def mean(term: ErrorTerm) -> Column:
            terms = array_compact(zip_with(actual_col, predicted_col, term))
            return try_divide(
                aggregate(terms, lit(0.0), lambda acc, x: acc + x), size(terms)
            )

        return cls(mean)

    def columns(self, *metrics: str, **aliases: str) -> list[Column]:
        """Return ``metrics`` under their own names, followed by those aliased as ``column_name="metric"``."""
        metric_by_alias = {metric: metric for metric in metrics} | aliases
        return [
            getattr(self, metric)().alias(alias)
            for alias, metric in metric_by_alias.items()
        ]

    def mean_actual(self) -> Column:
        """Return the mean of the actual values."""
        return self._mean(lambda actual, _: actual)

    def mae(self) -> Column:
        """Return the mean absolute error."""
        return self._mean(lambda actual, predicted: F.abs(actual - predicted))

    def rmse(self) -> Column:
        """Return the root mean squared error."""
        return sqrt(self._mean(lambda actual, predicted: F.pow(actual - predicted, 2)))

    def mape_masked(self) -> Column:
        """Return the mean absolute percentage error (MAPE) over non-zero actuals, or 0 if all actuals are zero."""
        relative_error = self._mean(
            lambda actual, predicted: F.abs(try_divide(actual - predicted, actual))
        )
        return when(self.mae().isNotNull(), coalesce(relative_error * 100, lit(0.0)))

    def mape_epsilon(self) -> Column:
        """Return the MAPE over all actuals. Zero actuals inflate it, and any zero denominator makes it null."""
        zero_denominator_rate = self._mean(
            lambda actual, _: (actual == -MAPE_EPSILON).cast("double")
        )
        relative_error = self._mean(
            lambda actual, predicted: F.abs(
                try_divide(actual - predicted, actual + MAPE_EPSILON)
            )
        )
        return when(zero_denominator_rate == 0, relative_error * 100)

    def plain_accuracy(self) -> Column:
        """Return 100 minus the masked MAPE, clipped at 0."""
        return _clip_at_zero(100 - self.mape_masked())

    def low_volume(self) -> Column:
        """Return whether the series' volume is too low for percentage errors to be meaningful."""
        return self.mean_actual() < LOW_VOLUME_TONNES

    def volume_accuracy(self) -> Column:
        """Return :meth:`plain_accuracy`, except that low-volume series are scored on their MAE in tonnes."""
        relative_error = try_divide(
            self.mae(), self.mean_actual() + LOW_VOLUME_SMOOTHING
        )
        return when(
            self.low_volume(), _clip_at_zero(100 * (1 - relative_error))
        ).otherwise(self.plain_accuracy())


def twelfth_difference_scale(actuals_col: str) -> Column:
    """Return the mean absolute twelfth-order difference of an array, or 1 if no values remain after differencing."""

    def difference(values: Column, _: Column) -> Column:
        return array_compact(transform(values, lambda x, i: get(values, i + 1) - x))

    def mean_abs(values: Column) -> Column:
        return try_divide(
            aggregate(values, lit(0.0), lambda acc, x: acc + F.abs(x)), size(values)
        )

    scale = aggregate(
        array_repeat(lit(0), 12),
        col(actuals_col).cast("array<double>"),
        difference,
        mean_abs,
    )
    return coalesce(scale, lit(1.0))


def scaled_error(mae: Column | str, scale: Column) -> Column:
    """Divide the MAE by the series' scale. Return null if the scale is below ``MIN_SCALE``."""
    return try_divide(mae, when(scale >= MIN_SCALE, scale))


def _clip_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)
