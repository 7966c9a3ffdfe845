"""Multi-step forecasting from a saved per-series model, implemented as a Spark SQL fold.

All methods are saved in a common representation. The forecast ``h`` months after ``trained_through`` is the
sum of a linear trend (``intercept``, ``slope``), yearly seasonality (``harmonics``), autoregressive terms
(``ar``) and moving-average terms (``ma``). ``past_values`` and ``past_errors``, both ordered newest first,
initialize the AR and MA terms. Future errors are assumed to be 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_ANGLE = "2 * pi() * (k + 1) * ((month(trained_through) + h - 1) % 12 + 1) / 12"

# The trend, seasonal and MA terms of each step, which don't depend on earlier forecasts.
_KNOWN_PART = f"""
    intercept + slope * h
    + aggregate(
        transform(harmonics, (wave, k) -> wave.sin_weight * sin({_ANGLE}) + wave.cos_weight * cos({_ANGLE})),
        0D, (total, term) -> total + term)
    + aggregate(
        transform(slice(ma, h, size(ma)), (weight, j) -> weight * past_errors[j]),
        0D, (total, term) -> total + term)"""


def forecast_array(horizon_col: str) -> Column:
    """Return each row's forecasts from step 1 through the horizon in ``horizon_col``, in chronological order."""
    return expr(
        f"""
        aggregate(
            transform(sequence(1, greatest(`{horizon_col}`, 1)), h -> {_KNOWN_PART}),
            past_values,
            (earlier, known) -> concat(
                array(aggregate(
                    transform(ar, (weight, i) -> weight * earlier[i]), known, (total, term) -> total + term)),
                earlier),
            newest_first -> reverse(slice(newest_first, 1, greatest(`{horizon_col}`, 0))))"""
    )
