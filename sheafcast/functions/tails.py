"""Lag and rolling-mean features from an array of a series' most recent values, ordered oldest first."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, least, lit, try_element_at, when

# Lag offsets and rolling window sizes, in rows, for the global models' features.
LAGS = (1, 2, 3, 6, 12)
WINDOWS = (3, 6, 12)
TAIL_LENGTH = max(*LAGS, *WINDOWS)

LAG_COLUMNS = [f"lag_{offset}" for offset in LAGS]
MEAN_COLUMNS = [f"mean_{window_size}" for window_size in WINDOWS]


def take_last(values: Column | str, count: int) -> Column:
    """Return the last ``count`` elements of a non-empty array, or all of them if there are fewer."""
    return F.slice(values, -least(F.size(values), lit(count)), count)


def lag_features(
    values: Column | str, whole_windows_only: bool = False
) -> dict[str, Column]:
    """Build the lag and rolling-mean features for the month after the last value.

    Lags beyond the available history are 0. The mean of a partial window uses the available values,
    or is 0 with ``whole_windows_only``, as one-shot forecasts expect.
    """
    zero, size = lit(0.0), F.size(values)
    features = {
        f"lag_{offset}": coalesce(try_element_at(values, lit(-offset)), zero)
        for offset in LAGS
    }
    for window_size in WINDOWS:
        window = take_last(values, window_size)
        mean = aggregate(window, zero, lambda acc, x: acc + x) / F.size(window)
        features[f"mean_{window_size}"] = (
            when(size < window_size, zero).otherwise(mean)
            if whole_windows_only
            else mean
        )
    return features
