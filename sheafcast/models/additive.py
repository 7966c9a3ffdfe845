"""Additive model with a piecewise linear trend and yearly seasonality, fitted in batches (Taylor and Letham, 2018).

Changepoints are evenly spaced over the first 80% of a series. A Laplace prior keeps most slope
changes at zero; the MAP estimate is computed by iteratively reweighted ridge regression. When a
series is too short to separate trend from seasonality, the priors resolve the ambiguity.
"""

from collections.abc import Sequence

import numpy as np

from sheafcast.models.forecaster import Forecaster

MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
# Six harmonics can represent any 12-month seasonal pattern.
HARMONICS = np.arange(1, 7)
# Prior scales assume values scaled to a magnitude of at most 1 and a time axis of unit length.
CHANGEPOINT_PRIOR_SCALE = 0.05
TREND_PRIOR_SCALE = 5.0
SEASONALITY_PRIOR_SCALE = 10.0

_ITERATIONS = 12


def fit_additive(
    batch: Sequence[np.ndarray], last_months: np.ndarray
) -> list[Forecaster]:
    """Fit the additive model to each series; ``last_months`` holds the month (1-12) of each series' last value."""
    lengths = np.array([len(values) for values in batch])
    fits = {}
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        values = np.stack([batch[idx] for idx in indices])
        design = _build_design_matrix(length)
        # Center on the last value so that a constant series stays exactly constant.
        last = values[:, -1:]
        scale = np.maximum(np.abs(values).max(axis=1, keepdims=True), 1e-300)
        weights = _fit_map_weights(design, (values - last) / scale) * scale
        for idx, coefs, centered in zip(indices, weights, values - last):
            # Shift the phase: the design matrix counts months from the series' end, saved harmonics from January.
            fourier_coefs = (coefs[2:8] + 1j * coefs[8:14]) * np.exp(
                -2j * np.pi * HARMONICS * last_months[idx] / 12
            )
            fits[idx] = Forecaster(
                intercept=batch[idx][-1] + coefs[0],
                slope=coefs[1] / length,
                harmonics=list(zip(fourier_coefs.real, fourier_coefs.imag)),
                errors=centered - design @ coefs,
            )
    return [fits[idx] for idx in range(len(batch))]


def _build_design_matrix(length: int) -> np.ndarray:
    """Build the design matrix: final level, final slope, six sines, six cosines and one hinge term per changepoint."""
    months = np.arange(1 - length, 1)
    angles = 2 * np.pi * np.outer(months, HARMONICS) / 12
    time = months / length
    changepoints = np.linspace(
        -1, CHANGEPOINT_RANGE - 1, min(MAX_CHANGEPOINTS, length // 12) + 1
    )[1:]
    hinge_terms = np.maximum(changepoints - time[:, None], 0)
    return np.column_stack(
        [np.ones(length), time, np.sin(angles), np.cos(angles), hinge_terms]
    )


def _fit_map_weights(design: np.ndarray, series: np.ndarray) -> np.ndarray:
    length, n_columns = design.shape
    gram = design.T @ design
    series = series[:, :, None]
    moments = design.T @ series
    prior_variances = (
        np.array(
            [TREND_PRIOR_SCALE] * 2
            + [SEASONALITY_PRIOR_SCALE] * 12
            + [CHANGEPOINT_PRIOR_SCALE] * (n_columns - 14)
        )
        ** 2
    )
    prior_variances = np.tile(prior_variances, (len(series), 1))
    noise_variance = series.var(axis=1)
    for _ in range(_ITERATIONS):
        ridge = (noise_variance + 1e-8) / prior_variances
        weights = np.linalg.solve(gram + ridge[:, :, None] * np.eye(n_columns), moments)
        noise_variance = ((series - design @ weights) ** 2).sum(axis=1) / length
        prior_variances[:, 14:] = CHANGEPOINT_PRIOR_SCALE * (
            np.abs(weights[:, 14:, 0]) + 1e-6
        )
    return weights[:, :, 0]
