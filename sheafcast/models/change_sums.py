"""Incremental ARIMA(5,1,0) fitting from sufficient statistics.

The model regresses each first difference on the previous five. Least squares only needs the summed cross products
of those six differences, which form the normal equations. New months are added to the sums, and differencing them
requires only the last six values. The *fit* state is therefore a few dozen numbers, regardless of series length:

* ``n_months`` and ``trained_through``: the length and last month of the forward-filled series;
* ``tail``: the most recent values, newest first;
* ``sums``: the upper triangle of the cross-product matrix, with the target difference first.

Aggregation runs in the JVM. Only the solve step, one small matrix per series, runs on Arrow batches.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    get,
    max_by,
    zeroifnull,
    zip_with,
)

from sheafcast.functions.labels import SERIES_KEYS, SERIES_MONTH_KEYS
from sheafcast.operators.windows import add_lags_and_means, fill_calendar
from sheafcast.runtime import force_sort_merge_join

N_LAGS = 5
_TAIL_LENGTH = N_LAGS + 1
_UPPER_TRIANGLE_INDICES = np.triu_indices(N_LAGS + 1)
# Relative tolerances: a sum of squares or eigenvalue below this fraction of the largest is treated as rounding noise.
_NOISE_SQUARES, _NOISE_EIGENVALUE = 1e-24, 1e-13


def extend_fits(fits: DataFrame | None, monthly_df: DataFrame) -> DataFrame:
    """Return the updated fit for each series in ``monthly_df``, which has one ``production`` row per series and month.

    A series already in ``fits`` is updated incrementally, so ``monthly_df`` must contain only its later months.
    For any other series, it must contain the full history.
    """
    monthly_df = monthly_df.select(*SERIES_MONTH_KEYS, "production")
    if fits is None:
        return _aggregate_cross_products(monthly_df)
    tails_df = fits.selectExpr(
        *SERIES_KEYS, "trained_through", "posexplode(tail) AS (age, production)"
    )
    delta_df = _aggregate_cross_products(
        monthly_df.union(
            tails_df.selectExpr(
                *SERIES_KEYS, "add_months(trained_through, -age)", "production"
            )
        )
    )
    previous_df = fits.selectExpr(
        *SERIES_KEYS, "n_months - size(tail) AS n_before", "sums AS sums_before"
    )
    merged_cols = {
        "n_months": col("n_months") + zeroifnull("n_before"),
        "sums": coalesce(
            zip_with("sums_before", "sums", lambda previous, delta: previous + delta),
            "sums",
        ),
    }
    return (
        delta_df.join(force_sort_merge_join(previous_df), SERIES_KEYS, "left")
        .withColumns(merged_cols)
        .select(delta_df.columns)
    )


def with_weights(fits: DataFrame) -> DataFrame:
    """Add the least-squares ``weights`` (most recent lag first) and the unclamped ``next_forecast``.

    Rank-deficient systems use the minimum-norm solution. Both columns are null if the sums have overflowed.
    The forecast is also null while the series has fewer than five differences.
    """
    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every reference to the weights.
    solved_df = fits.withColumn(
        "weights",
        arrow_udf(_solve_weights, "array<double>").asNondeterministic()("sums"),
    )
    next_diff = sum(
        get("weights", lag) * (get("tail", lag) - get("tail", lag + 1))
        for lag in range(N_LAGS)
    )
    return solved_df.withColumn("next_forecast", get("tail", 0) + next_diff)


def solve_min_norm(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solutions for a batch of normal equations ``gram @ weights = targets``.

    Cross products square the data's dynamic range, so one outlier near the end of a series would dominate the other
    lags. Each lag is therefore normalized before estimating the rank, and the null space is projected out afterwards.
    """
    squares = np.diagonal(gram, axis1=1, axis2=2)[:, :, None]
    is_used = squares > _NOISE_SQUARES * squares.max(axis=1, keepdims=True)
    scales = 1 / np.sqrt(np.where(is_used, squares, 1.0))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram * (scales * is_used) * (scales * is_used).mT
    )
    is_determined = (eigenvalues > _NOISE_EIGENVALUE * eigenvalues[:, -1:])[:, None, :]
    determined_vectors = scales * is_used * eigenvectors * is_determined
    null_vectors = scales * is_used * eigenvectors * ~is_determined
    weights = (
        (determined_vectors / np.where(is_determined, eigenvalues[:, None, :], 1.0))
        @ determined_vectors.mT
        @ targets[:, :, None]
    )
    # Unused lags are also in the null space, but their weights are already 0.
    nullity = is_used.sum(axis=1) - is_determined.sum(axis=2)
    null_basis = (
        np.linalg.svd(null_vectors).U * (np.arange(len(gram.T)) < nullity)[:, None, :]
    )
    return (weights - null_basis @ (null_basis.mT @ weights))[:, :, 0]


def _aggregate_cross_products(monthly_df: DataFrame) -> DataFrame:
    """Compute each series' fit state. The first six months lack a full set of lags, so they serve only as predictors."""
    lagged_df = add_lags_and_means(
        fill_calendar(monthly_df), lags=range(_TAIL_LENGTH + 1), windows=()
    )
    diff_sql = "(lag_{} - lag_{})".format
    sum_exprs = [
        f"sum(if(lag_{_TAIL_LENGTH} IS NULL, 0D, {diff_sql(i, i + 1)} * {diff_sql(j, j + 1)}))"
        for i, j in zip(*_UPPER_TRIANGLE_INDICES)
    ]
    tail_cols = [max_by(f"lag_{lag}", "month_start") for lag in range(_TAIL_LENGTH)]
    return lagged_df.groupBy(SERIES_KEYS).agg(
        count("*").alias("n_months"),
        F.max("month_start").alias("trained_through"),
        array_compact(array(*tail_cols)).alias("tail"),
        expr(f"array({', '.join(sum_exprs)}) AS sums"),
    )


def _solve_weights(sums: pa.Array) -> pa.Array:
    upper_triangles = (
        sums.flatten().to_numpy().reshape(len(sums), len(_UPPER_TRIANGLE_INDICES[0]))
    )
    is_finite = np.isfinite(upper_triangles).all(axis=1)
    gram = np.zeros((len(sums), N_LAGS + 1, N_LAGS + 1))
    gram[:, *_UPPER_TRIANGLE_INDICES] = gram.mT[:, *_UPPER_TRIANGLE_INDICES] = np.where(
        is_finite[:, None], upper_triangles, 0.0
    )
    weights = solve_min_norm(gram[:, 1:, 1:], gram[:, 0, 1:])
    offsets = np.arange(len(sums) + 1, dtype=np.int32) * N_LAGS
    return pa.ListArray.from_arrays(offsets, weights.ravel(), mask=pa.array(~is_finite))
