"""Deduplication by key, keeping the latest or earliest row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row per key by ``order_by``, with the key and the ``keep`` columns (default: all).

    Uses an aggregate rather than a window, so each task shuffles only one row per key, regardless of
    how many duplicates and revisions the key has.
    """
    return _select_one_per_key(max_by, df, key, order_by, keep)


def earliest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``. See :func:`latest_per_key`."""
    return _select_one_per_key(min_by, df, key, order_by, keep)


def _select_one_per_key(agg_func, df, key, order_by, keep) -> DataFrame:
    value_columns = [name for name in keep or df.columns if name not in key]
    deduped_df = df.groupBy(*key).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_winner")
    )
    return deduped_df.select(*key, "_winner.*")
