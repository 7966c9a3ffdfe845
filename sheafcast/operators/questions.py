"""Skew-resistant joins for request tables in which many rows share the same lookup key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod

from sheafcast.functions.labels import SERIES_KEYS
from sheafcast.operators.broadcasts import fits_broadcast
from sheafcast.runtime import force_sort_merge_join

# Number of salt buckets that the requests for one query are distributed across.
NUM_SALTS = 1024
# Array column holding the distinct salts of the requests for each query.
SALT_MASK_COLUMN = "_salts"


def answer_distinct_queries(
    requests: DataFrame,
    request_id_col: str,
    query_cols: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Evaluate each distinct query once and left-join the results to the requests.

    ``resolve`` receives one row per distinct, non-null combination of ``query_cols``. It must return at
    most one row for each, adding its result columns and preserving :data:`SALT_MASK_COLUMN`.

    Requests are salted by ID, and each result is replicated only to the salts its requests use. This
    spreads hot keys across many tasks without replicating rare ones, and neither side needs to be
    small enough to broadcast.
    """
    salted = requests.withColumn("_salt", pmod(F.hash(request_id_col), lit(NUM_SALTS)))
    queries = (
        salted.dropna(subset=list(query_cols))
        .groupBy(*query_cols)
        .agg(collect_set("_salt").alias(SALT_MASK_COLUMN))
    )
    results = (
        resolve(queries)
        .withColumn("_salt", explode(SALT_MASK_COLUMN))
        .drop(SALT_MASK_COLUMN)
    )
    return salted.join(
        force_sort_merge_join(results), [*query_cols, "_salt"], "left"
    ).drop("_salt")


def salted_lookup(
    requests: DataFrame,
    request_id_col: str,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Left-join requests to ``lookup_df`` using salting. ``lookup_df`` must be unique on ``join_keys``."""
    return answer_distinct_queries(
        requests,
        request_id_col,
        join_keys,
        lambda queries: queries.join(lookup_df, list(join_keys)),
    )


def prune_to_requested_series(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter ``df`` to the requested series if a broadcast semi-join can do so without shuffling it.

    If the requested series keys exceed the broadcast size limit, ``df`` is returned unfiltered
    and the downstream join to the queries drops the unrequested series.
    """
    requested_keys = requests.select(SERIES_KEYS).dropna().distinct()
    return (
        df.join(broadcast(requested_keys), SERIES_KEYS, "left_semi")
        if fits_broadcast(requested_keys)
        else df
    )
