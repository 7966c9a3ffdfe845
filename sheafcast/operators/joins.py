"""Salted joins for skewed keys.

Each row gets one of 64 salts, hashed from a column that varies within a key, usually its id. The other
side's row is replicated only for the salts that occur with its key, so rare keys add no overhead. Both sides
use plain shuffles, which lets adaptive query execution split a salted partition further if it is still too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sheafcast.operators.broadcasts import fits_broadcast
from sheafcast.runtime import force_sort_merge_join

_SALT, _SALTS = "_salt", "_salts"


def salt_bitmask(salt_by: Column | str) -> Column:
    """Aggregate the salts of a group's rows into the bitmask that :func:`join_salted` requires."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(salt_by))
    ).alias(_SALTS)


def join_salted(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` on salted keys with its per-group aggregates, which must include :func:`salt_bitmask`."""
    single_salt = array(bit_count(col(_SALTS) - 1))
    all_salts = F.filter(
        sequence(lit(0), lit(63)), lambda salt: getbit(_SALTS, salt) == 1
    )
    salts = when((bit_count(_SALTS) == 1) & (col(_SALTS) > 0), single_salt).otherwise(
        all_salts
    )
    salted_df = summary_df.withColumn(_SALT, explode(salts)).drop(_SALTS)
    return (
        df.withColumn(_SALT, _salt(salt_by))
        .join(force_sort_merge_join(salted_df), [*keys, _SALT], how)
        .drop(_SALT)
    )


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function, and drop the groups that fail ``having``."""
    summary_df = df.groupBy(*keys).agg(
        salt_bitmask(salt_by), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_salted(
        df, summary_df if having is None else summary_df.filter(having), keys, salt_by
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` with a lookup table, which is scanned to measure its size and should be cheap to read twice.

    A table of up to ``spark.sheafcast.broadcastBytes`` (32 MB by default) is broadcast to avoid
    shuffling ``df``. A larger one falls back to a salted join with the same result.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df.drop(_SALTS)), list(keys), how)
    if _SALTS not in lookup_df.columns:
        lookup_df = lookup_df.join(
            force_sort_merge_join(df.groupBy(*keys).agg(salt_bitmask(salt_by))),
            list(keys),
        )
    return join_salted(df, lookup_df, keys, salt_by, how)


def _salt(salt_by: Column | str) -> Column:
    return pmod(xxhash64(salt_by), lit(64)).cast("int")
