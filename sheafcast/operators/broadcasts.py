"""Broadcast joins based on measured size. Spark's estimate, from compressed input bytes, can be far too low."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from sheafcast.runtime import force_sort_merge_join

BROADCAST_SETTING = "spark.sheafcast.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ENTRY_BYTES = 32
# A Bloom filter has at most this many 64-bit words, and each key sets three bits of one word.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_FILTER_BIT_SHIFTS = (40, 46, 52)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes: ``spark.sheafcast.broadcastBytes``, 32 MB by default."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def within_broadcast_limit(spark: SparkSession) -> Column:
    """Return an aggregate expression that checks whether the total row size is within :func:`broadcast_limit`."""
    row_bytes = octet_length(to_json(struct("*"))).cast("long") + _ENTRY_BYTES
    return zeroifnull(F.sum(row_bytes)) <= broadcast_limit(spark)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` is small enough to broadcast. This scans it, so it should be cheap to read twice."""
    return df.agg(within_broadcast_limit(df.sparkSession)).first()[0]


def broadcast_if(should_broadcast: bool, df: DataFrame) -> DataFrame:
    """Hint a broadcast join for ``df`` if ``should_broadcast`` is true, and a sort-merge join otherwise."""
    return broadcast(df) if should_broadcast else force_sort_merge_join(df)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, avoiding a shuffle if the keys can be broadcast."""
    return df.join(
        broadcast_if(fits_broadcast(keys_df), keys_df), keys_df.columns, "left_semi"
    ).select(df.columns)


def bloom_filter_by_keys(
    df: DataFrame, keys_df: DataFrame, n_words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return all rows of ``df`` that match ``keys_df``, plus some false positives, without shuffling ``df``.

    Broadcasts a Bloom filter of at most ``n_words`` rows, regardless of the number of keys. More keys
    only raise the false positive rate: with the default size, it is about 5% at ten million keys.
    """

    def build_hash_columns(source_df: DataFrame) -> dict[str, Column]:
        key_hash = xxhash64(
            *[source_df[field.name].cast(field.dataType) for field in keys_df.schema]
        )
        # shiftleft uses only the lowest six bits of the shift distance, so the positions need no masking.
        positions = [
            shiftrightunsigned(key_hash, shift).cast("int")
            for shift in _BLOOM_FILTER_BIT_SHIFTS
        ]
        masks = [
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in positions
        ]
        return {
            "_word": pmod(key_hash, lit(n_words)),
            "_bits": reduce(lambda acc, x: acc.bitwiseOR(x), masks),
        }

    bloom_df = (
        keys_df.withColumns(build_hash_columns(keys_df))
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set_bits"))
    )
    probed_df = df.withColumns(build_hash_columns(df)).join(
        broadcast(bloom_df), "_word"
    )
    return probed_df.filter("_bits & _set_bits = _bits").drop(
        "_word", "_bits", "_set_bits"
    )
