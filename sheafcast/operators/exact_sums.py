"""Exact sums of doubles that support adding and retracting values without rounding error.

Each value is encoded as a scale (a power of 256) and an integer number of units at that scale. The units of each
scale are summed as decimals, so nothing is rounded until the sum is finalized. The result is therefore independent
of summation order, and retracting a very large value preserves the small ones. A sum stores one partial sum per
scale in use: usually about five, and never more than 257.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
)

_SCALE_BITS = 8
# With this many units per scale, every double is an integer number of units, and that integer fits in a long.
_UNITS = 2.0**53
_LEAST_SCALE = -128
_GREATEST_SCALE = 127
_INFINITE_SCALE = 128


def to_partial_sums(
    df: DataFrame, key: Sequence[str], sign: Column | int = 1, **terms: Column
) -> DataFrame:
    """Encode each row's terms as partial sums in a ``parts`` column, to add (``sign`` 1) or retract (-1) for its key.

    A term must be finite, positive infinity or null. Nulls contribute nothing.
    """
    parts = [
        _encode_term(name, term.cast("double"), sign) for name, term in terms.items()
    ]
    return df.select(*key, array(*parts).alias("parts"))


def merge_partial_sums(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge the ``parts`` of each key, whether they come from :func:`to_partial_sums` or from an earlier merge."""
    parts_df = df.select(*key, inline("parts"))
    summed_df = parts_df.groupBy(*key, "term", "scale").agg(
        F.sum("units").alias("units")
    )
    nonzero_part = when(col("units") != 0, struct("term", "scale", "units"))
    return summed_df.groupBy(*key).agg(
        sort_array(collect_list(nonzero_part)).alias("parts")
    )


def finalize_sum(term: str) -> Column:
    """Return the sum for ``term`` in ``parts`` as a double, or 0 if it has no partial sums."""
    parts = F.filter("parts", lambda part: part["term"] == term)
    values = transform(
        parts,
        lambda part: part["units"].cast("double")
        / _UNITS
        * _scale_factor(part["scale"]),
    )
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _encode_term(name: str, value: Column, sign: Column | int) -> Column:
    unclamped_scale = floor(log2(F.abs(value)) / _SCALE_BITS)
    scale = least(greatest(unclamped_scale, lit(_LEAST_SCALE)), lit(_GREATEST_SCALE))
    units = (value / _scale_factor(scale) * _UNITS).cast("long")
    is_infinite = value == math.inf
    return struct(
        lit(name).alias("term"),
        when(is_infinite, _INFINITE_SCALE).otherwise(scale).cast("int").alias("scale"),
        (when(is_infinite, 1).otherwise(units) * sign)
        .cast("decimal(38, 0)")
        .alias("units"),
    )


def _scale_factor(scale: Column) -> Column:
    return F.pow(lit(2.0), scale * _SCALE_BITS)
