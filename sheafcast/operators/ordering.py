"""Global sorting, row numbers and quantiles without moving a table or a group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
)

from sheafcast.runtime import checkpoint

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000
_MAX_ID = 2**63 - 1


def sort_with_salt(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort like ``orderBy``, salting with the source partition id so that equal sort keys can span partitions."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive row numbers, beginning at ``start``, as ``output_col``.

    Each range partition is numbered independently. Only one count per partition is collected to the
    driver, to compute the partition offsets.
    """
    sorted_df = checkpoint(
        sort_with_salt(df, *order_by).withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    sizes = sorted(
        sorted_df.groupBy("_range")
        .agg(count("*").alias("size"), F.min("_id").alias("first_id"))
        .collect()
    )
    offsets = [0] * (sizes[-1]["_range"] + 1 if sizes else 1)
    for (index, _, first_id), partition_start in zip(
        sizes, accumulate((row.size for row in sizes), initial=start)
    ):
        offsets[index] = partition_start - first_id
    index = expr(f"_id + array({', '.join(map(str, offsets))})[_range]")
    return sorted_df.select(index.alias(output_col), "*").drop("_range", "_id")


def add_staged_row_numbers(
    staged_df: DataFrame, output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers, beginning at ``start``, to a Parquet scan in file order.

    The data is not sorted or materialized again; only one count per file is collected.
    """
    indexed_df = staged_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    row_counts = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    offsets = list(accumulate(row_counts.values(), initial=start))[:-1]
    file_offsets = pa.table(
        {
            "_file": pa.array(list(row_counts), pa.string()),
            "_begin": pa.array(offsets, pa.int64()),
        }
    )
    joined_df = indexed_df.join(
        broadcast(staged_df.sparkSession.createDataFrame(file_offsets)), "_file"
    )
    return joined_df.select(
        (col("_begin") + col("_index")).alias(output_col), *staged_df.columns
    )


def find_unused_id_range(df: DataFrame, id_col: str, n_ids: int) -> int:
    """Return the start of a range of ``n_ids`` consecutive positive ids that are unused in ``id_col``.

    The range starts after the maximum id. If that would overflow, the first free block of that size is used.
    """
    (max_id,) = df.agg(greatest(F.max(id_col), lit(0))).first()
    if max_id + n_ids <= _MAX_ID:
        return max_id + 1
    used_blocks_df = (
        df.filter(col(id_col) > 0)
        .select(expr(f"(`{id_col}` - 1) div {n_ids}").alias("block"))
        .distinct()
    )
    candidates_df = used_blocks_df.select(col("block") + 1).union(
        df.sparkSession.range(1)
    )
    (free_block,) = (
        candidates_df.subtract(used_blocks_df).toDF("block").agg(F.min("block")).first()
    )
    return free_block * n_ids + 1


def exact_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, averaging the middle two for an even count.

    Spark's ``median`` holds a whole group in memory. This instead numbers the rows with a distributed
    sort and selects the middle ones by row number.
    """
    numbered_df = add_row_numbers(
        df.filter(isnotnull(value_col)).select(group_col, value_col),
        [group_col, value_col],
        "_number",
    )
    midpoint = (F.min("_number") + F.max("_number")) / 2
    midpoints_df = numbered_df.groupBy(group_col).agg(
        array(floor(midpoint), ceil(midpoint)).alias("_numbers")
    )
    positions_df = midpoints_df.select(explode("_numbers").alias("_number"))
    return (
        numbered_df.join(positions_df, "_number", "left_semi")
        .groupBy(group_col)
        .agg(avg(value_col).alias(output_col))
    )


def approx_quantiles(
    column: Column | str, percentiles: Sequence[int] = (50, 90, 99)
) -> list[Column]:
    """Return aggregate expressions ``p50``, ``p90`` and so on, which share one mergeable sketch of bounded size."""
    sketch = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    return [
        sketch[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
