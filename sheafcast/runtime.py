"""Spark session utilities for shared storage, checkpointing, caching and parallelism."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sheafcast.filesystem import get_input_size_bytes, count_input_files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Typical size of a Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20
# File sizes are fetched one at a time, which is too slow above this many files.
_MAX_MEASURED_FILES = 2000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="sheafcast-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path in the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/sheafcast/{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint that preserves partitioning and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Materialize ``rows`` like :func:`checkpoint`, but as Parquet to allow column pruning and predicate pushdown."""
    spark = rows.sparkSession
    path = new_temp_path(spark, purpose)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def held(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. No files are left behind, and lost partitions are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def task_count(spark: SparkSession, n_work_items: int) -> int:
    """Return ``n_work_items``, capped at the number of cores or shuffle partitions, whichever is greater."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        n_work_items, max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    )


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism at :func:`task_count`. By default Spark starts one task per path."""
    original_parallelism = spark.conf.get(_LISTING_TASKS_SETTING)
    spark.conf.set(_LISTING_TASKS_SETTING, task_count(spark, int(original_parallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS_SETTING, original_parallelism)


def spread(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition ``rows`` across all cores before work that is expensive relative to the input size."""
    spark = rows.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, count_input_files(rows)
    )
    return rows.repartition(task_count(spark, target_partitions), *unique_key)


def repartition_in_waves(rows: DataFrame, task_bytes: int) -> DataFrame:
    """Repartition like :func:`spread`, for work with high per-task overhead.

    Uses the fewest full waves of tasks such that each task covers at most ``task_bytes`` of the input files.
    """
    if count_input_files(rows) > _MAX_MEASURED_FILES:
        return spread(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = max(1, math.ceil(get_input_size_bytes(rows) / (n_cores * task_bytes)))
    return rows.repartition(task_count(rows.sparkSession, n_waves * n_cores))


def repartition_small_scan(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition with :func:`spread`, unless the scan already has enough files or bytes to use every core."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if (
        count_input_files(rows) >= n_cores
        or get_input_size_bytes(rows) >= n_cores * _ROW_GROUP_BYTES
    ):
        return rows
    return spread(rows, *unique_key)


def force_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Hint that the next join of ``rows`` should be a sort-merge join.

    Spark estimates sizes from compressed input bytes, so it would otherwise broadcast derived tables
    that are many times larger than the broadcast threshold.
    """
    return rows.hint("merge")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
