"""Merge a source table's files into a target table in micro-batches.

Rows can arrive years late and must still be applied, so no watermark could bound a state store.
These streams use the target table as their state instead. Every merge function is idempotent, so
replaying a micro-batch after a failure does not apply any change twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sheafcast.sources.store import Table
from sheafcast.sources.tables import read_stream


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval. If ``poll_seconds`` is 0, the stream processes available data and stops."""

    files_per_batch: int = 1000
    poll_seconds: int = 0


def merge_new_files(
    target: Table,
    data_dir: str,
    source: str,
    merge_fn: Callable[[DataFrame], None],
    config: TriggerConfig,
) -> DataFrame:
    """Merge unprocessed files from the ``source`` table into ``target`` and return its current rows."""
    stream_df = read_stream(
        target.spark,
        data_dir,
        source,
        config.files_per_batch,
        follow=config.poll_seconds > 0,
    )
    return merge_stream(target, stream_df, merge_fn, config)


def merge_stream(
    target: Table,
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame], None],
    config: TriggerConfig,
) -> DataFrame:
    """Apply ``merge_fn`` to each new micro-batch, checkpointing under ``target``, and return the target's rows."""
    trigger = (
        {"processingTime": f"{config.poll_seconds} seconds"}
        if config.poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: merge_fn(batch_df))
        .option("checkpointLocation", f"{target.path}/_stream")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target.exists():
        merge_fn(target.spark.createDataFrame([], stream_df.schema))
    return target.read()
