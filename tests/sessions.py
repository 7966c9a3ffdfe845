"""Helpers for exercising large-data code paths on small inputs and inspecting Spark execution."""

from collections import Counter
from contextlib import contextmanager

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id, udf

from sheafcast.operators.broadcasts import BROADCAST_SETTING


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def without_broadcasts(spark: SparkSession):
    """Simulate large tables by disabling broadcasts and partition coalescing and using tiny Arrow batches."""
    return settings(
        spark,
        {
            BROADCAST_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Return the number of rows read by the Parquet scans of an already collected DataFrame."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


def counted(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Return the same rows, incrementing the accumulator each time a row is computed."""

    def count_row(_) -> bool:
        accumulator.add(1)
        return True

    return df.filter(
        udf(count_row, "boolean", useArrow=False).asNondeterministic()(df.columns[0])
    )


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    return list(
        Counter(
            df.withColumn("_task", spark_partition_id()).toArrow()["_task"].to_pylist()
        ).values()
    )


def sorted_rows(rows: DataFrame | list) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
