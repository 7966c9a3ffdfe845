"""Tests that jobs reading the bucketed history table avoid a shuffle."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sheafcast.plans import series
from sheafcast.sources.buckets import BucketedTable
from sheafcast.sources.store import Table
from tests.sessions import get_executed_plan, settings


@pytest.fixture(scope="module")
def history_dir(spark, tables, tmp_path_factory) -> str:
    """Write the bucketed history, then drop its catalog entries to simulate a new session."""
    output_dir = str(tmp_path_factory.mktemp("history") / "it's here")
    assert "Exchange" not in get_executed_plan(
        series.build_bucketed_history(spark, tables, output_dir, n_buckets=5)
    )
    for table in spark.catalog.listTables(pattern="sheafcast_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return output_dir


def test_each_bucket_is_one_sorted_file_and_plan_skips_sort(spark, history_dir):
    files = list(Path(history_dir).glob("*/*/*.parquet"))
    assert len(files) == 5
    for file in files:
        keys = [
            tuple(row.values())
            for row in pq.read_table(file).select([0, 1, 2]).to_pylist()
        ]
        assert keys == sorted(keys)
    with settings(spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}):
        assert "Sort " not in get_executed_plan(
            series.fill_series_calendar(spark, "nowhere", history_dir=history_dir)
        )


def test_readers_keep_their_snapshot_after_failed_or_later_writes(spark, tmp_path):
    table = BucketedTable(spark, f"{tmp_path}/t.parquet")
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(spark.range(10), ["id"], [], 2).read()
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(5).selectExpr("bigint(raise_error('disk full')) AS id"),
            ["id"],
            [],
            2,
        )
    assert table.read().count() == 10
    assert table.replace(spark.range(7), ["id"], [], 3).read().count() == 7
    assert (
        snapshot_df.count(),
        Table(spark, f"{tmp_path}/t.parquet").read().count(),
    ) == (10, 7)
