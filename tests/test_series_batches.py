"""Test that forecasters are fitted in a few full batches, regardless of file and shuffle partition counts."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from sheafcast.filesystem import get_input_size_bytes
from sheafcast.plans.forecasters import sarima_order_search
from sheafcast.runtime import repartition_in_waves
from sheafcast.sources.tables import read_table
from tests.sessions import settings
from tests.tables import build_arrow_table, make_feed_series


@pytest.fixture
def cores(spark) -> int:
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def data(spark, cores, tmp_path):
    """Yield a data directory with three small files per core, and set three shuffle partitions per core."""
    (table_dir := tmp_path / "monthly_harvest.parquet").mkdir()
    for i in range(3 * cores):
        rows = make_feed_series("Red", f"Hill {i}", date(2010, 1, 1), [5.0] * 24)
        pq.write_table(
            build_arrow_table("monthly_harvest", rows), table_dir / f"{i}.parquet"
        )
    with settings(spark, {"spark.sql.shuffle.partitions": str(3 * cores)}):
        yield str(tmp_path)


def test_many_small_files_use_one_partition_per_core(spark, cores, data):
    assert sarima_order_search(spark, data).rdd.getNumPartitions() == cores


def test_partition_count_scales_with_input_size(spark, cores, data):
    feed_df = read_table(spark, data, "monthly_harvest")
    repartitioned_df = repartition_in_waves(
        feed_df, task_bytes=get_input_size_bytes(feed_df) // cores - 1
    )
    assert repartitioned_df.rdd.getNumPartitions() == 2 * cores
    assert sorted(repartitioned_df.collect()) == sorted(feed_df.collect())
