"""Shared fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample tables at each scale factor."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import EDGE_CASE_ROWS
from tests.tables import build_arrow_table


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare jobs with their SQL and brute-force versions on this folder instead",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample() -> str:
    """Return the path to a sample with over 200 series, enough for meaningful pooled accuracy metrics."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tables(request, spark, small_sample, tmp_path_factory) -> str:
    """Return the path to a copy of the small sample with handwritten edge-case rows added to every table."""
    if request.config.getoption("--tables"):
        return request.config.getoption("--tables")
    data_dir = tmp_path_factory.mktemp("tables")
    for name, edge_case_rows in EDGE_CASE_ROWS.items():
        edge_cases = build_arrow_table(name, edge_case_rows)
        sample = pq.read_table(
            f"{small_sample}/{name}.parquet", columns=edge_cases.column_names
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([edge_cases, sample]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
