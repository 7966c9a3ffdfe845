"""Test window features on series that are too large for a single task."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    count,
    lag,
    last,
    row_number,
    when,
)

from sheafcast.operators.long_series import add_long_series_features
from tests.compare import assert_rows_equal, collect_rows
from tests.sessions import get_executed_plan, settings, get_partition_sizes


def compute_with_plain_window(df, lags, windows) -> list[dict]:
    window_spec = Window.partitionBy("key").orderBy("id")
    forward_filled = last("value", ignorenulls=True).over(window_spec)
    filled_df = df.withColumns(
        {"seq_no": row_number().over(window_spec), "filled_value": forward_filled}
    )
    feature_cols = {
        f"lag_{offset}": lag("filled_value", offset).over(window_spec)
        for offset in lags
    }
    for length in windows:
        frame = window_spec.rowsBetween(1 - length, 0)
        is_full = count("filled_value").over(frame) == length
        feature_cols[f"mean_{length}"] = when(is_full, avg("filled_value").over(frame))
    return collect_rows(filled_df.withColumns(feature_cols))


@pytest.mark.parametrize(
    ("chunk_rows", "lags", "windows"),
    [(1, (1, 12), (3, 12)), (13, (2,), (1, 14)), (None, (1, 40), ()), (5, (), ())],
)
def test_matches_plain_window_for_any_chunk_size(spark, chunk_rows, lags, windows):
    df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN -1 WHEN id % 2 = 0 THEN NULL ELSE int(sqrt(id)) END AS key",
        "id",
        "if(id < 100 OR id BETWEEN 900 AND 2100 OR hash(id) % 4 = 0, NULL, sin(id)) AS value",
    )
    result = add_long_series_features(
        df, ["key"], ["id"], "value", lags, windows, chunk_rows
    )
    assert_rows_equal(result, compute_with_plain_window(df, lags, windows))


def test_skewed_series_with_identical_timestamps_is_spread_across_partitions(spark):
    df = spark.range(0, 40_000, 1, 16).selectExpr(
        "'only' AS key", "0 AS time", "if(id = 5, 2.5D, NULL) AS value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = add_long_series_features(
            df, ["key"], ["time", asc_nulls_last("value")], "value"
        )
        assert (
            "SinglePartition" not in get_executed_plan(result)
            and max(get_partition_sizes(result)) < 10_000
        )
    totals_df = result.selectExpr(
        "count(DISTINCT seq_no)", "max(seq_no)", "count_if(lag_12 = 2.5)"
    )
    assert totals_df.first() == (40_000, 40_000, 40_000 - 12)
    assert add_long_series_features(df.limit(0), ["key"], ["time"], "value").isEmpty()
