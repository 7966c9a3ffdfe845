"""Tests that incremental updates of ARIMA(5,1,0) weights match a full refit."""

from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from sheafcast.models.change_sums import extend_fits, solve_min_norm
from sheafcast.plans.arima_updates import ArimaStore, update_arima_weights
from sheafcast.plans.series_sql import FILL_SERIES_CALENDAR
from sheafcast.runtime import stage
from tests.compare import assert_rows_equal, run_duckdb_query
from tests.sessions import counted
from tests.tables import (
    build_arrow_table,
    make_feed_series,
    get_file_mtimes,
    read_table_rows,
    write_tables,
)

START_MONTH = date(2010, 1, 1)
NOISE_SERIES = np.random.default_rng(1).normal(100, 20, 80).tolist()


def fit_least_squares(values) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    diffs = np.diff(values)
    lag_matrix = np.array([diffs[i - 5 : i][::-1] for i in range(5, len(diffs))])
    return lag_matrix, diffs[5:], np.linalg.lstsq(lag_matrix, diffs[5:], rcond=1e-12)[0]


def compute_full_refit(feed: list[dict], folder, **extra_fields) -> list[dict]:
    rows_by_series, expected = defaultdict(list), []
    for row in run_duckdb_query(
        write_tables(folder, monthly_harvest=feed),
        f"FROM ({FILL_SERIES_CALENDAR}) ORDER BY 3",
    ):
        rows_by_series[row["crop"], row["district"]].append(row)
    for (crop, district), rows in rows_by_series.items():
        if len(values := [row["production"] for row in rows]) >= 24:
            *_, weights = fit_least_squares(values)
            training_range = {
                "n_months": len(rows),
                "trained_through": rows[-1]["month_start"],
            }
            weight_fields = {
                f"weight_{lag}": weight
                for lag, weight in enumerate(weights.tolist(), 1)
            }
            forecast = {
                "next_forecast": float(values[-1] + weights @ np.diff(values)[:-6:-1])
            }
            expected.append(
                {"crop": crop, "district": district}
                | extra_fields
                | training_range
                | weight_fields
                | forecast
            )
    return expected


@pytest.mark.parametrize(
    "values",
    [
        NOISE_SERIES,
        [7.0] * 30,
        [0.1 * month for month in range(40)],
        [1.0, 5.0] * 15,
        [3.0, 9.0, 4.0] * 10,
        [0.0] * 27 + [4.0, 6.0, 1.0],
        [5.0, 2.0, 8.0] + [1.0] * 30,
        [*NOISE_SERIES, 1e10, 90.0],
        [2.0**month for month in range(30)],
    ],
    ids=[
        "noise",
        "flat",
        "line",
        "period 2",
        "period 3",
        "late start",
        "early stop",
        "late outlier",
        "doubling",
    ],
)
def test_normal_equations_give_min_norm_least_squares_weights(values):
    lag_matrix, targets, expected = fit_least_squares(values)
    (actual,) = solve_min_norm(
        (lag_matrix.T @ lag_matrix)[None], (lag_matrix.T @ targets)[None]
    )
    assert actual == pytest.approx(expected, rel=1e-6, abs=1e-7)


def test_each_load_year_matches_full_refit_and_rerun_writes_nothing(
    spark, tables, tmp_path
):
    feed = read_table_rows(tables, "monthly_harvest")
    output_dir = str(tmp_path / "out")
    expected = []
    for year in {max(row["loaded_at"].year, 2023) for row in feed} | {2023}:
        expected += compute_full_refit(
            [row for row in feed if row["loaded_at"].year <= year],
            tmp_path,
            load_year=year,
        )
    assert_rows_equal(
        update_arima_weights(spark, tables, output_dir), expected, tolerance=1e-6
    )
    mtimes_before = get_file_mtimes(output_dir)
    assert update_arima_weights(spark, tables, output_dir).count() == len(expected)
    assert get_file_mtimes(output_dir) == mtimes_before


@pytest.fixture
def store(spark, tmp_path) -> ArimaStore:
    return ArimaStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(spark, store):
    return lambda rows: store.update(
        spark.createDataFrame(build_arrow_table("monthly_harvest", rows))
    )


def test_appends_new_months_without_scanning_stored_months(
    store, deliver, tmp_path, monkeypatch
):
    first_batch = make_feed_series(
        "Red", "long", START_MONTH, NOISE_SERIES[:40]
    ) + make_feed_series("Red", "short", START_MONTH, NOISE_SERIES[:3])
    second_batch = make_feed_series(
        "Red", "long", date(2013, 9, 1), NOISE_SERIES[40:50]
    ) + make_feed_series("Red", "new", START_MONTH, NOISE_SERIES[:24])
    second_batch += make_feed_series(
        "Red", "short", date(2010, 4, 1), NOISE_SERIES[50:]
    )
    deliver(first_batch)
    monkeypatch.setattr(
        store.months, "_scan", lambda *_: pytest.fail("the stored months were read")
    )
    assert_rows_equal(
        deliver(second_batch).weights(),
        compute_full_refit(first_batch + second_batch, tmp_path),
    )


def test_failed_update_with_late_and_revised_months_can_be_retried(
    store, deliver, tmp_path, monkeypatch
):
    first_batch = [
        row
        for district in "abcd"
        for row in make_feed_series(
            "Red", district, START_MONTH, [*NOISE_SERIES[:9], 1e13, *NOISE_SERIES[9:40]]
        )
    ]
    second_batch = make_feed_series(
        "Red", "a", date(2010, 10, 1), [-5.0], loaded_at=datetime(2024, 1, 1)
    )
    second_batch += make_feed_series(
        "Red", "b", date(2010, 10, 1), [-5.0], loaded_at=datetime(2020, 1, 1)
    )
    second_batch += make_feed_series(
        "Red", "c", date(2009, 3, 1), NOISE_SERIES[:2]
    ) + make_feed_series("Red", "d", date(2014, 1, 1), NOISE_SERIES)
    deliver(first_batch)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.months, "append", lambda _: 1 / 0)
        deliver(second_batch)
    assert_rows_equal(
        deliver(second_batch).weights(),
        compute_full_refit(first_batch + second_batch, tmp_path),
    )
    assert store.months.read().count() == len(first_batch) + len(second_batch) - 1


def test_initial_load_fits_each_series_once(spark, deliver, monkeypatch):
    n_fitted = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        "sheafcast.plans.arima_updates.extend_fits",
        lambda *args: counted(extend_fits(*args), n_fitted),
    )
    deliver(
        [
            row
            for district in "abc"
            for row in make_feed_series("Red", district, START_MONTH, NOISE_SERIES[:30])
        ]
    )
    assert n_fitted.value == 3


def test_only_incremental_batches_are_staged_and_they_are_grouped_once(
    spark, deliver, monkeypatch
):
    n_read = spark.sparkContext.accumulator(0)

    def stage_and_count(df, purpose):
        return (
            counted(stage(df, purpose), n_read)
            if purpose == "arrived"
            else stage(df, purpose)
        )

    monkeypatch.setattr("sheafcast.plans.arima_updates.stage", stage_and_count)
    deliver(make_feed_series("Red", "a", START_MONTH, NOISE_SERIES[:30]))
    assert n_read.value == 0
    deliver(make_feed_series("Red", "a", date(2014, 1, 1), NOISE_SERIES[:10]))
    # Each staged row is read three times: to look up its series, to aggregate it and to write it.
    assert n_read.value == 3 * 10


def test_initial_load_is_sorted_by_key_hash_across_files(deliver, tmp_path):
    deliver(
        [
            row
            for district in range(200)
            for row in make_feed_series(
                "Red", str(district), START_MONTH, NOISE_SERIES[:2]
            )
        ]
    )
    part_files = sorted(tmp_path.glob("store/arima_months.parquet/v*/part-*"))
    hashes_per_file = [
        pq.read_table(part_file)["key_hash"].to_pylist() for part_file in part_files
    ]
    all_hashes = [
        key_hash for file_hashes in hashes_per_file for key_hash in file_hashes
    ]
    assert all_hashes == sorted(all_hashes) and len(all_hashes) == 400
    assert max(map(len, hashes_per_file)) < 100


def test_initial_load_can_be_retried_after_fits_upsert_fails(
    store, deliver, tmp_path, monkeypatch
):
    first_batch = make_feed_series("Red", "a", START_MONTH, NOISE_SERIES[:30])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.fits, "upsert", lambda _: 1 / 0)
        deliver(first_batch)
    assert_rows_equal(
        deliver(first_batch).weights(), compute_full_refit(first_batch, tmp_path)
    )
    assert store.months.read().count() == len(first_batch)


@pytest.mark.parametrize("starts_empty", [False, True])
def test_empty_batches_null_labels_and_duplicates_do_not_affect_fits(
    store, deliver, tmp_path, starts_empty
):
    valid_rows = make_feed_series("Red", "a", START_MONTH, NOISE_SERIES[:30])
    invalid_rows = make_feed_series(
        None, "a", START_MONTH, NOISE_SERIES[:30]
    ) + make_feed_series("Red", "a", START_MONTH, [None, float("nan")])
    if starts_empty:
        assert deliver([]).weights().isEmpty()
    assert_rows_equal(
        deliver(valid_rows + invalid_rows + valid_rows).weights(),
        compute_full_refit(valid_rows, tmp_path),
    )
    assert store.months.read().count() == len(valid_rows)
