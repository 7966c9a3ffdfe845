"""Test streaming ingestion from a directory of raw HTML pages, using synthetic pages."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from sheafcast.sources.store import OutputFolder, Table
from sheafcast.streaming import ingest
from sheafcast.streaming.ingest import stream_raw_page_folder
from sheafcast.streaming.micro_batches import TriggerConfig
from tests.compare import assert_row_values_equal
from tests.tables import get_file_mtimes, make_crop_page_html

PAGE_HTML = make_crop_page_html(
    '<td colspan="6">2001</td>', *[["Över\nHill", 2, 0, 2, "1,000", 5, 1005]] * 2
)
OLD_MTIME = 10**9


def expected_page_rows(file_path: str, run_no: int) -> list[tuple]:
    crop = file_path.rpartition("/")[2].removesuffix(".html")
    seasons = [("Yala", 2.0, 1000.0, 500.0), ("Maha", 0.0, 5.0, 0.0)]
    return [
        (file_path, run_no, 2001, season, "Över\nHill", crop, *measures)
        for season, *measures in seasons
    ] * 2


@pytest.fixture
def put(tmp_path):
    def write_page(file_path: str, html: str = PAGE_HTML) -> None:
        (tmp_path / "raw" / file_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / file_path).write_bytes(html.encode())

    (tmp_path / "raw").mkdir()
    return write_page


@pytest.fixture
def run(spark, tmp_path):
    return lambda **options: stream_raw_page_folder(
        spark, f"{tmp_path}/raw", f"{tmp_path}/out", **options
    )


def test_each_run_reads_only_new_files(spark, tmp_path, put, run, monkeypatch):
    read_paths = []
    original_read_grids = ingest.read_grids

    def spy_read_grids(pages_df):
        read_paths.extend(page.file_path for page in pages_df.collect())
        return original_read_grids(pages_df)

    monkeypatch.setattr(ingest, "read_grids", spy_read_grids)
    first_files, second_files = ["Red.html", "a/year=1/Émbo, Long.html"], [
        "a/100% [dry] #1+{x}.html",
        "b/Red.html",
    ]
    for name in [*first_files, "Red.HTML", "Red.html.part"]:
        put(name)
    put("Notice.html", "<p>Closed today</p>")
    expected = [row for name in first_files for row in expected_page_rows(name, 1)]
    assert_row_values_equal(run(), *expected)

    for name in second_files:
        put(name)
    os.utime(tmp_path / "raw" / second_files[1], (OLD_MTIME, OLD_MTIME))
    put("Red.html", PAGE_HTML.replace("2001", "1999"))
    expected += [row for name in second_files for row in expected_page_rows(name, 2)]
    assert_row_values_equal(run(pace=TriggerConfig(files_per_batch=1)), *expected)

    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert_row_values_equal(run(), *expected)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before
    assert sorted(read_paths) == sorted([*first_files, *second_files, "Notice.html"])
    seen_pages_df = OutputFolder(spark, f"{tmp_path}/out").table("seen_pages").read()
    assert_row_values_equal(
        seen_pages_df.filter("status != 'ok'"), ("Notice.html", 1, "no_table")
    )


@pytest.mark.parametrize("last_written", ["seasonal", "seen_pages"])
def test_ingestion_is_exactly_once_after_crash_following_either_write(
    spark, tmp_path, put, run, monkeypatch, last_written
):
    def write_then_crash(table, *args):
        original_write(table, *args)
        if table.path.endswith(f"{last_written}.parquet"):
            raise RuntimeError("stopped after a write")
        return table

    assert run().isEmpty()
    put("Red.html")
    original_write = Table._write
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after a write"
    ):
        patch.setattr(Table, "_write", write_then_crash)
        run()
    assert_row_values_equal(run(), *expected_page_rows("Red.html", 2))
    assert_row_values_equal(
        OutputFolder(spark, f"{tmp_path}/out").table("seen_pages").read(),
        ("Red.html", 2, "ok"),
    )


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        stream_raw_page_folder(spark, f"{tmp_path}/nowhere")


def test_over_1000_pages_are_stored_in_a_single_write(spark, tmp_path, put, run):
    for i in range(1001):
        put(f"Crop {i}.html")
    assert run().count() == 4 * 1001
    assert (
        len(OutputFolder(spark, f"{tmp_path}/out").table("seasonal").live_versions())
        == 1
    )


def test_only_first_micro_batch_of_a_run_scans_seasonal_table(put, run, monkeypatch):
    scanned_paths = []
    original_missing = Table.missing
    monkeypatch.setattr(
        Table,
        "missing",
        lambda table, df: scanned_paths.append(table.path)
        or original_missing(table, df),
    )
    put("Red.html")
    put("Yam.html")
    assert_row_values_equal(
        run(pace=TriggerConfig(files_per_batch=1)),
        *expected_page_rows("Red.html", 1),
        *expected_page_rows("Yam.html", 1),
    )
    assert sum(path.endswith("seasonal.parquet") for path in scanned_paths) == 1
