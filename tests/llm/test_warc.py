import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from sheafcast.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archive,
)
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.sessions import sorted_rows, get_partition_sizes, without_broadcasts

PAGES_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic pages. The last field is the page ID that the revisit record should refer to, if any.
# One URL and one payload contain WARC syntax to test header and record injection.
PAGE_ROWS = [
    (1, "http://a/1", LARGE, 3),
    (None, "http://a/none", LARGE, 3),
    (3, "http://a/3", LARGE, None),
    (3, "http://a/3", LARGE, None),
    (4, "http://a/4", SMALL, None),
    (5, "http://a/5", SMALL, None),
    (0, None, None, None),
    (7, "http://a/é b\r\nWARC-Type: revisit", "", None),
    (8, "http://a/8", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00", None),
    (9, "http://a/9", generate_text(1, 700_000), None),
]


def expected_records():
    for page_id, _, html, original_id in PAGE_ROWS:
        payload = (html or "").encode()
        metadata = (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        yield (
            (*metadata, "revisit", original_id, None)
            if original_id
            else (*metadata, "response", None, payload)
        )


def collect_record_tuples(records_df):
    selected_df = records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    return sorted_rows(
        [
            (*row[:-1], None if row.payload is None else bytes(row.payload))
            for row in selected_df.collect()
        ]
    )


@pytest.fixture(scope="module")
def pages(spark):
    return with_conflicting_columns(
        spark.createDataFrame([row[:3] for row in PAGE_ROWS], PAGES_SCHEMA).coalesce(2)
    )


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive") / "with space"
    write_archive(pages, str(archive_dir), date=datetime(2026, 1, 2, tzinfo=UTC))
    return archive_dir


def test_records_round_trip(spark, archive):
    records_df = read_records(read_index(spark, str(archive)), str(archive))
    assert collect_record_tuples(records_df) == sorted_rows(list(expected_records()))


def test_records_round_trip_with_small_files_and_salted_join(spark, pages, tmp_path):
    with without_broadcasts(spark):
        index_df = write_archive(pages, str(tmp_path), file_bytes=1)
        assert index_df.select("file").distinct().count() == len(PAGE_ROWS)
        assert collect_record_tuples(
            read_records(index_df, str(tmp_path))
        ) == sorted_rows(list(expected_records()))


def test_files_parse_sequentially_as_standard_warc(archive):
    headers = []
    for file in (archive / "records").iterdir():
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            size = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            remaining = remaining[size + 4 :]
    assert {header["WARC-Date"] for header in headers} == {"2026-01-02T00:00:00Z"}
    uri_by_record_id = {
        header["WARC-Record-ID"]: header.get("WARC-Target-URI") for header in headers
    }
    revisited_uris = [
        uri_by_record_id[header["WARC-Refers-To"]]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ]
    assert (
        revisited_uris == ["http://a/3"] * 2
        and "about:blank" in uri_by_record_id.values()
    )


def test_parses_only_selected_records_and_reports_corruption(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, f"http://a/{n}", generate_text(n, 50)) for n in range(5)], PAGES_SCHEMA
    ).coalesce(1)
    index_df = write_archive(pages, str(tmp_path))
    corrupt_entry = index_df.filter("page_id = 2").first()
    with open(tmp_path / "records" / corrupt_entry.file, "r+b") as file:
        file.seek(corrupt_entry.offset + 30)
        file.write(b"damage made up for the test")
    (tmp_path / "records" / "lost-attempt.warc.gz").write_bytes(b"half a file")
    intact_df = index_df.filter("page_id in (1, 3)")
    selected_df = intact_df.union(intact_df).union(
        intact_df.withColumn("offset", lit(None))
    )
    assert sorted(
        row.page_id for row in read_records(selected_df, str(tmp_path)).collect()
    ) == [1, 1, 3, 3]
    with pytest.raises(
        PythonException, match=f"damaged at offset {corrupt_entry.offset}"
    ):
        read_records(index_df, str(tmp_path)).collect()


def test_task_count_scales_with_selected_bytes_beyond_default_parallelism(
    spark, tmp_path
):
    n_tasks = 3 * max(spark.sparkContext.defaultParallelism, 8)
    pages = spark.range(10 * n_tasks).selectExpr(
        "id AS page_id", "'http://a/' AS url", "sha1(string(id)) AS html"
    )
    index_df = write_archive(pages, str(tmp_path))
    bytes_per_task = index_df.agg(F.sum("length")).first()[0] // n_tasks
    partition_sizes = get_partition_sizes(
        read_records(index_df, str(tmp_path), task_bytes=bytes_per_task)
    )
    assert sum(partition_sizes) == 10 * n_tasks and max(partition_sizes) <= 12


def test_coalesces_nearby_ranges_into_one_request():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 90), (90, 500), (500, 510)]
    requests = coalesce_ranges(ranges, max_gap_bytes=5, max_read_bytes=100)
    assert list(requests) == [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]


def test_write_archive_allows_empty_input_and_rejects_overwrite(spark, pages, tmp_path):
    assert (
        read_records(
            write_archive(pages.limit(0), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(pages, str(tmp_path))


def test_read_pages_resolves_payloads_when_only_revisits_are_selected(spark, tmp_path):
    shared_html = "é" * 600
    tied_html = "x" * 3_000_000
    rows = [(n, f"http://example.com/{n}", shared_html) for n in [None, *range(200)]]
    rows += [(n, "http://example.com/tied", tied_html) for n in (300, 301, 301)] + [
        (400, "http://example.com/", "")
    ]
    archive_dir = str(tmp_path / "archive")
    index_df = write_archive(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        archive_dir,
    )
    assert sorted_rows(
        read_pages(with_conflicting_columns(index_df), archive_dir)
    ) == sorted_rows(rows)
    assert sorted_rows(read_pages(index_df.filter("page_id = 7"), archive_dir)) == [
        (7, "http://example.com/7", shared_html)
    ]
    assert read_pages(index_df.limit(0), archive_dir).collect() == []
