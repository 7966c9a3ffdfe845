"""Read and write indexed WARC archives.

The writer stores the file, offset, length, URL and digest of every record in a Parquet index. Readers filter
that index like any other table; the selected records are then sorted by position, and nearby records are
coalesced into a single byte-range request. The rest of the archive is not read.

Tasks access the folder through PyArrow, so it can be on a shared mount, HDFS, S3 or GCS.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha1, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from sheafcast.filesystem import get_qualified_uri
from sheafcast.llm import warc_records
from sheafcast.llm.batches import rows_to_batches, iter_rows
from sheafcast.operators.joins import join_lookup, join_salted, salt_bitmask
from sheafcast.runtime import force_sort_merge_join, stage

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 4 << 20
TASK_BYTES = 64 << 20
_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()} | _PAGE_FIELDS
)
_RECORD_SCHEMA = pa.schema(_PAGE_FIELDS | {"payload": pa.binary()})


def write_archive(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new archive and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored
    as a response and the others as revisits of it. Rows tied for the largest id are all responses, and a
    null id sorts lowest. Null html becomes an empty payload and a null URL is written as ``about:blank``.
    Pages are never truncated. Other columns are ignored. Records are timestamped with ``date``, which defaults
    to the current time. Empty input produces an empty index.

    Each task attempt writes to unique file names and the index is committed last, so files from failed or
    duplicate attempts are never read. An existing archive is not overwritten.
    """
    spark = pages.sparkSession
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    rows = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    by_payload = rows.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    groups = by_payload.agg(
        F.max(struct("page_id", "url")).alias("original"),
        count("*").alias("n_pages"),
        salt_bitmask("page_id"),
    )
    duplicates = stage(
        groups.where(col("n_pages") > 1).drop("n_pages"), "repeated-payloads"
    )
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    with_original = join_lookup(rows, duplicates, ["digest"], "page_id", "left")
    write_partition = partial(
        _write_files,
        folder=get_qualified_uri(spark, f"{folder}/records"),
        date=f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        file_bytes=file_bytes,
    )
    records = with_original.withColumn("original", when(is_revisit, col("original")))
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, with one row per record.

    Columns: file, offset, length, page_id, url, record_type, refers_to, payload_bytes, payload_digest.
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(
    selection: DataFrame,
    folder: str,
    max_gap_bytes: int = MAX_GAP_BYTES,
    max_read_bytes: int = MAX_READ_BYTES,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Fetch and parse the record for each (file, offset, length) row, typically from a filtered index.

    All output columns are parsed from the archive itself: the index's page metadata columns and ``payload``,
    which is verified against its digest. Revisits have a null payload; use :func:`read_pages` to resolve
    them. Records at most ``max_gap_bytes`` apart share a request of up to ``max_read_bytes``. There is one task
    per ``task_bytes`` selected, so the cost of retrying a task doesn't grow with the archive size.

    A record selected twice is returned twice, and rows with a null file, offset or length are skipped. A corrupt
    record fails the job with an error giving its file and offset.
    """
    spark = selection.sparkSession
    locations = selection.select("file", "offset", "length").dropna()
    n_splits = math.ceil((locations.agg(F.sum("length")).first()[0] or 0) / task_bytes)
    n_tasks = max(n_splits, spark.sparkContext.defaultParallelism)
    read_partition = partial(
        _read_ranges,
        folder=get_qualified_uri(spark, f"{folder}/records"),
        max_gap_bytes=max_gap_bytes,
        max_read_bytes=max_read_bytes,
    )
    sorted_locations = locations.repartitionByRange(
        n_tasks, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return sorted_locations.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(selection: DataFrame, folder: str) -> DataFrame:
    """Return (page_id, url, html) for each row of a filtered index. This is the inverse of :func:`write_archive`.

    Revisits resolve to the payload of their response, which need not be selected and is fetched once for all
    of its revisits. A row selected twice is returned twice. Null html is read back as an empty string. Other
    columns are ignored.
    """
    is_revisit = col("record_type") == "revisit"
    revisits = selection.where(is_revisit).select("page_id", "url", "payload_digest")
    digests = revisits.groupBy("payload_digest").agg(salt_bitmask("page_id"))
    responses = read_index(selection.sparkSession, folder).where(~is_revisit)
    responses = responses.join(
        force_sort_merge_join(digests), "payload_digest", "left_semi"
    ).groupBy("payload_digest")
    locations = responses.agg(
        F.min(struct("file", "offset", "length")).alias("place")
    ).select("place.*")
    payloads = read_records(stage(locations, "revisited"), folder).select(
        "payload_digest", "payload"
    )
    payloads = payloads.join(force_sort_merge_join(digests), "payload_digest")
    resolved = join_salted(revisits, payloads, ["payload_digest"], "page_id")
    columns = "page_id", "url", col("payload").cast("string").alias("html")
    return (
        read_records(selection.where(~is_revisit), folder)
        .select(*columns)
        .union(resolved.select(*columns))
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap_bytes: int, max_read_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (start, end) byte ranges so that each group can be fetched in a single request."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > max_gap_bytes or end - group[0][0] > max_read_bytes
        ):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    def write_and_index(pages: Iterator[dict]) -> Iterator[dict]:
        file_system, root = FileSystem.from_uri(folder)
        page = next(pages, None)
        while page:
            file_system.create_dir(root)
            name = f"{uuid.uuid4().hex}.warc.gz"
            with file_system.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=1 << 20
            ) as file:
                offset = file.write(warc_records.build_warcinfo_record(name, date))
                while page:
                    length = file.write(warc_records.build_page_record(page, date))
                    yield _build_index_entry(page) | {
                        "file": name,
                        "offset": offset,
                        "length": length,
                    }
                    offset, page = offset + length, next(pages, None)
                    if offset >= file_bytes:
                        break

    return rows_to_batches(
        write_and_index(iter_rows(batches, "payload")), _INDEX_SCHEMA, "url"
    )


def _build_index_entry(page: dict) -> dict:
    return {
        "page_id": page["page_id"],
        "url": page["url"],
        "record_type": "revisit" if page["original"] else "response",
        "refers_to": page["original"] and page["original"]["page_id"],
        "payload_bytes": len(page["payload"]),
        "payload_digest": page["digest"],
    }


def _read_ranges(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    max_gap_bytes: int,
    max_read_bytes: int,
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        file_system, root = FileSystem.from_uri(folder)
        for name, locations in groupby(
            iter_rows(batches, "file"), lambda location: location["file"]
        ):
            ranges = (
                (location["offset"], location["offset"] + location["length"])
                for location in locations
            )
            with file_system.open_input_file(f"{root}/{name}") as file:
                for group in coalesce_ranges(ranges, max_gap_bytes, max_read_bytes):
                    base_offset = group[0][0]
                    data = file.read_at(group[-1][1] - base_offset, base_offset)
                    for start, end in group:
                        try:
                            yield warc_records.parse_page_record(
                                data[start - base_offset : end - base_offset]
                            )
                        except ValueError as exc:
                            raise ValueError(
                                f"{name} is damaged at offset {start}: {exc}"
                            ) from exc

    return rows_to_batches(iter_records(), _RECORD_SCHEMA, "payload")
