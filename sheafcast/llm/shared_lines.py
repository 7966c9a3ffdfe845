"""Deduplicate lines shared by many documents, such as menus, licences and signatures.

1. Hash every line that meets the minimum length to 128 bits. The line text is never shuffled.
2. Range-partition and sort by hash, document and position. Including the document in the partition key avoids
   skew: a line that occurs in a third of the corpus is spread over many tasks.
3. Stream through each partition, keeping a line in the first document for its hash and dropping it from the rest.
   A hash can span partitions, so the first few documents of each partition's first and last hash are marked
   as pending (``is_open``) and resolved in a second pass over just those rows.
4. Encode each document's dropped positions as a compressed *keep bitmap*, and join only that back to the document.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    dense_rank,
    desc,
    inline,
    isnotnull,
    lit,
    octet_length,
    replace,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sheafcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    concat_ranges,
)
from sheafcast.llm.batches import make_text_udf
from sheafcast.operators.joins import join_lookup
from sheafcast.runtime import stage

_HASH = ["high", "low"]
_TEXT_KEY = ["doc_id", "text_hash"]
_SUSPECT_TYPE = (
    "doc_id long, text_hash long, high long, low long, position long, is_open boolean"
)


@dataclass(frozen=True)
class SharedLineRule:
    """Thresholds for treating a line as shared.

    The normalized line must have at least ``min_chars`` code points and occur in at least ``min_documents``
    documents. Normalization trims ASCII whitespace and lowercases A-Z.
    """

    min_chars: int = 20
    min_documents: int = 3

    def __post_init__(self):
        if self.min_documents < 2:
            raise ValueError("It takes at least two documents to share a line.")


def drop_shared_lines(
    docs: DataFrame, rule: SharedLineRule = SharedLineRule()
) -> DataFrame:
    """Remove shared lines from ``docs`` (doc_id, text) using :func:`keep_bitmaps` and :func:`apply_bitmaps`."""
    return apply_bitmaps(docs, stage(keep_bitmaps(docs, rule), "keep-bitmaps"))


def keep_bitmaps(docs: DataFrame, rule: SharedLineRule = SharedLineRule()) -> DataFrame:
    """Return (doc_id, text_hash, n_dropped, keep_bitmap) for each text in ``docs`` that has lines to drop.

    A shared line is kept, including all its repeats, in the largest doc_id that contains it and dropped from all
    others. The bitmap is DEFLATE-compressed and has one bit per line, least significant bit first; a set bit
    means the line is kept. Lines past the end of the bitmap are also kept.

    Each full ``text`` is split on line feeds; a null or empty text is one empty line. Rows with the same doc_id
    are one document, so duplicate rows count once and share a bitmap. Rows with a null doc_id are not counted and
    have no lines dropped. Other columns are ignored, and empty input returns no rows.
    """
    hash_udf = make_text_udf(
        partial(_hash_lines, rule=rule),
        "array<struct<high: long, low: long, position: long>>",
    )
    hashed = docs.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        hash_udf("text").alias("lines"),
    )
    # Stage the hashes because range partitioning reads them a second time to sample its boundaries.
    lines = stage(hashed.select(*_TEXT_KEY, inline("lines")), "line-hashes")
    sort_keys = [*_HASH, desc("doc_id"), "position"]
    partitioned = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    candidates = stage(
        partitioned.mapInArrow(
            partial(_scan_sorted_partition, rule=rule), _SUSPECT_TYPE
        ),
        "later-lines",
    )
    dropped = candidates.filter("NOT is_open").union(
        _resolve_pending_lines(candidates.filter("is_open"), rule)
    )
    by_text = dropped.groupBy(_TEXT_KEY).agg(collect_set("position").alias("lost"))
    bitmap = arrow_udf(_to_bitmaps, "binary")("lost")
    return by_text.select(
        *_TEXT_KEY,
        size("lost").cast("long").alias("n_dropped"),
        bitmap.alias("keep_bitmap")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter ``text`` to its kept lines, and add ``n_lines`` (the count before filtering) and ``n_dropped``.

    Every row is preserved, even if its text becomes empty. The text, null or not, is left unchanged if it has no
    bitmap or was modified after the bitmaps were built. Other columns pass through unless an output column of the
    same name replaces them. Texts are not shuffled as long as the bitmaps are small enough to broadcast.
    """
    rows = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    joined = join_lookup(rows, bitmaps, _TEXT_KEY, "text_hash", "left")
    text = col("row.text")
    bitmap = col("keep_bitmap")
    filtered_text = arrow_udf(_filter_lines, "string")(
        when(bitmap.isNotNull(), text), bitmap
    )
    n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    row = (
        col("row")
        .withField("text", coalesce(filtered_text, text))
        .withField("n_lines", zeroifnull(n_line_feeds).cast("long") + 1)
        .withField("n_dropped", zeroifnull("n_dropped"))
    )
    return joined.select(row.alias("row")).select("row.*")


def _hash_lines(texts: pa.Array, rule: SharedLineRule) -> pa.Array:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    keys = pc.ascii_trim_whitespace(lines.flatten())
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= rule.min_chars)
    digests = (
        blake2b(key, digest_size=16).digest()
        for key in keys.take(eligible).cast(pa.large_binary()).to_pylist()
    )
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    hashes = to_struct_array(
        high=high, low=low, position=concat_ranges(0, n_lines)[eligible]
    )
    return to_list_array(hashes, eligible.searchsorted(sizes_to_offsets(n_lines)))


def _scan_sorted_partition(
    batches: Iterable[pa.RecordBatch], rule: SharedLineRule
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a sorted partition that are either confirmed drops or pending (``is_open``).

    Only the first ``min_documents`` documents of the current hash are buffered between batches, regardless of
    how many documents contain the line.
    """
    buffered, first_hash = [], None
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffered, batch])
        hashes = np.column_stack([rows[name] for name in _HASH])
        doc_ids = rows["doc_id"].to_numpy()
        first_hash = hashes[0] if first_hash is None else first_hash
        is_group_start = np.insert((hashes[1:] != hashes[:-1]).any(axis=1), 0, True)
        n_docs_seen = np.cumsum(
            is_group_start | np.insert(doc_ids[1:] != doc_ids[:-1], 0, True)
        )
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        ranks = n_docs_seen - n_docs_seen[group_starts][group_ids] + 1
        is_dropped = (ranks > 1) & (
            np.maximum.reduceat(ranks, group_starts)[group_ids] >= rule.min_documents
        )
        is_top_n = ranks <= rule.min_documents
        is_pending = is_top_n & (hashes == first_hash).all(axis=1)
        is_buffered = is_top_n & (group_ids == group_ids[-1])
        yield rows.append_column("is_open", pa.array(is_pending)).filter(
            (is_dropped | is_pending) & ~is_buffered
        )
        buffered = [rows.filter(is_buffered)]
    for rows in buffered:
        yield rows.append_column("is_open", pa.repeat(True, len(rows)))


def _resolve_pending_lines(pending: DataFrame, rule: SharedLineRule) -> DataFrame:
    """Return the pending lines to drop. Each range partition adds at most ``min_documents`` documents per hash."""
    hash_window = Window.partitionBy(_HASH)
    ranked = pending.withColumn(
        "rank", dense_rank().over(hash_window.orderBy(desc("doc_id")))
    )
    counted = ranked.withColumn("n_documents", F.max("rank").over(hash_window))
    return counted.filter(
        (col("rank") > 1) & (col("n_documents") >= rule.min_documents)
    ).select(pending.columns)


def _to_bitmaps(lost: pa.Array) -> pa.Array:
    def encode_bitmap(positions: np.ndarray) -> bytes:
        keep_mask = np.ones(8 * (positions.max() // 8 + 1), bool)
        keep_mask[positions] = False
        return zlib.compress(
            np.packbits(keep_mask, bitorder="little"), wbits=-zlib.MAX_WBITS
        )

    return pa.array(
        map(encode_bitmap, lost.to_numpy(zero_copy_only=False)), pa.binary()
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: str | None, bitmap: bytes | None) -> str | None:
        if text is None:
            return None
        keep_mask = np.unpackbits(
            np.frombuffer(zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8),
            bitorder="little",
        )
        return "\n".join(
            compress(text.split("\n"), chain(keep_mask.tolist(), repeat(True)))
        )

    return pa.array(
        map(filter_text, texts.to_pylist(), bitmaps.to_pylist()), pa.string()
    )
