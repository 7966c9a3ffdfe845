"""Token alignment between two tokenizers, A and B, for cross-tokenizer model distillation.

:func:`align_tokens` splits each text into groups of tokens that cover the same bytes (see :mod:`lockstep`), in one
pass without a shuffle. :func:`count_links` computes the document frequency of each linked (A id, B id) pair, which
determines the best B id for each A id. :func:`score_links` uses those counts to score the documents.

Links are expanded only inside tasks, one megabyte of input at a time. Only distinct id pairs are shuffled.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)
from pyspark.sql.types import StructType

from sheafcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    list_sums,
    parent_indices,
)
from sheafcast.llm.batches import make_binary_udf, iter_chunks
from sheafcast.llm.encoders import Encoder, WordIndex
from sheafcast.llm.lockstep import ID_BITS, Alignments, TokenBatch, merge
from sheafcast.operators.broadcasts import broadcast_limit
from sheafcast.operators.joins import join_lookup
from sheafcast.runtime import stage

SIZE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
SCORE_COLUMNS = ("n_best", "count_sum")
DIGEST_COLUMN = "groups_sha256"
# Bits remaining in a signed 64-bit integer after packing an id pair.
_PARENT_INDEX_BITS = 63 - 2 * ID_BITS
_BYTES_PER_COUNT = 17


def align_tokens(docs: DataFrame, encoder_a: Encoder, encoder_b: Encoder) -> DataFrame:
    """Align each (doc_id, text) row, returning doc_id, n_a, n_b, n_groups, n_links, ``alignment`` and ``block``.

    Both tokenizers encode the full text with a leading space; n_a and n_b are their token counts. Use
    :func:`alignment_groups` to decode the alignment. About one megabyte of adjacent texts share a block id.
    The result is materialized, so no text is tokenized twice.

    A null or empty text has no tokens, and all its counts are 0. The same applies to a text that does not
    round-trip byte for byte through both tokenizers. Duplicate rows and rows without an id each produce an
    output row. Other columns are ignored, and an empty input produces an empty output.
    """
    if max(len(encoder_a.token_bytes), len(encoder_b.token_bytes)) > 1 << ID_BITS:
        raise ValueError(f"A tokenizer may have at most {1 << ID_BITS} ids.")
    texts_df = docs.select(
        "doc_id",
        col("text").cast("string"),
        monotonically_increasing_id().alias("row_no"),
    )
    schema = _extend_schema(
        texts_df.select("doc_id"),
        *(f"{name} long" for name in SIZE_COLUMNS),
        "alignment binary, block long",
    )
    return stage(
        texts_df.mapInArrow(
            partial(_align_batches, encoders=(encoder_a, encoder_b)), schema
        ),
        "alignments",
        "zstd",
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return a_id, b_id, n_docs and is_best for each linked id pair in the output of :func:`align_tokens`.

    ``n_docs`` counts the rows that link the pair, including duplicate rows. ``is_best`` marks the pairs with the
    highest count for their A id, including ties. An A id has at most one row per B id, which bounds the window size.
    """
    partial_counts_df = aligned_df.select("alignment").mapInArrow(
        _count_docs_per_pair, "pair long, n_docs long"
    )
    pairs_df = (
        partial_counts_df.groupBy("pair")
        .agg(F.sum("n_docs").alias("n_docs"))
        .select(
            shiftright("pair", ID_BITS).cast("int").alias("a_id"),
            col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("b_id"),
            "n_docs",
        )
    )
    return pairs_df.withColumn(
        "is_best", col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    )


def score_links(aligned_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Score the output of :func:`align_tokens`, replacing the ``alignment`` column with:

    * n_best, the number of links marked is_best; and count_sum, the sum of n_docs over all links.
    * groups_sha256, the digest of the groups serialized as ``a1,a2|b1;a3|b2,b3``; empty if there are no groups.

    ``counts`` may come from another corpus; missing pairs count as 0. It is broadcast if its size is within the
    broadcast limit. Otherwise each block looks up the counts of its distinct pairs with a salted join.
    """
    spark = aligned_df.sparkSession
    input_df = aligned_df.drop(*SCORE_COLUMNS, DIGEST_COLUMN)
    schema = _extend_schema(
        input_df.drop("alignment"),
        *(f"{name} long" for name in SCORE_COLUMNS),
        f"{DIGEST_COLUMN} string",
    )
    pair_key = shiftleft(col("a_id").cast("long"), ID_BITS) + col("b_id")
    counts = stage(
        counts.select(pair_key.alias("pair"), "n_docs", "is_best"), "link-counts"
    )
    if counts.count() * _BYTES_PER_COUNT <= broadcast_limit(spark):
        # Broadcast a plain tuple: unlike task closures, broadcast variables don't serialize class definitions.
        counts_bc = spark.sparkContext.broadcast(tuple(_Counts.of(counts.toArrow())))
        return input_df.mapInArrow(
            lambda batches: map(
                _Counts(*counts_bc.value).score, iter_chunks(batches, "alignment")
            ),
            schema,
        )
    block_pairs_df = input_df.select("block", "alignment").mapInArrow(
        _distinct_pairs_per_block, "pair long, block long"
    )
    block_counts_df = join_lookup(
        stage(block_pairs_df.distinct(), "block-pairs"), counts, ["pair"], "block"
    )
    return (
        input_df.groupBy("block")
        .cogroup(block_counts_df.groupBy("block"))
        .applyInArrow(_score_block, schema)
    )


def alignment_groups(alignment: Column | str) -> Column:
    """Decode a binary alignment into an array of groups, each a struct of the token id arrays ``a`` and ``b``."""

    def decode(values: pa.Array) -> pa.Array:
        alignments = Alignments.from_binary(values)
        sides = to_list_array(alignments.ids.astype(np.int32), alignments.side_bounds)
        a_ids, b_ids = (sides.take(np.arange(side, len(sides), 2)) for side in (0, 1))
        return to_list_array(to_struct_array(a=a_ids, b=b_ids), alignments.group_bounds)

    return make_binary_udf(decode, "array<struct<a: array<int>, b: array<int>>>")(
        alignment
    )


class _Counts(NamedTuple):
    """Lookup table of :func:`count_links` rows sorted by pair, with a sentinel at index 0 for unknown pairs."""

    pairs: np.ndarray
    n_docs: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> "_Counts":
        sorted_counts = counts.sort_by("pair")
        sentinel = {"pair": -1, "n_docs": 0, "is_best": False}
        return cls(
            *(
                np.insert(sorted_counts[name].to_numpy(), 0, value)
                for name, value in sentinel.items()
            )
        )

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        alignments = Alignments.from_binary(batch["alignment"])
        passthrough = batch.drop_columns("alignment")
        links = alignments.links()
        encoded_pairs = pc.dictionary_encode(links.pairs)
        distinct_pairs = encoded_pairs.dictionary.to_numpy()
        indices = np.searchsorted(self.pairs, distinct_pairs, side="right") - 1
        indices = np.where(self.pairs[indices] == distinct_pairs, indices, 0)[
            encoded_pairs.indices.to_numpy()
        ]
        scores = [
            list_sums(links.times * values[indices], links.bounds)
            for values in (self.is_best, self.n_docs)
        ]
        digests = pa.array(
            [
                sha256(serialized).hexdigest() if serialized else ""
                for serialized in alignments.notations()
            ],
            pa.string(),
        )
        return pa.record_batch(
            [*passthrough.columns, *scores, digests],
            [*passthrough.column_names, *SCORE_COLUMNS, DIGEST_COLUMN],
        )


def _extend_schema(rows: DataFrame, *ddl_fields: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(", ".join(ddl_fields))])


def _align_batches(
    batches: Iterable[pa.RecordBatch], encoders: Sequence[Encoder]
) -> Iterator[pa.RecordBatch]:
    """Align texts chunk by chunk, yielding each result immediately as alignments are three times the input size."""
    for chunk in filter(len, iter_chunks(batches)):
        tokens_a, tokens_b = _tokenize(
            chunk["text"].fill_null("").to_pylist(), encoders
        )
        groups = merge(tokens_a, tokens_b)
        alignments = Alignments.of(tokens_a, tokens_b, groups)
        sizes = [
            np.diff(offsets)
            for offsets in (tokens_a.bounds, tokens_b.bounds, alignments.group_bounds)
        ]
        sizes.append(list_sums(groups[:, 0] * groups[:, 1], alignments.group_bounds))
        columns = [
            chunk["doc_id"],
            *sizes,
            alignments.to_binary(),
            pa.repeat(chunk["row_no"][0], len(chunk)),
        ]
        yield pa.record_batch(columns, ["doc_id", *SIZE_COLUMNS, "alignment", "block"])


def _tokenize(texts: list[str], encoders: Sequence[Encoder]) -> Iterator[TokenBatch]:
    """Yield one token batch per encoder. Texts that are empty or fail to round-trip in any encoder get no tokens."""
    word_index = WordIndex(texts)
    encodings = [encoder.encode_all(word_index) for encoder in encoders]
    is_valid = np.all(
        [list(map(bool, texts)), *(round_trips for *_, round_trips in encodings)],
        axis=0,
    )
    for encoder, (ids, offsets, _) in zip(encoders, encodings):
        valid_ids = ids[np.repeat(is_valid, np.diff(offsets))]
        byte_ends = np.cumsum(
            pc.binary_length(encoder.token_bytes).to_numpy()[valid_ids]
        )
        yield TokenBatch(
            valid_ids, byte_ends, sizes_to_offsets(np.diff(offsets) * is_valid)
        )


def _distinct_pairs(
    alignments: pa.Array, parent_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (pair, parent id) combinations among the alignments' links, sorted by pair."""
    links = Alignments.from_binary(alignments).links()
    packed_keys = np.sort(
        links.pairs << _PARENT_INDEX_BITS | parent_ids[parent_indices(links.bounds)]
    )
    distinct_keys = packed_keys[np.flatnonzero(np.diff(packed_keys, prepend=-1))]
    return distinct_keys >> _PARENT_INDEX_BITS, distinct_keys & (
        (1 << _PARENT_INDEX_BITS) - 1
    )


def _count_docs_per_pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "alignment"):
        pairs, _ = _distinct_pairs(chunk["alignment"], np.arange(len(chunk)))
        run_starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        yield pa.record_batch(
            {
                "pair": pairs[run_starts],
                "n_docs": np.diff(run_starts, append=len(pairs)),
            }
        )


def _distinct_pairs_per_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "alignment"):
        blocks, row_block_indices = np.unique(
            chunk["block"].to_numpy(), return_inverse=True
        )
        pairs, pair_block_indices = _distinct_pairs(
            chunk["alignment"], row_block_indices
        )
        yield pa.record_batch({"pair": pairs, "block": blocks[pair_block_indices]})


def _score_block(rows: pa.Table, counts: pa.Table) -> pa.Table:
    return pa.Table.from_batches(map(_Counts.of(counts).score, rows.to_batches()))
