"""Detect benchmark text in training documents, including near matches with substituted words.

Texts are compared as lowercased terms without punctuation; each Han ideograph is one term. A *spaced seed* hashes
the terms at a mask's 1 positions and skips those at its 0 positions, so it tolerates substitutions there. The masks
guarantee that every overlap contains a seed. Documents and benchmark items are joined on seeds, and each hit is
verified against the surrounding terms. A Bloom filter of the benchmark's seeds prunes all other text before the
join, so the corpus is scanned but not shuffled.

A *skewed* seed, such as one from a benchmark's boilerplate instructions, would pair every document containing it
with every item containing it. Its join key therefore also includes two of the rarer surrounding terms, which any
overlap must share as well.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sheafcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from sheafcast.llm.batches import make_text_udf
from sheafcast.llm.words import Words, split_terms, window_hashes
from sheafcast.operators.joins import join_lookup, with_group_summary
from sheafcast.runtime import force_sort_merge_join, stage

# Cap the Bloom filter at 32 MB. A larger benchmark sends more false positives to the join, but results are the same.
_MOST_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 256
_PROBE_SHIFTS = (0, 18, 36)
# Documents are split into blocks of this many terms. Hits in the same block share one excerpt.
_EXCERPT_TERMS = 64
# A seed with more than this many occurrences in the benchmark is treated as skewed.
_CROWD_SIZE = 32
_SEEDS_TYPE = "seeds array<struct<seed: long, position: long>>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``min_matches`` aligned, equal terms with up to ``max_substitutions`` mismatches between.

    An item with fewer terms must match in full, however short it is. Raise ``min_item_terms`` if a benchmark has
    items short enough to be common phrases. Masks that could miss an overlap are rejected.
    """

    min_matches: int = 12
    max_substitutions: int = 3
    min_item_terms: int = 1
    masks: tuple[str, ...] = (
        "1111111",
        "111010111",
        "1110011011",
        "11011000111",
        "1110000100111",
    )

    def __post_init__(self):
        if self.min_matches < 2 or self.min_item_terms < 1:
            raise ValueError(
                "An overlap needs at least two terms, and a whole item one."
            )
        for matches in map(set, combinations(range(self.window), self.min_matches)):
            if not any(
                matches.issuperset(start + i for i in offsets)
                for offsets in self.offsets
                for start in matches
            ):
                raise ValueError(
                    f"No mask fits matches at the positions {sorted(matches)}."
                )

    @property
    def window(self) -> int:
        """The maximum number of terms that a minimal overlap can span."""
        return self.min_matches + self.max_substitutions

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the 1 bits in each mask."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    def shapes(self, short_sizes: Sequence[int]) -> dict[int, Sequence[int]]:
        """Map each seed shape id to its offsets. The id is the mask index, or ``-size`` for a short item's seed."""
        return dict(enumerate(self.offsets)) | {
            -size: range(size) for size in short_sizes
        }


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find overlaps between docs (doc_id, text) and a benchmark (item_id, text), returning one row per alignment.

    Output columns: doc_id, text_hash, item_id, n_matches, and the zero-based positions first_term, last_term and
    item_first_term. Null and empty texts match nothing, texts are never truncated, and duplicate rows on either
    side count once. Null ids are treated like any other id. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    index_udf = make_text_udf(
        partial(_index_benchmark_items, rule=rule), f"terms array<long>, {_SEEDS_TYPE}"
    )
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", index_udf("text").alias("item"))
    )
    items = stage(
        items.select(
            monotonically_increasing_id().alias("item_no"), "item_id", "item.*"
        ),
        "benchmark",
    )
    n_terms = F.size("terms")
    items = items.filter(n_terms >= rule.min_item_terms)
    (short_sizes,) = (
        items.filter(n_terms < rule.min_matches).agg(collect_set(n_terms)).first()
    )
    bloom_filter = _build_seed_bloom_filter(items.select(inline("seeds")))
    excerpts = stage(
        _extract_excerpts(docs, bloom_filter, rule.shapes(short_sizes), rule.window),
        "excerpts",
    )
    aligned = _alignments(excerpts, items, rule).join(
        force_sort_merge_join(excerpts.drop("seeds")), "excerpt_no"
    )
    item_terms = items.select("item_no", "item_id", col("terms").alias("item_terms"))
    return _verify_overlaps(
        join_lookup(aligned, item_terms, ["item_no"], "excerpt_no"), rule
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return doc_id, contaminated, the sorted item_ids and the best overlap's n_matches for each row of ``docs``.

    Clean rows get an empty list and 0. Edge cases are handled as in :func:`find_overlaps`, and every input row
    produces its own output row.
    """
    overlaps = find_overlaps(docs, benchmark, rule).groupBy(
        _document_key(col("text_hash"))
    )
    item_ids = sort_array(collect_set(struct("item_id")))["item_id"]
    overlaps = overlaps.agg(
        item_ids.alias("item_ids"), F.max("n_matches").alias("n_matches")
    )
    doc_keys = docs.select(_document_key(xxhash64("text")))
    return join_lookup(
        doc_keys, stage(overlaps, "contaminated"), ["document"], "document", "left"
    ).select(
        "document.doc_id",
        isnotnull("n_matches").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("n_matches", lit(0)).alias("n_matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that overlap the benchmark, returning the rest unchanged."""
    contaminated_keys = stage(
        find_overlaps(docs, benchmark, rule)
        .select(_document_key(col("text_hash")))
        .distinct(),
        "contaminated",
    )
    keyed_docs = docs.select(struct("*").alias("row"), _document_key(xxhash64("text")))
    return join_lookup(
        keyed_docs, contaminated_keys, ["document"], "document", "left_anti"
    ).select("row.*")


def _document_key(text_hash: Column) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same doc_id."""
    return struct("doc_id", text_hash.alias("text_hash")).alias("document")


def _tokenize_terms(texts: pa.Array) -> Words:
    return split_terms(pc.replace_substring_regex(texts, r"\p{Han}", r" \0 "))


def _extract_seeds(
    terms: Words,
    hashes: np.ndarray,
    shapes: Mapping[int, Sequence[int]],
    bloom_filter: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, start index and shape id of seeds that lie within one text and pass the filter, by start."""

    def iter_seeds_by_shape() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for shape_id, offsets in shapes.items():
            seeds = window_hashes(hashes, offsets) ^ np.int64(shape_id).view(np.uint64)
            starts = np.arange(len(seeds))
            for shift in _PROBE_SHIFTS if bloom_filter is not None else ():
                bits = (seeds >> np.uint64(shift)).view(np.int64) & (
                    8 * len(bloom_filter) - 1
                )
                passing = np.flatnonzero(
                    bloom_filter.take(bits >> 3) >> (bits.astype(np.uint8) & 7) & 1
                )
                seeds, starts = seeds[passing], starts[passing]
            in_bounds = np.flatnonzero(
                starts + offsets[-1] < terms.bounds[terms.texts_of(starts) + 1]
            )
            yield seeds[in_bounds].view(np.int64), starts[in_bounds], np.full(
                len(in_bounds), shape_id
            )

    seeds, starts, shape_ids = map(np.concatenate, zip(*iter_seeds_by_shape()))
    order = np.argsort(starts, kind="stable")
    return seeds[order], starts[order], shape_ids[order]


def _index_benchmark_items(texts: pa.Array, rule: OverlapRule) -> pa.Array:
    """Compute each item's term hashes and seeds. An item that must match in full gets one seed of all its terms."""
    terms = _tokenize_terms(texts)
    hashes = terms.hashes()
    seeds, starts, shape_ids = _extract_seeds(
        terms, hashes, rule.shapes(range(1, rule.min_matches))
    )
    sizes = terms.counts[terms.texts_of(starts)]
    is_applicable = np.where(
        sizes < rule.min_matches, shape_ids == -sizes, shape_ids >= 0
    )
    seeds = seeds[is_applicable]
    starts = starts[is_applicable]
    seed_structs = to_struct_array(
        seed=seeds, position=starts - terms.bounds[terms.texts_of(starts)]
    )
    return to_struct_array(
        terms=to_list_array(hashes, terms.bounds),
        seeds=to_list_array(seed_structs, starts.searchsorted(terms.bounds)),
    )


def _build_seed_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all benchmark seeds and return it as a byte array."""
    n_bits = min(
        _MOST_FILTER_BITS,
        1 << (_FILTER_BITS_PER_SEED * (item_seeds.count() + 1)).bit_length(),
    )
    probes = [
        shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    bits = item_seeds.select(explode(array(probes)).alias("bit"))
    words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, "<i8")
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return bloom_filter.view(np.uint8)


def _extract_excerpts(
    docs: DataFrame,
    bloom_filter: np.ndarray,
    shapes: Mapping[int, Sequence[int]],
    window: int,
) -> DataFrame:
    """Extract short excerpts of each document's terms around the seeds that pass the filter, along with those seeds."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_from_chunk(texts: pa.Array) -> pa.Array:
        terms = _tokenize_terms(texts)
        hashes = terms.hashes()
        seeds, starts, _ = _extract_seeds(terms, hashes, shapes, broadcast_filter.value)
        block_starts = (
            starts - (starts - terms.bounds[terms.texts_of(starts)]) % _EXCERPT_TERMS
        )
        hit_bounds = np.append(
            np.flatnonzero(np.diff(block_starts, prepend=-1)), len(starts)
        )
        first_hits = starts[hit_bounds[:-1]]
        last_hits = starts[hit_bounds[1:] - 1]
        doc_indices = terms.texts_of(first_hits)
        excerpt_starts = np.maximum(first_hits - window, terms.bounds[doc_indices])
        sizes = (
            np.minimum(last_hits + window, terms.bounds[doc_indices + 1])
            - excerpt_starts
        )
        excerpt_structs = to_struct_array(
            offset=excerpt_starts - terms.bounds[doc_indices],
            terms=to_list_array(
                hashes[concat_ranges(excerpt_starts, sizes)], sizes_to_offsets(sizes)
            ),
            seeds=to_list_array(
                to_struct_array(
                    seed=seeds,
                    position=starts - excerpt_starts[parent_indices(hit_bounds)],
                ),
                hit_bounds,
            ),
        )
        return to_list_array(excerpt_structs, first_hits.searchsorted(terms.bounds))

    excerpts_udf = make_text_udf(
        extract_from_chunk,
        f"array<struct<offset long, terms array<long>, {_SEEDS_TYPE}>>",
    )
    doc_excerpts = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        excerpts_udf("text").alias("excerpts"),
    )
    excerpts = doc_excerpts.select("doc_id", "text_hash", inline("excerpts"))
    return excerpts.withColumn("excerpt_no", monotonically_increasing_id())


def _alignments(excerpts: DataFrame, items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Join excerpts to items on seeds and return the distinct candidate alignments (excerpt_no, item_no, shift)."""
    hits = excerpts.select("excerpt_no", "terms", inline("seeds"))
    item_seeds = items.select("item_no", "terms", inline("seeds")).withColumn(
        "item_position", col("position")
    )
    seed_counts = (
        item_seeds.filter(F.size("terms") >= rule.min_matches).groupBy("seed").count()
    )
    skewed_seeds = stage(
        seed_counts.filter(col("count") > _CROWD_SIZE).select("seed"), "crowded-seeds"
    )
    unskewed_item_seeds = join_lookup(
        item_seeds.drop("terms", "position"),
        skewed_seeds,
        ["seed"],
        "item_no",
        "left_anti",
    )
    candidates = join_lookup(
        hits.drop("terms"), unskewed_item_seeds, ["seed"], "excerpt_no"
    ).drop("seed")
    if not skewed_seeds.isEmpty():
        hits = join_lookup(
            hits.withColumn("terms", _seed_context_hashes(rule)),
            skewed_seeds,
            ["seed"],
            "excerpt_no",
        )
        item_seeds = join_lookup(
            item_seeds.withColumn("terms", _seed_context_hashes(rule)),
            skewed_seeds,
            ["seed"],
            "item_no",
        )
        candidates = candidates.unionByName(_join_skewed_seeds(hits, item_seeds, rule))
    return candidates.select(
        "excerpt_no", "item_no", (col("item_position") - col("position")).alias("shift")
    ).distinct()


def _seed_context_hashes(rule: OverlapRule) -> Column:
    """Hash each term that a minimal overlap containing this seed could cover, together with the seed and its offset."""

    def hash_term_at(offset: Column) -> Column:
        term = get("terms", (col("position") + offset).cast("int"))
        return when(term.isNotNull(), xxhash64("seed", offset, term))

    min_offset = min(offsets[-1] for offsets in rule.offsets) + 1 - rule.window
    return array_compact(
        transform(sequence(lit(min_offset), lit(rule.window - 1)), hash_term_at)
    )


def _join_skewed_seeds(
    hits: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join document hits to item occurrences of skewed seeds. Both need ``terms`` from :func:`_seed_context_hashes`.

    An overlap shares ``min_matches`` of those terms, so it still shares two after the item's ``min_matches - 2``
    most frequent terms are dropped. Every pair of remaining terms is used as a join key (prefix filtering). Item
    occurrences with identical terms are deduplicated for the join.
    """

    def explode_pair_keys(terms: str) -> Column:
        def pair_with_later_terms(term: Column, index: Column) -> Column:
            return transform(
                F.slice(terms, index + 2, F.size(terms)),
                lambda other: other.bitwiseXOR(term),
            )

        return explode(flatten(transform(terms, pair_with_later_terms))).alias("key")

    item_seeds = stage(
        item_seeds.select(
            xxhash64("terms").alias("context"), "terms", "item_no", "item_position"
        ),
        "contexts",
    )
    terms = item_seeds.dropDuplicates(["context"]).select(
        "context", explode("terms").alias("term")
    )
    term_counts = with_group_summary(terms, ["term"], "context", n_contexts=count("*"))
    by_frequency = sort_array(collect_list(struct("n_contexts", "term")), asc=False)[
        "term"
    ]
    rare_terms = term_counts.groupBy("context").agg(
        F.slice(by_frequency, rule.min_matches - 1, 2 * rule.window).alias("terms")
    )
    context_keys = stage(
        rare_terms.select("context", explode_pair_keys("terms")), "rare-pairs"
    )
    probes = hits.select("excerpt_no", "position", explode_pair_keys("terms"))
    matched = (
        join_lookup(probes, context_keys, ["key"], "excerpt_no").drop("key").distinct()
    )
    return join_lookup(
        matched, item_seeds.drop("terms"), ["context"], "excerpt_no"
    ).drop("context")


def _verify_overlaps(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare each excerpt with its aligned item and keep the matching terms in runs dense enough to satisfy ``rule``."""
    positions = sequence(lit(0), F.size("terms") - 1)
    shift = col("shift").cast("int")
    match_positions = F.filter(
        positions, lambda pos: get("terms", pos) == get("item_terms", pos + shift)
    )
    required_matches = least(lit(rule.min_matches), F.size("item_terms"))

    def get_dense_run(pos: Column, index: Column) -> Column:
        is_dense = (
            get("equal", index + required_matches - 1) - pos
            < required_matches + rule.max_substitutions
        )
        return F.slice(
            "equal", index + 1, when(is_dense, required_matches).otherwise(0)
        )

    covered_positions = array_distinct(flatten(transform("equal", get_dense_run)))
    matches = aligned.withColumn("equal", match_positions).withColumn(
        "place", explode(covered_positions)
    )
    doc_position = col("offset") + col("place")
    item_shift = (col("shift") - col("offset")).alias("item_lead")
    overlaps = matches.groupBy(
        "doc_id", "text_hash", "item_id", "item_no", item_shift
    ).agg(
        F.size(collect_set(doc_position)).cast("long").alias("n_matches"),
        F.min(doc_position).alias("first_term"),
        F.max(doc_position).alias("last_term"),
    )
    return overlaps.withColumn(
        "item_first_term", col("first_term") + col("item_lead")
    ).drop("item_no", "item_lead")
