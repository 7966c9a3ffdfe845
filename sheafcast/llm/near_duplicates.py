"""Near-duplicate detection with HyperMinHash LSH, verified on full shingle sets.

1. Sketch each document once. Documents with identical shingle sets are linked immediately and
   collapsed to one representative.
2. Hash bands of registers into LSH buckets. A bucket's leader is its most central member. Buckets with
   the same leader merge into one candidate group (the ``circle`` column), so a cluster is compared once
   rather than once per band.
3. Within each group, use collision-corrected estimates from the stored sketches to select the documents
   whose texts need fetching. A fixed-size Bloom filter keeps the other texts out of that shuffle.
4. Hot buckets, caused by mass duplication or boilerplate, skip that comparison. Each member is checked
   against one leader, which resolves mass duplicates. An exact prefix filter then regroups the members
   by their rarest shingles, separating those that share only boilerplate and pruning those whose set
   sizes rule out a match.
5. Split the groups into tiles (pairs of blocks) of bounded size. Each tile verifies candidate pairs not
   yet known to be connected, and returns a spanning forest instead of all pairs.
6. Run connected components to assign group IDs.

Cost is linear in corpus size, except when very many distinct texts share their rarest shingles without
being similar to their leader. Those are still compared exhaustively, tile by tile.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from sheafcast.llm import hyperminhash
from sheafcast.llm.arrays import to_list_array, to_struct_array, mix64
from sheafcast.llm.batches import make_text_udf
from sheafcast.llm.similarity import (
    SimilarityConfig,
    compare_with_leaders,
    screen_circles,
    verify_tiles,
)
from sheafcast.operators.broadcasts import bloom_filter_by_keys
from sheafcast.operators.components import connected_components
from sheafcast.operators.joins import join_lookup, salt_bitmask, with_group_summary
from sheafcast.runtime import force_sort_merge_join, stage

HOT_BUCKET_SIZE = 128
BLOCK_SHINGLES = 2_000_000
# Each document counts as at least this many shingles, which also caps the number of documents per block.
_MIN_DOC_LOAD = 2_000
# Fixed size of the broadcast table used to rank shingles by frequency.
_FREQUENCY_TABLE_SIZE = 1 << 22
# Member categories within a candidate group (the ``side`` column). Members already linked to the leader
# need no comparison with each other, nor do those too long to match. Open members are compared with all.
_SIDES = _OPEN, _LINKED, _TOO_LONG = range(3)


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    crowd_size: int = HOT_BUCKET_SIZE,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates, returning doc_id, n_shingles, component_id and kept for each (doc_id, text) row.

    ``component_id`` is the smallest ID in the connected component, and that document is the one kept.
    Buckets with more than ``crowd_size`` documents are treated as hot, and each task holds two blocks of
    about ``block_shingles`` shingles at a time. Neither setting affects the result.

    A text that is null or has no words has no shingles and matches nothing. A row with a null ID also
    matches nothing; it gets a null component and is kept. Rows sharing an ID are treated as one document
    that can match through any of its texts, and each produces an output row. Texts are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sketches = stage(sketch_documents(docs, similarity), "sketches")
    valid_sketches = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    edges = _link_similar_sets(
        docs, valid_sketches, similarity, crowd_size, block_shingles
    )
    roots = connected_components(
        edges.union(_link_exact_duplicates(valid_sketches))
    ).toDF("doc_id", "root")
    component = coalesce("root", "doc_id")
    return sketches.join(force_sort_merge_join(roots), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`group_near_duplicates` marks as kept, unchanged.

    Rows with the same ID and text are deduplicated to one. All rows with a null ID are kept.
    """
    groups = (
        group_near_duplicates(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = stage(
        groups.filter(~col("kept") | (col("count") > 1)).drop("count"), "copies"
    )
    rows = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    unique_rows = join_lookup(
        rows, duplicate_ids.drop("kept"), ["doc_id"], "text_hash", "left_anti"
    ).select("row.*")
    if (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        return unique_rows
    grouped = join_lookup(rows, repeated_ids, ["doc_id"], "text_hash").groupBy(
        "doc_id", "text_hash"
    )
    return unique_rows.union(
        grouped.agg(min_by("row", col("row").cast("string")).alias("row")).select(
            "row.*"
        )
    )


def sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's doc_id, n_shingles, 128-bit shingle set ``fingerprint`` and 512-byte ``registers``."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles, offsets = hyperminhash.compute_shingle_sets(
            texts, similarity.shingle_words
        )
        low, high = (
            np.diff(np.insert(hashes.cumsum(), 0, 0)[offsets])
            for hashes in (shingles, mix64(shingles))
        )
        return to_struct_array(
            n_shingles=np.diff(offsets),
            fingerprint=to_struct_array(
                low=low.view(np.int64), high=high.view(np.int64)
            ),
            registers=hyperminhash.to_binary(hyperminhash.sketch(shingles, offsets)),
        )

    sketch_udf = make_text_udf(
        compute_sketches,
        "n_shingles long, fingerprint struct<low: long, high: long>, registers binary",
    )
    return docs.select("doc_id", sketch_udf("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each document to the smallest doc_id with an identical shingle set."""
    fingerprints = sketches.select("doc_id", "fingerprint.*")
    has_duplicates = col("first") < col("last")
    duplicates = with_group_summary(
        fingerprints,
        ["low", "high"],
        "doc_id",
        has_duplicates,
        first=F.min("doc_id"),
        last=F.max("doc_id"),
    )
    return duplicates.select("doc_id", col("first").alias("partner"))


def _link_similar_sets(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    crowd_size: int,
    block_shingles: int,
) -> DataFrame:
    """Return enough edges (doc_id, partner) to connect all documents with similar but distinct shingle sets."""
    representatives = stage(_band_distinct_sets(sketches, similarity), "bands")
    assignments = stage(
        _assign_candidate_groups(representatives, crowd_size), "circles"
    )
    screened = (
        assignments.select(
            explode("circles").alias("circle"),
            "doc_id",
            "home",
            "n_shingles",
            "registers",
        )
        .repartition("circle")
        .sortWithinPartitions("circle")
        .mapInArrow(
            partial(screen_circles, similarity=similarity), "circle long, doc_id long"
        )
    )
    hot_members = assignments.filter(isnotnull("leader")).select(
        "doc_id", "leader", "centrality"
    )
    candidates = screened.unionByName(hot_members, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    candidates = candidates.agg(
        collect_set("circle").alias("circles"),
        *(F.max(c).alias(c) for c in hot_members.columns[1:]),
    )
    sizes = assignments.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
    candidates = stage(
        candidates.join(force_sort_merge_join(sizes), "doc_id"), "candidates"
    )
    candidate_docs = bloom_filter_by_keys(docs, candidates.select("doc_id")).join(
        force_sort_merge_join(candidates), "doc_id"
    )
    texts = stage(candidate_docs.dropDuplicates(["doc_id", "text"]), "candidate-texts")

    members = texts.select(
        explode("circles").alias("circle"),
        lit(False).alias("crowded"),
        "doc_id",
        "n_shingles",
        col("doc_id").alias("label"),
        lit(_OPEN).alias("side"),
    )
    if hot_members.isEmpty():
        return _verify_candidates(members, texts, similarity, block_shingles)
    prefixes = stage(
        _match_hot_bucket_leaders(texts.filter(isnotnull("leader")), similarity),
        "prefixes",
    )
    members = stage(
        members.unionByName(_group_by_rare_shingles(prefixes, similarity)), "members"
    )
    leader_edges = prefixes.filter(col("position") == 0).select("doc_id", "label")
    return _verify_candidates(members, texts, similarity, block_shingles).union(
        leader_edges
    )


def _band_distinct_sets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the smallest doc_id per distinct set, with its LSH buckets. Skip sets too small to match another."""

    @arrow_udf("array<long>")
    def compute_buckets(registers: pa.Array) -> pa.Array:
        keys = hyperminhash.compute_band_keys(
            hyperminhash.from_binary(registers),
            similarity.n_bands,
            similarity.band_size,
        )
        return to_list_array(
            keys.ravel(), np.arange(len(keys) + 1) * similarity.n_bands
        )

    size = col("n_shingles")
    by_fingerprint = sketches.filter(similarity.reached(size, size, size + 1)).groupBy(
        "fingerprint.low", "fingerprint.high"
    )
    representatives = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"),
        *(first(c).alias(c) for c in ("n_shingles", "registers")),
    )
    return representatives.select(
        "doc_id",
        "n_shingles",
        "registers",
        compute_buckets("registers").alias("buckets"),
    )


def _most_central_member(*extra_columns: str) -> Column:
    """Aggregate to the member that shares buckets with the most documents, a likely source of the others."""
    return F.max(struct("centrality", "doc_id", *extra_columns))


def _assign_candidate_groups(representatives: DataFrame, crowd_size: int) -> DataFrame:
    """Assign each document that shares a bucket its candidate groups (``circles``), the most central of
    those groups (``home``), and the most central ``leader`` of its hot buckets, if any.
    """
    entries = representatives.select("doc_id", explode("buckets").alias("bucket"))
    collisions = with_group_summary(
        entries, ["bucket"], "doc_id", col("size") > 1, size=count("*")
    )
    collisions = stage(
        collisions.withColumn(
            "centrality", F.sum("size").over(Window.partitionBy("doc_id"))
        ),
        "buckets",
    )
    with_leaders = with_group_summary(
        collisions, ["bucket"], "doc_id", head=_most_central_member()
    )
    is_small_bucket = col("size") <= crowd_size
    assignments = with_leaders.groupBy("doc_id").agg(
        F.max("centrality").alias("centrality"),
        collect_set(when(is_small_bucket, col("head.doc_id"))).alias("circles"),
        F.max(when(is_small_bucket, col("head")))["doc_id"].alias("home"),
        F.max(when(~is_small_bucket, col("head")))["doc_id"].alias("leader"),
    )
    return assignments.join(
        force_sort_merge_join(representatives.drop("buckets")), "doc_id"
    )


def _match_hot_bucket_leaders(
    hot_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare hot bucket members with their leader, returning each ``label`` once per rare-shingle ``position``."""
    follower_counts = hot_members.groupBy("leader").agg(
        count("*").alias("n_followers"), salt_bitmask("doc_id")
    )
    leader_texts = hot_members.select(
        col("doc_id").alias("leader"), coalesce("text", lit("")).alias("leader_text")
    )
    leaders = stage(
        leader_texts.join(force_sort_merge_join(follower_counts), "leader"), "leaders"
    )
    frequencies = hot_members.sparkSession.sparkContext.broadcast(
        _estimate_shingle_frequencies(leaders, similarity)
    )
    followers = join_lookup(
        hot_members.drop("circles"), leaders, ["leader"], "doc_id"
    ).mapInArrow(
        lambda batches: compare_with_leaders(batches, similarity, frequencies.value),
        "doc_id long, centrality long, n_shingles long, label long, prefix array<long>",
    )
    return followers.select(
        "*", posexplode("prefix").alias("position", "shingle")
    ).drop("prefix")


def _estimate_shingle_frequencies(
    leaders: DataFrame, similarity: SimilarityConfig
) -> np.ndarray:
    """Build a hashed frequency table of the leaders' shingles, weighted by each leader's follower count.

    The prefix filter is exact under any shingle ordering, so hash collisions only affect performance.
    """

    def compute_table_indices(texts: pa.Array) -> pa.Array:
        shingles, offsets = hyperminhash.compute_shingle_sets(
            texts, similarity.shingle_words
        )
        return to_list_array(shingles % np.uint64(_FREQUENCY_TABLE_SIZE), offsets)

    indexed = leaders.select(
        "n_followers",
        make_text_udf(compute_table_indices, "array<long>")("leader_text").alias(
            "cells"
        ),
    )
    totals = (
        indexed.select("n_followers", explode("cells").alias("cell"))
        .groupBy("cell")
        .sum("n_followers")
        .toArrow()
    )
    frequencies = np.zeros(_FREQUENCY_TABLE_SIZE, np.float32)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _group_by_rare_shingles(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate groups of hot bucket members that share a rare shingle and could still add an edge.

    A pair only needs comparing under its first shared shingle, and the later that shingle's position, the
    smaller a match must be (``reach``). Every new edge involves an unlinked member, i.e. one whose label
    differs from the group leader's.
    """
    size, label = col("n_shingles"), col("label")
    entries = prefixes.withColumn(
        "reach", similarity.largest_partner(size, col("position"))
    ).drop("position")
    aggregates = {
        "head": _most_central_member("label"),
        "smallest": F.min(size),
        "divided": F.min(label) < F.max(label),
    }
    with_leaders = with_group_summary(
        entries, ["shingle"], "doc_id", col("divided"), **aggregates
    )
    with_leaders = stage(
        with_leaders.filter(col("reach") >= col("smallest")), "rare-shingles"
    )

    is_unlinked = label != col("head.label")
    max_match_size = F.max(when(is_unlinked, col("reach")))
    bounded = with_group_summary(
        with_leaders,
        ["shingle"],
        "doc_id",
        isnotnull("rivals_reach"),
        rivals_reach=max_match_size,
    )
    is_too_long = size > col("rivals_reach")
    side = when(~is_unlinked, _LINKED).when(is_too_long, _TOO_LONG).otherwise(_OPEN)
    members = bounded.filter(is_unlinked | ~is_too_long).groupBy(
        col("head.doc_id").alias("circle"), "doc_id", "label"
    )
    return members.agg(
        lit(True).alias("crowded"),
        F.max(size).alias("n_shingles"),
        F.min(side).alias("side"),
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each member a ``block`` among its group's ``n_blocks``, and a range of same-side blocks to ``skip``."""
    load = greatest("n_shingles", lit(_MIN_DOC_LOAD))
    side = col("side")
    side_loads = [F.sum(when(side == side_id, load).otherwise(0)) for side_id in _SIDES]
    block_counts = [
        least(ceil(total / block_shingles), count_if(side == side_id))
        for side_id, total in zip(_SIDES, side_loads)
    ]
    bounds = array(*accumulate(block_counts, initial=lit(0)))
    is_small = F.sum(load) <= block_shingles
    with_bounds = with_group_summary(
        members, ["circle", "crowded"], "doc_id", bounds=bounds, is_small=is_small
    )

    start = col("bounds")[side]
    end = col("bounds")[side + 1]
    is_split = ~col("is_small")
    block = start + pmod(xxhash64("doc_id", "circle"), end - start)
    return with_bounds.select(
        *("doc_id", "label", "circle", "crowded"),
        when(is_split, block).otherwise(0).alias("block"),
        when(is_split, array_max("bounds")).otherwise(1).alias("n_blocks"),
        when(is_split & (side != _OPEN), array(start, end))
        .otherwise(lit([0, 0]))
        .alias("skip"),
    )


def _verify_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Replicate each member's text to the tiles containing its block, and verify candidate pairs per tile."""

    def index_range(start: Column, end: Column) -> Column:
        return F.slice(sequence(start, end), 1, (end - start).cast("int"))

    block_texts = _assign_blocks(members, block_shingles).join(
        force_sort_merge_join(texts.select("doc_id", "text")), "doc_id"
    )
    partner_blocks = concat(
        index_range(lit(0), col("skip")[0]),
        index_range(col("skip")[1], col("n_blocks")),
    )
    paired = block_texts.withColumn("partner", explode(partner_blocks))
    low = least("block", "partner").alias("low")
    high = greatest("block", "partner").alias("high")
    return (
        paired.select(
            struct("circle", "crowded", low, high).alias("tile"),
            "doc_id",
            "label",
            "block",
            "text",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(verify_tiles, similarity=similarity), "doc_id long, partner long"
        )
    )
