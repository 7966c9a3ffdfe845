import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sheafcast.llm import hyperminhash
from sheafcast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from sheafcast.llm.queries import read_corpus_table, near_duplicate_groups
from sheafcast.llm.similarity import SimilarityConfig, verify_tiles
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.sessions import sorted_rows, without_broadcasts


def extract_shingles(text):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_groups(rows):
    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    groups = defaultdict(set, {doc_id: {doc_id} for doc_id, _ in shingle_sets})
    for (id_a, a), (id_b, b) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None and pair[1]], 2
    ):
        n_shared = len(a & b)
        if 100 * n_shared >= 75 * (len(a) + len(b) - n_shared):
            merged = groups[id_a] | groups[id_b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted_rows(
        [
            (i, len(shingles), min(groups[i]), i == min(groups[i]))
            for i, shingles in shingle_sets
        ]
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["the", "of", *generate_words(rng, 2)])
    return words


def build_edge_case_corpus():
    rng = random.Random(7)
    base, revision, boilerplate = (
        generate_words(rng, n_words) for n_words in (150, 120, 90)
    )
    texts = [apply_random_edits(rng, base, rng.randint(0, 8)) for _ in range(200)]
    texts += [
        apply_random_edits(rng, base, rng.randint(0, 4))[
            rng.randint(0, 30) : rng.randint(110, 150)
        ]
        for _ in range(60)
    ]
    texts += [
        base[: rng.randint(115, 150)] + generate_words(rng, rng.randint(15, 50))
        for _ in range(60)
    ]
    texts += [revision := apply_random_edits(rng, revision, 3) for _ in range(25)]
    texts += [
        boilerplate + generate_words(rng, rng.randint(10, 60)) for _ in range(120)
    ]
    texts += [apply_random_edits(rng, text, 2) for text in texts[-20:]]
    long_doc = generate_words(rng, 200_000)
    texts = [
        " ".join(words)
        for words in [
            *texts,
            long_doc,
            apply_random_edits(rng, long_doc, 50),
            long_doc[:100_000],
        ]
    ]
    texts += [generate_text(1, 40)] * 30 + [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "Été",
        "été",
        "one",
    ]
    texts += ["a b c d e f g h", "a b c d e f g", "k l m n o p q", "k l m n o p"]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, generate_text(1, 40)),
        (9000, generate_text(2, 60)),
        (9000, generate_text(3, 60)),
        (9001, generate_text(3, 61)),
    ]


def test_groups_match_brute_force_on_edge_cases(spark):
    rows = build_edge_case_corpus()
    assert sorted_rows(
        group_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    ) == brute_force_groups(rows)


def test_groups_match_brute_force_with_skewed_buckets_and_small_tiles(spark):
    rows = build_edge_case_corpus()
    with without_broadcasts(spark):
        groups_df = group_near_duplicates(
            documents(spark, rows), crowd_size=3, block_shingles=50_000
        )
        assert sorted_rows(groups_df) == brute_force_groups(rows)


def test_groups_match_brute_force_on_sample(spark, medium_sample):
    expected = brute_force_groups(
        read_corpus_table(spark, medium_sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(near_duplicate_groups(spark, medium_sample)) == expected


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    rows = [
        (3, generate_text(1, 80)),
        (2, generate_text(1, 81)),
        (2, generate_text(1, 81)),
        (5, None),
        (6, None),
        (None, generate_text(1, 80)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert sorted_rows(deduplicated_df) == sorted_rows(
        with_conflicting_columns(documents(spark, rows[2:]))
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_verify_tiles_returns_spanning_forest_instead_of_all_pairs():
    tile = {"low": 0, "high": 0}
    rows = [
        {
            "tile": tile,
            "doc_id": n,
            "label": n,
            "block": 0,
            "text": f"{generate_text(1, 99)} {n}",
        }
        for n in range(60)
    ]
    assert (
        sum(
            map(
                len,
                verify_tiles([pa.RecordBatch.from_pylist(rows)], SimilarityConfig()),
            )
        )
        == 59
    )


def build_sketches(hash_sets):
    return hyperminhash.sketch(
        np.sort(hash_sets).ravel(), np.arange(len(hash_sets) + 1) * hash_sets.shape[1]
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1010101010_111 << 39
    (registers,) = build_sketches(
        np.array([[min_hash, min_hash + (1 << 54)]], np.uint64)
    )
    assert (
        registers[7] == (3 + 1) << 10 | 0b1010101010
        and np.count_nonzero(registers) == 1
    )


@pytest.mark.parametrize("size", [200, 5000])
def test_estimate_corrects_for_expected_collisions_between_disjoint_sets(size):
    registers = build_sketches(
        np.random.default_rng(1).integers(0, 1 << 64, (600, size), np.uint64)
    )
    left_sketches = registers[:300]
    right_sketches = registers[300:]
    sizes = np.full(300, size)
    mean_collisions = np.mean(
        [
            ((right_sketches == sketch) & (sketch > 0)).sum(axis=1)
            for sketch in left_sketches
        ]
    )
    assert mean_collisions == pytest.approx(
        hyperminhash.expected_collisions(size, sizes)[0], rel=0.1
    )
    estimates = [
        hyperminhash.estimate_similarity(sketch, size, right_sketches, sizes)[0]
        for sketch in left_sketches
    ]
    assert abs(np.mean(estimates)) < 0.2 * mean_collisions / 256


@pytest.mark.parametrize("size", [7, 70, 1400])
def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter(size):
    union = np.random.default_rng(size).integers(
        0, 1 << 64, (1000, size * 8 // 7), np.uint64
    )
    left_sketches = build_sketches(union[:, :size])
    right_sketches = build_sketches(union[:, -size:])
    assert (
        (
            hyperminhash.compute_band_keys(left_sketches, 40, 4)
            == hyperminhash.compute_band_keys(right_sketches, 40, 4)
        )
        .any(axis=1)
        .all()
    )
    for pair in zip(left_sketches, right_sketches):
        assert SimilarityConfig().plausible(
            0, np.array([1]), np.array(pair), np.array([size, size])
        ).tolist() == [1]


def test_rejects_bands_exceeding_sketch_size():
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(n_bands=100)
