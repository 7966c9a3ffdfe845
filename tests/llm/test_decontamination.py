import random
import re
from collections import defaultdict

import pytest

from sheafcast.llm import decontamination
from sheafcast.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from sheafcast.llm.queries import benchmark_contamination, read_corpus_table
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.sessions import sorted_rows, without_broadcasts

BENCHMARK_SCHEMA = "item_id long, text string"
OVERLAP_COLUMNS = [
    "doc_id",
    "item_id",
    "n_matches",
    "first_term",
    "last_term",
    "item_first_term",
]


def extract_terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(docs, items):
    inverted_index = defaultdict(list)
    for item_id, text in items:
        for item_pos, term in enumerate(terms := extract_terms(text)):
            inverted_index[term].append((item_id, min(12, len(terms)), item_pos))
    overlaps = []
    for doc_id, text in docs:
        diagonals = defaultdict(list)
        for doc_pos, term in enumerate(extract_terms(text)):
            for item_id, min_matches, item_pos in inverted_index[term]:
                diagonals[item_id, min_matches, item_pos - doc_pos].append(doc_pos)
        for (item_id, min_matches, offset), match_positions in diagonals.items():
            windows = [
                match_positions[start : start + min_matches]
                for start in range(len(match_positions) - min_matches + 1)
            ]
            if covered := {
                doc_pos
                for window in windows
                if window[-1] - window[0] < min_matches + 3
                for doc_pos in window
            }:
                overlaps.append(
                    (
                        doc_id,
                        item_id,
                        len(covered),
                        min(covered),
                        max(covered),
                        min(covered) + offset,
                    )
                )
    return sorted_rows(overlaps)


def generate_contaminated_corpus():
    """Generate synthetic benchmark items and documents containing excerpts of them with random word substitutions."""
    rng = random.Random(5)
    vocabulary = generate_text(0, 40).split()
    items = [
        rng.choices(vocabulary, k=n_words)
        for n_words in (7, 8, 11, 12, 14, 30, 60, 300)
    ]
    docs = []
    for doc_id in range(300):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.1, 0.2, 0.35])
        excerpt = [
            rng.choice(vocabulary) if rng.random() < substitution_rate else word
            for word in item[rng.choice([0, 0, 2]) :]
        ]
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 1, 55, 130])) for _ in range(2)
        )
        docs.append((doc_id, " ".join(prefix + excerpt + suffix)))
    return docs, [(item_id, " ".join(words)) for item_id, words in enumerate(items)]


def test_overlaps_match_brute_force(spark):
    docs, items = generate_contaminated_corpus()
    overlaps_df = find_overlaps(
        documents(spark, docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    ).select(OVERLAP_COLUMNS)
    assert 100 < len(expected := brute_force_overlaps(docs, items)) < 250
    assert sorted_rows(overlaps_df) == expected


def test_overlaps_match_brute_force_when_benchmark_exceeds_filter_and_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", 64)
    docs, items = generate_contaminated_corpus()
    with without_broadcasts(spark):
        overlaps_df = find_overlaps(
            documents(spark, docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
        ).select(OVERLAP_COLUMNS)
        assert sorted_rows(overlaps_df) == brute_force_overlaps(docs, items)


def test_overlaps_match_brute_force_when_seeds_are_treated_as_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_CROWD_SIZE", 0)
    docs, items = generate_contaminated_corpus()
    overlaps_df = find_overlaps(
        documents(spark, docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    ).select(OVERLAP_COLUMNS)
    assert sorted_rows(overlaps_df) == brute_force_overlaps(docs, items)


def test_phrase_shared_by_all_items_and_documents_does_not_cause_join_explosion(
    spark, monkeypatch
):
    row_counts = []
    original_alignments = decontamination._alignments

    def spy_alignments(*args):
        alignments_df = original_alignments(*args)
        row_counts.append(alignments_df.count())
        return alignments_df

    monkeypatch.setattr(decontamination, "_alignments", spy_alignments)
    texts = [
        (n, f"own{n} " * 9 + generate_text(1, 11 - n % 5) + f" own{n}" * 9)
        for n in range(1500)
    ]
    docs, items = texts[:1001], texts[1000:]
    overlaps_df = find_overlaps(
        documents(spark, docs), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert overlaps_df.select("doc_id", "item_id").collect() == [
        (1000, 1000)
    ] and row_counts[0] < len(docs) + len(items)


def test_short_and_chinese_items_are_matched_in_full(spark):
    items = [
        "Who wrote the novel Zorp and Wug?",
        "Define wug",
        "太阳系中最大的行星是哪一颗？",
        "谁写了这本书",
    ]
    benchmark_df = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    texts = [
        items[0],
        f"{generate_text(1, 30)} define: WUG.",
        f"老师问{items[2]}没人回答",
        "是谁写了这本书呢",
        "谁写了那本书",
    ]
    docs_df = documents(spark, list(enumerate([*texts, items[0].replace("the", "a")])))
    expected_flagged = [
        (0, True, [0], 7),
        (1, True, [1], 2),
        (2, True, [2], 13),
        (3, True, [3], 6),
    ]
    assert sorted(flag_contamination(docs_df, benchmark_df).collect()) == [
        *expected_flagged,
        (4, False, [], 0),
        (5, False, [], 0),
    ]
    assert {
        row.doc_id
        for row in find_overlaps(
            docs_df, benchmark_df, OverlapRule(min_item_terms=7)
        ).collect()
    } == {0, 2}


def test_edge_case_rows_are_flagged_and_dropped_independently(spark):
    item = generate_text(1, 20)
    words = item.split()
    benchmark_df = spark.createDataFrame(
        [(7, item), (7, item), (8, None), (9, ""), (None, generate_text(2, 15))],
        BENCHMARK_SCHEMA,
    )
    contaminated_rows = [
        (1, f"{generate_text(3, 200_000)} {item}"),
        (None, ",\n".join(words).upper()),
        *[(3, generate_text(2, 15))] * 2,
    ]
    clean_rows = [
        (1, generate_text(4, 50)),
        (None, None),
        (4, ""),
        (5, " ".join(words[:10])),
        (6, " ".join(words[10:])),
    ]
    docs_df = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    expected = [
        (1, True, [7], 20),
        (None, True, [7], 20),
        (3, True, [None], 15),
        (3, True, [None], 15),
    ]
    expected += [(doc_id, False, [], 0) for doc_id, _ in clean_rows]
    assert sorted_rows(
        flag_contamination(docs_df, with_conflicting_columns(benchmark_df))
    ) == sorted_rows(expected)
    decontaminated_df = drop_contaminated(docs_df, benchmark_df)
    assert sorted_rows(decontaminated_df) == sorted_rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_handles_empty_documents_or_benchmark(spark):
    docs_df = documents(spark, [(1, generate_text(1, 30))])
    benchmark_df = spark.createDataFrame([(1, generate_text(1, 30))], BENCHMARK_SCHEMA)
    assert flag_contamination(docs_df, benchmark_df.limit(0)).collect() == [
        (1, False, [], 0)
    ]
    assert flag_contamination(docs_df.limit(0), benchmark_df).collect() == []


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask fits"):
        OverlapRule(masks=OverlapRule().masks[:-1])


def test_flags_match_brute_force_on_sample(spark, small_sample):
    docs = (
        read_corpus_table(spark, small_sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        row[:2]
        for row in brute_force_overlaps(
            docs, read_corpus_table(spark, small_sample, "benchmark").collect()
        )
    }
    flags = benchmark_contamination(spark, small_sample).collect()
    assert len(flags) == len(docs)
    assert (
        {(row.doc_id, item_id) for row in flags for item_id in row.item_ids}
        == expected
        != set()
    )
