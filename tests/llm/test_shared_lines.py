import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from sheafcast.llm import shared_lines
from sheafcast.llm.queries import read_corpus_table, deduplicated_lines
from sheafcast.llm.shared_lines import (
    SharedLineRule,
    apply_bitmaps,
    drop_shared_lines,
    keep_bitmaps,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.sessions import sorted_rows, get_partition_sizes, without_broadcasts

FOOTER = "All rights are reserved, É"
RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def brute_force_drop_shared_lines(rows, rule=SharedLineRule()):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= rule.min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= rule.min_documents
    }
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted_rows(expected)


def test_line_shared_by_three_documents_is_kept_only_in_last(spark):
    two_doc_line = "only two documents have this"
    short_line = "é" * 19
    rows = [
        (1, f"a\n \t{FOOTER.upper()}\r\n{two_doc_line}\n{short_line}\n{FOOTER}"),
        (2, f"{FOOTER}\n{short_line}\n"),
        (3, f"{FOOTER}\n{two_doc_line}\n{two_doc_line}\n{short_line}\n{FOOTER}"),
        (4, FOOTER.lower()),
    ]
    assert sorted(drop_shared_lines(documents(spark, rows)).collect()) == [
        (1, f"a\n{two_doc_line}\n{short_line}", 5, 2),
        (2, f"{short_line}\n", 3, 1),
        (*rows[2], 5, 0),
        (*rows[3], 1, 0),
    ]


@pytest.mark.parametrize(
    "rule",
    [
        SharedLineRule(),
        SharedLineRule(min_chars=0, min_documents=2),
        SharedLineRule(min_documents=9),
    ],
)
def test_matches_brute_force_with_many_partitions_and_small_batches(spark, rule):
    rng = random.Random(2)
    line_pool = ["", *(generate_text(seed, rng.randint(1, 6)) for seed in range(400))]
    weights = [1 / rank for rank in range(1, len(line_pool) + 1)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, weights, k=rng.randint(1, 12))))
        for doc_id in range(-100, 100)
    ]
    with without_broadcasts(spark):
        assert sorted_rows(
            drop_shared_lines(documents(spark, rows), rule)
        ) == brute_force_drop_shared_lines(rows, rule)


def test_documents_spanning_whole_partitions_are_counted_once(spark):
    shared_line = generate_text(1, 9)
    rows = [
        (1, f"{FOOTER}\n{shared_line}\n" * 300),
        (2, f"{FOOTER}\n{shared_line}\n" * 300),
        (0, shared_line),
    ]
    with without_broadcasts(spark):
        actual = sorted_rows(drop_shared_lines(documents(spark, rows)))
    assert actual == brute_force_drop_shared_lines(rows) and [
        row[-1] for row in actual
    ] == [1, 300, 0]


def test_line_shared_by_all_documents_does_not_skew_partitions(spark, monkeypatch):
    staged_dfs = {}
    original_stage = shared_lines.stage

    def spy_stage(df, purpose):
        staged_dfs[purpose] = df
        return original_stage(df, purpose)

    monkeypatch.setattr(shared_lines, "stage", spy_stage)
    with without_broadcasts(spark):
        assert (
            keep_bitmaps(
                documents(spark, [(doc_id, FOOTER) for doc_id in range(2000)])
            ).count()
            == 1999
        )
        assert max(get_partition_sizes(staged_dfs["later-lines"])) < 500
        assert staged_dfs["later-lines"].filter("is_open").count() <= 3 * 8


def test_handles_edge_case_rows(spark):
    long_text = f"{FOOTER}\nshort\n" * 150_000
    rows = [
        (1, None),
        (2, ""),
        (3, FOOTER),
        (3, FOOTER),
        (3, f"x\n{FOOTER}"),
        (None, FOOTER),
        (4, long_text),
        (5, FOOTER),
    ]
    rows += [(6, generate_text(1, 9))] * 3 + [
        (7, generate_text(1, 9)),
        (None, generate_text(1, 9)),
        (None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = drop_shared_lines(
        docs_df.withColumns(
            {
                "n_lines": docs_df.kept,
                "keep_bitmap": docs_df.kept,
                "position": docs_df.kept,
            }
        )
    )
    assert sorted_rows(
        result_df.select(RESULT_COLUMNS)
    ) == brute_force_drop_shared_lines(rows)
    assert result_df.select("keep_bitmap", "text_hash", "row").distinct().collect() == [
        ("extra",) * 3
    ]
    assert drop_shared_lines(docs_df.limit(0)).collect() == []


def test_bitmaps_are_compressed_and_apply_only_to_original_text(spark):
    rows = [(1, f"{FOOTER}\nshort\n" * 40_000), (2, f"a\n{FOOTER}\nb"), (3, FOOTER)]
    bitmaps_df = keep_bitmaps(documents(spark, rows))
    bitmaps_by_id = dict(bitmaps_df.select("doc_id", "keep_bitmap").collect())
    assert set(bitmaps_by_id) == {1, 2} and len(bitmaps_by_id[1]) < 100
    assert zlib.decompress(bitmaps_by_id[2], -zlib.MAX_WBITS) == bytes([0b11111101])
    edited_df = documents(spark, [rows[1], (2, "a\nnew\nb")])
    assert sorted(apply_bitmaps(edited_df, bitmaps_df).collect()) == [
        (2, "a\nb", 3, 1),
        (2, "a\nnew\nb", 3, 0),
    ]


def test_query_matches_brute_force_on_sample(spark, medium_sample):
    expected = brute_force_drop_shared_lines(
        read_corpus_table(spark, medium_sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    digests = [
        (doc_id, *counts, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, *counts in expected
    ]
    assert sorted_rows(deduplicated_lines(spark, medium_sample)) == sorted_rows(digests)
    assert sum(n_dropped for *_, n_dropped in expected) > 0
