import hashlib
import json
import os
import pickle
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheafcast.llm.alignment import (
    DIGEST_COLUMN,
    SCORE_COLUMNS,
    SIZE_COLUMNS,
    align_tokens,
    alignment_groups,
    count_links,
    score_links,
)
from sheafcast.llm.encoders import ByteLevelEncoder, WordIndex, load_encoder
from sheafcast.llm.queries import (
    BYTE_LEVEL_FILE,
    VOCABULARY_FILE,
    read_corpus_table,
    document_alignments,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.sessions import get_executed_plan, sorted_rows, without_broadcasts

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b\n\n",
    "<s>x</s><|endoftext|><0x41>",
    "has ▁ in it",
    "日本語😀\x00 it's 2024",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders():
    return load_encoder(get_tokenizer_path(BYTE_LEVEL_FILE)), load_encoder(
        get_tokenizer_path(VOCABULARY_FILE)
    )


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(BYTE_LEVEL_FILE))
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(VOCABULARY_FILE)
    )


def groups_of(text):
    """Return the A and B token IDs of each alignment group, computed directly with the reference tokenizers.

    A byte-level token has one character per byte, so its string length equals its byte length.
    """
    tokenizer_a, tokenizer_b = libraries()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [(token_id, tokenizer_b.id_to_piece(token_id)) for token_id in b_ids]
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in pieces
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return []
    end_offsets = [
        list(accumulate(map(len, tokens)))
        for tokens in (a_encoding.tokens, piece_bytes)
    ]
    shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
    sides = []
    for ids, side_offsets in zip((a_encoding.ids, b_ids), end_offsets):
        stops = [
            index + 1
            for index, end in enumerate(side_offsets)
            if end in shared_boundaries
        ]
        sides.append([ids[start:stop] for start, stop in zip([0, *stops], stops)])
    return list(zip(*sides))


def count_expected_links(groups) -> Counter:
    links = Counter()
    for a_ids, b_ids in groups:
        for (a_id, a_count), (b_id, b_count) in product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a_id, b_id] += a_count * b_count
    return links


def brute_force_scores(rows):
    aligned = [
        (doc_id, groups := groups_of(text), count_expected_links(groups))
        for doc_id, text in rows
    ]
    doc_counts = Counter(pair for *_, links in aligned for pair in links)
    max_counts = defaultdict(int)
    expected = []
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, groups, links in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)] + [
            len(groups),
            links.total(),
        ]
        n_best = sum(
            n_links
            for pair, n_links in links.items()
            if doc_counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(n_links * doc_counts[pair] for pair, n_links in links.items())
        expected.append(
            (
                doc_id,
                *sizes,
                n_best,
                count_sum,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return sorted_rows(expected)


def score_documents(docs_df):
    aligned_df = align_tokens(docs_df, *encoders())
    return score_links(aligned_df, count_links(aligned_df)).select(
        "doc_id", *SIZE_COLUMNS, *SCORE_COLUMNS, DIGEST_COLUMN
    )


@settings(deadline=None)
@given(st.text() | st.text("ab 's\n\t1é!", max_size=40))
def test_fast_encoder_matches_reference_tokenizer(text):
    assert (
        encoders()[0].encode(text).tolist()
        == libraries()[0].encode(f" {text}", add_special_tokens=False).ids
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab   's\n\t1é!\xa0", max_size=60)
        | st.text(max_size=9)
        | st.just("a ▁ b"),
        min_size=1,
    )
)
def test_encoding_deduplicated_words_matches_per_text_encoding(texts):
    for encoder in encoders():
        ids, offsets, _ = encoder.encode_all(WordIndex(texts))
        for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
            assert not text or list(ids[start:end]) == list(encoder.encode(text))


def test_byte_level_encoder_handles_other_configs_and_long_whitespace():
    lowercase_config = json.loads(encoders()[0].source) | {
        "normalizer": {"type": "Lowercase"}
    }
    assert list(
        ByteLevelEncoder(json.dumps(lowercase_config).encode()).encode("HELLO")
    ) == list(encoders()[0].encode("hello"))
    long_whitespace_text = "\n" * 1_200_000 + "x"
    assert (
        encoders()[0].encode(long_whitespace_text).tolist()
        == libraries()[0]
        .encode(f" {long_whitespace_text}", add_special_tokens=False)
        .ids
    )
    with pytest.raises(ValueError, match="keeps every byte"):
        load_encoder(get_tokenizer_path("word_bpe_49k.json"))


def test_unpacks_groups_and_marks_all_tied_pairs_as_best(spark):
    texts = [*EDGE_CASE_TEXTS, "unbelievably tokenized", "2024"]
    aligned_df = align_tokens(documents(spark, list(enumerate(texts))), *encoders())
    actual_groups = dict(
        aligned_df.select("doc_id", alignment_groups("alignment")).collect()
    )
    assert actual_groups == dict(enumerate(map(groups_of, texts)))
    (((year_id,), digit_ids),) = groups_of("2024")
    year_links_df = count_links(aligned_df).filter(f"a_id = {year_id}")
    assert sorted_rows(year_links_df) == sorted_rows(
        [(year_id, digit_id, 2, True) for digit_id in set(digit_ids)]
    )


def test_edge_case_scores_match_brute_force(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 40)),
        *[(9, generate_text(1, 30))] * 2,
        (10, generate_text(2, 160_000)),
    ]
    rows += [
        (11 + index, pattern * 60_000) for index, pattern in enumerate(["a", "-", "er"])
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = brute_force_scores(rows)
    assert max(row[4] for row in expected) > 2**31, "some text should be one huge group"
    assert (
        sorted_rows(
            score_documents(
                docs_df.withColumns({"block": docs_df.kept, "alignment": docs_df.kept})
            )
        )
        == expected
    )
    assert score_documents(docs_df.limit(0)).collect() == []


def test_scores_match_brute_force_when_counts_are_not_broadcast(spark):
    rng = random.Random(1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:2] * 8),
        *(
            (seed, generate_text(seed % 40, rng.randint(1, 200)))
            for seed in range(20, 80)
        ),
    ]
    with without_broadcasts(spark):
        scores_df = score_documents(documents(spark, rows))
        assert "CoGroups" in get_executed_plan(scores_df) and sorted_rows(
            scores_df
        ) == brute_force_scores(rows)


def test_unseen_pairs_score_zero_and_broadcast_has_no_package_dependency(
    spark, monkeypatch
):
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )
    known_df, new_df = (
        align_tokens(documents(spark, [(1, text)]), *encoders())
        for text in ("the the", "the cat the")
    )
    assert score_links(new_df, count_links(known_df)).select(
        "n_links", *SCORE_COLUMNS
    ).collect() == [(3, 2, 2)]
    assert b"sheafcast" not in pickle.dumps(broadcast_values[-1])


def test_document_alignments_match_brute_force_on_sample(spark, small_sample):
    rows = (
        read_corpus_table(spark, small_sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_rows(document_alignments(spark, small_sample)) == brute_force_scores(
        rows
    )
