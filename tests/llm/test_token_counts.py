import json
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.normalizers import NFKC, BertNormalizer
from tokenizers.pre_tokenizers import BertPreTokenizer

from sheafcast.llm.queries import (
    read_corpus_table,
    load_corpus_vocabulary,
    document_token_counts,
)
from sheafcast.llm.token_counts import Automaton, count_tokens
from sheafcast.llm.vocabulary import Vocabulary, read_vocabulary
from sheafcast.llm.words import split_words
from tests.llm.corpus import documents, with_conflicting_columns, words_of
from tests.sessions import get_executed_plan

WORDPIECE_VOCAB = ["a", "abcdx", "##b", "##c", "##cdy", "##dz", "é", "##é", "##a"]


def count_tokens_greedy(word, vocabulary):
    """Count tokens by brute-force longest-match-first search, returning 0 if no piece matches at some step."""
    remaining, count = word.encode(), 0
    while remaining:
        pieces = vocabulary.later_pieces if count else vocabulary.first_pieces
        length = next(
            (
                length
                for length in range(len(remaining), -1, -1)
                if remaining[:length] in pieces
            ),
            None,
        )
        if length is None:
            return 0
        remaining, count = remaining[length:], count + 1
    return count


@given(
    st.frozensets(st.text("ab!é", max_size=5).map(str.encode), max_size=12),
    st.frozensets(st.text("ab!é", min_size=1, max_size=4).map(str.encode), max_size=20),
    st.lists(st.text("ab!é", min_size=1, max_size=12), max_size=20),
    st.sampled_from([1, 5, 30]),
)
def test_automaton_counts_match_greedy_reference(
    first_pieces, later_pieces, words, n_repeats
):
    vocabulary = Vocabulary(first_pieces, later_pieces)
    counts = Automaton.of(vocabulary).count_pieces(
        split_words(pa.array([" ".join(words * n_repeats)]))
    )
    assert (
        counts.tolist()
        == [count_tokens_greedy(word, vocabulary) for word in words] * n_repeats
    )


def test_counts_match_wordpiece_tokenizer(spark):
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate([*WORDPIECE_VOCAB, "[UNK]"])},
        unk_token="[UNK]",
    )
    words = ["abcdz", "abcdy", "abcdx", "abcd", "abcz", "éé", "b", "aabc"]
    counts_df = count_tokens(
        documents(spark, list(enumerate(words))),
        Vocabulary.from_wordpieces(WORDPIECE_VOCAB),
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(model.tokenize(word)) for word in words
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"lowercase": False},
        {"strip_accents": False},
        {"clean_text": False, "handle_chinese_chars": False},
    ],
)
def test_raw_text_counts_match_configured_tokenizer(spark, tmp_path, options):
    pieces = [
        *WORDPIECE_VOCAB,
        "[UNK]",
        "A",
        "e",
        "##e",
        "##d",
        "i",
        "##i",
        "##\u0307",
        ",",
        "«",
        "中",
        "σ",
        "##σ",
    ]
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)},
        max_input_chars_per_word=6,
    )
    tokenizer = Tokenizer(model)
    path = str(tmp_path / "tokenizer.json")
    tokenizer.normalizer, tokenizer.pre_tokenizer = (
        BertNormalizer(**options),
        BertPreTokenizer(),
    )
    tokenizer.save(path)
    rng = random.Random(1)
    alphabet = "aaaabbccdzéÉAİΣ,$«中𠀀😀   \n\x0b\x00\x85\xa0\xad\u0301\u2028\ufffd"
    texts = [
        "é" * 6,
        "é" * 7,
        *("".join(rng.choices(alphabet, k=n % 40)) for n in range(2000)),
    ]
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))), read_vocabulary(path)
    )
    assert [row.n_tokens for row in counts_df.collect()] == [
        len(tokenizer.encode(text)) for text in texts
    ]


def test_rejects_tokenizer_with_unsupported_normalizer(tmp_path):
    tokenizer = Tokenizer(WordPiece({"a": 0}))
    path = str(tmp_path / "tokenizer.json")
    tokenizer.normalizer = NFKC()
    tokenizer.save(path)
    with pytest.raises(ValueError, match="NFKC"):
        read_vocabulary(path)


def test_json_and_tiktoken_files_yield_same_byte_level_vocabulary():
    base_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    assert read_vocabulary(f"{base_path}.json") == read_vocabulary(
        f"{base_path}.tiktoken"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " \t"),
        (4, "a" * 300_000),
        (5, "ab ?\n" * 300_000),
        (6, "ab"),
        (6, "ab"),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)),
        Vocabulary.from_wordpieces(WORDPIECE_VOCAB),
    )
    expected = [(0, 0, 0)] * 3 + [
        (1, 300_000, 0),
        (600_000, 900_000, 300_000),
        (1, 2, 0),
        (1, 2, 0),
    ]
    assert (
        counts_df.select("n_words", "n_tokens", "n_unknown_words").collect() == expected
    )
    assert counts_df.first().row == "extra" and "Exchange" not in get_executed_plan(
        counts_df
    )
    assert (
        count_tokens(documents(spark, []), Vocabulary.from_wordpieces([])).collect()
        == []
    )


@pytest.mark.parametrize("file_name", ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken"])
def test_published_vocabulary_counts_match_greedy_reference_on_sample(
    spark, small_sample, file_name
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file_name)
    vocabulary = load_corpus_vocabulary(path)
    docs = read_corpus_table(spark, small_sample, "documents").collect()
    expected = {
        doc.doc_id: sum(
            count_tokens_greedy(word, vocabulary) for word in words_of(doc.text)
        )
        for doc in docs
    }
    assert (
        dict(
            document_token_counts(spark, small_sample, path)
            .select("doc_id", "n_tokens")
            .collect()
        )
        == expected
    )


def test_reads_wordpiece_files_and_rejects_unsupported_formats(tmp_path):
    model = {
        "type": "WordPiece",
        "continuing_subword_prefix": "##",
        "vocab": dict.fromkeys(WORDPIECE_VOCAB, 0),
    }
    (tmp_path / "vocab.txt").write_text("\n".join(WORDPIECE_VOCAB) + "\n", "utf-8")
    (tmp_path / "tokenizer.json").write_text(json.dumps({"model": model}))
    for name in ("vocab.txt", "tokenizer.json"):
        assert read_vocabulary(str(tmp_path / name)) == Vocabulary.from_wordpieces(
            WORDPIECE_VOCAB
        )
    with pytest.raises(ValueError, match="no SentencePiece"):
        read_vocabulary(str(tmp_path / "vocab.bin"))
