import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from sheafcast.llm.words import split_terms, split_words
from tests.llm.corpus import words_of

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00é 😀", max_size=60), max_size=6
)


@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_reference_split(texts):
    words = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [
        words.data[start : start + n].decode()
        for start, n in zip(words.starts, words.lengths)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    texts = [
        "x" * 5000 + "a",
        "x" * 5000 + "b",
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
    ]
    assert len(set(split_words(pa.array(texts)).hashes())) == 4


def test_terms_ignore_case_and_punctuation_and_track_character_spans():
    text = "«ÉTÉ»—Ça, va?"
    terms = split_terms(pa.array(["été ça va", text]))
    assert terms.hashes()[:3].tolist() == terms.hashes()[3:].tolist()
    starts, ends = terms.character_spans([3, 4], [3, 5])
    assert [text[start:end] for start, end in zip(starts, ends)] == ["ÉTÉ", "Ça, va"]
