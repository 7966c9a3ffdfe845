"""All misspellings in these tests are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sheafcast.llm import spelling
from sheafcast.llm.sorted_scan import SortedWordLists
from sheafcast.llm.spelling import SpellingRule, group_spellings, extract_letter_runs
from tests.llm.corpus import documents, with_conflicting_columns
from tests.sessions import sorted_rows, without_broadcasts


def is_near(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_corrections(occurrences, rule=SpellingRule()):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= rule.min_length
    }
    counts = {word: n for word, n in counts.items() if n >= rule.min_count}
    neighbors = {
        word: sorted((-n, other) for other, n in counts.items() if is_near(word, other))
        for word in counts
    }
    corrections = {
        word: ranked[0][1]
        for word, ranked in neighbors.items()
        if ranked and -ranked[0][0] >= rule.dominance * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    rows = [(word, corrections.get(word), n) for word, n in counts.items()]
    return sorted_rows(
        [
            (
                word,
                correction,
                find_root(word),
                n,
                len(neighbors[word]),
                counts.get(correction),
            )
            for word, correction, n in rows
        ]
    )


def build_sorted_lists(word_lists) -> tuple[list[str], SortedWordLists]:
    words = [word for word_list in word_lists for word in sorted(word_list)]
    return words, SortedWordLists(
        words,
        np.array([i == 0 for word_list in word_lists for i in range(len(word_list))]),
    )


@given(
    st.lists(
        st.sets(st.text("abÿ😀", min_size=1, max_size=5), min_size=1, max_size=25),
        min_size=1,
        max_size=3,
    )
)
def test_scan_finds_exactly_the_pairs_one_edit_apart_within_each_list(word_lists):
    words, sorted_lists = build_sorted_lists(word_lists)
    list_ids = [
        list_id for list_id, word_list in enumerate(word_lists) for _ in word_list
    ]
    pairs = product(range(len(words)), repeat=2)
    expected = [
        (i, j)
        for i, j in pairs
        if list_ids[i] == list_ids[j] and is_near(words[i], words[j])
    ]
    assert sorted(zip(*sorted_lists.one_edit_apart(np.arange(len(words))))) == expected


def test_scan_reuses_dp_rows_and_prunes_distant_ranges(monkeypatch):
    words, sorted_lists = build_sorted_lists(
        [["".join(letters) for letters in product("abcd", repeat=7)]]
    )
    calls, next_band = [], sorted_lists._next_band
    monkeypatch.setattr(
        sorted_lists, "_next_band", lambda *args: calls.append(1) or next_band(*args)
    )
    _, neighbors = sorted_lists.one_edit_apart(np.array([words.index("badcabd")]))
    assert len(neighbors) == 7 * 3 and len(calls) < 7 * len(words) / 200


def test_corrections_ties_and_chains_match_hand_computed_results(spark):
    counts = {
        "alphabet": 2000,
        "alphabat": 200,
        "alphabaz": 20,
        "alphbaz": 2,
        "alphabey": 201,
        "alphaxet": 1,
    }
    counts |= {
        "monsterz": 30,
        "monsteré": 30,
        "monster": 3,
        "monste": 500,
        "Émigrés": 2,
    }
    text = " ".join(f"{word.capitalize()}, " * n for word, n in counts.items())
    assert sorted(
        group_spellings(extract_letter_runs(documents(spark, [(1, text)]))).collect()
    ) == [
        ("alphabat", "alphabet", "alphabet", 200, 2, 2000),
        ("alphabaz", "alphabat", "alphabet", 20, 2, 200),
        ("alphabet", None, "alphabet", 2000, 2, None),
        ("alphabey", None, "alphabey", 201, 1, None),
        ("alphbaz", "alphabaz", "alphabet", 2, 1, 20),
        ("monster", "monsterz", "monsterz", 3, 2, 30),
        ("monsterz", None, "monsterz", 30, 2, None),
        ("monsteré", None, "monsteré", 30, 2, None),
        ("Émigrés", None, "Émigrés", 2, 0, None),
    ]


@pytest.mark.parametrize("list_words", [3, spelling.MAX_LIST_WORDS])
def test_matches_brute_force_regardless_of_list_size(spark, list_words):
    rng = random.Random(4)
    rule = SpellingRule(min_length=1, dominance=2)
    words = {"".join(rng.choices("aabé", k=rng.randint(1, 9))) for _ in range(700)}
    occurrences = [
        word
        for word in sorted(words)
        for _ in range(rng.choice([1, 2, 2, 4, 4, 9, 20, 45]))
    ]
    words_df = spark.createDataFrame(
        [(word,) for word in [*occurrences, None]], "word string"
    )
    with without_broadcasts(spark):
        assert sorted_rows(
            group_spellings(words_df, rule, list_words)
        ) == brute_force_corrections(occurrences, rule)


def test_words_with_long_common_prefix_are_partitioned_into_bounded_lists(spark):
    words = [
        ("internationalisation" + "".join(suffix), 2)
        for suffix in product("abcdef", repeat=4)
    ]
    entries_df = spelling._partition_into_lists(
        spark.createDataFrame(words, "word string, n long"), 50
    )
    assert (
        max(size for _, size in entries_df.groupBy(spelling._list()).count().collect())
        <= 50
    )


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 1000
    huge_word = "z" * 1_000_000
    rows = [
        (1, None),
        (2, ""),
        (None, "elephant elephants"),
        *[(3, f"elephants {long_word} {long_word}c {huge_word}")] * 2,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, "Elephant7" * 200_000)])
    )
    result_df = group_spellings(
        with_conflicting_columns(
            extract_letter_runs(docs_df.withColumn("word", docs_df.kept))
        )
    )
    assert sorted_rows(result_df) == brute_force_corrections(
        ["elephant"] * 200_001
        + ["elephants"] * 3
        + [long_word, f"{long_word}c", huge_word] * 2
    )
    assert group_spellings(extract_letter_runs(docs_df.limit(0))).collect() == []
