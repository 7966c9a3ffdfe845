"""Group spelling variants in a corpus by mapping rare words to a much more frequent word at edit distance 1.

Neighbors are found by dynamic programming over the sorted vocabulary (see :mod:`sorted_scan`). To distribute the
work, the vocabulary is partitioned into many sorted lists. Two neighbors first differ in either the first or the
second half of the shorter word, and are identical in the other half. Each list therefore holds words that may differ
within one substring (``zone``) and share the prefix and suffix around it. If a list is still too large, for example
under a very common stem, its zone is bisected again. Every pair is found exactly once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    substr,
    translate,
    when,
    xxhash64,
)

from sheafcast.llm.sorted_scan import SortedWordLists
from sheafcast.operators.joins import join_lookup, join_salted, salt_bitmask
from sheafcast.runtime import force_sort_merge_join, stage

MAX_LIST_WORDS = 4096


@dataclass(frozen=True)
class SpellingRule:
    """Thresholds for extracting words and detecting misspellings.

    A word is a run of ``letters`` with at least ``min_length`` code points and ``min_count`` occurrences. It is
    a misspelling of any word at edit distance 1 that is at least ``dominance`` times as frequent.
    """

    letters: str = r"[A-Za-zÀ-ÿ]"
    min_length: int = 7
    min_count: int = 2
    dominance: int = 10

    def __post_init__(self):
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "A word needs a letter, and its form must be more common than the word itself."
            )


def extract_letter_runs(
    docs: DataFrame, rule: SpellingRule = SpellingRule()
) -> DataFrame:
    """Return (doc_id, word) for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    Each ``text`` is scanned in full; null and empty texts produce no rows. Duplicate rows and rows with a null
    doc_id are included. Other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{rule.letters}{{{rule.min_length},}}+"), 0
    )
    tokens = docs.select("doc_id", explode(matches).alias("word"))
    return tokens.withColumn(
        "word", translate("word", ascii_uppercase, ascii_lowercase)
    )


def group_spellings(
    tokens: DataFrame,
    rule: SpellingRule = SpellingRule(),
    max_list_size: int = MAX_LIST_WORDS,
) -> DataFrame:
    """Aggregate ``word`` occurrences into one row per word that meets the length and count thresholds.

    * n: the number of occurrences.
    * n_near: the number of neighbors, meaning words one insertion, deletion or substitution away.
    * form and form_n: the most frequent neighbor and its count, or nulls if it is less than ``dominance`` times
      as frequent as the word. Ties are broken by code point order.
    * root: the word at the end of the ``form`` chain, or the word itself if it has no form.

    Null words are ignored, and long words are never truncated. Other columns are ignored, and empty input
    returns no rows. ``max_list_size`` limits the size of the lists that tasks scan and doesn't affect the result.
    """
    counts = (
        tokens.filter(length("word") >= rule.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = stage(counts.filter(col("n") >= rule.min_count), "vocabulary")
    symmetric_pairs = find_one_edit_pairs(vocabulary, max_list_size).selectExpr(
        """stack(2, word, n, named_struct('rank', -other_n, 'word', other),
                    other, other_n, named_struct('rank', -n, 'word', word)) AS (word, n, near)"""
    )
    by_word = vocabulary.unionByName(symmetric_pairs, allowMissingColumns=True).groupBy(
        "word", "n"
    )
    ranked = by_word.agg(count("near").alias("n_near"), F.min("near").alias("best"))
    form = when(-col("best.rank") >= rule.dominance * col("n"), col("best"))
    words = stage(
        ranked.withColumns({"form": form["word"], "form_n": -form["rank"]}).drop(
            "best"
        ),
        "forms",
    )
    return words.join(
        force_sort_merge_join(_resolve_roots(words)), "word", "left"
    ).select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, max_list_size: int = MAX_LIST_WORDS
) -> DataFrame:
    """Return (word, n, other, other_n) once per pair at edit distance 1, given distinct (word, n) rows."""
    start = col("start")
    is_longer = length("word") > col("size")
    zone = substr("word", start + 1, col("end") - start + is_longer.cast("int"))
    entries = _partition_into_lists(vocabulary, max_list_size)
    return (
        entries.select(
            _list().alias("list"),
            zone.alias("zone"),
            is_longer.alias("is_longer"),
            "word",
            "n",
            "is_last",
        )
        .repartition("list")
        .sortWithinPartitions("list", "zone")
        .mapInArrow(_scan_lists, "word string, n long, other string, other_n long")
    )


def _list() -> Column:
    """Build the partition key from the shorter word's length (``size``), the zone start, and the prefix and suffix."""
    suffix = F.right("word", col("size") - col("end"))
    return concat_ws(" ", "size", "start", concat(F.left("word", col("start")), suffix))


def _partition_into_lists(vocabulary: DataFrame, max_list_size: int) -> DataFrame:
    """Split each word into zones (``start`` to ``end``) that cover it, bisecting the zones of oversized lists.

    Each word is emitted as both the shorter and the longer side of a pair. A single-character zone can't be
    bisected, but its list is bounded by the square of the alphabet size.
    """
    sizes = explode(array(length("word"), length("word") - 1)).alias("size")
    full_zones = vocabulary.select("word", "n", sizes).withColumns(
        {"start": lit(0), "end": col("size")}
    )
    entries, finalized = _bisect_zones(full_zones), []
    while True:
        hashed = entries.withColumn(
            "list_hash", when(col("end") - col("start") > 1, xxhash64(_list()))
        )
        list_sizes = (
            hashed.dropna(subset="list_hash")
            .groupBy("list_hash")
            .agg(count("*").alias("n_words"))
        )
        oversized = stage(
            list_sizes.filter(col("n_words") > max_list_size), "long-lists"
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, finalized, entries).withColumn(
                "is_last", col("end") == col("size")
            )
        flagged = stage(
            join_lookup(hashed, oversized, ["list_hash"], "word", "left").drop(
                "list_hash"
            ),
            "listed-words",
        )
        finalized.append(flagged.filter(isnull("n_words")).select(entries.columns))
        entries = _bisect_zones(flagged.filter(isnotnull("n_words")))


def _bisect_zones(entries: DataFrame) -> DataFrame:
    midpoint = "int((start + end) div 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "size",
        f"stack(2, start, {midpoint}, {midpoint}, end) AS (start, end)",
    )
    return halves.filter("start < end")


def _scan_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries, is_list_start in _rebatch_by_list(batches):
        lists = SortedWordLists(entries["zone"].to_pylist(), is_list_start)
        is_longer = np.asarray(entries["is_longer"])
        is_last = np.asarray(entries["is_last"])
        left, right = lists.one_edit_apart(np.flatnonzero(~is_longer))
        # Deduplicate pairs: equal-length words match in both directions, and a character inserted at the end of
        # a zone belongs to the next zone, if there is one.
        keep_mask = (is_longer[right] | (left < right)) & (
            is_last[left] | ~lists.is_prefix(left, right)
        )
        columns = [
            entries[name].take(side[keep_mask])
            for side in (left, right)
            for name in ("word", "n")
        ]
        yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _rebatch_by_list(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to list boundaries, each with a mask marking the first entry of every list."""
    buffered = []
    for batch in filter(len, batches):
        entries = pa.concat_batches([*buffered, batch])
        is_list_start = np.insert(
            np.asarray(pc.not_equal(entries["list"][1:], entries["list"][:-1])), 0, True
        )
        if last_start := np.flatnonzero(is_list_start)[-1]:
            yield entries[:last_start], is_list_start[:last_start]
        buffered = [entries[last_start:]]
    for entries in buffered:
        yield entries, np.arange(len(entries)) == 0


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return (word, root) for each word with a form, using pointer jumping to double the hops on each pass.

    Every hop multiplies the count by at least ``dominance``, so with the defaults no corpus needs over five passes.
    """
    roots = words.filter(isnotnull("form")).select("word", col("form").alias("root"))
    while True:
        root_salts = roots.groupBy("root").agg(salt_bitmask("word"))
        next_hops = stage(
            roots.toDF("root", "further").join(
                force_sort_merge_join(root_salts), "root"
            ),
            "inner-forms",
        )
        if next_hops.isEmpty():
            return roots
        joined = join_salted(roots, next_hops, ["root"], "word", "left")
        roots = stage(
            joined.select("word", coalesce("further", "root").alias("root")), "roots"
        )
