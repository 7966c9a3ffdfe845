"""Edit-distance similarity join that uses n-gram blocking to avoid comparing all pairs.

Split the longer string of a pair into k + 1 *n-grams*. With at most k edits, one of them appears unchanged in the
other string, at nearly the same position (Li et al., "Pass-Join: A Partition-based Method for Similarity Joins").
Only strings in the same *block*, which share such an n-gram, need to be compared.

In real data, thousands of labels can share an n-gram, as in "Upper ..." or "... District". After removing the shared
n-gram, the remainders of two matching strings are still at most k edits apart, so an oversized block is recursively
re-blocked on those remainders until its comparison cost is linear in its size. No matching pair is lost.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

from sheafcast.operators.joins import join_lookup, with_group_summary
from sheafcast.runtime import stage

# A block is oversized (``is_crowded``) if it has more than this many candidate pairs per entry.
PAIRS_PER_ENTRY = 32


@dataclass(frozen=True)
class EditTolerance:
    """Edit distance threshold: one edit per ``letters_per_edit`` of the longer string, up to ``max_edits``."""

    max_edits: int = 2
    letters_per_edit: int = 4

    def __post_init__(self):
        if self.max_edits < 0 or self.letters_per_edit < 2:
            raise ValueError(
                "Edits can't be negative, and must leave some letters unchanged."
            )

    def edits(self, longer_length: Column) -> Column:
        """Return the number of code point insertions, deletions and substitutions allowed for a pair."""
        return least(
            floor(longer_length / self.letters_per_edit), lit(self.max_edits)
        ).cast("int")


def find_similar_pairs(
    texts_df: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    pairs_per_entry: int = PAIRS_PER_ENTRY,
) -> DataFrame:
    """Return the distinct (id, other_id) pairs of the same kind whose edit distance is within ``tolerance``.

    ``texts_df`` has columns (id, kind, text) and must be unique by kind and text.
    ``pairs_per_entry`` tunes performance and doesn't affect the result.
    """
    distance = levenshtein("text", "other_text", tolerance.max_edits)
    max_distance = tolerance.edits(greatest(F.length("text"), F.length("other_text")))
    candidates_df = generate_candidate_pairs(texts_df, tolerance, pairs_per_entry)
    return (
        candidates_df.filter(distance.between(0, max_distance))
        .select("id", "other_id")
        .distinct()
    )


def generate_candidate_pairs(
    texts_df: DataFrame, tolerance: EditTolerance, pairs_per_entry: int
) -> DataFrame:
    """Return (id, text, other_id, other_text) once per shared block. ``other_text`` is at least as long as ``text``."""
    entries_df = _build_initial_entries(texts_df, tolerance)
    final_dfs = []
    while True:
        blocks_df = stage(
            _filter_candidate_blocks(_block_by_ngram(entries_df), pairs_per_entry),
            "gram-blocks",
        )
        final_dfs.append(blocks_df.filter("NOT is_crowded"))
        entries_df = blocks_df.filter("is_crowded").drop("is_crowded")
        if entries_df.isEmpty():
            break
    all_blocks_df = reduce(DataFrame.union, final_dfs).select(
        "kind", "block", "is_cut", "id", "text"
    )
    index_df = all_blocks_df.filter("is_cut").selectExpr(
        "kind", "block", "id AS other_id", "text AS other_text"
    )
    pairs_df = join_lookup(
        all_blocks_df.filter("NOT is_cut"), index_df, ["kind", "block"], "id"
    )
    return pairs_df.filter("length(text) < length(other_text) OR id < other_id").drop(
        "kind", "block", "is_cut"
    )


def _build_initial_entries(texts_df: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """For each string, emit an index entry (``is_cut``) and a probe entry per ``size`` a longer match may have."""
    length = F.length("text")
    probe_df = texts_df.withColumn(
        "size", explode(sequence(length, length + tolerance.max_edits))
    )
    index_df = texts_df.withColumns({"size": length, "is_cut": lit(True)})
    entries_df = index_df.unionByName(
        probe_df.withColumn("is_cut", lit(False))
    ).withColumns(
        {
            "edits": tolerance.edits(col("size")),
            "rest": col("text"),
            "block": xxhash64("size"),
        }
    )
    return entries_df.filter("edits >= greatest(size - length(text), 1)")


def _block_by_ngram(entries_df: DataFrame) -> DataFrame:
    """Assign each entry to one block per n-gram, and remove that n-gram from its ``rest`` column.

    At least one unchanged n-gram is preceded by exactly as many edits as n-grams, which bounds its position shift.
    """
    ngrams_df = entries_df.selectExpr(
        "*", "explode(sequence(0, edits)) AS gram_no"
    ).selectExpr(
        "*",
        "int(gram_no * size div (edits + 1)) AS gram_start",
        "int((gram_no + 1) * size div (edits + 1)) - int(gram_no * size div (edits + 1)) AS gram_size",
        "explode(if(is_cut, array(0), sequence(-gram_no, gram_no))) AS shift",
    )
    positioned_df = ngrams_df.withColumn(
        "place", col("gram_start") + col("shift")
    ).filter(
        "abs(length(rest) - size - shift) <= edits - gram_no AND place BETWEEN 0 AND length(rest) - gram_size"
    )
    updated_columns = {
        "block": expr("xxhash64(block, gram_no, substr(rest, place + 1, gram_size))"),
        "rest": expr("concat(left(rest, place), substr(rest, place + gram_size + 1))"),
        "size": col("size") - col("gram_size"),
    }
    return positioned_df.withColumns(updated_columns).select(entries_df.columns)


def _filter_candidate_blocks(entries_df: DataFrame, pairs_per_entry: int) -> DataFrame:
    """Keep blocks with a candidate pair, setting ``is_crowded`` on oversized ones whose strings can be split again."""
    n_index = count_if("is_cut").cast("double")
    n_probe = count_if(~col("is_cut"))
    is_crowded = (n_index * n_probe > pairs_per_entry * count("*")) & (
        F.min("size") > F.max("edits")
    )
    has_pair = (n_index * n_probe > 0) & (F.min("id") < F.max("id"))
    block_flags = {"has_pair": has_pair, "is_crowded": is_crowded}
    return with_group_summary(
        entries_df, ["kind", "block"], "id", col("has_pair"), **block_flags
    ).drop("has_pair")
