import math
import random
import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from sheafcast.llm import toxicity
from sheafcast.llm.queries import read_corpus_table, document_toxicity
from sheafcast.llm.segments import find_maximal_segments, surprise
from sheafcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.sessions import get_executed_plan, sorted_rows

# Synthetic words used in place of real insults.
TOXIC_WORDS = ["zorpan", "zorpel", "zorpix", "zorpus", "wug"]
LABELS_SCHEMA = "doc_id long, toxic int"


def brute_force_segments(scores, offset=0):
    spans = [(first, last) for last in range(len(scores)) for first in range(last + 1)]
    first, last = max(
        spans,
        key=lambda span: (sum(scores[span[0] : span[1] + 1]), span[0] - span[1]),
        default=(0, 0),
    )
    if (total := sum(scores[first : last + 1])) <= 0:
        return []
    left = brute_force_segments(scores[:first], offset)
    right = brute_force_segments(scores[last + 1 :], offset + last + 1)
    return [*left, (offset + first, offset + last, total), *right]


@given(st.lists(st.integers(-6, 5), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == brute_force_segments(scores)


def test_surprise_follows_gumbel_tail_and_increases_with_more_passages():
    assert surprise([]) == 0
    assert math.exp(-surprise([2.0])) == pytest.approx(1 - math.exp(-math.exp(-2)))
    assert (
        surprise([9.0, -3.0])
        == surprise([9.0])
        < surprise([9.0, 8.0])
        < surprise([5000.0])
        == 5000
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    texts = [
        generate_words(rng, 150) + (rng.choices(TOXIC_WORDS, k=4) if n % 5 == 0 else [])
        for n in range(400)
    ]
    rows = [
        (n, " ".join(rng.sample(words, len(words)))) for n, words in enumerate(texts)
    ]
    near_duplicates = [
        (n, f"{generate_text(99, 100)} wug zorpan {n}") for n in range(1000, 2000, 5)
    ]
    rows += [*near_duplicates, rows[0], (501, None), (None, "wug"), (502, "wug")]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows[:-2]] + [
        (0, 0),
        (None, 1),
        (502, None),
        (7777, 1),
    ]
    return fit_toxicity(
        with_conflicting_columns(documents(spark, rows)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_detects_toxic_passages_regardless_of_position(spark, model):
    first_passage = "ZORPAN é wug, zorpel"
    last_passage = "wug zorpnew zorpix"
    text = f"{generate_text(1, 50)} {first_passage} {generate_text(2, 300_000)} {last_passage}!"
    (row,) = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert row.predicted == 1
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first_passage,
        last_passage,
    ]


def test_scores_match_per_token_reference(spark):
    rng = random.Random(8)
    common_words = ["ab", "cd", "ef", "gh"]
    rates = [0.2 if n < 60 else 0.002 for n in range(300)]
    texts = [
        [
            rng.choice(["xx", "yy"] if rng.random() < rate else common_words)
            for _ in range(30)
        ]
        for rate in rates
    ]
    texts[0] += ["xx"] * 25
    docs_df = documents(spark, [(n, " ".join(words)) for n, words in enumerate(texts)])
    fitted_model = fit_toxicity(
        docs_df,
        spark.createDataFrame([(n, int(n < 60)) for n in range(300)], LABELS_SCHEMA),
    )

    def compute_posterior(class_texts):
        counts = Counter(
            "other" if word in common_words else word
            for words in class_texts
            for word in words
        )
        prior = counts.total() / sum(map(len, texts))
        return {
            word: (counts[word] + prior) / (counts.total() + 3 * prior)
            for word in ("xx", "yy", "other")
        }

    toxic_probs = compute_posterior(texts[:60])
    clean_probs = compute_posterior(texts[60:])
    log_odds = {
        word: math.log(toxic_probs[word] / clean_probs[word]) for word in toxic_probs
    }
    doc_segments = [
        brute_force_segments([log_odds.get(word, log_odds["other"]) for word in words])
        for words in texts
    ]
    min_cue_score = min(log_odds["xx"], log_odds["yy"])
    exposure = sum(
        30 * math.exp(-max([min_cue_score, *(score for *_, score in segments)]))
        for segments in doc_segments[60:]
    )
    density = (sum(map(bool, doc_segments[60:])) + 1) / (
        exposure + math.exp(-min_cue_score)
    )
    normalized_scores = [
        [score - math.log(density * len(words)) for *_, score in segments]
        for words, segments in zip(texts, doc_segments)
    ]
    logits = [
        fitted_model.intercept + fitted_model.slope * math.log1p(surprise(scores))
        for scores in normalized_scores
    ]
    expected = [1 / (1 + math.exp(-logit)) for logit in logits]
    assert [
        row.score for row in score_toxicity(docs_df, fitted_model).collect()
    ] == pytest.approx(expected)
    assert sum(expected) == pytest.approx(60 - 0.1 * fitted_model.intercept)


def test_training_sample_is_reduced_only_by_deduplication_and_size_limit(spark):
    rows = [
        (n, f"{generate_text(n, 60)} {generate_text(5000 + n % 3, 40)}")
        for n in range(1000)
    ]
    duplicates = [
        (1000, rows[0][1]),
        (1001, rows[0][1]),
        *((n, f"{generate_text(7000, 200)} {n}") for n in range(1002, 1010)),
    ]
    docs_df = documents(spark, rows + duplicates)
    labels_df = docs_df.select("doc_id", (docs_df.doc_id == 1001).alias("toxic"))
    assert (
        toxicity._sample_training_data(docs_df, labels_df, 5000).count() == 1000 + 1 + 1
    )
    assert (
        toxicity._sample_training_data(documents(spark, rows), labels_df, 70).count()
        == 70
    )


def test_exceeding_max_cues_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_CUES", 1)
    counts_df = (
        spark.range(2)
        .selectExpr("id AS key", "0L", "50L", "0L", "90L")
        .toDF("key", *toxicity._COUNTS)
    )
    with pytest.raises(ValueError, match="2 cues"):
        toxicity._select_toxic_cues(counts_df, 0.1, 1.0)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(5, 300)),
        (4, generate_text(99, 100)),
        (5, "wug zorpan"),
        (5, "wug zorpan"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scored_df = score_toxicity(
        docs_df.withColumns({"predicted": docs_df.kept, "passages": docs_df.kept}),
        model,
    )
    assert len(scored_df.columns) == len(set(scored_df.columns))
    assert (
        "Exchange" not in get_executed_plan(scored_df)
        and get_executed_plan(scored_df).count("ArrowEvalPython") == 1
    )
    actual = scored_df.collect()
    assert [row.predicted for row in actual] == [0, 0, 0, 0, 1, 1]
    assert all(0 <= row.score <= 1 for row in actual) and actual[0].score == min(
        row.score for row in actual
    )
    assert actual[0].passages == [] and actual[0].kept == "extra"
    assert sorted_rows(drop_toxic(docs_df, model)) == sorted_rows(docs_df.collect()[:4])
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 1), (2, 0), (3, 0)]])
def test_model_flags_nothing_with_insufficient_training_data(spark, labels):
    docs_df = documents(spark, [(n, generate_text(n, 30)) for n in (1, 2, 3)])
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
        ).count()
        == 3
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_sample, tmp_path):
    labels_df = read_corpus_table(spark, medium_sample, "labels")
    scored_df = document_toxicity(spark, medium_sample)
    rows = scored_df.join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label, min_recall in ((0, 0.97), (1, 0.8)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.toxic == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = read_corpus_table(spark, medium_sample, "documents").select(
        "doc_id", "text"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    retrained_scores = dict(
        document_toxicity(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        dict(scored_df.select("doc_id", "score").collect())
    )
