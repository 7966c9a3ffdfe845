"""Toxic passage detection and document scoring using maximal scoring segments over token log-odds.

Training selects *cues*: terms, or their byte prefixes (stems), that are far more frequent in labelled toxic
texts than in clean ones. Each token is scored with the log-odds of its cue, or with the slightly negative
background log-odds if it has none. Passages are the maximal segments of those scores. Extreme-value statistics
give their surprisal for a clean text of the same length, and logistic regression maps that to a probability.
Scoring is a single pass with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    log,
    xxhash64,
)

from sheafcast.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    isin_sorted,
    mix64,
    parent_indices,
)
from sheafcast.llm.batches import iter_chunks, make_text_udf, with_struct_fields
from sheafcast.llm.hyperminhash import compute_shingle_sets
from sheafcast.llm.segments import find_maximal_segments, surprise
from sheafcast.llm.similarity import SimilarityConfig
from sheafcast.llm.words import Words, split_terms
from sheafcast.operators.joins import join_lookup, with_group_summary
from sheafcast.runtime import repartition_small_scan, stage

MAX_TRAINING_DOCUMENTS = 20_000
# Training fails above this many cues, because the model would be too large to send to tasks.
MAX_CUES = 1_000_000
_STEM_BYTES = range(3, 9)
# Cue thresholds: minimum log-likelihood ratio against independence from the label, and minimum log-odds.
_LEAST_EVIDENCE = 8.0
_LEAST_LOG_ODDS = 2.0
# In a toxic text, cues with less than this fraction of the strongest cue's evidence are not counted.
_EXPLAINED_SHARE = 0.2
_COPY = SimilarityConfig()
_FILTER_BITS = 20
_COUNTS = ("clean_texts", "toxic_texts", "clean_uses", "toxic_uses")
_RESULT_TYPE = """score double, surprise double, best_segment double, n_terms long,
    passages array<struct<start: long, end: long, log_odds: double, p_value: double>>"""


@dataclass(frozen=True)
class Cues:
    """Sorted hashes of terms and stems. Each token is assigned its matching cue with the highest ``evidence``."""

    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    evidence: np.ndarray = field(default_factory=lambda: np.empty(0))

    def find(self, terms: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices of the tokens that match a cue, and the cue index for each."""
        shift = np.uint64(64 - _FILTER_BITS)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.keys >> shift] = True
        best_cue = np.full(len(terms.starts), -1)
        best_evidence = np.zeros(len(terms.starts))
        for tokens, keys in _extract_features(terms):
            hits = np.flatnonzero(prefilter[keys >> shift])
            hits = hits[isin_sorted(keys[hits], self.keys)]
            tokens = tokens[hits]
            cues = np.searchsorted(self.keys, keys[hits])
            better = self.evidence[cues] >= best_evidence[tokens]
            best_cue[tokens[better]], best_evidence[tokens[better]] = (
                cues[better],
                self.evidence[cues[better]],
            )
        tokens = np.flatnonzero(best_cue >= 0)
        return tokens, best_cue[tokens]


@dataclass(frozen=True)
class ToxicityModel:
    """Token log-odds, the extreme-value constant ln K, and logistic coefficients for ln(1 + surprise)."""

    cues: Cues = field(default_factory=Cues)
    log_odds: np.ndarray = field(default_factory=lambda: np.empty(0))
    other_log_odds: float = 0.0
    log_density: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def segments(self, terms: Words) -> Iterator[list[tuple[int, int, float]]]:
        """Yield each text's maximal segments as (first token, last token, score) tuples.

        All tokens between two cues have the same score, so they are collapsed into one step of the scan.
        """
        tokens, cues = self.cues.find(terms)
        gap_scores = (np.diff(tokens, append=0) - 1) * self.other_log_odds
        step_scores = (
            np.column_stack([self.log_odds[cues], gap_scores]).ravel().tolist()
        )
        bounds = np.searchsorted(tokens, terms.bounds).tolist()
        for start, end in zip(bounds, bounds[1:]):
            segments = find_maximal_segments(step_scores[2 * start : 2 * end][:-1])
            yield [
                (tokens[start + first // 2], tokens[start + last // 2], score)
                for first, last, score in segments
            ]

    def assess(self, text: Column | str, significance: float = 0.01) -> Column:
        """Return a struct column with the text's ``score`` and its ``passages`` with p-value <= ``significance``."""
        return make_text_udf(
            partial(self._assess, significance=significance), _RESULT_TYPE
        )(text)

    def _assess(self, texts: pa.Array, significance: float) -> pa.Array:
        terms = split_terms(texts)
        surprises = []
        best_scores = []
        n_passages = []
        passages = []
        for n_terms, segments in zip(terms.counts.tolist(), self.segments(terms)):
            excesses = [
                score - self.log_density - math.log(n_terms) for _, _, score in segments
            ]
            candidates = [
                (*segment, math.exp(-surprise([excess])))
                for segment, excess in zip(segments, excesses)
            ]
            significant = [
                passage for passage in candidates if passage[-1] <= significance
            ]
            surprises.append(surprise(excesses))
            best_scores.append(max((score for _, _, score in segments), default=0.0))
            n_passages.append(len(significant))
            passages += significant
        first_tokens, last_tokens, scores, p_values = (
            np.array(passages, float).reshape(-1, 4).T
        )
        starts, ends = terms.character_spans(
            first_tokens.astype(int), last_tokens.astype(int)
        )
        return to_struct_array(
            score=_sigmoid(self.intercept + self.slope * np.log1p(surprises)),
            surprise=np.array(surprises, float),
            best_segment=np.array(best_scores, float),
            n_terms=terms.counts,
            passages=to_list_array(
                to_struct_array(
                    start=starts, end=ends, log_odds=scores, p_value=p_values
                ),
                sizes_to_offsets(n_passages),
            ),
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``passages``, computed over the full ``text``.

    Passages are (start, end, log_odds, p_value), with zero-based, end-exclusive code point offsets. The score
    depends only on the text. A null or empty text gets no passages and the model's lowest score. Duplicate rows
    are kept and get the same score. Other columns are preserved, unless they share a name with an output column,
    in which case they are overwritten. Empty input returns no rows.
    """
    scored = with_struct_fields(
        docs, model.assess("text", significance), ["score", "passages"]
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows whose text scores below ``threshold``, leaving those rows unchanged."""
    return docs.filter(model.assess("text")["score"] < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_documents: int = MAX_TRAINING_DOCUMENTS,
    prior_count: float = 1.0,
) -> ToxicityModel:
    """Train a model on docs (doc_id, text) and labels (doc_id, toxic).

    Training uses the full texts of at most ``max_training_documents`` labelled ids, sampled by hash; there is no
    other input limit. Every occurrence of a term is counted, and the Dirichlet prior adds ``prior_count``
    pseudo-counts, split in proportion to class size. To stop one repetitive text from creating a cue, a term must
    appear in multiple toxic texts and its document frequency must also skew toxic. Null labels and ids are ignored.
    An id with both labels is treated as toxic, and an id with several texts uses the lexicographic maximum. Unless
    both classes have examples, the model predicts non-toxic for every text.
    """
    sample = stage(
        _sample_training_data(docs, labels, max_training_documents), "toxicity-sample"
    )
    class_sizes = sample.groupBy("toxic").agg(
        F.count("*").alias("n_texts"), F.sum("n_terms").alias("n_terms")
    )
    classes = sorted(class_sizes.filter(col("n_terms") > 0).collect())
    if len(classes) < 2:
        return ToxicityModel(
            intercept=-math.log(
                2 + sum(row.n_texts for row in classes if not row.toxic)
            )
        )
    _, n_texts, n_terms = np.array(classes, float).T
    # Counts scale with texts for frequent terms and with tokens for rare ones; the larger share is conservative.
    toxic_share = max(n_texts[1] / n_texts.sum(), n_terms[1] / n_terms.sum())

    def select_cues(count_fn) -> pa.Table:
        counts = sample.mapInArrow(
            count_fn, ", ".join(f"{name} long" for name in ["key", *_COUNTS])
        )
        return _select_toxic_cues(counts, toxic_share, prior_count)

    candidates = _table_to_cues(select_cues(_count_features))
    cue_counts = select_cues(partial(_count_cues, cues=candidates))
    cues = _table_to_cues(cue_counts)
    return _calibrate_model(
        _fit_log_odds(cues, cue_counts, n_terms, prior_count), sample
    )


def _extract_features(terms: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (token indices, feature hashes) for each stem length in ascending order, then for whole terms."""
    prefixes = terms.heads()
    for n_bytes in _STEM_BYTES:
        tokens = np.flatnonzero(terms.lengths >= n_bytes)
        yield tokens, mix64(prefixes[tokens] & np.uint64((1 << 8 * n_bytes) - 1))
    yield np.arange(len(prefixes)), terms.hashes()


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled texts and deduplicate them within each class so that duplicates can't skew the counts."""

    def compute_text_stats(texts: pa.Array) -> pa.Array:
        shingles, bounds = compute_shingle_sets(texts, _COPY.shingle_words)
        min_shingles = np.where(
            np.diff(bounds) > 0, np.append(shingles.view(np.int64), 0)[bounds[:-1]], 0
        )
        return to_struct_array(
            least_shingle=min_shingles, n_terms=split_terms(texts).counts
        )

    valid = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    valid = (
        valid.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = valid.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = sampled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    text_stats = make_text_udf(compute_text_stats, "least_shingle long, n_terms long")(
        "text"
    )
    with_stats = texts.withColumns({"about": text_stats, "text_hash": xxhash64("text")})
    examples = stage(with_stats.select("*", "about.*").drop("about"), "labelled-texts")
    deduplicated = examples.join(
        broadcast(_find_duplicate_ids(examples)), "doc_id", "left_anti"
    )
    return repartition_small_scan(deduplicated, "text_hash").select(
        "toxic", "text", "n_terms"
    )


def _find_duplicate_ids(examples: DataFrame) -> DataFrame:
    """Return the ids of exact duplicates and verified near-duplicates of a lower-id text in the same class.

    Each text is compared with the lowest-id text that has the same minimum shingle. The sample size limit
    also bounds all of these id sets.
    """

    def find_candidates(key_col: str) -> DataFrame:
        rows = examples.select("doc_id", "toxic", key_col)
        with_leader = with_group_summary(
            rows, ["toxic", key_col], "doc_id", leader=F.min("doc_id")
        )
        return with_leader.filter("doc_id != leader").select("doc_id", "leader")

    @arrow_udf("boolean")
    def near_duplicate_udf(texts: pa.Array, others: pa.Array) -> pa.Array:
        def is_near_duplicate(row: int) -> bool:
            shingles, (_, size, total) = compute_shingle_sets(
                pa.array([texts[row], others[row]]), _COPY.shingle_words
            )
            return bool(
                _COPY.reached(
                    isin_sorted(shingles[:size], shingles[size:]).sum(),
                    size,
                    total - size,
                )
            )

        return pa.array(map(is_near_duplicate, range(len(texts))), pa.bool_())

    candidates = stage(find_candidates("least_shingle"), "suspected-copies")
    leaders = examples.selectExpr("doc_id AS leader", "text AS leader_text")
    pairs = join_lookup(
        examples.join(broadcast(candidates), "doc_id"),
        leaders.join(broadcast(candidates), "leader", "left_semi"),
        ["leader"],
        "doc_id",
    )
    compared = pairs.select(
        "doc_id",
        near_duplicate_udf.asNondeterministic()("text", "leader_text").alias("is_near"),
    )
    return (
        compared.filter("is_near")
        .select("doc_id")
        .union(find_candidates("text_hash").select("doc_id"))
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-class document and occurrence counts for every term and stem."""
    for chunk in iter_chunks(batches):
        terms = split_terms(chunk["text"])
        tokens, keys = map(np.concatenate, zip(*_extract_features(terms)))
        yield _count_keys_by_class(
            keys, parent_indices(terms.bounds)[tokens], np.asarray(chunk["toxic"])
        )


def _count_cues(
    batches: Iterable[pa.RecordBatch], cues: Cues
) -> Iterator[pa.RecordBatch]:
    """Recount each token under its best cue only, so overly short stems and merely co-occurring terms lose support."""
    for chunk in iter_chunks(batches):
        terms = split_terms(chunk["text"])
        toxic = np.asarray(chunk["toxic"])
        tokens, cue_indices = cues.find(terms)
        texts = terms.texts_of(tokens)
        max_evidence = np.zeros(len(chunk))
        np.maximum.at(max_evidence, texts, cues.evidence[cue_indices])
        keep_mask = ~toxic[texts] | (
            cues.evidence[cue_indices] >= _EXPLAINED_SHARE * max_evidence[texts]
        )
        yield _count_keys_by_class(
            cues.keys[cue_indices[keep_mask]], texts[keep_mask], toxic
        )


def _count_keys_by_class(
    keys: np.ndarray, texts: np.ndarray, toxic: np.ndarray
) -> pa.RecordBatch:
    _, first_indices, counts = np.unique(
        keys + mix64(texts.astype(np.uint64)), return_index=True, return_counts=True
    )
    unique_keys, key_indices = np.unique(keys[first_indices], return_inverse=True)
    bins = 2 * key_indices + toxic[texts[first_indices]]
    totals = [
        np.bincount(bins, weights, 2 * len(unique_keys)).astype(np.int64)
        for weights in (None, counts)
    ]
    by_class = [total[toxic_class::2] for total in totals for toxic_class in (0, 1)]
    return pa.record_batch([unique_keys.view(np.int64), *by_class], ["key", *_COUNTS])


def _select_toxic_cues(
    counts: DataFrame, toxic_share: float, prior_count: float
) -> pa.Table:
    """Collect the keys that meet the toxic log-odds and evidence thresholds, with their counts, sorted by key."""
    totals = counts.groupBy("key").agg(*(F.sum(name).alias(name) for name in _COUNTS))
    shares = {"clean": 1 - float(toxic_share), "toxic": float(toxic_share)}

    def skews_toxic(unit: str) -> Column:
        clean, toxic = (
            log(col(f"{name}_{unit}") / share + prior_count)
            for name, share in shares.items()
        )
        return toxic - clean >= _LEAST_LOG_ODDS

    total_count = col("clean_uses") + col("toxic_uses")
    observed = ((col(f"{name}_uses"), share) for name, share in shares.items())
    evidence = sum(
        count * log(greatest(count, lit(1)) / (total_count * share))
        for count, share in observed
    )
    candidates = totals.withColumn("evidence", evidence).filter(
        skews_toxic("uses") & skews_toxic("texts") & (col("toxic_texts") > 1)
    )
    selected = stage(candidates.filter(col("evidence") >= _LEAST_EVIDENCE), "cues")
    if (n_cues := selected.count()) > MAX_CUES:
        raise ValueError(
            f"{n_cues} cues are too many to send to tasks; lower max_training_documents."
        )
    table = selected.toArrow()
    return table.take(np.argsort(table["key"].to_numpy().view(np.uint64)))


def _table_to_cues(table: pa.Table) -> Cues:
    return Cues(table["key"].to_numpy().view(np.uint64), table["evidence"].to_numpy())


def _fit_log_odds(
    cues: Cues, counts: pa.Table, n_terms: np.ndarray, prior_count: float
) -> ToxicityModel:
    """Estimate log-odds from each class's posterior mean over the cues plus one category for all other tokens."""
    freqs = np.array(
        [counts["clean_uses"].to_numpy(), counts["toxic_uses"].to_numpy()], float
    )
    posterior = (
        np.column_stack([freqs, n_terms - freqs.sum(axis=1)])
        + prior_count * n_terms[:, None] / n_terms.sum()
    )
    clean, toxic = np.log(posterior / posterior.sum(axis=1, keepdims=True))
    return ToxicityModel(cues, (toxic - clean)[:-1], float(toxic[-1] - clean[-1]))


def _calibrate_model(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit K on the clean texts, then the logistic regression on all texts.

    Collects a few numbers per sampled text to the driver. With log-odds scores, a clean text of n tokens is
    expected to have K n exp(-s) segments scoring above s. The estimate of K maximises the Gumbel likelihood,
    censored at the lowest cue log-odds, with a pseudo-count of one segment as the prior.
    """

    def collect_scores(scorer: ToxicityModel) -> dict[str, np.ndarray]:
        scored = (
            sample.select("toxic", scorer.assess("text").alias("found"))
            .select("toxic", "found.*")
            .drop("passages")
        )
        table = scored.toArrow()
        return {name: table[name].to_numpy() for name in table.column_names}

    if len(model.log_odds):
        scores = collect_scores(model)
        best_scores = scores["best_segment"][~scores["toxic"]]
        n_terms = scores["n_terms"][~scores["toxic"]]
        min_log_odds = model.log_odds.min()
        exposure = np.sum(
            n_terms * np.exp(-np.maximum(best_scores, min_log_odds))
        ) + math.exp(-min_log_odds)
        model = replace(
            model, log_density=math.log((np.count_nonzero(best_scores) + 1) / exposure)
        )
    scores = collect_scores(model)
    intercept, slope = _fit_logistic(np.log1p(scores["surprise"]), scores["toxic"])
    return replace(model, slope=slope, intercept=intercept)


def _fit_logistic(values: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit (intercept, slope) by Newton's method. A weak L2 penalty keeps them finite if the classes are separable."""
    features = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    l2_penalty = 0.1
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            2
        )
        step = np.linalg.solve(
            hessian, features.T @ (toxic - probs) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
