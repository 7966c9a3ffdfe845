"""Document-level quality rules and host-level blocking.

Metrics are computed once per document. Failures are aggregated by host, and each host's failure rate is
shrunk towards a beta prior fitted to all hosts, so a few bad pages don't block a small site. If a host's
raw and smoothed rates both exceed the threshold, all its documents are dropped, including those that pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    struct,
    var_pop,
    xxhash64,
    zeroifnull,
)

from sheafcast.llm.arrays import (
    to_struct_array,
    isin_sorted,
    list_sums,
    mix64,
    parent_indices,
)
from sheafcast.llm.batches import make_text_udf, with_struct_fields
from sheafcast.llm.words import Words, split_words, window_hashes
from sheafcast.operators.broadcasts import fits_broadcast
from sheafcast.operators.joins import join_lookup, salt_bitmask
from sheafcast.runtime import stage

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
_IS_SYMBOL = bytes(chr(byte) in SYMBOLS for byte in range(256))
# Correlation between two documents from the same host under a uniform prior, which has a weight of two documents.
_UNIFORM_CORRELATION = 1 / 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for documents (the first two are the *base* rules) and for a host's smoothed failure rate."""

    min_words: int = 20
    max_repeat_word_percent: int = 30
    max_symbols_per_hundred_words: int = 50
    max_dup_line_percent: int = 60
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document's metrics show it is too short or too repetitive."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_word_percent * n_words
        )

    def failed(self) -> Column:
        """Return whether a document fails a base rule or has too many symbols or duplicate lines."""
        too_many_symbols = 100 * col(
            "n_symbols"
        ) > self.max_symbols_per_hundred_words * col("n_words")
        too_many_dup_lines = 100 * col("n_dup_lines") > self.max_dup_line_percent * col(
            "n_lines"
        )
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics to ``docs``, computed over the full ``text`` with words split on ASCII whitespace.

    * n_words: word count; word_chars: code points in words; n_symbols: characters in ``#*$%&|<>``.
    * n_lines: non-blank lines; n_dup_lines: non-blank lines that duplicate an earlier line.
    * n_repeat_words: words covered by any 8-gram that occurs more than once.

    Null or empty text yields zeros. Duplicate rows and other columns are preserved, except that columns
    with a metric's name are overwritten.
    """
    metrics_udf = make_text_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    return with_struct_fields(docs, metrics_udf("text"), METRIC_COLUMNS)


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate metrics (with doc_id and host) into n_docs, n_failed, host_failure_rate and host_blocked per host.

    The rate is the posterior mean under a beta prior whose mean and variance are estimated from all hosts.
    The prior can prevent a block but never cause one: the raw failure rate must also exceed the threshold,
    so a single-document host is never blocked unless that document fails. Rows with a null host are excluded.
    """
    by_host = metrics.filter(isnotnull("host")).groupBy("host")
    counts = count("*").alias("n_docs"), count_if(rules.failed()).alias("n_failed")
    host_counts = stage(by_host.agg(*counts, salt_bitmask("doc_id")), "hosts")
    prior_mean, prior_weight = fit_beta_prior(host_counts)
    smoothed_rate = (col("n_failed") + prior_mean * prior_weight) / (
        col("n_docs") + prior_weight
    )
    is_blocked = (
        least(smoothed_rate, col("n_failed") / col("n_docs"))
        > rules.max_host_failure_rate
    )
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_blocked": is_blocked}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and weight (alpha + beta) of the prior on host failure rates by the method of moments.

    Hosts are weighted equally so that a very large one doesn't dominate. The observed rate over n documents has
    variance mean (1 - mean) (1/n + (1 - 1/n) c), where the correlation c is 1 / (weight + 1). Each host thus
    contributes 1 - 1/n to the estimate of c, and a single-document host contributes nothing. One pseudo-host
    with a uniform prior is added, so the weight falls smoothly to 2 as the data becomes less informative.
    """
    rate = col("n_failed") / col("n_docs")
    moments = count("*"), avg(rate), var_pop(rate), F.sum(1 / col("n_docs"))
    n_hosts, mean, variance, sampling_noise = host_counts.agg(
        *map(zeroifnull, moments)
    ).first()
    overdispersion = (
        max(n_hosts * variance / (mean * (1 - mean)) - sampling_noise, 0.0)
        if variance
        else 0.0
    )
    correlation = (overdispersion + _UNIFORM_CORRELATION) / (
        n_hosts - sampling_noise + 1
    )
    return mean, 1 / min(correlation, _UNIFORM_CORRELATION) - 1


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return doc_id, host, metrics, base_failed, failed, host status and kept for each (doc_id, text) row.

    A document is kept if it passes every rule and its host isn't blocked. With a null host, only the document
    rules apply and the host failure rate is null. Null or empty text fails. Duplicate rows and rows with a
    null ID are each counted and each produce a result. Values exactly at a threshold pass. Other columns are
    ignored, and empty input returns no rows.
    """
    metrics = stage(
        compute_quality_metrics(docs.select("doc_id", "text", _host_column(host))).drop(
            "text"
        ),
        "measures",
    )
    with_host_status = join_lookup(
        metrics,
        evaluate_hosts(metrics, rules).drop("n_docs", "n_failed"),
        ["host"],
        "doc_id",
        "left",
    )
    is_blocked = coalesce("host_blocked", lit(False))
    return with_host_status.select(
        "doc_id",
        "host",
        *METRIC_COLUMNS,
        rules.base_failed().alias("base_failed"),
        rules.failed().alias("failed"),
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        (~rules.failed() & ~is_blocked).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`evaluate_documents` marks as kept, unchanged.

    Failing texts are removed with an anti join on their hashes. If there are too many hashes to broadcast,
    the metrics are recomputed instead, which is cheaper than shuffling the texts.
    """
    text_hash = xxhash64("text").alias("text_hash")
    rows = docs.select(
        "doc_id", "text", text_hash, _host_column(host), struct("*").alias("row")
    )
    metrics = stage(compute_quality_metrics(rows.drop("row")).drop("text"), "measures")
    blocked_hosts = evaluate_hosts(metrics, rules).filter("host_blocked")
    allowed_rows = join_lookup(
        rows.drop("text"), blocked_hosts, ["host"], "doc_id", "left_anti"
    )
    if fits_broadcast(
        failed_hashes := metrics.filter(rules.failed()).select("text_hash")
    ):
        return allowed_rows.join(
            broadcast(failed_hashes), "text_hash", "left_anti"
        ).select("row.*")
    return (
        compute_quality_metrics(allowed_rows.select("row", "row.text"))
        .filter(~rules.failed())
        .select("row.*")
    )


def _host_column(host: Column | str) -> Column:
    return (col(host) if isinstance(host, str) else host).alias("host")


def _compute_metrics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    symbol_offsets = np.flatnonzero(
        np.frombuffer(words.data.translate(_IS_SYMBOL), bool)
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return to_struct_array(
        n_words=words.counts,
        word_chars=list_sums(words.lengths, words.bounds) - continuation_bytes,
        n_symbols=np.diff(symbol_offsets.searchsorted(words.text_starts)),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[has_word]
    distinct_keys = np.unique(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_indices = parent_indices(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + REPEAT_WINDOW <= words.bounds[text_indices + 1]
    )
    ngram_hashes = (
        window_hashes(words.hashes(), range(REPEAT_WINDOW))
        + mix64(text_indices.astype(np.uint64))
    )[starts]
    sorted_hashes = np.sort(ngram_hashes)
    repeated_starts = starts[
        isin_sorted(
            ngram_hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        )
    ]
    newly_covered = np.minimum(
        np.diff(repeated_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return list_sums(newly_covered, repeated_starts.searchsorted(words.bounds))
