"""Queries that run each operator on the full tables in a data directory, using production settings.

The directory contains these Parquet tables: documents (doc_id, text, source), labels (doc_id, toxic),
benchmark (item_id, text) and pages (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, ifnull, inline, lit, sha2, struct

from sheafcast.llm.alignment import (
    DIGEST_COLUMN,
    SCORE_COLUMNS,
    SIZE_COLUMNS,
    align_tokens,
    count_links,
    score_links,
)
from sheafcast.llm.decontamination import flag_contamination
from sheafcast.llm.encoders import load_encoder
from sheafcast.llm.main_text import extract_main_text
from sheafcast.llm.near_duplicates import group_near_duplicates
from sheafcast.llm.packing import pack_batches
from sheafcast.llm.quality import METRIC_COLUMNS, evaluate_documents
from sheafcast.llm.shared_lines import drop_shared_lines
from sheafcast.llm.spelling import group_spellings, extract_letter_runs
from sheafcast.llm.token_counts import count_tokens
from sheafcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from sheafcast.llm.url_rules import RULE_SCHEMA, apply_url_rules
from sheafcast.llm.vocabulary import Vocabulary, read_vocabulary
from sheafcast.llm.warc import read_records, write_archive
from sheafcast.runtime import new_temp_path

VOCABULARY_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
N_FOLDS = 5
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page: page_id, url, text and n_chars."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the words and tokens in each document: doc_id, n_words, n_tokens and n_unknown_words."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, load_corpus_vocabulary(vocabulary_path)).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document: doc_id, contaminated, item_ids and n_matches."""
    return flag_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def page_url_verdicts(
    spark: SparkSession, data_dir: str, rules: DataFrame | None = None
) -> DataFrame:
    """Apply ``rules`` (default: :data:`URL_RULES`) to each page: page_id, host, path, rule and verdict."""
    if rules is None:
        default_rules = array([struct(*map(lit, rule)) for rule in URL_RULES]).cast(
            f"array<struct<{RULE_SCHEMA}>>"
        )
        rules = spark.range(1, numPartitions=1).select(inline(default_rules))
    return apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules).drop(
        "url"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read each record back through the index and return its metadata."""
    output_dir = archive_dir or new_temp_path(spark, "archive")
    records = read_records(
        write_archive(read_corpus_table(spark, data_dir, "pages"), output_dir),
        output_dir,
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether its source is blocked, and whether it is kept."""
    evaluated = evaluate_documents(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    )
    leading_columns = [
        "doc_id",
        *(name for name in METRIC_COLUMNS if name != "n_lines"),
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_columns,
        *(name for name in evaluated.columns if name not in leading_columns),
    )


def document_batches(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Split each document into sequences and assign each a length bucket, batch and slot."""
    return pack_batches(document_token_counts(spark, data_dir, vocabulary_path))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group: doc_id, n_shingles, component_id and kept."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity: doc_id, held_out, score, predicted and passages."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_corpus_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted", "passages"
    )


def document_alignments(
    spark: SparkSession,
    data_dir: str,
    path_a: str | None = None,
    path_b: str | None = None,
) -> DataFrame:
    """Align two tokenizers on each document, returning token, group and link counts, scores and a digest."""
    encoder_a = load_encoder(path_a or _tokenizer_path(BYTE_LEVEL_FILE))
    encoder_b = load_encoder(path_b or _tokenizer_path(VOCABULARY_FILE))
    aligned = align_tokens(
        read_corpus_table(spark, data_dir, "documents"), encoder_a, encoder_b
    )
    return score_links(aligned, count_links(aligned)).select(
        "doc_id", *SIZE_COLUMNS, *SCORE_COLUMNS, DIGEST_COLUMN
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map corpus words to their canonical spellings: word, form, root, n, n_near and form_n."""
    return group_spellings(
        extract_letter_runs(read_corpus_table(spark, data_dir, "documents"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cross-document line deduplication per document: doc_id, n_lines, n_dropped and kept_sha256."""
    deduplicated = drop_shared_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(ifnull("text", lit("")), 256).alias("kept_sha256"),
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_corpus_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``path``, defaulting to :data:`VOCABULARY_FILE` in ``$TOKENIZER_DIR``."""
    return read_vocabulary(path or _tokenizer_path(VOCABULARY_FILE))


def fit_corpus_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, holding out one fold of IDs for testing."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~_is_holdout()),
    )


def _tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)
