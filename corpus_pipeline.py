"""Pipeline that turns raw documents into training batches.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory containing the documents, labels
and benchmark tables. All stages except the last filter the rows of ``docs`` and pass every column through
unchanged, regardless of its name. No stage truncates long texts, and an empty input produces an empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from sheafcast.llm.decontamination import drop_contaminated
from sheafcast.llm.near_duplicates import drop_near_duplicates
from sheafcast.llm.packing import pack_batches
from sheafcast.llm.quality import drop_low_quality
from sheafcast.llm.queries import (
    read_corpus_table,
    fit_corpus_toxicity_model,
    load_corpus_vocabulary,
)
from sheafcast.llm.token_counts import count_tokens
from sheafcast.llm.toxicity import drop_toxic
from sheafcast.sources.store import OutputFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the labels flags as toxic. Null, empty and duplicate texts are kept."""
    return drop_toxic(docs, fit_corpus_toxicity_model(docs, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (null and empty texts do) or come from a mostly failing source."""
    return drop_low_quality(docs, host="source")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, with the smallest id. Rows with no id or no words are not grouped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage, even those without an id. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every sequence of every document to a batch. A document with no tokens gets a row with no batch."""
    return pack_batches(
        count_tokens(docs.select("doc_id", "text"), load_corpus_vocabulary())
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the documents table, writing each result under its stage name and reading it back.

    Results go to ``output_dir``, or by default to a new location in the shared directory. With ``resume``, an
    interrupted run continues after its last completed stage, even if the input has changed since. Otherwise,
    existing stage output raises ``FileExistsError``, so that the outputs of two runs are never mixed.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_folder = OutputFolder(spark, output_dir)
    for stage_name, stage_fn in STAGES:
        table = output_folder.table(stage_name)
        if not table.exists():
            table.replace(stage_fn(spark, docs, sf_dir))
        elif not resume:
            raise FileExistsError(
                f"{table.path} stems from an earlier run. Resume that or choose another folder."
            )
        docs = table.read()
    return docs
