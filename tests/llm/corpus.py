"""Helpers for the corpus tests. All generated text is synthetic and consists of random nonsense words."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and intermediate column names that could collide with input columns.
CONFLICTING_COLUMN_NAMES = """row added n n_words n_tokens n_shingles score kept host place root document text_hash digest
    payload rule part step _salt _salts""".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("bcdfghéklmnü", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), n_words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )
