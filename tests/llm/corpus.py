"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "sk vor hal dun gry mek tor ul brin fjo".split(),
    "south": "ma li so ne pia ru che la vi zo".split(),
    "east": "ши ко ва дру не мя жо лы пе тэ".split(),
}

# Plan nodes that send rows through Python or compute a Cartesian product.
DISALLOWED_PLAN_NODES = [
    "Python",
    "Pandas",
    "Arrow",
    "ExistingRDD",
    "Cartesian",
    "NestedLoop",
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, ...) rows, padding each with nulls."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENT_SCHEMA
    )


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame using each text's index as its `doc_id`."""
    return documents(spark, list(enumerate(texts)))


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy string columns with the given names, plus one with a dot in its name."""
    return df.select("*", *(F.lit("clutter").alias(name) for name in (*names, "a.b")))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def assert_native_plan_with_equi_joins(df: DataFrame) -> None:
    """Assert that the physical plan runs entirely in the JVM and uses only equi-joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in DISALLOWED_PLAN_NODES if node in plan]
