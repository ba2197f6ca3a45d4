"""Pipeline that turns raw documents into training tokens.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the `documents` schema. Intermediate results are written as Parquet to shared
storage, so losing an executor only requires rerunning its own tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm import bpe, language, mixing, pii, similarity
from seatlens.llm.columns import sanitize_text
from seatlens.llm.queries import SOURCE_WEIGHTS, load_tokenizer, read_documents
from seatlens.sources.files import OwnedPath, Location
from seatlens.sources.scratch import new_scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows and keep confidently classified rows.

    Rows whose text is null or has no letters are dropped. Unlabelled rows are scored like the rest.
    """
    return language.filter_by_language_confidence(
        docs, language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Repeated ids are deduplicated, null ids are dropped, and texts without words are not clustered.
    """
    return similarity.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and null text stays null."""
    return _recompute_char_counts(pii.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears once per pass that samples it.

    If a pass samples only some of a document's blocks, the row contains only those words. Texts
    without words are dropped.
    """
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return _recompute_char_counts(mixing.build_mixed_documents(docs, mix_plan))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it decodes back to its text. Null text has no tokens."""
    return bpe.round_trip(docs, load_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    If `work_dir` is given, each stage's output is checkpointed there under the stage name, and a
    rerun with the same directory resumes from the first stage without a checkpoint.
    """
    docs = read_documents(spark, sf_dir)
    work_path = Location(spark, work_dir or new_scratch_path(spark, "pipeline"))
    for name, stage in STAGES:
        if not (work_path / name).exists():
            staging_path = OwnedPath(work_path, "_draft")
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(str(staging_path))
            staging_path.move_to(work_path / name)
        docs = spark.read.parquet(str(work_path / name))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
