"""Predefined corpus reports. Each takes (spark, data_dir) and processes its entire input table."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm import bpe, language, licenses, mixing, pii, quality, similarity, urls
from seatlens.sources.tables import create_literal_df, locate_tables, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"

# (verdict, host, path)
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

SOURCE_WEIGHTS = (5, 2, 1)

FOLDS, HELD_OUT_FOLD = 4, 2

# Below this many bytes per core, Spark creates fewer input partitions than there are cores.
MIN_SPLIT_BYTES = 4 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    Text processing is CPU-intensive, so small tables are repartitioned to use every core.
    """
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    (location,) = locate_tables(spark, data_dir, "documents")
    return (
        docs.repartition(n_cores)
        if location.size() < n_cores * MIN_SPLIT_BYTES
        else docs
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the byte-level tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Tokenizer.from_file(os.path.join(directory, TOKENIZER_FILE))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    tokenized = bpe.round_trip(
        read_documents(spark, data_dir), load_tokenizer(tokenizer_dir)
    )
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rules_df = create_literal_df(
        spark, rules, "verdict string, host string, path string"
    )
    return urls.apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, plus all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(items, ",")

    return pii.detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir)
    evaluated = quality.evaluate_quality(docs.select("doc_id", "text"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *evaluated.drop("text", *leading_cols).columns
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` fold (25%)."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    docs = read_documents(spark, data_dir).withColumn("held_out", fold == HELD_OUT_FOLD)
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-grams, Jaccard >= 0.8)."""
    return similarity.cluster_near_duplicates(read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses and their highest containment score."""
    license_names = F.array_distinct("matches.license")
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size(license_names).cast("long").alias("n_licenses"),
        F.array_join(license_names, ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
        F.array_min("matches.first_word").alias("first_word"),
    )


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return the number of words sampled from each document, cycling `weights` over the sources."""
    docs = read_documents(spark, data_dir)
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, weights))
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
