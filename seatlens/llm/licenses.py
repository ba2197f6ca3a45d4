"""License detection using MinHash LSH over sliding windows.

A notice is much shorter than its document, so it is matched against windows of comparable size.
Each template has a stride, a power of two somewhat above its length. Windows are two strides long,
so any occurrence fits entirely within one window. This gives a lower bound on the similarity
between window and template, which determines the LSH banding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm.columns import let, sanitize_text, int_div
from seatlens.llm.hashing import Banding
from seatlens.llm.license_texts import TEMPLATES
from seatlens.sources.tables import create_literal_df

SHINGLE_WORDS = 3
# Multiplier on the template length that leaves room in a window for inserted words.
WINDOW_LENGTH_FACTOR = 1.25
MAX_HASHES = 256
# Templates are broadcast, so their count and total size are limited.
MOST_TEMPLATES = 10_000
MOST_TEMPLATE_CHARS = 8_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    key_col: str = "doc_id",
    text_col: str = "text",
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Return each document's `key_col` and sorted `matches` (license, containment, first_word).

    `templates` holds (license ID, template text) pairs. A template matches if a window contains at
    least `min_containment` of its 3-word shingles, ignoring case and punctuation. LSH retrieves
    such a window with probability at least `recall`. `first_word` is the zero-based start of the
    best window. A match is dropped if a stronger one covers all its shingles (e.g. a match on
    version 2 of a notice when the text has version 3). Tied matches are all kept.

    Texts are never truncated, and null or empty texts have no matches. Rows sharing a key,
    including a null key, are treated as one document. Other columns are ignored, and empty input
    gives empty output.
    """
    templates_df = _shingle_templates(docs.sparkSession, templates)
    template_size = F.size("wording")
    min_size_by_stride = dict(
        templates_df.groupBy("stride").agg(F.min(template_size)).collect()
    )
    if not min_size_by_stride or not all(min_size_by_stride.values()):
        raise ValueError(
            f"give one or more templates, each of {SHINGLE_WORDS} words or more"
        )
    min_similarity = min(
        min_containment * min_size / (2 * stride + (1 - min_containment) * min_size)
        for stride, min_size in min_size_by_stride.items()
    )
    banding = Banding.for_recall(min_similarity, recall, MAX_HASHES)

    texts = docs.select(
        F.col(key_col).alias("doc"), sanitize_text(text_col).alias("text")
    )
    lsh_index = templates_df.select(
        "template",
        "stride",
        F.explode(_minhash_bands("wording", banding)).alias("band"),
    )
    candidates = (
        _build_candidate_windows(
            texts, templates_df, min_size_by_stride, min_containment
        )
        .withColumn("band", F.explode(_minhash_bands("shingles", banding)))
        .join(F.broadcast(lsh_index), ["stride", "band"])
        .groupBy("doc", "stride", "window", "template")
        .agg(F.first("shingles").alias("shingles"))
    )
    verified_matches = (
        candidates.join(F.broadcast(templates_df.drop("stride")), "template")
        .withColumn("found", F.array_intersect("wording", "shingles"))
        .withColumn("containment", F.size("found") / template_size)
        .filter(F.col("containment") >= min_containment)
        .withColumn("first_word", F.col("window") * F.col("stride"))
    )
    match = F.struct("license", "containment", "first_word", "found")
    best_matches = verified_matches.groupBy("doc", "template").agg(
        F.max_by(match, F.struct("containment", -F.col("first_word"))).alias("match")
    )
    return (
        best_matches.unionByName(texts.select("doc"), allowMissingColumns=True)
        .groupBy("doc")
        .agg(F.collect_list("match").alias("matches"))
        .select(
            F.col("doc").alias(key_col),
            _drop_dominated_matches(F.col("matches")).alias("matches"),
        )
    )


def _shingle_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    total_chars = sum(len(license_id) + len(text) for license_id, text in templates)
    if len(templates) > MOST_TEMPLATES or total_chars > MOST_TEMPLATE_CHARS:
        raise ValueError(
            "too many templates to broadcast; scan for them in several groups"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_literal_df(
        spark, rows, "template int, license string, text string"
    )
    length = F.greatest(F.size("shingles"), F.lit(1))
    return templates_df.withColumn("shingles", _extract_shingles(F.col("text"))).select(
        "template",
        "license",
        F.array_distinct("shingles").alias("wording"),
        F.pow(2, F.ceil(F.log2(length * WINDOW_LENGTH_FACTOR)))
        .cast("long")
        .alias("stride"),
    )


def _build_candidate_windows(
    texts: DataFrame,
    templates_df: DataFrame,
    min_size_by_stride: dict[int, int],
    min_containment: float,
) -> DataFrame:
    """Return `shingles` for each (doc, stride, window) with enough of them to match a template.

    Shingles outside the template vocabulary cannot contribute to containment. Filtering them out
    leaves matches unchanged, raises the similarity of true matches, and avoids shuffling unrelated
    text.
    """
    vocabulary = templates_df.select(F.explode("wording").alias("shingle"))
    stride_index = int_div(F.col("position"), F.col("stride"))
    min_size_map = F.create_map(
        *(F.lit(value) for pair in min_size_by_stride.items() for value in pair)
    )
    return (
        texts.select(
            "doc",
            F.posexplode(_extract_shingles(F.col("text"))).alias("position", "shingle"),
        )
        .join(F.broadcast(vocabulary), "shingle", "left_semi")
        .withColumn("stride", F.explode(F.lit(sorted(min_size_by_stride))))
        .withColumn("window", F.explode(F.array(stride_index - 1, stride_index)))
        .filter(F.col("window") >= 0)
        .groupBy("doc", "stride", "window")
        .agg(F.collect_set("shingle").alias("shingles"))
        .filter(F.size("shingles") / min_size_map[F.col("stride")] >= min_containment)
    )


def _extract_shingles(text: Column) -> Column:
    """Return the 3-word shingles in order. Words are lowercased alphanumeric sequences."""

    def build_shingles(words: Column) -> Column:
        num_shingles = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(0))
        return F.transform(
            F.slice(words, 1, num_shingles),
            lambda _, i: F.concat_ws(
                " ", *(words[i + offset] for offset in range(SHINGLE_WORDS))
            ),
        )

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), build_shingles
    )


def _minhash_bands(shingles_col: str, banding: Banding) -> Column:
    """Return one hash per band of the shingle set's MinHash signature."""

    def compute_minhash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(shingles_col, lambda x: F.xxhash64(band, F.lit(row), x))
        )

    return F.transform(
        F.sequence(F.lit(1), F.lit(banding.bands)),
        lambda band: F.xxhash64(
            *(compute_minhash(band, row) for row in range(banding.rows))
        ),
    )


def _drop_dominated_matches(matches: Column) -> Column:
    def score_match(match: Column) -> Column:
        return F.array(F.size(match["found"]), match["containment"])

    def is_dominated(match: Column) -> Column:
        return F.exists(
            matches,
            lambda other: (
                (score_match(other) > score_match(match))
                & (F.size(F.array_except(match["found"], other["found"])) == 0)
            ),
        )

    non_dominated = F.filter(matches, lambda match: ~is_dominated(match))
    return F.sort_array(
        F.transform(non_dominated, lambda match: match.dropFields("found"))
    )
