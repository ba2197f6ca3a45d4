"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from sample passages. A text is
compressed with every dictionary and assigned the language that gives the smallest output.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import cached_property
from itertools import chain, zip_longest

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.llm.columns import sanitize_text, int_div, with_struct_fields
from seatlens.llm.tasks import apply_struct_udf, share
from seatlens.sources.scratch import materialize

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress in blocks, or a long text would act as its own dictionary and shrink the margin.
BLOCK_BYTES = 2048
# Zstandard skips match search in the last bytes of its input, which may be most of a short text.
PADDING = bytes(16)
# Maps ASCII digits, punctuation and control characters to spaces.
LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# Oversample so that sampling variance does not leave a dictionary with too few texts.
OVERSAMPLING, SPARE_TEXTS = 2, 32
# The model and labels are broadcast, so label columns with higher cardinality are rejected.
MAX_LANGUAGES = 2000

COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "search_log": 2,
    "min_match": 4,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 16,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": False,
}


class LanguageModel:
    """Language classifier with one compression dictionary per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.dictionaries = dict(sorted(dictionaries.items()))

    def classify(self, text: str) -> tuple[str, float]:
        """Return the predicted language and the fraction of bytes saved over the runner-up."""
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = b" ".join([b"", *_split_words(text), PADDING])
        blocks = [
            data[start : start + BLOCK_BYTES]
            for start in range(0, len(data), BLOCK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in self._compressors
        ]
        best_size, language = min(zip(sizes, self.dictionaries))
        sizes.remove(best_size)
        return language, max(0.0, 1 - best_size / min(sizes))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, plus a no-dictionary baseline for single-language models."""
        params = zstandard.ZstdCompressionParameters(**COMPRESSION_PARAMS)
        compressors = []
        for content in self.dictionaries.values():
            padded = content + PADDING
            dictionary = zstandard.ZstdCompressionDict(
                padded, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )
        if len(compressors) == 1:
            compressors.append(zstandard.ZstdCompressor(compression_params=params))
        return compressors

    def __reduce__(self):
        return LanguageModel, (self.dictionaries,)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label: str = "lang",
    texts_per_language: int = 512,
    dictionary_chars: int = 2**17,
    max_model_chars: int = 2**25,
) -> LanguageModel:
    """Build per-language dictionaries from a bounded sample of the labelled texts.

    For each language, one passage is taken from each of up to `texts_per_language` distinct texts.
    Sampling is hash-based, so it is deterministic across reruns and partitionings. Each language
    has a budget of `dictionary_chars`, reduced if the total would exceed `max_model_chars`. Rows
    with a null label or no letters are skipped, duplicates count once, and other columns are
    ignored.
    """
    text_hash = F.col("lot")
    distinct_count = F.col("distinct")
    labelled = (
        docs.select(
            F.col(label).cast("string").alias("language"),
            sanitize_text(text_col).alias("text"),
        )
        .filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("lot", F.shiftrightunsigned(F.xxhash64("text"), 1))
    )
    counts = materialize(
        labelled.groupBy("language").agg(
            F.approx_count_distinct(text_hash).alias("distinct")
        )
    )
    num_languages = counts.count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has {num_languages} values; at most {MAX_LANGUAGES} can be learned"
        )
    sample_size = F.least(distinct_count, F.lit(texts_per_language))
    length = int_div(
        F.lit(min(dictionary_chars, max_model_chars // max(num_languages, 1))),
        sample_size,
    )
    start = text_hash % F.greatest(F.length("text") - length + 1, F.lit(1)) + 1
    sampled = (
        labelled.join(F.broadcast(counts), "language")
        .filter(
            text_hash / 2.0**63 * distinct_count
            <= OVERSAMPLING * sample_size + SPARE_TEXTS
        )
        .withColumn(
            "passage", F.substring("text", start.cast("int"), length.cast("int"))
        )
        .select("language", "lot", "distinct", "passage")
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("language").orderBy(text_hash)),
        )
        .filter(F.col("place") <= sample_size)
    )
    passages_by_language = defaultdict(list)
    for row in sorted(sampled.collect()):
        passages_by_language[row.language].append(_split_words(row.passage))
    # Interleave the passages' words so that a quotation in one language's sample does not bias
    # every text containing it toward that language.
    return LanguageModel(
        {
            language: b" ".join(
                filter(None, chain.from_iterable(zip_longest(*passages)))
            )
            for language, passages in passages_by_language.items()
        }
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add `lang_pred`, its margin `score` (0 to 1), and `accepted` (score meets `min_margin`).

    Texts are never truncated. If a text is null or has no letters, or the model is empty, the row
    is labelled "und" with score 0 and rejected. Ties resolve to the first language by name, with
    score 0. Duplicate rows are preserved, empty input gives empty output, and existing columns
    with the output names are overwritten.
    """
    return with_struct_fields(
        docs, _predict_language(docs, model, text_col, min_margin)
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return the rows that `identify_languages` accepts, with their columns unchanged."""
    return docs.filter(_predict_language(docs, model, text_col, min_margin)["accepted"])


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_col: str, min_margin: float
) -> Column:
    broadcast_model = share(docs.sparkSession, model)

    def classify(text: str) -> tuple[str, float, bool]:
        language, margin = broadcast_model.value.classify(text)
        return language, margin, language != UNDETERMINED and margin >= min_margin

    return apply_struct_udf(
        sanitize_text(text_col),
        "lang_pred string, score double, accepted boolean",
        classify,
    )


def _split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(LETTERS_ONLY_TABLE).split()
