"""Repetition-based quality filters for text documents.

Default thresholds come from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.llm.columns import sanitize_text, with_struct_fields
from seatlens.llm.hashing import hash_tokens, rolling_hashes
from seatlens.llm.tasks import apply_struct_udf

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
# Stripping these from UTF-8 leaves one byte per code point.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

REPEAT_NGRAM_SIZE = 3

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "dup_line_chars long, n_repeat_words long"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to be kept. All thresholds are inclusive."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_word: float = 0.1
    # Always allow this many duplicate characters, e.g. for a heading repeated in the footer.
    tolerated_chars: int = 150
    max_dup_line_share: float = 0.3
    max_dup_line_coverage: float = 0.2
    # Maps n to the maximum fraction of characters covered by n-grams seen earlier in the text.
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add repetition metrics and the `base_failed` and `kept` flags to each document.

    Character counts are code points within words. `n_dup_lines` and `dup_line_chars` cover
    non-blank lines that duplicate an earlier line, and `dup_Ngram_chars` counts characters in
    N-grams seen earlier. `n_repeat_words` counts words in any trigram that occurs more than once,
    including its first occurrence. `base_failed` flags documents that are too short or have too
    many repeated words.

    Null or empty text gets 0 for every metric and fails. Long text is never truncated. Duplicate
    rows are evaluated independently, empty input gives empty output, and existing columns with
    the same name as an output column are overwritten.
    """
    ngram_sizes = sorted(rules.max_ngram_coverage)
    ngram_cols = {n: f"dup_{n}gram_chars" for n in ngram_sizes}
    schema = METRICS_SCHEMA + "".join(f", {name} long" for name in ngram_cols.values())
    metrics = apply_struct_udf(
        sanitize_text(text).cast("binary"),
        schema,
        lambda x: _compute_metrics(x, ngram_sizes),
    )

    n_words = F.col("n_words")
    n_chars = F.col("word_chars")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_word_percent * n_words
    )

    def ratio_at_most(numerator_col: str, denominator: Column, limit: float) -> Column:
        return F.col(numerator_col) / F.greatest(denominator, F.lit(1)) <= limit

    passes_all = ~base_failed & ratio_at_most(
        "n_symbols", n_words, rules.max_symbols_per_word
    )
    for dup_chars_col, passes_rule in [
        (
            "dup_line_chars",
            ratio_at_most("n_dup_lines", F.col("n_lines"), rules.max_dup_line_share),
        ),
        (
            "dup_line_chars",
            ratio_at_most("dup_line_chars", n_chars, rules.max_dup_line_coverage),
        ),
        *(
            (name, ratio_at_most(name, n_chars, rules.max_ngram_coverage[n]))
            for n, name in ngram_cols.items()
        ),
    ]:
        passes_all &= passes_rule | (F.col(dup_chars_col) <= rules.tolerated_chars)
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": passes_all}
    )


def _compute_metrics(text: bytes, ngram_sizes: Sequence[int]) -> tuple[int, ...]:
    word_hashes = hash_tokens(text.split())
    lead_bytes = text.translate(None, CONTINUATION_BYTES)
    n_repeat_words = 0
    dup_ngram_chars = dict.fromkeys(ngram_sizes, 0)
    word_lengths = np.fromiter(map(len, lead_bytes.split()), np.int64, len(word_hashes))
    for n, ngram_hashes in enumerate(
        rolling_hashes(word_hashes, max([REPEAT_NGRAM_SIZE, *ngram_sizes])), start=1
    ):
        if n != REPEAT_NGRAM_SIZE and n not in dup_ngram_chars:
            continue
        earlier, later = _find_repeated_positions(ngram_hashes)
        if not len(later):
            break
        if n == REPEAT_NGRAM_SIZE:
            n_repeat_words = _ngram_coverage_mask(
                np.append(earlier, later), n, len(word_hashes)
            ).sum()
        if n in dup_ngram_chars:
            dup_ngram_chars[n] = word_lengths[
                _ngram_coverage_mask(later, n, len(word_hashes))
            ].sum()

    lines = [line for line in text.split(b"\n") if line.strip()]
    _, dup_line_indices = _find_repeated_positions(hash_tokens(lines))
    dup_line_text = b"".join(lines[i] for i in dup_line_indices)
    return (
        len(word_hashes),
        word_lengths.sum(),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines),
        len(dup_line_indices),
        len(dup_line_text.translate(None, CONTINUATION_BYTES + WHITE_SPACE)),
        n_repeat_words,
        *dup_ngram_chars.values(),
    )


def _find_repeated_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that have a later duplicate and those that have an earlier one."""
    order = np.argsort(hashes, kind="stable")
    sorted_hashes = hashes[order]
    is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
    return order[:-1][is_duplicate], order[1:][is_duplicate]


def _ngram_coverage_mask(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Return a boolean mask of the words covered by the n-grams beginning at `starts`."""
    deltas = np.bincount(starts, minlength=n_words + 1) - np.bincount(
        starts + n, minlength=n_words + 1
    )
    return deltas.cumsum()[:n_words] > 0
