"""Tests for repetition metrics against brute-force n-gram counting."""

import random
import re
from collections import Counter

from seatlens.llm import queries
from seatlens.llm.quality import evaluate_quality
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    add_extra_columns,
    column,
    documents,
    create_documents_df,
    generate_text,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "dup_line_chars",
    "dup_5gram_chars",
    "dup_10gram_chars",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_quality_metrics(text):
    words = split_words(text)

    def get_ngrams(n):
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    def find_duplicate_indices(items):
        first_index = {}
        return [
            i for i, item in enumerate(items) if first_index.setdefault(item, i) < i
        ]

    def count_duplicate_ngram_chars(n):
        positions = {
            i + offset
            for i in find_duplicate_indices(get_ngrams(n))
            for offset in range(n)
        }
        return sum(len(words[position]) for position in positions)

    trigram_counts = Counter(get_ngrams(3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(get_ngrams(3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    duplicate_lines = [lines[i] for i in find_duplicate_indices(lines)]
    return (
        len(words),
        len("".join(words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(duplicate_lines),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
        len("".join(split_words(" ".join(duplicate_lines)))),
        count_duplicate_ngram_chars(5),
        count_duplicate_ngram_chars(10),
    )


def test_metrics_match_reference_on_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "é😀 ",
        "b\n",
        "\n",
        "\r\n",
        "\t",
        "\v",
        "\xa0",
        "\x1c",
        "\x85",
        "#",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        texts[0],
        generate_text(1, 40_000) * 2,
    ]
    quality_df = evaluate_quality(
        add_extra_columns(create_documents_df(spark, texts), "n_words", "KEPT")
    )
    expected = [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(quality_df.select("doc_id", *METRIC_COLUMNS), expected)


def test_quality_filter_keeps_only_expected_documents(spark):
    heading = generate_text(1, 12)
    passage = generate_text(2, 60)
    cases = {
        generate_text(3, 50): True,
        generate_text(3, 49): False,
        f"{heading}\n{generate_text(4, 60)}\n{heading}": True,
        f"{passage} {generate_text(5, 200)} {passage}": False,
        f"{passage} {generate_text(5, 900)} {passage}": True,
        "\n".join(
            f"{generate_text(n, 6)}\nread-the-whole-story here" for n in range(20)
        ): False,
        generate_text(6, 80).replace(" ", " | "): False,
        None: False,
    }
    assert column(
        evaluate_quality(create_documents_df(spark, list(cases))), "kept"
    ) == list(cases.values())
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_metrics_match_reference_on_sample_data(spark, sample_dir):
    rows = run_sql(sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    quality_df = queries.repetition_quality(spark, sample_dir)
    assert_same_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
