"""Tests for license scanning against brute-force sliding-window template matching."""

import random
import re

import pytest

from seatlens.llm import license_texts, queries
from seatlens.llm.licenses import scan_licenses
from tests.compare import run_sql
from tests.llm.corpus import (
    assert_native_plan_with_equi_joins,
    add_extra_columns,
    column,
    documents,
    create_documents_df,
    generate_text,
)


def names(scanned_df):
    return [
        sorted({match.license for match in matches})
        for matches in column(scanned_df, "matches")
    ]


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def test_detects_each_template_at_any_offset_without_matching_similar_licenses(spark):
    cases = [
        (
            name,
            f"{generate_text(i, words_before)} {template.upper()}\n{generate_text(i, words_after)}",
        )
        for i, (name, template) in enumerate(license_texts.TEMPLATES)
        for words_before, words_after in [(0, 0), (1, 50), (63, 0), (250 + i, 300)]
    ]
    detected_licenses = names(
        scan_licenses(create_documents_df(spark, [text for _, text in cases]))
    )
    assert detected_licenses == [[name] for name, _ in cases]


def test_containment_of_edited_text_matches_sliding_window_reference(spark):
    rng = random.Random(1)
    template = generate_text(1, 60, "south")
    template_shingles = set(shingles(template))
    texts = []
    expected = []
    for seed in range(150):
        words = template.split()
        for _ in range(rng.randrange(8)):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(2)] = ["other"]
        texts.append(
            f"{generate_text(seed, rng.randrange(300))} {' '.join(words)} {generate_text(seed, 40)}"
        )
        doc_shingles = shingles(texts[-1])
        max_overlap = max(
            len(template_shingles.intersection(doc_shingles[i : i + 72]))
            for i in range(len(doc_shingles))
        )
        expected.append(
            [max_overlap / len(template_shingles)]
            if max_overlap / len(template_shingles) >= 0.8
            else []
        )
    scanned_df = scan_licenses(
        create_documents_df(spark, texts), [("made-up", template)]
    )
    assert [
        [match.containment for match in matches]
        for matches in column(scanned_df, "matches")
    ] == expected
    assert 30 < sum(map(bool, expected)) < 130


def test_handles_edge_case_rows(spark):
    mit_words = license_texts.MIT.split()
    texts = [
        None,
        "",
        f"{generate_text(1, 100_000)} All rights reserved.",
        "GNU General Public License, version 2 or GNU General Public License, version 3",
        " ".join([*mit_words[:45], generate_text(2, 600), *mit_words[45:]]),
    ]
    docs = add_extra_columns(
        create_documents_df(spark, texts), "doc", "matches", "stride"
    )
    assert names(scan_licenses(docs.union(docs))) == [
        [],
        [],
        ["LicenseRef-All-Rights-Reserved"],
        ["GPL-2.0", "GPL-3.0"],
        [],
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_matches_tied_templates_and_rejects_short_templates(spark):
    docs = documents(spark, [(None, "free for all to use")])
    assert names(
        scan_licenses(docs, [("a", "free for all"), ("b", "Free, for all!")])
    ) == [["a", "b"]]
    with pytest.raises(ValueError, match="3 words or more"):
        scan_licenses(docs, [("a", "public domain")])


def test_findings_match_substring_search_on_sample_data(spark, sample_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    findings_df = queries.license_findings(spark, sample_dir)
    assert_native_plan_with_equi_joins(findings_df)
    assert dict(findings_df["doc_id", "licenses"].collect()) == {
        doc_id: ",".join(
            name for name, notice in notices.items() if notice in " ".join(text.split())
        )
        for doc_id, text in run_sql(
            sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
        )
    }
