"""Tests for Merkle tree fingerprints against a pure-Python reference implementation."""

import hashlib
import random

from pyspark.sql import functions as F

from seatlens.llm.fingerprints import (
    LENGTH_MASK,
    PHRASE_CHARS,
    SENTENCE_TERMINATORS,
    fingerprint,
    tree_similarity,
    locate_edited_phrases,
    locate_edits,
    merkle_tree,
)
from seatlens.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_native_plan_with_equi_joins,
    add_extra_columns,
    column,
    documents,
    create_documents_df,
    generate_text,
)


def phrases(paragraph):
    chunks = [""]
    for character in paragraph:
        if len(chunks[-1]) == PHRASE_CHARS or chunks[-1].endswith(
            tuple(SENTENCE_TERMINATORS)
        ):
            chunks.append("")
        chunks[-1] += character
    return chunks


def reference_merkle_root(text):
    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    sections = [[]]
    for paragraph in text.split("\n"):
        node = digest(paragraph)
        sections[-1].append(node)
        if not paragraph or node[0] in "01":
            sections.append([])
    return digest(
        "document", *(digest("section", *nodes) for nodes in sections if nodes)
    )


def build_merkle_tree_pairs(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    texts_df = spark.createDataFrame(rows, "doc_id long, old string, new string")
    return add_extra_columns(
        texts_df.withColumns({side: merkle_tree(side) for side in ("old", "new")}),
        "hash",
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab😀 .。\r\n\n", k=rng.randrange(60))) for _ in range(200)
    ]
    texts += [
        None,
        "",
        "\n",
        "a\nb",
        "b\na",
        "a\nb",
        "a\nb\n",
        generate_text(1, 100_000).replace(" ", "\n"),
    ]
    texts += [generate_text(2, 100_000), "a😀" * 50_000, "?!" * 50_000]
    trees_df = fingerprint(add_extra_columns(create_documents_df(spark, texts), "tree"))
    roots = column(trees_df.select("doc_id", "tree.root"), "root")
    assert roots == [reference_merkle_root(text or "") for text in texts]
    assert len(set(roots)) == len({text or "" for text in texts})
    assert fingerprint(documents(spark, [])).collect() == []

    phrases_col = F.flatten(F.flatten("tree.sections.paragraphs")["phrases"]).alias(
        "marks"
    )
    for text, phrase_hashes in zip(
        texts, column(trees_df.select("doc_id", phrases_col), "marks"), strict=True
    ):
        expected = [
            len(phrase) for line in (text or "").split("\n") for phrase in phrases(line)
        ]
        assert [phrase_hash & LENGTH_MASK for phrase_hash in phrase_hashes] == expected


def test_similarity_weights_phrases_by_length(spark):
    cases = {
        ("abcde\nx", "abcde\ny"): 0.6,
        ("a\nb", "b\na\na"): 1.0,
        ("a", "b"): 0.0,
        (None, ""): 1.0,
        ("", "a"): 0.0,
        ("Kept. A", "Kept. B"): 0.5,
    }
    similarity_df = build_merkle_tree_pairs(spark, cases).withColumn(
        "share", tree_similarity(F.col("old"), F.col("new"))
    )
    assert column(similarity_df, "share") == list(cases.values())


def test_edits_are_located_and_change_few_section_hashes(spark):
    lines = [generate_text(n, 8) for n in range(400)]
    edited_lines = [
        "new opening",
        *lines[:200],
        "reworded",
        *lines[201:390],
        *lines[391:],
    ]
    pairs_df = build_merkle_tree_pairs(
        spark,
        [
            ("\n".join(lines), "\n".join(edited_lines)),
            ("same", "same"),
            ("a\na", "a\na\na"),
            (None, "x"),
        ],
    )
    assert_same_rows(
        locate_edits(pairs_df.union(pairs_df), "old", "new"),
        [
            (0, "added", 0, 11),
            (0, "added", 201, 8),
            (0, "removed", 200, len(lines[200])),
            (0, "removed", 390, len(lines[390])),
            (2, "added", 2, 1),
            (3, "removed", 0, 0),
            (3, "added", 0, 1),
        ],
    )
    old_hashes, new_hashes = (
        set(hashes)
        for hashes in pairs_df["old.sections.hash", "new.sections.hash"].first()
    )
    assert len(old_hashes) > 30 and len(new_hashes - old_hashes) <= 4


def test_edits_are_located_inside_a_paragraph(spark):
    pairs_df = build_merkle_tree_pairs(
        spark,
        [
            ("Title\nOne. Two. Three.", "Title\nOne. Second! Three. Four"),
            ("same", "same"),
        ],
    )
    assert_same_rows(
        locate_edited_phrases(pairs_df.union(pairs_df), "old", "new"),
        [
            (0, "removed", 1, 4, 5),
            (0, "added", 1, 4, 8),
            (0, "added", 1, 19, 5),
        ],
    )


def test_null_tree_is_treated_as_empty(spark):
    pairs_df = build_merkle_tree_pairs(spark, [("", "a\nbc")]).withColumn(
        "old", F.when(F.lit(False), F.col("old"))
    )
    assert_same_rows(
        locate_edits(pairs_df, "old", "new"), [(0, "added", 0, 1), (0, "added", 1, 2)]
    )


def test_merkle_roots_match_reference_on_sample_data(spark, sample_dir):
    trees_df = fingerprint(read_table(spark, sample_dir, "documents"))
    assert_native_plan_with_equi_joins(trees_df)
    assert all(
        root == reference_merkle_root(text or "")
        for text, root in trees_df["text", "tree.root"].collect()
    )
