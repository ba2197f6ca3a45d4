"""Merkle trees for document fingerprinting: compare roots for equality and subtrees to find edits.

Leaves are newline-delimited paragraphs, grouped into sections by content-defined chunking. A
section ends at an empty paragraph or at one whose hash marks a boundary (about one in eight).
Boundaries do not depend on position, so an insertion changes only the section that contains it.
Each leaf also stores an 8-byte fingerprint per phrase, used to locate edits within the paragraph
and to measure how much of it is unchanged.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.llm.columns import let, sanitize_text

# A paragraph whose hash starts with one of these digits ends its section.
BOUNDARY_DIGITS = ("0", "1")
# Sentence-ending punctuation in Latin, East Asian, Arabic and Indic scripts.
SENTENCE_TERMINATORS = ".!?。！？؟।"
PHRASE_CHARS = 64
# A phrase fingerprint is the phrase's hash with its length packed into these low bits.
LENGTH_MASK = 0xFF


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a struct of `root` and `sections` (hash, start, paragraphs).

    `start` is the zero-based index of the section's first paragraph. Each paragraph holds its
    SHA-256 in `hash` and its phrase fingerprints in `phrases`. Null is treated as an empty string,
    which yields one empty paragraph.
    """

    # Domain separation: a parent's hash input always contains a newline and a leaf's never does.
    def hash_children(level: str, child_hashes: Column) -> Column:
        return F.sha2(F.concat_ws("\n", F.lit(level), child_hashes), 256).alias("hash")

    def build_leaf(line: Column) -> Column:
        fingerprints = F.transform(
            _split_phrases(line),
            lambda phrase: F.xxhash64(phrase)
            .bitwiseAND(~LENGTH_MASK)
            .bitwiseOR(F.length(phrase)),
        )
        return F.struct(F.sha2(line, 256).alias("hash"), fingerprints.alias("phrases"))

    def build_sections(paragraphs: Column) -> Column:
        def get_section_end(node: Column, i: Column) -> Column:
            is_boundary = F.left(node["hash"], F.lit(1)).isin(*BOUNDARY_DIGITS)
            is_empty = _phrase_length(node["phrases"][0]) == 0
            return F.when(is_boundary | is_empty | (i == F.size(paragraphs) - 1), i + 1)

        def build_section(start: Column, end: Column) -> Column:
            return let(
                F.slice(paragraphs, start + 1, end - start),
                lambda leaves: F.struct(
                    hash_children("section", leaves["hash"]),
                    start.alias("start"),
                    leaves.alias("paragraphs"),
                ),
            )

        return let(
            F.array_compact(F.transform(paragraphs, get_section_end)),
            lambda ends: F.transform(
                ends,
                lambda end, i: build_section(
                    F.coalesce(F.get(ends, i - 1), F.lit(0)), end
                ),
            ),
        )

    paragraphs = F.transform(F.split(sanitize_text(text), "\n"), build_leaf)
    return let(
        let(paragraphs, build_sections),
        lambda sections: F.struct(
            hash_children("document", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "tree"
) -> DataFrame:
    """Add each text's `merkle_tree` as `output_col`, in time linear in the text length.

    Null and empty texts produce the same tree. Duplicate rows are preserved, empty input gives
    empty output, and an existing `output_col` is overwritten.
    """
    return docs.withColumn(output_col, merkle_tree(text_col))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the length-weighted Jaccard similarity (0 to 1) of two trees' distinct phrases."""

    def sum_weights(fingerprints: Column) -> Column:
        # Weight each phrase by length + 1 so that empty phrases still count.
        return _total_length(fingerprints) + F.size(fingerprints)

    phrases_a, phrases_b = (
        F.flatten(F.flatten(tree["sections"]["paragraphs"])["phrases"])
        for tree in (left, right)
    )
    jaccard = sum_weights(F.array_intersect(phrases_a, phrases_b)) / sum_weights(
        F.array_union(phrases_a, phrases_b)
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(jaccard)


def locate_edits(
    pairs: DataFrame, before_col: str, after_col: str, key_col: str = "doc_id"
) -> DataFrame:
    """Diff two tree columns by paragraph, returning `key_col`, `change`, `paragraph`, `n_chars`.

    `change` is "removed" or "added", and `paragraph` is the zero-based index in the version that
    contains it. Only unmatched sections of rows with different roots are compared, so moved text
    is not reported. A null tree has no paragraphs. Rows sharing a key are treated as one document.
    """
    return _diff_paragraphs(pairs, before_col, after_col, key_col).select(
        F.col("doc").alias(key_col),
        "change",
        "paragraph",
        _total_length(F.col("phrases")).alias("n_chars"),
    )


def locate_edited_phrases(
    pairs: DataFrame, before_col: str, after_col: str, key_col: str = "doc_id"
) -> DataFrame:
    """Like `locate_edits`, but return each changed phrase with its `offset` in the paragraph."""
    offset_window = Window.partitionBy("doc", "change", "paragraph").orderBy("place")
    phrases = (
        _diff_paragraphs(pairs, before_col, after_col, key_col)
        .select(
            "doc", "change", "paragraph", F.posexplode("phrases").alias("place", "hash")
        )
        .withColumn("n_chars", _phrase_length(F.col("hash")))
        .withColumn("offset", F.sum("n_chars").over(offset_window) - F.col("n_chars"))
    )
    return _drop_matched_nodes(phrases, "paragraph", "place").select(
        F.col("doc").alias(key_col), "change", "paragraph", "offset", "n_chars"
    )


def _split_phrases(paragraph: Column) -> Column:
    """Split into sentences, chunking long ones. An empty paragraph yields one empty phrase."""
    # Ten times faster than a single regex, since Java is slow on character classes beyond Latin-1.
    for terminator in SENTENCE_TERMINATORS:
        paragraph = F.replace(paragraph, F.lit(terminator), F.lit(f"{terminator}\n"))
    return F.regexp_extract_all(paragraph, F.lit(rf"(?d).{{1,{PHRASE_CHARS}}}|\A\z"), 0)


def _diff_paragraphs(
    pairs: DataFrame, before_col: str, after_col: str, key_col: str
) -> DataFrame:
    old, new = F.col(before_col), F.col(after_col)
    sections_by_change = F.create_map(
        F.lit("removed"), old["sections"], F.lit("added"), new["sections"]
    )
    sections = (
        pairs.filter(~old["root"].eqNullSafe(new["root"]))
        .select(
            F.col(key_col).alias("doc"),
            F.explode(sections_by_change).alias("change", "sections"),
        )
        .select("doc", "change", F.inline("sections"))
        .distinct()
    )
    paragraphs = (
        _drop_matched_nodes(sections, "start")
        .select(
            "doc", "change", "start", F.posexplode("paragraphs").alias("place", "node")
        )
        .select(
            "doc",
            "change",
            (F.col("start") + F.col("place")).alias("paragraph"),
            "node.*",
        )
    )
    return _drop_matched_nodes(paragraphs, "paragraph")


def _drop_matched_nodes(nodes: DataFrame, *order_cols: str) -> DataFrame:
    """Match removed and added nodes one-to-one by hash and return the unmatched nodes."""
    hash_window = Window.partitionBy("doc", "hash")
    side_window = Window.partitionBy("doc", "hash", "change")
    other_side_count = F.count("*").over(hash_window) - F.count("*").over(side_window)
    is_unmatched = (
        F.row_number().over(side_window.orderBy(*order_cols)) > other_side_count
    )
    return nodes.withColumn("spare", is_unmatched).filter("spare").drop("spare")


def _total_length(fingerprints: Column) -> Column:
    return F.aggregate(
        fingerprints, F.lit(0).cast("long"), lambda acc, x: acc + _phrase_length(x)
    )


def _phrase_length(phrase_fingerprint: Column) -> Column:
    return phrase_fingerprint.bitwiseAND(LENGTH_MASK)
