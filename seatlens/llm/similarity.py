"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams.

1. Collapse exact duplicates into one text with a count.
2. Shuffle texts by MinHash band hash. Texts that share an LSH bucket are candidates.
3. In each candidate group too large for one task (a crowd), compare every text with the group's
   centre. Links between texts close to the centre are guaranteed, so they are counted without
   pairwise comparison.
4. Partition candidates into cells of bounded size, co-locating similar texts. Two cells that share
   a bucket form a tile, and a text is routed only to tiles where it has an unverified candidate.
5. Compare the full n-gram sets of each tile in one task using matrix multiplication. Each pair
   belongs to at most one tile, which emits a link count and one spanning edge per text rather
   than the pairs themselves.
6. Merge the edges into clusters with distributed connected components.

The cost of a group of close duplicates is therefore linear in its size, and no bucket or partner
list is capped. Only texts far from their crowd's centre are compared with the rest, cell by cell.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.llm.columns import sanitize_text, tie_break_hash, with_struct_fields
from seatlens.llm.crowds import (
    NUM_RINGS,
    assign_rings,
    with_ring_links,
    rings_fully_linked,
)
from seatlens.llm.hashing import Banding, hash_tokens, shingle_set
from seatlens.llm.tasks import apply_struct_udf
from seatlens.operators.identity import connected_components
from seatlens.operators.skew import salted_join
from seatlens.sources.scratch import materialize

# A cell holds about `cell_texts` texts, or fewer if they exceed this many shingles each.
TYPICAL_SHINGLES = 1024
# Batch size for vectorized shingle hashing and comparison.
SHINGLES_AT_ONCE = 2048
# Target number of partner cells per row. Larger buckets are split across several rows.
PARTNERS_AT_ONCE = 4096


def cluster_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
    cell_texts: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return each document's integer `key`, cluster ID (`class_id`) and link count (`n_links`).

    Two documents are linked if the Jaccard similarity of their word n-gram sets is at least
    `threshold`. A cluster is a connected component, identified by its smallest key. LSH bands and
    rows are chosen so that a pair exactly at the threshold is found with probability `recall`, and
    more similar pairs with higher probability. Text is neither normalized nor truncated. If
    `count_links` is false, `n_links` is omitted and texts in an oversized candidate group are not
    compared when they are already known to share a cluster.

    A text with fewer than n words is a single n-gram. Null or blank text has no links. Rows with a
    null key are dropped, and rows sharing a key are treated as one document, represented by the
    text with the smallest digest. Other columns are ignored, and empty input gives empty output.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    keyed_docs = docs.select(
        F.col(key).cast("long").alias("id"),
        sanitize_text(text).cast("binary").alias("text"),
        _digest(text).alias("digest"),
    ).filter(F.col("id").isNotNull())

    sketch = apply_struct_udf(
        F.col("text"), "size long, buckets array<long>", MinHashSketcher(n, banding)
    )
    sketches = materialize(
        with_struct_fields(keyed_docs, sketch)
        .groupBy("id")
        .agg(F.min(F.struct("digest", "size", "buckets")).alias("sketch"))
        .select("id", "sketch.*")
    )
    texts = materialize(
        sketches.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min("id").alias("text_id"),
            F.count("*").alias("copies"),
            F.first("size").alias("size"),
            F.first("buckets").alias("buckets"),
        )
    )

    candidates = _find_candidates(texts)
    contents = keyed_docs.groupBy("digest").agg(F.first("text").alias("text"))
    oversized_groups = materialize(
        candidates.groupBy("leader")
        .agg(*_group_size_aggregates(cell_texts))
        .filter(F.col("cells") > 1)
    )
    candidates_with_rings = candidates.withColumn("ring", F.lit(NUM_RINGS))
    if not oversized_groups.isEmpty():
        contents = materialize(
            contents.join(candidates.select("digest", "leader"), "digest")
        )
        rings = materialize(assign_rings(contents, oversized_groups, n, threshold))
        candidates_with_rings = candidates.join(rings, "digest", "left").fillna(
            NUM_RINGS, ["ring"]
        )

    cells = _assign_cells(candidates_with_rings, cell_texts)
    tiles = (
        contents.join(_routes(cells, count_links), "digest")
        .select(
            "text_id", "copies", "text", "cell", F.explode("partners").alias("partner")
        )
        .withColumns(
            {"low": F.least("cell", "partner"), "high": F.greatest("cell", "partner")}
        )
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, n, threshold)

    verified_links = materialize(
        tiles.groupBy("low", "high").applyInArrow(
            verify, "text_id long, links long, root long"
        )
    )
    clusters = _assign_clusters(
        texts, verified_links.unionByName(_infer_ring_links(cells))
    )
    digest_counts = texts.select("digest", F.col("copies").alias("_rows"))
    result = salted_join(
        sketches.select("id", "digest"), clusters, ["digest"], "left", digest_counts
    ).select(
        "id",
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return (result if count_links else result.drop("n_links")).withColumnRenamed(
        "id", key
    )


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **options: float
) -> DataFrame:
    """Keep the full row with the smallest key in each `cluster_near_duplicates` cluster.

    Rows with a null key are dropped. For duplicate keys, one row with the compared text is kept.
    """
    clusters = cluster_near_duplicates(docs, key, text, count_links=False, **options)
    canonical_ids = (
        clusters.toDF("id", "class_id")
        .filter(F.col("id") == F.col("class_id"))
        .select("id")
    )
    keyed_rows = docs.select(
        F.col(key).cast("long").alias("id"),
        F.struct("*").alias("row"),
        F.struct(_digest(text), tie_break_hash(docs, text)).alias("order"),
    )
    deduplicated = keyed_rows.groupBy("id").agg(F.min_by("row", "order").alias("row"))
    return deduplicated.join(canonical_ids, "id", "left_semi").select("row.*")


class MinHashSketcher:
    """Compute a text's distinct n-gram count and its LSH bucket for each band."""

    def __init__(self, n: int, banding: Banding):
        n_hashes = banding.bands * banding.rows
        seeds = hash_tokens([str(i).encode() for i in range(2 * n_hashes)]) | np.uint64(
            1
        )
        self._n = n
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        self._permutations = seeds[:n_hashes].astype(np.uint32)
        self._row_weights = seeds[n_hashes:].reshape(banding)

    def __call__(self, text: bytes) -> tuple[int, np.ndarray]:
        shingles = shingle_set(text, self._n)
        hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        signature = np.full_like(self._permutations, np.iinfo(np.uint32).max)
        for start in range(0, len(hashes), SHINGLES_AT_ONCE):
            permuted = (
                hashes[start : start + SHINGLES_AT_ONCE, None] * self._permutations
            )
            np.minimum(signature, permuted.min(axis=0), out=signature)
        buckets = (signature.reshape(self._row_weights.shape) * self._row_weights).sum(
            axis=1
        )
        return len(shingles), buckets.view(np.int64)


def _digest(text: str) -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(text), 256), 1, 32))


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return texts with an LSH collision, their shared `buckets` and their `leader`.

    The leader is the smallest text ID in any of those buckets.
    """
    bucket_entries = texts.select("text_id", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket")
        .agg(F.min("text_id").alias("least"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    return materialize(
        salted_join(
            bucket_entries,
            shared_buckets.drop("_rows"),
            ["bucket"],
            sizes=shared_buckets,
        )
        .groupBy("text_id")
        .agg(F.min("least").alias("leader"), F.collect_list("bucket").alias("buckets"))
        .join(texts.drop("buckets"), "text_id")
    )


def _group_size_aggregates(cell_texts: int) -> list[Column]:
    """Return aggregates for a group's required cell count (`cells`) and text count (`_rows`)."""
    load = F.sum(F.greatest("size", F.lit(TYPICAL_SHINGLES))) / (
        TYPICAL_SHINGLES * cell_texts
    )
    return [F.ceil(load).alias("cells"), F.count("*").alias("_rows")]


def _assign_cells(candidates: DataFrame, cell_texts: int) -> DataFrame:
    """Add each candidate's `cell`, and the `reach` and `root` of its ring.

    Each (leader, ring) group is hash-partitioned into as many cells as its size requires.
    """
    rings = materialize(
        with_ring_links(
            candidates.groupBy("leader", "ring").agg(
                *_group_size_aggregates(cell_texts),
                F.sum("copies").alias("documents"),
                F.min("text_id").alias("least"),
            )
        )
    )
    ring_stats = rings.select("leader", "ring", "cells", "reach", "root")
    cell = F.xxhash64("leader", "ring", F.pmod(F.xxhash64("text_id"), F.col("cells")))
    return salted_join(
        candidates, ring_stats, ["leader", "ring"], sizes=rings
    ).withColumn("cell", cell)


def _infer_ring_links(cells: DataFrame) -> DataFrame:
    """Infer each text's `links` and `root` from its ring, matching the `_verify_tile` output."""
    self_links = F.when(
        rings_fully_linked(F.col("ring"), F.col("ring")), F.col("copies")
    ).otherwise(0)
    linked_texts = cells.filter(F.col("root").isNotNull())
    return linked_texts.select(
        "text_id", (F.col("reach") - self_links).alias("links"), "root"
    )


def _routes(cells: DataFrame, count_links: bool) -> DataFrame:
    """Return each text's `partners`: the cells in its buckets to compare with, including its own.

    A text with many partners spans several rows, and each partner appears in exactly one of them.
    """
    bucket_entries = cells.select(
        "digest",
        "text_id",
        "copies",
        "cell",
        F.struct("root", "ring").alias("place"),
        F.explode("buckets").alias("bucket"),
    )
    bucket_cells = materialize(
        bucket_entries.groupBy("bucket", "place", "cell").agg(
            F.count("*").alias("_rows")
        )
    )
    places = bucket_cells.groupBy("bucket", "place").agg(F.sum("_rows").alias("_rows"))
    comparisons = _plan_cell_comparisons(places, bucket_cells, count_links)
    routed = salted_join(bucket_entries, comparisons, ["bucket", "place"], sizes=places)
    return routed.groupBy("digest", "lot").agg(
        *(F.first(name).alias(name) for name in ("text_id", "copies", "cell")),
        F.array_distinct(F.flatten(F.collect_list("partners"))).alias("partners"),
    )


def _plan_cell_comparisons(
    places: DataFrame, bucket_cells: DataFrame, count_links: bool
) -> DataFrame:
    """For each (bucket, place), list the bucket's cells whose links can't be inferred from rings.

    Cells are split into enough batches (`lot`) to keep each list near or below `PARTNERS_AT_ONCE`.
    """
    own, other = F.col("place"), F.col("other")
    is_resolved = F.coalesce(own["root"] == other["root"], F.lit(False))
    if count_links:
        is_resolved &= rings_fully_linked(own["ring"], other["ring"])
    (max_cells,) = bucket_cells.groupBy("bucket").count().agg(F.max("count")).first()
    batch_id = F.pmod("cell", F.lit(math.ceil((max_cells or 1) / PARTNERS_AT_ONCE)))
    return (
        bucket_cells.select("bucket", "cell", own.alias("other"))
        .join(places, "bucket")
        .filter(~is_resolved)
        .groupBy("bucket", "place", batch_id.alias("lot"))
        .agg(F.collect_list("cell").alias("partners"))
    )


def _assign_clusters(texts: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return the `digest`, `class_id` and `n_links` of each text with exact duplicates or links."""
    edges = verified_links.select(
        F.col("text_id").alias("high"), F.col("root").alias("low")
    )
    components = connected_components(edges.filter(F.col("high") > F.col("low")))
    combined = (
        texts.select("text_id", "digest", (F.col("copies") - 1).alias("links"))
        .unionByName(verified_links.drop("root"), allowMissingColumns=True)
        .unionByName(
            components.withColumnRenamed("high", "text_id"), allowMissingColumns=True
        )
    )
    return (
        combined.groupBy("text_id")
        .agg(
            F.max("digest").alias("digest"),
            F.coalesce(F.min("low"), "text_id").alias("class_id"),
            F.sum("links").alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
        .drop("text_id")
    )


def _verify_tile(tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Return each linked text's link count and component root (smallest ID) within a tile."""
    tile = tile.sort_by("text_id")
    ids, copies, cell = (
        tile[name].to_numpy() for name in ("text_id", "copies", "cell")
    )
    left, right = (
        np.flatnonzero(cell == tile[side][0].as_py()) for side in ("low", "high")
    )
    shingle_sets = [shingle_set(text, n) for text in tile["text"].to_pylist()]
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    overlap = _intersection_sizes(
        [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
    )
    is_similar = overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    # When a cell is compared with itself, exclude self-pairs and count each pair only once.
    adjacency = is_similar & (
        (cell[left, None] != cell[right]) | (left[:, None] < right)
    )
    links = np.zeros(len(ids), np.int64)
    links[left] += adjacency @ copies[right]
    links[right] += copies[left] @ adjacency

    rows, columns = np.nonzero(adjacency)
    roots = _find_component_roots(len(ids), left[rows], right[columns])
    return pa.table({"text_id": ids, "links": links, "root": ids[roots]}).filter(
        links > 0
    )


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    sets = left + right
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order]
    element_ids = np.append(0, np.cumsum(values[1:] != values[:-1]))
    left_counts = np.bincount(element_ids, set_ids < len(left))
    is_shared = (left_counts > 0) & (left_counts < np.bincount(element_ids))
    shared_mask = is_shared[element_ids]
    set_ids = set_ids[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[element_ids[shared_mask]]

    overlap = np.zeros((len(left), len(right)))
    n_shared = is_shared.sum()
    for start in range(0, n_shared, SHINGLES_AT_ONCE):
        lo, hi = np.searchsorted(columns, [start, start + SHINGLES_AT_ONCE])
        incidence = np.zeros(
            (len(sets), min(SHINGLES_AT_ONCE, n_shared - start)), np.float32
        )
        incidence[set_ids[lo:hi], columns[lo:hi] - start] = 1
        overlap += incidence[: len(left)] @ incidence[len(left) :].T
    return overlap


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges (`src`, `dst`)."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
