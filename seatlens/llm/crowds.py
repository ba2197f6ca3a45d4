"""Infer similarity links in large near-duplicate clusters (crowds) without pairwise comparison.

Each member is compared once with the cluster centre C. If two members are missing r1 and r2 of its
n-grams and have a1 and a2 extra n-grams, their intersection is at least |C| - r1 - r2 and their
union is at most |C| + a1 + a2. Their Jaccard similarity is therefore at least t whenever

    (r1 + t * a1) + (r2 + t * a2) <= (1 - t) * |C|.

A member's ring is its distance bucket: its term on the left, rounded up in units of 1 / `NUM_RINGS`
of the right-hand side. Members whose rings sum to at most `NUM_RINGS` are guaranteed to be linked,
so their link counts follow from per-ring counts. The bound holds for any set C: a poor centre
resolves fewer pairs but does not affect the result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.llm.hashing import shingle_set
from seatlens.llm.tasks import apply_struct_udf
from seatlens.operators.skew import salted_join

# Rings are 1-based, so the last ring has no guaranteed links. It also holds unclustered texts.
NUM_RINGS = 8
# Approximate number of members sampled per cluster, capped at about one cell. The centre consists
# of the n-grams found in a majority of the sample.
CENTRE_SAMPLE_SIZE = 32
# Members this close to a ring boundary go to the next ring, so rounding cannot create false links.
ROUNDING_TOLERANCE = 1e-6


def rings_fully_linked(ring: Column, other_ring: Column) -> Column:
    """Check whether every pair across two rings of a cluster is guaranteed to be linked."""
    return ring + other_ring <= NUM_RINGS


def assign_rings(
    contents_df: DataFrame, clusters_df: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Return `digest` and `ring` for each clustered row of `contents_df` (digest, leader, text).

    `clusters_df` has each cluster's `leader`, text count (`_rows`) and number of `cells`.
    """

    def compute_centre(sample: pa.Table) -> pa.Table:
        shingle_sets = [shingle_set(text, n) for text in sample["text"].to_pylist()]
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        centre = shingles[2 * doc_freqs > len(shingle_sets)]
        return pa.table({"leader": sample["leader"][:1], "centre": [centre.tobytes()]})

    def compute_member_ring(member: dict[str, bytes]) -> tuple[int]:
        centre = np.frombuffer(member["centre"], np.uint64)
        return (compute_ring(shingle_set(member["text"], n), centre, threshold),)

    sample_step = F.greatest(
        "cells", F.ceil(F.col("_rows") / CENTRE_SAMPLE_SIZE)
    ).alias("step")
    centres_df = (
        salted_join(
            contents_df,
            clusters_df.select("leader", sample_step),
            ["leader"],
            sizes=clusters_df,
        )
        .filter(F.xxhash64("digest") % F.col("step") == 0)
        .groupBy("leader")
        .applyInArrow(compute_centre, "leader long, centre binary")
    )
    ring_struct = apply_struct_udf(
        F.struct("text", "centre"), "ring int", compute_member_ring
    )
    members_df = salted_join(contents_df, centres_df, ["leader"], sizes=clusters_df)
    return members_df.select("digest", ring_struct["ring"].alias("ring"))


def compute_ring(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> int:
    """Return a shingle set's ring, from 1 to `NUM_RINGS`, based on its distance from the centre."""
    num_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    distance = len(centre) - num_shared + threshold * (len(shingles) - num_shared)
    max_distance = (1 - threshold) * len(centre)
    if distance >= max_distance:
        return NUM_RINGS
    return min(
        int(NUM_RINGS * distance / max_distance + ROUNDING_TOLERANCE) + 1, NUM_RINGS
    )


def with_ring_links(rings_df: DataFrame) -> DataFrame:
    """Add `reach` and `root` to each (leader, ring, documents, least) row.

    `reach` is the document count of all rings fully linked to this one. Every linked ring is also
    linked to the innermost ring, so together they form one connected component. `root` is the
    minimum text id in that component, or null for unlinked rings.
    """
    cluster_window = Window.partitionBy("leader")
    cluster_rings = F.collect_list(F.struct("ring", "documents")).over(cluster_window)
    linked_rings = F.filter(
        "siblings", lambda other: rings_fully_linked(F.col("ring"), other["ring"])
    )
    linked_doc_count = F.aggregate(
        linked_rings["documents"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    is_linked = F.col("reach") > 0
    return (
        rings_df.withColumn("siblings", cluster_rings)
        .withColumn("reach", linked_doc_count)
        .withColumn(
            "root",
            F.when(
                is_linked, F.min(F.when(is_linked, F.col("least"))).over(cluster_window)
            ),
        )
        .drop("siblings")
    )
