"""Compare the MinHash LSH join with a brute-force all-pairs reference."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatlens.llm import queries, similarity
from seatlens.llm.crowds import NUM_RINGS, compute_ring
from seatlens.llm.hashing import Banding
from seatlens.llm.similarity import (
    MinHashSketcher,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import add_extra_columns, documents, generate_text


def brute_force_clusters(rows, n=5, threshold=0.8):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        shingles[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))
        } - {()}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = dict.fromkeys(shingles, 0)
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and overlap / (len(left) + len(right) - overlap) >= threshold:
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            if clusters[left_id] is not clusters[right_id]:
                merged = clusters[left_id] | clusters[right_id]
                clusters.update(dict.fromkeys(merged, merged))
    return [(doc_id, min(clusters[doc_id]), link_counts[doc_id]) for doc_id in shingles]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.usefixtures("many_partitions")
def test_small_cells_preserve_links_in_skewed_groups_and_chains(spark):
    rng = random.Random(1)
    chain_words = generate_text(2, 400).split()
    texts = [
        apply_random_edits(generate_text(1, 120), rng, rng.randrange(4))
        for _ in range(200)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [generate_text(3, 60)] * 150 + [
        generate_text(n, 40) for n in range(10, 60)
    ]
    rows = list(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), cell_texts=16),
        brute_force_clusters(rows),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_ring_bound_has_no_false_positives(threshold):
    rng, centre = random.Random(1), np.arange(80)
    shingle_sets = [
        {
            *rng.sample(range(80), 80 - rng.randrange(20)),
            *rng.sample(range(80, 999), num_added),
        }
        for num_added in rng.choices(range(12), k=300)
    ]
    sets_with_rings = [
        (s, compute_ring(np.array(sorted(s)), centre, threshold)) for s in shingle_sets
    ]
    similarities = [
        len(left & right) / len(left | right)
        for (left, left_ring), (right, right_ring) in combinations(sets_with_rings, 2)
        if left_ring + right_ring <= NUM_RINGS
    ]
    assert min(similarities) >= threshold if threshold < 1 else not similarities


@pytest.mark.usefixtures("many_partitions")
def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(1)
    route_counts = []
    original_routes = similarity._routes

    def spy_routes(*args):
        routes_df = original_routes(*args)
        route_counts.append(routes_df.select(F.explode("partners")).count())
        return routes_df

    monkeypatch.setattr(similarity, "_routes", spy_routes)
    base_text = generate_text(1, 200)
    rows = [(i, apply_random_edits(base_text, rng, i % 3)) for i in range(3000)]
    clusters_df = cluster_near_duplicates(documents(spark, rows), cell_texts=16)
    assert_same_rows(clusters_df, [(i, 0, 2999) for i in range(3000)])
    assert route_counts == [0]


def test_sparse_clusters_match_with_and_without_link_counts(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(i % 2, 200), rng, rng.randrange(1, 8))
        for i in range(400)
    ]
    rows = list(enumerate(texts + texts[:40]))
    docs_df = documents(spark, rows)
    expected = brute_force_clusters(rows)
    assert_same_rows(cluster_near_duplicates(docs_df, cell_texts=32), expected)
    assert_same_rows(
        cluster_near_duplicates(docs_df, cell_texts=32, count_links=False),
        [row[:2] for row in expected],
    )


def test_chunking_long_partner_lists_preserves_links(spark, monkeypatch):
    rng = random.Random(3)
    route_rows = []
    original_routes = similarity._routes

    def spy_routes(*args):
        routes_df = original_routes(*args)
        route_rows.extend(routes_df.select("text_id", "partners").collect())
        return routes_df

    monkeypatch.setattr(similarity, "_routes", spy_routes)
    monkeypatch.setattr(similarity, "PARTNERS_AT_ONCE", 3)
    rows = [
        (i, apply_random_edits(generate_text(1, 120), rng, rng.randrange(1, 5)))
        for i in range(150)
    ]
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows), cell_texts=4),
        brute_force_clusters(rows),
    )
    text_cell_pairs = [
        (text_id, cell) for text_id, partners in route_rows for cell in partners
    ]
    assert len(text_cell_pairs) == len(set(text_cell_pairs))
    assert max(Counter(text_id for text_id, _ in text_cell_pairs).values()) > 30
    assert max(len(partners) for _, partners in route_rows) < 10


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(15)]
    long_text = generate_text(4, 60_000)
    rows = list(
        enumerate(
            [
                None,
                None,
                "",
                " \n",
                "two words",
                "two\twords",
                "two Words",
                " ".join(words[:14]),
                " ".join(words[:12]),
                " ".join(words[3:15]),
                long_text,
                apply_random_edits(long_text, random.Random(1), 500),
            ]
        )
    )
    docs_df = add_extra_columns(
        documents(spark, [*rows, rows[7], (None, "two words")]), "id", "digest", "size"
    )
    expected = brute_force_clusters(rows)
    assert [cluster_id for _, cluster_id, _ in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        7,
        9,
        10,
        10,
    ]
    assert_same_rows(cluster_near_duplicates(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        10,
    ]


def test_duplicate_doc_id_keeps_text_used_for_comparison(spark):
    texts = sorted(
        ["one text", "another"], key=lambda text: hashlib.sha256(text.encode()).digest()
    )
    docs_df = documents(
        spark, [(1, texts[1]), (1, texts[0]), (2, texts[0]), (3, texts[1])]
    )
    assert_same_rows(
        drop_near_duplicates(docs_df)["doc_id", "text"], [(1, texts[0]), (3, texts[1])]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_band_collision_rate_matches_expected_probability():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == (31, 6) and Banding(30, 6).recall(0.8) < 0.9999
    sketcher = MinHashSketcher(5, banding)
    collisions = 0
    for seed in range(400):
        words = generate_text(seed, 104).encode().split()
        collisions += (
            sketcher(b" ".join(words))[1] == sketcher(b" ".join(words[:84]))[1]
        ).sum()
    assert collisions / (400 * banding.bands) == pytest.approx(
        0.8**banding.rows, abs=0.015
    )
    with pytest.raises(ValueError, match="needs 88 hashes"):
        Banding.for_recall(0.1, 0.9999, 64)


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = run_sql(sample_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), brute_force_clusters(rows)
    )
