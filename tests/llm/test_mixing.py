"""Tests that source mixes meet their token targets and blocks hold exactly the planned tokens."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seatlens.llm import mixing, queries
from seatlens.llm.mixing import (
    MixPlan,
    MixSettings,
    assign_cyclic_weights,
    permute_index,
    plan_mix,
)
from seatlens.sources.scratch import materialize
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    assert_native_plan_with_equi_joins,
    add_extra_columns,
    documents,
)

SMALL_MIX_SETTINGS = MixSettings(block_tokens=16, shard_blocks=50)


def reference_token_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        tokens_per_weight = (
            sum(sizes.values()) - sum(capped.values())
        ) / uncapped_weight
        targets = {
            source: capped.get(source, tokens_per_weight * weights[source])
            for source in sizes
        }
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def assert_allocation_matches_targets(allocations, rows):
    sizes, allocated_tokens = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    targets = reference_token_targets(sizes)
    for row in allocations:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        full_epochs = round(row.target) // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
        allocated_tokens[row.source] += row.taken
    assert len(allocations) == len(rows)
    assert all(
        abs(allocated_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Build skewed rows with one hot and two tiny sources. Each word is `doc_id:position`."""
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "Z", "é", "😀", None], [8, 3, 3, 1, 2, 2], k=300)
    doc_specs = [
        *((source, rng.randrange(60)) for source in sources),
        ("hot", 5000),
        ("A", 7),
        ("", 0),
    ]
    return [
        (doc_id, "\n ".join(f"{doc_id}:{n}" for n in range(size)) or None, None, source)
        for doc_id, (source, size) in enumerate(doc_specs)
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return add_extra_columns(
        documents(spark, [*rows, *rows[:20], (None, "no id", None, "b")]), "size", "row"
    )


@pytest.fixture(scope="module")
def mix(docs):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "RUN_DOCUMENTS", 10)
        patch.setattr(mixing, "SLOTS_AT_ONCE", 7)
        plan = plan_mix(
            docs, assign_cyclic_weights(docs, [5, 2, 1]), SMALL_MIX_SETTINGS
        )
    return MixPlan(plan.documents, materialize(plan.spans))


def test_each_source_meets_token_target(mix, rows):
    assert_allocation_matches_targets(mix.taken().collect(), rows)


def test_blocks_fill_shards_with_allocated_tokens(docs, mix):
    blocks = mixing.build_mixed_blocks(docs, mix).collect()
    assert sorted((b.shard, b.slot) for b in blocks) == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    assert max(Counter(b.source for b in blocks if len(b.tokens) != 16).values()) <= 3
    assert all(
        len({b.source for b in blocks if b.shard == shard}) >= 3 for shard in range(10)
    )

    word_counts = Counter(word for block in blocks for word in block.tokens)
    mixed_df = mixing.build_mixed_documents(docs, mix)
    assert mixed_df.columns == docs.columns
    assert (
        Counter(word for row in mixed_df.collect() for word in row.text.split())
        == word_counts
    )
    tokens_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert tokens_per_doc == Counter(dict(mix.taken()["doc_id", "taken"].collect()))


@pytest.mark.usefixtures("many_partitions")
def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def collect_spans(df, seed):
        settings = MixSettings(block_tokens=16, seed=seed)
        return set(
            plan_mix(df, assign_cyclic_weights(df, [5, 2, 1]), settings).spans.collect()
        )

    assert (
        collect_spans(docs.repartition(5), 0)
        == collect_spans(docs, 0)
        != collect_spans(docs, 1)
    )


def test_sources_without_weights_contribute_no_tokens(spark):
    docs = documents(
        spark, [(1, "a b", None, "x"), (2, "c d e f", None, "y"), (3, "g", None, "z")]
    )
    weights_df = spark.createDataFrame(
        [("x", 1), ("z", None), ("absent", 9)], "source string, weight int"
    )
    allocations_df = plan_mix(docs, weights_df).taken()
    assert_same_rows(
        allocations_df["doc_id", "target", "taken"],
        [(1, 6.0, 6), (2, 0.0, 0), (3, 0.0, 0)],
    )


@pytest.mark.parametrize(
    "table", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_corpus_allocates_no_tokens(spark, table):
    docs = documents(spark, table)
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1]))
    assert [row.taken for row in mix.taken().collect()] == [0] * len(table)


def test_permutations_of_any_size(spark):
    sizes = [1, 2, 3, 64, 1000]
    indices_df = spark.createDataFrame(
        [(n, i) for n in sizes for i in range(n)], "n long, at long"
    )
    permuted = indices_df.select(
        "n", permute_index(F.col("at"), F.col("n"), F.lit(7)).alias("to")
    ).collect()
    assert sorted(permuted) == indices_df.collect()
    assert 200 < sum(row.to < 500 for row in permuted[-500:]) < 300


def test_allocation_matches_targets_on_sample_data(spark, sample_dir):
    allocations_df = queries.source_mix(spark, sample_dir)
    assert_native_plan_with_equi_joins(allocations_df)
    rows = run_sql(sample_dir, "SELECT doc_id, text, lang, source FROM documents")
    assert_allocation_matches_targets(allocations_df.collect(), rows)
