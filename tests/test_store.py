"""Tests for the table store and scratch space, including read isolation and rollback on failure."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from seatlens.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from seatlens.sources.store import MAX_DATA_DIRS, Store, Table, bucket_by
from tests.compare import assert_same_rows

RANGE_PARTITIONED_TABLE = Table("numbers", "id bigint", "id DIV 10")
HASH_PARTITIONED_TABLE = Table("spread", "id bigint", bucket_by("id"))


def ids(df):
    return sorted(row.id for row in df.collect())


def local(uri):
    return Path(uri.removeprefix("file:"))


def reopen_store(store, **options):
    return Store(store.spark, str(store.root), **options)


def test_unwritten_table_reads_as_empty_but_fails_require(store):
    assert (
        store.read(RANGE_PARTITIONED_TABLE).dtypes == [("id", "bigint")]
        and store.read(RANGE_PARTITIONED_TABLE).isEmpty()
    )
    with pytest.raises(FileNotFoundError, match="numbers, spread"):
        store.require(RANGE_PARTITIONED_TABLE, HASH_PARTITIONED_TABLE)


def test_replace_overwrites_rows_and_schema_but_preserves_earlier_snapshot(
    spark, store
):
    store.replace(RANGE_PARTITIONED_TABLE, spark.range(25))
    snapshot_df = store.read(RANGE_PARTITIONED_TABLE)
    store.replace(
        RANGE_PARTITIONED_TABLE, spark.range(2).withColumn("note", F.lit("new"))
    )
    assert sorted(reopen_store(store).read(RANGE_PARTITIONED_TABLE).collect()) == [
        (0, "new"),
        (1, "new"),
    ]
    assert ids(snapshot_df) == list(range(25))


def test_transaction_commits_writes_atomically(spark, store):
    with store.atomically():
        store.replace(RANGE_PARTITIONED_TABLE, spark.range(3))
        assert ids(store.read(RANGE_PARTITIONED_TABLE)) == [0, 1, 2]
        assert not reopen_store(store).has(RANGE_PARTITIONED_TABLE)
        store.replace(HASH_PARTITIONED_TABLE, spark.range(3))
    reopen_store(store).require(RANGE_PARTITIONED_TABLE, HASH_PARTITIONED_TABLE)


def test_failed_transaction_rolls_back_without_orphan_files(spark, store):
    store.replace(RANGE_PARTITIONED_TABLE, spark.range(3))
    files_before = set(local(str(store.root)).rglob("*.*"))
    with pytest.raises(Exception, match="disk full"), store.atomically():
        store.replace(RANGE_PARTITIONED_TABLE, spark.range(9))
        store.replace(
            HASH_PARTITIONED_TABLE,
            spark.range(9).filter("assert_true(id < 8, 'disk full') IS NULL"),
        )
    assert (
        ids(store.read(RANGE_PARTITIONED_TABLE))
        == ids(reopen_store(store).read(RANGE_PARTITIONED_TABLE))
        == [0, 1, 2]
    )
    assert set(local(str(store.root)).rglob("*.*")) == files_before


def test_transactions_are_isolated_and_serialized_across_threads(spark, store):
    with ThreadPoolExecutor(3) as pool:
        with store.atomically():
            store.replace(RANGE_PARTITIONED_TABLE, spark.range(1))
            assert not pool.submit(store.has, RANGE_PARTITIONED_TABLE).result()
        list(
            pool.map(
                lambda n: store.append(RANGE_PARTITIONED_TABLE, spark.range(n, n + 1)),
                [1, 2, 3],
            )
        )
    assert ids(reopen_store(store).read(RANGE_PARTITIONED_TABLE)) == [0, 1, 2, 3]


def test_repeated_appends_trigger_compaction(spark, store):
    for _ in range(MAX_DATA_DIRS + 2):
        assert ids(store.append(RANGE_PARTITIONED_TABLE, spark.range(1))) == [0]
    assert ids(store.read(RANGE_PARTITIONED_TABLE)) == [0] * (MAX_DATA_DIRS + 2)
    assert len(store.read(RANGE_PARTITIONED_TABLE).inputFiles()) == 2


def test_write_conflict_fails_later_commit(spark, store):
    with pytest.raises(FileExistsError), store.atomically():
        store.replace(RANGE_PARTITIONED_TABLE, spark.range(1))
        reopen_store(store).replace(RANGE_PARTITIONED_TABLE, spark.range(2))
    assert ids(reopen_store(store).read(RANGE_PARTITIONED_TABLE)) == [0, 1]


def test_merge_rewrites_only_partitions_with_deleted_rows(spark, store):
    files_before = set(
        store.replace(RANGE_PARTITIONED_TABLE, spark.range(30)).inputFiles()
    )
    store.merge(
        RANGE_PARTITIONED_TABLE, spark.range(29, 31), replacing=spark.range(1, 10)
    )
    assert ids(store.read(RANGE_PARTITIONED_TABLE)) == [0, *range(10, 30), 29, 30]
    assert [
        local(file).parent.name
        for file in files_before - set(store.read(RANGE_PARTITIONED_TABLE).inputFiles())
    ] == ["_part=0"]


def test_upserts_do_not_rewrite_files_until_compaction(spark, store):
    def make_updates(start, end, note):
        return spark.range(start, end).withColumn("a `note`.", F.lit(note))

    files_before = set(
        store.replace(
            RANGE_PARTITIONED_TABLE, spark.range(30).union(spark.range(3))
        ).inputFiles()
    )
    store.upsert(
        RANGE_PARTITIONED_TABLE,
        make_updates(1, 5, "a"),
        ["id"],
        deleting=spark.range(4, 29),
    )
    store.upsert(
        RANGE_PARTITIONED_TABLE,
        make_updates(4, 6, "b").union(make_updates(5, 6, "c")),
        ["id"],
        spark.range(2, 4),
    )
    store.upsert(RANGE_PARTITIONED_TABLE, make_updates(40, 41, "d"), ["id"])
    expected = [
        (0, None),
        (0, None),
        (1, "a"),
        (4, "b"),
        (5, "b"),
        (5, "c"),
        (29, None),
        (40, "d"),
    ]
    assert_same_rows(reopen_store(store).read(RANGE_PARTITIONED_TABLE), expected)
    assert files_before < set(store.read(RANGE_PARTITIONED_TABLE).inputFiles())
    assert ids(store.matching(RANGE_PARTITIONED_TABLE, spark.range(28, 50))) == [29, 40]

    assert (
        reopen_store(store).compact() == ["numbers"]
        and reopen_store(store).compact() == []
    )
    assert_same_rows(reopen_store(store).read(RANGE_PARTITIONED_TABLE), expected)
    assert len(reopen_store(store).read(RANGE_PARTITIONED_TABLE).inputFiles()) == 3


def test_replace_discards_previous_upserts(spark, store):
    store.replace(RANGE_PARTITIONED_TABLE, spark.range(3))
    store.upsert(
        RANGE_PARTITIONED_TABLE, spark.range(50, 51), ["id"], deleting=spark.range(1)
    )
    store.replace(RANGE_PARTITIONED_TABLE, spark.range(2))
    assert ids(store.read(RANGE_PARTITIONED_TABLE)) == [0, 1]


def test_insert_new_skips_duplicates_and_existing_keys(spark, store):
    store.insert_new(HASH_PARTITIONED_TABLE, spark.range(5), ["id"])
    duplicated_df = spark.range(7).union(spark.range(7))
    inserted_df = reopen_store(store, buckets=7).insert_new(
        HASH_PARTITIONED_TABLE, duplicated_df, ["id"]
    )
    assert ids(inserted_df) == [5, 6]
    assert ids(reopen_store(store).read(HASH_PARTITIONED_TABLE)) == list(range(7))


def test_superseded_lists_only_unreferenced_directories(spark, store):
    old_df = store.replace(RANGE_PARTITIONED_TABLE, spark.range(3))
    store.replace(RANGE_PARTITIONED_TABLE, spark.range(4))
    store.append(RANGE_PARTITIONED_TABLE, spark.range(1))
    assert list(map(local, store.superseded())) == [
        local(old_df.inputFiles()[0]).parent.parent
    ]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_file = local(materialize(spark.range(3)).inputFiles()[0])
    with scratch_scope():
        scoped_file = local(materialize(spark.range(3)).inputFiles()[0])
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
