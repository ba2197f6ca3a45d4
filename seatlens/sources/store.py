"""Parquet table store with atomic commits.

Spark's overwrite mode clears a table before it writes, so a failed job loses data and readers
see partial results. Here Spark writes every change to a new directory, and a small versioned
manifest lists each table's directories. Changes become visible only when it is published.

Upserts are merge-on-read. Their rows and delete markers are appended to a companion patch
table, which is applied at read time until `compact` merges it into the base table.
"""

import json
import threading
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatlens.functions.text import quoted
from seatlens.operators.skew import distinct_keys
from seatlens.session import apply_defaults, run_concurrently
from seatlens.sources import catalog_views
from seatlens.sources.files import OwnedPath, Location, abandon
from seatlens.sources.scratch import new_scratch_path

MANIFESTS_DIR = "_manifests"
PARTITION_COLUMN = "_part"
# Partition for rows where `split_by` evaluates to null.
DEFAULT_PARTITION = "none"

# A partition with more data directories than this is compacted into one.
MAX_DATA_DIRS = 24

# Merge base rows with patches, keeping only the latest batch's rows for each patched key.
PATCHED_ROWS_SQL = """
SELECT {columns} FROM {base} AS base
LEFT ANTI JOIN (SELECT _key.* FROM (SELECT DISTINCT struct({key}) AS _key FROM {patches}))
    USING ({key})
UNION ALL
SELECT {columns} FROM {patches} AS patches
JOIN (SELECT {key}, max(_batch) AS _batch FROM {patches} GROUP BY ALL) USING ({key}, _batch)
WHERE NOT _deleted
"""


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    `columns` is the DDL schema used until the first write. `split_by` is the SQL partition
    expression, yielding a date or number. Updates read and rewrite only affected partitions.
    Disabling `rebalance` saves a shuffle when each write fills a single large partition.
    """

    name: str
    columns: str
    split_by: str = "0"
    rebalance: bool = True

    @property
    def patches(self) -> "Table":
        """The companion table that holds this table's upserts until they are compacted."""
        columns = f"{self.columns}, _deleted boolean, _batch bigint"
        return Table(f"{self.name}_patches", columns, self.split_by)


def bucket_by(*columns: str) -> str:
    """Build a `split_by` expression that hash-partitions keys across the store's buckets."""
    return f"pmod(xxhash64({', '.join(columns)}), {{buckets}})"


class _PendingCommit(threading.local):
    """Thread-local transaction state: the uncommitted manifest and its data directories."""

    manifest: dict | None = None
    folders: list[OwnedPath]
    claimed: list[str]


class Store:
    """A collection of tables under one root directory, supporting concurrent readers.

    Writes from jobs sharing this instance are serialized. Only one application may write at a time.

    `buckets` is the partition count for hash-partitioned tables. It is fixed by the first write
    and defaults to the number of cores in the cluster; aim for about a gigabyte per bucket.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = apply_defaults(spark)
        self.root = Location(spark, root)
        buckets = buckets or spark.sparkContext.defaultParallelism
        self._manifest = {"version": 0, "buckets": buckets, "tables": {}, "views": {}}
        self._draft = _PendingCommit()
        self._turn = threading.Lock()
        self.refresh()

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, buckets: int | None = None
    ) -> "Store":
        """Open the store at `root`, or create one in scratch space if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "store"), buckets)

    def refresh(self) -> None:
        """Load the latest committed manifest."""
        manifests_dir = self.root / MANIFESTS_DIR
        latest_file = manifests_dir.last_name("*.json")
        if latest_file not in (None, _manifest_file_name(self._manifest)):
            self._manifest = self._manifest | json.loads(
                (manifests_dir / latest_file).read_text()
            )

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self._tables()

    def require(self, *tables: Table) -> None:
        """Raise FileNotFoundError listing any tables that have never been written."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise FileNotFoundError(
                f"not loaded into {self.root}: {', '.join(missing)}"
            )

    def schema(self, table: Table) -> StructType:
        """Return the table's stored schema, or its declared schema if it was never written."""
        if self.has(table):
            return StructType.fromJson(self._tables()[table.name]["schema"])
        return StructType.fromDDL(table.columns)

    def parts(self, table: Table) -> list[str]:
        """Return the partition values that have base or patch data, as sorted strings."""
        return sorted(self._folders(table).keys() | self._folders(table.patches).keys())

    def parts_touched(self, table: Table, df: DataFrame) -> list[str]:
        """Return the existing partitions that rows in `df` map to."""
        existing = set(self.parts(table))
        affected = df.select(self._part(table)).distinct().collect() if existing else []
        return [partition for (partition,) in affected if partition in existing]

    def days_between(
        self, table: Table, df: DataFrame, start: Column, end: Column
    ) -> list[str]:
        """Return the daily partitions that overlap any row's `start` to `end` time range.

        The default (null date) partition is always included if it exists.
        """
        existing = self.parts(table)
        # Cap the dates, since comparing them as strings only works for four-digit years.
        days = (F.least(F.to_date(bound), F.lit(date.max)) for bound in (start, end))
        start_date, end_date = (day.cast("string") for day in days)
        ranges = (
            df.groupBy(start_date).agg(F.max(end_date)).collect() if existing else []
        )
        return [
            day
            for day in existing
            if day == DEFAULT_PARTITION or any(lo <= day <= hi for lo, hi in ranges)
        ]

    def read(self, table: Table, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or selected partitions, unaffected by later writes."""
        partitions = self.parts(table) if parts is None else sorted(set(parts))
        base_paths, patch_paths = (
            self._paths(t, partitions) for t in (table, table.patches)
        )
        base_df = self._scan(table, base_paths)
        if not patch_paths:
            return base_df
        # Use positional aliases, since a file's extra columns may have arbitrary names.
        aliases = {name: f"c{index}" for index, name in enumerate(base_df.columns)}
        key = [aliases[name] for name in self._tables()[table.patches.name]["key"]]
        return self.spark.sql(
            _patched_rows_sql(aliases.values(), key, "{base}", "{patches}"),
            base=base_df.toDF(*aliases.values()),
            patches=self._scan(table.patches, patch_paths)
            .to(self.schema(table).add("_deleted", "boolean").add("_batch", "long"))
            .toDF(*aliases.values(), "_deleted", "_batch"),
        ).toDF(*aliases)

    def matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the stored rows matching `keys`, whose columns must determine the partition."""
        candidates = self.read(table, self.parts_touched(table, keys))
        return candidates.join(distinct_keys(keys), keys.columns, "left_semi").to(
            candidates.schema
        )

    def keep_views(self, definitions: Mapping[str, str]) -> None:
        """Register catalog views by qualified name, from SQL in which {NAME} is a stored table.

        Definitions are saved in the manifest, so later writes from any session refresh the views.
        """
        with self.atomically():
            self._draft.manifest["views"] = self._draft.manifest["views"] | dict(
                definitions
            )
            self._draft.claimed += definitions

    def seed(self, table: Table, df: DataFrame) -> None:
        """Initialize the table with `df` unless it has already been written."""
        with self.atomically():
            if not self.has(table):
                self.replace(table, df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, and return the written rows."""
        with self.atomically():
            return self.replace_parts(table, df, self.parts(table))

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Overwrite several tables in one commit, writing them concurrently."""
        with self.atomically():
            write_dirs = {table: self._new_folder(table) for table in tables}
            written = run_concurrently(
                self.spark,
                lambda table: self._write(table, tables[table], write_dirs[table]),
                tables,
            )
            return {
                table: self._adopt(table, df.schema, written[table], self.parts(table))
                for table, df in tables.items()
            }

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        return self.replace_parts(table, df, [])

    def insert_new(self, table: Table, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Deduplicate `df`, insert the rows whose `key` is not yet stored, and return them.

        Rows sharing a key must be exact duplicates, and the key must determine the partition.
        """
        with self.atomically():
            # Anti-join against only the few matching rows, so the stored table is never shuffled
            # when the batch is small enough to broadcast.
            duplicates = self.matching(table, df.select(*key))
            new_rows = df.distinct().join(duplicates, list(key), "left_anti")
            return self.append(table, new_rows.select(df.columns))

    def merge(self, table: Table, df: DataFrame, replacing: DataFrame) -> DataFrame:
        """Delete the stored rows that match `replacing` on all of its columns, and insert `df`.

        Returns all written rows: `df` plus the rows retained in the rewritten partitions.
        """
        with self.atomically():
            partitions = self.parts_touched(table, replacing)
            existing = self.read(table, partitions)
            retained = existing.join(
                distinct_keys(replacing), replacing.columns, "left_anti"
            )
            merged = retained.to(existing.schema).unionByName(
                df, allowMissingColumns=True
            )
            return self.replace_parts(table, merged, partitions)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key: Sequence[str],
        deleting: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df` by `key`, and delete the keys in `deleting` that are not in `df`.

        Only the changes are written. The key must be non-null and determine the partition, and
        an upserted key must not be appended to later. Returns the upserted rows as stored.
        """
        with self.atomically():
            schema = self.schema(table)
            existing_names = {name.lower() for name in schema.names}
            new_fields = [
                f
                for f in df.schema.toNullable()
                if f.name.lower() not in existing_names
            ]
            schema = StructType([*schema, *new_fields])
            if not self.parts(table):
                return self.append(table, df.to(schema))

            changes = df.to(schema).withColumn("_deleted", F.lit(False))
            if deleting is not None:
                tombstones = deleting.select(*key).to(schema)
                changes = changes.union(tombstones.withColumn("_deleted", F.lit(True)))
            batch_id = self._tables().get(table.patches.name, {}).get("batches", 0) + 1
            changes = changes.withColumn("_batch", F.lit(batch_id).cast("long"))
            written = self.append(table.patches, changes)
            self._note(table.patches, key=list(key), batches=batch_id)
            self._note(table, schema=schema.jsonValue())
            return written.filter(~F.col("_deleted")).drop("_deleted", "_batch")

    def compact(self) -> list[str]:
        """Merge patches into their base tables for faster reads, and return those tables' names."""
        with self.atomically():
            patched_tables = [
                table for table in self._declared() if self._folders(table.patches)
            ]
            for table in patched_tables:
                partitions = self.parts(table.patches)
                self.replace_parts(table, self.read(table, partitions), partitions)
        return [table.name for table in patched_tables]

    def replace_parts(
        self, table: Table, df: DataFrame, parts: Iterable[str]
    ) -> DataFrame:
        """Drop the given partitions and append `df`, whose schema becomes the table schema."""
        with self.atomically():
            new_dirs = self._write(table, df, self._new_folder(table))
            return self._adopt(table, df.schema, new_dirs, set(parts))

    @contextmanager
    def atomically(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll them back if the block raises."""
        pending = self._draft
        if pending.manifest:
            yield
            return
        with self._turn:
            self.refresh()
            previous = self._manifest
            manifest = {
                **previous,
                "version": previous["version"] + 1,
                "tables": dict(previous["tables"]),
            }
            pending.manifest, pending.folders, pending.claimed = manifest, [], []
            try:
                yield
            except BaseException:
                abandon(*pending.folders)
                raise
            finally:
                pending.manifest = None
            previous_queries = self._view_queries()
            if pending.folders or manifest["views"] != previous["views"]:
                self._publish(manifest)
            for view, query in self._view_queries().items():
                if view in pending.claimed:
                    catalog_views.create_or_replace_view(
                        self.spark, view, query, owner=str(self.root)
                    )
                elif query != previous_queries[view]:
                    catalog_views.alter_view_if_owned(
                        self.spark, view, query, owner=str(self.root)
                    )

    def superseded(self) -> list[str]:
        """List the data directories that are no longer referenced by any table.

        They are left in place because a running reader may still need them. Delete them
        under your own retention policy, while no job is writing.
        """
        self.refresh()
        unreferenced = []
        for name, entry in self._tables().items():
            referenced = {path for paths in entry["parts"].values() for path in paths}
            for write_dir in (self.root / name).names():
                paths = set(self._parts_in(f"{name}/{write_dir}").values())
                unreferenced += (
                    paths - referenced
                    if paths & referenced
                    else [f"{name}/{write_dir}"]
                )
        return [f"{self.root}/{path}" for path in sorted(unreferenced)]

    def _adopt(
        self,
        table: Table,
        schema: StructType,
        new_dirs: dict[str, str],
        dropped: Collection[str],
    ) -> DataFrame:
        for target in filter(self.has, (table, table.patches)):
            existing = self._folders(target)
            self._note(
                target, parts={p: existing[p] for p in existing.keys() - dropped}
            )
        partition_dirs = dict(self._folders(table))
        for partition, path in new_dirs.items():
            partition_dirs[partition] = [*partition_dirs.get(partition, []), path]
        self._note(table, schema=schema.toNullable().jsonValue(), parts=partition_dirs)

        if fragmented := [
            p for p in new_dirs if len(partition_dirs[p]) > MAX_DATA_DIRS
        ]:
            self.replace_parts(table, self.read(table, fragmented), fragmented)
        return self._scan(table, list(new_dirs.values()))

    def _new_folder(self, table: Table) -> OwnedPath:
        self._draft.folders.append(OwnedPath(self.root / table.name, "write"))
        return self._draft.folders[-1]

    def _write(
        self, table: Table, df: DataFrame, write_dir: OwnedPath
    ) -> dict[str, str]:
        df = df.withColumn(PARTITION_COLUMN, self._part(table))
        # Rebalancing avoids small files while still splitting skewed partitions across tasks.
        output_df = df.hint("rebalance", PARTITION_COLUMN) if table.rebalance else df
        output_df.write.partitionBy(PARTITION_COLUMN).parquet(str(write_dir))
        return self._parts_in(f"{table.name}/{write_dir.name}")

    def _publish(self, manifest: dict) -> None:
        staging_file = OwnedPath(self.root / MANIFESTS_DIR, "draft")
        staging_file.write_text(json.dumps(manifest))
        staging_file.move_to(self.root / MANIFESTS_DIR / _manifest_file_name(manifest))
        self.refresh()

    def _parts_in(self, write_dir: str) -> dict[str, str]:
        names = [
            name
            for name in (self.root / write_dir).names()
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{write_dir}/{name}"
            for name in names
        }

    def _tables(self) -> dict[str, dict]:
        return (self._draft.manifest or self._manifest)["tables"]

    def _declared(self) -> list[Table]:
        return [
            Table(**entry["table"])
            for entry in self._tables().values()
            if "table" in entry
        ]

    def _note(self, table: Table, **metadata: object) -> None:
        tables = self._tables()
        tables[table.name] = (
            tables.get(table.name, {}) | metadata | {"table": asdict(table)}
        )

    def _view_queries(self) -> dict[str, str]:
        views = self._manifest["views"]
        referenced = [
            t
            for t in self._declared()
            if any(f"{{{t.name}}}" in q for q in views.values())
        ]
        subqueries = {table.name: self._as_sql(table) for table in referenced}
        return {view: query.format_map(subqueries) for view, query in views.items()}

    def _as_sql(self, table: Table) -> str:
        """Build a subquery that selects the declared columns from the table's current snapshot."""
        schema = StructType.fromDDL(table.columns)
        paths = self._paths(table, self.parts(table))
        if paths:
            path_glob = quoted(f"{self.root}/{{{','.join(paths)}}}")
            base_sql = f"(SELECT {', '.join(schema.names)} FROM parquet.{path_glob})"
        else:
            null_cols = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
            )
            base_sql = f"(SELECT {', '.join(null_cols)} WHERE false)"
        if not self._folders(table.patches):
            return base_sql
        key = self._tables()[table.patches.name]["key"]
        return f"({_patched_rows_sql(schema.names, key, base_sql, self._as_sql(table.patches))})"

    def _paths(self, table: Table, parts: Iterable[str]) -> list[str]:
        partition_dirs = self._folders(table)
        return [
            path for partition in parts for path in partition_dirs.get(partition, [])
        ]

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._tables()[table.name]["parts"] if self.has(table) else {}

    def _part(self, table: Table) -> Column:
        partition_expr = F.expr(
            table.split_by.format(buckets=self._manifest["buckets"])
        )
        return F.coalesce(partition_expr.cast("string"), F.lit(DEFAULT_PARTITION))

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        schema = self.schema(table)
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(null_cols).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{path}" for path in paths)
        )


def _patched_rows_sql(
    columns: Iterable[str], key: Iterable[str], base: str, patches: str
) -> str:
    return PATCHED_ROWS_SQL.format(
        columns=", ".join(columns), key=", ".join(key), base=base, patches=patches
    )


def _manifest_file_name(manifest: dict) -> str:
    return f"{manifest['version']:012d}.json"
