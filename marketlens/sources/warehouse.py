"""Parquet tables with atomic commits and snapshot isolation.

Spark cannot overwrite Parquet files that it is reading, and an interrupted write leaves a partial table. Jobs therefore
write to new folders and then commit a small manifest listing each table's folders. Readers use the latest manifest, so
they see all of a job's changes or none. Replaced folders stay on disk for active readers.

Folders are named ``write=<id>/part=<partition>`` to enable Spark's partition discovery and partition pruning.
"""

import copy
import dataclasses
import uuid
from collections.abc import Collection, Mapping, Sequence, Set
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote, urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.operators.merge import split_by_affected_range, union_all, upsert
from marketlens.sources import files
from marketlens.sources.listings import ManifestStore
from marketlens.tables import BUCKET_SEPARATOR, OPEN_PARTITION, PARTITION, Table

DEFAULT_BUCKETS = 16

# The manifest records completed writes, so Spark's _SUCCESS marker is not needed.
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "compression": "zstd",
}

# Compaction threshold: allow _SPARE_FILES files per folder, plus one file per _BYTES_PER_FILE bytes of data.
_SPARE_FILES = 4
_BYTES_PER_FILE = 8 << 20


class ConcurrentModificationError(RuntimeError):
    """Another job modified the same table first. Nothing was committed, so the job is safe to retry."""


class FolderMetadata(NamedTuple):
    """A folder's metadata in the manifest.

    If ``partition`` is None, the folder may contain rows from any partition. ``version`` is the manifest version that
    added its latest rows, and ``merges`` is the number of times they have been compacted. An imported folder includes
    only its ``pinned`` files.
    """

    partition: str | None
    version: int
    merges: int = 0
    pinned: list[str] | None = None


@dataclass(frozen=True)
class Change:
    """A pending write: rows to add to a table and the folders they replace. It is an append if it replaces none.

    A change that depends on a table snapshot lists all of that snapshot's folders in ``based_on`` for conflict
    detection. A change that adds no new rows preserves the existing ``version``. ``progress`` is committed with it.

    ``rows`` are shuffled by partition. ``carried`` holds existing rows that are copied over without a shuffle.
    """

    table: Table
    rows: DataFrame
    replaces: frozenset[str] = frozenset()
    based_on: frozenset[str] | None = None
    version: int | None = None
    merges: int = 0
    progress: Mapping[str, Any] = field(default_factory=dict)
    carried: DataFrame | None = None

    def applies_to(self, folders: Set[str]) -> bool:
        return self.replaces <= folders and self.based_on in (None, folders)


@dataclass(frozen=True)
class Stored:
    """A snapshot of some or all of a table's folders, taken when the table was opened."""

    warehouse: "Warehouse"
    table: Table
    entries: Mapping[str, FolderMetadata]
    whole_table: frozenset[str]

    @property
    def folders(self) -> dict[str, str | None]:
        """A mapping from folder name to partition."""
        return {name: entry.partition for name, entry in self.entries.items()}

    @property
    def version(self) -> int:
        return max((entry.version for entry in self.entries.values()), default=0)

    def read(self) -> DataFrame:
        return self.read_by_folder().drop("folder")

    def read_by_folder(self) -> DataFrame:
        """Read the snapshot with a ``folder`` column identifying each row's source folder."""
        table = self.table
        scans = [
            self._scan(name, entry.pinned, table.schema)
            .selectExpr(*table.columns)
            .withColumn("folder", lit(name))
            for name, entry in self.entries.items()
            if entry.pinned
        ]
        if managed_paths := [
            self.warehouse.path(name)
            for name, entry in self.entries.items()
            if entry.pinned is None
        ]:
            partition_cols = ["write", PARTITION] if table.partitioned_by else ["write"]
            schema = ", ".join(
                [table.schema, *(f"{col} string" for col in partition_cols)]
            )
            folder_expr = " || ".join(
                [
                    f"'tables/{table.name}'",
                    *(f"'/{col}=' || {col}" for col in partition_cols),
                ]
            )
            columns = [
                f"{table.restated.get(column, column)} AS {column}"
                for column in table.columns
            ]
            scans.append(
                self._scan(self.root, managed_paths, schema).selectExpr(
                    *columns, f"{folder_expr} AS folder"
                )
            )
        return union_all(
            scans or [table.empty(self.warehouse.spark).withColumn("folder", lit(""))]
        )

    @property
    def root(self) -> str:
        return self.warehouse.path(f"tables/{self.table.name}")

    def _scan(self, root: str, paths: list[str], schema: str) -> DataFrame:
        reader = self.warehouse.spark.read.schema(schema)
        return (reader if paths == [root] else reader.option("basePath", root)).parquet(
            *paths
        )

    def among(self, folders: Collection[str]) -> "Stored":
        """Restrict the snapshot to the given folders."""
        entries = {
            name: entry for name, entry in self.entries.items() if name in folders
        }
        return dataclasses.replace(self, entries=entries)

    def within(self, first: str = "", last: str = OPEN_PARTITION) -> "Stored":
        """Prune to the folders that may contain rows for periods ``first`` through ``last``, inclusive."""
        return self._of(
            {
                part
                for part in self.partitions
                if first <= part.partition(BUCKET_SEPARATOR)[0] <= last
            }
        )

    def newest_period(self) -> "Stored":
        """Prune to the folders that may contain the table's latest timestamp."""
        return self.within(
            first=max(
                {part.partition(BUCKET_SEPARATOR)[0] for part in self.partitions}
                - {OPEN_PARTITION},
                default="",
            )
        )

    def touched_by(self, df: DataFrame) -> "Stored":
        """Prune to the partitions affected by ``df``. Collects the distinct partition names to the driver."""
        if not self.partitions:
            return self
        partitions_df = df.select(
            self.table.partition(self.warehouse.buckets)
        ).distinct()
        return self._of({row[0] for row in partitions_df.collect()})

    def in_buckets(self, buckets: Collection[str]) -> "Stored":
        """Prune to the given buckets, as named by ``Table.bucket``, across all periods."""
        return self._of(
            {
                part
                for part in self.partitions
                if part.partition(BUCKET_SEPARATOR)[2] in buckets
            }
        )

    def unread_by(self, summary_table: Table) -> "Stored":
        """Prune to the folders with rows newer than the last version processed into ``summary_table``."""
        processed_version = self.warehouse.progress(summary_table.name) or 0
        return self.among(
            {
                name
                for name, entry in self.entries.items()
                if entry.version > processed_version
            }
        )

    @property
    def partitions(self) -> set[str]:
        return {entry.partition for entry in self.entries.values()} - {None}

    def _of(self, partitions: Set[str]) -> "Stored":
        return self.among(
            {
                name
                for name, part in self.folders.items()
                if part is None or part in partitions
            }
        )

    def append(self, df: DataFrame) -> Change:
        """Return a change that appends rows found missing from this snapshot. It conflicts if the table has changed."""
        return Change(self.table, df, based_on=self.whole_table)

    def replace(self, df: DataFrame, covering: "Stored | None" = None) -> Change:
        """Return a change that overwrites these folders with ``df``.

        For a summary table, pass the source snapshot as ``covering`` to record its version as processed.
        """
        progress = {} if covering is None else {self.table.name: covering.version}
        return Change(
            self.table, df, frozenset(self.entries), self.whole_table, progress=progress
        )

    def rewrite(self, retained_df: DataFrame, compaction_count: int = 0) -> Change:
        """Return a change that rewrites these folders with only ``retained_df``. Concurrent appends are allowed."""
        return Change(
            self.table,
            retained_df,
            frozenset(self.entries),
            version=self.version,
            merges=compaction_count,
        )

    def retain(self, retained_df: DataFrame) -> Change:
        """Like ``rewrite``, but without a shuffle. Each task writes one file per table partition that it reads."""
        return dataclasses.replace(
            self.rewrite(retained_df.limit(0)), carried=retained_df
        )

    def upsert(
        self,
        updates_df: DataFrame,
        recency_columns: Sequence[str] = (),
        drawn_from: DataFrame | None = None,
    ) -> Change:
        """Return a change that upserts ``updates_df`` on the table's key, which must determine the partition.

        In time series tables, existing rows outside the affected range bypass the merge and are shuffled only if their
        files need repartitioning or compaction. If ``updates_df`` is expensive to compute, pass its source rows as
        ``drawn_from`` to derive the affected range from them instead.
        """
        candidates_df = updates_df if drawn_from is None else drawn_from
        table = self.table
        snapshot = self.touched_by(candidates_df)
        if not snapshot.entries or not {table.bucketed_by, table.partitioned_by} <= set(
            table.key
        ):
            return snapshot.replace(
                upsert(snapshot.read(), updates_df, table.key, recency_columns)
            )
        affected_df, unaffected_df = split_by_affected_range(
            snapshot.read(), candidates_df, table.bucketed_by, table.partitioned_by
        )
        merged_df = upsert(affected_df, updates_df, table.key, recency_columns)
        if snapshot._needs_arranging():
            return snapshot.replace(merged_df.unionByName(unaffected_df))
        return dataclasses.replace(snapshot.replace(merged_df), carried=unaffected_df)

    def _needs_arranging(self) -> bool:
        """Return whether any folder is unpartitioned or there are enough small files to need compaction."""
        if None in self.folders.values():
            return True
        excess_files = len(self.read().inputFiles()) - _SPARE_FILES * len(self.entries)
        folder_sizes = (
            files.total_bytes(self.warehouse.spark, self.warehouse.path(name))
            for name in self.entries
        )
        return excess_files > 0 and excess_files * _BYTES_PER_FILE > sum(folder_sizes)


class Warehouse:
    """A collection of tables under one root folder on shared storage.

    ``buckets`` sets the bucket count for tables updated by coin, and the write parallelism per partition for other
    tables. It is fixed by the first write, so size it for the warehouse's expected growth.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._listings = ManifestStore(
            spark,
            self.path("listings"),
            {"buckets": buckets, "tables": {}, "progress": {}},
        )
        self._step: dict[str, Any] = {}

    @property
    def buckets(self) -> int:
        return self._listings.newest()["buckets"]

    def path(self, folder: str) -> str:
        """Resolve a folder to its URI. Managed folders use root-relative paths so that the warehouse can be moved."""
        return folder if urlparse(folder).scheme else f"{self.root}/{folder}"

    def has(self, table: Table) -> bool:
        return table.name in self._listings.newest()["tables"]

    def open(self, table: Table) -> Stored:
        """Return the table's current snapshot to read or replace. It is empty if the table does not exist."""
        table_entry = self._listings.newest()["tables"].get(
            table.name, _new_manifest_entry(table)
        )
        if table_entry["schema"] != table.schema:
            raise TypeError(
                f"{table.name} is stored as ({table_entry['schema']}) but declared as ({table.schema})."
            )
        entries = {
            name: FolderMetadata(*entry)
            for name, entry in table_entry["folders"].items()
        }
        return Stored(self, table, entries, frozenset(entries))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        snapshot = self.open(table)
        if not snapshot.entries and not self.has(table):
            raise LookupError(f"There is no table {table.name} in {self.root}.")
        return snapshot.read()

    def progress(self, job_name: str) -> Any:
        """Return the job's last committed progress, or None."""
        return self._listings.newest()["progress"].get(job_name)

    def for_step(self, job_name: str, progress: Any) -> "Warehouse":
        """Return a copy of this warehouse for a job step that commits once. That commit also records ``progress``."""
        step_warehouse = copy.copy(self)
        step_warehouse._step = {job_name: progress}
        return step_warehouse

    def create(
        self, *tables: Table, adopting: Mapping[Table, str | Stored] | None = None
    ) -> None:
        """Create any missing tables, either empty or imported from a Parquet path or another warehouse's table.

        Imported files are read in place and never modified. Files added to the source later are not part of the table.
        """

        def add_missing_tables(manifest: dict) -> None:
            for table in (
                table for table in tables if table.name not in manifest["tables"]
            ):
                entry = manifest["tables"][table.name] = _new_manifest_entry(table)
                if source := (adopting or {}).get(table):
                    root, source_files = self._present_files(table, source)
                    entry["folders"][root] = FolderMetadata(
                        None, manifest["number"], pinned=source_files
                    )

        self._listings.update(add_missing_tables)

    def publish(
        self, *pending_changes: Change | None, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Write all changes in parallel, then commit them atomically along with the job's ``progress``."""
        changes = [change for change in pending_changes if change is not None]
        if not changes and not progress:
            return
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._write), change)
                for change in changes
            ]
        written_folders = [future.result() for future in futures]

        def apply_changes(manifest: dict) -> None:
            for change, added in zip(changes, written_folders):
                entry = manifest["tables"].setdefault(
                    change.table.name, _new_manifest_entry(change.table)
                )
                if not change.applies_to(set(entry["folders"])):
                    raise ConcurrentModificationError(
                        f"{change.table.name} changed while this job was working on it."
                    )
                retained = {
                    name: folder
                    for name, folder in entry["folders"].items()
                    if name not in change.replaces
                }
                version = change.version or manifest["number"]
                entry["folders"] = retained | {
                    name: FolderMetadata(part, version, change.merges)
                    for name, part in added.items()
                }
                manifest["progress"] |= change.progress
            manifest["progress"] |= {**self._step, **(progress or {})}

        self._listings.update(apply_changes)

    def unused_paths(self) -> list[str]:
        """List replaced folders, uncommitted writes and old manifests. They are safe to delete when no job is running."""
        active_folders = {
            folder
            for entry in self._listings.newest()["tables"].values()
            for folder in entry["folders"]
        }
        active_parents = {folder.rpartition("/")[0] for folder in active_folders}
        unused = self._listings.superseded()
        for table_folder in self._subfolders("tables"):
            for write_folder in self._subfolders(table_folder):
                candidates = (
                    self._subfolders(write_folder)
                    if write_folder in active_parents
                    else [write_folder]
                )
                unused += [
                    self.path(folder)
                    for folder in candidates
                    if folder not in active_folders
                ]
        return unused

    def _subfolders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in files.list_subfolders(self.spark, self.path(folder))
        ]

    def _present_files(
        self, table: Table, source: str | Stored
    ) -> tuple[str, list[str]]:
        """Return the root path and current data files of a table to import."""
        if isinstance(source, Stored):
            root, df = source.root, source.read()
        else:
            root, df = files.qualify_path(self.spark, source), self.spark.read.schema(
                table.schema
            ).parquet(source)
        return root, sorted(
            unquote(uri).replace(":///", ":/", 1) for uri in df.inputFiles()
        )

    def _write(self, change: Change) -> dict[str, str | None]:
        table, buckets = change.table, self.buckets
        df = _conform_to_schema(change.rows, table)
        retained_dfs = (
            []
            if change.carried is None
            else [_conform_to_schema(change.carried, table)]
        )
        folder = f"tables/{table.name}/write={uuid.uuid4().hex}"
        if table.partitioned_by is None:
            union_all([df, *retained_dfs]).write.options(**_WRITE_OPTIONS).parquet(
                self.path(folder)
            )
            return {folder: None}
        # Rebalance to avoid one small file per task per partition. Spark splits any oversized shuffle partitions.
        rebalanced_df = df.withColumns(
            {PARTITION: table.partition(buckets), "_share": table.bucket(buckets)}
        )
        rebalanced_df = rebalanced_df.hint("rebalance", PARTITION, "_share").drop(
            "_share"
        )
        output_df = union_all(
            [
                rebalanced_df,
                *(
                    retained_df.withColumn(PARTITION, table.partition(buckets))
                    for retained_df in retained_dfs
                ),
            ]
        )
        writer = output_df.sortWithinPartitions(PARTITION, *table.key).write.options(
            **_WRITE_OPTIONS
        )
        writer.partitionBy(PARTITION).parquet(self.path(folder))
        return {
            child: child.rpartition("=")[2]
            for child in self._subfolders(folder)
            if f"/{PARTITION}=" in child
        }


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    df = df.selectExpr(*table.columns)
    if dict(df.dtypes) != table.types:
        raise TypeError(
            f"Rows of {df.dtypes} do not match {table.name} ({table.schema})."
        )
    return df


def _new_manifest_entry(table: Table) -> dict:
    return {"schema": table.schema, "folders": {}}
