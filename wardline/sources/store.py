"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new directory, and a small versioned manifest lists the directories that
make up each table::

    <root>/_manifests/0000000002/manifest.json
    <root>/hospital/write=<id>/part-*.parquet
    <root>/weekly_logs/write=<id>/collection_week=2022-09-23/part-*.parquet

A transaction becomes visible when its manifest is written. A job that fails earlier leaves only
unreferenced directories, and readers get snapshot isolation. Nothing is overwritten or deleted.
Concurrency is optimistic: if two jobs modify the same version, the second to commit must retry.

A keyed table may also list *revisions*: small merge-on-read deltas whose rows replace those with
the same key, so that upserting a few rows does not rewrite the table.
"""

import json
import random
import time
from collections.abc import Callable, Iterable
from concurrent.futures import Future, wait
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardline.concurrency import run_in_background
from wardline.operators.keys import last_per_key
from wardline.operators.reshape import union_by_name
from wardline.schema import STORED_TABLES, WEEKLY_LOGS, Table
from wardline.sources.files import Folder, generate_unique_name
from wardline.sources.scratch import generate_output_path
from wardline.sources.tables import ParquetFolder, TableSource, create_empty_df

MANIFESTS_DIR = "_manifests"
_MANIFEST_FILE = "manifest.json"

# The trailing "w" stops partition type inference from parsing an all-digit ID as a number.
_WRITE_DIR_PREFIX = "write=w"

# Threshold at which a table's revisions are compacted into one.
_MAX_REVISIONS = 8

# Maximum backoff in seconds before each retry after a commit conflict.
_RETRY_DELAYS = (0.5, 1, 2, 4, 8, 15, 30, 60, 60, 60)


class StaleStoreError(RuntimeError):
    """Raised on commit when another job has modified the store since it was opened."""


@dataclass(frozen=True)
class _TableMetadata:
    """The manifest entry for one table. Paths are relative to the table's directory."""

    columns: dict[str, str]
    folders: list[str]
    key: list[str] = field(default_factory=list)
    revisions: list[str] = field(default_factory=list)
    read_by: dict[str, int] = field(default_factory=dict)


class Store(TableSource):
    """A snapshot of the store at ``root`` as of its latest manifest. A missing store is empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.version = 0
        self.created_in = 0
        self.commit_id = ""
        self.progress: dict[str, int] = {}
        self._contents: dict[str, _TableMetadata] = {}
        self._scans: dict[tuple[str, ...], DataFrame] = {}
        if manifests := self.folder.names_in(MANIFESTS_DIR):
            manifest = json.loads(
                self.folder.read_text(
                    f"{MANIFESTS_DIR}/{manifests[-1]}/{_MANIFEST_FILE}"
                )
            )
            self.version = manifest["version"]
            self.created_in = manifest["created_in"]
            self.commit_id = manifest["commit"]
            self.progress = manifest["progress"]
            self._contents = {
                name: _TableMetadata(**entry)
                for name, entry in manifest["tables"].items()
            }

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> Self:
        """Initialize or reset a store: drop any existing tables and create the four empty ones."""
        store = cls(spark, root)
        empty_tables = {
            table.name: _TableMetadata(dict(table.columns), [])
            for table in STORED_TABLES
        }
        store.created_in = store.version + 1
        store._commit(empty_tables, progress={})
        return store

    @property
    def root(self) -> str:
        """The store's root path."""
        return self.folder.path

    @property
    def table_names(self) -> list[str]:
        """The names of the tables in this version."""
        return list(self._contents)

    def table(self, name: str) -> DataFrame:
        """Read an existing table using the schema it was written with."""
        return self._scan(name, self._contents[name])

    def read(self, table: Table) -> DataFrame:
        if table.name not in self._contents:
            return create_empty_df(self.spark, table)
        return self.table(table.name)

    def appended_since(self, baseline: "Store", table: Table) -> DataFrame:
        """Return the rows appended since the ``baseline`` version, without scanning older data."""
        previous, current = (
            store._contents.get(table.name, _TableMetadata({}, []))
            for store in (baseline, self)
        )
        old_folders = set(previous.folders)
        return self._read_folders(
            table, [folder for folder in current.folders if folder not in old_folders]
        )

    def weeks(self) -> list[date]:
        metadata = self._contents.get(WEEKLY_LOGS.name)
        partition_values = (
            {folder.rpartition("=")[2] for folder in metadata.folders}
            if metadata
            else ()
        )
        return sorted(map(date.fromisoformat, partition_values))

    def change(self) -> "Change":
        """Begin a transaction, to be used in a ``with`` block."""
        return Change(self)

    def import_tables(
        self, source: TableSource, tables: Iterable[Table] = STORED_TABLES
    ) -> None:
        """Overwrite ``tables`` with copies from ``source``."""
        with self.change() as change:
            for table in tables:
                change.replace(table, source.read(table))

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted writes, for a retention policy to delete.

        Readers of older versions and in-flight transactions may still need them.
        """
        referenced = {
            f"{name}/{folder}"
            for name, metadata in self._contents.items()
            for folder in metadata.folders + metadata.revisions
        }
        partitions = self.folder.matching(f"*/{_WRITE_DIR_PREFIX}*/*=*")
        partitioned = {name.rpartition("/")[0] for name in partitions}
        written = partitions | (
            self.folder.matching(f"*/{_WRITE_DIR_PREFIX}*") - partitioned
        )
        return sorted(self.folder / name for name in written - referenced)

    def _scan(self, name: str, metadata: _TableMetadata) -> DataFrame:
        table = Table(name, metadata.columns, tuple(metadata.key))
        base_df = self._read_folders(table, metadata.folders)
        if not metadata.revisions:
            return base_df
        revisions = [
            self._read_folders(table, [folder]) for folder in metadata.revisions
        ]
        unchanged_df = base_df.join(union_by_name(revisions), metadata.key, "anti")
        return _merge_revisions(table, revisions).unionByName(unchanged_df)

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table)
        paths = tuple(self.folder / f"{table.name}/{folder}" for folder in folders)
        if paths not in self._scans:
            reader = self.spark.read.schema(table.ddl).option(
                "basePath", self.folder / table.name
            )
            self._scans[paths] = reader.parquet(*paths).select(*table.columns)
        return self._scans[paths]

    def _commit(
        self, tables: dict[str, _TableMetadata], progress: dict[str, int]
    ) -> None:
        version = self.version + 1
        manifest = {
            "version": version,
            "commit": generate_unique_name(),
            "created_in": self.created_in,
            "progress": progress,
            "tables": {name: asdict(metadata) for name, metadata in tables.items()},
        }
        try:
            self.folder.claim(
                f"{MANIFESTS_DIR}/{version:010d}", _MANIFEST_FILE, json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise StaleStoreError(
                f"{self.root} has changed since it was opened"
            ) from exc
        self.version, self._contents, self.progress, self._scans = (
            version,
            tables,
            progress,
            {},
        )
        self.commit_id = manifest["commit"]


def _merge_revisions(table: Table, revisions: list[DataFrame]) -> DataFrame:
    """Merge revisions in order, keeping the latest row for each key."""
    if len(revisions) == 1:
        return revisions[0]
    indexed_df = union_by_name(
        df.withColumn("_turn", lit(i)) for i, df in enumerate(revisions)
    )
    return last_per_key(indexed_df, table.key, ["_turn"]).drop("_turn")


class Change:
    """A multi-table transaction that commits when the ``with`` block exits without error.

    Writes start immediately and run concurrently. The store keeps serving the previous version
    until the commit, so a table can be overwritten by a query that reads from it.
    """

    def __init__(self, store: Store):
        self.store = store
        self._writes: dict[str, Future[_TableMetadata]] = {}
        self._progress = dict(store.progress)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._write(
            table,
            df,
            lambda metadata, folders: replace(
                metadata, folders=metadata.folders + folders
            ),
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(
            table,
            df,
            lambda metadata, folders: _TableMetadata(metadata.columns, folders),
        )

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, without reading the others."""

        def update_metadata(
            metadata: _TableMetadata, new_folders: list[str]
        ) -> _TableMetadata:
            overwritten = {folder.partition("/")[2] for folder in new_folders}
            retained = [
                folder
                for folder in metadata.folders
                if folder.partition("/")[2] not in overwritten
            ]
            return _TableMetadata(metadata.columns, retained + new_folders)

        self._write(table, df, update_metadata)

    def revise(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df`` by the table's key without rewriting base data. Keys must be unique."""
        current = self.store._contents.get(table.name)
        to_compact = (
            current.revisions
            if current and len(current.revisions) >= _MAX_REVISIONS
            else []
        )
        revisions = [self.store._read_folders(table, [folder]) for folder in to_compact]

        def update_metadata(
            metadata: _TableMetadata, new_folders: list[str]
        ) -> _TableMetadata:
            if not metadata.folders:
                return replace(metadata, folders=new_folders)
            return replace(
                metadata,
                key=list(table.key),
                revisions=metadata.revisions[len(to_compact) :] + new_folders,
            )

        self._write(
            table,
            _merge_revisions(table, [*revisions, df.select(*table.columns)]),
            update_metadata,
        )

    def record_progress(self, job_name: str, offset: int) -> None:
        """Record a job's offset, committed atomically with the rows it wrote."""
        self._progress[job_name] = offset

    def written(self, table: Table) -> DataFrame:
        """Wait for the pending write to ``table`` and read it, including uncommitted changes."""
        return self.store._scan(table.name, self._writes[table.name].result())

    def catch_up(self, table: Table, consumer: str) -> tuple[DataFrame, bool]:
        """Wait for the pending append, advance the consumer's offset and return its unread rows.

        The returned flag indicates a full read: the consumer is new or the table was overwritten.
        """
        metadata = self._writes[table.name].result()
        offset = metadata.read_by.get(consumer, 0)
        self._writes[table.name] = future = Future()
        read_by = metadata.read_by | {consumer: len(metadata.folders)}
        future.set_result(replace(metadata, read_by=read_by))
        return self.store._read_folders(table, metadata.folders[offset:]), offset == 0

    def _write(
        self,
        table: Table,
        df: DataFrame,
        update_metadata: Callable[[_TableMetadata, list[str]], _TableMetadata],
    ) -> None:
        previous_write = self._writes.get(table.name)

        def write() -> _TableMetadata:
            new_folders = self._write_folders(table, df.select(*table.columns))
            metadata = (
                previous_write.result()
                if previous_write
                else self.store._contents.get(table.name)
            )
            return replace(
                update_metadata(metadata or _TableMetadata({}, []), new_folders),
                columns=dict(table.columns),
            )

        self._writes[table.name] = run_in_background(self.store.spark, write)

    def _write_folders(self, table: Table, df: DataFrame) -> list[str]:
        root = self.store.folder
        folder = _WRITE_DIR_PREFIX + generate_unique_name()
        relative_path = f"{table.name}/{folder}"
        if table.partition is None:
            df.write.parquet(root / relative_path)
            return [folder]
        if table.columns[table.partition] == "date":
            # There are many date partitions. Rebalance so small ones get one file and large ones split.
            df = df.hint("rebalance", table.partition)
        df.write.partitionBy(table.partition).parquet(root / relative_path)
        return [f"{folder}/{partition}" for partition in root.names_in(relative_path)]

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        wait(self._writes.values())
        if exc_type is None:
            updated_tables = {
                name: future.result() for name, future in self._writes.items()
            }
            self.store._commit(self.store._contents | updated_tables, self._progress)


def run_with_conflict_retry(
    spark: SparkSession, root: str, job: Callable[[Store], object]
) -> None:
    """Run ``job`` on the latest store version, retrying commit conflicts with jittered backoff."""
    for max_delay in _RETRY_DELAYS:
        with suppress(StaleStoreError):
            job(Store(spark, root))
            return
        time.sleep(random.uniform(0, max_delay))
    job(Store(spark, root))


def open_tables(spark: SparkSession, path: str) -> TableSource:
    """Open ``path`` as a store if it has manifests, otherwise as a directory of Parquet tables."""
    return (
        Store(spark, path)
        if Folder(spark, path).has(MANIFESTS_DIR)
        else ParquetFolder(spark, path)
    )


def open_output_store(spark: SparkSession, root: str | None = None) -> Store:
    """Open the output store at ``root``, defaulting to a new one in the checkpoint directory."""
    return Store(spark, root or generate_output_path(spark, "store"))


def create_working_copy(source: TableSource, *tables: Table) -> Store:
    """Copy ``tables`` into a new store, for jobs that must not modify the originals."""
    store = Store.create(source.spark, generate_output_path(source.spark, "store"))
    store.import_tables(source, tables)
    return store


def overwrite_table(
    store: Store, name: str, df: DataFrame, partition: str | None = None
) -> DataFrame:
    """Overwrite the named table with ``df`` and read it back."""
    table = Table.like(name, df, partition)
    with store.change() as change:
        change.replace(table, df)
    return store.read(table)


def overwrite_week_partitions(
    store: Store, name: str, df: DataFrame, week_column: str
) -> DataFrame:
    """Overwrite only the week partitions present in ``df`` and read the full table back."""
    table = Table.like(name, df, week_column)
    with store.change() as change:
        change.replace_partitions(table, df)
    return store.read(table)
