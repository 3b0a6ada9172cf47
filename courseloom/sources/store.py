"""The catalogue store: Parquet folders and a versioned manifest that tracks which ones are current.

    data/TABLE/ID/       immutable data files written by Spark
    versions/N.json      the folders that make up each table at version N
    backups/NAME.json    a named copy of a manifest

A commit writes new folders first and publishes the next manifest last. Commits are therefore atomic
across tables, a failed write leaves only orphaned folders, and every earlier version remains
readable.

Upserts are merge-on-read: each writes only its own rows as a patch, so a small change to a large
table stays cheap. Patches are compacted as they accumulate.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courseloom.functions.times import format_file_timestamp
from courseloom.operators.keyed import isin_integers, semi_join, union_all, upsert
from courseloom.schemas import CATALOGUE
from courseloom.session import map_concurrently
from courseloom.sources import files

MOST_PATCHES = 8

# Compaction rewrites the table once patches reach this fraction of its size; otherwise it merges only the patches.
REWRITE_SHARE = 0.25

# Tables with this column, which has at most a few thousand distinct values, are sorted by it. `Snapshot.find` then
# reads only the Parquet pages of the requested buckets.
BUCKET_COLUMN = "shelf"
NUM_HASH_BUCKETS = 4096


class ConcurrentCommitError(RuntimeError):
    """Raised when another writer has committed since the snapshot that the changes were computed from."""


@dataclass(frozen=True)
class Upsert:
    """Rows to insert, replacing all stored rows with the same key."""

    rows: DataFrame
    key: Sequence[str]


# Changes by table name. A plain DataFrame overwrites the whole table.
Changes = Mapping[str, DataFrame | Upsert]


def with_hash_bucket(rows: DataFrame, key: str) -> DataFrame:
    return rows.withColumn(
        BUCKET_COLUMN, F.pmod(F.xxhash64(key), F.lit(NUM_HASH_BUCKETS))
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so that it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)


class TableEntry(TypedDict):
    """Manifest metadata for a table. Folders are relative to the store's root."""

    schema: dict
    folder: str
    patches: list[str]
    key: list[str]


@dataclass(frozen=True)
class Snapshot:
    """All tables of a store at one version. `progress` holds the metadata that jobs recorded with their commits."""

    store: "Store"
    version: int
    tables: Mapping[str, TableEntry]
    progress: Mapping[str, dict]

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def __getitem__(self, table: str) -> DataFrame:
        base_rows, *patches = self.layers(table)
        key = self.tables[table]["key"]
        return (
            upsert(
                base_rows, _keep_latest_layer_per_key(_union_layers(patches), key), key
            )
            if patches
            else base_rows
        )

    def layers(self, table: str) -> list[DataFrame]:
        """Return the base table from the last full write, followed by its patches."""
        entry = self.tables[table]
        reader = self.store.spark.read.schema(StructType.fromJson(entry["schema"]))
        return [
            reader.parquet(f"{self.store.root}/{folder}")
            for folder in (entry["folder"], *entry["patches"])
        ]

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        return self[table] if table in self else empty_table(self.store.spark, schema)

    def find(self, table: str, schema: StructType, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, which must be distinct and use only columns that upserts never change.

        Rows are filtered before patches are applied, to avoid shuffling the whole table.
        """
        if table not in self:
            return empty_table(self.store.spark, schema)
        rows = _union_layers(self.layers(table))
        if BUCKET_COLUMN in keys.columns:
            rows = rows.where(
                isin_integers(
                    BUCKET_COLUMN, keys.agg(F.collect_set(BUCKET_COLUMN)).first()[0]
                )
            )
        return _keep_latest_layer_per_key(
            semi_join(rows, keys, keys.columns), self.tables[table]["key"]
        )

    def to_json(self) -> str:
        return json.dumps(
            {"version": self.version, "tables": self.tables, "progress": self.progress}
        )


def _union_layers(layers: Sequence[DataFrame]) -> DataFrame:
    """Union all layers. If there is more than one, add each row's layer index as `_layer`."""
    if len(layers) == 1:
        return layers[0]
    return union_all(
        layer.withColumn("_layer", F.lit(index)) for index, layer in enumerate(layers)
    )


def _keep_latest_layer_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep each key's rows from the latest layer containing it. Assumes few layers and few rows per key."""
    if "_layer" not in rows.columns:
        return rows
    with_max_layer = rows.withColumn(
        "_top", F.max("_layer").over(Window.partitionBy(*key))
    )
    return with_max_layer.where("_layer = _top").drop("_layer", "_top")


class Store:
    """Versioned tables under one root folder. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current(self) -> Snapshot:
        """Return the latest snapshot. A store without commits is at version -1 and has no tables."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        version, step = -1, 1
        while step:
            found = files.exists(self.spark, self._version_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        return (
            self.at_version(version)
            if version >= 0
            else Snapshot(self, version, {}, {})
        )

    def at_version(self, version: int) -> Snapshot:
        return self._load(self._version_path(version))

    def backup(self, name: str) -> Snapshot:
        return self._load(self._backup_path(name))

    def backup_names(self) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in files.list_names(self.spark, f"{self.root}/backups")
        ]

    def open(self) -> Snapshot:
        """Create any missing catalogue tables as empty tables, leaving existing ones unchanged."""
        snapshot = self.current()
        missing = {
            table.name: empty_table(self.spark, table.schema)
            for table in CATALOGUE
            if table.name not in snapshot
        }
        return self.commit(snapshot, missing) if missing else snapshot

    def reset(self, reset_at: datetime) -> str | None:
        """Back up the store and commit an empty catalogue. Return the backup name, or None if there were no tables."""
        snapshot = self.current()
        name = f"backup_{format_file_timestamp(reset_at)}" if snapshot.tables else None
        # Reuse an identical backup left by an interrupted reset. Never overwrite a different one with the same name.
        if name and not (name in self.backup_names() and self.backup(name) == snapshot):
            files.write_text_atomically(
                self.spark, self._backup_path(name), snapshot.to_json()
            )
        empty_snapshot = Snapshot(self, snapshot.version, {}, {})
        self.commit(
            empty_snapshot,
            {table.name: empty_table(self.spark, table.schema) for table in CATALOGUE},
        )
        return name

    def revert_to(self, snapshot: Snapshot) -> Snapshot:
        """Restore the tables of an earlier version or a backup. Streams restart from the beginning."""
        return self.publish(
            Snapshot(self, self.current().version + 1, snapshot.tables, {})
        )

    def commit(
        self,
        base: Snapshot,
        changes: Changes,
        progress: Mapping[str, dict] | None = None,
    ) -> Snapshot:
        """Atomically commit all `changes` as the version after `base`."""
        return self.publish(self.stage(base, changes, progress))

    def stage(
        self,
        base: Snapshot,
        changes: Changes,
        progress: Mapping[str, dict] | None = None,
    ) -> Snapshot:
        """Write the data files (first phase of a commit). The returned snapshot is visible only to the caller."""
        entries = map_concurrently(
            self.spark,
            lambda table: self._write_change(base, table, changes[table]),
            changes,
        )
        tables = {**base.tables, **dict(zip(changes, entries))}
        return Snapshot(
            self, base.version + 1, tables, {**base.progress, **(progress or {})}
        )

    def publish(self, staged: Snapshot) -> Snapshot:
        """Write the manifest (second phase of a commit), making the staged snapshot visible to readers."""
        try:
            files.write_text_atomically(
                self.spark, self._version_path(staged.version), staged.to_json()
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {staged.version} of {self.root} already exists"
            ) from error
        return staged

    def _write_change(
        self, base: Snapshot, table: str, change: DataFrame | Upsert
    ) -> TableEntry:
        if not isinstance(change, Upsert):
            return self._write_table(table, change)
        if table not in base:
            return self._write_table(table, change.rows)
        entry, key = base.tables[table], list(change.key)
        schema = StructType.fromJson(entry["schema"])
        rows = change.rows.select(schema.fieldNames()).to(schema)
        if entry["patches"] and entry["key"] != key:
            raise ValueError(f"{table} is keyed by {entry['key']}, not by {key}")
        if len(entry["patches"]) < MOST_PATCHES:
            return {
                **entry,
                "key": key,
                "patches": [*entry["patches"], self._write_folder(table, rows)],
            }
        if self._size(entry["patches"]) < REWRITE_SHARE * self._size([entry["folder"]]):
            merged = _keep_latest_layer_per_key(
                _union_layers([*base.layers(table)[1:], rows]), key
            )
            return {**entry, "patches": [self._write_folder(table, merged)]}
        return self._write_table(table, upsert(base[table], rows, key))

    def _write_table(self, table: str, rows: DataFrame) -> TableEntry:
        schema = rows.schema.toNullable().jsonValue()
        return {
            "schema": schema,
            "folder": self._write_folder(table, rows),
            "patches": [],
            "key": [],
        }

    def _write_folder(self, table: str, rows: DataFrame) -> str:
        folder = f"data/{table}/{uuid.uuid4().hex}"
        if BUCKET_COLUMN in rows.columns:
            rows = rows.repartitionByRange(
                BUCKET_COLUMN, F.xxhash64(*rows.columns)
            ).sortWithinPartitions(BUCKET_COLUMN)
        rows.write.parquet(f"{self.root}/{folder}")
        return folder

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            files.size_in_bytes(self.spark, f"{self.root}/{folder}")
            for folder in folders
        )

    def _load(self, path: str) -> Snapshot:
        return Snapshot(self, **json.loads(files.read_text(self.spark, path)))

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/{version:012d}.json"

    def _backup_path(self, name: str) -> str:
        return f"{self.root}/backups/{name}.json"
