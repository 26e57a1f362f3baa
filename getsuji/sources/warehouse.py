"""Parquet tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a dashboard can read a partially written table and a
failed job leaves it incomplete. Here, each write goes to a new folder under `data` and is then committed by a small
versioned manifest under `tables` that lists the table's folders. Readers use the latest manifest. A table supports
one writer at a time.

A process deletes the folders it wrote once they are two overwrites old, which gives readers of the previous version
time to finish. It never deletes folders written by another run; `obsolete_folders` lists those.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from getsuji import settings
from getsuji.operators.partitions import estimate_scan_bytes
from getsuji.sources.catalog import create_or_replace_view
from getsuji.sources.filesystem import HadoopPath, OwnedFolder
from getsuji.sources.scratch import scratch_path

_DATA_DIR = "data"
_TABLES_DIR = "tables"
_PARTITION_COLUMN = "partition"
_TARGET_COLUMN = "target"
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Compaction is triggered when a partition has this many folders at the same compaction level.
_FOLDERS_PER_MERGE = 8
# Once a task has this many output files open, it falls back to sorting its remaining rows.
_OPEN_FILES = 16

CombineFn = Callable[[DataFrame], DataFrame]


class BatchId(NamedTuple):
    """Idempotency key for a write that must be applied only once, even when retried."""

    job: str
    number: int


@dataclass
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_written: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    times_merged: dict[str, int] = field(default_factory=dict)
    views: list[str] = field(default_factory=list)


class Table:
    """A table, optionally partitioned by a low-cardinality column such as the month.

    With `gather`, rows are shuffled by partition before writing. Use it when there are so many partitions that
    writing one file per task and partition would produce tiny files.
    """

    def __init__(
        self,
        warehouse: HadoopPath,
        name: str,
        partition_by: str | Column | None = None,
        gather: bool = True,
    ):
        self.name = name
        self.partition_by = partition_by
        self._gather = gather
        self._data = warehouse / _DATA_DIR
        self._manifests = warehouse / _TABLES_DIR / name
        self._last_seen: _Manifest | None = None
        # Folders written by this process: name in the manifest -> (folder, root folder of its write).
        self._own_folders: dict[str, tuple[OwnedFolder, OwnedFolder]] = {}

    def exists(self) -> bool:
        """Return whether the table has been written and not dropped since."""
        return self._manifest().schema is not None

    def last_batch(self, job: str) -> BatchId:
        """Return the job's latest committed batch, with number -1 if there is none."""
        return BatchId(job, self._manifest().batches.get(job, -1))

    def has_taken(self, batch: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same job, has been committed."""
        return batch is not None and self.last_batch(batch.job) >= batch

    def folders(self) -> list[str]:
        """Return the paths of the table's current Parquet folders, for external readers."""
        return [(self._data / name).path for name in self._manifest().folders]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to some partitions. Later writes do not affect the result."""
        manifest = self._manifest()
        selected = [
            name
            for name in manifest.folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]
        return self._scan(manifest, selected)

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest write."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.last_written)

    def read_before_last_write(self) -> DataFrame:
        """Read the existing rows that the latest write retained."""
        manifest = self._manifest()
        return self._scan(
            manifest,
            [name for name in manifest.folders if name not in manifest.last_written],
        )

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return {_parse_partition_value(name) for name in self._manifest().folders}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {
            row[0] for row in df.select(self._partition_name()).distinct().collect()
        }

    def partitions_of_last_write(self) -> set[str]:
        """Return the partitions that received rows in the latest write."""
        return {_parse_partition_value(name) for name in self._manifest().last_written}

    def replace(self, df: DataFrame, batch: BatchId | None = None) -> Table:
        """Overwrite the whole table with `df`."""
        return self._write(df, batch, keep=lambda folder: False)

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        combine: CombineFn | None = None,
    ) -> Table:
        """Append `df` to the table. Accumulated folders are compacted first, using `combine` if given."""
        return self.replace_partitions(df, (), batch, combine)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        batch: BatchId | None = None,
        combine: CombineFn | None = None,
    ) -> Table:
        """Truncate the given partitions and append `df`. Other partitions keep their existing rows."""
        if not self.has_taken(batch):
            self._merge_folders(combine, spared=partitions)
        return self._write(
            df,
            batch,
            keep=lambda folder: _parse_partition_value(folder) not in partitions,
        )

    def expose(self, view: str) -> None:
        """Register the table as a catalog view, such as `statistics.mart`. Every later write refreshes the view."""
        manifest = self._manifest()
        create_or_replace_view(
            self._data.spark,
            view,
            self.read().schema,
            (self._data / name for name in manifest.folders),
        )
        self._publish(
            replace(
                manifest,
                version=manifest.version + 1,
                views=sorted({*manifest.views, view}),
            )
        )

    def drop(self) -> None:
        """Drop the table if it exists, empty its views, and delete the files that this process wrote for it."""
        previous = self._manifest()
        self._publish(_Manifest(version=previous.version + 1, views=previous.views))
        for view in previous.views if previous.schema else []:
            create_or_replace_view(
                self._data.spark, view, StructType.fromJson(previous.schema), []
            )
        self.free_replaced()

    def free_replaced(self, spared: Collection[str] = ()) -> None:
        """Delete unreferenced folders written by this process, except those in `spared`, without waiting for readers."""
        in_use = {*self._manifest().folders, *spared}
        unused = [
            self._own_folders.pop(name) for name in self._own_folders.keys() - in_use
        ]
        for folder, _ in unused:
            folder.remove()
        for write_root in {write_root for _, write_root in unused}:
            _remove_if_empty(write_root)

    def _merge_folders(
        self, combine: CombineFn | None = None, spared: Collection[str] = ()
    ) -> Table:
        """Run tiered compaction so that the folder count and write amplification grow logarithmically."""
        initial_folders = self._manifest().folders
        while True:
            manifest = self._manifest()
            tiers = {
                name: (manifest.times_merged.get(name, 0), _parse_partition_value(name))
                for name in manifest.folders
            }
            tier_sizes = Counter(
                tier for tier in tiers.values() if tier[1] not in spared
            )
            if not (
                full_tiers := {
                    tier
                    for tier, size in tier_sizes.items()
                    if size >= _FOLDERS_PER_MERGE
                }
            ):
                return self
            level = min(full_tiers)[0]
            to_compact = [
                name
                for name, tier in tiers.items()
                if tier in full_tiers and tier[0] == level
            ]
            df = self._scan(manifest, to_compact)
            compacted_df = (
                combine(df)
                if combine
                else df.coalesce(estimate_scan_bytes(df) // TARGET_FILE_BYTES + 1)
            )
            self._write(
                compacted_df,
                None,
                lambda name: name not in to_compact,
                times_merged=level + 1,
            )
            # Retain the initial folders: the DataFrame about to be appended may still read from them.
            self.free_replaced(spared=initial_folders)

    def _write(
        self,
        df: DataFrame,
        batch: BatchId | None,
        keep: Callable[[str], bool],
        times_merged: int = 0,
    ) -> Table:
        if self.has_taken(batch):
            return self
        previous = self._manifest()
        folder = self._data.new_folder(self.name)
        if self.partition_by is None:
            df.write.parquet(folder.path)
            written_folders = [folder]
        else:
            output_df = df.withColumn(_PARTITION_COLUMN, self._partition_name())
            if self._gather:
                # Rebalancing writes a small partition to one file while still splitting a large one across tasks.
                output_df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
                    _PARTITION_COLUMN
                ).parquet(folder.path)
            else:
                _write_partitions_concurrently(output_df, _PARTITION_COLUMN, folder)
            written_folders = [folder / name for name in folder.names()]
            _remove_if_empty(folder)
        self._commit(
            previous, df.schema, folder, written_folders, batch, keep, times_merged
        )
        return self

    def _commit(
        self,
        previous: _Manifest,
        schema: StructType,
        write_root: OwnedFolder,
        written_folders: list[OwnedFolder],
        batch: BatchId | None,
        keep: Callable[[str], bool],
        times_merged: int = 0,
    ) -> None:
        """Publish the manifest version after `previous`. Fails if a concurrent writer has already published it."""
        added = {
            folder.path.removeprefix(f"{self._data.path}/"): (folder, write_root)
            for folder in written_folders
        }
        self._own_folders |= added
        retained = [name for name in previous.folders if keep(name)]
        if retained and _column_types(
            StructType.fromJson(previous.schema)
        ) != _column_types(schema):
            raise ValueError(
                f"{schema.simpleString()} does not fit the rows in table {self.name}"
            )
        batches = (
            {**previous.batches, batch.job: batch.number} if batch else previous.batches
        )
        levels = {
            name: previous.times_merged.get(name, 0) for name in retained
        } | dict.fromkeys(added, times_merged)
        manifest = _Manifest(
            previous.version + 1,
            schema.jsonValue(),
            [*levels],
            [*added],
            batches,
            levels,
            previous.views,
        )
        self._publish(manifest)
        for view in manifest.views:
            create_or_replace_view(
                self._data.spark,
                view,
                schema,
                (self._data / name for name in manifest.folders),
            )
        if not times_merged and len(retained) < len(previous.folders):
            self.free_replaced(spared=previous.folders)

    def _partition_name(self) -> Column:
        column = (
            col(self.partition_by)
            if isinstance(self.partition_by, str)
            else self.partition_by
        )
        return coalesce(column.cast("string"), lit("none"))

    def _scan(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"there is no table at {self._manifests.path}")
        spark = self._data.spark
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return spark.range(0).select(*null_columns).limit(0)
        return spark.read.schema(schema).parquet(
            *((self._data / name).path for name in folders)
        )

    def _manifest(self) -> _Manifest:
        """Return the latest manifest. The manifest folder is listed only once, because it grows with every batch."""
        if self._last_seen is None:
            names = self._manifests.names()
            self._last_seen = (
                _read_manifest(self._manifests / names[-1]) if names else _Manifest()
            )
        while (
            next_path := self._manifests / _manifest_name(self._last_seen.version + 1)
        ).exists():
            self._last_seen = _read_manifest(next_path)
        return self._last_seen

    def _publish(self, manifest: _Manifest) -> None:
        self._manifests.publish(
            _manifest_name(manifest.version), json.dumps(asdict(manifest))
        )
        self._last_seen = manifest


def _write_partitions_concurrently(
    df: DataFrame, column: str, folder: OwnedFolder
) -> None:
    """Write `df` partitioned by `column`, using concurrent writers so tasks need not buffer and sort their rows."""
    with settings.at_least(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
    ):
        df.write.partitionBy(column).parquet(folder.path)


def _remove_if_empty(folder: OwnedFolder) -> None:
    if not folder.holds("[!_.]*"):
        folder.remove()


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _read_manifest(file: HadoopPath) -> _Manifest:
    return _Manifest(**json.loads(file.read_text()))


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition(f"/{_PARTITION_COLUMN}=")[2])


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


class Warehouse:
    """A folder of tables and the checkpoints of the jobs that maintain them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = HadoopPath(spark, path)
        self._tables: dict[tuple, Table] = {}
        self._own_folders: dict[str, dict] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(
        self, name: str, partition_by: str | Column | None = None, gather: bool = True
    ) -> Table:
        """Return the named table, which need not exist yet. Only writers have to specify its partitioning."""
        cache_key = name, str(partition_by), gather
        if cache_key not in self._tables:
            self._tables[cache_key] = Table(self.location, name, partition_by, gather)
            self._tables[cache_key]._own_folders = self._own_folders.setdefault(
                name, {}
            )
        return self._tables[cache_key]

    def tables(self) -> list[Table]:
        """List the existing tables, ordered by name."""
        return [
            table
            for table in map(self.table, (self.location / _TABLES_DIR).names())
            if table.exists()
        ]

    def distribute(
        self,
        df: DataFrame,
        target: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        append: bool = False,
        batch: BatchId | None = None,
    ) -> None:
        """Overwrite or append to several tables in a single pass over `df`, e.g. to split valid and rejected lines.

        `target` names each row's destination table. `columns_by_table` lists each table's columns, and its order
        determines the commit order.
        """
        pending_tables = [
            table
            for table in map(self.table, columns_by_table)
            if not table.has_taken(batch)
        ]
        manifests = {
            table: (table._merge_folders() if append else table)._manifest()
            for table in pending_tables
        }
        if not manifests:
            return
        folder = (self.location / _DATA_DIR).new_folder("-".join(columns_by_table))
        _write_partitions_concurrently(
            df.withColumn(_TARGET_COLUMN, target), _TARGET_COLUMN, folder
        )
        _remove_if_empty(folder)
        for table, previous in manifests.items():
            subfolder = folder / f"{_TARGET_COLUMN}={table.name}"
            schema = StructType(
                [df.schema[name] for name in columns_by_table[table.name]]
            )
            table._commit(
                previous,
                schema,
                folder,
                [subfolder] if subfolder.exists() else [],
                batch,
                keep=lambda name: append,
            )

    def progress(self, job: str) -> HadoopPath:
        """Return the job's checkpoint location."""
        return self.location / "progress" / job

    def obsolete_folders(self) -> list[str]:
        """List folders from old versions and uncommitted writes, which can be cleaned up once no longer in use."""
        in_use = {
            name.partition("/")[0]
            for table in self.tables()
            for name in table._manifest().folders
        }
        data_dir = self.location / _DATA_DIR
        return [
            (data_dir / name).path for name in data_dir.names() if name not in in_use
        ]
