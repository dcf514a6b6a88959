"""Versioned Parquet tables that persist the state of incremental and streaming jobs between runs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tieout.operators.frames import conform_output, empty_dataframe
from tieout.runtime import (
    PARQUET_OPTIONS,
    new_run_dir,
    run_concurrently,
    unsorted_writer,
)
from tieout.sources.folders import Folder, VersionedRecord

# Only recent batches can be replayed after a restart, so older batch IDs need not be retained.
_REMEMBERED_BATCHES = 1000

# Maps each partition to the IDs of the writes that hold its rows, and each write ID to its compaction level.
WriteManifest = dict[str, dict[str, int]]


class TableSpec(NamedTuple):
    """Definition of a stored table. ``partition_by`` is calendar-based, so the partitions are few enough to list.

    ``condense`` is applied during compaction and may drop rows that newer rows have superseded.
    """

    schema: StructType
    partition_by: str | None = None
    condense: Callable[[DataFrame], DataFrame] | None = None


class TableChange(NamedTuple):
    """Rows to append to a table after truncating the partitions in ``replacing``.

    Rows are rebalanced by partition to avoid small files. With ``regroup=False``, they are written without a shuffle.
    """

    rows: DataFrame
    replacing: Iterable[str] = ()
    regroup: bool = True


class VersionedStore:
    """A job's tables, updated together in atomic commits.

    New rows are always written to new directories. They become visible only once a numbered version file lists them,
    and that file is written last. A job that fails at any point therefore leaves the latest version consistent and
    readable, and unchanged partitions are never rewritten. When a partition has ``writes_per_merge`` writes at the
    same level, they are compacted into one, so the write count grows logarithmically with the number of batches.
    The store never deletes data: see ``obsolete_folders``. Concurrent writers are not supported.
    """

    writes_per_merge = 8

    def __init__(
        self, spark: SparkSession, folder: str | None, **tables: TableSpec
    ) -> None:
        self.spark = spark
        self.folder = folder or new_run_dir(spark)
        self._tables = tables
        self._record = VersionedRecord(spark, f"{self.folder}/_versions")

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._record.version

    def has_applied(self, batch_id: str) -> bool:
        """Return whether ``batch_id`` is among the recently committed batches."""
        return batch_id in self._record.read().get("batches", ())

    def partitions(self, name: str) -> list[str]:
        """Return a table's non-empty partitions, sorted."""
        return sorted(self._writes(name))

    def partitions_of(self, name: str, df: DataFrame) -> list[str]:
        """Return the sorted, distinct values of the table's partition column in ``df``."""
        values_df = df.select(self._tables[name].partition_by).toDF("value").distinct()
        return sorted(
            row.value
            for row in values_df.selectExpr("string(value) AS value").collect()
        )

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest committed version of a table, optionally limited to ``partitions``."""
        manifest = self._writes(name)
        selected_partitions = (
            manifest if partitions is None else set(partitions) & set(manifest)
        )
        return self._read(
            name, {part: manifest[part] for part in sorted(selected_partitions)}
        )

    def commit(self, batch_id: str | None = None, **changes: TableChange) -> None:
        """Commit the changes to all named tables as one new version, recording ``batch_id`` for ``has_applied``."""
        version = self.version
        state = {"batches": [], "tables": {}} | self._record.read(version)
        actions = (
            partial(self._apply, name, state["tables"].get(name, {}), change)
            for name, change in changes.items()
        )
        state["tables"] |= dict(zip(changes, run_concurrently(self.spark, *actions)))
        if batch_id is not None:
            state["batches"] = [*state["batches"], batch_id][-_REMEMBERED_BATCHES:]
        self._record.write(version + 1, state)

    def obsolete_folders(self) -> list[str]:
        """List directories not referenced by the latest version. They are safe to delete while no job is using the store."""
        manifests = {name: self._writes(name) for name in self._tables}
        return [
            f"{self.folder}/{name}/{write_id}/part={part}"
            for name, manifest in manifests.items()
            for write_id in Folder(self.spark, f"{self.folder}/{name}").names()
            for part in self._parts_in(name, write_id)
            if write_id not in manifest.get(part, ())
        ]

    def _writes(self, name: str) -> WriteManifest:
        return self._record.read().get("tables", {}).get(name, {})

    def _apply(
        self, name: str, manifest: WriteManifest, change: TableChange
    ) -> WriteManifest:
        for part in change.replacing:
            manifest.pop(part, None)
        df = change.rows
        for level in count():
            write_id = self._write(name, df, change.regroup or level > 0)
            writes_to_compact = {}
            for part in self._parts_in(name, write_id):
                manifest.setdefault(part, {})[write_id] = level
                same_level_ids = [
                    entry_id
                    for entry_id, entry_level in manifest[part].items()
                    if entry_level == level
                ]
                if len(same_level_ids) >= self.writes_per_merge:
                    writes_to_compact[part] = {
                        entry_id: manifest[part].pop(entry_id)
                        for entry_id in same_level_ids
                    }
            if not writes_to_compact:
                return manifest
            df = self._read(name, writes_to_compact)
            compact_fn = self._tables[name].condense
            df = compact_fn(df) if compact_fn else df

    def _read(self, name: str, manifest: Mapping[str, Iterable[str]]) -> DataFrame:
        paths = [
            f"{self.folder}/{name}/{write_id}/part={part}"
            for part in manifest
            for write_id in manifest[part]
        ]
        schema = self._tables[name].schema
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def _write(self, name: str, df: DataFrame, rebalance: bool) -> str:
        (schema, partition_by, _), write_id = self._tables[name], uuid.uuid4().hex
        output_df = conform_output(df, schema).withColumn(
            "part", col(partition_by) if partition_by else lit("all")
        )
        if rebalance:
            output_df = (
                output_df.hint("rebalance", "part")
                if partition_by
                else output_df.hint("rebalance")
            )
        unsorted_writer(output_df).options(**PARQUET_OPTIONS).partitionBy(
            "part"
        ).parquet(f"{self.folder}/{name}/{write_id}")
        return write_id

    def _parts_in(self, name: str, write_id: str) -> list[str]:
        entries = Folder(self.spark, f"{self.folder}/{name}/{write_id}").names()
        return [
            entry.removeprefix("part=")
            for entry in entries
            if entry.startswith("part=")
        ]
