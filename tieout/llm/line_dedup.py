"""Deduplicate lines such as menus and footers across documents, keeping each only in the first that contains it.

Hashes of previously seen lines are stored as levelled sorted runs, as in an LSM tree, so a corpus can be deduplicated
incrementally without rereading earlier texts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    expr,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tieout.llm.batches import split_batches
from tieout.llm.corpus import WHITE_SPACE, sanitize_text
from tieout.llm.scaling import broadcast_if_small, map_batches, get_shuffle_partitions
from tieout.runtime import checkpoint, new_run_dir
from tieout.sources.folders import Folder, VersionedRecord

_RUN_SCHEMA = "line_hash binary, doc_id long"


class LineIndex:
    """A persistent index from line hash to the document that keeps the line, in a folder shared by all executors.

    A run is an immutable Parquet table, bucketed and sorted by hash. All runs use the same buckets, so a batch is
    shuffled once and merge-joined with each run without shuffling the run. Each batch adds a run to level 0. When a
    level reaches ``fan_in`` runs, they are compacted into one run at the next level, which keeps the number of runs
    logarithmic.

    A versioned manifest, written last, lists the committed runs, so a job can be interrupted safely at any point. Files
    are never deleted; see ``obsolete_folders``. Concurrent writers are not supported. Choose ``buckets`` for the
    eventual size of the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark, self._fan_in = spark, fan_in
        self._folder = Folder(spark, folder or new_run_dir(spark)).full_path
        self._manifest = VersionedRecord(spark, f"{self._folder}/manifests")
        self._version = self._manifest.version
        manifest = self._manifest.read(self._version)
        self._buckets: int = (
            manifest.get("buckets") or buckets or get_shuffle_partitions(spark)
        )
        self.levels: list[list[str]] = manifest.get("levels", [[]])

    def add(self, lines: DataFrame) -> DataFrame:
        """Index a batch of (``line_hash``, ``doc_id``) and return the hashes it keeps, each with its smallest id.

        A hash already indexed for the same document is kept again, so a batch can be retried safely.
        """
        # Partial aggregation reduces a hot line to one row per task before the shuffle.
        new_entries = (
            lines.groupBy("line_hash")
            .agg(F.min("doc_id").alias("doc_id"))
            .repartition(self._buckets, "line_hash")
        )
        for run_name in (run_name for level in self.levels for run_name in level):
            run = self._read(run_name).toDF("seen_hash", "keeper").hint("merge")
            new_entries = new_entries.join(
                run, expr("line_hash = seen_hash AND doc_id != keeper"), "left_anti"
            )
        new_run = self._write(new_entries)
        levels = self._compacted([[*self.levels[0], new_run], *self.levels[1:]])
        self._manifest.write(
            self._version + 1, {"buckets": self._buckets, "levels": levels}
        )
        self._version, self.levels = self._version + 1, levels
        return self._spark.read.schema(_RUN_SCHEMA).parquet(self._path(new_run))

    def obsolete_folders(self) -> list[str]:
        """Return the paths of compacted or uncommitted runs. They can be deleted while no job is using the index."""
        active_runs = {name for level in self.levels for name in level}
        return [
            self._path(name)
            for name in Folder(self._spark, f"{self._folder}/runs").names()
            if name not in active_runs
        ]

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        lowest_level, *higher_levels = levels
        if len(lowest_level) < self._fan_in:
            return levels
        merged_run = self._write(
            reduce(DataFrame.union, map(self._read, lowest_level)).distinct()
        )
        next_level, *remaining_levels = higher_levels or [[]]
        return [[], *self._compacted([[*next_level, merged_run], *remaining_levels])]

    def _path(self, run_name: str) -> str:
        return f"{self._folder}/runs/{run_name}"

    def _write(self, entries: DataFrame) -> str:
        run_name = uuid.uuid4().hex
        writer = entries.repartition(self._buckets, "line_hash").write.bucketBy(
            self._buckets, "line_hash"
        )
        with self._table_name() as table:
            writer.sortBy("line_hash").saveAsTable(
                table, format="parquet", path=self._path(run_name)
            )
        return run_name

    def _read(self, run_name: str) -> DataFrame:
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS"
        location = self._path(run_name).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. The table is external, so dropping it preserves the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_repeated_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    *,
    min_length: int = 10,
    batches: int = 4,
) -> DataFrame:
    """Remove lines that appear in an earlier document from ``text``, and add ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. Lines are trimmed, ASCII-lower-cased and compared by a 128-bit hash; those shorter than
    ``min_length`` code points after trimming are never dropped. The document that keeps a line also keeps its own
    repeats of it. Documents are added to ``index`` (a new one by default) in ``batches`` ascending id ranges, so within
    a call the smallest id keeps a line regardless of the batch count. Across calls, the earlier call takes precedence.

    A null text counts as one empty line and stays null. Rows with a null ``doc_id`` are skipped and keep their text.
    Rows that share an id count as one document and are all returned. Existing ``n_lines`` and ``n_dropped`` columns are
    overwritten.
    """
    index = index or LineIndex(docs.sparkSession)
    lines = checkpoint(_line_hashes(docs, min_length))
    first_occurrences = reduce(
        DataFrame.union,
        [index.add(batch) for batch in _split_by_id_range(lines, batches)],
    )
    # Including doc_id in the join key avoids skew by spreading a hot line's rows across all tasks.
    duplicates = lines.join(first_occurrences, ["line_hash", "doc_id"], "left_anti")
    duplicates_by_text = duplicates.groupBy("doc_id", "version").agg(
        collect_set("line_no").alias("numbers")
    )
    removals = broadcast_if_small(duplicates_by_text)

    join_condition = (docs["doc_id"] == removals["doc_id"]) & (
        xxhash64(docs["text"]) == removals["version"]
    )
    drop_indices = removals["numbers"]
    text_lines = split(sanitize_text(), "\n")

    def remove_duplicates(all_lines):
        keep_indices = array_except(sequence(lit(0), size(all_lines) - 1), drop_indices)
        return array_join(transform(keep_indices, lambda i: get(all_lines, i)), "\n")

    output_columns = {
        "text": when(drop_indices.isNull(), docs["text"]).otherwise(
            transform(array(text_lines), remove_duplicates)[0]
        ),
        "n_lines": size(text_lines).cast("long"),
        "n_dropped": coalesce(array_size(drop_indices), lit(0)).cast("long"),
    }
    return (
        docs.join(removals, join_condition, "left")
        .withColumns(output_columns)
        .drop(*(removals[name] for name in removals.columns))
    )


def _split_by_id_range(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Split the lines into ``doc_id`` ranges with roughly equal row counts."""
    boundaries = (
        lines.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
        if batches > 1
        else []
    )
    for low, high in pairwise([None, *sorted(set(boundaries)), None]):
        above_low = lit(True) if low is None else col("doc_id") > low
        yield lines.filter(
            above_low if high is None else above_low & (col("doc_id") <= high)
        )


def _line_hashes(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each line of at least ``min_length`` code points. ``version`` distinguishes texts that share an id."""

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            lines = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
            keys = pc.ascii_trim(lines.flatten(), WHITE_SPACE)
            eligible_indices = np.flatnonzero(
                pc.utf8_length(keys).to_numpy() >= min_length
            )
            row_indices = pc.list_parent_indices(lines).to_numpy()[eligible_indices]
            hashes = [
                xxhash.xxh3_128_digest(key)
                for key in keys.take(eligible_indices).cast(pa.binary()).to_pylist()
            ]
            line_numbers = pa.array(
                eligible_indices - lines.offsets.to_numpy()[row_indices], pa.int32()
            )
            doc_keys = chunk.select(["doc_id", "version"]).take(row_indices)
            yield doc_keys.append_column("line_no", line_numbers).append_column(
                "line_hash", pa.array(hashes, pa.binary())
            )

    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        sanitize_text().alias("text"),
    )
    return map_batches(
        texts, hash_lines, "doc_id long, version long, line_no int, line_hash binary"
    )
