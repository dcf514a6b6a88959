"""Shared logic for streaming jobs: reading the landing directory and running continuously or until caught up."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tieout.schemas import INPUT_TABLES
from tieout.sources.store import TableChange, VersionedStore


class StreamingJob(ABC):
    """Base class for jobs that stream one input table's Parquet files from a landing directory, recursively."""

    table: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _sinks(self, lines: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(
        self, landing_dir: str, *, files_per_batch: int = 1_000, **trigger
    ) -> list[StreamingQuery]:
        """Start the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        reader = self.spark.readStream.schema(INPUT_TABLES[self.table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # Files may be moved in with an old modification time, and Spark would skip them under the default maxFileAge.
        lines = reader.option("maxFileAge", "36500d").parquet(
            landing_dir, recursiveFileLookup=True
        )
        return [
            sink.trigger(**(trigger or {"processingTime": "1 minute"}))
            .option("checkpointLocation", f"{self.folder}/_progress/{name}")
            .start()
            for name, sink in self._sinks(lines).items()
        ]

    def catch_up(self, landing_dir: str, *, files_per_batch: int = 1_000) -> None:
        """Process all currently available files, then stop."""
        queries = self.start(
            landing_dir, files_per_batch=files_per_batch, availableNow=True
        )
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def idempotent_store_writer(
    stream: DataFrame,
    store: VersionedStore,
    build_changes: Callable[[DataFrame], dict[str, TableChange]],
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch exactly once, even if Spark replays it after a failure."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if store.has_applied(str(batch_id)):
            # Consume the replayed batch anyway; otherwise a stateful query would not commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            store.commit(str(batch_id), **build_changes(batch))

    return stream.writeStream.foreachBatch(process_batch)
