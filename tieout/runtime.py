"""Spark session setup and runtime helpers for shared storage, reliable checkpoints and concurrent actions."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

T = TypeVar("T")

# Performance tuning only: these settings reduce run time, disk usage and heap usage without affecting results.
_SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MAX_CONCURRENT_ACTIONS = 8
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES_PER_TASK = 36
# Keep row groups small, because each open file buffers one in memory.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 * 1024 * 1024}
# Spark adds an open cost per file when planning tasks, so small files cap the rows per task at any compression ratio.
_ROWS_PER_STAGED_FILE = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("tieout").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder, which goes when Python ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tieout-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{get_checkpoint_dir(spark)}/tieout-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint in shared storage, so it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def columnar_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, so repeated reads of a large table benefit from column pruning.

    This uses a fraction of the space of ``checkpoint``. Spark's context cleaner does not delete these files.
    """
    staging_dir = new_run_dir(df.sparkSession)
    df.write.options(
        **PARQUET_OPTIONS, maxRecordsPerFile=_ROWS_PER_STAGED_FILE
    ).parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def checkpoint_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint ``df`` and compute a global aggregate in the same pass. The value is returned as parsed JSON."""
    observed_df = df.observe("measure", aggregate.alias("value"))
    checkpointed_df = checkpoint(observed_df)
    # Read the metric directly: an Observation waits for a listener event and would hang if a busy cluster dropped it.
    metrics_row = observed_df._jdf.queryExecution().observedMetrics().apply("measure")
    return checkpointed_df, json.loads(metrics_row.json())["value"]


def unsorted_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose tasks keep one file open per output partition, avoiding Spark's default sort and spill.

    Spark exposes this only as a session-level setting, which is set here unless already configured. A task that
    exceeds the open file limit falls back to sorting its remaining rows.
    """
    if df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
        df.sparkSession.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES_PER_TASK)
    return df.write


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions in a thread pool, so that a small report does not block a large table."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
