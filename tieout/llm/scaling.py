"""Helpers for skew-resistant joins and aggregations, and for limiting task memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tieout.llm.batches import release_memory
from tieout.operators.frames import join_null_safe
from tieout.operators.lookup import Lookup

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]
ArrowBatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under two chunks of text.
_BATCH_BYTES = 4_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, as each is copied several times off-heap.

    Spark only exposes this as a session-level config. A value already set on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: ArrowBatchFunction, schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing the worker's freed memory before and after each task."""

    def run_with_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run_with_cleanup, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a per-document table and add a broadcast hint if its measured size is within the limit.

    Broadcasting avoids shuffling the texts it is joined to. Above the limit, they are shuffled by id.
    """
    # Fresh attribute ids avoid an ambiguous self-join with the documents this table was derived from.
    lookup = Lookup.of(df.toDF(*df.columns))
    return broadcast(lookup.rows) if lookup.fits_broadcast else lookup.rows


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], salt_col: str, **totals: AggregateSpec
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, without moving a whole group to one task.

    Each total is ``(F.sum, column)``, ``(F.min, column)`` or ``(F.max, column)``. Groups are salted by ``salt_col``, so
    the final aggregation only combines one partial result per salt value. ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(salt_col), lit(get_shuffle_partitions(df.sparkSession)))
    )
    keys = [*group_cols, "_salt"]
    partial = salted.groupBy(*keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in totals.items())
    )
    window = Window.partitionBy(*group_cols)
    merged = partial.select(
        *keys,
        *(
            agg_fn(name).over(window).alias(name)
            for name, (agg_fn, _) in totals.items()
        ),
    )
    return join_null_safe(salted, merged, keys, "inner").drop("_salt")
