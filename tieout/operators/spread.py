"""Skew-aware repartitioning that bounds partition size so that post-shuffle stages fit in memory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from tieout.runtime import checkpoint_with_aggregate

_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 500_000
_SLICES_PER_TASK = 4


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that bounds the rows per task and uses every core when there are enough rows."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK
    )
    return max(1, usable_cores, ceil(rows / _MAX_ROWS_PER_TASK))


@dataclass(frozen=True)
class SkewPartitioner:
    """Partitions lines by unit, salting large units to split them into multiple slices.

    Aggregations and windows whose keys include ``unit`` and ``slice`` then need no additional shuffle. ``slices``
    holds the slice count of each large unit, keyed by the unit's hash so that a null unit needs no special handling.
    """

    tasks: int
    slices: Mapping[int, int]

    @classmethod
    def of(cls, lines: DataFrame, weight: int = 1) -> SkewPartitioner:
        """Build a partitioner from the line counts per unit, counting each line as ``weight`` rows.

        Only large units are collected to the driver, at most a few per task.
        """
        unit_counts, total_rows = checkpoint_with_aggregate(
            lines.groupBy(F.hash("unit").alias("key")).count(), F.sum("count")
        )
        num_partitions = estimate_num_partitions(
            lines.sparkSession, weight * (total_rows or 0)
        )
        if num_partitions == 1:
            return cls(num_partitions, {})
        slice_counts = unit_counts.select(
            "key",
            F.ceil(
                col("count") * (num_partitions * _SLICES_PER_TASK / total_rows)
            ).alias("slices"),
        )
        return cls(num_partitions, dict(slice_counts.filter("slices > 1").collect()))

    @property
    def slice_count(self) -> Column:
        """The number of slices for each row's unit."""
        if not self.slices:
            return lit(1)
        slices_by_unit = create_map(
            *(lit(part) for entry in self.slices.items() for part in entry)
        )
        return coalesce(try_element_at(slices_by_unit, F.hash("unit")), lit(1))

    def sliced(self, lines: DataFrame, *keys: str) -> DataFrame:
        """Add the salt column ``slice``. Lines with the same unit and ``keys`` get the same value."""
        return lines.withColumn("slice", pmod(xxhash64(*keys), self.slice_count))

    def deal(self, salted_df: DataFrame) -> DataFrame:
        """Repartition by unit and slice, or coalesce to avoid a shuffle when the data fits in one partition."""
        return (
            salted_df.repartition(self.tasks, "unit", "slice")
            if self.tasks > 1
            else salted_df.coalesce(1)
        )
