"""Ranks and running totals within groups that may be too large for one task.

Rows are range-partitioned by the group and sort columns into evenly sized slices. Each row's result is the window
function's value within its slice plus an offset: the group's total over all preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    rank,
    spark_partition_id,
)

from tieout.functions.amounts import coalesce_zero
from tieout.operators.frames import join_null_safe
from tieout.runtime import checkpoint

SortOrder = Sequence[Column | str]


def rank_within_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add each row's rank within its group, equivalent to the ``rank()`` window function."""
    return _apply_sliced_window(
        df, group_cols, order_by, output_col, rank().over, count("*")
    )


def exclusive_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows in each group, or 0 for the first row."""
    return _apply_sliced_window(
        df,
        group_cols,
        order_by,
        output_col,
        lambda window: coalesce(
            F.sum(value_col).over(_preceding_rows_window(window)), lit(0)
        ),
        F.sum(value_col),
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_sliced_window(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    window_fn: Callable[[WindowSpec], Column],
    slice_agg: Column,
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure that both downstream branches see the same partitions.
    sliced = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = [*group_cols, "_slice"]
    offset = F.sum("_whole").over(
        _preceding_rows_window(Window.partitionBy(*group_cols).orderBy("_slice"))
    )
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(slice_agg.alias("_whole"))
        .select(*slice_keys, offset.alias("_offset"))
    )
    # Safe to broadcast: only one group can span a slice boundary, so each partition has at most one non-null offset.
    broadcast_offsets = broadcast(offsets.filter("_offset IS NOT NULL"))
    slice_results = sliced.withColumn(
        output_col, window_fn(Window.partitionBy(*slice_keys).orderBy(*order_by))
    )
    with_offsets = join_null_safe(slice_results, broadcast_offsets, slice_keys, "left")
    return with_offsets.withColumn(
        output_col, col(output_col) + coalesce_zero("_offset")
    ).drop("_slice", "_offset")
