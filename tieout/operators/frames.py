"""DataFrame helpers shared by all pipeline stages."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bround, expr, inline, negative, struct
from pyspark.sql.types import DecimalType, StructType

from tieout.functions.amounts import total


def union_ledgers(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def sum_by(
    df: DataFrame, keys: Sequence[str], **amount_types: DecimalType
) -> DataFrame:
    """Group by ``keys`` and sum each named amount, cast to the given type. Null keys are grouped like any other."""
    return df.groupBy(*keys).agg(
        *(total(name).cast(dtype).alias(name) for name, dtype in amount_types.items())
    )


def subtract(
    left: DataFrame, right: DataFrame, keys: Sequence[str], **amount_types: DecimalType
) -> DataFrame:
    """Compute ``left`` minus ``right`` for every key present on either side.

    Unlike a full outer join, aggregating a signed union needs only one shuffle, partially aggregates hot keys before
    that shuffle and matches null keys.
    """
    negated = right.select(
        *keys, *(negative(name).alias(name) for name in amount_types)
    )
    return sum_by(
        left.select(*keys, *amount_types).unionByName(negated), keys, **amount_types
    )


def drop_immaterial(
    df: DataFrame,
    amount_col: str,
    *,
    scale: int | None = None,
    tolerance: Decimal = Decimal(0),
) -> DataFrame:
    """Keep the rows whose absolute amount is strictly above ``tolerance``. Null amounts are dropped.

    If ``scale`` is given, amounts are first rounded half to even.
    """
    if scale is not None:
        df = df.withColumn(
            amount_col, bround(amount_col, scale).cast(df.schema[amount_col].dataType)
        )
    return df.filter(F.abs(amount_col) > tolerance)


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, evaluating each only once per row.

    Predicate pushdown inlines an ordinary column's expression into every filter that references it. Generator output
    is not inlined, so downstream filters do not re-evaluate these columns.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance partitions by ``period``, splitting large months across as many tasks as needed.

    After a shuffle every partition holds rows from every month, so each task would write one small file per month.
    """
    return df.hint("rebalance", "period")


def conform_output(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, in order. Columns missing from ``df`` are null."""
    existing_cols = set(df.columns)
    exprs = {
        field.name: f"`{field.name}`" if field.name in existing_cols else "NULL"
        for field in schema
    }
    return df.selectExpr(
        *(
            f"CAST({exprs[f.name]} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    return conform_output(spark.range(0), schema).limit(0)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join. The join keys appear once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
