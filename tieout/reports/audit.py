"""Journal audit reports: monetary unit sampling, reversal chains, amount quantiles and close activity."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    lit,
    when,
    xxhash64,
)

from tieout.operators.components import connected_components
from tieout.operators.journals import filter_document_lines
from tieout.operators.lookup import Lookup
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import checkpoint
from tieout.schemas import DOCUMENT_KEY, MONEY_TOTAL

_UNIT_YEAR_KEY = ("unit", "fiscal_year")
# Line IDs are unique, so a block holds at most 2 ** _BLOCK_BITS lines, and an ID range at most that many blocks.
_BLOCK_BITS = 12
# Quantiles are exact up to this many lines, with about 0.04% rank error beyond. Distinct counts have 0.8% error.
_QUANTILE_SKETCH_SIZE = 8_192
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_HLL_LG_CONFIG_K = 14


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    points: int = 25,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Draw a deterministic sample of journal lines per unit and year, with probability proportional to amount."""
    return monetary_unit_sample(Close(spark, data_dir, **options).journal_lines, points)


def monetary_unit_sample(
    journal_lines: DataFrame, points: int, *, block_bits: int = _BLOCK_BITS
) -> DataFrame:
    """Select the lines at evenly spaced sample points along each unit's running total of absolute amounts.

    The running total is ordered by date and line ID within each year. To avoid sorting a full year, sample points are
    located from aggregates by day, then ID range, then ID block. Only lines in blocks containing a point are sorted.
    """
    lines = journal_lines.filter(
        "NOT is_opening AND unit IS NOT NULL AND amount_lc != 0"
    ).selectExpr(
        "line_id",
        "unit",
        "year(period) AS fiscal_year",
        "posting_date",
        "amount_lc",
        "abs(amount_lc) AS size",
        f"shiftright(line_id, {2 * block_bits}) AS id_range",
        f"shiftright(line_id, {block_bits}) AS block",
    )
    day_key = [*_UNIT_YEAR_KEY, "posting_date"]
    range_key = [*day_key, "id_range"]
    block_key = [*range_key, "block"]
    size_sum = F.sum("size").cast(MONEY_TOTAL).alias("size")
    position_cols = ["start", "population_lc"]
    blocks = checkpoint(lines.groupBy(*block_key).agg(size_sum))
    population = (
        F.sum("size").over(Window.partitionBy(*_UNIT_YEAR_KEY)).cast(MONEY_TOTAL)
    )

    days = (
        blocks.groupBy(*day_key)
        .agg(size_sum)
        .withColumns({"start": lit(0), "population_lc": population})
    )
    ranges = (
        blocks.groupBy(*range_key)
        .agg(size_sum)
        .join(
            _filter_sampled_parts(days, day_key, points).select(
                *day_key, *position_cols
            ),
            day_key,
        )
    )
    candidate_blocks = blocks.join(
        _filter_sampled_parts(ranges, range_key, points).select(
            *range_key, *position_cols
        ),
        range_key,
    )
    sampled_blocks = Lookup.of(
        _filter_sampled_parts(candidate_blocks, block_key, points).select(
            *block_key, *position_cols
        )
    )
    candidate_lines = sampled_blocks.attach(lines, block_key, *position_cols).filter(
        "start IS NOT NULL"
    )
    return _filter_sampled_parts(
        candidate_lines, [*block_key, "line_id"], points
    ).select(
        "line_id", *day_key, "amount_lc", "cumulative_lc", "population_lc", "n_hits"
    )


def reversal_chains(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Group documents linked by reversals into chains (connected components) and compute each chain's residual.

    ``residual_lc`` is the sum of the absolute net amounts per G/L account, so it is zero for a full reversal.
    """
    lines = filter_document_lines(Close(spark, data_dir, **options).journal_lines)
    linked_documents = lines.filter("reversed_with != document_number").selectExpr(
        *_UNIT_YEAR_KEY,
        "explode(array(document_number, reversed_with)) AS document_number",
    )
    # Few documents are involved in a reversal, so filter to their lines early.
    linked_lines = Lookup.of(linked_documents.distinct()).matching(lines, DOCUMENT_KEY)
    date_range_aggs = (
        F.min("first_posting").alias("first_posting"),
        F.max("last_posting").alias("last_posting"),
    )
    postings = checkpoint(
        linked_lines.withColumnsRenamed(
            {"document_number": "node", "reversed_with": "other"}
        )
        .withColumns(
            dict.fromkeys(("first_posting", "last_posting"), col("posting_date"))
        )
        .groupBy(*_UNIT_YEAR_KEY, "node", "other", "gl_account")
        .agg(F.sum("amount_lc").alias("net"), *date_range_aggs)
    )
    existing_nodes = postings.selectExpr(*_UNIT_YEAR_KEY, "node AS other")
    edges = postings.filter("other != node").join(
        existing_nodes, [*_UNIT_YEAR_KEY, "other"], "left_semi"
    )
    components = connected_components(edges, _UNIT_YEAR_KEY)

    chain_key = [*_UNIT_YEAR_KEY, "component"]
    chains = components.groupBy(*chain_key).agg(
        F.min("node").alias("chain_id"), count("*").alias("n_documents")
    )
    residuals = (
        postings.join(components, [*_UNIT_YEAR_KEY, "node"])
        .groupBy(*chain_key, "gl_account")
        .agg(F.sum("net").alias("net"), *date_range_aggs)
        .groupBy(*chain_key)
        .agg(
            *date_range_aggs, F.sum(F.abs("net")).cast(MONEY_TOTAL).alias("residual_lc")
        )
    )
    return chains.join(residuals, chain_key).drop("component")


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Estimate quantiles of absolute posting amounts per account and currency, for setting review thresholds."""
    postings = Close(spark, data_dir, **options).scoped_journals.filter(
        "NOT is_opening"
    )
    # The sketch retains actual values. Scale them to integer ten-thousandths, since a double would lose precision.
    scaled_amount = expr("bigint(abs(amount_lc) * 10000)")
    sketches = postings.groupBy("account", "currency").agg(
        count("*").alias("n_lines"),
        kll_sketch_agg_bigint(scaled_amount, _QUANTILE_SKETCH_SIZE).alias("sizes"),
    )
    quantile_sql = "CAST(kll_sketch_get_quantile_bigint(sizes, {}D) * 0.0001 AS decimal(18,4))".format
    return sketches.withColumns(
        {name: expr(quantile_sql(rank)) for name, rank in _QUANTILES.items()}
    ).drop("sizes")


def approx_close_activity(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Estimate distinct counts of documents, vendors and users per scope and month. Month 0 is the full year.

    Yearly counts are computed by merging the monthly HLL sketches, so the lines are scanned only once.
    """
    distinct_keys = {
        "n_documents": ("unit", "document_number"),
        "n_vendors": ("vendor_no",),
        "n_users": ("user_name",),
    }
    monthly_sketches = (
        Close(spark, data_dir, **options)
        .scoped_journals.groupBy("scope", "period")
        .agg(
            count("*").alias("n_lines"),
            *(
                _distinct_sketch(*cols).alias(name)
                for name, cols in distinct_keys.items()
            ),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*",
            "year(period) AS fiscal_year",
            "explode(array(0, month(period))) AS month_no",
        )
        .groupBy("scope", "fiscal_year", "month_no")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
    )


def _filter_sampled_parts(df: DataFrame, key: list[str], points: int) -> DataFrame:
    """Keep rows containing a sample point, updating ``start`` from the parent's running-total offset to the row's."""
    *partition_cols, order_col = key
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = col("start") + F.sum("size").over(window).cast(MONEY_TOTAL)
    # Point k is at (k - 0.5) / points of the population. Integer division counts the points up to an offset exactly.
    point_count_sql = (
        f"({2 * points} * {{}} + population_lc) DIV (2 * population_lc)".format
    )
    return (
        df.withColumn("cumulative_lc", running_total.cast(MONEY_TOTAL))
        .withColumn("start", expr("cumulative_lc - size").cast(MONEY_TOTAL))
        .withColumn(
            "n_hits",
            expr(
                f"int({point_count_sql('cumulative_lc')} - {point_count_sql('start')})"
            ),
        )
        .filter("n_hits > 0")
    )


def _distinct_sketch(*columns: str) -> Column:
    # Hash the columns first: HLL sketches ignore empty strings and accept only one column.
    all_not_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    return hll_sketch_agg(when(all_not_null, xxhash64(*columns)), _HLL_LG_CONFIG_K)
