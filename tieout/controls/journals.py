"""Data quality controls on journal lines and their mappings."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    when,
    year,
)

from tieout import chart
from tieout.functions.amounts import debits_and_credits
from tieout.functions.codes import is_excluded_gl, is_flow_code, is_result, matches_code
from tieout.operators.accounts import map_accounts, resolve_map_versions
from tieout.operators.frames import drop_immaterial
from tieout.operators.journals import filter_document_lines
from tieout.operators.lookup import Lookup
from tieout.operators.scopes import attach_currency
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import checkpoint, run_concurrently
from tieout.schemas import DOCUMENT_KEY, MONEY_TOTAL


def check_result_flows(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Check that result accounts use a single flow per journal file, and count overridden flow types."""
    close = Close(spark, data_dir, **options)
    flow_type = col("flow_type")
    is_non_result_flow = is_flow_code(flow_type) & (flow_type != chart.RESULT_FLOW)
    return (
        close.classified_journals.filter(is_result())
        .groupBy("file_path")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("flow").alias("n_flows"),
            (count_distinct("flow") > 1).alias("mixed"),
            count_if(
                is_non_result_flow | (flow_type == close.rules.addition_flow_type)
            ).alias("n_overruled"),
        )
    )


def unmapped_gl_accounts(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """List G/L accounts missing from the account map, with a summary of the affected postings."""
    unmapped = Close(spark, data_dir, **options).scoped_journals.filter(
        "account IS NULL"
    )
    return unmapped.groupBy(
        year("period").alias("fiscal_year"), "gl_account", "currency"
    ).agg(
        count("*").alias("n_lines"),
        count_distinct("unit").alias("n_units"),
        F.sum("amount_lc").alias("net_lc"),
        F.sum(F.abs("amount_lc")).alias("gross_lc"),
        F.min("posting_date").alias("first_posting"),
        F.max("posting_date").alias("last_posting"),
    )


def currency_mismatches(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Find journal lines whose local currency differs from the scope currency used to translate their unit."""
    lines = attach_currency(
        *Close(spark, data_dir, **options).build("journal_lines", "scopes")
    )
    return (
        lines.filter(
            "currency IS NOT NULL AND local_currency IS DISTINCT FROM currency"
        )
        .groupBy(
            "unit", "period", "local_currency", col("currency").alias("scope_currency")
        )
        .agg(count("*").alias("n_lines"), F.sum(F.abs("amount_lc")).alias("gross_lc"))
    )


def opening_continuity(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Find opening balances that differ from the previous year's closing balances.

    Result accounts are rolled up into the net result account. A year is checked only if it has opening balances and
    the previous year has journals.
    """
    close = Close(spark, data_dir, **options)
    lines = close.classified_journals.filter("unit IS NOT NULL")
    # Every line counts toward the next year's expected opening balance (ahead = 1).
    # Opening lines also count toward their own year's opening balance (ahead = 0).
    exploded = lines.filter(
        matches_code("account", prefixes=chart.ACCOUNT_CLASSES)
    ).withColumn("ahead", expr("explode(if(is_opening, array(0, 1), array(1)))"))
    account = when(is_result(), close.rules.net_result_account).otherwise(
        col("account")
    )
    balances = checkpoint(
        exploded.groupBy(
            expr("year(period) + ahead").alias("fiscal_year"),
            "unit",
            account.alias("account"),
        ).agg(
            expr("sum(amount_lc) FILTER (WHERE ahead = 0) AS opening_lc"),
            expr("sum(amount_lc) FILTER (WHERE ahead = 1) AS prior_closing_lc"),
        )
    )
    # One row per calendar year, so this is small enough to broadcast.
    years = balances.groupBy("fiscal_year").agg(
        expr("count(opening_lc) > 0 AND count(prior_closing_lc) > 0 AS tested")
    )
    comparable_balances = balances.join(
        broadcast(years.filter("tested")), "fiscal_year", "left_semi"
    )
    gaps = comparable_balances.fillna(0, ["opening_lc", "prior_closing_lc"]).withColumn(
        "gap_lc", expr("opening_lc - prior_closing_lc").cast(MONEY_TOTAL)
    )
    return drop_immaterial(gaps, "gap_lc", tolerance=close.rules.tolerance)


def unbalanced_documents(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Find documents whose lines do not net to zero, usually because a line was quarantined."""
    close = Close(spark, data_dir, **options)
    documents = (
        filter_document_lines(close.journal_lines)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("n_lines"),
            count_distinct("file_path").alias("n_files"),
            *debits_and_credits("amount_lc"),
        )
        .withColumn("imbalance", expr("debits + credits").cast(MONEY_TOTAL))
    )
    return drop_immaterial(documents, "imbalance", tolerance=close.rules.tolerance)


def excluded_gl_impact(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Report the gap between the unit ledger and the packages caused by excluding statistical G/L accounts."""
    close = Close(spark, data_dir, **options)
    return (
        close.classified_journals.filter(is_excluded_gl("gl_account", close.rules))
        .groupBy("unit", "period", "account", "gl_account")
        .agg(count("*").alias("n_lines"), F.sum("amount_lc").alias("excluded_lc"))
    )


def account_remap_impact(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Report postings whose group account differs between the map in effect when posted and the year's latest map."""
    close = Close(spark, data_dir, **options)
    map_history = close.input("account_map")
    map_versions, current_map = run_concurrently(
        spark,
        lambda: Lookup.of(resolve_map_versions(map_history)),
        lambda: close.account_map,
    )
    postings = close.journal_lines.groupBy("unit", "period", "gl_account").agg(
        count("*").alias("n_lines"), F.sum("amount_lc").alias("amount_lc")
    )
    # The number of distinct map periods is bounded by the calendar, so the as-of lookup only scans a small array.
    with_map_period = postings.withColumn(
        "issued", map_history.agg(collect_set("map_period")).scalar()
    ).withColumn("in_force", expr("array_max(filter(issued, day -> day <= period))"))
    with_old_account = map_versions.attach(
        with_map_period,
        {"map_period": "in_force", "gl_account": "gl_account"},
        old_account="account",
    )
    return (
        map_accounts(with_old_account, current_map)
        .filter("old_account IS DISTINCT FROM account")
        .selectExpr(
            "unit",
            "period",
            "gl_account",
            "old_account",
            "account AS new_account",
            "n_lines",
            "amount_lc",
        )
    )
