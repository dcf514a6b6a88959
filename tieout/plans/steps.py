"""Jobs that expose intermediate results of the close, for debugging a figure without running downstream stages."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tieout.operators import currency, exports, revaluation
from tieout.operators.quality import SCOPE_LOOKUPS
from tieout.plans import stages
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import run_concurrently
from tieout.schemas import EUR_TOTAL, LEDGER_KEY, UNIT_LEDGER_COLUMNS
from tieout.sources.sinks import Output


def parse_export_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw export lines into typed columns and quarantine malformed lines."""
    close = Close(spark, data_dir)
    stages.quarantine_export_lines(close, Output(spark, out_dir))
    return close.export_lines


def conform_journals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw journal lines into typed columns and quarantine those without a valid posting date or local amount."""
    close = Close(spark, data_dir)
    stages.quarantine_journal_lines(close, Output(spark, out_dir))
    return close.journal_lines


def clean_packages(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Normalise package lines to signed year-to-date amounts and recompute the third-party amounts."""
    return Close(spark, data_dir, **options).clean_packages


def complete_scopes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Build the unit-by-month dimension from the scope files and the fallback units, and report rejected keys."""
    return _build_and_validate_lookup(
        Close(spark, data_dir, **options), "scopes", SCOPE_LOOKUPS, out_dir
    )


def current_account_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the account map that applies to each year, and report rejected keys."""
    return _build_and_validate_lookup(
        Close(spark, data_dir), "account_map", ["account_map"], out_dir
    )


def prepare_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Build the monthly table of closing, average and opening rates, and report rejected keys."""
    return _build_and_validate_lookup(
        Close(spark, data_dir, **options), "rates", ["fx_rates"], out_dir
    )


def consolidation_bridge(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Return the year-to-date differences between the group-level export and the sum of its sub-groups."""
    close = Close(spark, data_dir, **options)
    figures = exports.filter_reported_group_rows(close.export_amounts, close.rules)
    bridge = exports.consolidation_bridge(figures, close.rules).filter(
        col("scope") == close.rules.bridge_scope
    )
    return (
        bridge.filter("amount != 0")
        .drop("scope")
        .withColumnRenamed("amount", "bridge_eur")
    )


def translate_ledger(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Translate each unit ledger row to EUR at its month's rate: average for P&L accounts, closing otherwise."""
    return Close(spark, data_dir, **options).translated_ledger.select(
        *UNIT_LEDGER_COLUMNS, "currency", "fx_rate", "amount_eur"
    )


def fx_revaluation(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Revalue every ledger row in each subsequent month of the same year."""
    return Close(spark, data_dir, **options).revaluations.select(
        "source",
        *LEDGER_KEY,
        "origin_period",
        "currency",
        "gl_account",
        "document_number",
        "line_text",
        "amount_eur",
    )


def consolidation_differences(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Compute the EUR differences between the group figures and the translated, revalued unit ledger."""
    return Close(spark, data_dir, **options).consolidation_differences


def cumulative_snapshots(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Return each unit's year-to-date balances for every reporting month, translated at that month's rates."""
    close = Close(spark, data_dir, **options)
    return revaluation.cumulative_snapshots(
        *close.build("posted_ledger", "rates"), close.ledger_cutoffs
    )


def group_figures_local(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Convert the monthly group figures to each unit's local currency, at both the flow rate and the closing rate."""
    return Close(spark, data_dir, **options).group_figures_local.select(
        *exports.FIGURE_KEY,
        "amount_eur",
        "currency",
        "fx_rate",
        "amount_lc",
        "closing_lc",
    )


def closing_rate_values(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Value the unit ledger at closing rates and compute the difference from translation by flow."""
    translated = currency.translate_by_flow(
        Close(spark, data_dir, **options).rated_ledger
    )
    totals = translated.groupBy("unit", "account", "flow", "period", "currency").agg(
        F.sum("amount_lc").alias("amount_lc"),
        F.sum("amount_eur").alias("flow_eur"),
        F.sum("closing_eur").alias("closing_eur"),
    )
    return totals.withColumn(
        "gap_eur", (col("closing_eur") - col("flow_eur")).cast(EUR_TOTAL)
    )


def _build_and_validate_lookup(
    close: Close, lookup_name: str, input_names: Iterable[str], out_dir: str | None
) -> DataFrame:
    out = Output(close.spark, out_dir)
    lookup, _ = run_concurrently(
        close.spark,
        lambda: getattr(close, lookup_name),
        lambda: stages.report_rejected_keys(close, out, input_names),
    )
    return lookup.rows
