"""Stage writers for the financial close. Each stage writes its output table and the associated reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tieout.operators import checks, quality
from tieout.operators.currency import missing_rate_exposure, summarize_translation
from tieout.operators.exports import unreadable_export_lines
from tieout.operators.frames import union_ledgers
from tieout.operators.journals import unreadable_journal_lines
from tieout.operators.ledger import profit_center_list
from tieout.plans.close import Close
from tieout.rules import Rules
from tieout.runtime import checkpoint, run_concurrently
from tieout.schemas import LEDGER_KEY
from tieout.sources.sinks import Output

PROFIT_CENTER_HEADERS = {"unit": "D_RU", "profit_center": "Profit Center"}
_CONSOLIDATION_COLUMNS = (*LEDGER_KEY, "currency", "amount_eur")
_MAX_MISSING_FILES_SHOWN = 20


class MissingDeliveryError(Exception):
    """Raised in strict mode when a month is missing a required file, instead of reversing that month's figures."""


def report_missing_files(
    close: Close,
    out: Output,
    name: str,
    deliveries: Iterable[str],
    *,
    strict: bool = False,
) -> None:
    """Report months that are missing a required file. In strict mode, raise ``MissingDeliveryError`` if any are."""
    coverage = quality.period_coverage(
        close.delivered_files(deliveries), close.rules, close.last_month
    )
    missing = out.report(name, quality.find_missing_files(coverage))
    if strict and (
        preview_rows := missing.orderBy("period", "delivery").take(
            _MAX_MISSING_FILES_SHOWN
        )
    ):
        preview = ", ".join(
            f"{row.delivery} {row.period:%Y-%m}" for row in preview_rows
        )
        raise MissingDeliveryError(
            f"No file for {preview}. The full list is in {out.path(name)}."
        )


def report_rejected_keys(close: Close, out: Output, lookups: Iterable[str]) -> None:
    """Report lookup keys that are treated as missing because they have conflicting rows."""
    out.report(
        "rejected_lookup_keys",
        quality.find_lookup_conflicts(close.inputs(lookups), close.rules).filter(
            "rejected"
        ),
    )


def quarantine_export_lines(close: Close, out: Output) -> DataFrame:
    """Quarantine malformed export lines, keeping their source file and all fields."""
    return out.report(
        "rejected_export_lines", unreadable_export_lines(close.input("export_lines"))
    )


def quarantine_journal_lines(close: Close, out: Output) -> DataFrame:
    """Quarantine malformed journal lines, keeping their source file and all fields."""
    return out.report(
        "rejected_journal_lines", unreadable_journal_lines(close.input("journal_lines"))
    )


def summarize_translated_ledger(close: Close) -> DataFrame:
    """Aggregate the translated ledger into one small summary that feeds the null-count and missing-rate reports."""
    return summarize_translation(
        close.translated_ledger, *quality.null_counts(_CONSOLIDATION_COLUMNS)
    )


def consolidation_null_profile(
    translation_summary: DataFrame, group_figures: DataFrame
) -> DataFrame:
    """Count nulls in both consolidation inputs, before placeholders and the materiality filter hide them."""
    profiles = {
        "unit_ledger": quality.null_profile_from_counts(
            translation_summary, _CONSOLIDATION_COLUMNS
        ),
        "group_figures": quality.null_profile(group_figures, _CONSOLIDATION_COLUMNS),
    }
    return union_ledgers(
        *(
            counts.select(lit(name).alias("input_name"), "*")
            for name, counts in profiles.items()
        )
    )


def write_profit_centers(ledger: DataFrame, out: Output) -> DataFrame:
    """Write the list of each unit's profit centres as CSV."""
    profit_centers = checkpoint(profit_center_list(ledger))
    out.write_csv("profit_centers", profit_centers, PROFIT_CENTER_HEADERS)
    return profit_centers


def publish_missing_tables(close: Close, out: Output, *tables: str) -> None:
    """Publish the given tables, skipping any that an earlier job already published."""
    run_concurrently(
        close.spark,
        *(
            partial(close.publish, name, out)
            for name in tables
            if not close.is_published(name)
        ),
    )


def write_normalized_exports(close: Close, out: Output) -> None:
    """Write the normalised year-to-date figures and the quarantined export lines."""
    run_concurrently(
        close.spark,
        partial(close.publish, "normalize_exports", out),
        partial(quarantine_export_lines, close, out),
    )


def write_group_figures(close: Close, out: Output) -> None:
    """Write the monthly group figures and their control totals per scope and month."""
    figures = close.publish("monthly_group_figures", out)
    out.report(
        "group_figure_totals",
        quality.balance_totals(figures, ["scope", "period"], "amount_eur"),
    )


def write_monthly_packages(close: Close, out: Output) -> None:
    """Write the monthly packages and their control totals per month."""
    packages = close.publish("monthly_packages", out)
    out.report(
        "package_totals", quality.balance_totals(packages, ["period"], "amount_lc")
    )


def write_mapped_journals(close: Close, out: Output) -> None:
    """Write the mapped journal lines, including all journal fields, and the quarantined lines."""
    run_concurrently(
        close.spark,
        partial(close.publish, "mapped_journals", out),
        partial(quarantine_journal_lines, close, out),
    )


def write_unit_ledger(close: Close, out: Output) -> None:
    """Write the unit ledger and the null counts of its key columns."""
    _publish_with_null_counts(close, out, "unit_ledger", LEDGER_KEY)


def write_flow_translated_ledger(close: Close, out: Output) -> None:
    """Write the ledger translated by flow and the null counts of its key columns."""
    _publish_with_null_counts(
        close, out, "flow_translated_ledger", [*LEDGER_KEY, "currency"]
    )


def write_revalued_ledger(close: Close, out: Output) -> None:
    """Write the revalued ledger, and report the null keys and missing rates that are no longer visible in it."""

    def write_reports() -> None:
        summary = checkpoint(summarize_translated_ledger(close))
        out.report(
            "consolidation_nulls",
            consolidation_null_profile(summary, close.group_figures_with_currency),
        )
        out.report("missing_rates", missing_rate_exposure(summary))

    run_concurrently(
        close.spark, partial(close.publish, "revalued_ledger", out), write_reports
    )


def write_lite_ledger(close: Close, out: Output) -> None:
    """Write the lite ledger and the list of profit centres."""
    write_profit_centers(close.publish("lite_ledger", out), out)


def write_check_tables(close: Close, out: Output) -> DataFrame:
    """Write the check tables for the lite ledger and return the monthly totals of the zero checks."""
    return write_checks_of(close.lite_ledger, close.rules, out)


def write_checks_of(lite: DataFrame, rules: Rules, out: Output) -> DataFrame:
    """Write 17 tables under ``checks/``: full results and breaches per zero check, and violations per sign rule."""
    totals, sign_violations = run_concurrently(
        out.spark,
        lambda: checkpoint(checks.run_zero_checks(lite, rules)),
        lambda: checkpoint(checks.check_fixed_asset_signs(lite).hint("rebalance")),
    )
    tables = {
        name: sign_violations.filter(col("rule_name") == name)
        for name in checks.SIGN_RULES
    }
    for check in checks.standard_checks(rules):
        tables[check.name] = totals.filter(col("check_name") == check.name)
        tables[f"{check.name}_breaches"] = tables[check.name].filter("breach")
    run_concurrently(
        out.spark,
        *(
            partial(out.report, f"checks/{name}", table)
            for name, table in tables.items()
        ),
    )
    return totals


def _publish_with_null_counts(
    close: Close, out: Output, name: str, key_columns: Sequence[str]
) -> None:
    out.report(
        f"{name}_nulls", quality.null_profile(close.publish(name, out), key_columns)
    )
