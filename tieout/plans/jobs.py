"""Standalone jobs for each stage of the close.

Each writes to ``out_dir``, by default a new directory on shared storage, and returns the main columns of its output.
Chain jobs by passing one job's ``out_dir`` to the next as ``stages_dir``; missing upstream tables are computed.
"""

from __future__ import annotations

from functools import partial
from typing import Literal, Unpack

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.quality import SCOPE_LOOKUPS
from tieout.plans import stages
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import run_concurrently
from tieout.schemas import (
    FLOW_LEDGER_COLUMNS,
    MAPPED_JOURNAL_COLUMNS,
    REVALUED_LEDGER_COLUMNS,
    UNIT_LEDGER_COLUMNS,
)
from tieout.sources.sinks import Output


def normalize_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Convert raw consolidation exports to signed year-to-date figures with a recomputed third-party row."""
    close = Close(spark, data_dir, **options)
    stages.write_normalized_exports(close, Output(spark, out_dir))
    return close.normalize_exports


def monthly_group_figures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Convert year-to-date exports to monthly EUR movements per sub-group, with the bridge to the whole group.

    Reports scopes with a missing monthly file. With ``strict``, a missing file fails the job before any figures are
    written.
    """
    close = Close(spark, data_dir, **options)
    out = Output(spark, out_dir)
    check_files = partial(
        stages.report_missing_files,
        close,
        out,
        "missing_exports",
        ["export_lines"],
        strict=strict,
    )
    write_figures = partial(stages.write_group_figures, close, out)
    if strict:
        check_files()
        write_figures()
    else:
        run_concurrently(spark, write_figures, check_files)
    return close.monthly_group_figures


def monthly_packages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Convert the units' year-to-date packages to monthly local-currency movements with their scope.

    Covers months through ``last_month``, by default each year's latest package, and reports months without a package.
    """
    close = Close(spark, data_dir, **options)
    _run_packages(close, Output(spark, out_dir))
    return close.monthly_packages


def mapped_journals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Map ERP journal lines to group account, flow, partner, scope and unit attributes."""
    close = Close(spark, data_dir, **options)
    _run_journals(close, Output(spark, out_dir))
    return close.mapped_journals.select(*MAPPED_JOURNAL_COLUMNS)


def unit_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    mode: Literal["both", "packages", "journals"] = "both",
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Reconcile the journals to the reported packages, adding a ledger row for each difference.

    The modes ``packages`` and ``journals`` prepare only that dataset, and return it instead of the ledger.
    """
    close = Close(spark, data_dir, **options)
    out = Output(spark, out_dir)
    if mode == "packages":
        _run_packages(close, out)
        return close.monthly_packages
    if mode == "journals":
        _run_journals(close, out)
        return close.mapped_journals.select(*MAPPED_JOURNAL_COLUMNS)
    if mode != "both":
        raise ValueError(f"mode must be 'both', 'packages' or 'journals', not {mode!r}")
    run_concurrently(
        spark, partial(_run_journals, close, out), partial(_run_packages, close, out)
    )
    stages.write_unit_ledger(close, out)
    return close.unit_ledger.select(*UNIT_LEDGER_COLUMNS)


def revalued_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Build the EUR ledger that reconciles to the group figures.

    It contains journals, package differences, consolidation differences and FX revaluations.
    """
    close = Close(spark, data_dir, **options)
    out = Output(spark, out_dir)
    stages.publish_missing_tables(close, out, "unit_ledger", "monthly_group_figures")
    stages.write_revalued_ledger(close, out)
    return close.revalued_ledger.select(*REVALUED_LEDGER_COLUMNS)


def flow_translated_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Build the ledger variant that is translated by flow and reconciled in both currencies, without revaluation."""
    close = Close(spark, data_dir, **options)
    out = Output(spark, out_dir)
    stages.publish_missing_tables(close, out, "unit_ledger", "monthly_group_figures")
    stages.write_flow_translated_ledger(close, out)
    return close.flow_translated_ledger.select(*FLOW_LEDGER_COLUMNS)


def lite_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Publish the revalued ledger without document detail, for use by reports and checks.

    The much larger full ledger is not materialised.
    """
    close = Close(spark, data_dir, **options)
    stages.write_lite_ledger(close, Output(spark, out_dir))
    return close.lite_ledger


def run_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Run the accounting checks on the lite ledger, publish their tables and return the monthly totals."""
    close = Close(spark, data_dir, **options)
    out = Output(spark, out_dir)
    stages.publish_missing_tables(close, out, "lite_ledger")
    return stages.write_check_tables(close, out)


def profit_center_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """List the profit centres that each unit uses in the final ledger, and write the list as CSV."""
    return stages.write_profit_centers(
        Close(spark, data_dir, **options).eur_rows(), Output(spark, out_dir)
    )


def _run_packages(close: Close, out: Output) -> None:
    run_concurrently(
        close.spark,
        partial(stages.write_monthly_packages, close, out),
        partial(
            stages.report_missing_files,
            close,
            out,
            "missing_packages",
            ["package_lines"],
        ),
    )


def _run_journals(close: Close, out: Output) -> None:
    run_concurrently(
        close.spark,
        partial(stages.write_mapped_journals, close, out),
        partial(
            stages.report_rejected_keys, close, out, [*SCOPE_LOOKUPS, "account_map"]
        ),
    )
