"""Data quality controls on input deliveries, to be reviewed before the close starts."""

from __future__ import annotations

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.operators import quality
from tieout.operators.frames import union_ledgers
from tieout.plans import stages
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import run_concurrently
from tieout.sources.sinks import Output


def period_coverage(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Report the covered months, latest month and missing months for each delivery."""
    close = Close(spark, data_dir, **options)
    return quality.period_coverage(
        close.delivered_files(quality.MONTHLY_DELIVERIES), close.rules, close.last_month
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed journal and export lines in full and return each with its rejection reason."""
    close = Close(spark, data_dir)
    writer = Output(spark, out_dir)
    journals, exports = run_concurrently(
        spark,
        partial(stages.quarantine_journal_lines, close, writer),
        partial(stages.quarantine_export_lines, close, writer),
    )
    rejected = union_ledgers(
        journals.withColumn("input_name", lit("journals")),
        exports.withColumn("input_name", lit("exports")),
    )
    return rejected.select("input_name", "file_path", "line_id", "reason", "raw_value")


def lookup_conflicts(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Find duplicate lookup keys, which would fan out ledger rows in a plain join."""
    close = Close(spark, data_dir, **options)
    return quality.find_lookup_conflicts(close.inputs(quality.ALL_LOOKUPS), close.rules)


def balance_totals(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Compute control totals for exports, packages and journals per scope and month.

    Amounts in different currencies are summed without translation.
    """
    close = Close(spark, data_dir, **options)
    exports, packages, journals = close.build(
        "monthly_group_figures", "monthly_packages", "scoped_journals"
    )
    views = union_ledgers(
        exports.selectExpr(
            "'exports' AS view_name", "scope", "period", "amount_eur AS amount"
        ),
        packages.selectExpr(
            "'packages' AS view_name", "scope", "period", "amount_lc AS amount"
        ),
        journals.selectExpr(
            "'journals' AS view_name", "scope", "period", "amount_lc AS amount"
        ),
    )
    return quality.balance_totals(views, ["view_name", "scope", "period"], "amount")
