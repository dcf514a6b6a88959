"""Restate the package differences of closed months for late-arriving journal lines."""

from __future__ import annotations

from datetime import date
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import IntegerType, LongType

from tieout.functions.amounts import coalesce_zero
from tieout.operators.frames import union_ledgers
from tieout.operators.journals import is_late
from tieout.operators.periods import filter_through_month
from tieout.operators.reconcile import package_differences
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import checkpoint
from tieout.schemas import LEDGER_KEY, LINE_IDENTITY_COLUMNS, MONEY, schema_of
from tieout.sources.store import TableChange, VersionedStore, TableSpec

_AUDIT_TRAIL_SCHEMA = schema_of(
    "restatement_no",
    *LEDGER_KEY,
    "n_late",
    "late_lc",
    "before_lc",
    "after_lc",
    "change_type",
    restatement_no=IntegerType(),
    n_late=LongType(),
    late_lc=MONEY,
    before_lc=MONEY,
    after_lc=MONEY,
)


class PackageDifferenceStore:
    """Stores package differences, the late lines applied to them since the close, and an audit trail of changes."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.store = VersionedStore(
            spark,
            folder,
            differences=TableSpec(schema_of(*LEDGER_KEY, "amount_lc"), "period"),
            applied_lines=TableSpec(schema_of(*LINE_IDENTITY_COLUMNS)),
            audit_trail=TableSpec(_AUDIT_TRAIL_SCHEMA),
        )

    def read(self) -> DataFrame:
        """Return the current package differences."""
        return self.store.read("differences")

    def audit_trail(self) -> DataFrame:
        """Return every change with its before and after amounts and its restatement number."""
        return self.store.read("audit_trail")

    def add_months(self, differences: DataFrame) -> None:
        """Append the differences as of the close, skipping months that are already stored."""
        stored_periods = list(
            map(date.fromisoformat, self.store.partitions("differences"))
        )
        self.store.commit(
            differences=TableChange(
                differences.filter(~col("period").isin(stored_periods))
            )
        )

    def restate(self, late_lines: DataFrame) -> None:
        """Subtract mapped late lines from the differences by ledger key, skipping lines that were already applied."""
        applied_lines = self.store.read("applied_lines")
        incoming = late_lines.select(*LINE_IDENTITY_COLUMNS, *LEDGER_KEY, "amount_lc")
        new_lines = checkpoint(
            incoming.join(applied_lines, list(LINE_IDENTITY_COLUMNS), "left_anti")
        )
        periods = self.store.partitions_of("differences", new_lines)
        if not periods:
            return
        combined = union_ledgers(
            self.store.read("differences", periods),
            new_lines.withColumnRenamed("amount_lc", "late_lc"),
        )
        totals = combined.groupBy(*LEDGER_KEY).agg(
            count("line_id").alias("n_late"),
            F.sum("late_lc").alias("late_lc"),
            F.sum("amount_lc").alias("before_lc"),
        )
        merged = checkpoint(
            totals.withColumn(
                "after_lc", coalesce_zero("before_lc") - coalesce_zero("late_lc")
            )
        )
        changes = merged.filter("n_late > 0").withColumns(
            {
                "restatement_no": lit(self.store.version),
                "change_type": expr("if(before_lc IS NULL, 'insert', 'update')"),
            }
        )
        self.store.commit(
            differences=TableChange(
                merged.withColumnRenamed("after_lc", "amount_lc"), replacing=periods
            ),
            applied_lines=TableChange(new_lines),
            audit_trail=TableChange(changes),
        )


def late_posting_restatement(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Apply late-arriving journal lines to the stored package differences and return the audit trail.

    Each month is first loaded with the differences computed from its on-time lines. After that, only lines that
    arrived after its close update it. Set ``month`` to the last closed month to exclude months that are still open.
    """
    close = Close(spark, data_dir, **options)
    difference_store = PackageDifferenceStore(spark, out_dir)
    *source_dfs, scopes = close.build("package_movements", "scoped_journals", "scopes")
    packages, journals = (filter_through_month(df, month) for df in source_dfs)
    difference_store.add_months(
        package_differences(
            packages, journals.filter(~is_late(close.rules)), scopes, close.rules
        )
    )
    difference_store.restate(journals.filter(is_late(close.rules)))
    return difference_store.audit_trail().drop("restatement_no")
