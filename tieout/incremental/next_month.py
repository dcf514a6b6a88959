"""Close one month at a time without rewriting previously closed months."""

from __future__ import annotations

from datetime import date
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tieout.functions.paths import export_period
from tieout.operators.ledger import lite_ledger
from tieout.operators.periods import Cutoffs, previous_month
from tieout.plans.close import Close, CloseOptions
from tieout.schemas import PUBLISHED_TABLES
from tieout.sources.store import TableChange, VersionedStore, TableSpec


class ClosedMonthStore:
    """Stores the lite ledger for closed months, partitioned by period."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.store = VersionedStore(
            spark,
            folder,
            lite_ledger=TableSpec(PUBLISHED_TABLES["lite_ledger"], "period"),
        )

    def read(self) -> DataFrame:
        """Return the lite ledger for all closed months."""
        return self.store.read("lite_ledger")

    def close_month(self, close: Close, month: date | None = None) -> None:
        """Add or overwrite one month's partition, by default the latest month with group figures.

        If the previous month is not stored, missing earlier months are backfilled first. Otherwise only the target
        month's year is computed. The tasks that aggregate the ledger also write it, avoiding an extra shuffle.
        """
        month, year_close = (
            (month.replace(day=1), close.of_years([month.year]))
            if month
            else _get_latest_month_close(close)
        )
        if month is None:
            return
        period = col("period")
        closed_periods = list(
            map(date.fromisoformat, self.store.partitions("lite_ledger"))
        )
        if previous_month(month) not in closed_periods:
            backfill_rows = close.lite_ledger.filter(
                (period < month) & ~period.isin(closed_periods)
            )
            self.store.commit(lite_ledger=TableChange(backfill_rows, regroup=False))
        month_rows = year_close.eur_rows(months=[month.month]).filter(period == month)
        self.store.commit(
            lite_ledger=TableChange(
                lite_ledger(month_rows), replacing=[str(month)], regroup=False
            )
        )


def _get_latest_month_close(close: Close) -> tuple[date | None, Close]:
    """Return the latest month with group figures and the close for its year, or ``(None, close)`` if there is none."""
    export_periods = (
        close.input("export_lines")
        .select("file_path")
        .distinct()
        .select(export_period("file_path").alias("period"))
    )
    for year in reversed(
        Cutoffs.of(export_periods.union(close.converted_lines.select("period"))).by_year
    ):
        year_close = close.of_years([year])
        if month := year_close.monthly_group_figures.agg(F.max("period")).first()[0]:
            return month, year_close
    return None, close


def close_next_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    month: date | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Add one month, including its revaluation of earlier months, to the stored lite ledger and return the ledger."""
    month_store = ClosedMonthStore(spark, out_dir)
    month_store.close_month(Close(spark, data_dir, **options), month)
    return month_store.read()
