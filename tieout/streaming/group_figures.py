"""Incrementally update the monthly group figures from year-to-date exports, which may arrive out of order."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tieout.operators import exports
from tieout.operators.frames import sum_by
from tieout.operators.periods import Cutoffs
from tieout.plans.close import Close
from tieout.runtime import checkpoint
from tieout.schemas import INPUT_TABLES, MONEY, schema_of
from tieout.sources.store import TableChange, VersionedStore, TableSpec
from tieout.streaming.base import StreamingJob, idempotent_store_writer

_YTD_KEY = ("basis", *exports.FIGURE_KEY)


class GroupFigureStream(StreamingJob):
    """Maintains the monthly figures of the sub-groups and the bridge, and quarantines malformed lines.

    Each micro-batch appends its unrounded year-to-date sums to the ``ytd`` table. The affected months are then
    recomputed from that table, so only final totals are rounded and figures that become zero are removed.
    """

    table = "export_lines"

    def __init__(self, close: Close, folder: str | None = None) -> None:
        self._rules = close.rules
        self.store = VersionedStore(
            close.spark,
            folder,
            ytd=TableSpec(schema_of(*_YTD_KEY, "amount"), "period"),
            figures=TableSpec(
                schema_of(*exports.FIGURE_KEY, "amount_eur", amount_eur=MONEY), "period"
            ),
            quarantine=TableSpec(
                schema_of(*INPUT_TABLES["export_lines"].names, "reason", "raw_value")
            ),
        )
        super().__init__(close.spark, self.store.folder)

    def read(self) -> DataFrame:
        return self.store.read("figures")

    def _sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {"figures": idempotent_store_writer(lines, self.store, self._changes)}

    def _changes(self, lines: DataFrame) -> dict[str, TableChange]:
        amounts = exports.normalize_export_rows(
            exports.parse_export_lines(lines), self._rules
        )
        batch_ytd = checkpoint(
            sum_by(
                exports.filter_reported_group_rows(amounts, self._rules),
                _YTD_KEY,
                amount=MONEY,
            )
        )
        stored_periods = self.store.partitions("ytd")
        batch_periods = self.store.partitions_of("ytd", batch_ytd)
        cutoffs = Cutoffs([*stored_periods, *batch_periods])
        # When a year's cutoff advances, recompute the month after the old cutoff to reverse keys that are now missing.
        superseded_cutoffs = set(Cutoffs(stored_periods).by_year.values()) - set(
            cutoffs.by_year.values()
        )
        affected_periods = {
            *batch_periods,
            *_shift_periods([*batch_periods, *superseded_cutoffs], 1),
        }
        ytd = self.store.read(
            "ytd", affected_periods | _shift_periods(affected_periods, -1)
        ).unionByName(batch_ytd)
        figures = exports.monthly_group_figures(ytd, self._rules, cutoffs)
        return {
            "ytd": TableChange(batch_ytd),
            "figures": TableChange(
                figures.filter(
                    col("period").isin(*map(date.fromisoformat, affected_periods))
                ),
                affected_periods,
            ),
            "quarantine": TableChange(exports.unreadable_export_lines(lines)),
        }


def _shift_periods(periods: Iterable[str], months: int) -> set[str]:
    """Shift each period by ``months``, dropping any that would cross a year boundary."""
    dates = map(date.fromisoformat, periods)
    return {
        str(day.replace(month=day.month + months))
        for day in dates
        if 1 <= day.month + months <= 12
    }
