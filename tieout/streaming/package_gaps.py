"""Incrementally reconcile packages against streaming journal lines and track the open gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by
from pyspark.sql.streaming import DataStreamWriter

from tieout.operators.frames import conform_output, union_ledgers
from tieout.operators.journals import classify_journals, conform_journals
from tieout.operators.scopes import attach_scope
from tieout.plans.close import Close
from tieout.schemas import LEDGER_KEY, MONEY, schema_of
from tieout.sources.store import TableChange, VersionedStore, TableSpec
from tieout.streaming.base import StreamingJob, idempotent_store_writer

_AMOUNT_TYPES = dict.fromkeys(("package_lc", "journal_lc", "difference_lc"), MONEY)
_PACKAGES_SCHEMA = schema_of(*LEDGER_KEY, "package_lc", **_AMOUNT_TYPES)
_TOTALS_SCHEMA = schema_of(*LEDGER_KEY, "journal_lc", "n_lines", **_AMOUNT_TYPES)
_GAPS_SCHEMA = schema_of(
    *LEDGER_KEY, "package_lc", "journal_lc", "n_lines", "difference_lc", **_AMOUNT_TYPES
)


class PackageGapStream(StreamingJob):
    """Maintains one row per ledger key whose journal total differs from its package amount.

    The packages of ``close`` are snapshotted on the first start, and each begins as an open gap. Running journal
    totals are held in streaming state. Each micro-batch appends only the totals it updated; the store drops superseded
    totals during compaction, and reads select the latest total per key.
    """

    table = "journal_lines"

    def __init__(self, close: Close, folder: str | None = None) -> None:
        self._close = close
        totals_spec = TableSpec(
            _TOTALS_SCHEMA,
            "period",
            condense=lambda df: df.groupBy(*LEDGER_KEY).agg(*_latest_total_aggs()),
        )
        self.store = VersionedStore(
            close.spark,
            folder,
            packages=TableSpec(_PACKAGES_SCHEMA, "period"),
            totals=totals_spec,
        )
        super().__init__(close.spark, self.store.folder)

    def read(self) -> DataFrame:
        combined = union_ledgers(self.store.read("packages"), self.store.read("totals"))
        latest = (
            combined.groupBy(*LEDGER_KEY)
            .agg(F.sum("package_lc").alias("package_lc"), *_latest_total_aggs())
            .fillna(0)
        )
        gaps = latest.withColumn(
            "difference_lc", expr("package_lc - journal_lc")
        ).filter("difference_lc != 0")
        return conform_output(gaps, _GAPS_SCHEMA)

    def _sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        account_map, scopes = self._close.build("account_map", "scopes")
        if self.store.version == 0:
            packages = self._close.monthly_packages.withColumnRenamed(
                "amount_lc", "package_lc"
            )
            self.store.commit(packages=TableChange(packages))
        rules = self._close.rules
        totals = (
            attach_scope(
                classify_journals(conform_journals(lines), account_map, rules),
                scopes,
                rules,
            )
            .groupBy(*LEDGER_KEY)
            .agg(F.sum("amount_lc").alias("journal_lc"), count("*").alias("n_lines"))
        )
        writer = idempotent_store_writer(
            totals, self.store, lambda batch: {"totals": TableChange(batch)}
        )
        return {"gaps": writer.outputMode("update")}


def _latest_total_aggs() -> list[Column]:
    """Return aggregates that select each key's latest total. Lines are append-only, so it has the most lines."""
    return [
        max_by("journal_lc", "n_lines").alias("journal_lc"),
        F.max("n_lines").alias("n_lines"),
    ]
