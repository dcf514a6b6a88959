"""Document-level upserts for journal lines: a resent document fully replaces its earlier version."""

from __future__ import annotations

from collections.abc import Collection
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, year

from tieout.operators.journals import filter_document_lines
from tieout.operators.lookup import Lookup
from tieout.operators.periods import checkpoint_with_cutoffs
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import checkpoint
from tieout.schemas import DOCUMENT_KEY, LINE_IDENTITY_COLUMNS, schema_of
from tieout.sources.store import TableChange, VersionedStore, TableSpec

_LINES_SCHEMA = schema_of(
    "line_id",
    "file_path",
    "received_at",
    "unit",
    "period",
    "document_number",
    "gl_account",
    "amount_lc",
)


class DocumentTable:
    """Stores the lines of each document's latest delivery. Merges are idempotent and independent of batch order.

    A delivery is the set of a document's lines that share ``received_at`` and ``file_path``; the greatest such pair
    is the latest. Lines without a unit or document number do not belong to a document and are always kept.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.store = VersionedStore(
            spark, folder, lines=TableSpec(_LINES_SCHEMA, "period")
        )

    def read(self) -> DataFrame:
        """Return the current journal lines."""
        return self.store.read("lines")

    def merge(self, journal_lines: DataFrame, batch_id: str | None = None) -> None:
        """Upsert parsed journal lines by document.

        A ``batch_id`` that was already applied is skipped, so a restart resumes where it stopped. Only documents in
        the batch are compared, and only partitions that contain superseded lines are rewritten.
        """
        if batch_id is not None and self.store.has_applied(batch_id):
            return
        incoming, cutoffs = checkpoint_with_cutoffs(
            journal_lines.select(*_LINES_SCHEMA.names)
        )
        existing = self._related_to(incoming, cutoffs.by_year)

        # Only resent documents need conflict resolution, and they are rare, so the lookup stays small.
        delivery = struct("received_at", "file_path")
        by_document = filter_document_lines(existing.unionByName(incoming)).groupBy(
            *DOCUMENT_KEY
        )
        resent_documents = Lookup.of(
            by_document.agg(
                F.min(delivery).alias("earliest"), F.max(delivery).alias("latest")
            )
            .filter("earliest != latest")
            .selectExpr(
                *DOCUMENT_KEY,
                "latest.received_at AS latest_at",
                "latest.file_path AS latest_file",
            )
        )
        stale_partitions = self.store.partitions_of(
            "lines", _mark_superseded(existing, resent_documents).filter("superseded")
        )
        new_lines = incoming.join(existing, list(LINE_IDENTITY_COLUMNS), "left_anti")
        current_lines = _mark_superseded(
            self.store.read("lines", stale_partitions).unionByName(new_lines),
            resent_documents,
        ).filter("NOT superseded")
        self.store.commit(
            batch_id, lines=TableChange(current_lines, replacing=stale_partitions)
        )

    def _related_to(self, incoming: DataFrame, years: Collection[int]) -> DataFrame:
        """Return stored lines that the batch may duplicate or supersede. Hash collisions may add false positives."""
        periods = [
            period
            for period in self.store.partitions("lines")
            if int(period[:4]) in years
        ]
        stored = self.store.read("lines", periods)
        if not periods:
            return stored
        fallback_key_sql = "if(unit IS NULL OR document_number IS NULL, line_id, NULL)"
        key_hash = expr(
            f"xxhash64(unit, year(period), document_number, {fallback_key_sql})"
        )
        incoming_hashes = Lookup.of(
            incoming.select(key_hash.alias("subject")).distinct()
        )
        return checkpoint(incoming_hashes.matching(stored, {"subject": key_hash}))


def merge_journal_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Upsert the journal lines from an input folder into the document table and return the updated table."""
    table = DocumentTable(spark, out_dir)
    table.merge(Close(spark, data_dir, **options).journal_lines)
    return table.read()


def _mark_superseded(lines: DataFrame, resent_documents: Lookup) -> DataFrame:
    join_keys = {
        "unit": "unit",
        "fiscal_year": year("period"),
        "document_number": "document_number",
    }
    superseded_sql = "latest_at IS NOT NULL AND (received_at != latest_at OR file_path != latest_file)"
    return resent_documents.attach(
        lines, join_keys, "latest_at", "latest_file"
    ).withColumn("superseded", expr(superseded_sql))
