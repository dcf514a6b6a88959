"""Alert on documents duplicated across journal files, which the close would double-count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from tieout.operators.journals import conform_journals, filter_document_lines
from tieout.operators.lookup import Lookup
from tieout.operators.spread import estimate_num_partitions
from tieout.plans.close import Close
from tieout.schemas import DOCUMENT_KEY, MONEY_TOTAL, schema_of
from tieout.sources.store import TableChange, VersionedStore, TableSpec
from tieout.streaming.base import StreamingJob, idempotent_store_writer

_RECEIVED_COLUMNS = ("first_received", "last_received")
_OCCURRENCES_SCHEMA = schema_of(
    *DOCUMENT_KEY,
    "file_path",
    "n_lines",
    "gross_lc",
    *_RECEIVED_COLUMNS,
    "bucket",
    gross_lc=MONEY_TOTAL,
)
_ALERTS_SCHEMA = schema_of(
    *DOCUMENT_KEY,
    "n_files",
    "n_lines",
    *_RECEIVED_COLUMNS,
    "changed",
    "bucket",
    changed=BooleanType(),
)
_BUCKETS_PER_YEAR = 32


class ResentDocumentStream(StreamingJob):
    """Maintains one alert per document found in multiple files; ``changed`` distinguishes corrections from duplicates.

    Duplicates can arrive arbitrarily late, so the full document history is retained. It is stored in an append-only
    table of occurrences per file, which, unlike streaming state, does not have to fit on the executors. Both tables
    are bucketed by fiscal year and unit hash, and a micro-batch reads and rewrites only the buckets containing its
    documents. Small batches select their documents with a broadcast join; large batches avoid the join by recomputing
    all alerts in those buckets.
    """

    table = "journal_lines"

    def __init__(self, close: Close, folder: str | None = None) -> None:
        self.store = VersionedStore(
            close.spark,
            folder,
            sightings=TableSpec(_OCCURRENCES_SCHEMA, "bucket"),
            alerts=TableSpec(_ALERTS_SCHEMA, "bucket"),
        )
        super().__init__(close.spark, self.store.folder)

    def read(self) -> DataFrame:
        return self.store.read("alerts").drop("bucket")

    def _sinks(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        occurrences = filter_document_lines(conform_journals(lines)).selectExpr(
            *DOCUMENT_KEY,
            "file_path",
            "1L AS n_lines",
            "abs(amount_lc) AS gross_lc",
            *(f"received_at AS {name}" for name in _RECEIVED_COLUMNS),
        )
        return {
            "alerts": idempotent_store_writer(occurrences, self.store, self._changes)
        }

    def _changes(self, occurrences: DataFrame) -> dict[str, TableChange]:
        join_keys = list(DOCUMENT_KEY)
        incoming = Lookup.of(_with_bucket(_aggregate_by_file(occurrences)))
        buckets = self.store.partitions_of("sightings", incoming.rows)
        history = self.store.read("sightings", buckets)
        if incoming.fits(join_keys):
            incoming_keys = broadcast(incoming.rows.select(*join_keys))
            unaffected_alerts = self.store.read("alerts", buckets).join(
                incoming_keys, join_keys, "left_anti"
            )
            affected_occurrences = history.join(
                incoming_keys, join_keys, "left_semi"
            ).unionByName(incoming.rows)
            alerts = unaffected_alerts.unionByName(
                _build_alerts(affected_occurrences, incoming.rows.count())
            )
        else:
            affected_occurrences = history.unionByName(incoming.rows)
            alerts = _build_alerts(affected_occurrences, affected_occurrences.count())
        return {
            "sightings": TableChange(incoming.rows),
            "alerts": TableChange(alerts, buckets),
        }


def _build_alerts(occurrences: DataFrame, expected_rows: int) -> DataFrame:
    """Return documents found in multiple files. The per-file and per-document aggregations share one shuffle."""
    repartitioned = occurrences.repartition(
        estimate_num_partitions(occurrences.sparkSession, expected_rows), *DOCUMENT_KEY
    )
    documents = (
        _aggregate_by_file(repartitioned)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            count("*").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            expr(
                "min(n_lines) != max(n_lines) OR min(gross_lc) != max(gross_lc) AS changed"
            ),
        )
    )
    return _with_bucket(documents.filter("n_files > 1"))


def _with_bucket(documents: DataFrame) -> DataFrame:
    return documents.withColumn(
        "bucket",
        expr(f"concat(fiscal_year, '_', pmod(hash(unit), {_BUCKETS_PER_YEAR}))"),
    )


def _aggregate_by_file(occurrences: DataFrame) -> DataFrame:
    """Aggregate to one row per document and file, merging partial totals for files split across micro-batches."""
    return occurrences.groupBy(*DOCUMENT_KEY, "file_path").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("gross_lc").cast(MONEY_TOTAL).alias("gross_lc"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
