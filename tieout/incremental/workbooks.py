"""Incremental, exactly-once ingestion of journal workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by
from pyspark.sql.types import IntegerType, StringType

from tieout.operators.lookup import Lookup
from tieout.operators.manifest import find_unconverted_workbooks
from tieout.plans.files import list_journal_files
from tieout.runtime import checkpoint
from tieout.schemas import JOURNAL_HEADERS, schema_of
from tieout.sources.delivery import Delivery, among
from tieout.sources.store import TableChange, VersionedStore, TableSpec
from tieout.sources.workbooks import extract_journal_fields, scan_journal_sheets

_LINES_SCHEMA = schema_of(
    "file_path",
    "row_no",
    *JOURNAL_HEADERS,
    row_no=IntegerType(),
    **dict.fromkeys(JOURNAL_HEADERS, StringType()),
)
_PROCESSED_FILES_SCHEMA = schema_of(
    "file_path", "modified_at", "run_no", "n_lines", "status", run_no=IntegerType()
)
_QUARANTINE_SCHEMA = schema_of("file_path", "modified_at", "file_bytes", "problem")


class WorkbookLoader:
    """Maintains the loaded journal lines, a log of processed files and a quarantine table of rejected workbooks.

    All three are committed atomically, so a failed run never leaves a file partly loaded or logged without its lines.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.store = VersionedStore(
            spark,
            folder,
            lines=TableSpec(_LINES_SCHEMA),
            handled=TableSpec(_PROCESSED_FILES_SCHEMA),
            quarantine=TableSpec(_QUARANTINE_SCHEMA),
        )

    def handled(self) -> DataFrame:
        """Return each processed workbook's first run, and its latest line count and status (loaded or rejected)."""
        attempts = self.store.read("handled").groupBy("file_path")
        latest_values = (
            max_by(name, "run_no").alias(name) for name in ("n_lines", "status")
        )
        return attempts.agg(F.min("run_no").alias("first_run"), *latest_values)

    def run(self, workbooks: DataFrame, csv_files: DataFrame) -> None:
        """Load the workbooks without a matching CSV file that are new or have been modified since being rejected.

        Selection uses only the path and modification time. Other workbooks are not parsed, and older ones are not read.
        """
        attempts = self.store.read("handled").selectExpr(
            "file_path AS tried", "modified_at AS tried_at", "status"
        )
        is_processed = expr(
            "file_path = tried AND (status = 'loaded' OR modified_at = tried_at)"
        )
        candidate_files = find_unconverted_workbooks(
            workbooks.select("file_path", "modified_at"), csv_files
        )
        pending_files = Lookup.of(
            candidate_files.join(attempts, is_processed, "left_anti")
        )
        if pending_files.rows.isEmpty():
            self.store.commit()
            return
        sheet_rows = checkpoint(scan_journal_sheets(among(pending_files)(workbooks)))
        file_stats = sheet_rows.groupBy("file_path").agg(
            count("row_no").alias("n_lines"), count("problem").alias("problems")
        )
        processed_files = pending_files.rows.join(
            file_stats, "file_path", "left"
        ).fillna(0)
        audit_columns = {
            "run_no": lit(self.store.version + 1),
            "status": expr("if(problems > 0, 'rejected', 'loaded')"),
        }
        rejected_files = Lookup.of(
            sheet_rows.filter("problem IS NOT NULL").select(
                "file_path", "modified_at", "problem"
            )
        )
        self.store.commit(
            lines=TableChange(extract_journal_fields(sheet_rows)),
            handled=TableChange(processed_files.withColumns(audit_columns)),
            quarantine=TableChange(
                rejected_files.attach(
                    among(rejected_files)(workbooks), ["file_path"], "problem"
                )
            ),
        )


def load_new_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load pending journal workbooks and return the status of every workbook processed so far."""
    loader = WorkbookLoader(spark, out_dir)
    loader.run(*list_journal_files(Delivery(spark, data_dir)))
    return loader.handled()
