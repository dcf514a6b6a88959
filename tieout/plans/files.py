"""Jobs that ingest delivered CSV files and workbooks. Unreadable files are reported and never fail the job."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, md5

from tieout.functions.paths import relative_path, folder_period
from tieout.operators import exports, journals, manifest
from tieout.operators.frames import union_ledgers
from tieout.operators.lookup import Lookup
from tieout.plans.close import Close, CloseOptions
from tieout.rules import DEFAULT_RULES, Rules
from tieout.runtime import checkpoint, run_concurrently
from tieout.schemas import JOURNAL_HEADERS, LEDGER_KEY
from tieout.sources import layouts, workbooks
from tieout.sources.delimited import file_problems
from tieout.sources.delivery import CONVERTED_PATHS, CONVERTED_TREE, Delivery
from tieout.sources.sinks import Output


def scan_raw_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the raw export files, which vary in encoding and delimiter, skipping already converted files."""
    records = layouts.read_export_files(Delivery(spark, data_dir).text_files("exports"))
    Output(spark, out_dir).report("skipped_export_files", file_problems(records))
    return layouts.extract_raw_export_lines(records).drop("modified_at")


def scan_package_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the package files in each monthly directory, and report those that are misfiled or unreadable."""
    records = layouts.read_package_files(
        Delivery(spark, data_dir).text_files("packages")
    )
    return _report_skipped_and_get_lines(
        records, Output(spark, out_dir), "skipped_package_files"
    )


def scan_scope_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the monthly scope files in either supported encoding, deriving the month from the file path."""
    records = layouts.read_scope_files(Delivery(spark, data_dir).text_files("scopes"))
    return _report_skipped_and_get_lines(
        records, Output(spark, out_dir), "skipped_scope_files"
    )


def scan_journal_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the journal CSV files into a common schema, handling reordered and missing columns."""
    records = layouts.read_journal_files(
        Delivery(spark, data_dir).text_files("journals")
    )
    return _report_skipped_and_get_lines(
        records, Output(spark, out_dir), "skipped_journal_files"
    )


def scan_journal_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the journal workbooks into one table, and report those that are corrupt or lack a required column."""
    workbook_files, _ = list_journal_files(Delivery(spark, data_dir))
    sheet_rows = checkpoint(workbooks.scan_journal_sheets(workbook_files))
    Output(spark, out_dir).report(
        "skipped_journal_workbooks", file_problems(sheet_rows)
    )
    return workbooks.extract_journal_fields(sheet_rows).drop("modified_at")


def scan_lookup_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheets: workbooks.LookupSheets = workbooks.DEFAULT_SHEETS,
) -> DataFrame:
    """Read the lookup workbooks (account map, rates, extra units, company currencies) into one row per cell."""
    sheet_rows = checkpoint(
        workbooks.scan_lookup_sheets(
            Delivery(spark, data_dir).workbooks("lookups"), sheets
        )
    )
    Output(spark, out_dir).report("skipped_lookup_workbooks", file_problems(sheet_rows))
    return sheet_rows.select(
        "file_path",
        "sheet_name",
        "row_no",
        explode("cells").alias("column_name", "cell_value"),
    )


def manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the journal workbooks without a CSV file, and the CSV files without a workbook."""
    return manifest.manifest_diff(*list_journal_files(Delivery(spark, data_dir)))


def convert_export_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Convert each raw export file, and read the results back together with previously converted files.

    Writes the figures as CSV to ``converted_exports/month=.../basis=.../file_key=...`` and the key-to-path mapping to
    ``converted_export_paths``, so ``out_dir`` is itself a valid export delivery. The input is not modified, and
    converted files pass through unchanged, so no figure is ever scaled or negated twice.
    """
    out = Output(spark, out_dir)
    path = relative_path("exports")
    records = layouts.read_export_files(Delivery(spark, data_dir).text_files("exports"))
    raw_lines = layouts.extract_raw_export_lines(records)
    normalized = exports.normalize_exports(
        exports.parse_export_lines(raw_lines, path), rules, per_file=True
    )
    partition_cols = {
        "month": folder_period(path),
        "basis": col("basis"),
        "file_key": md5("file_path"),
    }
    figures = union_ledgers(
        normalized, layouts.extract_converted_export_lines(records)
    ).withColumns(partition_cols)
    headers = layouts.CONVERTED_EXPORT_HEADERS
    file_keys = (
        records.select("file_path")
        .distinct()
        .withColumn("file_key", partition_cols["file_key"])
    )
    written_df, paths_df, *_ = run_concurrently(
        spark,
        lambda: out.write_csv(
            CONVERTED_TREE,
            figures.hint("rebalance", *partition_cols),
            headers,
            list(partition_cols),
        ),
        lambda: out.report(CONVERTED_PATHS, file_keys),
        lambda: out.report("skipped_export_files", file_problems(records)),
        lambda: out.report(
            "rejected_export_lines", exports.unreadable_export_lines(raw_lines, path)
        ),
    )
    joined_df = Lookup.of(paths_df).attach(written_df, ["file_key"], "file_path")
    return joined_df.select(
        "file_path", "basis", *exports.FIGURE_KEY, "scenario", "amount"
    )


def map_journal_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Convert the workbooks that have no CSV file yet, and map the lines of all journal files to group dimensions.

    Writes the converted lines as CSV and the mapped lines partitioned by period. Also reports skipped files, rejected
    lines and files that remain unmatched.
    """
    close = Close(spark, data_dir, **options)
    out = Output(spark, out_dir)
    workbook_files, csv_files = list_journal_files(Delivery(spark, data_dir))
    sheet_rows, records, account_map, scopes = run_concurrently(
        spark,
        lambda: checkpoint(
            workbooks.scan_journal_sheets(
                manifest.find_unconverted_workbooks(workbook_files, csv_files)
            )
        ),
        lambda: layouts.read_journal_files(csv_files),
        lambda: close.account_map,
        lambda: close.scopes,
    )
    sheet_lines = workbooks.extract_journal_fields(sheet_rows)
    lines = union_ledgers(layouts.filter_readable_records(records), sheet_lines)
    path = relative_path("journals")
    mapped = journals.mapped_journals(
        journals.conform_journals(lines, path), account_map, scopes, close.rules
    )
    failed = file_problems(sheet_rows)
    converted = csv_files.select("file_path").union(
        workbook_files.select("file_path").join(failed, "file_path", "left_anti")
    )
    published, *_ = run_concurrently(
        spark,
        lambda: out.publish("mapped_journals", mapped, shuffled=scopes.shuffles_facts),
        lambda: out.write_csv(
            "converted_workbooks",
            sheet_lines,
            {"file_path": "file_path"} | JOURNAL_HEADERS,
        ),
        lambda: out.report(
            "unmatched_journal_files", manifest.manifest_diff(workbook_files, converted)
        ),
        lambda: out.report(
            "skipped_journal_files", file_problems(records).union(failed)
        ),
        lambda: out.report(
            "rejected_journal_lines", journals.unreadable_journal_lines(lines, path)
        ),
    )
    return published.select(
        "file_path",
        "is_opening",
        *LEDGER_KEY,
        "posting_date",
        "gl_account",
        "amount_lc",
        "currency",
        "partner_method",
        "document_number",
        "line_text",
    )


def list_journal_files(delivery: Delivery) -> tuple[DataFrame, DataFrame]:
    """Return the delivery's journal workbooks and journal CSV files."""
    workbook_files = delivery.workbooks("journals")
    text_files = delivery.text_files("journals")
    return workbooks.filter_journal_workbooks(
        workbook_files
    ), layouts.filter_journal_csv_files(text_files)


def _report_skipped_and_get_lines(
    records: DataFrame, out: Output, report_name: str
) -> DataFrame:
    out.report(report_name, file_problems(records))
    return layouts.filter_readable_records(records).drop("modified_at", "row_no")
