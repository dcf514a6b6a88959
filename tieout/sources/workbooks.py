"""Read Excel workbooks into a single DataFrame, parsing each workbook within a Spark task."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.schemas import JOURNAL_HEADERS, REQUIRED_JOURNAL_HEADERS
from tieout.sources import xlsx
from tieout.sources.delivery import JOURNAL_WORKBOOK, spread_files

# Pickle the parser module by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(xlsx)

FIRST_SHEET = None


class LookupSheets(NamedTuple):
    """The name of the sheet that holds each lookup table."""

    account_map: str = "SAP"
    fx_rates: str = "FX"
    extra_units: str = "Units"
    company_currencies: str = "COMPANY"


DEFAULT_SHEETS = LookupSheets()

_SHEET_ROWS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "sheet_name": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.map_(pa.string(), pa.string()),
        "problem": pa.string(),
    }
)
_MODIFIED_AT_FIELD = pa.field("modified_at", pa.int64())
_ROWS_PER_BATCH = 5_000


def scan_workbooks(
    files: DataFrame,
    header_rows: Mapping[str | None, int],
    *,
    required: Collection[str] = (),
    dates: Collection[str] = (),
) -> DataFrame:
    """Parse workbooks into one row per non-empty sheet row, with ``cells`` keyed by header.

    ``header_rows`` maps each sheet to read to its header row number. If any of those sheets is corrupt or lacks a
    ``required`` header, the whole workbook is rejected and produces only a single row with ``problem`` set.
    """

    def parse_workbook(path: str, content: bytes) -> list[pa.RecordBatch]:
        workbook = xlsx.Workbook(content)
        batches = []
        for requested_sheet, header_row in header_rows.items():
            sheet = (
                workbook.sheet_names[0]
                if requested_sheet is FIRST_SHEET
                else requested_sheet
            )
            if sheet not in workbook.sheet_names:
                continue
            if required and not set(required) <= set(
                workbook.headers(sheet, header_row).values()
            ):
                return [build_error_batch(path, "missing_header")]
            for records in batched(
                workbook.records(sheet, header_row, dates), _ROWS_PER_BATCH
            ):
                rows = [
                    {
                        "file_path": path,
                        "sheet_name": sheet,
                        "row_no": n,
                        "cells": cells,
                    }
                    for n, cells in records
                ]
                batches.append(pa.RecordBatch.from_pylist(rows, _SHEET_ROWS_SCHEMA))
        return batches

    def build_error_batch(path: str, reason: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"file_path": path, "problem": reason}], _SHEET_ROWS_SCHEMA
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, mtime, content in zip(
                batch["file_path"].to_pylist(),
                batch["modified_at"],
                batch["file_bytes"],
            ):
                try:
                    parsed = parse_workbook(path, content.as_py())
                except xlsx.CORRUPT_FILE_ERRORS:
                    parsed = [build_error_batch(path, "damaged")]
                yield from (
                    rows.append_column(_MODIFIED_AT_FIELD, pa.repeat(mtime, len(rows)))
                    for rows in parsed
                )

    workbooks = spread_files(
        files.selectExpr(
            "file_path", "unix_micros(modified_at) AS modified_at", "file_bytes"
        )
    )
    sheet_rows = workbooks.mapInArrow(
        parse_partition,
        from_arrow_schema(_SHEET_ROWS_SCHEMA.append(_MODIFIED_AT_FIELD)),
    )
    return sheet_rows.withColumn("modified_at", timestamp_micros("modified_at"))


def filter_journal_workbooks(files: DataFrame) -> DataFrame:
    """Filter the delivered files to journal workbooks."""
    return files.where(
        col("file_path").startswith("journals/")
        & col("file_path").rlike(JOURNAL_WORKBOOK)
    )


def scan_journal_sheets(workbooks: DataFrame) -> DataFrame:
    """Read the first sheet of each journal workbook, returning one error row for each rejected workbook."""
    required = list(REQUIRED_JOURNAL_HEADERS.values())
    date_header = JOURNAL_HEADERS["posting_date"]
    return scan_workbooks(
        workbooks, {FIRST_SHEET: 1}, required=required, dates=[date_header]
    )


def extract_journal_fields(sheet_rows: DataFrame) -> DataFrame:
    """Select ``file_path``, ``modified_at``, ``row_no`` and the journal fields (as strings), skipping error rows."""
    fields = (
        f"cells['{header}'] AS {name}" for name, header in JOURNAL_HEADERS.items()
    )
    return sheet_rows.where("problem IS NULL").selectExpr(
        "file_path", "modified_at", "row_no", *fields
    )


def scan_lookup_sheets(
    workbooks: DataFrame, sheets: LookupSheets = DEFAULT_SHEETS
) -> DataFrame:
    """Read the account map, FX rate, extra unit and company currency sheets."""
    # Only the account map has a title row above its headers.
    return scan_workbooks(
        workbooks, dict.fromkeys(sheets, 1) | {sheets.account_map: 2}, dates=["PERIOD"]
    )
