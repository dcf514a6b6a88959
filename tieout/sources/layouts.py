"""Readers for the CSV layouts in a delivery.

Each ``read_*`` function parses its files once and checkpoints the records, plus one error row per unreadable file.
Use ``filter_readable_records`` on the result to get the records, and ``file_problems`` to get the error report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, size, when

from tieout.functions import paths
from tieout.functions.amounts import parse_exact_decimal
from tieout.functions.dates import parse_iso_date
from tieout.runtime import checkpoint
from tieout.schemas import (
    JOURNAL_HEADERS,
    MONEY,
    PACKAGE_FIELDS,
    PERCENTAGES,
    RATE,
    REQUIRED_JOURNAL_HEADERS,
)
from tieout.sources.delimited import (
    header_fields,
    open_files,
    read_records,
    reject_files,
    require_headers,
)

# A raw export has four fields: the key, a filler, the amount and another filler.
_RAW_EXPORT_WIDTH = 4
_RAW_EXPORT_POSITIONS = {"line_key": 0, "amount_text": 2}

# Headers of a converted export, in file order.
CONVERTED_EXPORT_HEADERS = {
    "unit": "RU",
    "account": "AC",
    "partner": "T1",
    "audit_id": "AU",
    "flow": "FL",
    "amount": "VL",
    "dim_le": "D_LE",
    "dim_nu": "D_NU",
    "scope": "D_SP",
    "scenario": "SC",
    "period": "D_PE",
}

# Headers of a scope file. The extra units sheet uses the first six.
SCOPE_HEADERS = {
    "unit_code": "Reporting unit (code)",
    "unit_name": "Reporting unit (description)",
    "conso_method": "Revised method (Closing)",
    "conso_pct": "Revised Conso. (Closing)",
    "own_pct": "Revised Own. Int. (Closing)",
    "fin_pct": "Revised Fin. Int. (Closing)",
    "scope_code": "Scope",
    "currency": "D_CU",
}


def filter_readable_records(records_df: DataFrame) -> DataFrame:
    """Return the records from files that were read successfully."""
    return records_df.filter("problem IS NULL").drop("problem")


def read_export_files(files_df: DataFrame) -> DataFrame:
    """Read the files under ``exports/``. Valid files are raw (comma- or semicolon-delimited) unless ``is_converted``."""
    is_comma_delimited = size(header_fields(lit(","))).isin(
        _RAW_EXPORT_WIDTH, len(CONVERTED_EXPORT_HEADERS)
    )
    opened_df = open_files(files_df, when(is_comma_delimited, ",").otherwise(";"))
    has_converted_header = col("header") == lit(list(CONVERTED_EXPORT_HEADERS.values()))
    is_converted = has_converted_header & expr("encoding = 'UTF-8' AND delimiter = ','")
    path_checked_df = reject_files(
        opened_df,
        paths.export_period(paths.relative_path("exports")).isNotNull(),
        "misfiled",
    )
    layout_checked_df = reject_files(
        path_checked_df,
        (size("header") == _RAW_EXPORT_WIDTH) | is_converted,
        "unknown_layout",
    )
    fields = _RAW_EXPORT_POSITIONS | CONVERTED_EXPORT_HEADERS
    dialect_cols = ["encoding", "delimiter", "is_converted"]
    return checkpoint(
        read_records(
            layout_checked_df.withColumn("is_converted", is_converted),
            fields,
            keep=dialect_cols,
        )
    )


def extract_raw_export_lines(records_df: DataFrame) -> DataFrame:
    """Return the unparsed key and amount of each non-empty raw export line, with the file's encoding and delimiter."""
    lines_df = filter_readable_records(records_df).filter(
        "NOT is_converted AND (line_key IS NOT NULL OR amount_text IS NOT NULL)"
    )
    return lines_df.select(
        "file_path", "modified_at", "encoding", "delimiter", *_RAW_EXPORT_POSITIONS
    )


def extract_converted_export_lines(records_df: DataFrame) -> DataFrame:
    """Return the lines of converted exports, parsing the period and amount and deriving the basis from the path."""
    lines_df = (
        filter_readable_records(records_df)
        .filter("is_converted")
        .select("file_path", "modified_at", *CONVERTED_EXPORT_HEADERS)
    )
    return lines_df.withColumns(
        {
            "basis": paths.export_basis(paths.relative_path("exports")),
            "period": parse_iso_date("period"),
            "amount": parse_exact_decimal("amount", MONEY),
        }
    )


def read_package_files(files_df: DataFrame) -> DataFrame:
    """Read the files under ``packages/``, which have uppercase headers. A file named for another month is misfiled."""
    opened_df = open_files(files_df, ";").withColumn(
        "period", paths.package_period(paths.relative_path("packages"))
    )
    path_checked_df = reject_files(opened_df, isnotnull("period"), "misfiled")
    records_df = read_records(
        path_checked_df,
        {name: name.upper() for name in PACKAGE_FIELDS},
        keep=["period"],
    )
    return checkpoint(
        records_df.withColumn("p_amount", parse_exact_decimal("p_amount", MONEY))
    )


def read_scope_files(files_df: DataFrame) -> DataFrame:
    """Read the files under ``scopes/``. A file with no period in its path is rejected as misfiled."""
    opened_df = open_files(files_df, ",").withColumn(
        "period", paths.scope_period(paths.relative_path("scopes"))
    )
    records_df = read_records(
        reject_files(opened_df, isnotnull("period"), "misfiled"),
        SCOPE_HEADERS,
        keep=["period"],
    )
    return checkpoint(
        records_df.withColumns(
            {name: parse_exact_decimal(name, RATE) for name in PERCENTAGES}
        )
    )


def filter_journal_csv_files(files_df: DataFrame) -> DataFrame:
    """Return the CSV files under ``journals/``."""
    return files_df.filter(
        col("file_path").startswith("journals/") & col("file_path").endswith(".csv")
    )


def read_journal_files(files_df: DataFrame) -> DataFrame:
    """Read the journal CSV files with all fields as strings. Required columns must be present, in any order."""
    opened_df = require_headers(
        open_files(filter_journal_csv_files(files_df), ","),
        REQUIRED_JOURNAL_HEADERS.values(),
    )
    return checkpoint(read_records(opened_df, JOURNAL_HEADERS))
