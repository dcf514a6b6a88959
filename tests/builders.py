"""Test data builders. All units, people and amounts are fictional."""

from __future__ import annotations

import csv
import io
import itertools
import os
import zipfile
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType, StructType

from tieout.schemas import INPUT_TABLES, REQUIRED_JOURNAL_HEADERS, schema_of

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
ON_TIME_TIMESTAMP = datetime(2024, 2, 1, tzinfo=UTC)

HEADERS = [None, "Notes", "Remarks", *reversed(REQUIRED_JOURNAL_HEADERS.values())]
DEFAULT_POSTING = {
    "Company Code": 3001,
    "G/L Account": "0010",
    "Amount in local currency": "1,200.00",
    "Posting Date": 45306,
}

_line_ids = itertools.count(1)


def _to_arrow_table(schema: StructType, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    records = [
        dict(row if isinstance(row, Mapping) else zip(schema.names, row))
        for row in rows
    ]
    for row in records:
        for field in schema:
            if (
                isinstance(field.dataType, DecimalType)
                and row.get(field.name) is not None
            ):
                row[field.name] = Decimal(str(row[field.name]))
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    columns: str,
    rows: Iterable[Mapping | Sequence],
    **types: DataType,
) -> DataFrame:
    """Create a DataFrame using the library's column types. Numbers in decimal columns are converted to Decimal."""
    schema = schema_of(*columns.split(), **types)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame with an input table's schema; omitted fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(INPUT_TABLES[table_name], rows), INPUT_TABLES[table_name]
    )


def write_table(
    path: Path, table_name: str, rows: Iterable[Mapping | Sequence]
) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(INPUT_TABLES[table_name], rows), path)


def write_inputs(folder: Path, **tables: Iterable[Mapping | Sequence] | None) -> str:
    """Write the input tables to ``folder``. Omitted tables are written empty; those passed as None are skipped."""
    for name in INPUT_TABLES:
        if (rows := tables.get(name, [])) is not None:
            write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def row_multiset(df: DataFrame, columns: str = "*") -> Counter:
    """Collect the selected columns as a multiset of rows, ignoring order but counting duplicates."""
    table = df.select(*columns.split()).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def journal_line(amount: object = "1", **fields: object) -> dict:
    """Build a valid raw journal line with a unique ID."""
    return {
        "line_id": next(_line_ids),
        "file_path": "2024/JE.csv",
        "received_at": ON_TIME_TIMESTAMP,
        "company_code": "3001",
        "gl_account": "1000000001",
        "amount_local": None if amount is None else str(amount),
        "posting_date": "2024-01-15",
        "document_number": "D1",
    } | fields


def posting(amount: object, gl_account: str | None = "1", **fields: object) -> dict:
    """Build a journal line on one of the short G/L accounts in the ``small_group`` fixture."""
    return journal_line(amount, gl_account=gl_account, **fields)


def package_line(amount: object, period: date = JAN, **fields: object) -> dict:
    """Build a package line that is included in the financial close."""
    return {
        "file_path": f"{period:%Y/%m/Package %mM}.csv",
        "d_ru": "3001",
        "d_ac": "A1000000",
        "d_fl": "F15",
        "d_au": "0LIA01",
        "p_amount": amount,
    } | fields


def export_line(
    key: str | None,
    amount: object,
    scope: str = "GRP",
    period: date = JAN,
    folder: str = "",
) -> dict:
    """Build a raw export line; ``amount`` is the unparsed source value, in hundredths."""
    amount_text = None if amount is None else str(amount)
    return {
        "file_path": f"{period:%Y/%m}/{folder}{scope} YTD.csv",
        "line_key": key,
        "amount_text": amount_text,
    }


def scope_line(unit: str | None, period: date = JAN, **fields: object) -> dict:
    """Build a unit's row in a monthly scope file."""
    path = f"{period:%Y/%m}/Scope {period.month}M.csv"
    return {
        "file_path": path,
        "unit_code": unit,
        "scope_code": "GRP-NORTH",
        "currency": "USD",
    } | fields


def make_file_row(
    path: str, content: bytes | str, modified_at: datetime = ON_TIME_TIMESTAMP
) -> dict:
    """Build a row for ``csv_files`` or ``workbook_files``."""
    content = content.encode() if isinstance(content, str) else content
    return {"file_path": path, "modified_at": modified_at, "file_bytes": content}


def write_files(folder: Path, files: Iterable[Mapping]) -> str:
    """Write file rows to disk and set their modification times."""
    for file in files:
        path = folder / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
        os.utime(path, (file["modified_at"].timestamp(),) * 2)
    return str(folder)


def journal_rows(*lines: dict) -> list[list]:
    """Build a journal sheet's header and data rows from dicts keyed by header."""
    return [HEADERS, *([line.get(header) for header in HEADERS] for line in lines)]


def journal_csv(*lines: dict) -> str:
    """Build journal CSV text from dicts keyed by header."""
    buffer = io.StringIO()
    csv.writer(buffer).writerows(journal_rows(*lines))
    return buffer.getvalue()


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str],
    *,
    shared: bool = True,
    properties: str = "",
) -> bytes:
    """Build an XLSX file. Each sheet is either raw row XML or rows of strings, numbers and None (missing cells)."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(row: int, column: int, value: object) -> str:
        address = f"{chr(64 + column // 26) if column >= 26 else ''}{chr(65 + column % 26)}{row}"
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_rows(rows: Sequence[Sequence]) -> str:
        rendered = (
            (n, "".join(render_cell(n, i, value) for i, value in enumerate(row)))
            for n, row in enumerate(rows, 1)
        )
        return "".join(f'<row r="{n}">{cells}</row>' for n, cells in rendered if cells)

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        sheets_xml = rels_xml = ""
        # Number the worksheet parts in reverse tab order to simulate a workbook whose tabs were reordered.
        for sheet_id, (name, rows) in zip(range(len(sheets), 0, -1), sheets.items()):
            sheet_data = rows if isinstance(rows, str) else render_rows(rows)
            part = f"worksheets/sheet{sheet_id}.xml"
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
            )
            sheets_xml += (
                f'<sheet name="{name}" sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
            )
            rels_xml += f'<Relationship Id="r{sheet_id}" Type="{rels_ns}/worksheet" Target="{part}"/>'
        if shared:
            archive.writestr(
                "xl/sharedStrings.xml",
                f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
            )
            rels_xml += f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
        workbook_xml = f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
    return buffer.getvalue()
