"""Load a delivery of CSV files and workbooks into the input tables of a close, and run the close end to end."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    count_if,
    isnotnull,
    lit,
    raise_error,
    regexp_replace,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tieout.functions.dates import parse_journal_date
from tieout.functions.paths import relative_path, folder_period
from tieout.operators.frames import conform_output, empty_dataframe, union_ledgers
from tieout.operators.lookup import Lookup
from tieout.operators.manifest import find_unconverted_workbooks
from tieout.operators.quality import row_counts
from tieout.plans.files import list_journal_files
from tieout.plans.month_end import month_end_close
from tieout.rules import DEFAULT_RULES, Rules
from tieout.runtime import checkpoint, checkpoint_with_aggregate, run_concurrently
from tieout.schemas import INPUT_TABLES, PERCENTAGES, RATE, schema_of
from tieout.sources import layouts, workbooks
from tieout.sources.delivery import FOLDERS, JOURNAL_WORKBOOK, Delivery
from tieout.sources.sinks import Output
from tieout.sources.tables import read_input
from tieout.sources.workbooks import DEFAULT_SHEETS, LookupSheets

# Column name to sheet header mapping for each lookup table. The account map sheet has a duplicate header.
_LOOKUP_HEADERS = {
    "account_map": {"gl_account": "Conta", "group_account": "Conta.1"},
    "fx_rates": {
        "scenario": "Scenario",
        "rate_period": "PERIOD",
        "currency": "CURRENCY",
        "rate_final": "FX_RATE_FINAL",
        "rate_avg": "FX_RATE_AVG",
    },
    "extra_units": {
        name: layouts.SCOPE_HEADERS[name] for name in INPUT_TABLES["extra_units"].names
    },
    "company_currencies": {"company_code": "SIM_CO", "currency": "CURRENCY"},
}
# A complete delivery lists its extra units on the ownership interests sheet.
COMPLETE_DELIVERY_SHEETS = LookupSheets(extra_units="Interests")
COMPLETE_DELIVERY_PREFIX = "close_"

SUPERSEDED_BY_CSV = "overruled_by_csv"

# A line ID packs the file number into the high bits and the row number into the low bits.
_FILE_BITS, _ROW_BITS = 39, 24


def load_deliveries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope_aliases: Mapping[str, str] | None = None,
    sheets: LookupSheets = DEFAULT_SHEETS,
    table_prefix: str = "",
) -> DataFrame:
    """Load a delivery of files into the input tables of a close, and return the row count of each table.

    ``out_dir`` can then be used as any job's input directory. Files that yield no rows are listed in ``skipped_files``.
    ``scope_aliases`` maps scope codes to short names; by default they are copied from the delivery's own table.
    """
    out = Output(spark, out_dir)
    delivery = Delivery(spark, data_dir, table_prefix)
    dfs = read_delivery(delivery, assign_file_numbers(delivery.listing()), sheets)
    dfs["scope_aliases"] = load_scope_aliases(spark, data_dir, scope_aliases)
    tables = {
        name: conform_output(dfs.pop(name), schema)
        for name, schema in INPUT_TABLES.items()
        if name in dfs
    }
    written = run_concurrently(
        spark,
        *(
            partial(out.report, f"{name}.parquet", table)
            for name, table in tables.items()
        ),
        *(
            partial(out.report, name, report.drop("source_file", "modified_at"))
            for name, report in dfs.items()
        ),
    )
    return row_counts(dict(zip(tables, written)))


def close_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope_aliases: Mapping[str, str] | None = None,
    sheets: LookupSheets = COMPLETE_DELIVERY_SHEETS,
    table_prefix: str = COMPLETE_DELIVERY_PREFIX,
    rules: Rules = DEFAULT_RULES,
    scenario: str | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Load a complete delivery of files, run the close and its checks, and return the lite ledger.

    Writes the loaded tables and the list of skipped files to ``out_dir/inputs``. Otherwise behaves like
    ``month_end_close``.
    """
    out = Output(spark, out_dir)
    inputs_dir = out.path("inputs")
    load_deliveries(
        spark,
        data_dir,
        inputs_dir,
        scope_aliases=scope_aliases,
        sheets=sheets,
        table_prefix=table_prefix,
    )
    month_end_close(
        spark,
        inputs_dir,
        out.folder,
        rules=rules,
        scenario=scenario,
        last_month=last_month,
    )
    return out.read("lite_ledger")


def assign_file_numbers(files: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Assign each (``file_path``, ``modified_at``) a unique ``file_no`` that is not already used in ``taken``.

    The number is a hash of the path and modification time, so line IDs are stable across loads and a redelivered file
    gets new ones. On a hash collision, the earliest file keeps the number and the others are rehashed with a new salt.
    """
    key = ["modified_at", "file_path"]
    taken = (
        empty_dataframe(files.sparkSession, schema_of("file_no"))
        if taken is None
        else taken.select("file_no")
    )
    pending = files.select(*key).distinct()
    assigned = []
    for attempt in count():
        hashed = pending.withColumn(
            "file_no", shiftrightunsigned(xxhash64(lit(attempt), *key), 64 - _FILE_BITS)
        )
        rank = row_number().over(
            Window.partitionBy("file_no").orderBy(*map(asc_nulls_first, key))
        )
        ranked = (
            union_ledgers(hashed, taken)
            .withColumn("place", rank)
            .filter("file_path IS NOT NULL")
        )
        checkpointed, collision_count = checkpoint_with_aggregate(
            ranked, count_if(col("place") > 1)
        )
        assigned.append(checkpointed.filter("place = 1").drop("place"))
        if not collision_count:
            return union_ledgers(*assigned)
        pending = checkpointed.filter("place > 1").select(*key)
        taken = taken.union(assigned[-1].select("file_no"))


def read_delivery(
    delivery: Delivery, known_files: DataFrame, sheets: LookupSheets
) -> dict[str, DataFrame]:
    """The rows that a delivery gives to each input table, to ``skipped_files`` and to ``rejected_converted_lines``.

    Every file is decoded once, and every row has its ``source_file`` and that file's ``modified_at``. ``known_files``
    has the ``file_no`` of every path, earlier deliveries included: a CSV file among them overrules its workbook.
    """
    workbook_files, journal_files = list_journal_files(delivery)
    known_csv_files = layouts.filter_journal_csv_files(known_files)
    exports, packages, scopes, journals, journal_sheets, lookup_sheets, file_numbers = (
        run_concurrently(
            delivery.spark,
            lambda: layouts.read_export_files(delivery.text_files("exports")),
            lambda: layouts.read_package_files(delivery.text_files("packages")),
            lambda: layouts.read_scope_files(delivery.text_files("scopes")),
            lambda: layouts.read_journal_files(journal_files),
            lambda: checkpoint(
                workbooks.scan_journal_sheets(
                    find_unconverted_workbooks(workbook_files, known_csv_files)
                )
            ),
            lambda: checkpoint(
                workbooks.scan_lookup_sheets(delivery.workbooks("lookups"), sheets)
            ),
            lambda: Lookup.of(known_files.select("file_path", "file_no")),
        )
    )
    lookups = {
        name: _parse_lookup_table(
            lookup_sheets, getattr(sheets, name), _LOOKUP_HEADERS[name]
        )
        for name in sheets._fields
    }
    account_maps = lookups["account_map"].withColumn(
        "map_period", folder_period(relative_path("lookups"))
    )
    undated_maps = account_maps.filter("map_period IS NULL").withColumn(
        "problem", lit("misfiled")
    )
    decoded = (
        exports,
        packages,
        scopes,
        journals,
        journal_sheets,
        lookup_sheets,
        undated_maps,
    )
    problems = (
        df.select("file_path", "modified_at", "problem")
        for df in (*decoded, _flag_unread_files(delivery, known_csv_files))
    )

    lines = union_ledgers(
        layouts.filter_readable_records(journals),
        workbooks.extract_journal_fields(journal_sheets),
    )
    converted = layouts.extract_converted_export_lines(exports)
    is_valid = isnotnull("period") & isnotnull("amount")
    tables = {
        "journal_lines": _with_line_ids(
            file_numbers.attach(lines, ["file_path"], "file_no")
        ),
        "export_lines": layouts.extract_raw_export_lines(exports),
        "converted_lines": converted.filter(is_valid),
        "package_lines": layouts.filter_readable_records(packages),
        "scope_lines": layouts.filter_readable_records(scopes),
        **lookups | {"account_map": account_maps.filter("map_period IS NOT NULL")},
    }
    reports = {
        "skipped_files": union_ledgers(*problems)
        .filter("problem IS NOT NULL")
        .distinct(),
        "rejected_converted_lines": converted.filter(~is_valid),
    }
    lineage_cols = {"source_file": col("file_path")}
    path_in_folder = regexp_replace("file_path", r"\A[^/]*/", "")
    return {
        name: df.withColumns(lineage_cols | {"file_path": path_in_folder})
        for name, df in tables.items()
    } | {name: df.withColumns(lineage_cols) for name, df in reports.items()}


def load_scope_aliases(
    spark: SparkSession, data_dir: str, given: Mapping[str, str] | None
) -> DataFrame:
    """Return the short name of each scope code from ``given``, or from the table in ``data_dir`` if it is None."""
    if given is None:
        return read_input(spark, data_dir, "scope_aliases")
    return spark.createDataFrame(list(given.items()), INPUT_TABLES["scope_aliases"])


def _with_line_ids(lines: DataFrame) -> DataFrame:
    overflow_error = raise_error(
        concat(
            "file_path", lit(f" has {2**_ROW_BITS} rows or more; deliver it in parts.")
        )
    )
    row_no = when(col("row_no") < 2**_ROW_BITS, col("row_no")).otherwise(overflow_error)
    line_id = shiftleft("file_no", _ROW_BITS) + row_no
    return lines.withColumns({"line_id": line_id, "received_at": col("modified_at")})


def _flag_unread_files(delivery: Delivery, known_csv_files: DataFrame) -> DataFrame:
    """List all files, setting ``problem`` for unrecognised files and for workbooks superseded by a CSV file."""
    path = col("file_path")
    listing = delivery.listing()
    loaded_workbooks = find_unconverted_workbooks(
        workbooks.filter_journal_workbooks(listing), known_csv_files
    ).selectExpr("file_path", "true AS loaded")
    problem = (
        when(~path.rlike(rf"\A({'|'.join(FOLDERS)})/"), "stray")
        .when(
            ~path.startswith("journals/") | path.endswith(".csv") | col("loaded"), None
        )
        .when(path.rlike(JOURNAL_WORKBOOK), SUPERSEDED_BY_CSV)
        .otherwise("stray")
    )
    return listing.join(loaded_workbooks, "file_path", "left").withColumn(
        "problem", problem
    )


def _parse_lookup_table(
    sheet_rows: DataFrame, sheet_name: str, headers: Mapping[str, str]
) -> DataFrame:
    """Filter to the rows of the named sheet and parse their cells into typed columns."""
    columns = {name: col("cells")[header] for name, header in headers.items()}
    for name in columns.keys() & {"rate_final", "rate_avg", *PERCENTAGES}:
        columns[name] = columns[name].try_cast(RATE)
    if "rate_period" in columns:
        columns["rate_period"] = parse_journal_date(columns["rate_period"])
    return sheet_rows.filter(col("sheet_name") == sheet_name).withColumns(columns)
