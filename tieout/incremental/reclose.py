"""Incremental close: ingests new files, recomputes the affected fiscal years and writes a ledger change log."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, substring_index, when
from pyspark.sql.types import IntegerType, StructType

from tieout.functions.dates import open_period
from tieout.functions.paths import strip_extension
from tieout.operators.exports import unreadable_export_lines
from tieout.operators.frames import conform_output, empty_dataframe, union_ledgers
from tieout.operators.journals import conform_journals, unreadable_journal_lines
from tieout.operators.ledger import diff_ledgers
from tieout.operators.lookup import Lookup
from tieout.operators.quality import ALL_LOOKUPS, MONTHLY_DELIVERIES
from tieout.plans import loading, stages
from tieout.plans.close import Close
from tieout.rules import DEFAULT_RULES, Rules
from tieout.runtime import run_concurrently
from tieout.schemas import INPUT_TABLES, PUBLISHED_TABLES, schema_of
from tieout.sources.delivery import FOLDERS, Delivery, among
from tieout.sources.folders import VersionedRecord
from tieout.sources.layouts import filter_journal_csv_files
from tieout.sources.sinks import Output
from tieout.sources.store import TableChange, VersionedStore, TableSpec
from tieout.sources.workbooks import LookupSheets, filter_journal_workbooks

_ERROR_FIELDS = schema_of("reason", "raw_value").fields
# Maps each ingested table to its source folder (None for any folder) and its schema.
_LOADED_TABLES = {
    "journal_lines": ("journals", INPUT_TABLES["journal_lines"]),
    "export_lines": ("exports", INPUT_TABLES["export_lines"]),
    "converted_lines": ("exports", INPUT_TABLES["converted_lines"]),
    "package_lines": ("packages", INPUT_TABLES["package_lines"]),
    "scope_lines": ("scopes", INPUT_TABLES["scope_lines"]),
    **{name: ("lookups", INPUT_TABLES[name]) for name in LookupSheets._fields},
    "rejected_journal_lines": (
        "journals",
        [*INPUT_TABLES["journal_lines"], *_ERROR_FIELDS],
    ),
    "rejected_export_lines": (
        "exports",
        [*INPUT_TABLES["export_lines"], *_ERROR_FIELDS],
    ),
    "rejected_converted_lines": ("exports", INPUT_TABLES["converted_lines"]),
    "skipped_files": (None, schema_of("file_path", "problem")),
    "handled_files": (None, schema_of("file_path", "modified_at", "file_no")),
}
# Rows are partitioned by their file's arrival month, so replacing a file rewrites only that partition.
_LINEAGE_SCHEMA = schema_of("source_file", "arrival_month")
# The fiscal years affected by each load. Null means all years.
_AFFECTED_YEARS_SCHEMA = schema_of("load_no", "fiscal_year", load_no=IntegerType())


class IncrementalCloseStore:
    """Stores the rows of all ingested files and the close computed from them.

    Each run commits a delivery's new data, then recomputes the affected years into a new folder. A run record, written
    last, maps each year to its folder. A failed run therefore leaves the previous close readable, and the next run
    picks up any data that was loaded but not yet closed. Nothing is deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = Output(spark, folder).folder
        tables = {
            name: TableSpec(StructType([*fields, *_LINEAGE_SCHEMA]), "arrival_month")
            for name, (_, fields) in _LOADED_TABLES.items()
        }
        self.loaded = VersionedStore(
            spark,
            f"{self.folder}/loaded",
            **tables,
            touched_years=TableSpec(_AFFECTED_YEARS_SCHEMA),
        )
        self._record = VersionedRecord(spark, f"{self.folder}/_runs")

    def read(self, table: str) -> DataFrame:
        """Read the latest ``monthly_group_figures``, ``unit_ledger``, ``revalued_ledger`` or ``lite_ledger``."""
        return self._years_of(table, self._record.read().get("years", {}))

    def report(self, name: str) -> DataFrame:
        """A report of the last run that closed anything, such as ``checks/unit_balance`` or ``missing_files``."""
        return self.spark.read.parquet(
            self._output(self._record.read()["reports"]).path(name)
        )

    def change_log(self, run: int | None = None) -> DataFrame:
        """Return the lite ledger rows inserted, deleted or updated by a run (1-based; defaults to the latest)."""
        return self.spark.read.parquet(
            self._output(self._record.read(run)["folder"]).path("change_log")
        )

    def run(
        self,
        delivery: Delivery,
        aliases: DataFrame,
        sheets: LookupSheets,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        """Ingest new or modified files and update the close. Data from files no longer delivered is retained."""
        self._load(delivery, sheets)
        version = self._record.version
        state = {"years": {}, "loads": 0, "settings": None} | self._record.read(version)
        settings_hash = hashlib.sha256(
            repr((rules, sorted(aliases.collect()))).encode()
        ).hexdigest()
        pending_loads = self.loaded.read("touched_years").filter(
            col("load_no") > state["loads"]
        )
        affected_years = {
            row.fiscal_year
            for row in pending_loads.select("fiscal_year").distinct().collect()
        }
        full_refresh = None in affected_years or settings_hash != state["settings"]

        run_id = f"{version + 1}-{uuid.uuid4().hex}"
        out = self._output(run_id)
        previous_folders = state["years"]
        stale_folders = {
            year: folder
            for year, folder in previous_folders.items()
            if full_refresh or int(year) in affected_years
        }
        if full_refresh or affected_years:
            inputs = {
                table: self.loaded.read(table).drop(*_LINEAGE_SCHEMA.names)
                for table in _LOADED_TABLES.keys() & INPUT_TABLES
            }
            close = Close(self.spark, inputs | {"scope_aliases": aliases}, rules=rules)
            closed_years = _write_ledgers(
                close if full_refresh else close.of_years(affected_years), out
            )
            unchanged_folders = {
                year: folder
                for year, folder in previous_folders.items()
                if year not in stale_folders
            }
            state |= {
                "years": unchanged_folders
                | dict.fromkeys(map(str, closed_years), run_id),
                "reports": run_id,
            }
            _write_reports(close, self._years_of("lite_ledger", state["years"]), out)
        new_folders = {
            year: folder for year, folder in state["years"].items() if folder == run_id
        }
        out.report(
            "change_log",
            diff_ledgers(
                *(
                    self._years_of("lite_ledger", folders)
                    for folders in (stale_folders, new_folders)
                )
            ),
        )
        self._record.write(
            version + 1,
            state
            | {
                "folder": run_id,
                "loads": self.loaded.version,
                "settings": settings_hash,
            },
        )

    def _load(self, delivery: Delivery, sheets: LookupSheets) -> None:
        processed_files = self.loaded.read("handled_files")
        unprocessed_files = delivery.listing().join(
            processed_files, ["file_path", "modified_at"], "left_anti"
        )
        pending_files = loading.assign_file_numbers(
            unprocessed_files, taken=processed_files
        )
        if pending_files.isEmpty():
            return
        unchanged_files = processed_files.join(pending_files, "file_path", "left_anti")
        new_csv_stems = filter_journal_csv_files(pending_files).select(
            strip_extension().alias("stem")
        )
        superseded_workbooks = filter_journal_workbooks(unchanged_files).join(
            new_csv_stems, strip_extension() == col("stem"), "left_semi"
        )
        affected_files = union_ledgers(
            pending_files.withColumn("source_file", col("file_path")),
            superseded_workbooks,
        )

        pending_delivery = delivery.only(among(Lookup.of(pending_files)))
        new_tables = loading.read_delivery(
            pending_delivery, union_ledgers(unchanged_files, pending_files), sheets
        )
        skipped_workbooks = superseded_workbooks.withColumn(
            "problem", lit(loading.SUPERSEDED_BY_CSV)
        )
        new_tables |= {
            "handled_files": affected_files,
            "skipped_files": union_ledgers(
                new_tables["skipped_files"], skipped_workbooks
            ),
            "rejected_journal_lines": unreadable_journal_lines(
                new_tables["journal_lines"]
            ),
            "rejected_export_lines": unreadable_export_lines(
                new_tables["export_lines"]
            ),
        }

        stale_files = Lookup.of(
            processed_files.join(
                affected_files.select("file_path"), "file_path", "left_semi"
            )
        )
        top_folder = substring_index("file_path", "/", 1)
        stale_partitions = (
            stale_files.rows.select(
                when(top_folder.isin(*FOLDERS), top_folder), "arrival_month"
            )
            .distinct()
            .collect()
        )
        changes, affected_year_dfs = {}, []
        for name, (folder, _) in _LOADED_TABLES.items():
            months = {
                month
                for stale_folder, month in stale_partitions
                if folder in (None, stale_folder)
            }
            existing_rows = stale_files.attach(
                self.loaded.read(name, months), ["source_file"], replaced="source_file"
            )
            new_rows = new_tables[name].withColumn(
                "arrival_month",
                open_period("modified_at", closing_day=1).cast("string"),
            )
            changes[name] = TableChange(
                union_ledgers(existing_rows.filter("replaced IS NULL"), new_rows),
                months,
            )
            if name in INPUT_TABLES:
                changed_rows = union_ledgers(
                    existing_rows.filter("replaced IS NOT NULL"), new_rows
                )
                affected_year_dfs.append(
                    _get_affected_years(
                        name, conform_output(changed_rows, INPUT_TABLES[name])
                    )
                )
        affected_years = (
            union_ledgers(*affected_year_dfs)
            .distinct()
            .withColumn("load_no", lit(self.loaded.version + 1))
        )
        self.loaded.commit(touched_years=TableChange(affected_years), **changes)

    def _output(self, name: str) -> Output:
        return Output(self.spark, f"{self.folder}/runs/{name}")

    def _years_of(self, table: str, folders_by_year: Mapping[str, str]) -> DataFrame:
        yearly_dfs = (
            self._output(run_id).read(table).filter(F.year("period") == int(year))
            for year, run_id in folders_by_year.items()
        )
        return union_ledgers(
            empty_dataframe(self.spark, PUBLISHED_TABLES[table]), *yearly_dfs
        )


def reclose_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scope_aliases: Mapping[str, str] | None = None,
    sheets: LookupSheets = loading.COMPLETE_DELIVERY_SHEETS,
    table_prefix: str = loading.COMPLETE_DELIVERY_PREFIX,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the close stored in ``out_dir`` from a delivery and return the ledger change log."""
    store = IncrementalCloseStore(spark, out_dir)
    aliases = loading.load_scope_aliases(spark, data_dir, scope_aliases)
    store.run(Delivery(spark, data_dir, table_prefix), aliases, sheets, rules)
    return store.change_log()


def _get_affected_years(table: str, df: DataFrame) -> DataFrame:
    """Return each ``fiscal_year`` that the given input rows can affect, or null for undated master data."""
    if table == "journal_lines":
        return conform_journals(df).selectExpr("year(period) AS fiscal_year")
    if table in MONTHLY_DELIVERIES:
        return df.selectExpr(
            "try_cast(left(file_path, 4) AS int) AS fiscal_year"
        ).dropna()
    if table == "fx_rates":
        # December's closing rate is also the next year's opening rate.
        years_sql = "array(year(rate_period), year(add_months(rate_period, 1)))"
        return df.selectExpr(f"explode({years_sql}) AS fiscal_year").dropna()
    date_column = {"converted_lines": "period", "account_map": "map_period"}.get(
        table, "NULL"
    )
    return df.selectExpr(f"year({date_column}) AS fiscal_year")


def _write_ledgers(close: Close, out: Output) -> Collection[int]:
    """Publish the ledgers and return the years that contain rows."""
    stages.publish_missing_tables(close, out, "unit_ledger", "monthly_group_figures")
    close.publish("revalued_ledger", out)
    close.publish("lite_ledger", out)
    periods = close.unit_ledger.select("period").union(
        close.monthly_group_figures.select("period")
    )
    return periods.agg(collect_set(F.year("period"))).first()[0]


def _write_reports(close: Close, lite_ledger: DataFrame, out: Output) -> None:
    run_concurrently(
        close.spark,
        partial(stages.write_checks_of, lite_ledger, close.rules, out),
        partial(stages.write_profit_centers, lite_ledger, out),
        partial(stages.report_rejected_keys, close, out, ALL_LOOKUPS),
        partial(
            stages.report_missing_files, close, out, "missing_files", MONTHLY_DELIVERIES
        ),
    )
