"""Tests that successive deliveries leave no missing, duplicate or stale rows. The corrupt files are synthetic."""

import os
from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import input_file_name, lit

from tests.builders import (
    JAN,
    ON_TIME_TIMESTAMP,
    DEFAULT_POSTING,
    row_multiset,
    make_file_row,
    make_df,
    journal_csv,
    journal_rows,
    build_workbook,
    write_files,
    write_inputs,
)
from tieout.incremental.documents import merge_journal_documents
from tieout.incremental.late_postings import (
    PackageDifferenceStore,
    late_posting_restatement,
)
from tieout.incremental.reclose import IncrementalCloseStore, reclose_from_files
from tieout.incremental.workbooks import load_new_workbooks
from tieout.plans import files, loading, stages
from tieout.sources.layouts import SCOPE_HEADERS

LATER = datetime(2024, 3, 1, tzinfo=UTC)
LATEST = datetime(2024, 4, 1, tzinfo=UTC)
ALIASES = {"N": "NORTH"}
FX_HEADERS = ["Scenario", "PERIOD", "CURRENCY", "FX_RATE_FINAL", "FX_RATE_AVG"]


def make_posting_row(amount, posting_date="2024-01-15"):
    return DEFAULT_POSTING | {
        "Amount in local currency": str(amount),
        "Posting Date": posting_date,
        "Document Number": "D1",
    }


def build_journal_workbook(*lines):
    return build_workbook({"Lines": journal_rows(*lines)})


def complete_delivery():
    """Return the text files and workbooks of a complete delivery.

    It has 1200 USD posted, 1300 USD reported, 660 EUR in the sub-group and 700 EUR in the group, at 2 USD per EUR.
    """
    lookup_sheets = {
        "SAP": [["Map"], ["Conta", "Conta"], ["0010", "A1000000"]],
        "FX": [FX_HEADERS, ["Actual", 45292, "USD", 2, 3]],
        "Interests": [[SCOPE_HEADERS["unit_code"]], [3002]],
        "COMPANY": [["SIM_CO", "CURRENCY"], [3002, "GBP"]],
    }
    converted_csv = "RU,AC,T1,AU,FL,VL,D_LE,D_NU,D_SP,SC,D_PE\n" + "".join(
        f"3001,A1000000,S9999,0LIA01,F15,660,,,NORTH,Actual,{period}\n"
        for period in ("2024-01-01", "soon")
    )
    workbooks = [
        make_file_row("lookups/2024/01/All.xlsm", build_workbook(lookup_sheets)),
        make_file_row("journals/2024/JE.xlsx", build_journal_workbook(DEFAULT_POSTING)),
    ]
    text_files = {
        "packages/2024/01/Package 01M.txt": "D_RU;D_AC;D_FL;D_AU;P_AMOUNT\n3001;A1000000;F15;0LIA01;1300\n",
        "scopes/2024/01/Scope 1M.csv": "Reporting unit (code),Scope,D_CU\n3001,N,USD\n".encode(
            "utf-16"
        ),
        "exports/2024/01/GRP YTD.csv": ",,Amount,\n,,,\n3001/A1000000/F15//0LIA01//,,70000,\n",
        "exports/2024/01/NORTH YTD.csv": converted_csv,
        "exports/2024/01/SOUTH 100% é.csv": "",
        "exports/2024/01/notes.txt": "a,b,c,d",
        "journals/2024/old.xls": "?",
    }
    return [make_file_row(*entry) for entry in text_files.items()], workbooks


def test_close_from_files_reconciles_and_writes_checks(spark, tmp_path):
    text_files, workbooks = complete_delivery()
    output_dir = tmp_path / "close"
    lite_ledger = loading.close_from_files(
        spark,
        write_files(tmp_path / "in", text_files + workbooks),
        str(output_dir),
        scope_aliases=ALIASES,
    )
    assert row_multiset(lite_ledger, "source scope amount_eur") == Counter(
        [("SAP", "NORTH", 600), ("Differences", "NORTH", 50)]
        + [("Differences Consol", "NORTH", 10), ("Differences Consol", "CH", 40)]
    )
    assert len(os.listdir(output_dir / "checks")) == 17
    assert spark.read.parquet(f"{output_dir}/checks/unit_balance_breaches").count() == 1
    assert row_multiset(
        spark.read.parquet(f"{output_dir}/inputs/extra_units.parquet"), "unit_code"
    ) == Counter([("3002",)])
    assert row_multiset(
        spark.read.parquet(f"{output_dir}/inputs/rejected_converted_lines"),
        "period amount",
    ) == Counter([(None, 660)])


def test_raw_files_and_packed_tables_load_same_rows_and_reports(spark, tmp_path):
    text_files, workbooks = complete_delivery()
    packed_dir = write_inputs(
        tmp_path / "a", csv_files=text_files, workbook_files=workbooks
    )
    raw_dir = write_files(tmp_path / "b", text_files + workbooks)
    for input_dir in (packed_dir, raw_dir):
        loading.load_deliveries(
            spark, input_dir, f"{input_dir}-out", scope_aliases=ALIASES
        )
    for table in set(os.listdir(f"{packed_dir}-out")) - {"_results"}:
        assert row_multiset(
            spark.read.parquet(f"{packed_dir}-out/{table}")
        ) == row_multiset(spark.read.parquet(f"{raw_dir}-out/{table}"))
    assert row_multiset(spark.read.parquet(f"{raw_dir}-out/skipped_files")) == Counter(
        [
            ("exports/2024/01/SOUTH 100% é.csv", "empty"),
            ("exports/2024/01/notes.txt", "misfiled"),
        ]
        + [("journals/2024/old.xls", "stray")]
    )
    cells = row_multiset(files.scan_lookup_workbooks(spark, raw_dir))
    assert cells and cells == row_multiset(
        files.scan_lookup_workbooks(spark, packed_dir)
    )


@pytest.mark.parametrize("file_bits", [39, 1], ids=["distinct ids", "clashing ids"])
def test_separately_loaded_deliveries_merge_without_losing_lines(
    spark, tmp_path, monkeypatch, file_bits
):
    monkeypatch.setattr(loading, "_FILE_BITS", file_bits)
    deliveries = [(100, LATER), (120, LATEST), (130, datetime(2024, 5, 1, tzinfo=UTC))]
    for index, (amount, modified_at) in enumerate(deliveries):
        input_dir = write_files(
            tmp_path / str(index),
            [
                make_file_row(
                    "journals/2024/JE.csv",
                    journal_csv(make_posting_row(amount)),
                    modified_at,
                )
            ],
        )
        loading.load_deliveries(spark, input_dir, f"{input_dir}-out", scope_aliases={})
        merged_df = merge_journal_documents(
            spark, f"{input_dir}-out", f"{tmp_path}/documents"
        )
        assert row_multiset(merged_df, "amount_lc") == Counter([(amount,)])
        late_posting_restatement(spark, f"{input_dir}-out", f"{tmp_path}/differences")
    assert row_multiset(
        PackageDifferenceStore(spark, f"{tmp_path}/differences").read(), "amount_lc"
    ) == Counter([(-350,)])


def test_file_numbers_are_unique_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(loading, "_FILE_BITS", 8)
    listing_df = make_df(
        spark,
        "file_path modified_at",
        [(str(index), ON_TIME_TIMESTAMP) for index in range(60)],
    )
    first_df = loading.assign_file_numbers(listing_df)
    second_df = loading.assign_file_numbers(
        listing_df.withColumn("modified_at", lit(LATER)), taken=first_df
    )
    assert (
        sorted(row_multiset(first_df.union(second_df), "file_no").values()) == [1] * 120
    )
    assert row_multiset(
        loading.assign_file_numbers(listing_df.repartition(3))
    ) == row_multiset(first_df)


def test_repaired_workbook_is_loaded(spark, tmp_path):
    def deliver_and_load(content, modified_at):
        input_dir = write_files(
            tmp_path / "in",
            [make_file_row("journals/2024/a.xlsx", content, modified_at)],
        )
        return (
            load_new_workbooks(spark, input_dir, f"{tmp_path}/out")
            .drop("file_path")
            .collect()
        )

    valid_workbook = build_journal_workbook(DEFAULT_POSTING, DEFAULT_POSTING)
    assert deliver_and_load(valid_workbook[:-40], ON_TIME_TIMESTAMP) == [
        (1, 0, "rejected")
    ]
    assert (
        deliver_and_load(valid_workbook, LATER)
        == deliver_and_load(valid_workbook, LATEST)
        == [(1, 2, "loaded")]
    )


def test_incremental_close_applies_new_files_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def run_reclose(*new_files):
        change_log = reclose_from_files(
            spark,
            write_files(tmp_path / "in", new_files),
            store.folder,
            scope_aliases=ALIASES,
        )
        return row_multiset(
            change_log, "period source change_type before_eur after_eur"
        )

    def list_ledger_files():
        return set(row_multiset(store.read("unit_ledger").select(input_file_name())))

    store, (text_files, workbooks), next_year = (
        IncrementalCloseStore(spark, f"{tmp_path}/out"),
        complete_delivery(),
        date(2025, 1, 1),
    )
    later_export = make_file_row(
        "exports/2025/01/GRP YTD.csv", ",,Amount,\n3001/A1000000/F15////,,900,\n"
    )
    assert (
        run_reclose(
            *text_files,
            *workbooks,
            later_export,
            make_file_row("journals/2025/JE.xlsx", b"PK"),
        ).total()
        == 4
    )
    initial_rows = row_multiset(store.read("lite_ledger"))

    updated_journal = make_file_row(
        "journals/2024/JE.csv",
        journal_csv(make_posting_row(1300), make_posting_row("unreadable")),
        LATER,
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(stages, "write_checks_of")
        run_reclose(updated_journal)
    assert row_multiset(store.read("lite_ledger")) == initial_rows
    assert run_reclose() == Counter(
        [(JAN, "SAP", "update", 600, 650), (JAN, "Differences", "delete", 50, None)]
    )
    assert row_multiset(
        store.loaded.read("rejected_journal_lines"), "raw_value"
    ) == Counter([("unreadable",)])

    existing_files = list_ledger_files()
    repaired_workbook = make_file_row(
        "journals/2025/JE.xlsx",
        build_journal_workbook(make_posting_row(1, "2025-01-02")),
        LATEST,
    )
    assert run_reclose(repaired_workbook) == Counter(
        [(next_year, "Differences Consol", "insert", None, 9)]
    )
    assert existing_files < list_ledger_files()
    assert row_multiset(
        store.loaded.read("skipped_files").filter("file_path LIKE '%.xlsx'"),
        "file_path problem",
    ) == Counter([("journals/2024/JE.xlsx", "overruled_by_csv")])
    assert (
        run_reclose() == Counter() and store.report("checks/unit_balance").count() == 2
    )
    full_refresh_df = loading.close_from_files(
        spark, f"{tmp_path}/in", scope_aliases=ALIASES
    )
    assert row_multiset(store.read("lite_ledger")) == row_multiset(full_refresh_df)
