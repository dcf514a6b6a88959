"""Tests for workbook ingestion, from cell parsing to incremental loads. The corrupt workbooks are synthetic."""

from collections import Counter
from datetime import date

import pytest

from tests.builders import (
    JAN,
    DEFAULT_POSTING,
    row_multiset,
    make_file_row,
    make_input_df,
    journal_csv,
    journal_rows,
    build_workbook,
    write_inputs,
)
from tests.compare import assert_matches_sql
from tieout.incremental.workbooks import WorkbookLoader, load_new_workbooks
from tieout.plans import files
from tieout.plans.loading import load_deliveries
from tieout.sources.folders import Folder
from tieout.sources.workbooks import scan_lookup_sheets
from tieout.statements import build_statement


@pytest.mark.parametrize(
    "shared", [True, False], ids=["shared strings", "inline strings"]
)
def test_journal_cells_are_read_by_header_from_first_sheet(spark, tmp_path, shared):
    lines = [
        DEFAULT_POSTING | {"Text": " a <b>\n&c ", "Entry Date": 45306},
        {},
        {"Text": ""},
        {"Notes": "only a note"},
    ]
    content = build_workbook(
        {"Lines": journal_rows(*lines), "Older": journal_rows(DEFAULT_POSTING)},
        shared=shared,
    )
    file_rows = [
        make_file_row("journals/2024/a.XLSX", content),
        make_file_row("journals/2024/cut short.xlsx", content[:-30]),
        make_file_row(
            "journals/2024/no headers.xlsx",
            build_workbook({"Lines": [["Text"], ["x"]]}),
        ),
        make_file_row("journals/2024/old format.xls", content),
    ]
    scanned = files.scan_journal_workbooks(
        spark, write_inputs(tmp_path, workbook_files=file_rows), f"{tmp_path}/out"
    )
    assert row_multiset(
        scanned,
        "row_no company_code gl_account posting_date entry_date line_text flow_type",
    ) == Counter(
        [
            (2, "3001", "0010", "2024-01-15", "45306", " a <b>\n&c ", None),
            (5, *[None] * 6),
        ]
    )
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/out/skipped_journal_workbooks")
    ) == Counter(
        [
            ("journals/2024/cut short.xlsx", "damaged"),
            ("journals/2024/no headers.xlsx", "missing_header"),
        ]
    )


def test_lookup_cells_stay_aligned_and_duplicate_headers_are_suffixed(spark, tmp_path):
    sheets = {
        "Notes": [["ignored"], ["x"]],
        "SAP": [
            ["Title"],
            ["Conta", None, "Conta", "Conta"],
            ["0010", "headless", None, "A1"],
        ],
        "FX": [["PERIOD", "FX_RATE_AVG"], [], [45292.75, "1.100000"], ["soon"]],
    }
    data_dir = write_inputs(
        tmp_path,
        workbook_files=[make_file_row("lookups/a.xlsx", build_workbook(sheets))],
    )
    assert row_multiset(
        files.scan_lookup_workbooks(spark, data_dir).drop("file_path")
    ) == Counter(
        [("SAP", 3, "Conta", "0010"), ("SAP", 3, "Conta.2", "A1")]
        + [
            ("FX", 3, "PERIOD", "2024-01-01"),
            ("FX", 3, "FX_RATE_AVG", "1.100000"),
            ("FX", 4, "PERIOD", "soon"),
        ]
    )


def test_sheet_parser_handles_xml_edge_cases(spark):
    header = '<row><c t="str"><v>PERIOD</v></c><c t="str"><v>Name</v></c></row>'
    rich_text_runs = "<r><t>a_x000D_</t></r><r><t>b</t></r><rPh><t>hint</t></rPh>"
    row = f'<row><c><v>1</v></c><c t="inlineStr"><is>{rich_text_runs}</is></c></row>'
    file_rows = [
        make_file_row(
            "sound",
            build_workbook(
                {"FX": header + row}, properties='<workbookPr date1904="1"/>'
            ),
        ),
        make_file_row(
            "breaks late", build_workbook({"FX": header + row * 6000 + "<row><c>"})
        ),
    ]
    rows = scan_lookup_sheets(
        make_input_df(spark, "workbook_files", file_rows)
    ).collect()
    assert sorted(
        (row.file_path, row.row_no, row.cells, row.problem) for row in rows
    ) == [
        ("breaks late", None, None, "damaged"),
        ("sound", 2, {"PERIOD": "1904-01-02", "Name": "a\rb"}, None),
    ]


def test_manifest_diff_matches_exact_paths_without_extension(spark, tmp_path):
    workbook_paths = [
        "journals/a.1.xlsx",
        "journals/b.xlsx",
        "journals/b.XLSX",
        "journals/C.xlsx",
        "lookups/d.xlsx",
    ]
    data_dir = write_inputs(
        tmp_path,
        workbook_files=[make_file_row(path, b"") for path in workbook_paths],
        csv_files=[
            make_file_row(path, b"")
            for path in ("journals/a.1.csv", "journals/c.csv", "journals/b.txt")
        ],
    )
    assert row_multiset(files.manifest_diff(spark, data_dir)) == Counter(
        [("journals/b", "csv"), ("journals/C", "csv"), ("journals/c", "workbook")]
    )


def test_csv_and_workbook_lines_map_identically_and_csv_takes_precedence(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path,
        workbook_files=[
            make_file_row(
                "journals/2024/new.xlsx",
                build_workbook({"Lines": journal_rows(DEFAULT_POSTING)}),
            ),
            make_file_row(
                "journals/2024/both.xlsx",
                build_workbook(
                    {"Lines": journal_rows(DEFAULT_POSTING, DEFAULT_POSTING)}
                ),
            ),
            make_file_row("journals/2024/damaged.xlsx", b"PK"),
        ],
        csv_files=[
            make_file_row(
                "journals/2024/both.csv",
                journal_csv(
                    DEFAULT_POSTING | {"Posting Date": "15/1/2024"}, DEFAULT_POSTING
                ),
            )
        ],
        account_map=[(JAN, "0010", "A1000000")],
    )
    mapped = files.map_journal_folder(spark, data_dir, f"{tmp_path}/out")
    assert row_multiset(mapped, "file_path") == Counter(
        [("journals/2024/new.xlsx",), ("journals/2024/both.csv",)]
    )
    assert list(row_multiset(mapped.drop("file_path")).values()) == [2]
    assert set(row_multiset(mapped, "account posting_date amount_lc")) == {
        ("A1000000", date(2024, 1, 15), 1200)
    }
    converted = spark.read.csv(f"{tmp_path}/out/converted_workbooks", header=True)
    assert [(row["file_path"], row["Posting Date"]) for row in converted.collect()] == [
        ("journals/2024/new.xlsx", "2024-01-15")
    ]
    unmatched = spark.read.parquet(f"{tmp_path}/out/unmatched_journal_files")
    assert row_multiset(unmatched) == Counter([("journals/2024/damaged", "csv")])
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/out/rejected_journal_lines"), "raw_value"
    ) == Counter([("45306",)])


def test_mapping_sample_files_matches_mapping_loaded_table(spark, sample_dir, tmp_path):
    load_deliveries(spark, sample_dir, str(tmp_path))
    mapped = files.map_journal_folder(spark, sample_dir).drop("file_path")
    journal_cte = (
        f"WITH journal_lines AS (FROM '{tmp_path}/journal_lines.parquet/*.parquet')"
    )
    expected_sql = f"{journal_cte} SELECT {', '.join(mapped.columns)} FROM ({build_statement('mapped_journals')})"
    assert assert_matches_sql(mapped, expected_sql, sample_dir) > 0


def test_workbooks_are_loaded_exactly_once_despite_failed_run(
    spark, tmp_path, monkeypatch
):
    valid_workbook = build_workbook(
        {"Lines": journal_rows(DEFAULT_POSTING, DEFAULT_POSTING)}
    )
    first_batch = [
        make_file_row("journals/a.xlsx", valid_workbook),
        make_file_row("journals/converted.xlsx", valid_workbook),
    ]
    converted_csvs = [make_file_row("journals/converted.csv", "")]
    out_dir = f"{tmp_path}/out"
    load_new_workbooks(
        spark,
        write_inputs(
            tmp_path / "1", workbook_files=first_batch, csv_files=converted_csvs
        ),
        out_dir,
    )

    # Corrupt the already-loaded workbook so that the test fails if it is decoded again.
    content_by_name = {
        "a": b"garbage",
        "b": valid_workbook,
        "c": b"garbage",
        "d": build_workbook({"Lines": journal_rows()}),
    }
    second_batch = [
        make_file_row(f"journals/{name}.xlsx", content)
        for name, content in content_by_name.items()
    ]
    data_dir = write_inputs(tmp_path / "2", workbook_files=second_batch)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "create_text")
        load_new_workbooks(spark, data_dir, out_dir)
    load_new_workbooks(spark, data_dir, out_dir)

    assert row_multiset(load_new_workbooks(spark, data_dir, out_dir)) == Counter(
        [("journals/a.xlsx", 1, 2, "loaded"), ("journals/b.xlsx", 2, 2, "loaded")]
        + [("journals/c.xlsx", 2, 0, "rejected"), ("journals/d.xlsx", 2, 0, "loaded")]
    )
    store = WorkbookLoader(spark, out_dir).store
    assert row_multiset(store.read("lines"), "file_path") == Counter(
        {("journals/a.xlsx",): 2, ("journals/b.xlsx",): 2}
    )
    assert row_multiset(store.read("quarantine"), "file_bytes problem") == Counter(
        [(b"garbage", "damaged")]
    )
