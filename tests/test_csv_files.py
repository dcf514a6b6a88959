"""Tests for CSV reading and writing, using Python's csv module as the reference. The corrupt files are synthetic."""

import codecs
import csv
import io
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.builders import MAR, row_multiset, make_file_row, make_df, write_inputs
from tieout.plans import files
from tieout.schemas import (
    JOURNAL_HEADERS,
    PACKAGE_FIELDS,
    PERCENTAGES,
    REQUIRED_JOURNAL_HEADERS,
)
from tieout.sources import layouts
from tieout.sources.sinks import Output


def reference_csv_records(content: bytes, delimiter: str) -> list[list[str]]:
    is_utf16 = content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    try:
        text = content.decode("utf-16" if is_utf16 else "utf-8-sig")
    except UnicodeDecodeError:
        return []
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if record
    ]


def reference_csv_lines(
    data_dir, path_pattern, delimiter, headers, required_headers=(), numbers=()
):
    """Yield the file path and selected fields for each record in the matching files."""
    for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist():
        header, *records = reference_csv_records(file["file_bytes"], delimiter) or [[]]
        if re.fullmatch(path_pattern, file["file_path"]) and set(
            required_headers
        ) <= set(header):
            for record in records:
                fields = {
                    name: dict(zip(header, record)).get(csv_column) or None
                    for name, csv_column in headers.items()
                }
                yield file["file_path"], *(
                    Decimal(v) if v and name in numbers else v
                    for name, v in fields.items()
                )


def test_scan_journal_files_matches_reference_parser(spark, sample_dir):
    expected = reference_csv_lines(
        sample_dir,
        r"journals/.*\.csv",
        ",",
        JOURNAL_HEADERS,
        REQUIRED_JOURNAL_HEADERS.values(),
    )
    assert (
        row_multiset(files.scan_journal_files(spark, sample_dir))
        == Counter(expected)
        != Counter()
    )


def test_scan_package_files_matches_reference_parser(spark, sample_dir):
    headers = {name: name.upper() for name in PACKAGE_FIELDS}
    expected = reference_csv_lines(
        sample_dir,
        r"packages/\d{4}/(\d\d)/.* \1M.*",
        ";",
        headers,
        numbers=["p_amount"],
    )
    assert (
        row_multiset(files.scan_package_files(spark, sample_dir).drop("period"))
        == Counter(expected)
        != Counter()
    )


def test_scan_scope_files_matches_reference_parser(spark, sample_dir):
    expected = reference_csv_lines(
        sample_dir, "scopes/.*", ",", layouts.SCOPE_HEADERS, numbers=PERCENTAGES
    )
    assert (
        row_multiset(files.scan_scope_files(spark, sample_dir).drop("period"))
        == Counter(expected)
        != Counter()
    )


def test_scan_raw_export_files_matches_reference_parser(spark, sample_dir):
    expected = Counter()
    for file in pq.read_table(f"{sample_dir}/csv_files.parquet").to_pylist():
        for delimiter in (
            ",;" if re.fullmatch(r"exports/.*\.csv", file["file_path"]) else ""
        ):
            header, *records = reference_csv_records(file["file_bytes"], delimiter) or [
                []
            ]
            if len(header) == 4:
                non_empty_records = [
                    record for record in records if record[0] or record[2]
                ]
                expected.update(
                    (file["file_path"], delimiter, r[0] or None, r[2] or None)
                    for r in non_empty_records
                )
    scanned_df = files.scan_raw_export_files(spark, sample_dir)
    assert (
        row_multiset(scanned_df, "file_path delimiter line_key amount_text")
        == expected
        != Counter()
    )


_TEXT = st.text('ab ,;"\\\r\n\t#é\U0001f600﻿', max_size=6)
_DIALECT = st.tuples(
    st.sampled_from(["utf-8", "utf-16-le", "utf-16-be"]),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.permutations(range(3)),
)


def test_invalid_export_files_are_skipped_and_reported(spark, tmp_path):
    valid_csv = ";;Amount;\nkey;;1,5;\nshort\n"
    invalid_files = {
        "2024/03/bytes.csv": (valid_csv.encode() + b"\xc3(", "undecodable"),
        "2024/03/odd length.csv": (valid_csv.encode("utf-16") + b"x", "undecodable"),
        "2024/03/half a pair.csv": (
            valid_csv.encode("utf-16") + b"\x00\xd8a\x00",
            "undecodable",
        ),
        "2024/03/nothing.csv": (b"", "empty"),
        "2024/03/only a mark.csv": (codecs.BOM_UTF8, "empty"),
        "2024/03/narrow.csv": (b"a,b\n1,2\n", "unknown_layout"),
        "2024/13/sound.csv": (valid_csv, "misfiled"),
    }
    file_rows = [
        make_file_row(f"exports/{path}", content)
        for path, (content, _) in invalid_files.items()
    ]
    data_dir = write_inputs(
        tmp_path,
        csv_files=[
            *file_rows,
            make_file_row("exports/2024/03/a.csv", valid_csv.encode("utf-16")),
        ],
    )
    lines_df = files.scan_raw_export_files(spark, data_dir, f"{tmp_path}/out").drop(
        "file_path"
    )
    assert row_multiset(lines_df) == Counter(
        [("UTF-16", ";", "key", "1,5"), ("UTF-16", ";", "short", None)]
    )
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/out/skipped_export_files")
    ) == Counter(
        (f"exports/{path}", skip_reason)
        for path, (_, skip_reason) in invalid_files.items()
    )


def test_converts_each_export_file_on_disk_without_modifying_source(spark, tmp_path):
    contents = {
        "exports/2024/03/GRP 100% a+é.csv": ",,Amount,\n,,,\n0301/P1/F15////,,500,\nbroken,,1,\n",
        "exports/2024/03/GRP Ενοποιημένα στοιχεία Ιανουαρίου.csv": ",,Amount,\n0301/P1/F15/3002///,,200,\n",
        "exports/2024/03/LC/GRP c.csv": "RU,AC,T1,AU,FL,VL,D_LE,D_NU,D_SP,SC,D_PE\n007,P1,,,F15,-1.5,,,OLD,Plan,soon\n",
    }
    for path, text in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text, encoding="utf-8")
    first_path, second_path, third_path = contents
    converted_df = files.convert_export_folder(spark, str(tmp_path), f"{tmp_path}/out")
    assert row_multiset(
        converted_df, "file_path basis scope period unit partner amount"
    ) == Counter(
        [
            (first_path, "EUR", "GRP", MAR, "0301", "S9999", -5),
            (second_path, "EUR", "GRP", MAR, "0301", "3002", -2),
            (second_path, "EUR", "GRP", MAR, "0301", "S9999", 2),
            (third_path, "LC", "OLD", None, "007", None, Decimal("-1.5")),
        ]
    )
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/out/rejected_export_lines"), "raw_value"
    ) == Counter([("broken",)])
    assert row_multiset(
        files.convert_export_folder(spark, f"{tmp_path}/out")
    ) == row_multiset(converted_df)
    assert {
        path: (tmp_path / path).read_text(encoding="utf-8") for path in contents
    } == contents


def test_export_conversion_is_idempotent(spark, sample_dir, tmp_path):
    first_run_rows = row_multiset(
        files.convert_export_folder(spark, sample_dir, f"{tmp_path}/once")
    )
    assert (
        row_multiset(files.convert_export_folder(spark, f"{tmp_path}/once"))
        == first_run_rows
        != Counter()
    )


@given(st.lists(st.tuples(_TEXT, st.text(max_size=6)), min_size=50, max_size=100))
@example(
    [
        ("007", "nan"),
        (None, None),
        ('""', "\\"),
        (" a ", "a\r\nb\rc\n"),
        ("\x00", "null"),
        ("x" * 100_000, '\\"'),
    ]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    headers = {"unit": "RU", "line_text": "Text (in full)"}
    round_trip_df = Output(spark).write_csv(
        "texts", make_df(spark, "unit line_text", rows), headers
    )
    assert row_multiset(round_trip_df) == Counter(
        (unit or None, line_text or None) for unit, line_text in rows
    )


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    df = make_df(spark, "unit account", [("3001", "A1")])
    writer.write_csv("table", df, {"unit": "RU", "account": "AC"})
    with pytest.raises(Exception, match="header does not conform"):
        writer.read_csv("table", df.schema, {"unit": "AC", "account": "RU"}).collect()
