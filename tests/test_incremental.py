"""Tests for versioned tables and the incremental jobs that update them."""

from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error

from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    row_multiset,
    export_line,
    make_df,
    posting,
)
from tests.compare import assert_matches_sql
from tieout.incremental.documents import DocumentTable, merge_journal_documents
from tieout.incremental.late_postings import late_posting_restatement
from tieout.incremental.next_month import close_next_month
from tieout.incremental.scope_history import ScopeHistory
from tieout.plans.close import Close
from tieout.schemas import schema_of
from tieout.sources.folders import Folder
from tieout.sources.store import TableChange, VersionedStore, TableSpec
from tieout.statements import build_statement


def make_two_table_store(spark, store_dir):
    table_spec = TableSpec(schema_of("unit", "period"), "period")
    return VersionedStore(spark, str(store_dir), first=table_spec, second=table_spec)


def test_commit_overwrites_listed_partitions_and_appends_to_others(spark, tmp_path):
    store = make_two_table_store(spark, tmp_path)
    store.commit(
        "old",
        first=TableChange(
            make_df(spark, "unit period", [("old", JAN), ("old", FEB), ("old", MAR)])
        ),
    )
    store.commit(
        first=TableChange(
            make_df(spark, "unit period", [("new", FEB), ("new", MAR)]),
            [str(JAN), str(FEB)],
        )
    )

    reopened_store = make_two_table_store(spark, tmp_path)
    assert row_multiset(reopened_store.read("first")) == Counter(
        [("new", FEB), ("old", MAR), ("new", MAR)]
    )
    assert reopened_store.has_applied("old") and not reopened_store.has_applied("new")
    assert [Path(folder).name for folder in reopened_store.obsolete_folders()] == [
        f"part={JAN}",
        f"part={FEB}",
    ]


def test_small_commits_are_compacted_and_batch_history_is_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(VersionedStore, "writes_per_merge", 3)
    monkeypatch.setattr("tieout.sources.store._REMEMBERED_BATCHES", 2)
    for index, unit in enumerate("aabcdefghi"):
        make_two_table_store(spark, tmp_path).commit(
            str(index), first=TableChange(make_df(spark, "unit period", [(unit, JAN)]))
        )
    store = make_two_table_store(spark, tmp_path)
    assert store.version == 10 and row_multiset(store.read("first"), "unit") == Counter(
        zip("aabcdefghi")
    )
    assert len({Path(file).parent for file in store.read("first").inputFiles()}) == 2
    assert [store.has_applied(batch_id) for batch_id in "789"] == [False, True, True]


def test_commit_is_atomic_across_tables(spark, tmp_path):
    store = make_two_table_store(spark, tmp_path)
    df = make_df(spark, "unit period", [("old", JAN)])
    store.commit(first=TableChange(df))
    with pytest.raises(Exception, match="executor lost"):
        failing_df = df.withColumn("unit", raise_error("executor lost"))
        store.commit(
            "next",
            first=TableChange(df.withColumn("unit", lit("new")), [str(JAN)]),
            second=TableChange(failing_df),
        )
    assert row_multiset(store.read("first")) == Counter([("old", JAN)])
    assert store.read("second").isEmpty() and not store.has_applied("next")


def test_two_writers_cannot_create_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_merge_keeps_latest_delivery_regardless_of_batching_and_order(
    spark, awkward_dir, tmp_path
):
    lines = Close(spark, awkward_dir).journal_lines
    rows = lines.toArrow().to_pylist()
    latest_by_document = {}
    for row in sorted(rows, key=lambda row: (row["received_at"], row["file_path"])):
        latest_by_document[row["unit"], row["period"].year, row["document_number"]] = (
            row["received_at"],
            row["file_path"],
        )
    expected = Counter(
        (row["line_id"],)
        for row in rows
        if None in (row["unit"], row["document_number"])
        or latest_by_document[row["unit"], row["period"].year, row["document_number"]]
        == (row["received_at"], row["file_path"])
    )

    table = DocumentTable(spark, str(tmp_path))
    is_recent = col("received_at") > datetime(2024, 6, 1, tzinfo=UTC)
    for batch_filter in (
        is_recent & (col("amount_lc") > 0),
        ~is_recent,
        is_recent,
        ~is_recent,
    ):
        table.merge(lines.filter(batch_filter))
    assert row_multiset(table.read(), "line_id") == expected
    assert (
        row_multiset(
            merge_journal_documents(spark, awkward_dir, str(tmp_path)), "line_id"
        )
        == expected
    )


def test_merge_is_idempotent_for_same_batch_id(spark, awkward_dir):
    table = DocumentTable(spark)
    lines = Close(spark, awkward_dir).journal_lines
    table.merge(lines, "January")
    table.merge(lines, "January")
    assert table.store.version == 1


def test_incremental_scope_history_matches_full_refresh(spark, awkward_dir):
    history = ScopeHistory(spark)
    scopes = Close(spark, awkward_dir).scopes.rows
    for start, end in [
        (JAN, MAR),
        (APR, APR),
        (MAR, date(2024, 12, 1)),
        (date(2025, 1, 1), date(2025, 1, 1)),
    ]:
        history.merge(scopes.filter(col("period").between(start, end)))
    assert_matches_sql(history.read(), build_statement("scope_history"), awkward_dir)
    with pytest.raises(ValueError, match="The history runs to 2025-01-01"):
        history.merge(scopes.filter(col("period") == FEB))


def test_corrected_scope_file_reverts_incorrect_history_version(spark):
    def make_scope_df(period, currency):
        columns = "unit period currency conso_method conso_pct own_pct fin_pct scope"
        return make_df(spark, columns, [("3001", period, currency)])

    history = ScopeHistory(spark)
    history.merge(make_scope_df(JAN, "USD"))
    history.merge(make_scope_df(FEB, "GBP"))
    assert row_multiset(history.read(), "version_no valid_from valid_to") == Counter(
        [(1, JAN, JAN), (2, FEB, None)]
    )
    history.merge(make_scope_df(FEB, "USD"))
    assert row_multiset(history.read(), "version_no valid_from valid_to") == Counter(
        [(1, JAN, None)]
    )


def test_close_next_month_does_not_rewrite_closed_months(spark, awkward_dir, tmp_path):
    closed_files = set(
        close_next_month(spark, awkward_dir, str(tmp_path), month=MAR).inputFiles()
    )
    through_april_df = close_next_month(
        spark, awkward_dir, str(tmp_path), month=date(2024, 4, 30)
    )
    assert closed_files < set(through_april_df.inputFiles())
    assert_matches_sql(
        through_april_df,
        f"FROM ({build_statement('lite_ledger')}) WHERE period <= '{APR}'",
        awkward_dir,
    )


def test_close_next_month_does_not_compute_other_years(spark, small_group, tmp_path):
    lines = [posting(10), posting(20, posting_date="2024-02-01")]
    figures = [export_line("3001/A1/F15////", 100, period=FEB)]
    close_next_month(
        spark, small_group(journal_lines=lines), f"{tmp_path}/out", month=JAN
    )
    # Summing these lines would overflow and fail the job.
    prior_year_lines = [
        posting("999999999999", posting_date="2023-05-01") for _ in range(101)
    ]
    closed_df = close_next_month(
        spark,
        small_group(journal_lines=lines + prior_year_lines, export_lines=figures),
        f"{tmp_path}/out",
    )
    assert row_multiset(
        closed_df.filter("source = 'SAP'"), "period amount_eur"
    ) == Counter([(JAN, 5), (FEB, -3), (FEB, 4)])
