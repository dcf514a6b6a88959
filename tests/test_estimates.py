"""Tests for approximate and statistical jobs, using error bounds, held-out lines and injected anomalies."""

from collections import Counter
from datetime import UTC, date, datetime

import pytest

from tests.builders import (
    FEB,
    JAN,
    row_multiset,
    make_df,
    journal_line,
    package_line,
    write_inputs,
)
from tests.compare import connect
from tieout.learning.account_suggestions import (
    apply_account_rules,
    suggest_group_accounts,
)
from tieout.learning.anomalies import journal_anomaly_scores
from tieout.learning.trends import forecast_closing_month
from tieout.plans.close import Close
from tieout.reports.audit import approx_amount_quantiles, approx_close_activity
from tieout.reports.explanations import explain_differences
from tieout.statements import build_statement


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def connect_with_mapped_lines(data_dir, result_df):
    """Return a DuckDB connection exposing the mapped journals as ``lines`` and ``result_df`` as ``result``."""
    db = connect(data_dir)
    extra_columns_sql = "SELECT line_id, vendor_no, user_name FROM journal_lines"
    db.execute(
        f"CREATE TABLE lines AS FROM ({build_statement('mapped_journals')}) JOIN ({extra_columns_sql}) USING (line_id)"
    )
    db.register("result", result_df.toArrow())
    return db


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, data_dir):
    db = connect_with_mapped_lines(data_dir, approx_amount_quantiles(spark, data_dir))
    exact_sql = "SELECT (account, currency), list_sort(list(abs(amount_lc))) FROM lines WHERE NOT is_opening GROUP BY ALL"
    values_by_group = dict(db.sql(exact_sql).fetchall())
    for account, currency, n, *estimates in db.sql("FROM result").fetchall():
        values = values_by_group.pop((account, currency))
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - quantile * n) <= 0.005 * n + 1
            ]
    assert not values_by_group


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    db = connect_with_mapped_lines(data_dir, approx_close_activity(spark, data_dir))
    exact_sql = """
        SELECT scope, year(period), coalesce(month(period), 0), count(*),
            count(DISTINCT unit || '/' || document_number), count(DISTINCT vendor_no), count(DISTINCT user_name)
        FROM lines GROUP BY scope, year(period), ROLLUP (month(period)) ORDER BY ALL
    """
    for exact_row, approx_row in zip(
        db.sql(exact_sql).fetchall(),
        db.sql("FROM result ORDER BY ALL").fetchall(),
        strict=True,
    ):
        assert exact_row[:4] == approx_row[:4]
        assert all(
            abs(exact - approx) <= 0.05 * exact
            for exact, approx in zip(exact_row[4:], approx_row[4:])
        )


def test_suggestion_accuracy_is_comparable_to_most_frequent_account_baseline(
    spark, data_dir, tmp_path
):
    suggestions = suggest_group_accounts(spark, data_dir, str(tmp_path))
    db = connect_with_mapped_lines(data_dir, suggestions)
    db.execute(
        "CREATE TABLE train AS FROM lines WHERE account IS NOT NULL AND line_id % 5 <> 0"
    )
    ((accuracy, baseline),) = db.sql("""
        SELECT avg((suggested_account = lines.account)::INT),
            avg((coalesce(usual, (SELECT mode(account ORDER BY account) FROM train)) = lines.account)::INT)
        FROM result JOIN lines USING (line_id)
        LEFT JOIN (SELECT lower(line_text) AS text, mode(account ORDER BY account) AS usual FROM train GROUP BY ALL)
            ON text IS NOT DISTINCT FROM lower(line_text)
        WHERE line_role = 'test'
    """).fetchall()
    assert accuracy >= baseline - 0.05
    assert spark.read.parquet(
        f"{tmp_path}/account_rules_accuracy"
    ).first().accuracy == pytest.approx(accuracy)
    valid_condition = "confidence BETWEEN 0 AND 1 AND suggested_account IN (SELECT account FROM train)"
    assert db.sql(
        f"SELECT line_id FROM result WHERE {valid_condition} ORDER BY 1"
    ).fetchall() == (db.sql("SELECT line_id FROM lines ORDER BY 1").fetchall())
    saved_rules = spark.read.parquet(f"{tmp_path}/account_rules")
    reapplied_df = apply_account_rules(
        Close(spark, data_dir).classified_journals, saved_rules
    )
    assert row_multiset(reapplied_df, "line_id suggested_account") == row_multiset(
        suggestions, "line_id suggested_account"
    )


def test_unseen_text_is_classified_by_tokens_without_training_on_held_out_lines(
    spark, tmp_path
):
    training_examples = [
        ("1", "office rent May"),
        ("1", "Rent June"),
        ("2", "diesel"),
        ("2", "petrol"),
        ("2", "fuel"),
    ]
    lines = [
        journal_line(line_id=5 * i + 1, gl_account=gl, line_text=text)
        for i, (gl, text) in enumerate(training_examples)
    ]
    lines += [journal_line(line_id=100, gl_account="3", line_text="rent of a crane")]
    lines += [
        journal_line(line_id=101, gl_account="unknown", line_text="RENT of a crane")
    ]
    data_dir = write_inputs(
        tmp_path, journal_lines=lines, account_map=[(JAN, gl, f"R{gl}") for gl in "123"]
    )
    predictions = suggest_group_accounts(spark, data_dir).filter("line_id >= 100")
    assert row_multiset(predictions, "line_role suggested_account") == Counter(
        [("test", "R1"), ("unmapped", "R1")]
    )


def test_forecast_fits_large_linear_values_with_zero_residual_and_excludes_closing_month(
    spark,
):
    history = [
        ("3001", "R1", date(2024, month, 1), 900_000_000_000 + 7 * month)
        for month in range(7, 13)
    ]
    short_history = [("3002", "R1", date(2024, 8, 1), 1)]
    packages = make_df(
        spark,
        "unit account period amount_lc",
        [*history, *short_history, ("3001", "R1", date(2025, 1, 1), 5)],
    )
    (fit,) = forecast_closing_month(packages).collect()
    assert (fit.n_months, fit.actual_lc) == (6, 5)
    assert (fit.slope, fit.expected_lc, fit.residual_sd) == pytest.approx(
        (7, 900_000_000_091, 0), abs=1e-3
    )


def test_injected_anomalies_outscore_normal_documents_with_expected_reason(
    spark, tmp_path
):
    default_fields = {
        "user_name": "BATCH",
        "entry_date": "2024-01-15",
        "line_text": "invoice 1",
    }
    normal_lines = [
        journal_line(
            90 + i % 20,
            **default_fields | {"line_text": f"Invoice {i}"},
            document_number=str(i),
        )
        for i in range(200)
    ]
    anomalies = {
        "account": {"gl_account": "9"},
        "amount": {"amount_local": "2500000"},
        "user": {"user_name": "GUEST"},
        "timing": {"entry_date": "2024-04-07"},
        "text": {"line_text": "as agreed"},
    }
    anomalous_lines = [
        journal_line(100, **default_fields | fields, document_number=reason)
        for reason, fields in anomalies.items()
    ]
    # Rarity is measured per unit: GUEST is rare in the default unit but common in 3002.
    other_unit_lines = [
        journal_line(company_code="3002", user_name="GUEST", document_number=str(i))
        for i in range(9)
    ]
    scores = journal_anomaly_scores(
        spark,
        write_inputs(
            tmp_path, journal_lines=normal_lines + anomalous_lines + other_unit_lines
        ),
    )
    assert scores.count() == 214
    assert row_multiset(
        scores.filter("anomaly_score > 1"), "document_number main_reason"
    ) == Counter(zip(anomalies, anomalies))


def test_every_document_gets_one_finite_score(spark, data_dir):
    db = connect_with_mapped_lines(data_dir, journal_anomaly_scores(spark, data_dir))
    scored_sql = "SELECT unit, fiscal_year, document_number, n_lines FROM result WHERE anomaly_score BETWEEN 0 AND 1e6"
    documents_sql = "SELECT unit, year(period), document_number, count(*) FROM lines WHERE unit || document_number NOT NULL"
    assert (
        db.sql(f"{scored_sql} ORDER BY ALL").fetchall()
        == db.sql(f"{documents_sql} GROUP BY ALL ORDER BY ALL").fetchall()
    )


def test_injected_differences_are_traced_to_source_lines(spark, tmp_path):
    def make_posting(line_id, amount, account_prefix, **fields):
        return (
            journal_line(
                amount,
                line_id=line_id,
                gl_account=f"{account_prefix}01",
                document_number=str(line_id),
            )
            | fields
        )

    late_timestamp = datetime(2024, 2, 20, tzinfo=UTC)
    lines = [
        make_posting(1, 100, "1"),
        make_posting(2, 11, "1", received_at=late_timestamp),
        make_posting(3, 22, "2"),
        make_posting(4, 23, "2", document_number="3", received_at=late_timestamp),
        make_posting(5, 33, "3", gl_account="399"),
        make_posting(6, 44, "4"),
        make_posting(7, 400, "4"),
        make_posting(8, 55, "1", company_code="3002"),
    ]
    january_ytd = {"A1": 100, "A2": 23, "A3": 33, "A4": 400, "A5": 44, "A6": 66}
    reported_ytd = {JAN: january_ytd, FEB: january_ytd | {"A1": 111}}
    data_dir = write_inputs(
        tmp_path,
        journal_lines=lines,
        package_lines=[
            package_line(ytd, month, d_ac=account)
            for month in reported_ytd
            for account, ytd in reported_ytd[month].items()
        ],
        account_map=[
            (JAN, f"{account_prefix}01", f"A{account_prefix}")
            for account_prefix in "1234"
        ],
    )
    assert row_multiset(
        explain_differences(spark, data_dir),
        "account period status cause line_id effect_lc",
    ) == Counter(
        [
            ("A1", JAN, "explained", "late", 2, -11),
            ("A1", FEB, "explained", "late", 2, 11),
            ("A2", JAN, "explained", "resent", 3, -22),
            (None, JAN, "explained", "unmapped", 5, -33),
            ("A3", JAN, "explained", "unmapped", 5, 33),
            ("A4", JAN, "explained", "misassigned", 6, -44),
            ("A5", JAN, "explained", "misassigned", 6, 44),
            ("A1", JAN, "explained", "no_package", 8, -55),
            ("A6", JAN, "unexplained", None, None, None),
        ]
    )


def test_effects_and_residual_sum_to_each_material_difference(spark, data_dir):
    db = connect_with_mapped_lines(data_dir, explain_differences(spark, data_dir))
    key_columns = "unit, account, flow, audit_id, partner, scope, period"
    explained_sql = f"SELECT {key_columns}, coalesce(sum(effect_lc), 0) + min(residual_lc) FROM result GROUP BY ALL"
    differences_sql = f"SELECT {key_columns}, amount_lc FROM ({build_statement('unit_ledger')}) WHERE line_id IS NULL AND abs(amount_lc) > 0.01"
    assert (
        db.sql(f"{explained_sql} ORDER BY ALL").fetchall()
        == db.sql(f"{differences_sql} ORDER BY ALL").fetchall()
    )
