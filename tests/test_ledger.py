"""Tests for journals, the unit ledger, revaluation and checks, using small hand-verifiable examples."""

from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    FEB,
    JAN,
    MAR,
    row_multiset,
    export_line,
    make_df,
    make_input_df,
    journal_line,
    package_line,
    scope_line,
    write_inputs,
)
from tieout.operators import journals, ledger
from tieout.operators.frames import conform_output
from tieout.operators.lookup import Lookup
from tieout.operators.periods import Cutoffs
from tieout.operators.revaluation import fx_revaluation
from tieout.plans.close import Close
from tieout.schemas import PUBLISHED_TABLES, RATE


def test_flow_classification_prioritizes_account_over_flow_type(spark):
    cases = [
        ("R7000000", "120", "JE", "F10"),
        ("P1000000", "120", "JE", "F20"),
        ("A4300000", "", "JE", "F20"),
        ("A1000000", None, "JE", "F15"),
        ("A4300000", "F30", "JE", "F30"),
        ("A4300000", "F3", "JE", "F15"),
        ("unmapped", None, "JE", "F15"),
        ("A1000000", "F30", "OPENING", "F00"),
        ("unmapped", None, "OPENING", "F00"),
        ("R7000000", None, "OPENING", "removed"),
    ]
    raw_lines = [
        journal_line(
            gl_account=account,
            flow_type=flow_type,
            file_path=f"2024/{name}.csv",
            line_text=flow,
        )
        for account, flow_type, name, flow in cases
    ]
    mapping = {
        (2024, account, account) for account, *_ in cases if account != "unmapped"
    }
    account_map = Lookup.of(make_df(spark, "fiscal_year gl_account account", mapping))
    lines = journals.classify_journals(
        journals.conform_journals(make_input_df(spark, "journal_lines", raw_lines)),
        account_map,
    )
    assert row_multiset(lines, "line_text flow posting_date") == Counter(
        (flow, flow, JAN if name == "OPENING" else date(2024, 1, 15))
        for *_, name, flow in cases[:-1]
    )


def test_excluded_lines_count_toward_difference_but_are_dropped_from_ledger(
    spark, tmp_path
):
    amounts_by_gl = {"1000000001": 70, "8800000001": 20, "8800000000": 4}
    data_dir = write_inputs(
        tmp_path,
        journal_lines=[
            journal_line(amount, gl_account=gl)
            for gl, amount in (amounts_by_gl | {"unmapped": 3}).items()
        ],
        package_lines=[package_line(100)],
        account_map=[(JAN, gl_account, "A1000000") for gl_account in amounts_by_gl],
    )
    assert row_multiset(
        Close(spark, data_dir).unit_ledger, "source account amount_lc"
    ) == Counter(
        [
            ("SAP", "A1000000", 70),
            ("SAP", "A1000000", 4),
            ("Differences", "A1000000", 6),
        ]
        + [("SAP", None, 3), ("Differences", None, -3)]
    )


@pytest.fixture(scope="module")
def falling_currency(spark, tmp_path_factory):
    """Return the revalued ledger of a unit whose packages match its journals and whose currency halves by March."""
    result_fields = {"d_ac": "R7000000", "d_fl": "F99"}
    data_dir = write_inputs(
        tmp_path_factory.mktemp("falling"),
        journal_lines=[
            journal_line(1000),
            journal_line(500, posting_date="1/2/2024"),
            journal_line(-800, gl_account="7"),
            # Revaluation runs through the ledger's last month, so this line extends it to March.
            journal_line(0, posting_date="1/3/2024"),
        ],
        package_lines=[
            package_line(ytd, period)
            for period, ytd in [(JAN, 1000), (FEB, 1500), (MAR, 1500)]
        ]
        + [package_line(800, period, **result_fields) for period in (JAN, FEB, MAR)],
        export_lines=[
            export_line("3001/A1000000/F15//0LIA01//", ytd * 100, scope, period)
            for period, ytd in [(JAN, 510), (FEB, 610), (MAR, 390)]
            for scope in ("NORTH", "GRP")
        ],
        scope_lines=[scope_line("3001", period) for period in (JAN, FEB, MAR)],
        scope_aliases=[("GRP-NORTH", "NORTH")],
        account_map=[(JAN, "1000000001", "A1000000"), (JAN, "7", "R7000000")],
        fx_rates=[
            (None, JAN, "USD", 2, 1.6),
            (None, FEB, "USD", 2.5, 2),
            (None, MAR, "USD", 4, 2.5),
        ],
    )
    return Close(spark, data_dir).revalued_ledger.checkpoint()


def test_balances_are_revalued_at_closing_rates_and_results_at_average_rates(
    falling_currency,
):
    sap_df = falling_currency.filter("source = 'SAP'")
    originals_df = sap_df.filter("entry_type = 'Original'")
    assert row_multiset(originals_df, "period amount_eur") == Counter(
        [(JAN, 500), (FEB, 200), (JAN, -500)]
    )
    assert row_multiset(
        sap_df.filter("entry_type = 'Revaluation'"),
        "account origin_period period amount_eur",
    ) == Counter(
        [
            ("A1000000", JAN, FEB, -100),
            ("A1000000", JAN, MAR, -150),
            ("A1000000", FEB, MAR, -75),
        ]
        + [("R7000000", JAN, FEB, 100), ("R7000000", JAN, MAR, 80)]
    )


def test_consolidation_differences_offset_revaluations_by_origin_period(
    falling_currency,
):
    differences_df = falling_currency.filter(
        "source = 'Differences Consol' AND account = 'A1000000'"
    )
    assert row_multiset(differences_df, "origin_period period amount_eur") == Counter(
        [
            (JAN, JAN, 10),
            (JAN, FEB, 100),
            (JAN, MAR, 150),
            (FEB, FEB, -100),
            (FEB, MAR, 75),
            (MAR, MAR, -220),
        ]
    )
    assert set(row_multiset(differences_df, "entry_type gl_account profit_center")) == {
        ("Original", "A1000000", "30010000")
    }


def test_sum_of_all_sources_equals_group_figures(falling_currency):
    totals = (
        falling_currency.groupBy("account", "period")
        .agg(F.sum("amount_eur").alias("total"))
        .filter("total != 0")
    )
    assert row_multiset(totals) == Counter(
        [("A1000000", JAN, 510), ("A1000000", FEB, 100), ("A1000000", MAR, -220)]
    )


_RATES = st.none() | st.decimals("-999999.999999", "999999.999999", places=6).filter(
    lambda r: r == 0 or abs(r) > 0.01
)


@given(
    st.lists(
        st.decimals("-99999999999999.9999", "99999999999999.9999", places=4),
        min_size=40,
        max_size=80,
    ),
    st.lists(_RATES, min_size=12, max_size=12),
)
@example(
    [
        Decimal(text)
        for text in (
            "0.0001",
            "-0.0001",
            "0.0003",
            "99.9999",
            "-100",
            "99999999999.9999",
            "-1",
            "1",
        )
    ],
    [
        Decimal(text)
        for text in (
            "200",
            "40",
            "-200",
            "0.000001",
            "999999.999999",
            "0",
            "3",
            "3",
            "1",
            "8",
            "64",
            "7",
        )
    ],
)
def test_revaluation_matches_exact_decimal_arithmetic(spark, amounts, monthly_rates):
    ctx = Context(prec=60, rounding=ROUND_HALF_UP)
    months = [date(2024, month, 1) for month in range(1, 13)]
    expected = defaultdict(Decimal)
    rows = [
        {
            "source": "SAP",
            "period": JAN,
            "currency": "X",
            "document_number": str(i // 2),
            "amount_lc": amount,
        }
        for i, amount in enumerate(amounts)
    ]
    for row in rows:
        values = [
            ctx.quantize(ctx.divide(row["amount_lc"], r), Decimal("1e-6")) if r else 0
            for r in monthly_rates
        ]
        for month, previous, current in zip(months[1:], values, values[1:]):
            expected[row["document_number"], month] += current - previous

    rate_rows = [("X", month, rate, 1) for month, rate in zip(months, monthly_rates)]
    rates_df = make_df(
        spark,
        "currency period closing_rate average_rate",
        rate_rows,
        closing_rate=RATE,
        average_rate=RATE,
    )
    ledger_df = make_df(spark, " ".join(PUBLISHED_TABLES["unit_ledger"].names), rows)
    revaluations = fx_revaluation(ledger_df, Lookup.of(rates_df), Cutoffs(months))
    assert row_multiset(revaluations, "document_number period amount_eur") == Counter(
        (*key, delta) for key, delta in expected.items() if delta
    )


def test_materiality_filter_keeps_only_amounts_above_one_cent(spark):
    entries = make_df(spark, "amount_eur", [(0.01,), (-0.01,), (None,), (0.011,)])
    assert row_multiset(ledger.filter_material_entries(entries)) == Counter(
        [(Decimal("0.011"),)]
    )


def make_lite_ledger(spark, rows):
    return conform_output(
        make_df(spark, "unit account flow period amount_eur", rows),
        PUBLISHED_TABLES["lite_ledger"],
    )
