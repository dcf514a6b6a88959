"""Tests for exports and packages: signs, third parties, the consolidation bridge and YTD-to-monthly conversion."""

from collections import Counter
from datetime import date
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from tests.builders import (
    FEB,
    JAN,
    MAR,
    row_multiset,
    export_line,
    make_df,
    make_input_df,
    package_line,
)
from tieout.operators import exports, packages
from tieout.operators.periods import Cutoffs, fill_missing_months, ytd_to_monthly
from tieout.plans.close import Close


def parse_and_normalize(spark, lines):
    return exports.normalize_exports(
        exports.parse_export_lines(make_input_df(spark, "export_lines", lines))
    )


def test_normalize_scales_amounts_applies_signs_and_recomputes_third_parties(spark):
    raw_amounts = {
        "A4200000/F20/": 100000,
        "A4200000/F20/3002": 30000,
        "A4200000/F20/S9999": 99900,
        "A4200000/F99/": 100000,
        "P1000000/F15/3002": 20000,
        "P8800000/F10/": 50000,
        "R7000000/F99/": 50000,
        "R7000000/F10/": 50000,
    }
    lines = [export_line(None, None)] + [
        export_line(f"3001/{key}/0LIA01//", amount)
        for key, amount in raw_amounts.items()
    ]
    assert row_multiset(
        parse_and_normalize(spark, lines), "account flow partner amount"
    ) == Counter(
        [
            ("A4200000", "F20", "3002", 300),
            ("A4200000", "F20", "S9999", 700),
            ("P1000000", "F15", "3002", -200),
            ("P1000000", "F15", "S9999", 200),
            ("R7000000", "F10", "S9999", -500),
        ]
    )


def test_bridge_equals_group_minus_sub_groups(spark):
    reported_rows = [
        ("A1", "NORTH", 60),
        ("A1", "SOUTH", 30),
        ("A1", "GRP", 100),
        ("A2", "NORTH", 25),
        ("A3", "GRP", 5),
    ]
    lines = [
        export_line(f"3001/{account}/F15////", amount * 100, scope)
        for account, scope, amount in reported_rows
    ]
    sub_group_rows = [row for row in reported_rows if row[1] != "GRP"]
    assert row_multiset(
        exports.consolidation_bridge(parse_and_normalize(spark, lines)),
        "account scope amount",
    ) == Counter(
        [*sub_group_rows, ("A1", "CH", 10), ("A2", "CH", -25), ("A3", "CH", 5)]
    )


def test_group_figures_are_rounded_half_to_even_after_bridge(spark):
    cents_by_scope = {"NORTH": 0.5, "SOUTH": 1.5, "GRP": 5}
    lines = [
        export_line("3001/A1/F15////", amount, scope)
        for scope, amount in cents_by_scope.items()
    ]
    figures = exports.monthly_group_figures(parse_and_normalize(spark, lines))
    assert row_multiset(figures, "scope amount_eur") == Counter(
        [("SOUTH", Decimal("0.02")), ("CH", Decimal("0.03"))]
    )


def test_converted_figures_are_included_without_normalization(spark, small_group):
    converted_line = {
        "basis": "EUR",
        "scope": "GRP",
        "period": JAN,
        "account": "R1",
        "flow": "F10",
        "amount": -3,
    }
    close = Close(
        spark,
        small_group(
            converted_lines=[converted_line],
            export_lines=[export_line("/R1/F99////", 200)],
        ),
    )
    assert row_multiset(close.normalize_exports, "partner amount") == Counter(
        [(None, -3), ("S9999", -2)]
    )
    assert row_multiset(close.monthly_group_figures, "partner amount_eur") == Counter(
        [(None, -3), ("S9999", -2)]
    )


def test_every_export_line_is_accepted_rejected_or_blank(spark, awkward_dir):
    raw_df = Close(spark, awkward_dir).input("export_lines")
    blank_df = raw_df.filter("line_key IS NULL AND amount_text IS NULL")
    subsets = [
        exports.parse_export_lines(raw_df),
        exports.unreadable_export_lines(raw_df),
        blank_df,
    ]
    assert sum(subset.count() for subset in subsets) == raw_df.count()


def test_clean_packages_keeps_only_accounting_view(spark):
    excluded_cases = [
        {"d_ru": "4001"},
        {"d_ac": "X1"},
        {"d_fl": "FA1"},
        {"d_fl": "F99"},
        {"d_t1": "S9999"},
        {"d_area": ""},
    ]
    lines = [
        package_line(100),
        package_line(30, d_t1="3002"),
        *(package_line(7, **fields) for fields in excluded_cases),
    ]
    cleaned_df = packages.clean_packages(make_input_df(spark, "package_lines", lines))
    assert row_multiset(cleaned_df, "partner amount_lc") == Counter(
        [("3002", 30), ("S9999", 70)]
    )


def test_ytd_to_monthly_reverses_missing_keys_and_resets_each_year(spark):
    december = date(2023, 12, 1)
    steady_rows = [
        ("steady", JAN, 100),
        ("steady", FEB, 250),
        ("steady", MAR, 250),
        ("steady", december, 9),
    ]
    ytd_df = make_df(
        spark,
        "unit period amount",
        [*steady_rows, ("gap", JAN, 40), ("gap", MAR, 70), (None, FEB, 30)],
    )
    assert row_multiset(ytd_to_monthly(ytd_df, ["unit"], "amount")) == Counter(
        [
            ("steady", december, 9),
            ("steady", JAN, 100),
            ("steady", FEB, 150),
            ("steady", MAR, 0),
        ]
        + [
            ("gap", JAN, 40),
            ("gap", FEB, -40),
            ("gap", MAR, 70),
            (None, FEB, 30),
            (None, MAR, -30),
        ]
    )


_PERIODS = st.builds(date, st.integers(2024, 2025), st.integers(1, 12), st.just(1))


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), _PERIODS, st.integers(-99, 99)),
        min_size=20,
    )
)
def test_monthly_movements_sum_to_ytd_amounts(spark, ytd):
    movements = row_multiset(
        ytd_to_monthly(make_df(spark, "unit period amount", ytd), ["unit"], "amount")
    )
    for unit in ("a", "b", None):
        for month in {period for _, period, _ in ytd}:
            running_total = sum(
                a
                for u, p, a in movements
                if u == unit and p.year == month.year and p <= month
            )
            assert running_total == sum(
                a for u, p, a in ytd if u == unit and p == month
            )


def test_missing_months_are_filled_per_key_from_first_period_to_cutoff(spark):
    monthly_df = make_df(
        spark, "unit period amount", [("a", JAN, 1), ("a", MAR, 3), (None, FEB, 2)]
    )
    assert row_multiset(
        fill_missing_months(monthly_df, ["unit"], Cutoffs.of(monthly_df)),
        "unit period amount",
    ) == Counter(
        [("a", JAN, 1), ("a", FEB, 0), ("a", MAR, 3), (None, FEB, 2), (None, MAR, 0)]
    )
