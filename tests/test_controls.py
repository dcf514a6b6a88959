"""Tests for each control, using small inputs and hand-computed expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

from tests.builders import (
    FEB,
    JAN,
    MAR,
    row_multiset,
    export_line,
    package_line,
    posting,
    scope_line,
)
from tieout.controls import deliveries, exports, journals, ledger
from tieout.rules import Rules

JAN_15 = date(2024, 1, 15)
JAN_31 = date(2024, 1, 31)


def test_null_profile_counts_nulls_in_lines_differences_and_group_figures(
    spark, small_group
):
    lines = [posting(10), posting(6, "9", company_code=None)]
    data_dir = small_group(
        journal_lines=lines, export_lines=[export_line("/A1/F15////", 100)]
    )
    assert row_multiset(
        ledger.null_profile(spark, data_dir).filter("n_null > 0")
    ) == Counter(
        [
            ("unit_ledger", name, 4, 2)
            for name in ("unit", "account", "currency", "amount_eur")
        ]
        + [("group_figures", name, 1, 1) for name in ("unit", "audit_id", "currency")]
    )


def test_balance_totals_count_zero_amounts_and_group_unknown_units_as_other(
    spark, small_group
):
    data_dir = small_group(
        journal_lines=[
            posting(10),
            posting(-4),
            posting(0),
            posting(1, company_code=None),
        ],
        package_lines=[package_line(7, d_ac="P1")],
        export_lines=[export_line("3001/A1/F15////", 300)],
    )
    assert row_multiset(deliveries.balance_totals(spark, data_dir)) == Counter(
        [
            ("journals", "NORTH", JAN, 3, 10, -4, 6),
            ("journals", "OTHER", JAN, 1, 1, 0, 1),
        ]
        + [("packages", "NORTH", JAN, 1, 0, -7, -7), ("exports", "CH", JAN, 1, 3, 0, 3)]
    )


def test_period_coverage_expects_all_months_up_to_latest_in_any_feed(
    spark, small_group
):
    lines = [
        export_line(None, None, period=month, folder=folder)
        for month, folder in [(JAN, ""), (MAR, ""), (FEB, "LC/")]
    ]
    data_dir = small_group(
        export_lines=lines,
        package_lines=[package_line(1, file_path="2024/01/Package 02M.csv")],
    )
    assert sorted(
        deliveries.period_coverage(
            spark, data_dir, rules=Rules(sub_groups=())
        ).collect()
    ) == [
        ("EUR:GRP", 2024, True, [1, 3], MAR, 3, [2]),
        ("LC:GRP", 2024, False, [2], FEB, 3, [1, 3]),
        ("packages", 2024, True, [], None, 3, [1, 2, 3]),
        ("scopes", 2024, True, [1, 2], FEB, 3, [3]),
    ]


def test_only_flow_types_for_a_different_flow_count_as_overridden(spark, small_group):
    lines = [
        posting(1, "2", flow_type=flow_type)
        for flow_type in (None, "F10", "F20", "120", "F2")
    ]
    result_df = journals.check_result_flows(
        spark, small_group(journal_lines=[*lines, posting(1, flow_type="F20")])
    )
    assert result_df.collect() == [("2024/JE.csv", 5, 1, False, 2)]


def test_rejected_lines_report_first_validation_error(spark, small_group):
    data_dir = small_group(
        journal_lines=[
            posting("x", line_id=1, posting_date="30/2/2024"),
            posting(None, line_id=2),
            posting("1,000.5"),
        ],
        export_lines=[
            export_line(None, None),
            export_line("3001/A1", "x"),
            export_line("3001/A1/F15////", "1.234"),
        ],
    )
    assert row_multiset(
        deliveries.rejected_lines(spark, data_dir).drop("file_path")
    ) == Counter(
        [("journals", 1, "date", "30/2/2024"), ("journals", 2, "amount", None)]
        + [("exports", None, "key", "3001/A1"), ("exports", None, "amount", "1.234")]
    )


def test_lookup_conflicts_flag_null_vs_value_and_ignore_null_keys_and_budget_rates(
    spark, small_group
):
    data_dir = small_group(
        scope_lines=[
            scope_line("3001"),
            scope_line("3001"),
            scope_line(None),
            scope_line(None),
        ],
        company_currencies=[("3002", "GBP"), ("3002", None), ("3002", "GBP")],
        fx_rates=[
            ("Actual", JAN, "USD", 2, 2),
            ("Budget", JAN, "USD", 3, 3),
            (None, JAN_31, "USD", 2, 4),
        ],
    )
    assert row_multiset(deliveries.lookup_conflicts(spark, data_dir)) == Counter(
        [
            ("scope_lines", "3001", JAN, 2, 1, False),
            ("company_currencies", "3002", None, 3, 2, True),
        ]
        + [("fx_rates", "USD", JAN, 2, 2, True)]
    )


def test_unmapped_accounts_include_null_and_treat_leading_zeros_as_significant(
    spark, small_group
):
    lines = [
        posting(9),
        posting(5, "01"),
        posting(-3, "01", posting_date="31/1/2024"),
        posting(2, None, company_code=None),
    ]
    assert row_multiset(
        journals.unmapped_gl_accounts(spark, small_group(journal_lines=lines))
    ) == Counter(
        [
            (2024, "01", "USD", 2, 1, 2, 8, JAN_15, JAN_31),
            (2024, None, None, 1, 0, 2, 2, JAN_15, JAN_15),
        ]
    )


def test_currency_mismatches_flag_null_line_currency_but_not_null_unit_currency(
    spark, small_group
):
    lines = [
        posting(amount, local_currency=code)
        for amount, code in [(1, "USD"), (2, "EUR"), (-3, "EUR"), (4, None)]
    ]
    data_dir = small_group(
        journal_lines=[*lines, posting(5, company_code="3002", local_currency="EUR")]
    )
    assert row_multiset(journals.currency_mismatches(spark, data_dir)) == Counter(
        [("3001", JAN, "EUR", "USD", 2, 5), ("3001", JAN, None, "USD", 1, 4)]
    )


def test_opening_continuity_expects_prior_year_result_in_equity_within_one_cent(
    spark, small_group
):
    data_dir = small_group(
        journal_lines=[
            posting(100),
            posting(-30, "2"),
            posting("100.01", file_path="2025/OPENING.csv"),
        ],
        account_map=[(JAN, "1", "A1"), (JAN, "2", "R1"), (date(2025, 1, 1), "1", "A1")],
    )
    assert journals.opening_continuity(spark, data_dir).collect() == [
        (2025, "3001", "P8800000", 0, -30, 30)
    ]


def test_gl_exclusion_starts_strictly_above_upper_bound(spark, small_group):
    gl_accounts = [
        "8800000000",
        "8800000001",
        "8800000001",
        "02629900999",
        "9X00000000",
        None,
    ]
    data_dir = small_group(
        journal_lines=[posting(3, code) for code in gl_accounts],
        account_map=[(JAN, "8800000001", "A1")],
    )
    assert row_multiset(journals.excluded_gl_impact(spark, data_dir)) == Counter(
        [
            ("3001", JAN, "A1", "8800000001", 2, 6),
            ("3001", JAN, None, "02629900999", 1, 3),
        ]
    )


def test_account_remap_affects_only_postings_before_its_effective_month(
    spark, small_group
):
    data_dir = small_group(
        journal_lines=[
            posting(1),
            posting(2, posting_date="2024-02-01"),
            posting(3, "2"),
            posting(4, "3"),
        ],
        account_map=[(JAN, "1", "A1"), (JAN, "2", "R1"), (FEB, "1", "A2")],
    )
    assert row_multiset(journals.account_remap_impact(spark, data_dir)) == Counter(
        [("3001", JAN, "1", "A1", "A2", 1, 1), ("3001", JAN, "2", "R1", None, 1, 3)]
    )


def test_third_party_check_compares_reported_amount_with_total_minus_partners(
    spark, small_group
):
    reported = [
        ("A1", "", 1000),
        ("A1", "3002", 400),
        ("A1", "S9999", 601),
        ("A2", "3002", 400),
        ("A2", "S9999", 100),
    ]
    lines = [
        export_line(f"/{account}/F15/{partner}///", amount)
        for account, partner, amount in reported
    ]
    gaps_df = exports.third_party_check(
        spark, small_group(export_lines=[*lines, export_line("/A3/F15////", 9)])
    )
    assert row_multiset(
        gaps_df, "unit account reported recomputed has_total gap"
    ) == Counter([(None, "A2", 1, -4, False, 5)])


def test_closing_flow_check_treats_null_flow_as_movement(spark, small_group):
    reported = [
        ("A1", "F00", 100),
        ("A1", "", 200),
        ("A1", "F99", 301),
        ("P1", "F20", 2),
        ("R1", "F99", 700),
    ]
    lines = [
        export_line(f"3001/{account}/{flow}////", amount)
        for account, flow, amount in reported
    ]
    gaps_df = exports.closing_flow_check(spark, small_group(export_lines=lines))
    assert gaps_df.collect() == [
        ("EUR", "GRP", JAN, "3001", "P1", None, 0, Decimal("0.02"), 0, Decimal("-0.02"))
    ]


def test_translation_check_flags_gap_at_threshold_or_missing_rate(spark, small_group):
    reported = [
        ("3001/A1", 10_000, 6000),
        ("3001/R1", 10_000, 3499),
        ("3002/A1", 100, 100),
    ]
    lines = [
        export_line(
            f"{key}/{'F99' if 'R' in key else 'F15'}//0LIA01//", amount, folder=folder
        )
        for key, *amounts in reported
        for amount, folder in zip(amounts, ("LC/", ""))
    ]
    result_df = exports.export_translation_check(spark, small_group(export_lines=lines))
    assert row_multiset(
        result_df, "unit account fx_rate expected_eur gap_eur breach"
    ) == Counter(
        [
            ("3001", "A1", 2, 50, 10, True),
            ("3001", "R1", 4, -25, Decimal("-9.99"), False),
        ]
        + [("3002", "A1", None, None, None, True)]
    )


def test_missing_rate_exposure_reports_each_reason(spark, small_group):
    data_dir = small_group(
        journal_lines=[
            posting(3),
            posting(4, "2"),
            posting(5, posting_date="2024-02-01"),
            posting(6, company_code=None),
        ],
        fx_rates=[("Actual", JAN, "USD", 0, 2)],
    )
    assert row_multiset(ledger.missing_rate_exposure(spark, data_dir)) == Counter(
        [
            ("3001", JAN, "zero_rate", "USD", 2, 0, 6),
            ("3001", FEB, "no_rate", "USD", 2, 0, 10),
        ]
        + [(None, JAN, "no_currency", None, 2, 0, 12)]
    )


def test_three_way_reconciliation_balances_except_for_immaterial_cent(
    spark, small_group
):
    figures = [
        ("3001/A1/F15//0LIA01//", 7000, JAN),
        ("3001/A1/F15//0LIA01//", 3000, FEB),
        ("/A2/F15////", 1, FEB),
    ]
    data_dir = small_group(
        journal_lines=[posting(100)],
        package_lines=[
            package_line(120, JAN, d_ac="A1"),
            package_line(130, FEB, d_ac="A1"),
        ],
        export_lines=[
            export_line(key, ytd, scope, month)
            for key, ytd, month in figures
            for scope in ("GRP", "NORTH")
        ],
    )
    assert row_multiset(
        ledger.three_way_reconciliation(spark, data_dir).drop("scope")
    ) == Counter(
        [
            ("3001", "A1", JAN, 50, 10, 0, 10, 70, 0),
            ("3001", "A1", FEB, 0, 2, -36, -6, -40, 0),
        ]
        + [("-", "A2", FEB, 0, 0, 0, 0, Decimal("0.01"), Decimal("0.01"))]
    )
