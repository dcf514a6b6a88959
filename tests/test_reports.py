"""Tests for each report, using small inputs and hand-computed expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    row_multiset,
    export_line,
    package_line,
    posting,
    scope_line,
)
from tieout.plans import jobs, steps
from tieout.reports import (
    audit,
    consolidation,
    differences,
    explanations,
    financials,
    intercompany,
)


def make_north_and_group_exports(key, amount_cents, period=JAN):
    """Build matching export lines for the sub-group and the whole group, so that the bridge is empty."""
    return [export_line(key, amount_cents, scope, period) for scope in ("GRP", "NORTH")]


def test_closing_rate_values_are_null_without_currency(spark, small_group):
    lines = [posting(20), posting(3, company_code="3002")]
    data_dir = small_group(
        journal_lines=lines, package_lines=[package_line(20, d_ac="A1")]
    )
    assert row_multiset(steps.closing_rate_values(spark, data_dir)) == Counter(
        [
            ("3001", "A1", "F15", JAN, "USD", 20, 5, 10, 5),
            ("3002", "A1", "F15", JAN, None, 0, None, None, None),
        ]
    )


def test_profit_center_list_applies_defaults_and_ignores_immaterial_lines(
    spark, small_group
):
    lines = [
        posting(10, profit_center="P1"),
        posting(10, profit_center="-"),
        posting("0.02", profit_center="tiny"),
    ]
    data_dir = small_group(
        journal_lines=lines, export_lines=[export_line("/A1/F15////", 100)]
    )
    assert row_multiset(jobs.profit_center_list(spark, data_dir)) == Counter(
        [("3001", "P1"), ("3001", "30010000"), ("-", "-0000")]
    )


def test_translation_reserve_splits_into_opening_and_movement_components(
    spark, small_group
):
    lines = [
        package_line(10, d_fl="F00"),
        package_line(40),
        package_line(9, d_ac="R1", d_fl="F99"),
    ]
    data_dir = small_group(
        package_lines=[*lines, package_line(8, d_ru="3002", d_ac="P1")]
    )
    assert row_multiset(consolidation.translation_reserve(spark, data_dir)) == Counter(
        [
            ("3001", JAN, "A", 10, 40, "USD", -5, 10, 5),
            ("3002", JAN, "P", 0, -8, None, None, None, None),
        ]
    )


def test_perimeter_changes_compare_only_months_with_scope_files(spark, small_group):
    unit_periods = [("3001", JAN), ("3001", MAR), ("3002", MAR), ("3003", APR)]
    data_dir = small_group(
        scope_lines=[
            *(scope_line(*entry) for entry in unit_periods),
            scope_line("3001", APR, currency=None, fin_pct=60),
        ],
        extra_units=[("3009",)],
        export_lines=make_north_and_group_exports("3003/A1/F15////", 500, APR),
    )
    assert row_multiset(consolidation.perimeter_changes(spark, data_dir)) == Counter(
        [
            ("3001", APR, "fin_pct, currency", "NORTH", "NORTH", 0),
            ("3002", APR, "left", "NORTH", None, 0),
        ]
        + [("3003", APR, "joined", None, "NORTH", 5)]
    )


def test_group_statement_has_subtotals_and_carries_ytd_through_inactive_months(
    spark, small_group
):
    lines = make_north_and_group_exports(
        "3001/A1/F15////", 100
    ) + make_north_and_group_exports("3001/A1/F15////", 100, FEB)
    statement = financials.group_statement(
        spark,
        small_group(export_lines=[*lines, export_line("/A2/F15////", 200, period=FEB)]),
    )
    january_rows = [
        (scope, account, JAN, 1, 1)
        for scope in ("NORTH", None)
        for account in ("A1", None)
    ]
    assert row_multiset(statement.drop("account_class")) == Counter(
        [
            *january_rows,
            ("NORTH", "A1", FEB, 0, 1),
            ("NORTH", None, FEB, 0, 1),
            (None, "A1", FEB, 0, 1),
        ]
        + [
            ("CH", "A2", FEB, 2, 2),
            ("CH", None, FEB, 2, 2),
            (None, "A2", FEB, 2, 2),
            (None, None, FEB, 2, 3),
        ]
    )


def test_fixed_assets_roll_forward_by_flow(spark, small_group):
    flows = {
        "F00": 10_000,
        "F20": 3000,
        "F30": -500,
        "F32": -200,
        "F45": 400,
        "F80": 100,
        "": 900,
    }
    data_dir = small_group(
        export_lines=[
            line
            for flow, amount in flows.items()
            for line in make_north_and_group_exports(f"3001/A421/{flow}////", amount)
        ],
        journal_lines=[posting(50)],
        account_map=[(JAN, "1", "A421")],
    )
    assert financials.fixed_asset_rollforward(spark, data_dir).collect() == [
        ("3001", "A42", 2024, 100, 30, -7, 4, 1, 9, 137, 25)
    ]


def test_profit_centers_with_tied_results_share_rank(spark, small_group):
    lines = [
        posting(amount, "2", profit_center=center)
        for amount, center in [(-40, "P1"), (-40, "P2"), (-8, "P3")]
    ]
    results = financials.profit_center_results(spark, small_group(journal_lines=lines))
    assert row_multiset(results.drop("unit", "period")) == Counter(
        [
            ("P1", 10, 10, 1),
            ("P2", 10, 10, 1),
            ("P3", 2, 2, 3),
            ("30010000", -22, -22, 4),
        ]
    )


def test_constant_currency_growth_uses_prior_year_rate_and_skips_currency_changes(
    spark, small_group
):
    next_jan = date(2025, 1, 1)
    data_dir = small_group(
        package_lines=[
            package_line(amount, month, d_ru=unit, d_ac="R1", d_fl="F99")
            for unit in ("3001", "3002")
            for amount, month in [(40, JAN), (100, next_jan)]
        ],
        scope_lines=[
            scope_line("3001"),
            scope_line("3002"),
            scope_line("3001", next_jan),
            scope_line("3002", next_jan, currency="GBP"),
        ],
        fx_rates=[
            (None, JAN, "USD", 1, 4),
            (None, next_jan, "USD", 1, 5),
            (None, next_jan, "GBP", 1, 1),
        ],
    )
    growth = financials.constant_currency_growth(spark, data_dir)
    assert growth.collect() == [
        ("3001", next_jan, "USD", -100, -40, -20, -10, -25, -15, 5)
    ]


def test_group_share_of_fully_consolidated_units_rounds_half_to_even(
    spark, small_group
):
    ownership = {"3001": (100, 50), "3002": (100, None), "3003": (99, 50)}
    data_dir = small_group(
        scope_lines=[
            scope_line(unit, conso_pct=conso, fin_pct=interest)
            for unit, (conso, interest) in ownership.items()
        ],
        export_lines=[export_line(f"{unit}/R1/F99////", -5) for unit in ownership],
    )
    amounts = [Decimal(cents) / 100 for cents in (5, 2, 3)]
    assert row_multiset(financials.minority_interests(spark, data_dir)) == Counter(
        [("3001", JAN, 50, *amounts), ("3002", JAN, None, amounts[0], None, None)]
    )


def test_difference_ageing_treats_one_cent_gap_as_cleared(spark, small_group):
    ytd_by_month = {JAN: 5, FEB: 9, MAR: "0.01", APR: -2}
    data_dir = small_group(
        package_lines=[
            package_line(ytd, month, d_au=None) for month, ytd in ytd_by_month.items()
        ]
    )
    ageing_df = differences.difference_ageing(spark, data_dir)
    assert row_multiset(
        ageing_df,
        "audit_id first_period last_period n_months peak_lc last_gap_lc status",
    ) == Counter(
        [(None, JAN, FEB, 2, 9, 9, "cleared"), (None, APR, APR, 1, 2, -2, "open")]
    )


def test_consolidation_difference_is_broken_down_by_cause(spark, small_group):
    # The ledger balance is 80 USD: 40 EUR (Jan) and 16 EUR (Feb) at closing rates, but 20 and 8 EUR at average rates.
    figures = [("F15", 2500, JAN), ("F15", 1100, FEB), ("F80", 300, FEB)]
    data_dir = small_group(
        journal_lines=[
            posting(80),
            posting(20, "9900000000"),
            posting(0, posting_date="2024-02-01"),
        ],
        package_lines=[package_line(100, month, d_ac="A1") for month in (JAN, FEB)],
        account_map=[(JAN, "1", "A1"), (JAN, "9900000000", "A1")],
        export_lines=[
            line
            for flow, *rest in figures
            for line in make_north_and_group_exports(f"3001/A1/{flow}//0LIA01//", *rest)
        ]
        + [export_line("/A1/F80////", 700, period=FEB)],
    )
    assert row_multiset(
        differences.consolidation_difference_causes(spark, data_dir).drop("account")
    ) == Counter(
        [
            ("NORTH", "3001", JAN, -15, 0, 0, -20, 5, 0, True),
            ("NORTH", "3001", FEB, 13, 0, 3, 12, -3, 1, True),
        ]
        + [("CH", None, FEB, 7, 7, 0, 0, 0, 0, False)]
    )


def test_surplus_line_explains_at_most_one_shortfall(spark, small_group):
    packages = [package_line(44, d_ac=account) for account in ("A2", "A3", "A4")]
    data_dir = small_group(
        journal_lines=[posting(44, line_id=7)], package_lines=packages
    )
    assert row_multiset(
        explanations.explain_differences(spark, data_dir),
        "account status line_id effect_lc",
    ) == Counter(
        [("A1", "explained", 7, -44), ("A2", "explained", 7, 44)]
        + [("A3", "unexplained", None, None), ("A4", "unexplained", None, None)]
    )


def test_quantiles_return_posted_amounts_at_full_precision(spark, small_group):
    large_amount = Decimal("700000000000.0003")
    data_dir = small_group(
        journal_lines=[
            posting(-large_amount),
            *(posting(amount, "9") for amount in range(1, 101)),
        ]
    )
    assert row_multiset(audit.approx_amount_quantiles(spark, data_dir)) == Counter(
        [
            ("A1", "USD", 1, large_amount, large_amount, large_amount),
            (None, "USD", 100, 50, 90, 99),
        ]
    )


def test_intercompany_differences_of_ten_or_more_are_mismatches(spark, small_group):
    reported = [
        ("3001/A1/F15/3002", 5000),
        ("3002/P1/F15/3001", 4001),
        ("3002/R1/F99/3001", 1000),
        ("3001/A1/F15/3001", 9000),
    ]
    data_dir = small_group(
        export_lines=[
            export_line(f"{key}/0LIA01//", amount) for key, amount in reported
        ]
    )
    assert intercompany.intercompany_mismatches(spark, data_dir).collect() == [
        (JAN, "3001", "3002", "result", 0, -10, -10, True)
    ]


def test_intercompany_clusters_are_transitive_and_ignore_zero_amounts_and_third_parties(
    spark, small_group
):
    edges = [
        ("3", "2", 1),
        ("2", "3", 1),
        ("1", "2", 1),
        ("4", "5", 1),
        ("4", "3", 0),
        ("4", "S9999", 1),
        ("", "1", 1),
    ]
    data_dir = small_group(
        export_lines=[
            export_line(f"{unit}/A1/F15/{partner}///", amount)
            for unit, partner, amount in edges
        ]
    )
    assert row_multiset(
        intercompany.intercompany_clusters(spark, data_dir).drop("fiscal_year")
    ) == Counter(
        [
            ("1", "1", 3, 1),
            ("2", "1", 3, 2),
            ("3", "1", 3, 1),
            ("4", "4", 2, 1),
            ("5", "4", 2, 1),
        ]
    )


def test_partner_inference_requires_strict_majority(spark, small_group):
    partners = {
        "D1": ["3002", "3002", "nan"],
        "D2": ["3002", None],
        None: ["3002", "3002", None],
    }
    lines = [
        posting(4, erp_account=debtor, trading_partner=partner)
        for debtor in partners
        for partner in partners[debtor]
    ]
    inferred_df = intercompany.infer_missing_partners(
        spark, small_group(journal_lines=lines)
    )
    assert inferred_df.collect() == [
        (lines[2]["line_id"], "3001", "D1", JAN, 4, "3002", 2, 3)
    ]
