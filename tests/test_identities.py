"""Tests for the accounting identities between views, on edge-case inputs with zero tolerance so nothing is dropped."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tieout.functions.codes import is_excluded_gl
from tieout.operators import exports, revaluation
from tieout.operators.frames import union_ledgers
from tieout.operators.periods import explode_months_until
from tieout.operators.reported import to_ledger_convention
from tieout.plans.close import Close
from tieout.rules import Rules
from tieout.schemas import EXPORT_KEY, LEDGER_KEY


@pytest.fixture(scope="module")
def close(spark, awkward_dir):
    return Close(spark, awkward_dir, rules=Rules(tolerance=Decimal(0)))


def nonzero_totals_by_key(df, keys, amount_col):
    """Return the non-zero totals by key. Assert that there are some, so that comparisons cannot pass vacuously."""
    rows = (
        df.groupBy(*keys)
        .agg(F.sum(amount_col).alias("total"))
        .filter("total != 0")
        .collect()
    )
    assert rows
    return {row[:-1]: row.total for row in rows}


def test_named_partners_and_third_parties_sum_to_reported_total(close):
    reported_df = to_ledger_convention(close.export_lines, "amount").filter(
        "partner IS NULL"
    )
    keys = exports.PARTNER_TOTAL_KEY
    assert nonzero_totals_by_key(
        close.normalize_exports, keys, "amount"
    ) == nonzero_totals_by_key(reported_df, keys, "amount")


def test_sub_groups_and_bridge_sum_to_group_total(close):
    figures = exports.filter_reported_group_rows(close.normalize_exports)
    keys = ["period", *EXPORT_KEY]
    group_df = figures.filter("scope = 'GRP'")
    assert nonzero_totals_by_key(
        exports.consolidation_bridge(figures), keys, "amount"
    ) == nonzero_totals_by_key(group_df, keys, "amount")


def test_unit_ledger_and_excluded_lines_sum_to_packages(close):
    combined_df = union_ledgers(
        close.unit_ledger, close.mapped_journals.filter(is_excluded_gl("gl_account"))
    )
    assert nonzero_totals_by_key(
        combined_df, LEDGER_KEY, "amount_lc"
    ) == nonzero_totals_by_key(close.monthly_packages, LEDGER_KEY, "amount_lc")


def test_original_entries_and_revaluations_sum_to_month_end_balances(close):
    entries = close.ledger_cutoffs.apply(
        union_ledgers(close.translated_ledger, close.revaluations)
    )
    snapshots = revaluation.cumulative_snapshots(
        close.unit_ledger, close.rates, close.ledger_cutoffs
    )
    keys = ["reporting_period", "unit", "account", "currency", "source"]
    cumulative_entries = explode_months_until(entries, "cutoff", "reporting_period")
    assert nonzero_totals_by_key(
        cumulative_entries, keys, "amount_eur"
    ) == nonzero_totals_by_key(snapshots, keys, "balance_eur")


@pytest.mark.parametrize("ledger", ["revalued_ledger", "lite_ledger"])
def test_all_sources_sum_to_group_figures(close, ledger):
    figures = close.ledger_cutoffs.apply(close.monthly_group_figures).fillna("-")
    assert nonzero_totals_by_key(
        getattr(close, ledger), LEDGER_KEY, "amount_eur"
    ) == nonzero_totals_by_key(figures, LEDGER_KEY, "amount_eur")


@pytest.mark.parametrize("amount", ["amount_lc", "amount_eur"])
def test_flow_translated_ledger_sums_to_group_figures_in_both_currencies(close, amount):
    expected = nonzero_totals_by_key(close.group_figures_local, LEDGER_KEY, amount)
    assert (
        nonzero_totals_by_key(close.flow_translated_ledger, LEDGER_KEY, amount)
        == expected
    )
