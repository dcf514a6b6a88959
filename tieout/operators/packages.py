"""Transform the units' year-to-date reporting packages into monthly movements in local currency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout import chart
from tieout.functions.codes import matches_code
from tieout.functions.paths import package_period
from tieout.operators.frames import with_columns_once, drop_immaterial, sum_by
from tieout.operators.lookup import Lookup
from tieout.operators.periods import ytd_to_monthly
from tieout.operators.reported import expand_third_party_rows, to_ledger_convention
from tieout.operators.scopes import attach_scope
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import MONEY, PACKAGE_BREAKDOWNS, PACKAGE_KEY


def filter_package_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop statistical accounts and flows, and breakdown rows that duplicate a figure at a finer grain."""
    return lines.filter(
        matches_code("d_ac", prefixes=chart.ACCOUNT_CLASSES)
        & matches_code("d_fl", prefixes=["F"])
        & ~matches_code("d_fl", prefixes=rules.statistical_flow_prefixes)
        & expr(" AND ".join(f"{name} IS NULL" for name in PACKAGE_BREAKDOWNS))
    )


def filter_units(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep the packages of the units that belong to this group."""
    return lines.filter(matches_code("d_ru", prefixes=[rules.package_unit_prefix]))


def clean_packages(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate to one signed year-to-date amount per period and key, recomputing third parties and dropping zeros."""
    with_period = with_columns_once(
        filter_units(filter_package_lines(lines, rules), rules),
        period=package_period("file_path"),
    )
    rows = with_period.filter("period IS NOT NULL").selectExpr(
        "period",
        "d_ru AS unit",
        "d_ac AS account",
        "d_fl AS flow",
        "d_au AS audit_id",
        "d_t1 AS partner",
        "p_amount AS amount_lc",
    )
    expanded = expand_third_party_rows(
        to_ledger_convention(rows, "amount_lc", rules), "amount_lc"
    )
    return drop_immaterial(
        sum_by(expanded, ["period", *PACKAGE_KEY], amount_lc=MONEY), "amount_lc"
    )


def monthly_movements(packages: DataFrame, last_month: date | None = None) -> DataFrame:
    """Convert cleaned packages to monthly movements, rounding to cents and dropping zeros."""
    movements = ytd_to_monthly(
        packages, PACKAGE_KEY, "amount_lc", last_month=last_month
    )
    return drop_immaterial(movements, "amount_lc", scale=2)


def monthly_packages(
    movements: DataFrame, scopes: Lookup, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``scope`` to monthly movements.

    The scope is joined last so that a unit's earlier amounts are not transferred when it changes scope.
    """
    return attach_scope(movements, scopes, rules).select(
        *PACKAGE_KEY, "period", "scope", "amount_lc"
    )
