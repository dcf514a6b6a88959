"""Reconciliation of journals, packages and group figures.

The three satisfy: journals + package differences + consolidation differences = group figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tieout import chart
from tieout.operators.frames import drop_immaterial, subtract, sum_by
from tieout.operators.lookup import Lookup
from tieout.operators.periods import Cutoffs
from tieout.operators.scopes import attach_unit_attributes
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import EUR, LEDGER_KEY, MONEY, MONEY_TOTAL, PACKAGE_KEY

_MONTHLY_KEY = (*PACKAGE_KEY, "period")
_EXTRA_DIMENSIONS = ("dim_le", "dim_nu")


def journal_totals(journals: DataFrame) -> DataFrame:
    """Sum classified journal lines by package key and month."""
    return sum_by(journals, _MONTHLY_KEY, amount_lc=MONEY_TOTAL)


def package_differences(
    packages: DataFrame,
    journals: DataFrame,
    scopes: Lookup,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Subtract journal lines or totals from monthly packages for every key on either side, keeping zero differences.

    Scope and currency depend only on unit and month, so they are looked up after aggregation instead of per line.
    """
    differences = subtract(packages, journals, _MONTHLY_KEY, amount_lc=MONEY)
    return attach_unit_attributes(differences, scopes, rules).select(
        *LEDGER_KEY, "amount_lc", "currency"
    )


def consolidation_differences(
    group_figures: DataFrame, booked: DataFrame, cutoffs: Cutoffs
) -> DataFrame:
    """Subtract the booked EUR amounts (originals and revaluations) from group figures, up to the ledger's cutoffs.

    ``group_figures`` must include ``currency``. A revaluation is offset under the origin period of the amount it
    revalues. The ledger lacks the two extra export dimensions, so it only matches figures where they are unset.
    """
    figures = cutoffs.apply(group_figures).withColumn("origin_period", col("period"))
    differences = subtract(
        figures.fillna(chart.NO_CODE, _EXTRA_DIMENSIONS),
        booked.withColumns(dict.fromkeys(_EXTRA_DIMENSIONS, lit(chart.NO_CODE))),
        [*LEDGER_KEY, "origin_period", "currency", *_EXTRA_DIMENSIONS],
        amount_eur=EUR,
    )
    return drop_immaterial(differences, "amount_eur")


def dual_currency_differences(group_figures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Subtract the ledger from group figures in both local currency and EUR, keeping zero differences.

    Both inputs must have both amount columns.
    """
    return subtract(
        group_figures,
        ledger,
        [*LEDGER_KEY, "currency"],
        amount_lc=MONEY,
        amount_eur=EUR,
    )
