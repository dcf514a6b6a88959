"""Exchange rate preparation and currency translation. Rates are quoted in local currency units per EUR."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, month, when, year

from tieout import chart
from tieout.functions.amounts import to_eur, to_local
from tieout.functions.codes import is_result
from tieout.functions.dates import to_period
from tieout.operators.frames import with_columns_once
from tieout.operators.lookup import Lookup, deduplicate_dropping_conflicts
from tieout.operators.scopes import attach_currency
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import RATE


def extract_rate_quotes(fx_rates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the valid rate quotes by currency and month. The result may contain duplicates and conflicts."""
    valid_rates = fx_rates.filter("currency IS NOT NULL AND rate_period IS NOT NULL")
    return valid_rates.filter(
        ~col("scenario").eqNullSafe(rules.ignored_rate_scenario)
    ).select(
        "currency",
        to_period("rate_period").alias("period"),
        col("rate_final").alias("closing_rate"),
        col("rate_avg").alias("average_rate"),
    )


def add_opening_rate(rates: DataFrame) -> DataFrame:
    """Add ``opening_rate``, the closing rate of the previous December."""
    prior_year_window = (
        Window.partitionBy("currency").orderBy(year("period")).rangeBetween(-1, -1)
    )
    december_rate = when(month("period") == 12, col("closing_rate"))
    return rates.withColumn(
        "opening_rate", F.max(december_rate).over(prior_year_window)
    )


def prepare_rates(fx_rates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate rates to one row per currency and month, and add the opening rate.

    The year filter is applied last because the first year's opening rate comes from the previous December.
    """
    rates = deduplicate_dropping_conflicts(
        extract_rate_quotes(fx_rates, rules), ["currency", "period"]
    )
    return add_opening_rate(rates).filter(year("period") >= rules.first_rate_year)


def attach_rates(df: DataFrame, rates: Lookup, period: str = "period") -> DataFrame:
    """Add the closing, average and opening rate of the row's currency in the given month."""
    return rates.attach(
        df,
        {"currency": "currency", "period": period},
        "closing_rate",
        "average_rate",
        "opening_rate",
    )


def attach_unit_rates(df: DataFrame, scopes: Lookup, rates: Lookup) -> DataFrame:
    """Add the currency of the row's unit and that currency's rates, both as of the row's month."""
    return attach_rates(attach_currency(df, scopes), rates)


def rate_by_account() -> Column:
    """Return the average rate for result (P&L) accounts and the closing rate for all other accounts."""
    return when(is_result(), col("average_rate")).otherwise(col("closing_rate"))


def quoted_rate_by_flow() -> Column:
    """Return the opening rate for opening balances, null for the currency effect, and the average rate otherwise."""
    is_opening, is_fx_effect = (
        col("flow").eqNullSafe(flow)
        for flow in (chart.OPENING_FLOW, chart.CURRENCY_FLOW)
    )
    return when(is_opening, col("opening_rate")).when(
        ~is_fx_effect, col("average_rate")
    )


def rate_by_flow() -> Column:
    """Return the quoted rate for the row's flow, or 0 for the currency effect, which has no local currency amount."""
    return (
        when(col("flow") == chart.CURRENCY_FLOW, 0)
        .otherwise(quoted_rate_by_flow())
        .cast(RATE)
    )


def translate_by_account(df: DataFrame) -> DataFrame:
    """Add ``fx_rate`` and ``amount_eur``, selecting the rate by account. Rates must already be attached."""
    return with_columns_once(
        df.withColumn("fx_rate", rate_by_account()),
        amount_eur=to_eur("amount_lc", "fx_rate"),
    )


def translate_by_flow(df: DataFrame) -> DataFrame:
    """Add ``fx_rate`` and ``amount_eur``, selecting the rate by flow, and ``closing_eur`` at the closing rate.

    Rates must already be attached.
    """
    return df.withColumn("fx_rate", rate_by_flow()).withColumns(
        {
            "amount_eur": to_eur("amount_lc", "fx_rate"),
            "closing_eur": to_eur("amount_lc", "closing_rate"),
        }
    )


def localize_by_flow(df: DataFrame) -> DataFrame:
    """Convert EUR amounts to local currency, adding ``fx_rate``, ``amount_lc`` and ``closing_lc``.

    This is the inverse of ``translate_by_flow``. Rates must already be attached.
    """
    return df.withColumn("fx_rate", rate_by_flow()).withColumns(
        {
            "amount_lc": to_local("amount_eur", "fx_rate"),
            "closing_lc": to_local("amount_eur", "closing_rate"),
        }
    )


def summarize_translation(translated: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by unit, month, currency and translation failure ``reason``, which is null if nothing failed."""
    reason = """CASE
        WHEN amount_eur IS NOT NULL OR coalesce(amount_lc, 0) = 0 THEN NULL
        WHEN currency IS NULL THEN 'no_currency'
        WHEN fx_rate IS NULL THEN 'no_rate'
        ELSE 'zero_rate'
    END"""
    return translated.groupBy(
        "unit", "period", expr(reason).alias("reason"), "currency"
    ).agg(
        count("*").alias("n_rows"),
        F.sum("amount_lc").alias("net_lc"),
        F.sum(F.abs("amount_lc")).alias("gross_lc"),
        *extra_aggs,
    )


def missing_rate_exposure(summary: DataFrame) -> DataFrame:
    """Return the untranslated local amounts from the output of ``summarize_translation``.

    These amounts would otherwise silently end up as consolidation differences.
    """
    failed = summary.filter("reason IS NOT NULL")
    return failed.select(
        "unit", "period", "reason", "currency", "n_rows", "net_lc", "gross_lc"
    )
