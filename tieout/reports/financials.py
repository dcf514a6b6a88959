"""Financial statements and their breakdowns."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    month,
    struct,
    substring,
    when,
    year,
)

from tieout import chart
from tieout.functions.amounts import debits_and_credits, to_eur, total
from tieout.functions.codes import is_result, matches_code
from tieout.operators.currency import attach_unit_rates
from tieout.operators.frames import sum_by
from tieout.operators.periods import (
    checkpoint_with_cutoffs,
    fill_missing_months,
    year_window,
)
from tieout.operators.ranking import rank_within_group
from tieout.operators.scopes import attach_unit_attributes
from tieout.plans.close import Close, CloseOptions
from tieout.schemas import EUR, EUR_TOTAL, MONEY, MONEY_TOTAL

# Maps each column of the fixed-asset roll-forward to its flow codes.
_ROLLFORWARD_FLOWS = {
    "opening_eur": (chart.OPENING_FLOW,),
    "additions_eur": (chart.ADDITION_FLOW,),
    "disposals_eur": chart.DISPOSAL_FLOWS,
    "transfers_eur": (chart.TRANSFER_FLOW,),
    "currency_eur": (chart.CURRENCY_FLOW,),
}


def trial_balance(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Build each unit's monthly trial balance by G/L account, filling in missing months. Balances reset each year."""
    keys = ["unit", "gl_account"]
    lines = Close(spark, data_dir, **options).journal_lines
    monthly_totals, cutoffs = checkpoint_with_cutoffs(
        lines.groupBy(*keys, "period").agg(
            count("*").alias("n_lines"), *debits_and_credits("amount_lc")
        )
    )
    movement = expr("debits + credits").cast(MONEY_TOTAL)
    balances = fill_missing_months(monthly_totals, keys, cutoffs).withColumn(
        "carried_forward", F.sum(movement).over(year_window(*keys)).cast(MONEY_TOTAL)
    )
    brought_forward = (
        (col("carried_forward") - movement).cast(MONEY_TOTAL).alias("brought_forward")
    )
    return balances.select(
        *keys,
        "period",
        "n_lines",
        brought_forward,
        "debits",
        "credits",
        "carried_forward",
    )


def group_statement(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Roll the group figures up to monthly and year-to-date statements by account and class.

    A null account marks the subtotal of its class, and a null scope marks the group total.
    """
    figures = Close(spark, data_dir, **options).monthly_group_figures
    account_totals, cutoffs = checkpoint_with_cutoffs(
        sum_by(figures, ["scope", "account", "period"], amount_eur=MONEY_TOTAL)
    )
    keys = ["scope", "account_class", "account"]
    grouping_levels = [["scope", "account"], ["scope"], ["account"], []]
    statement_lines = (
        account_totals.withColumn("account_class", substring("account", 1, 1))
        .groupingSets(
            [[*level, "account_class", "period"] for level in grouping_levels],
            *keys,
            "period",
        )
        .agg(F.sum("amount_eur").cast(MONEY_TOTAL).alias("month_eur"))
    )
    ytd = F.sum("month_eur").over(year_window(*keys)).cast(MONEY_TOTAL)
    return fill_missing_months(statement_lines, keys, cutoffs).select(
        *keys, "period", "month_eur", ytd.alias("ytd_eur")
    )


def fixed_asset_rollforward(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Roll fixed assets forward from opening to closing balance by flow, with the amount sourced from journals."""
    close = Close(spark, data_dir, **options)
    prefixes = close.rules.fixed_asset_prefixes
    asset_class = coalesce(
        *(when(col("account").startswith(prefix), prefix) for prefix in prefixes)
    )
    flow = col("flow")
    mapped_flows = [code for codes in _ROLLFORWARD_FLOWS.values() for code in codes]
    return (
        close.eur_rows(matches_code("account", prefixes=prefixes))
        .groupBy(
            "unit",
            asset_class.alias("asset_class"),
            year("period").alias("fiscal_year"),
        )
        .agg(
            *(
                total("amount_eur", flow.isin(*codes)).alias(name)
                for name, codes in _ROLLFORWARD_FLOWS.items()
            ),
            total("amount_eur", ~flow.isin(mapped_flows)).alias("other_eur"),
            total("amount_eur").alias("closing_eur"),
            total("amount_eur", col("source") == chart.JOURNAL_SOURCE).alias(
                "from_journals_eur"
            ),
        )
    )


def profit_center_results(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Report each profit centre's monthly and year-to-date profit (income is positive) and its rank within its unit."""
    pnl_rows = Close(spark, data_dir, **options).eur_rows(is_result())
    profits = pnl_rows.groupBy("unit", "profit_center", "period").agg(
        (-F.sum("amount_eur")).alias("profit_eur")
    )
    ranked = rank_within_group(
        profits, ["unit", "period"], [desc("profit_eur")], "center_rank"
    )
    return ranked.withColumn("fiscal_year", year("period")).select(
        *profits.columns,
        F.sum("profit_eur")
        .over(year_window("unit", "profit_center"))
        .cast(EUR_TOTAL)
        .alias("ytd_profit_eur"),
        col("center_rank").cast("int"),
    )


def constant_currency_growth(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Split the year-over-year change in each unit's monthly P&L into a business effect and a currency effect.

    The business effect is the change at the prior year's rate. Months are compared only if both have a rate and use
    the same currency.
    """
    packages, scopes, rates = Close(spark, data_dir, **options).build(
        "package_movements", "scopes", "rates"
    )
    monthly_pnl = sum_by(
        packages.filter(is_result()), ["unit", "period"], amount_lc=MONEY
    )
    same_month_window = Window.partitionBy("unit", month("period")).orderBy("period")
    with_prior_year = (
        attach_unit_rates(monthly_pnl, scopes, rates)
        .filter("average_rate != 0")
        .withColumn(
            "prior",
            lag(struct("period", "currency", "amount_lc", "average_rate")).over(
                same_month_window
            ),
        )
        .filter("prior.period = add_months(period, -12) AND prior.currency = currency")
    )
    translated = with_prior_year.select(
        "unit",
        "period",
        "currency",
        col("amount_lc").alias("result_lc"),
        col("prior.amount_lc").alias("prior_lc"),
        to_eur("amount_lc", "average_rate").alias("result_eur"),
        to_eur("prior.amount_lc", "prior.average_rate").alias("prior_eur"),
        to_eur("amount_lc", "prior.average_rate").alias("constant_eur"),
    )
    return translated.withColumns(
        {
            "business_effect": expr("constant_eur - prior_eur").cast(EUR),
            "currency_effect": expr("result_eur - constant_eur").cast(EUR),
        }
    )


def minority_interests(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Split the P&L of fully consolidated units into group and minority shares, using each month's ownership interest."""
    figures, scopes = Close(spark, data_dir, **options).build(
        "monthly_group_figures", "scopes"
    )
    monthly_pnl = sum_by(
        figures.filter(is_result()), ["unit", "period"], amount_eur=MONEY
    )
    return (
        attach_unit_attributes(monthly_pnl, scopes)
        .filter("conso_pct = 100")
        .selectExpr("unit", "period", "fin_pct", "amount_eur AS result_eur")
        .withColumn(
            "group_share_eur",
            expr("bround(result_eur * fin_pct * 0.01, 2)").cast(MONEY),
        )
        .withColumn("minority_eur", expr("result_eur - group_share_eur").cast(MONEY))
    )
