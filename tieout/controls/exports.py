"""Internal consistency checks for the consolidation exports."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnull, when

from tieout import chart
from tieout.functions.amounts import to_eur, total
from tieout.functions.codes import matches_code
from tieout.operators.currency import attach_unit_rates, rate_by_account
from tieout.operators.exports import PARTNER_TOTAL_KEY
from tieout.operators.frames import drop_immaterial
from tieout.plans.close import Close, CloseOptions
from tieout.schemas import EUR, MONEY, MONEY_TOTAL


def third_party_check(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Find reported third-party amounts that differ from the recomputed residual that replaces them."""
    close = Close(spark, data_dir, **options)
    partner = col("partner")
    amount = col("amount")
    residual_contribution = when(partner.isNull(), amount).when(
        partner != chart.THIRD_PARTIES, -amount
    )
    totals = close.export_lines.groupBy(*PARTNER_TOTAL_KEY).agg(
        F.sum(when(partner == chart.THIRD_PARTIES, amount)).alias("reported"),
        total(residual_contribution).alias("recomputed"),
        bool_or(partner.isNull()).alias("has_total"),
    )
    gaps = totals.withColumn("gap", expr("reported - recomputed").cast(MONEY_TOTAL))
    return drop_immaterial(gaps, "gap", tolerance=close.rules.tolerance)


def closing_flow_check(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Find balance-sheet accounts whose opening balance plus movements does not equal the closing flow."""
    close = Close(spark, data_dir, **options)
    is_opening, is_closing = (
        col("flow").eqNullSafe(flow)
        for flow in (chart.OPENING_FLOW, chart.CLOSING_FLOW)
    )
    account_totals = (
        close.export_lines.filter("partner IS NULL")
        .filter(matches_code("account", prefixes=[chart.ASSET, chart.LIABILITY]))
        .groupBy("basis", "scope", "period", "unit", "account", "audit_id")
        .agg(
            total("amount", is_opening).alias("opening"),
            total("amount", ~is_opening & ~is_closing).alias("movements"),
            total("amount", is_closing).alias("closing"),
        )
    )
    gaps = account_totals.withColumn(
        "gap", expr("closing - opening - movements").cast(MONEY_TOTAL)
    )
    return drop_immaterial(gaps, "gap", tolerance=close.rules.tolerance)


def export_translation_check(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Validate the EUR exports against the local-currency exports and the FX rate table.

    A missing rate is also flagged as a breach.
    """
    close = Close(spark, data_dir, **options)
    amounts, scopes, rates = close.build("export_amounts", "scopes", "rates")
    basis = col("basis")
    ytd_amounts = (
        amounts.filter(col("audit_id") == close.rules.journal_audit_id)
        .groupBy("scope", "period", "unit", "account")
        .agg(
            F.sum(when(basis == chart.LOCAL_BASIS, col("amount")))
            .cast(MONEY)
            .alias("ytd_lc"),
            total("amount", basis == chart.GROUP_BASIS).cast(MONEY).alias("ytd_eur"),
        )
        .filter("ytd_lc IS NOT NULL")
    )
    return (
        attach_unit_rates(ytd_amounts, scopes, rates)
        .withColumn("fx_rate", rate_by_account())
        .select(
            "scope",
            "period",
            "unit",
            "account",
            "currency",
            "ytd_lc",
            "ytd_eur",
            "fx_rate",
        )
        .withColumn("expected_eur", to_eur("ytd_lc", "fx_rate"))
        .withColumn("gap_eur", expr("ytd_eur - expected_eur").cast(EUR))
        .withColumn(
            "breach",
            isnull("gap_eur") | (F.abs("gap_eur") >= close.rules.breach_threshold),
        )
    )
