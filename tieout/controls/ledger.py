"""Data quality and reconciliation controls on the final ledgers."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tieout import chart
from tieout.functions.amounts import total
from tieout.functions.codes import matches_code
from tieout.operators import checks, currency
from tieout.operators.frames import union_ledgers
from tieout.operators.ledger import lite_ledger
from tieout.plans import stages
from tieout.plans.close import Close, CloseOptions
from tieout.schemas import EUR_TOTAL


def check_fixed_asset_signs(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """List fixed-asset movements in the lite ledger that have the wrong sign for their flow."""
    has_sign_rule = matches_code(
        "account", prefixes=[prefix for prefix, _, _ in checks.SIGN_RULES.values()]
    )
    return checks.check_fixed_asset_signs(
        lite_ledger(Close(spark, data_dir, **options).eur_rows(has_sign_rule))
    )


def null_profile(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Count null keys on both sides of the consolidation, before they are filled or their rows are dropped."""
    close = Close(spark, data_dir, **options)
    _, group_figures = close.build("translated_ledger", "group_figures_with_currency")
    return stages.consolidation_null_profile(
        stages.summarize_translated_ledger(close), group_figures
    )


def missing_rate_exposure(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Report local-currency amounts with no usable FX rate, which would silently become consolidation differences."""
    return currency.missing_rate_exposure(
        stages.summarize_translated_ledger(Close(spark, data_dir, **options))
    )


def three_way_reconciliation(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Reconcile journals, differences and revaluations to the group figures per account and month.

    Through each year's last ledger month, ``residual_eur`` contains only amounts the ledger dropped as immaterial.
    """
    close = Close(spark, data_dir, **options)
    ledger = close.eur_rows()
    group_figures = close.monthly_group_figures
    keys = ["scope", "unit", "account", "period"]
    combined = union_ledgers(
        ledger.select(*keys, "source", "entry_type", "amount_eur"),
        group_figures.fillna({"unit": chart.NO_CODE}).selectExpr(
            *keys, "amount_eur AS group_eur"
        ),
    )
    source = col("source")
    is_original = col("entry_type") == chart.ORIGINAL
    component_filters = {
        "journals_eur": (source == chart.JOURNAL_SOURCE) & is_original,
        "package_gap_eur": (source == chart.PACKAGE_GAP_SOURCE) & is_original,
        "revaluation_eur": col("entry_type") == chart.REVALUATION,
        "consol_gap_eur": source == chart.CONSOLIDATION_GAP_SOURCE,
    }
    totals = combined.groupBy(*keys).agg(
        *(
            total("amount_eur", condition).alias(name)
            for name, condition in component_filters.items()
        ),
        total("group_eur").cast(EUR_TOTAL).alias("group_eur"),
    )
    return totals.withColumn(
        "residual_eur",
        expr(" - ".join(["group_eur", *component_filters])).cast(EUR_TOTAL),
    )
