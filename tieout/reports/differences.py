"""Reports for prioritising reconciliation differences by size, age and cause."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    lead,
    lit,
    max_by,
    negative,
    row_number,
    year,
)

from tieout import chart
from tieout.functions.amounts import total
from tieout.functions.codes import is_excluded_gl
from tieout.operators.currency import attach_rates, translate_by_account
from tieout.operators.frames import drop_immaterial, sum_by, union_ledgers
from tieout.operators.lookup import Lookup
from tieout.operators.periods import Cutoffs, year_window
from tieout.operators.reconcile import consolidation_differences
from tieout.operators.revaluation import booked_amounts
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import checkpoint, run_concurrently
from tieout.schemas import EUR_TOTAL, MONEY, PACKAGE_KEY


def largest_package_differences(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Rank the largest package-to-journal differences per scope and month, with the gross total of all of them."""
    close = Close(spark, data_dir, **options)
    translated = translate_by_account(
        attach_rates(*close.build("package_differences", "rates"))
    )
    differences = drop_immaterial(
        translated, "amount_eur", tolerance=close.rules.tolerance
    )
    # Spark applies the window limit in each task before the shuffle, so no task holds an entire scope.
    rank_window = Window.partitionBy("scope", "period").orderBy(
        F.abs("amount_eur").desc(), *PACKAGE_KEY
    )
    largest = differences.withColumn("gap_rank", row_number().over(rank_window)).filter(
        col("gap_rank") <= top
    )
    gross_totals = differences.groupBy("scope", "period").agg(
        F.sum(F.abs("amount_eur")).alias("scope_gross_eur")
    )
    return largest.join(gross_totals, ["scope", "period"]).select(
        "scope",
        "period",
        "gap_rank",
        *PACKAGE_KEY,
        "amount_lc",
        "amount_eur",
        "scope_gross_eur",
    )


def difference_ageing(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Distinguish timing differences that clear from differences that stay open.

    A key's open balance is the year-to-date sum of its differences. Returns one row per run of consecutive months in
    which that balance is material (gaps and islands), up to the year's last package.
    """
    close = Close(spark, data_dir, **options)
    differences, package_cutoffs = run_concurrently(
        spark,
        lambda: close.package_differences,
        lambda: Cutoffs.of(close.clean_packages),
    )
    cutoffs = package_cutoffs.through(close.last_month)
    changes = sum_by(
        differences.filter("amount_lc != 0"), [*PACKAGE_KEY, "period"], amount_lc=MONEY
    )
    ytd_window = year_window(*PACKAGE_KEY)
    # The open balance is constant between changes, so each row covers all months until the next change.
    intervals = (
        cutoffs.apply(changes)
        .withColumn("fiscal_year", year("period"))
        .withColumn("open_gap", F.sum("amount_lc").over(ytd_window))
        .withColumn(
            "until", coalesce(add_months(lead("period").over(ytd_window), -1), "cutoff")
        )
        .withColumn("is_clear", F.abs("open_gap") <= close.rules.tolerance)
        .withColumn("spell", count_if("is_clear").over(ytd_window))
    )
    islands = intervals.filter("NOT is_clear").groupBy(
        *PACKAGE_KEY, "fiscal_year", "spell"
    )
    return islands.agg(
        F.min("period").alias("first_period"),
        F.max("until").alias("last_period"),
        expr("month(max(until)) - month(min(period)) + 1 AS n_months"),
        F.max(F.abs("open_gap")).alias("peak_lc"),
        max_by("open_gap", "period").alias("last_gap_lc"),
        expr("if(max(until) = max(cutoff), 'open', 'cleared') AS status"),
    ).drop("fiscal_year", "spell")


def consolidation_difference_causes(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Split each account's monthly consolidation difference into four known causes and an unexplained residual.

    The causes are group-level entries, currency effects in the exports, the translation method (by account in the
    ledger, by flow in the group), and journal lines on excluded G/L accounts. ``has_package`` is false when the unit
    reported nothing for the month, which is the usual reason for a large residual.
    """
    close = Close(spark, data_dir, **options)
    (figures, posted_ledger, rates), reporting_units = run_concurrently(
        spark,
        lambda: close.build("group_figures_with_currency", "posted_ledger", "rates"),
        lambda: Lookup.of(close.clean_packages.select("unit", "period").distinct()),
    )
    cutoffs = close.ledger_cutoffs
    is_bridge = col("scope") == close.rules.bridge_scope
    booked = checkpoint(booked_amounts(posted_ledger, rates, cutoffs))
    excluded_postings = close.postings.filter(is_excluded_gl("gl_account", close.rules))
    causes = {
        "bridge_eur": figures.filter(is_bridge),
        "currency_flow_eur": figures.filter(
            ~is_bridge & (col("flow") == chart.CURRENCY_FLOW)
        ),
        "rate_choice_eur": union_ledgers(
            booked_amounts(posted_ledger, rates, cutoffs, by_flow=True),
            booked.withColumn("amount_eur", negative("amount_eur")),
        ),
        "excluded_gl_eur": booked_amounts(
            excluded_postings, rates, cutoffs, by_flow=True
        ),
    }
    components = {
        "gap_eur": consolidation_differences(figures, booked, cutoffs)
    } | causes
    group_key = ["scope", "unit", "account", "period"]
    amounts = union_ledgers(
        *(
            df.select(*group_key, lit(name).alias("part"), "amount_eur")
            for name, df in components.items()
        )
    )
    totals = amounts.groupBy(*group_key).agg(
        *(
            total("amount_eur", col("part") == name).cast(EUR_TOTAL).alias(name)
            for name in components
        ),
        bool_or(col("part") == "gap_eur").alias("differs"),
    )
    return reporting_units.attach(
        totals.filter("differs"), ["unit", "period"], reporter="unit"
    ).select(
        *group_key,
        *components,
        expr(" - ".join(components)).cast(EUR_TOTAL).alias("residual_eur"),
        isnotnull("reporter").alias("has_package"),
    )
