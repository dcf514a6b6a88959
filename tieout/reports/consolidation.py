"""Reports on consolidation effects: currency translation and changes in the group's perimeter."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    expr,
    isnull,
    struct,
    substring,
    when,
)

from tieout import chart
from tieout.functions.amounts import coalesce_zero, to_eur, total
from tieout.functions.codes import is_result, matches_code
from tieout.functions.paths import scope_period
from tieout.operators.currency import attach_unit_rates
from tieout.operators.periods import filter_through_month
from tieout.plans.close import Close, CloseOptions
from tieout.schemas import EUR, MONEY

# Changing any of these unit attributes affects the group figures without any underlying business activity.
_PERIMETER_ATTRIBUTES = ("scope", "conso_method", "conso_pct", "fin_pct", "currency")


def translation_reserve(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Compute the year-to-date exchange difference added to equity by translating each unit's packages.

    Opening balances are translated at the opening rate and movements at the average rate, but the balance sheet is
    reported at the closing rate. Both resulting effects are reported separately for assets and for liabilities and
    equity, and are null when a required rate is missing.
    """
    packages, scopes, rates = Close(spark, data_dir, **options).build(
        "clean_packages", "scopes", "rates"
    )
    is_opening = col("flow") == chart.OPENING_FLOW
    balances = (
        packages.filter(~is_result())
        .groupBy("unit", "period", substring("account", 1, 1).alias("account_class"))
        .agg(
            total("amount_lc", is_opening).cast(MONEY).alias("opening_lc"),
            total("amount_lc", ~is_opening).cast(MONEY).alias("movements_lc"),
        )
    )
    fx_effects = attach_unit_rates(balances, scopes, rates).select(
        *balances.columns,
        "currency",
        (to_eur("opening_lc", "closing_rate") - to_eur("opening_lc", "opening_rate"))
        .cast(EUR)
        .alias("on_opening_eur"),
        (
            to_eur("movements_lc", "closing_rate")
            - to_eur("movements_lc", "average_rate")
        )
        .cast(EUR)
        .alias("on_movements_eur"),
    )
    return fx_effects.withColumn(
        "reserve_eur", expr("on_opening_eur + on_movements_eur").cast(EUR)
    )


def perimeter_changes(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """List the units that joined, left or changed attributes in each month, with that month's asset movement.

    These changes look like large postings in the group figures. Months are compared only if both have scope files.
    """
    close = Close(spark, data_dir, **options)
    scopes, figures = close.build("scopes", "monthly_group_figures")
    file_periods = close.input("scope_lines").select(
        scope_period("file_path").alias("period")
    )
    attributes = struct(*_PERIMETER_ATTRIBUTES)
    current = scopes.rows.select("unit", "period", attributes.alias("now"))
    previous = scopes.rows.select(
        "unit", add_months("period", 1).alias("period"), attributes.alias("before")
    )
    changed_attrs_sql = ", ".join(
        f"if(now.{name} <=> before.{name}, NULL, '{name}')"
        for name in _PERIMETER_ATTRIBUTES
    )
    changes = (
        current.join(previous, ["unit", "period"], "full")
        .withColumn(
            "covered",
            filter_through_month(file_periods, close.last_month)
            .agg(collect_set("period"))
            .scalar(),
        )
        .filter(
            "array_contains(covered, period) AND array_contains(covered, add_months(period, -1))"
        )
        .filter("now IS DISTINCT FROM before")
    )
    assets = figures.filter(matches_code("account", prefixes=[chart.ASSET]))
    asset_movements = assets.groupBy("unit", "period").agg(
        F.sum("amount_eur").alias("moved")
    )
    return changes.join(asset_movements, ["unit", "period"], "left").select(
        "unit",
        "period",
        when(isnull("before"), "joined")
        .when(isnull("now"), "left")
        .otherwise(expr(f"concat_ws(', ', {changed_attrs_sql})"))
        .alias("change"),
        col("before.scope").alias("from_scope"),
        col("now.scope").alias("to_scope"),
        coalesce_zero("moved").alias("assets_moved_eur"),
    )
