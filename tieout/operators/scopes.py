"""The unit dimension: each unit's scope, consolidation method, percentages and currency by month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, explode, expr, lit

from tieout import chart
from tieout.functions.paths import scope_period
from tieout.operators.frames import with_columns_once
from tieout.operators.lookup import Lookup, deduplicate_dropping_conflicts
from tieout.operators.periods import filter_and_pad_to_month, filter_through_month
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import UNIT_ATTRIBUTES

_UNIT_MONTH_KEY = ["unit", "period"]


def extract_scope_units(scope_lines: DataFrame) -> DataFrame:
    """Return scope rows with a non-null unit and a valid file name, without removing duplicates or conflicts."""
    rows = with_columns_once(
        scope_lines.withColumnRenamed("unit_code", "unit"),
        period=scope_period("file_path"),
    )
    return rows.filter("unit IS NOT NULL AND period IS NOT NULL").select(
        "unit", "period", *UNIT_ATTRIBUTES, "scope_code", "currency"
    )


def extra_units_with_currency(
    extra_units: DataFrame, company_currencies: DataFrame
) -> DataFrame:
    """Return one row per fallback unit with its currency, which is null if missing or conflicting."""
    units = extra_units.withColumnRenamed("unit_code", "unit").filter(
        "unit IS NOT NULL"
    )
    currencies = company_currencies.withColumnRenamed("company_code", "unit")
    return deduplicate_dropping_conflicts(units, ["unit"]).join(
        deduplicate_dropping_conflicts(currencies, ["unit"]), "unit", "left"
    )


def expand_over_periods(units: DataFrame, periods: DataFrame) -> DataFrame:
    """Repeat each unit for every month from January to the latest of ``periods`` in each year."""
    months_sql = "transform(collect_set(period), last -> sequence(trunc(last, 'year'), last, INTERVAL 1 MONTH))"
    calendar = periods.agg(expr(f"array_distinct(flatten({months_sql}))")).scalar()
    return units.withColumn("period", calendar).withColumn("period", explode("period"))


def map_scope_alias(
    df: DataFrame, scope_aliases: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``scope``, the short name of ``scope_code``. Unknown and null codes default to ``rules.other_scope``."""
    joined = df.join(scope_aliases, "scope_code", "left")
    return joined.withColumn(
        "scope", coalesce("short_name", lit(rules.other_scope))
    ).drop("short_name")


def complete_scopes(
    scope_lines: DataFrame,
    extra_units: DataFrame,
    company_currencies: DataFrame,
    scope_aliases: DataFrame,
    rules: Rules = DEFAULT_RULES,
    last_month: date | None = None,
) -> DataFrame:
    """Build one row per unit and month from the scope files, using fallback units for missing or conflicting keys.

    Fallback units cover each year through its last scope file, or through ``last_month`` if it falls in that year.
    """
    scope_units = deduplicate_dropping_conflicts(
        filter_through_month(extract_scope_units(scope_lines), last_month),
        ["unit", "period"],
    )
    periods = filter_and_pad_to_month(
        scope_lines.select(scope_period("file_path").alias("period")), last_month
    )
    fallback_units = (
        expand_over_periods(
            extra_units_with_currency(extra_units, company_currencies), periods
        )
        .join(scope_units, ["unit", "period"], "left_anti")
        .withColumns({"scope_code": lit(rules.other_scope), "is_fallback": lit(True)})
    )
    all_units = scope_units.withColumn("is_fallback", lit(False)).unionByName(
        fallback_units
    )
    return map_scope_alias(all_units, scope_aliases, rules).select(
        "unit",
        "period",
        *UNIT_ATTRIBUTES,
        "scope_code",
        "scope",
        "currency",
        "is_fallback",
    )


def attach_scope(
    df: DataFrame, scopes: Lookup, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``scope``, looked up by unit and month."""
    return scopes.attach(df, _UNIT_MONTH_KEY, "scope").fillna(
        {"scope": rules.other_scope}
    )


def attach_currency(df: DataFrame, scopes: Lookup) -> DataFrame:
    """Add ``currency``, looked up by unit and month, overwriting any existing value."""
    return scopes.attach(df, _UNIT_MONTH_KEY, "currency")


def attach_unit_attributes(
    df: DataFrame, scopes: Lookup, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the unit's name, consolidation method, percentages, currency and scope."""
    enriched = scopes.attach(df, _UNIT_MONTH_KEY, *UNIT_ATTRIBUTES, "currency", "scope")
    return enriched.fillna({"scope": rules.other_scope})


def attach_partner_method(df: DataFrame, scopes: Lookup) -> DataFrame:
    """Add the trading partner's consolidation method for the month. Unknown partners default to external."""
    enriched = scopes.attach(
        df,
        {"unit": "trading_partner", "period": "period"},
        partner_method="conso_method",
    )
    return enriched.fillna({"partner_method": chart.EXTERNAL_METHOD})
