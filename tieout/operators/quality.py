"""Data quality metrics and control totals for the inputs and outputs of each stage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    sort_array,
)

from tieout import chart
from tieout.functions import paths
from tieout.functions.amounts import debits_and_credits, total
from tieout.functions.dates import make_period
from tieout.operators.accounts import filter_valid_mappings
from tieout.operators.currency import extract_rate_quotes
from tieout.operators.frames import with_columns_once, union_ledgers
from tieout.operators.lookup import find_duplicate_keys
from tieout.operators.periods import filter_and_pad_to_month
from tieout.operators.scopes import extract_scope_units
from tieout.rules import DEFAULT_RULES, Rules

SCOPE_LOOKUPS = ("scope_lines", "extra_units", "company_currencies")
ALL_LOOKUPS = (*SCOPE_LOOKUPS, "account_map", "fx_rates")
MONTHLY_DELIVERIES = ("export_lines", "package_lines", "scope_lines")


def null_counts(columns: Sequence[str]) -> list[Column]:
    """Return a null count aggregate for each column, aliased as ``null_<column>``."""
    return [count_if(isnull(name)).alias(f"null_{name}") for name in columns]


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and null count for each column, computed in a single pass."""
    return null_profile_from_counts(
        df.agg(count("*").alias("n_rows"), *null_counts(columns)), columns
    )


def null_profile_from_counts(
    group_counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Build a null profile from pre-aggregated groups that have ``n_rows`` and the ``null_counts`` columns."""
    counts = group_counts.agg(
        total("n_rows").alias("n_rows"),
        *(total(f"null_{name}").alias(name) for name in columns),
    )
    return counts.unpivot("n_rows", list(columns), "column_name", "n_null").select(
        "column_name", "n_rows", "n_null"
    )


def balance_totals(
    df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Return the row count, debits, credits and balance per group. A complete set of accounts balances to zero."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        *debits_and_credits(amount_col),
        F.sum(amount_col).alias("balance"),
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    return union_ledgers(
        *(
            df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
            for name, df in tables.items()
        )
    )


def find_lookup_conflicts(
    tables: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate keys in the given lookup tables and flag those whose rows conflict."""
    entries = union_ledgers(
        *(_get_lookup_entries(name, table, rules) for name, table in tables.items())
    )
    return find_duplicate_keys(entries, ["table_name", "code", "period"])


def period_coverage(
    tables: Mapping[str, DataFrame],
    rules: Rules = DEFAULT_RULES,
    last_month: date | None = None,
) -> DataFrame:
    """Report the present and missing months for each delivery, based only on file names.

    ``tables`` may contain any of ``MONTHLY_DELIVERIES``. Each year's files are expected through the latest month found
    in any delivery, or through ``last_month`` if it is set and falls in that year.
    """
    required = [
        delivery
        for name in tables
        for delivery in _get_required_deliveries(name, rules)
    ]
    delivered = union_ledgers(
        *(_get_delivered_months(name, table) for name, table in tables.items())
    )
    valid_periods = filter_and_pad_to_month(delivered, last_month).filter(
        "period IS NOT NULL"
    )
    months = valid_periods.selectExpr(
        "delivery", "year(period) AS fiscal_year", "month(period) AS month"
    )
    # Small enough to broadcast: one row per calendar year.
    year_cutoffs = months.groupBy("fiscal_year").agg(
        F.max("month").alias("cutoff_month")
    )
    expected = year_cutoffs.select(
        "fiscal_year", explode(lit(required)).alias("delivery")
    )
    present = (
        union_ledgers(months.filter("delivery IS NOT NULL"), expected)
        .groupBy("delivery", "fiscal_year")
        .agg(sort_array(collect_set("month")).alias("months_present"))
    )
    return present.join(broadcast(year_cutoffs), "fiscal_year").select(
        "delivery",
        "fiscal_year",
        col("delivery").isin(required).alias("is_required"),
        "months_present",
        make_period("fiscal_year", array_max("months_present")).alias("latest_period"),
        "cutoff_month",
        expr(
            "array_except(sequence(1, cutoff_month), months_present) AS months_missing"
        ),
    )


def find_missing_files(coverage: DataFrame) -> DataFrame:
    """Return one row per required delivery and month with no file. The close treats such months as full reversals."""
    missing = coverage.filter("is_required").select(
        "delivery", "fiscal_year", explode("months_missing").alias("month")
    )
    return missing.select(
        "delivery", make_period("fiscal_year", "month").alias("period")
    )


def _get_lookup_entries(name: str, table: DataFrame, rules: Rules) -> DataFrame:
    """Return the lookup rows used by the close, with the key columns normalized to ``code`` and ``period``."""
    if name == "scope_lines":
        entries = extract_scope_units(table).withColumnRenamed("unit", "code")
    elif name == "account_map":
        entries = filter_valid_mappings(table).withColumnsRenamed(
            {"gl_account": "code", "map_period": "period"}
        )
    elif name == "fx_rates":
        entries = extract_rate_quotes(table, rules).withColumnRenamed(
            "currency", "code"
        )
    else:
        with_null_period = table.withColumn("period", lit(None).cast("date"))
        entries = with_null_period.withColumnsRenamed(
            {"unit_code": "code", "company_code": "code"}
        )
    return entries.filter("code IS NOT NULL").withColumn("table_name", lit(name))


def _get_required_deliveries(name: str, rules: Rules) -> list[str]:
    exports = [f"{chart.GROUP_BASIS}:{scope}" for scope in rules.export_scopes]
    return {
        "export_lines": exports,
        "package_lines": ["packages"],
        "scope_lines": ["scopes"],
    }[name]


def _get_delivered_months(name: str, table: DataFrame) -> DataFrame:
    path = col("file_path")
    if name == "export_lines":
        delivery = concat_ws(":", paths.export_basis(path), paths.export_scope(path))
        period = paths.export_period(path)
    elif name == "package_lines":
        delivery = lit("packages")
        period = paths.package_period(path)
    else:
        delivery = lit("scopes")
        period = paths.scope_period(path)
    return with_columns_once(
        table.select(path).distinct(), delivery=delivery, period=period
    ).drop("file_path")
