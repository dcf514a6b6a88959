"""The versioned mapping from ERP G/L accounts to group accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, year

from tieout.functions.dates import to_period
from tieout.operators.lookup import Lookup, deduplicate_dropping_conflicts


def filter_valid_mappings(account_map: DataFrame) -> DataFrame:
    """Return the rows where both accounts are non-null, without resolving duplicates or conflicts."""
    return account_map.filter(
        "gl_account IS NOT NULL AND group_account IS NOT NULL"
    ).selectExpr("map_period", "gl_account", "group_account AS account")


def resolve_map_versions(account_map: DataFrame) -> DataFrame:
    """Return every version of the map, deduplicated to one group account per G/L account."""
    return deduplicate_dropping_conflicts(
        filter_valid_mappings(account_map), ["map_period", "gl_account"]
    )


def current_account_map(
    account_map: DataFrame, last_month: date | None = None
) -> DataFrame:
    """Return each year's latest version, which applies to the whole year with no fallback to earlier versions.

    Versions issued after ``last_month`` are ignored, so a signed-off month keeps its accounts.
    """
    if last_month is not None:
        account_map = account_map.filter(to_period("map_period") <= lit(last_month))
    # One row per calendar year.
    latest = account_map.groupBy(year("map_period").alias("fiscal_year")).agg(
        F.max("map_period").alias("map_period")
    )
    current = resolve_map_versions(account_map).join(broadcast(latest), "map_period")
    return current.select("fiscal_year", "gl_account", "account")


def map_accounts(df: DataFrame, account_map: Lookup) -> DataFrame:
    """Add the group ``account`` for each row's G/L account and year, or null if it is unmapped."""
    return account_map.attach(
        df, {"fiscal_year": year("period"), "gl_account": "gl_account"}, "account"
    )
