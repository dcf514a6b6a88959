"""Transformations shared by exports and packages, which both come from the consolidation system."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, negative, when

from tieout import chart
from tieout.functions.codes import is_result, matches_code
from tieout.operators.frames import sum_by
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import MONEY


def drop_redundant_flows(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep only closing totals for result accounts and only movements for other accounts, to avoid double counting.

    The result flow of the net result account is also dropped because it duplicates the whole income statement.
    """
    flow = col("flow")
    is_closing = flow.eqNullSafe(chart.CLOSING_FLOW)
    is_net_result_flow = col("account").eqNullSafe(
        rules.net_result_account
    ) & flow.eqNullSafe(chart.RESULT_FLOW)
    return df.filter((is_result() == is_closing) & ~is_net_result_flow)


def normalize_sign(df: DataFrame, amount_col: str) -> DataFrame:
    """Make debits positive for all accounts. Liability and result accounts are reported with credits positive."""
    is_credit_positive = matches_code(
        "account", prefixes=[chart.LIABILITY, chart.RESULT]
    )
    return df.withColumn(
        amount_col,
        when(is_credit_positive, negative(amount_col)).otherwise(col(amount_col)),
    )


def relabel_result_flow(df: DataFrame) -> DataFrame:
    """Assign the result flow to result accounts to match the journals."""
    return df.withColumn(
        "flow", when(is_result(), chart.RESULT_FLOW).otherwise(col("flow"))
    )


def to_ledger_convention(
    df: DataFrame, amount_col: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop redundant flows, normalize signs and relabel result flows.

    Relabelling must run last, or the filter would drop every result row.
    """
    return relabel_result_flow(
        normalize_sign(drop_redundant_flows(df, rules), amount_col)
    )


def expand_third_party_rows(df: DataFrame, amount_col: str) -> DataFrame:
    """Expand reported rows so that summing by partner yields the third-party residual: total minus named partners.

    A row with a null partner holds the total over all partners and is assigned to third parties. A row with a named
    partner is kept and gets an offsetting third-party row. Reported third-party rows are dropped. Aggregation is left
    to the caller, which can combine it with its own.
    """
    is_residual = explode(expr("if(partner IS NULL, array(true), array(true, false))"))
    exploded = _drop_reported_third_parties(df).withColumn("is_residual", is_residual)
    return exploded.withColumns(
        {
            amount_col: expr(
                f"if(is_residual AND partner IS NOT NULL, -{amount_col}, {amount_col})"
            ),
            "partner": when(col("is_residual"), chart.THIRD_PARTIES).otherwise(
                col("partner")
            ),
        }
    ).drop("is_residual")


def third_party_residual(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Return named-partner rows unchanged, plus one third-party row per key holding the total minus those rows."""
    rows = _drop_reported_third_parties(df).select(*keys, "partner", amount_col)
    signed = rows.withColumn(
        amount_col, expr(f"if(partner IS NULL, {amount_col}, -{amount_col})")
    )
    residuals = sum_by(signed, keys, **{amount_col: MONEY}).withColumn(
        "partner", lit(chart.THIRD_PARTIES)
    )
    return rows.filter("partner IS NOT NULL").unionByName(residuals)


def _drop_reported_third_parties(df: DataFrame) -> DataFrame:
    return df.filter(~col("partner").eqNullSafe(chart.THIRD_PARTIES))
