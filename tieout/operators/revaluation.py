"""FX revaluation of posted amounts in the later months of their fiscal year.

A row's value in a month is its local amount at that month's rate, or zero if there is no rate. Values are rounded row
by row before they are subtracted, so a row's original amount and its revaluations add up exactly to its latest value.

The twelve months are kept in wide format and unpivoted only after the final aggregation, so each key is shuffled once
instead of once per month. Aggregating by document barely reduces the row count, so in that case lines are shuffled
before they are valued. Every ``ledger`` argument must include local amounts and their currency.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, year

from tieout.functions.amounts import coalesce_zero, total
from tieout.operators.currency import attach_rates, quoted_rate_by_flow, rate_by_account
from tieout.operators.ledger import fill_document_defaults
from tieout.operators.lookup import Lookup
from tieout.operators.periods import Cutoffs, explode_months_until
from tieout.operators.spread import SkewPartitioner
from tieout.schemas import EUR, EUR_TOTAL, MONEY_TOTAL, PACKAGE_KEY

ALL_MONTHS = range(1, 13)

_POSITION_KEY = (*PACKAGE_KEY, "scope", "currency")
_DOCUMENT_POSITION_KEY = (
    "source",
    *_POSITION_KEY,
    "gl_account",
    "document_number",
    "line_text",
)
# A EUR amount is represented as two longs: whole hundreds and the remainder in millionths.
_AMOUNT_PARTS = ("hundreds", "rest")


def fx_revaluation(
    ledger: DataFrame,
    rates: Lookup,
    cutoffs: Cutoffs,
    months: Sequence[int] = ALL_MONTHS,
) -> DataFrame:
    """Compute the change in value of the year's earlier rows, by document, for each of ``months`` up to the cutoff."""
    return _unpivot_nonzero_changes(
        _revaluation_changes_by_document(ledger, rates, cutoffs, months),
        _DOCUMENT_POSITION_KEY,
        months,
    )


def material_revaluations(
    ledger: DataFrame,
    rates: Lookup,
    cutoffs: Cutoffs,
    tolerance: Decimal,
    months: Sequence[int] = ALL_MONTHS,
) -> DataFrame:
    """Sum the ``fx_revaluation`` rows that exceed the tolerance across documents and origin months."""
    keys = ["source", *_POSITION_KEY, "gl_account"]
    sum_exprs = [
        expr(
            f"sum(if({_exceeds_amount_expr(month, tolerance)}, {part}_{month}, NULL)) AS {part}_{month}"
        )
        for month in months
        for part in _AMOUNT_PARTS
    ]
    changes = _revaluation_changes_by_document(ledger, rates, cutoffs, months)
    return _unpivot_months(
        changes.groupBy(*keys, "fiscal_year").agg(*sum_exprs),
        keys,
        months,
        where="rest_now IS NOT NULL",
    )


def booked_amounts(
    ledger: DataFrame,
    rates: Lookup,
    cutoffs: Cutoffs,
    months: Sequence[int] = ALL_MONTHS,
    *,
    by_flow: bool = False,
) -> DataFrame:
    """Compute booked EUR amounts per key, origin month and month: the original postings and their later revaluations.

    Documents are not part of the key, so lines are partially aggregated before the shuffle. With ``by_flow``, the
    rate is selected by each row's flow instead of its account.
    """
    changes = _changes(
        _with_rate_curves(ledger, rates, cutoffs, by_flow),
        _POSITION_KEY,
        months,
        from_month="first_month",
    )
    return _unpivot_nonzero_changes(changes, _POSITION_KEY, months)


def cumulative_snapshots(
    ledger: DataFrame, rates: Lookup, cutoffs: Cutoffs
) -> DataFrame:
    """Compute year-to-date balances per unit and account at each month end, translated at that month's rates."""
    keys = ["unit", "account", "currency", "source"]
    monthly_values = _sum_eur_by_month(
        _with_rate_curves(ledger, rates, cutoffs),
        [*keys, "period", "cutoff"],
        ALL_MONTHS,
        count("*").alias("n_rows"),
        total("amount_lc").alias("amount_lc"),
    ).withColumns(
        {
            part: array(*(f"{part}_{month}" for month in ALL_MONTHS))
            for part in _AMOUNT_PARTS
        }
    )
    snapshot_rows = attach_rates(
        explode_months_until(monthly_values, "cutoff", "reporting_period"),
        rates,
        "reporting_period",
    )
    hundreds_sql, remainder_sql = (
        f"sum(element_at({part}, month(reporting_period)))" for part in _AMOUNT_PARTS
    )
    return snapshot_rows.groupBy("reporting_period", *keys).agg(
        F.sum("n_rows").alias("n_rows"),
        total("n_rows", coalesce_zero(rate_by_account()) == 0).alias("n_unrated"),
        total("amount_lc").cast(MONEY_TOTAL).alias("balance_lc"),
        _parts_to_decimal(hundreds_sql, remainder_sql)
        .cast(EUR_TOTAL)
        .alias("balance_eur"),
    )


def _revaluation_changes_by_document(
    ledger: DataFrame, rates: Lookup, cutoffs: Cutoffs, months: Sequence[int]
) -> DataFrame:
    fx_exposed = _with_rate_curves(ledger, rates, cutoffs).filter(
        "first_month < last_month AND first_move <= last_month"
    )
    lines = fill_document_defaults(fx_exposed).select(
        *_DOCUMENT_POSITION_KEY, "period", "amount_lc"
    )
    partitioner = SkewPartitioner.of(ledger)
    repartitioned = partitioner.deal(
        partitioner.sliced(lines, "period", "document_number", "line_text")
    )
    keys = (*_DOCUMENT_POSITION_KEY, "slice")
    return _changes(
        _with_rate_curves(repartitioned, rates, cutoffs),
        keys,
        months,
        from_month="first_month + 1",
    )


def _with_rate_curves(
    ledger: DataFrame, rates: Lookup, cutoffs: Cutoffs, by_flow: bool = False
) -> DataFrame:
    """Add each row's posting and cutoff months, its twelve rates as ``curve``, and its scaled amount as ``units``."""
    join_keys = {"currency": "currency", "fiscal_year": year("period")}
    rate_cols = ("opening_rate" if by_flow else "closing_rate", "average_rate")
    curves = rates.reshape(lambda df: _build_yearly_rate_curves(df, rate_cols))
    with_rates = curves.attach(
        cutoffs.apply(ledger), join_keys, *rate_cols, "first_move"
    )
    return with_rates.withColumn(
        "curve", quoted_rate_by_flow() if by_flow else rate_by_account()
    ).selectExpr(
        "*",
        "month(period) AS first_month",
        "month(cutoff) AS last_month",
        "bigint(amount_lc * 10000) AS units",
    )


def _build_yearly_rate_curves(rates: DataFrame, rate_cols: Sequence[str]) -> DataFrame:
    """Build arrays of twelve rates in millionths per currency and year, and find the first month a rate changes."""
    yearly_rates = rates.groupBy("currency", year("period").alias("fiscal_year")).agg(
        expr(
            f"map_from_entries(collect_list((month(period), ({', '.join(rate_cols)})))) AS by_month"
        )
    )
    return yearly_rates.selectExpr(
        "currency",
        "fiscal_year",
        *(
            f"transform(sequence(1, 12), m -> nullif(bigint(by_month[m].{rate_col} * 1000000), 0)) AS {rate_col}"
            for rate_col in rate_cols
        ),
        "array_min(filter(sequence(2, 12), m -> by_month[m] IS DISTINCT FROM by_month[1])) AS first_move",
    )


def _changes(
    df: DataFrame, keys: Sequence[str], months: Sequence[int], from_month: str
) -> DataFrame:
    """Compute month-over-month deltas per key and origin month; zero before ``from_month`` and after the cutoff."""
    valuation_months = sorted({month - lag for month in months for lag in (0, 1)})
    monthly_values = _sum_eur_by_month(
        df, [*keys, "period", "first_month", "last_month"], valuation_months
    )
    delta_exprs = [
        f"if({m} >= {from_month} AND {m} <= last_month, {part}_{m} - {part}_{m - 1}, 0) AS {part}_{m}"
        for m in months
        for part in _AMOUNT_PARTS
    ]
    return monthly_values.selectExpr(
        *keys, "period AS origin_period", "year(period) AS fiscal_year", *delta_exprs
    )


def _sum_eur_by_month(
    df: DataFrame, keys: Sequence[str], months: Sequence[int], *extra_aggs: Column
) -> DataFrame:
    """Sum ``to_eur`` per key at each month's rate, split into ``_AMOUNT_PARTS``. Month 0 precedes the year.

    Uses integer long division, in steps small enough that no amount or rate overflows a long. The result matches
    decimal division, which is several times slower to compute and sum.
    """
    rate_exprs = [
        f"if(first_month <= {m} AND last_month >= {m}, get(curve, {m - 1}), NULL) AS rate_{m}"
        for m in months
    ]
    sum_exprs = []
    for month in months:
        rate_col = f"rate_{month}"
        carry_sql = f"units % {rate_col} * 10000"
        remainder_sql = f"{carry_sql} DIV {rate_col} * 10000 + ({carry_sql} % {rate_col} * 20000 + sign * abs({rate_col})) DIV (2 * {rate_col})"
        sum_exprs.append(
            expr(f"sum(coalesce(units DIV {rate_col}, 0)) AS hundreds_{month}")
        )
        sum_exprs.append(expr(f"sum(coalesce({remainder_sql}, 0)) AS rest_{month}"))
    return (
        df.selectExpr("*", "if(units < 0, -1L, 1L) AS sign", *rate_exprs)
        .groupBy(*keys)
        .agg(*sum_exprs, *extra_aggs)
    )


def _parts_to_decimal(hundreds_sql: str, remainder_sql: str) -> Column:
    return expr(
        f"CAST({hundreds_sql} AS decimal(19,0)) * 100 + {remainder_sql} * 0.000001"
    )


def _exceeds_amount_expr(suffix: int | str, threshold: Decimal) -> str:
    """Build a SQL predicate that is true if the combined amount parts overflow or exceed ``threshold`` in magnitude."""
    millionths_sql = (
        f"try_add(try_multiply(hundreds_{suffix}, 100000000), rest_{suffix})"
    )
    return f"coalesce(abs({millionths_sql}) > {int(threshold * 1_000_000)}, true)"


def _unpivot_nonzero_changes(
    changes: DataFrame, keys: Sequence[str], months: Sequence[int]
) -> DataFrame:
    return _unpivot_months(
        changes,
        [*keys, "origin_period"],
        months,
        where=_exceeds_amount_expr("now", Decimal(0)),
    )


def _unpivot_months(
    changes: DataFrame, keys: Sequence[str], months: Sequence[int], where: str
) -> DataFrame:
    """Unpivot the monthly columns into ``period`` and ``amount_eur``, keeping the changes that satisfy ``where``."""
    month_structs = ", ".join(
        f"({m} AS month, hundreds_{m} AS hundreds_now, rest_{m} AS rest_now)"
        for m in months
    )
    return (
        changes.selectExpr(*keys, "fiscal_year", f"inline(array({month_structs}))")
        .filter(where)
        .select(
            *keys,
            expr("make_date(fiscal_year, month, 1) AS period"),
            _parts_to_decimal("hundreds_now", "rest_now").cast(EUR).alias("amount_eur"),
        )
    )
