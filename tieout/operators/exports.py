"""Transform raw consolidation export lines into monthly group figures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, negative, split, when

from tieout import chart
from tieout.functions import paths
from tieout.functions.amounts import parse_export_amount
from tieout.operators.frames import with_columns_once, drop_immaterial, sum_by
from tieout.operators.periods import Cutoffs, ytd_to_monthly
from tieout.operators.reported import (
    expand_third_party_rows,
    third_party_residual,
    to_ledger_convention,
)
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import EXPORT_KEY, MONEY

FIGURE_KEY = ("scope", "period", *EXPORT_KEY)
# Grouping key shared by the per-partner rows, their total and the third-party residual.
PARTNER_TOTAL_KEY = ("basis", *(name for name in FIGURE_KEY if name != "partner"))


def parse_export_lines(raw: DataFrame, path: Column | str = "file_path") -> DataFrame:
    """Parse valid lines into typed columns: basis, scope and period from the path, seven key parts and the amount."""
    return (
        _parse_and_validate(raw, path)
        .filter("reason IS NULL")
        .select(
            "file_path",
            paths.export_basis(path).alias("basis"),
            "scope",
            "period",
            *(
                expr(f"nullif(get(key_parts, {i}), '') AS {name}")
                for i, name in enumerate(EXPORT_KEY)
            ),
            "amount",
        )
    )


def unreadable_export_lines(
    raw: DataFrame, path: Column | str = "file_path"
) -> DataFrame:
    """Return the raw lines that fail to parse, with the ``reason`` and the offending ``raw_value``.

    The blank row at the top of every export is expected and is not reported.
    """
    non_blank = raw.filter("line_key IS NOT NULL OR amount_text IS NOT NULL")
    return (
        _parse_and_validate(non_blank, path)
        .filter("reason IS NOT NULL")
        .selectExpr(
            *raw.columns,
            "reason",
            "CASE reason WHEN 'path' THEN file_path WHEN 'key' THEN line_key ELSE amount_text END AS raw_value",
        )
    )


def normalize_exports(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, *, per_file: bool = False
) -> DataFrame:
    """Convert parsed export lines to signed year-to-date figures with a recomputed third-party row.

    A scope's month may span several files, which are aggregated together unless ``per_file`` is set.
    """
    file_key = ["file_path"] if per_file else []
    figures = third_party_residual(
        to_ledger_convention(lines, "amount", rules),
        [*file_key, *PARTNER_TOTAL_KEY],
        "amount",
    )
    return figures.select(
        *file_key, "basis", *FIGURE_KEY, lit(rules.scenario).alias("scenario"), "amount"
    )


def normalize_export_rows(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return unaggregated rows with the same sum per key as ``normalize_exports``.

    This avoids a shuffle for callers that aggregate downstream anyway.
    """
    return expand_third_party_rows(
        to_ledger_convention(lines, "amount", rules), "amount"
    )


def filter_reported_group_rows(
    ytd: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the figures used by the close: EUR amounts for the whole group or one of its sub-groups."""
    return ytd.filter(
        (col("basis") == chart.GROUP_BASIS) & col("scope").isin(*rules.export_scopes)
    )


def consolidation_bridge(figures: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Replace the group scope with the bridge scope, which is the whole group minus its sub-groups."""
    return sum_by(_expand_bridge_rows(figures, rules), FIGURE_KEY, amount=MONEY)


def monthly_group_figures(
    ytd: DataFrame,
    rules: Rules = DEFAULT_RULES,
    cutoffs: Cutoffs | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Compute monthly EUR movements for the sub-groups and the bridge from normalised year-to-date figures.

    The bridge and the monthly difference are both sums, so they share a single shuffle. Amounts are rounded to cents
    last.
    """
    expanded = _expand_bridge_rows(filter_reported_group_rows(ytd, rules), rules)
    movements = ytd_to_monthly(
        expanded, ["scope", *EXPORT_KEY], "amount", cutoffs, last_month
    )
    return drop_immaterial(movements, "amount", scale=2).select(
        *FIGURE_KEY,
        col("amount").alias("amount_eur"),
        lit(rules.level).alias("level"),
        lit(rules.scenario).alias("scenario"),
    )


def _expand_bridge_rows(figures: DataFrame, rules: Rules) -> DataFrame:
    is_group = col("scope") == rules.group_scope
    in_bridge = col("in_bridge")
    bridge_flags = when(is_group, expr("array(true)")).otherwise(
        expr("array(true, false)")
    )
    return figures.withColumn("in_bridge", explode(bridge_flags)).withColumns(
        {
            "amount": when(in_bridge & ~is_group, negative("amount")).otherwise(
                col("amount")
            ),
            "scope": when(in_bridge, rules.bridge_scope).otherwise(col("scope")),
        }
    )


def _parse_and_validate(raw: DataFrame, path: Column | str) -> DataFrame:
    parsed = with_columns_once(
        raw,
        period=paths.export_period(path),
        scope=paths.export_scope(path),
        key_parts=split("line_key", "/"),
        amount=parse_export_amount("amount_text"),
    )
    reason = f"""CASE
        WHEN period IS NULL THEN 'path'
        WHEN key_parts IS NULL OR size(key_parts) != {len(EXPORT_KEY)} OR get(key_parts, 1) = '' THEN 'key'
        WHEN amount IS NULL THEN 'amount'
    END"""
    return parsed.withColumn("reason", expr(reason))
