"""Assemble the ledgers, recording each reconciliation difference as a separate row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when

from tieout import chart
from tieout.functions.codes import is_excluded_gl
from tieout.operators.frames import (
    drop_immaterial,
    rebalance_by_month,
    sum_by,
    union_ledgers,
)
from tieout.operators.reconcile import dual_currency_differences
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import EUR, LITE_KEY, MONEY, PUBLISHED_TABLES


def exclude_gl_accounts(journals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Remove the lines on statistical G/L accounts."""
    return journals.filter(~is_excluded_gl("gl_account", rules))


def unit_ledger(
    journals: DataFrame, differences: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union journal lines with the differences that reconcile them to the packages.

    The differences are computed from all lines, so the ledger differs from the packages by the excluded G/L lines.
    """
    lines = _with_literals(
        exclude_gl_accounts(journals, rules), source=chart.JOURNAL_SOURCE
    )
    gaps = _with_literals(
        differences, source=chart.PACKAGE_GAP_SOURCE, gl_account=chart.NO_GL_ACCOUNT
    )
    published_cols = [
        name for name in PUBLISHED_TABLES["unit_ledger"].names if name in lines.columns
    ]
    return union_ledgers(lines.select(*published_cols), gaps)


def fill_defaults(ledger: DataFrame) -> DataFrame:
    """Fill null codes with a placeholder."""
    return ledger.fillna(
        chart.NO_CODE,
        ["unit", "account", "flow", "audit_id", "currency", "dim_le", "dim_nu"],
    )


def fill_document_defaults(ledger: DataFrame) -> DataFrame:
    """Fill a null G/L account, document number or line text with a placeholder, on journal rows only."""
    is_journal = col("source") == chart.JOURNAL_SOURCE
    defaults = {
        "gl_account": chart.NO_CODE,
        "document_number": chart.NO_CODE,
        "line_text": chart.NO_TEXT,
    }
    return ledger.withColumns(
        {
            name: coalesce(name, when(is_journal, value))
            for name, value in defaults.items()
        }
    )


def backfill_profit_center(ledger: DataFrame) -> DataFrame:
    """Fill missing profit centres with the unit's default: the unit code followed by four zeros."""
    profit_center = col("profit_center")
    valid_center = when(~profit_center.isin("", chart.NO_CODE), profit_center)
    return ledger.withColumn(
        "profit_center", coalesce(valid_center, concat("unit", lit("0000")))
    )


def backfill_gl_account(ledger: DataFrame) -> DataFrame:
    """Fill missing G/L accounts with the group account."""
    gl_account = col("gl_account")
    valid_gl_account = when(
        ~gl_account.isin(chart.NO_CODE, chart.NO_GL_ACCOUNT), gl_account
    )
    return ledger.withColumn("gl_account", coalesce(valid_gl_account, "account"))


def revalued_ledger(
    translated: DataFrame,
    revaluations: DataFrame,
    consolidation_gaps: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the EUR ledger, which reconciles to the group figures except for the immaterial rows it drops."""
    # Revaluations are already partitioned according to their line volume and are too large to shuffle again.
    document_entries = (
        filter_material_entries(df, rules) for df in (translated, revaluations)
    )
    gaps = rebalance_by_month(filter_material_entries(consolidation_gaps, rules))
    return fill_document_defaults(assemble_entries(*document_entries, gaps))


def filter_material_entries(
    entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the entries whose absolute EUR amount is above the tolerance."""
    return drop_immaterial(entries, "amount_eur", tolerance=rules.tolerance)


def assemble_entries(
    translated: DataFrame, revaluations: DataFrame, consolidation_gaps: DataFrame
) -> DataFrame:
    """Union the three kinds of entry, tagging each with its ``entry_type`` and filling missing values with defaults.

    A consolidation difference counts as an original entry even when it offsets a revaluation.
    """
    # Tasks are scheduled in union order, so the revaluations, which run longest, come first.
    entries = union_ledgers(
        _with_literals(revaluations, entry_type=chart.REVALUATION),
        _with_literals(translated, entry_type=chart.ORIGINAL).withColumn(
            "origin_period", col("period")
        ),
        _with_literals(
            consolidation_gaps,
            entry_type=chart.ORIGINAL,
            source=chart.CONSOLIDATION_GAP_SOURCE,
        ),
    )
    return (
        entries.transform(fill_defaults)
        .transform(backfill_profit_center)
        .transform(backfill_gl_account)
    )


def flow_translated_ledger(ledger: DataFrame, group_figures: DataFrame) -> DataFrame:
    """Append the differences that reconcile a flow-translated ledger to the group figures in both currencies."""
    gaps = rebalance_by_month(dual_currency_differences(group_figures, ledger))
    return union_ledgers(
        ledger, _with_literals(gaps, source=chart.CONSOLIDATION_GAP_SOURCE)
    )


def lite_ledger(revalued: DataFrame) -> DataFrame:
    """Aggregate the revalued ledger by ``LITE_KEY``, dropping document detail and origin months."""
    return sum_by(revalued, LITE_KEY, amount_lc=MONEY, amount_eur=EUR)


def diff_ledgers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two lite ledgers, returning one row per inserted, deleted or updated key with its old and new amounts."""
    amounts = struct("amount_lc", "amount_eur")
    combined = union_ledgers(
        before.select(*LITE_KEY, amounts.alias("old")),
        after.select(*LITE_KEY, amounts.alias("new")),
    )
    pairs = combined.groupBy(*LITE_KEY).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    return pairs.filter("old IS DISTINCT FROM new").selectExpr(
        *LITE_KEY,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        "old.amount_lc AS before_lc",
        "new.amount_lc AS after_lc",
        "old.amount_eur AS before_eur",
        "new.amount_eur AS after_eur",
    )


def profit_center_list(ledger: DataFrame) -> DataFrame:
    """Return the distinct profit centres of each unit in the revalued or lite ledger."""
    return ledger.select("unit", "profit_center").distinct()


def _with_literals(df: DataFrame, **literals: str) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in literals.items()})
