"""Trace each difference between packages and journals to the journal lines that cause it.

Lines that the packages are likely to treat differently are grouped into candidate sets per key. A line is "surplus"
on a key if only the journals include it there, and "lacking" if only the packages do.

- ``no_package``: the unit reported no movements for the month, so all its lines are surplus.
- ``unmapped``: the G/L account has no group account. The line is surplus under the null account, and lacking under
  the account that G/L accounts with the same prefix are mapped to.
- ``resent``: the document was redelivered, so either the earlier or the latest delivery is surplus.
- ``late``: the line arrived after its month's close. It is surplus in that month, and lacking in the month that was
  open when it arrived.

Every combination of a key's sets is evaluated. A combination's residual may match a single line that is either surplus
on this key, or lacking here because it is surplus on another key of the same unit. That line is labelled
``misassigned`` unless it belongs to a set. The simplest combination that explains the difference is selected. If there
is none, the one with the smallest residual is used, provided it at least halves the difference.
"""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    min_by,
    negative,
    struct,
    substring_index,
    unix_date,
    when,
    year,
)

from tieout.functions.amounts import coalesce_zero
from tieout.functions.dates import open_period
from tieout.operators.frames import drop_immaterial, union_ledgers
from tieout.operators.journals import (
    apply_opening_rules,
    classify_flow,
    filter_document_lines,
    is_late,
)
from tieout.operators.lookup import Lookup, deduplicate_dropping_conflicts
from tieout.operators.ranking import rank_within_group
from tieout.plans.close import Close, CloseOptions
from tieout.rules import Rules
from tieout.runtime import checkpoint, run_concurrently
from tieout.schemas import DOCUMENT_KEY, LEDGER_KEY, MONEY, PACKAGE_KEY


def explain_differences(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Find the journal lines likely to explain each material package difference.

    Returns one row per difference and line, with the line's ``cause`` and its ``effect_lc`` on the difference. The
    effects sum to ``explained_lc``. ``status`` is ``explained``, ``partial`` or ``unexplained``; an unexplained
    difference has a single row with a null ``line_id``.
    """
    close = Close(spark, data_dir, **options)
    rules = close.rules
    differences, lines = run_concurrently(
        spark, lambda: close.package_differences, lambda: _flag_suspect_lines(close)
    )
    gaps = drop_immaterial(differences, "amount_lc", tolerance=rules.tolerance).select(
        _gap_id(), *LEDGER_KEY, col("amount_lc").alias("difference_lc")
    )
    effects = checkpoint(
        _compute_suspect_effects(
            lines.filter("suspicion IS NOT NULL"), close.account_map, rules
        )
    )
    candidates = _match_single_lines(
        _enumerate_cause_combinations(gaps, effects), lines, rules
    )
    sort_key = struct(
        expr(f"greatest(abs(residual_lc), {rules.tolerance})"), "n_parts", "sets"
    )
    best_candidate_agg = min_by(
        struct("sets", "single", "left_lc", "residual_lc"), sort_key
    )
    best_candidates = (
        candidates.groupBy("gap_id")
        .agg(best_candidate_agg.alias("best"))
        .select("gap_id", "best.*")
    )
    explanations = Lookup.of(gaps.join(best_candidates, "gap_id"))

    set_matches = explanations.attach(
        effects, ["gap_id"], *explanations.rows.columns
    ).filter("array_contains(sets, suspicion)")
    single_matches = explanations.rows.filter("single IS NOT NULL").selectExpr(
        "*", "single.suspicion", "single.line_id", "left_lc AS effect_lc"
    )
    unexplained = explanations.rows.filter("single IS NULL AND size(sets) = 0")
    status = (
        when(isnull("line_id"), "unexplained")
        .when(F.abs("residual_lc") <= rules.tolerance, "explained")
        .otherwise("partial")
    )
    return union_ledgers(set_matches, single_matches, unexplained).select(
        *LEDGER_KEY,
        "difference_lc",
        expr("difference_lc - residual_lc").cast(MONEY).alias("explained_lc"),
        "residual_lc",
        status.alias("status"),
        substring_index("suspicion", ":", 1).alias("cause"),
        "line_id",
        "effect_lc",
    )


def _gap_id() -> Column:
    """Encode the ledger key as one null-safe join key. Scope is omitted because unit and period determine it."""
    key_parts = (coalesce(name, lit("\x00")) for name in PACKAGE_KEY)
    return concat_ws("\x1f", *key_parts, unix_date("period")).alias("gap_id")


def _flag_suspect_lines(close: Close) -> DataFrame:
    """Return the mapped lines with ``suspicion`` set to the first matching cause, or null if none applies."""
    lines, packages = close.build("classified_journals", "package_movements")
    by_document = filter_document_lines(lines).groupBy(*DOCUMENT_KEY)
    delivery_times = by_document.agg(
        F.min("received_at").alias("first_sent"),
        F.max("received_at").alias("last_sent"),
    )
    resent_documents, reporting_units = run_concurrently(
        close.spark,
        lambda: Lookup.of(delivery_times.filter("first_sent < last_sent")),
        lambda: Lookup.of(packages.select("unit", "period").distinct()),
    )
    document_key = {
        "unit": "unit",
        "fiscal_year": year("period"),
        "document_number": "document_number",
    }
    lines = resent_documents.attach(lines, document_key, "last_sent")
    lines = reporting_units.attach(lines, ["unit", "period"], reporting_unit="unit")
    suspected_cause = (
        when(isnull("reporting_unit"), "no_package")
        .when(isnull("account"), "unmapped:surplus")
        .when(col("received_at") < col("last_sent"), "resent:earlier")
        .when(col("received_at") == col("last_sent"), "resent:last")
        .when(is_late(close.rules), "late:surplus")
    )
    return lines.withColumn("suspicion", suspected_cause)


def _compute_suspect_effects(
    flagged_lines: DataFrame, account_map: Lookup, rules: Rules
) -> DataFrame:
    """Compute each flagged line's effect on a difference: ``-amount`` on its own key, ``+amount`` where lacking."""
    required_cols = (
        "line_id",
        *PACKAGE_KEY,
        "period",
        "gl_account",
        "flow_type",
        "is_opening",
        "received_at",
        "amount_lc",
    )
    flagged_lines = checkpoint(flagged_lines.select(*required_cols, "suspicion"))
    gl_prefix = expr("left(gl_account, length(gl_account) - 2)")
    prefix_lookup = account_map.reshape(
        lambda df: deduplicate_dropping_conflicts(
            df.withColumn("family", gl_prefix).drop("gl_account"),
            ["fiscal_year", "family"],
        )
    )
    remapped_lines = prefix_lookup.attach(
        flagged_lines.filter("suspicion = 'unmapped:surplus'"),
        {"fiscal_year": year("period"), "family": gl_prefix},
        "account",
    )
    late_lines = flagged_lines.filter("suspicion = 'late:surplus'")
    lacking_lines = union_ledgers(
        apply_opening_rules(
            classify_flow(remapped_lines.filter("account IS NOT NULL"), rules)
        ),
        late_lines.withColumn("period", open_period("received_at", rules.closing_day)),
    )
    return flagged_lines.select(
        _gap_id(), "suspicion", "line_id", negative("amount_lc").alias("effect_lc")
    ).union(
        lacking_lines.select(
            _gap_id(),
            expr("replace(suspicion, 'surplus', 'lacking')"),
            "line_id",
            "amount_lc",
        )
    )


def _enumerate_cause_combinations(gaps: DataFrame, effects: DataFrame) -> DataFrame:
    """Return one row per difference and combination of its candidate ``sets`` (at most five), with the residual."""
    set_totals = effects.groupBy("gap_id", "suspicion").agg(
        F.sum("effect_lc").alias("effect")
    )
    candidate_sets = set_totals.groupBy("gap_id").agg(
        expr("sort_array(collect_list((suspicion, effect))) AS offered")
    )
    residual_sql = "aggregate(taken, difference_lc, (rest, s) -> CAST(rest - s.effect AS decimal(18,4)))"
    return (
        gaps.join(candidate_sets, "gap_id", "left")
        .withColumn("offered", expr("coalesce(offered, array())"))
        .withColumn(
            "mask", expr("explode(sequence(0, shiftleft(1, size(offered)) - 1))")
        )
        .withColumn("taken", expr("filter(offered, (s, i) -> bit_get(mask, i) = 1)"))
        .withColumns(
            {
                "fiscal_year": year("period"),
                "sets": col("taken.suspicion"),
                "left_lc": expr(residual_sql),
            }
        )
        .select(
            "gap_id",
            "unit",
            "fiscal_year",
            "period",
            "difference_lc",
            "sets",
            "left_lc",
        )
    )


def _match_single_lines(
    combinations: DataFrame, lines: DataFrame, rules: Rules
) -> DataFrame:
    """Add the ``single`` line whose amount exactly matches each combination's residual, and the final ``residual_lc``."""
    combinations = checkpoint(combinations)
    residual_lookup = Lookup.of(
        combinations.filter(F.abs("left_lc") > rules.tolerance)
        .select("gap_id", "left_lc")
        .distinct()
    )
    joined_lines = residual_lookup.attach(
        lines, {"gap_id": _gap_id(), "left_lc": -col("amount_lc")}, "gap_id", "left_lc"
    )
    surplus_lines = checkpoint(
        joined_lines.filter(
            "gap_id IS NOT NULL AND suspicion IS DISTINCT FROM 'no_package'"
        )
        .groupBy(
            "gap_id", "unit", year("period").alias("fiscal_year"), "period", "left_lc"
        )
        .agg(
            expr(
                "min((coalesce(suspicion, 'misassigned') AS suspicion, line_id, gap_id)) AS here"
            )
        )
    )
    # Avoid double counting a line as both a single match and a member of one of the combination's sets.
    is_eligible_sql = "line -> line IS NOT NULL AND NOT exists(sets, s -> split(s, ':')[0] = split(line.suspicion, ':')[0])"
    same_key_matches = combinations.join(
        surplus_lines.select("gap_id", "left_lc", "here"), ["gap_id", "left_lc"], "left"
    )
    resolved = same_key_matches.filter(
        (F.abs("left_lc") <= rules.tolerance)
        | expr(f"exists(array(here), {is_eligible_sql})")
    )
    cross_key_matches = _match_surplus_lines(
        combinations.join(resolved.select("gap_id"), "gap_id", "left_anti"),
        surplus_lines,
    )
    single_line_sql = f"get(filter(array(here, if(elsewhere.gap_id != gap_id, elsewhere, NULL)), {is_eligible_sql}), 0)"
    return (
        same_key_matches.join(cross_key_matches, ["gap_id", "left_lc"], "left")
        .withColumn("single", expr(single_line_sql))
        .withColumns(
            {
                "residual_lc": coalesce_zero(when(isnull("single"), col("left_lc"))),
                # Penalise a single line more than a set: it matches only on amount, while a set has a known cause.
                "n_parts": expr("size(sets) + nvl2(single, 2.5, 0)"),
            }
        )
        .filter("n_parts = 0 OR 2 * abs(residual_lc) <= abs(difference_lc)")
    )


def _match_surplus_lines(unresolved: DataFrame, surplus_lines: DataFrame) -> DataFrame:
    """Match each shortfall to a line of the same amount that is surplus ``elsewhere`` in the same unit and year.

    Both sides are ranked by month and joined on rank, so each line offsets at most one shortfall.
    """
    match_key = ["unit", "fiscal_year", "left_lc"]
    offsets = surplus_lines.withColumn("left_lc", negative("left_lc"))
    shortfalls = unresolved.select(*match_key, "period", "gap_id").distinct()
    shortfalls, offsets = (
        rank_within_group(df, match_key, ["period", "gap_id"], "place")
        for df in (shortfalls, offsets)
    )
    lines = offsets.selectExpr(*match_key, "place", "here AS elsewhere")
    return shortfalls.join(lines, [*match_key, "place"]).select(
        "gap_id", "left_lc", "elsewhere"
    )
