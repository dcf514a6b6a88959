"""Anomaly scoring of journal documents against per-unit posting baselines."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lit,
    log1p,
    var_pop,
    when,
)

from tieout.operators.frames import union_ledgers
from tieout.operators.journals import filter_document_lines
from tieout.operators.lookup import Lookup
from tieout.operators.spread import SkewPartitioner
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import checkpoint
from tieout.schemas import DOCUMENT_KEY

# SQL expressions for each feature. Amounts are scored by magnitude relative to other lines on the same account.
_FEATURE_EXPRESSIONS = {
    "account": "coalesce(account, gl_account), amount_lc < 0",
    "amount": "coalesce(account, gl_account)",
    "user": "user_name",
    "timing": "weekday(entry_date) > 4, sign(entry_lag), floor(log(4, abs(entry_lag) + 1))",
    "text": r"regexp_replace(lower(line_text), '\\d+', '0')",
}
# Added to each account's log-amount variance, so that a small deviation from a constant amount is not flagged.
_MIN_VARIANCE = 0.25
_BASELINE_KEY = ["unit", "trait", "value"]
_BASELINE_STAT_COLUMNS = ("mean", "variance", "surprise")
# Exploded to one narrow row per feature, a line uses about twice the memory of a ledger line.
_LINE_WEIGHT = 2


def journal_anomaly_scores(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Fit per-unit baselines for accounts, amounts, users, timing and text, and score every document against them."""
    close = Close(spark, data_dir, **options)
    lines = close.classified_journals
    units = close.input("journal_lines").selectExpr("company_code AS unit")
    return score_documents(lines, fit_baselines(lines), units)


def fit_baselines(lines: DataFrame) -> DataFrame:
    """Compute ``surprise`` and the mean and variance of log amounts for each unit, feature and value.

    ``surprise`` is a value's self-information, in nats, in excess of the entropy for that unit and feature. A new text
    therefore scores low in a unit where every text is unique, while a third user scores high in a unit with two.
    """
    value_stats = checkpoint(
        _explode_features(_add_hashed_features(lines))
        .groupBy("unit", "trait", "value")
        .agg(
            count("*").alias("n"),
            avg("size").alias("mean"),
            var_pop("size").alias("variance"),
        )
    )
    mean_log_counts = value_stats.groupBy("unit", "trait").agg(
        expr("sum(n * ln(n)) / sum(n) AS usual")
    )
    return (
        Lookup.of(mean_log_counts)
        .attach(value_stats, ["unit", "trait"], "usual")
        .selectExpr(
            "unit",
            "trait",
            "value",
            "mean",
            "variance",
            "greatest(usual - ln(n), 0) AS surprise",
        )
    )


def score_documents(
    lines: DataFrame, baselines: DataFrame, units: DataFrame | None = None
) -> DataFrame:
    """Return one row per document with its maximum line score per feature, their sum and the top-scoring feature.

    Zero means no anomaly. Scores are comparable across units, so sort by ``anomaly_score`` to select a review sample.
    ``units`` is only used to size partitions, as a proxy for the lines' ``unit`` column when that is costly to compute.
    """
    featurized_lines = _add_hashed_features(lines)
    baseline_lookup = Lookup.of(baselines)
    if baseline_lookup.fits([*_BASELINE_KEY, *_BASELINE_STAT_COLUMNS]):
        by_document = baseline_lookup.attach(
            _explode_features(featurized_lines), _BASELINE_KEY, *_BASELINE_STAT_COLUMNS
        ).groupBy(*DOCUMENT_KEY)
    else:
        partitioner = SkewPartitioner.of(
            lines if units is None else units, weight=_LINE_WEIGHT
        )
        by_document = _attach_baseline_stats(
            featurized_lines, baseline_lookup.rows, partitioner
        ).groupBy(*DOCUMENT_KEY, "slice")
    # Excess self-information under a normal distribution: half the squared z-score, minus its expected value of 0.5.
    amount_score_sql = (
        f"greatest(pow(size - mean, 2) / (variance + {_MIN_VARIANCE}D) - 1, 0) / 2"
    )
    score_exprs = dict.fromkeys(_FEATURE_EXPRESSIONS, "surprise") | {
        "amount": amount_score_sql
    }
    documents = by_document.agg(
        F.min("posting_date").alias("posting_date"),
        expr("count_if(trait = 0) AS n_lines"),
        *(
            expr(
                f"round(max({score_expr}) FILTER (WHERE trait = {i}), 4) AS {name}_score"
            )
            for i, (name, score_expr) in enumerate(score_exprs.items())
        ),
    )
    score_columns = [f"{name}_score" for name in _FEATURE_EXPRESSIONS]
    max_score = greatest(*score_columns)
    reasons = (
        when((max_score > 0) & (col(score) == max_score), name)
        for name, score in zip(_FEATURE_EXPRESSIONS, score_columns)
    )
    return documents.drop("slice").withColumns(
        {
            "anomaly_score": F.round(expr(" + ".join(score_columns)), 4),
            "main_reason": coalesce(*reasons),
        }
    )


def _attach_baseline_stats(
    featurized_lines: DataFrame, baselines: DataFrame, partitioner: SkewPartitioner
) -> DataFrame:
    """Return one row per line and feature, with the baseline statistics for the feature's value.

    A join would shuffle each line once per feature, and again to group by document. Instead, lines and baselines are
    co-partitioned and matched with a window function. Each slice of a large unit gets only the baselines it uses.
    """
    sliced_lines = partitioner.sliced(featurized_lines, *DOCUMENT_KEY)
    is_large = partitioner.slice_count > 1
    slice_keys = (
        _explode_features(sliced_lines.filter(is_large))
        .select(*_BASELINE_KEY, "slice")
        .distinct()
    )
    sliced_baselines = union_ledgers(
        baselines.filter(~is_large).withColumn("slice", lit(0)),
        baselines.filter(is_large).join(slice_keys, _BASELINE_KEY),
    ).selectExpr(
        "unit",
        "slice",
        "trait AS habit_of",
        "array(value) AS shown",
        *_BASELINE_STAT_COLUMNS,
    )
    feature_rows = _explode_features(
        partitioner.deal(union_ledgers(sliced_lines, sliced_baselines))
    )
    # Put the value first: it is the most selective key, so sort comparisons short-circuit sooner.
    key_window = Window.partitionBy("value", "trait", "unit", "slice")
    return (
        feature_rows.withColumn("trait", coalesce("habit_of", "trait"))
        .withColumns(
            {name: F.max(name).over(key_window) for name in _BASELINE_STAT_COLUMNS}
        )
        .filter("habit_of IS NULL")
    )


def _explode_features(featurized_lines: DataFrame) -> DataFrame:
    """Explode to one row per line and feature. An inner explode would add a filter that evaluates the array again."""
    return featurized_lines.selectExpr(
        "*", "posexplode_outer(shown) AS (trait, value)"
    ).drop("shown")


def _add_hashed_features(lines: DataFrame) -> DataFrame:
    """Add an array of feature values to each line. Hashing them keeps rows narrow regardless of text length."""
    hashes_sql = ", ".join(
        f"xxhash64({feature_expr})" for feature_expr in _FEATURE_EXPRESSIONS.values()
    )
    document_lines = filter_document_lines(lines).withColumns(
        {
            "size": log1p(F.abs("amount_lc")),
            "entry_lag": datediff("entry_date", "posting_date"),
        }
    )
    return document_lines.selectExpr(
        *DOCUMENT_KEY, "posting_date", "size", f"array({hashes_sql}) AS shown"
    )
