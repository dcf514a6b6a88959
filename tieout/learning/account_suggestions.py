"""Group account suggestions for journal lines with no match in the account map.

The model is a decision list. Each feature of a mapped line, such as its text or posting kind, yields a rule that
predicts the most frequent account for that feature. A line is assigned the account of its best matching rule. The
rules are stored as a plain table, so an accountant can look up why an account was suggested.
"""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    when,
)

from tieout.functions.codes import named_partner
from tieout.operators.lookup import Lookup
from tieout.plans.close import Close, CloseOptions
from tieout.runtime import checkpoint
from tieout.sources.sinks import Output

# Whether these columns are populated is a strong predictor of the account, regardless of their values.
_FEATURE_COLUMNS = (
    "erp_account",
    "cost_center",
    "asset_no",
    "order_no",
    "wbs_element",
    "material",
    "assignment_no",
)
# Pseudocount of misses added to every rule, so that a rule seen on a single line does not get full confidence.
_CONFIDENCE_SMOOTHING = 2
# A rule combining text with another feature needs this many lines, and a majority, to override the text-only rule.
_MIN_SUPPORT = 4
# Mapped lines are split into this many folds, one of which is held out to measure accuracy.
_HOLDOUT_FOLDS = 5


def suggest_group_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    **options: Unpack[CloseOptions],
) -> DataFrame:
    """Train on the mapped journal lines and suggest a group account for every line, including unmapped ones.

    Writes the model to ``account_rules`` for later closes, and its holdout accuracy to ``account_rules_accuracy``.
    """
    out = Output(spark, out_dir)
    is_holdout = col("line_id") % _HOLDOUT_FOLDS == 0
    line_role = (
        when(isnull("account"), "unmapped").when(is_holdout, "test").otherwise("train")
    )
    lines = add_line_features(
        Close(spark, data_dir, **options).classified_journals
    ).withColumn("line_role", line_role)
    # Postings are repetitive, so pre-aggregate lines with identical features for training, scoring and evaluation.
    examples = checkpoint(
        lines.groupBy("wording", "posting_kind", "line_role", "account").count()
    )
    rules = out.report(
        "account_rules", learn_rules(examples.filter("line_role = 'train'"))
    )
    best_rules = select_best_rules(examples, rules)
    test_predictions = attach_suggestions(
        examples.filter("line_role = 'test'"), best_rules
    )
    out.report(
        "account_rules_accuracy",
        test_predictions.selectExpr(
            "sum(count) AS n_test_lines",
            "sum(if(suggested_account = account, count, 0)) / sum(count) AS accuracy",
        ),
    )
    predictions = attach_suggestions(lines, best_rules)
    return predictions.select(
        "line_id", "line_role", "account", "suggested_account", "confidence"
    )


def apply_account_rules(journal_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``suggested_account`` and ``confidence`` to typed journal lines using rules saved by an earlier close."""
    lines = add_line_features(journal_lines)
    return attach_suggestions(lines, select_best_rules(lines, rules)).drop(
        "wording", "posting_kind"
    )


def add_line_features(lines: DataFrame) -> DataFrame:
    """Add the ``wording`` and ``posting_kind`` feature columns. The G/L account is not used as a feature.

    ``posting_kind`` is ordered from general to specific, starting with debit/credit, counterparty and document type.
    """
    posting_kind = concat_ws(
        "|",
        expr("if(amount_lc < 0, 'credit', 'debit')"),
        when(named_partner().isNull(), "external").otherwise("intercompany"),
        concat_ws(" ", "document_type", "flow_type"),
        lower("header_text"),
        *(expr(f"nvl2({name}, '{name}', NULL)") for name in _FEATURE_COLUMNS),
    )
    return lines.withColumns(
        {
            "wording": expr("coalesce(lower(line_text), '')"),
            "posting_kind": posting_kind,
        }
    )


def learn_rules(examples: DataFrame) -> DataFrame:
    """Learn one rule per feature from featurized lines with ``account`` and ``count``. The lowest account wins ties."""
    features = examples.select("account", "count", _explode_features())
    account_counts = features.groupBy("clue_type", "clue", "account").agg(
        F.sum("count").alias("n")
    )
    return (
        account_counts.groupBy("clue_type", "clue")
        .agg(
            expr("min_by(account, (-n, account)) AS suggested_account"),
            F.max("n").alias("n_right"),
            F.sum("n").alias("n_lines"),
        )
        .filter(
            f"clue_type NOT LIKE 'text_and%' OR n_right >= {_MIN_SUPPORT} AND 2 * n_right > n_lines"
        )
        .withColumn(
            "confidence", col("n_right") / (col("n_lines") + _CONFIDENCE_SMOOTHING)
        )
    )


def select_best_rules(lines: DataFrame, rules: DataFrame) -> Lookup:
    """Select the best rule per ``wording`` and ``posting_kind``, ranking full-text rules first, then by confidence."""
    key_columns = ["wording", "posting_kind"]
    features = lines.select(*key_columns).distinct().select("*", _explode_features())
    candidate_rules = Lookup.of(rules).attach(
        features, ["clue_type", "clue"], "suggested_account", "confidence"
    )
    priority = struct(
        col("clue_type").startswith("text"), "confidence", "suggested_account"
    )
    best_rules = (
        candidate_rules.filter("confidence IS NOT NULL")
        .groupBy(*key_columns)
        .agg(F.max(priority).alias("best"))
    )
    return Lookup.of(
        best_rules.select(*key_columns, "best.suggested_account", "best.confidence")
    )


def attach_suggestions(lines: DataFrame, best_rules: Lookup) -> DataFrame:
    """Join the suggested account and confidence from ``select_best_rules`` onto featurized lines."""
    return best_rules.attach(
        lines, ["wording", "posting_kind"], "suggested_account", "confidence"
    )


def _explode_features() -> Column:
    """Explode a line into one (``clue_type``, ``clue``) row per feature, including the catch-all feature ``any``."""
    words = array_distinct(regexp_extract_all("wording", lit(r"\p{L}+"), 0))
    line_features = {
        "text_and_kind": concat_ws("|", "posting_kind", "wording"),
        "text_and_type": concat_ws(
            "|", substring_index("posting_kind", "|", 3), "wording"
        ),
        "text": col("wording"),
        "kind": col("posting_kind"),
        "any": lit(""),
    }
    all_features = concat(
        array(
            *(
                _feature_struct(feature_type, value)
                for feature_type, value in line_features.items()
            )
        ),
        transform(words, lambda word: _feature_struct("word", word)),
    )
    return inline(all_features)


def _feature_struct(feature_type: str, value: Column) -> Column:
    return struct(lit(feature_type).alias("clue_type"), value.alias("clue"))
