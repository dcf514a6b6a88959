"""Reconciliation reports for intercompany transactions, which must net to zero before elimination."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    greatest,
    least,
    nullif,
    when,
)

from tieout import chart
from tieout.functions.amounts import total
from tieout.functions.codes import is_result, matches_code, named_partner
from tieout.operators.components import connected_components
from tieout.operators.frames import union_ledgers
from tieout.operators.journals import filter_document_lines
from tieout.operators.lookup import Lookup
from tieout.operators.ranking import rank_within_group
from tieout.plans.close import Close, CloseOptions
from tieout.rules import Rules
from tieout.runtime import checkpoint
from tieout.schemas import DOCUMENT_KEY


def intercompany_mismatches(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Find unit pairs whose year-to-date amounts do not net to zero, separately for balance sheet and P&L accounts."""
    close = Close(spark, data_dir, **options)
    intercompany_df = _filter_intercompany_rows(
        close.export_amounts, close.rules
    ).filter(
        (col("audit_id") == close.rules.journal_audit_id)
        & matches_code("account", prefixes=chart.ACCOUNT_CLASSES)
    )
    is_side_a = expr("unit < partner")
    pair_totals_df = intercompany_df.groupBy(
        "period",
        least("unit", "partner").alias("unit_a"),
        greatest("unit", "partner").alias("unit_b"),
        when(is_result(), "result").otherwise("balance").alias("kind"),
    ).agg(
        total("amount", is_side_a).alias("side_a"),
        total("amount", ~is_side_a).alias("side_b"),
        total("amount").alias("gap_eur"),
        (F.min(is_side_a) == F.max(is_side_a)).alias("one_sided"),
    )
    return pair_totals_df.filter(F.abs("gap_eur") >= close.rules.breach_threshold)


def intercompany_clusters(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Cluster units into the connected components of each fiscal year's intercompany graph.

    A cluster must be reconciled as a whole. Its ID is its lowest unit code.
    """
    close = Close(spark, data_dir, **options)
    intercompany_df = _filter_intercompany_rows(
        union_ledgers(close.export_lines, close.converted_lines), close.rules
    ).filter("amount != 0")
    edges_df = checkpoint(
        intercompany_df.selectExpr(
            "year(period) AS fiscal_year",
            "least(unit, partner) AS node",
            "greatest(unit, partner) AS other",
        ).distinct()
    )
    components_df = connected_components(edges_df, ["fiscal_year"])
    clusters_df = components_df.groupBy("fiscal_year", "component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    endpoints_df = edges_df.selectExpr(
        "fiscal_year", "explode(array(node, other)) AS node"
    )
    partner_counts_df = endpoints_df.groupBy("fiscal_year", "node").agg(
        count("*").alias("n_partners")
    )
    units_df = components_df.join(partner_counts_df, ["fiscal_year", "node"])
    clustered_df = Lookup.of(clusters_df).attach(
        units_df, ["fiscal_year", "component"], "cluster_id", "cluster_size"
    )
    return clustered_df.selectExpr(
        "fiscal_year", "node AS unit", "cluster_id", "cluster_size", "n_partners"
    )


def intercompany_document_matching(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Match each intercompany document one-to-one with a partner document of equal value, or null if there is none.

    Documents with the same value and currency are ranked by date on each side and joined on rank. This keeps the
    match an equi-join, however many documents share a value.
    """
    lines_df = filter_document_lines(
        Close(spark, data_dir, **options).journal_lines
    ).filter("NOT is_opening")
    documents_df = lines_df.groupBy(*DOCUMENT_KEY).agg(
        F.min(nullif(named_partner(), "unit")).alias("partner"),
        F.min("posting_date").alias("posting_date"),
        F.min("document_currency").alias("document_currency"),
        F.round(total("amount_doc", col("amount_doc") > 0))
        .cast("long")
        .alias("doc_value"),
    )
    match_keys = ["unit", "partner", "fiscal_year", "document_currency", "doc_value"]
    ranked_df = rank_within_group(
        documents_df.filter("partner IS NOT NULL"),
        match_keys,
        ["posting_date", "document_number"],
        "place",
    )
    counterpart_df = ranked_df.selectExpr(
        "partner AS unit",
        "unit AS partner",
        *match_keys[2:],
        "place",
        "document_number AS matched_document",
        "posting_date AS matched_date",
    )
    return ranked_df.join(counterpart_df, [*match_keys, "place"], "left").select(
        *documents_df.columns,
        "matched_document",
        datediff("matched_date", "posting_date").alias("days_apart"),
    )


def infer_missing_partners(
    spark: SparkSession, data_dir: str, **options: Unpack[CloseOptions]
) -> DataFrame:
    """Suggest a partner for third-party lines when a majority of postings to the same debtor or creditor use it."""
    account_lines_df = Close(spark, data_dir, **options).journal_lines.filter(
        "unit IS NOT NULL AND erp_account IS NOT NULL"
    )
    lines_df = account_lines_df.withColumn("named", named_partner())
    partner_counts_df = lines_df.groupBy("unit", "erp_account", "named").count()
    top_partners_df = partner_counts_df.groupBy("unit", "erp_account").agg(
        expr(
            "max_by(named, count) FILTER (WHERE named IS NOT NULL) AS suggested_partner"
        ),
        expr("max(count) FILTER (WHERE named IS NOT NULL) AS n_support"),
        F.sum("count").alias("n_lines"),
    )
    majority_lookup = Lookup.of(top_partners_df.filter("2 * n_support > n_lines"))
    missing_partner_df = lines_df.filter("named IS NULL").select(
        "line_id", "unit", "erp_account", "period", "amount_lc"
    )
    join_keys = ["unit", "erp_account"]
    return majority_lookup.attach(
        missing_partner_df, join_keys, "suggested_partner", "n_support", "n_lines"
    ).filter("n_lines IS NOT NULL")


def _filter_intercompany_rows(exports_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the EUR rows of the group-scope export whose partner is another unit."""
    is_group_export = (col("basis") == chart.GROUP_BASIS) & (
        col("scope") == rules.group_scope
    )
    return exports_df.filter(
        is_group_export & (col("partner") != chart.THIRD_PARTIES)
    ).filter("unit != partner")
