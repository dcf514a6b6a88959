"""Map raw ERP journal lines to the group's dimensions. Lines are only filtered and enriched, never aggregated."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tieout import chart
from tieout.functions.amounts import parse_grouped_number
from tieout.functions.codes import is_flow_code, is_result, matches_code, named_partner
from tieout.functions.dates import open_period, parse_journal_date, to_period
from tieout.functions.paths import is_opening_file, opening_date
from tieout.operators.accounts import map_accounts
from tieout.operators.frames import with_columns_once
from tieout.operators.lookup import Lookup
from tieout.operators.scopes import attach_partner_method, attach_unit_attributes
from tieout.rules import DEFAULT_RULES, Rules
from tieout.schemas import JOURNAL_HEADERS, JOURNAL_TEXT_FIELDS


def conform_journals(raw: DataFrame, path: Column | str = "file_path") -> DataFrame:
    """Parse raw lines into typed columns, keeping those with a valid posting date and local amount.

    Opening balances are dated 1 January. Columns of ``raw`` that are not journal fields, such as ``line_id``, are
    passed through as the leading columns.
    """
    return (
        _parse_and_validate(raw, path)
        .filter("posted_on IS NOT NULL AND amount_lc IS NOT NULL")
        .select(
            *(name for name in raw.columns if name not in JOURNAL_HEADERS),
            "is_opening",
            col("company_code").alias("unit"),
            to_period("posted_on").alias("period"),
            col("posted_on").alias("posting_date"),
            *(
                parse_journal_date(name).alias(name)
                for name in ("document_date", "entry_date")
            ),
            "amount_lc",
            *(
                parse_grouped_number(name).alias(name)
                for name in ("amount_doc", "amount_ledger")
            ),
            *JOURNAL_TEXT_FIELDS,
        )
    )


def prefilter_by_years(raw: DataFrame, years: Iterable[int]) -> DataFrame:
    """Return a superset of the raw lines posted in ``years``, using a filter that can be pushed down to the scan.

    Every supported date format contains the four-digit year, and opening balances take their year from the file path.
    """
    predicates = (
        col(name).contains(f"{year:04d}")
        for year in years
        for name in ("posting_date", "file_path")
    )
    return raw.filter(reduce(or_, predicates, lit(False)))


def unreadable_journal_lines(
    raw: DataFrame, path: Column | str = "file_path"
) -> DataFrame:
    """Return the raw lines that fail to parse, with the ``reason`` and the offending ``raw_value``."""
    return (
        _parse_and_validate(raw, path)
        .filter("posted_on IS NULL OR amount_lc IS NULL")
        .selectExpr(
            *raw.columns,
            "if(posted_on IS NULL, 'date', 'amount') AS reason",
            "if(posted_on IS NULL, if(is_opening, file_path, posting_date), amount_local) AS raw_value",
        )
    )


def filter_document_lines(lines: DataFrame) -> DataFrame:
    """Keep the parsed lines that have a unit and a document number, and add ``fiscal_year``.

    The year is needed to identify a document because numbering restarts per unit and year.
    """
    document_lines = lines.filter("unit IS NOT NULL AND document_number IS NOT NULL")
    return document_lines.withColumn("fiscal_year", F.year("period"))


def is_late(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a line was received after the close of its posting month."""
    return col("period") < open_period("received_at", rules.closing_day)


def classify_flow(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the group ``flow``. The account takes precedence over the ERP flow type."""
    flow_type = coalesce("flow_type", lit(""))
    is_untyped_asset = (flow_type == "") & matches_code(
        "account", prefixes=rules.fixed_asset_prefixes
    )
    flow = (
        when(is_result(), chart.RESULT_FLOW)
        .when(
            (flow_type == rules.addition_flow_type) | is_untyped_asset,
            chart.ADDITION_FLOW,
        )
        .when(is_flow_code("flow_type"), flow_type)
        .otherwise(chart.DEFAULT_FLOW)
    )
    return lines.withColumn("flow", flow)


def apply_opening_rules(lines: DataFrame) -> DataFrame:
    """Assign the opening flow to opening balances, dropping those of result accounts, which start each year at zero."""
    is_opening = col("is_opening")
    filtered = lines.filter(~(is_opening & is_result()))
    return filtered.withColumn(
        "flow", when(is_opening, chart.OPENING_FLOW).otherwise(col("flow"))
    )


def default_partner(lines: DataFrame) -> DataFrame:
    """Add ``partner`` from the line's trading partner, defaulting to third parties."""
    return lines.withColumn(
        "partner", coalesce(named_partner(), lit(chart.THIRD_PARTIES))
    )


def classify_journals(
    lines: DataFrame, account_map: Lookup, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the group account, flow, partner and posting layer (``audit_id``) to parsed lines."""
    return (
        lines.transform(map_accounts, account_map)
        .transform(classify_flow, rules)
        .transform(apply_opening_rules)
        .transform(default_partner)
        .withColumn("audit_id", lit(rules.journal_audit_id))
    )


def mapped_journals(
    lines: DataFrame, account_map: Lookup, scopes: Lookup, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Classify parsed lines and enrich them with unit attributes and the partner's consolidation method."""
    classified = classify_journals(lines, account_map, rules)
    return attach_partner_method(
        attach_unit_attributes(classified, scopes, rules), scopes
    )


def _parse_and_validate(raw: DataFrame, path: Column | str) -> DataFrame:
    is_opening = is_opening_file(path)
    return with_columns_once(
        raw,
        is_opening=is_opening,
        posted_on=when(is_opening, opening_date(path)).otherwise(
            parse_journal_date("posting_date")
        ),
        amount_lc=parse_grouped_number("amount_local"),
    )
