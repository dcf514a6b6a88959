"""Explicit schemas for the input and published tables of the close. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Monetary amounts use exact decimals, so sums are deterministic regardless of partitioning.
MONEY = DecimalType(18, 4)
MONEY_TOTAL = DecimalType(28, 4)
EUR = DecimalType(24, 6)
EUR_TOTAL = DecimalType(34, 6)
RATE = DecimalType(12, 6)

PERCENTAGES = ("conso_pct", "own_pct", "fin_pct")

_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys(
        ("amount", "amount_lc", "amount_doc", "amount_ledger", "p_amount"), MONEY
    ),
    **dict.fromkeys(("fx_rate", "rate_final", "rate_avg", *PERCENTAGES), RATE),
    **dict.fromkeys(
        ("period", "origin_period", "map_period", "rate_period"), DateType()
    ),
    **dict.fromkeys(("posting_date", "document_date", "entry_date"), DateType()),
    **dict.fromkeys(("valid_from", "valid_to", "last_period"), DateType()),
    **dict.fromkeys(
        ("received_at", "modified_at", "first_received", "last_received"),
        TimestampType(),
    ),
    **dict.fromkeys(("line_id", "file_no", "n_lines", "n_files"), LongType()),
    **dict.fromkeys(("fiscal_year", "version_no"), IntegerType()),
    "amount_eur": EUR,
    "is_opening": BooleanType(),
    "file_bytes": BinaryType(),
}


def schema_of(*names: str, **type_overrides: DataType) -> StructType:
    """Build a schema from column names, using each column's standard type unless set in ``type_overrides``."""
    column_types = _COLUMN_TYPES | type_overrides
    return StructType(
        [StructField(name, column_types.get(name, StringType())) for name in names]
    )


# Line IDs are unique only within one table of journal lines. Across deliveries, the source file is part of the key.
LINE_IDENTITY_COLUMNS = ("line_id", "file_path", "received_at")

# Keys, from the coarsest grain to the finest.
DOCUMENT_KEY = ("unit", "fiscal_year", "document_number")
PACKAGE_KEY = ("unit", "account", "flow", "audit_id", "partner")
LEDGER_KEY = (*PACKAGE_KEY, "scope", "period")
EXPORT_KEY = ("unit", "account", "flow", "partner", "audit_id", "dim_le", "dim_nu")
LITE_KEY = (
    "unit",
    "account",
    "audit_id",
    "flow",
    "partner",
    "period",
    "scope",
    "currency",
    "dim_le",
    "dim_nu",
    "entry_type",
    "source",
    "gl_account",
    "profit_center",
    "conso_pct",
    "fx_rate",
)

# Journal column names mapped to their headers in the source files.
REQUIRED_JOURNAL_HEADERS = {
    "company_code": "Company Code",
    "gl_account": "G/L Account",
    "trading_partner": "Trading partner",
    "amount_local": "Amount in local currency",
    "amount_doc": "Amount in doc. curr.",
    "amount_ledger": "General ledger amount",
    "local_currency": "Local Currency",
    "document_currency": "Document currency",
    "posting_date": "Posting Date",
    "document_date": "Document Date",
    "entry_date": "Entry Date",
    "fiscal_month": "Year/month",
    "document_number": "Document Number",
    "document_type": "Document type",
    "reversed_with": "Reversed with",
    "reference_no": "Reference",
    "user_name": "User Name",
    "header_text": "Document Header Text",
    "line_text": "Text",
    "assignment_no": "Assignment",
    "order_no": "Order",
    "wbs_element": "WBS element",
    "purchasing_document": "Purchasing Document",
    "material": "Material",
}
OPTIONAL_JOURNAL_HEADERS = {
    "cost_center": "Aggregate Cost Center",
    "erp_account": "Account",
    "profit_center": "Profit Center",
    "asset_no": "Asset",
    "flow_type": "Flow Type",
    "vendor_no": "Vendor",
    "customer_no": "Customer",
    "item_no": "Item",
}
JOURNAL_HEADERS = REQUIRED_JOURNAL_HEADERS | OPTIONAL_JOURNAL_HEADERS

# Dimensions that are populated only on the breakdown rows of a package.
PACKAGE_BREAKDOWNS = (
    "d_t2",
    "d_le",
    "d_nu",
    "d_dest",
    "d_area",
    "d_mu",
    "d_pmu",
    "d_clientes",
    "d_produtos",
)
PACKAGE_CODES = (
    "d_ca",
    "d_dp",
    "d_pe",
    "d_ru",
    "d_oru",
    "d_ac",
    "d_fl",
    "d_au",
    "d_t1",
)
PACKAGE_FIELDS = (*PACKAGE_CODES, *PACKAGE_BREAKDOWNS, "p_amount")

UNIT_ATTRIBUTES = ("unit_name", "conso_method", *PERCENTAGES)

DELIVERED_FILES_SCHEMA = schema_of("file_path", "modified_at", "file_bytes")

INPUT_TABLES = {
    "journal_lines": schema_of(
        "line_id",
        "file_path",
        "received_at",
        *JOURNAL_HEADERS,
        **dict.fromkeys(JOURNAL_HEADERS, StringType()),
    ),
    "export_lines": schema_of(
        "file_path", "line_key", "filler_1", "amount_text", "filler_2"
    ),
    "converted_lines": schema_of(
        "file_path", "basis", "scope", "period", *EXPORT_KEY, "scenario", "amount"
    ),
    "package_lines": schema_of("file_path", *PACKAGE_FIELDS),
    "scope_lines": schema_of(
        "file_path", "unit_code", *UNIT_ATTRIBUTES, "scope_code", "currency"
    ),
    "extra_units": schema_of("unit_code", *UNIT_ATTRIBUTES),
    "company_currencies": schema_of("company_code", "currency"),
    "scope_aliases": schema_of("scope_code", "short_name"),
    "account_map": schema_of("map_period", "gl_account", "group_account"),
    "fx_rates": schema_of(
        "scenario", "rate_period", "currency", "rate_final", "rate_avg"
    ),
    "csv_files": DELIVERED_FILES_SCHEMA,
    "workbook_files": DELIVERED_FILES_SCHEMA,
    "close_csv_files": DELIVERED_FILES_SCHEMA,
    "close_workbook_files": DELIVERED_FILES_SCHEMA,
}
# Rows from exports that are available only in converted form. Most input directories have none.
OPTIONAL_INPUTS = ("converted_lines",)

# Journal fields that remain strings after type casting.
JOURNAL_TEXT_FIELDS = tuple(
    name
    for name in JOURNAL_HEADERS
    if name not in _COLUMN_TYPES and name not in ("company_code", "amount_local")
)
JOURNAL_TYPED_FIELDS = (
    "posting_date",
    "document_date",
    "entry_date",
    "amount_lc",
    "amount_doc",
    "amount_ledger",
)

# Document detail columns in the published ledgers. Populated for journal rows and null for all others.
LEDGER_DETAILS = (
    "posting_date",
    "document_date",
    "amount_doc",
    "document_currency",
    "document_type",
    "reversed_with",
    "reference_no",
    "user_name",
    "header_text",
    "assignment_no",
    "order_no",
    "wbs_element",
    "purchasing_document",
    "material",
    "cost_center",
    "asset_no",
    "flow_type",
    "vendor_no",
    "customer_no",
    "item_no",
    "unit_name",
)

# Core columns of the line-level tables. The published tables append the journal detail columns.
MAPPED_JOURNAL_COLUMNS = (
    "line_id",
    "file_path",
    "is_opening",
    *LEDGER_KEY,
    "posting_date",
    "gl_account",
    "amount_lc",
    "currency",
    *UNIT_ATTRIBUTES,
    "partner_method",
    "flow_type",
    "profit_center",
    "document_number",
    "line_text",
)
POSTING_ATTRIBUTES = (
    "gl_account",
    "profit_center",
    "conso_pct",
    "document_number",
    "line_text",
)
UNIT_LEDGER_COLUMNS = (
    "source",
    "line_id",
    *LEDGER_KEY,
    "amount_lc",
    *POSTING_ATTRIBUTES,
)
REVALUED_LEDGER_COLUMNS = (
    "source",
    "entry_type",
    "line_id",
    *LEDGER_KEY,
    "origin_period",
    "currency",
    "dim_le",
    "dim_nu",
    *POSTING_ATTRIBUTES,
    "fx_rate",
    "amount_lc",
    "amount_eur",
)
FLOW_LEDGER_COLUMNS = (
    "source",
    "line_id",
    *LEDGER_KEY,
    "currency",
    "gl_account",
    "document_number",
    "amount_lc",
    "amount_eur",
)

PUBLISHED_TABLES = {
    "normalize_exports": schema_of(
        "basis", "scope", "period", *EXPORT_KEY, "scenario", "amount"
    ),
    "monthly_group_figures": schema_of(
        "scope",
        "period",
        *EXPORT_KEY,
        "amount_eur",
        "level",
        "scenario",
        amount_eur=MONEY,
    ),
    "monthly_packages": schema_of(*PACKAGE_KEY, "period", "scope", "amount_lc"),
    "mapped_journals": schema_of(
        *dict.fromkeys(
            (
                *MAPPED_JOURNAL_COLUMNS,
                "received_at",
                *JOURNAL_TYPED_FIELDS,
                *JOURNAL_TEXT_FIELDS,
            )
        )
    ),
    "unit_ledger": schema_of(*UNIT_LEDGER_COLUMNS, "currency", *LEDGER_DETAILS),
    "revalued_ledger": schema_of(*REVALUED_LEDGER_COLUMNS, *LEDGER_DETAILS),
    "flow_translated_ledger": schema_of(
        *dict.fromkeys((*FLOW_LEDGER_COLUMNS, *POSTING_ATTRIBUTES, *LEDGER_DETAILS))
    ),
    "lite_ledger": schema_of(*LITE_KEY, "amount_lc", "amount_eur"),
}
