"""Accounting policy configuration for a group: scopes, special accounts and thresholds."""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Rules:
    """Accounting rules passed to every job. Override individual values with ``Rules(scenario="Forecast")``."""

    # Labels added to the group figures.
    scenario: str = "Actual"
    level: str = "Consolidated"

    # Scope codes for the whole group, its sub-groups, the bridge between the two, and units outside all of them.
    group_scope: str = "GRP"
    sub_groups: tuple[str, ...] = ("GRP-WEST", "NORTH", "SOUTH", "ISLES")
    bridge_scope: str = "CH"
    other_scope: str = "OTHER"

    # Package rows are included only for units with this prefix. Statistical flows are always excluded.
    package_unit_prefix: str = "3"
    statistical_flow_prefixes: tuple[str, ...] = ("FA", "FB")

    # The equity account that mirrors the year's net result.
    net_result_account: str = "P8800000"

    # The posting layer for journals, and the criteria that identify a line as a fixed-asset addition.
    journal_audit_id: str = "0LIA01"
    addition_flow_type: str = "120"
    fixed_asset_prefixes: tuple[str, ...] = ("A42", "A43", "A44")

    # G/L accounts excluded from the unit ledger: those above the ceiling and those listed explicitly.
    gl_ceiling: int = 8_800_000_000
    excluded_gl_accounts: tuple[int, ...] = (2_629_900_999,)

    # A period closes at 00:00 UTC on this day of the next month; journal lines received from then on are late.
    closing_day: int = 10

    # Exchange rates before this year or in this scenario are excluded from the close.
    first_rate_year: int = 2024
    ignored_rate_scenario: str = "Budget"

    # Amounts up to the tolerance are immaterial; a check total at or above the threshold is a breach.
    tolerance: Decimal = Decimal("0.01")
    breach_threshold: Decimal = Decimal("10")

    # Summary accounts covered by the accounting checks, as regexes that must match the full account code.
    summary_result_pattern: str = "R.{4}"
    summary_balance_pattern: str = "[AP].{4}"

    # The balance sheet flow that must net to zero against these P&L accounts.
    offset_flow: str = "F28"
    offset_accounts: tuple[str, ...] = (
        "R6833600",
        "R6871000",
        "R6872000",
        "R6873000",
        "R6874000",
        "R6875000",
        "R6876000",
        "R6876100",
        "R6876200",
        "R6876300",
        "R6876900",
        "R6878000",
        "R6879000",
    )

    @property
    def export_scopes(self) -> tuple[str, ...]:
        """The scopes that must deliver an export every month."""
        return (self.group_scope, *self.sub_groups)

    @classmethod
    def from_json(cls, text: str) -> Rules:
        """Parse overrides from a JSON object. Omitted fields keep their defaults."""
        overrides = json.loads(text, parse_float=Decimal)
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in overrides.items()
            }
        )


DEFAULT_RULES = Rules()
