"""Null-safe predicates on account, flow and partner codes. Each returns false for null, so it is safe to negate."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tieout import chart
from tieout.functions import as_column
from tieout.rules import DEFAULT_RULES, Rules

# Placeholder values that journals use when the trading partner is not a group unit.
_NO_PARTNER_CODES = ("", "nan", chart.THIRD_PARTIES)


def matches_code(
    code: Column | str,
    *,
    prefixes: Sequence[str] = (),
    pattern: str | None = None,
    values: Sequence[str] = (),
) -> Column:
    """Return whether the code starts with any of ``prefixes``, fully matches ``pattern``, or is in ``values``."""
    code = as_column(code)
    conditions = [code.startswith(prefix) for prefix in prefixes]
    if pattern is not None:
        conditions.append(code.rlike(rf"(?s)\A(?:{pattern})\z"))
    if values:
        conditions.append(code.isin(*values))
    return code.isNotNull() & reduce(or_, conditions) if conditions else lit(False)


def is_result(account: Column | str = "account") -> Column:
    """Return whether a group account belongs to the income statement."""
    return matches_code(account, prefixes=[chart.RESULT])


def is_flow_code(flow_type: Column | str) -> Column:
    """Return whether a journal flow type is already a group flow code (``F`` followed by two digits)."""
    return matches_code(flow_type, pattern=r"F\d\d")


def named_partner(trading_partner: Column | str = "trading_partner") -> Column:
    """Return the counterparty unit of a journal line, or null for third parties."""
    partner = as_column(trading_partner)
    return when(~partner.isin(*_NO_PARTNER_CODES), partner)


def is_excluded_gl(gl_account: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a G/L account is statistical and therefore excluded.

    Only numeric codes qualify. A code that overflows a long is treated as above the ceiling.
    """
    code = as_column(gl_account)
    number = code.try_cast("long")
    is_excluded = (
        number.isNull()
        | (number > rules.gl_ceiling)
        | number.isin(*rules.excluded_gl_accounts)
    )
    return matches_code(code, pattern=r"\d+") & is_excluded
