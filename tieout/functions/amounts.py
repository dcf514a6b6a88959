"""Parse, convert and aggregate amounts. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    replace,
    trim,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tieout.functions import as_column
from tieout.schemas import EUR, MONEY

# One more digit of precision than a rate, so Spark gives the quotient a scale of 18, enough to round exactly to 6.
_DIVISOR_TYPE = DecimalType(13, 6)


def parse_grouped_number(text: Column | str) -> Column:
    """Parse a journal amount such as ``-1,718.55``: up to 12 integer digits and 4 decimals, commas optional."""
    number = trim(replace(text, lit(",")))
    return when(number.rlike(r"\A-?\d{1,12}(\.\d{1,4})?\z"), number).try_cast(MONEY)


def parse_export_amount(text: Column | str) -> Column:
    """Parse an export amount given in hundredths. A lone dash means zero; a leading dash is a minus sign."""
    number = trim(text)
    hundredths = when(number.rlike(r"\A-?\d{1,14}(\.\d{1,2})?\z"), number).when(
        number == "-", "0"
    )
    return (hundredths.try_cast("decimal(16,2)") * expr("0.01")).cast(MONEY)


def parse_exact_decimal(text: Column | str, dtype: DecimalType) -> Column:
    """Parse a plain decimal number, returning null unless it fits ``dtype`` without rounding."""
    text = as_column(text)
    fits_dtype = text.rlike(
        rf"\A-?0*\d{{1,{dtype.precision - dtype.scale}}}(\.\d{{1,{dtype.scale}}}0*)?\z"
    )
    return when(fits_dtype, text).try_cast(dtype)


def to_eur(amount_lc: Column | str, rate: Column | str) -> Column:
    """Convert local currency to EUR, rounding half away from zero to 6 decimals. A null or zero rate returns null."""
    return try_divide(amount_lc, as_column(rate).cast(_DIVISOR_TYPE)).cast(EUR)


def to_local(amount_eur: Column | str, rate: Column | str) -> Column:
    """Convert a EUR group figure to local currency, rounding half away from zero to 4 decimals."""
    return (as_column(amount_eur) * as_column(rate)).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0))


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching the optional ``condition``, returning zero instead of null."""
    return coalesce_zero(
        F.sum(amount if condition is None else when(condition, as_column(amount)))
    )


def debits_and_credits(amount_col: str) -> tuple[Column, Column]:
    """Return the aggregates ``debits`` (sum of positive amounts) and ``credits`` (sum of negative amounts)."""
    amount = col(amount_col)
    return total(amount, amount > 0).alias("debits"), total(amount, amount < 0).alias(
        "credits"
    )
