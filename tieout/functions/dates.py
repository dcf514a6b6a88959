"""Date and period expressions, independent of the session time zone. A period is the first day of its month."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    make_date,
    regexp_replace,
    replace,
    trunc,
    unix_seconds,
    when,
)

from tieout.functions import as_column

_YEAR_PATTERN = r"(?!0000)\d{4}"
_SECONDS_PER_DAY = 86_400


def parse_journal_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd, yyyy/M/d or d/M/yyyy date, returning null if invalid. Month-first is not supported."""
    text = as_column(text)
    day_first_pattern = rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN})\z"
    return (
        when(
            text.rlike(rf"\A{_YEAR_PATTERN}(-\d\d-\d\d|/\d\d?/\d\d?)\z"),
            replace(text, lit("/"), lit("-")),
        )
        .when(
            text.rlike(day_first_pattern),
            regexp_replace(text, day_first_pattern, "$3-$2-$1"),
        )
        .try_cast("date")
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd date, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"), text).try_cast("date")


def to_period(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def make_period(year: Column | str, month: Column | str) -> Column:
    """Build a period from numeric or string year and month columns. Return null unless the month is 1 to 12."""
    month = as_column(month).try_cast("int")
    return when(
        month.between(1, 12), make_date(as_column(year).try_cast("int"), month, lit(1))
    )


def month_index(period: Column | str) -> Column:
    """Return a sequential month number that is continuous across year boundaries."""
    return F.year(period) * 12 + F.month(period)


def open_period(timestamp: Column | str, closing_day: int) -> Column:
    """Return the earliest period still open at ``timestamp``.

    Each period closes at 00:00 UTC on ``closing_day`` of the following month.
    """
    epoch_day = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return to_period(date_from_unix_date(epoch_day - (closing_day - 1)))
