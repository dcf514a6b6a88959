"""Extract metadata from input file paths. Paths are relative and start with the year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    substring_index,
    when,
)

from tieout import chart
from tieout.functions import as_column
from tieout.functions.dates import make_period

_MONTH_FOLDER_PATTERN = r"\A\d{4}/(0[1-9]|1[0-2])/"


def relative_path(folder: str, path: Column | str = "file_path") -> Column:
    """Strip the ``folder/`` prefix from a path, which is assumed to start with it."""
    return substr(path, lit(len(folder) + 2))


def strip_extension(path: Column | str = "file_path") -> Column:
    """Remove the last dot and everything after it from a path."""
    return regexp_replace(path, r"\.[^.]*\z", "")


def folder_period(path: Column | str, name_pattern: str = "") -> Column:
    """Extract the period from ``YYYY/MM/...``, or null unless the rest starts with a match of ``name_pattern``."""
    path = as_column(path)
    year = substring(path, 1, 4).try_cast("int")
    month = substring(path, 6, 2).try_cast("int")
    return when(
        path.rlike(_MONTH_FOLDER_PATTERN + name_pattern), make_date(year, month, lit(1))
    )


def export_period(path: Column | str) -> Column:
    """Extract the period from ``YYYY/MM/name.csv`` or ``YYYY/MM/LC/name.csv``, or null for any other path."""
    return folder_period(path, r"(LC/)?[^/]+\.csv\z")


def export_basis(path: Column | str) -> Column:
    """Return an export's currency basis: local for files in the ``LC`` folder, otherwise group (EUR)."""
    return when(substring(path, 9, 3) == "LC/", chart.LOCAL_BASIS).otherwise(
        chart.GROUP_BASIS
    )


def export_scope(path: Column | str) -> Column:
    """Extract an export's scope: its file name up to the first whitespace or the ``.csv`` extension."""
    return regexp_extract(substring_index(path, "/", -1), r"\A(\S*)(\s|\.csv\z)", 1)


def package_period(path: Column | str) -> Column:
    """Extract the period from ``YYYY/MM/name``, or null unless the name has the same month, as in ``Package 03M``."""
    return folder_period(path, r"[^/]* \1M[^/]*\z")


def scope_period(path: Column | str) -> Column:
    """Extract a scope file's period, or null for other files. The month is the first number followed by ``M``."""
    path = as_column(path)
    period = make_period(substring(path, 1, 4), regexp_extract(path, r"(\d+)M", 1))
    return when(
        path.rlike(r"\A\d{4}/") & path.contains("Scope ") & path.endswith(".csv"),
        period,
    )


def is_opening_file(path: Column | str) -> Column:
    """Return whether a journal file contains opening balances."""
    return as_column(path).contains("OPENING")


def opening_date(path: Column | str) -> Column:
    """Return 1 January of the path's year, or null if the path does not start with a year."""
    year = substring(path, 1, 4)
    return when(year.rlike(r"\d{4}"), year).try_cast("date")
