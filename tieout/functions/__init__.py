"""Column expressions: amount, date and path parsers, code predicates, and exact currency arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(value: Column | str) -> Column:
    """Return ``value`` as a Column, treating a string as a column name like Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value
