"""Match journal workbooks to their converted CSV files by file name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tieout.functions.paths import strip_extension
from tieout.operators.lookup import Lookup


def manifest_diff(workbooks: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Return the file stems present on only one side, with ``missing`` naming the side that lacks each."""
    stems = workbooks.select(_file_stem(), lit("csv").alias("missing")).union(
        csv_files.select(_file_stem(), lit("workbook"))
    )
    by_stem = stems.groupBy("stem").agg(
        F.min("missing").alias("missing"), F.max("missing").alias("other")
    )
    return by_stem.filter("missing = other").drop("other")


def find_unconverted_workbooks(workbooks: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Return the workbooks that have no CSV file with the same stem."""
    converted = Lookup.of(csv_files.select(_file_stem()))
    return (
        converted.attach(workbooks, {"stem": _file_stem()}, "stem")
        .filter("stem IS NULL")
        .drop("stem")
    )


def _file_stem() -> Column:
    return strip_extension().alias("stem")
