"""Parquet and CSV sinks for job outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from tieout.operators.frames import conform_output, rebalance_by_month
from tieout.runtime import PARQUET_OPTIONS, new_run_dir, unsorted_writer
from tieout.schemas import PUBLISHED_TABLES
from tieout.sources.folders import Folder

# Standard CSV quoting. An explicit line separator stops the reader from normalizing line breaks inside a field.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap the file size to limit the work of each read task.
_MAX_ROWS_PER_CSV = 1_000_000
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}
_AGGREGATED_TABLES = ("normalize_exports", "monthly_group_figures", "monthly_packages")
_PROVENANCE_DIR = "_provenance"


class Output:
    """Writer for a job's output directory. Each output has its own subdirectory, which is overwritten on rerun."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_run_dir(spark)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def publish(self, name: str, df: DataFrame, *, shuffled: bool = False) -> DataFrame:
        """Write a published table partitioned by period, then read it back.

        Aggregated tables are rebalanced by month first. Journal lines arrive in roughly monthly files and are
        expensive to shuffle, so they are rebalanced only if they were ``shuffled`` upstream. The lite ledger has half
        as many rows as the journals, so it also skips the rebalance and is written by the tasks that aggregate it.
        """
        output_df = conform_output(df, PUBLISHED_TABLES[name])
        if shuffled or name in _AGGREGATED_TABLES:
            output_df = rebalance_by_month(output_df)
        self._writer(name, output_df).options(**PARQUET_OPTIONS).partitionBy(
            "period"
        ).parquet(self.path(name))
        return self.read(name)

    def record_provenance(self, name: str, provenance: str) -> None:
        """Record a table's provenance. It is stored in the table's directory, so it is deleted with the table."""
        Folder(self.spark, self.path(name)).write_text(_PROVENANCE_DIR, provenance)

    def provenance(self, name: str) -> str | None:
        """Return a table's provenance, or None if the write did not complete or no provenance was recorded."""
        return Folder(self.spark, self.path(name)).read_text(_PROVENANCE_DIR)

    def read(self, name: str) -> DataFrame:
        """Read a published table with its declared schema."""
        schema = PUBLISHED_TABLES[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def complete_tables(self) -> list[str]:
        """List the published tables in this directory that have a ``_SUCCESS`` marker."""
        folder = Folder(self.spark, self.folder)
        if not folder.exists():
            raise FileNotFoundError(self.folder)
        return [name for name in PUBLISHED_TABLES if folder.has(f"{name}/_SUCCESS")]

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as unpartitioned Parquet, even if it is empty, then read it back."""
        self._writer(name, df).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        headers: Mapping[str, str],
        partition_by: Sequence[str] = (),
        compression: str = "none",
    ) -> DataFrame:
        """Write the columns in ``headers`` to CSV under their mapped header names, then read them back.

        All values round-trip unchanged, except that empty strings are read back as null.
        """
        output_df = df.select(*headers, *partition_by)
        writer = self._writer(
            name, output_df.toDF(*headers.values(), *partition_by)
        ).partitionBy(*partition_by)
        writer = writer.options(
            **_CSV_DIALECT, **_FAST_GZIP_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_CSV
        )
        writer.csv(self.path(name), compression=compression)
        return self.read_csv(name, output_df.schema, headers)

    def read_csv(
        self, name: str, schema: StructType, headers: Mapping[str, str]
    ) -> DataFrame:
        """Read the output of ``write_csv``. A header mismatch raises an error instead of misaligning columns."""
        csv_schema = StructType(
            [
                StructField(headers.get(field.name, field.name), field.dataType)
                for field in schema
            ]
        )
        reader = self.spark.read.schema(csv_schema).options(**_CSV_DIALECT)
        return reader.csv(
            self.path(name), multiLine=True, enforceSchema=False, mode="FAILFAST"
        ).toDF(*schema.names)

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """Return a writer that overwrites this output from an earlier run. Raise if the path holds anything else."""
        folder = Folder(self.spark, self.folder)
        ownership_marker = f"_results/{name}"
        if folder.has(ownership_marker):
            return (
                unsorted_writer(df)
                .mode("overwrite")
                .option("partitionOverwriteMode", "static")
            )
        if folder.has(name):
            raise FileExistsError(
                f"{self.path(name)} was not written by one of these jobs and will not be replaced."
            )
        folder.write_text(ownership_marker, "")
        return unsorted_writer(df)
