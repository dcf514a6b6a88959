"""Read and fingerprint the input tables of a close."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, when, xxhash64

from tieout.operators.frames import empty_dataframe
from tieout.schemas import INPUT_TABLES, OPTIONAL_INPUTS
from tieout.sources.folders import Folder


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. A missing optional table is returned as an empty DataFrame."""
    if (
        name in OPTIONAL_INPUTS
        and not Folder(spark, input_path(data_dir, name)).exists()
    ):
        return empty_dataframe(spark, INPUT_TABLES[name])
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def fingerprint_inputs(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> DataFrame:
    """Return one row with a column per table, holding a hash of the path, size and modification time of its files.

    Files are listed eagerly and hashed lazily. File contents are never read.
    """
    folders = {name: Folder(spark, input_path(data_dir, name)) for name in table_names}
    paths = {name: folder.full_path for name, folder in folders.items()}
    existing_paths = [
        paths[name] for name, folder in folders.items() if folder.exists()
    ]
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    file_hash = xxhash64("path", "length", "modificationTime")
    return files_df.agg(
        *(
            bit_xor(when(col("path").startswith(path), file_hash)).alias(name)
            for name, path in paths.items()
        )
    )
