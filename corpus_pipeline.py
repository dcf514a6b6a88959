"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the last preserve their
input columns. Null and duplicate-row handling is documented by each stage's operator; every stage accepts an empty
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from tieout.llm.corpus import read_table
from tieout.llm.line_dedup import drop_repeated_lines
from tieout.llm.mixing import mix_sources
from tieout.llm.near_dedup import drop_near_duplicates
from tieout.llm.quality import drop_low_quality
from tieout.llm.queries import build_piece_manifest, quality_model
from tieout.runtime import new_run_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, quality_model(docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``. No documents are dropped."""
    deduped_df = drop_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("long")}
    return deduped_df.select(
        *(
            updated_cols.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows with the same ID."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return one row per document piece."""
    return build_piece_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each result is written to ``out_dir/<stage>``, which must not exist yet, and read back for the next stage, so an
    executor failure recomputes at most part of one stage. ``out_dir`` defaults to a new directory under
    ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or new_run_dir(spark)
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, df, sf_dir)
        result_df.write.parquet(f"{out_dir}/{name}")
        df = spark.read.schema(result_df.schema).parquet(f"{out_dir}/{name}")
    return df
