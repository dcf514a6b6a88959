"""Queries that run each operator with its production settings over the full tables in a corpus directory.

Texts and token ids are replaced by digests, so the results are compact enough to store and compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from tieout.llm.additive_model import AdditiveModel
from tieout.llm.corpus import read_table, sanitize_text
from tieout.llm.exact_dedup import exact_duplicate_groups
from tieout.llm.line_dedup import drop_repeated_lines
from tieout.llm.mixing import plan_mix
from tieout.llm.near_dedup import near_duplicate_groups
from tieout.llm.neighbours import PermutationIndex
from tieout.llm.packing import pack_sequences, explode_pieces
from tieout.llm.personal_data import PII_KINDS, find_personal_data
from tieout.llm.quality import (
    DEFAULT_QUALITY_THRESHOLD,
    fit_quality_model,
    is_held_out,
    score_quality,
)
from tieout.llm.urls import UrlRule, classify_urls

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter("vec_id % 100 = 0"), k=10
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, count of lines seen in earlier documents, and remaining text's digest."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitize_text(), 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plain PII spans, and all its spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )


def quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, quality score and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (
        (col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = score_quality(docs, quality_model(docs, data_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the matching rule in ``URL_RULES``, and the rule's or model's verdict."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES).withColumn(
        "words", array_join("words", " ")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group: the retained document, the group size and the text digest."""
    groups = exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix at source weights 1, 2, 3, 1, ..."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, using five-word shingles and a 0.8 threshold."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def build_piece_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` and return the location of each piece, with a checksum of its token ids.

    Uses the tokenizer ``word_bpe_49k.json`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return explode_pieces(pack_sequences(docs, tokenizer_file)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the piece manifest for all documents, packed into 2048-token sequences."""
    return build_piece_manifest(read_table(spark, data_dir, "documents"))
