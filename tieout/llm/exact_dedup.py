"""Exact deduplication of texts, ignoring whitespace. Uses only Spark SQL functions.

A few texts, such as error pages, can make up a large part of a crawl, so shuffling by digest would skew all copies of
one into a single task. Misra-Gries summaries find these heavy hitters. Their canonical document ids are broadcast, so
their duplicates are resolved without a shuffle. Only the remaining digests are shuffled.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    length,
    lit,
    min_by,
    replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from tieout.llm.corpus import WHITE_SPACE, sanitize_text
from tieout.llm.scaling import broadcast_if_small
from tieout.runtime import checkpoint, checkpoint_with_aggregate

DEFAULT_NUM_COUNTERS = 999
_SUMMARIES_PER_MERGE = 256


class _DuplicateGroups(NamedTuple):
    """Fingerprints with their ``keep_id`` and ``group_size``, split into heavy hitters and all other digests."""

    heavy_winners: DataFrame
    heavy: DataFrame
    light: DataFrame


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text with its whitespace removed."""
    return unhex(
        sha2(reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text), 256)
    )


def exact_duplicate_groups(
    docs: DataFrame, *, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of its text.

    Each group keeps its longest text in code points, with ties broken by smallest id. ``counters`` bounds the broadcast
    size and does not affect the result. Null text is treated as empty. Rows with a null ``doc_id`` are excluded.
    Duplicate rows each count towards ``group_size`` and are all returned with the same result. Other columns are not
    read.
    """
    groups = _build_duplicate_groups(docs, counters)
    all_groups = groups.heavy.unionByName(groups.light)
    return all_groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, *, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return the deduplicated documents with all their columns.

    Duplicates of heavy hitters are dropped before any text is shuffled. Rows with a null ``doc_id`` are kept, and rows
    that share an id are kept or dropped together.
    """
    groups = _build_duplicate_groups(docs, counters)
    heavy_hitters = broadcast(groups.heavy_winners)
    is_duplicate = (text_digest(sanitize_text()) == heavy_hitters["digest"]) & (
        docs["doc_id"] != heavy_hitters["keep_id"]
    )
    duplicate_ids = broadcast_if_small(
        groups.light.filter("doc_id != keep_id").select("doc_id")
    )
    return (
        docs.join(heavy_hitters, is_duplicate, "left_anti")
        .join(duplicate_ids, "doc_id", "left_anti")
        .select(docs["*"])
    )


def misra_gries(items: DataFrame, num_blocks: int, counters: int) -> DataFrame:
    """Return at most ``counters`` values of ``digest``, including all with a frequency above ``1 / (counters + 1)``.

    The ``block`` column, numbered below ``num_blocks``, partitions ``items`` into blocks of bounded size. Each block is
    summarised, and summaries are merged in a tree, as in Agarwal et al., "Mergeable Summaries" (PODS 2012): sum the
    counts, subtract the count ranked ``counters + 1`` from all of them, and keep those that remain positive.
    """
    block_window = Window.partitionBy("block")
    summaries = items.select("block", "digest", lit(1).alias("counter"))
    while True:
        summed = summaries.groupBy("block", "digest").agg(
            F.sum("counter").alias("counter")
        )
        ranked = summed.withColumn(
            "place", row_number().over(block_window.orderBy(desc("counter"), "digest"))
        )
        decrement = F.max(
            when(col("place") > counters, col("counter")).otherwise(0)
        ).over(block_window)
        decremented = ranked.filter(col("place") <= counters + 1).withColumn(
            "counter", col("counter") - decrement
        )
        pruned = decremented.filter("counter > 0")
        if num_blocks <= 1:
            return pruned.select("digest", "counter")
        summaries = pruned.selectExpr(
            f"block DIV {_SUMMARIES_PER_MERGE} AS block", "digest", "counter"
        )
        num_blocks = -(-num_blocks // _SUMMARIES_PER_MERGE)


def _build_duplicate_groups(docs: DataFrame, counters: int) -> _DuplicateGroups:
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", sanitize_text().alias("text")
    )
    raw_fingerprints = texts.select(
        "doc_id",
        length("text").alias("length"),
        text_digest(col("text")).alias("digest"),
        spark_partition_id().alias("block"),
    )
    fingerprints, (num_rows, num_blocks) = checkpoint_with_aggregate(
        raw_fingerprints, expr("array(count(*), coalesce(max(block) + 1, 0))")
    )

    # A Misra-Gries summary can contain false positives, so verify its candidates with an exact count.
    candidates = broadcast(misra_gries(fingerprints, num_blocks, counters))
    verified = _select_canonical_docs(
        fingerprints.join(candidates, "digest", "left_semi")
    )
    heavy_hitters = checkpoint(
        verified.filter(col("group_size") > max(1, num_rows // (counters + 1)))
    )

    light = fingerprints.join(broadcast(heavy_hitters), "digest", "left_anti")
    return _DuplicateGroups(
        heavy_hitters,
        fingerprints.join(broadcast(heavy_hitters), "digest"),
        light.join(_select_canonical_docs(light), "digest"),
    )


def _select_canonical_docs(fingerprints: DataFrame) -> DataFrame:
    canonical_id = min_by("doc_id", struct(-col("length"), "doc_id"))
    return fingerprints.groupBy("digest").agg(
        canonical_id.alias("keep_id"), count("*").alias("group_size")
    )
