"""Build shingle sets from texts and filter them to near-duplicate candidates.

Nearly all shingles in a corpus occur only once. Counting every shingle and keeping only each document's shared ones
reduces the join input to a small fraction of the corpus, with each set already sorted from rare to common.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tieout.llm.batches import RaggedArray, split_batches, hash_shingles, hash_words
from tieout.llm.corpus import sanitize_text
from tieout.llm.postings import PACKET_SCHEMA, Postings, run_start_mask, plan_shuffle
from tieout.llm.scaling import broadcast_if_small, map_batches, with_group_totals
from tieout.runtime import checkpoint, checkpoint_with_aggregate

# The most frequent shingles are broadcast, at 16 bytes each. The selection affects partition skew, never the result.
_MAX_HOT_SHINGLES = 250_000
_MIN_HOT_DOC_FREQ = 64
_MAX_DOC_FREQ = np.iinfo(np.int32).max


class ShingleSets(NamedTuple):
    """The documents of a corpus, grouped by shingle set.

    ``members`` has one row per document: ``doc_id``, ``size``, ``set_id`` (the smallest id with the same set) and
    ``copies`` (the number of documents with that set). Empty sets never count as duplicates. ``contenders`` has one row
    per distinct set with enough shared shingles to reach the threshold: ``set_id``, ``size``, its shared ``shingles``
    in a global order from rare to common, their ``digest``, and the document frequency of each (``holders``).
    """

    members: DataFrame
    contenders: DataFrame


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> ShingleSets:
    """Build the sets in two passes: find identical sets and hot shingles, then count the shingles of one text per set."""
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        sanitize_text().alias("text"),
    )
    profile = checkpoint(_profile_texts(texts, width))
    doc_profiles = profile.where("doc_id IS NOT NULL")

    deduplicated = doc_profiles.groupBy("doc_id").agg(
        F.min(struct("version", "size", "digest")).alias("row")
    )
    keyed = deduplicated.selectExpr(
        "doc_id", "row.*", "if(row.size = 0, doc_id, NULL) AS alone"
    )
    grouped = with_group_totals(
        keyed,
        ["digest", "alone"],
        "doc_id",
        set_id=(F.min, "doc_id"),
        copies=(F.sum, lit(1)),
    ).drop("digest", "alone")
    members, num_postings = checkpoint_with_aggregate(
        grouped, expr("coalesce(sum(if(doc_id = set_id, size, 0)), 0)")
    )
    canonical_docs = members.where("doc_id = set_id")

    duplicates = doc_profiles.select("doc_id", "version").join(
        canonical_docs, ["doc_id", "version"], "left_anti"
    )
    canonical_texts = texts.join(
        broadcast_if_small(duplicates), ["doc_id", "version"], "left_anti"
    ).drop("version")
    candidates = _find_shared_shingles(
        canonical_texts, width, threshold, _find_hot_shingles(profile), num_postings
    )
    return ShingleSets(members.drop("version"), checkpoint(candidates))


def _shingle_texts(texts: pa.Array, width: int) -> RaggedArray:
    words, _ = hash_words(RaggedArray.of_texts(pc.ascii_lower(texts)))
    return hash_shingles(words, width).distinct()[0]


def _count_repeated_shingles(shingles: np.ndarray) -> pd.Series:
    """Count the occurrences of each shingle that appears more than once."""
    ordered = np.sort(shingles)
    values, repeats = np.unique(
        ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True
    )
    return pd.Series(repeats + 1, values)


def _lookup_counts(shingles: np.ndarray, counts: pd.Series) -> np.ndarray:
    """Look up each shingle in ``counts``, defaulting to 0."""
    return np.append(counts.to_numpy(np.int32), np.int32(0))[
        counts.index.get_indexer(shingles)
    ]


def _profile_texts(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per text with its set's size and digest, plus one row per shingle that is frequent within a chunk."""
    names = ["doc_id", "version", "size", "digest", "shingle", "holders"]
    schema = pa.schema(
        {name: pa.binary() if name == "digest" else pa.int64() for name in names}
    )

    def make_batch(**columns) -> pa.RecordBatch:
        num_rows = len(next(iter(columns.values())))
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in schema
            ],
            schema=schema,
        )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = _shingle_texts(chunk["text"], width)
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets.arrays()]
            yield make_batch(
                doc_id=chunk["doc_id"],
                version=chunk["version"],
                size=sets.sizes,
                digest=digests,
            )
            counts = _count_repeated_shingles(
                np.concatenate(list(dict(zip(digests, sets.arrays())).values()))
            )
            counts = counts[counts > 2]
            yield make_batch(shingle=counts.index.to_numpy(), holders=counts.to_numpy())

    return map_batches(texts, profile_batches, from_arrow_schema(schema))


def _find_hot_shingles(profile: DataFrame) -> pd.Series:
    """Return the shingles most frequent within chunks, each with a lower bound on its document frequency."""
    counts = (
        profile.where("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
    )
    ranked = counts.where(col("holders") >= _MIN_HOT_DOC_FREQ).orderBy(
        desc("holders"), "shingle"
    )
    top_rows = np.array(ranked.limit(_MAX_HOT_SHINGLES).collect(), np.int64).reshape(
        -1, 2
    )
    return pd.Series(np.minimum(top_rows[:, 1], _MAX_DOC_FREQ), top_rows[:, 0])


def _find_shared_shingles(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    hot_counts: pd.Series,
    num_postings: int,
) -> DataFrame:
    """Shuffle the postings by shingle to count them, then shuffle the shared ones back by set.

    Hot shingles are known to be shared and need no counting, so they are partitioned by set id to avoid skew.
    """
    spark = texts.sparkSession
    hot_broadcast = spark.sparkContext.broadcast(hot_counts)
    shingle_shuffle = plan_shuffle(
        spark, num_postings, lambda p: np.where(p.holders > 0, p.set_id, p.shingle)
    )
    set_shuffle = plan_shuffle(spark, num_postings, lambda p: p.set_id)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = _shingle_texts(chunk["text"], width)
            ids = chunk["doc_id"].to_numpy().repeat(sets.sizes)
            hot_freqs = _lookup_counts(sets.values, hot_broadcast.value)
            yield shingle_shuffle.send(
                Postings(sets.values, hot_freqs, ids, sets.sizes.repeat(sets.sizes))
            )

    def count_shingles(postings: Postings) -> pa.RecordBatch:
        counts = _lookup_counts(
            postings.shingle, _count_repeated_shingles(postings.shingle)
        )
        doc_freqs = np.where(postings.holders > 0, postings.holders, counts)
        return set_shuffle.send(
            postings._replace(holders=doc_freqs).take(np.flatnonzero(doc_freqs))
        )

    def assemble_sets(postings: Postings) -> pa.RecordBatch:
        postings = postings.take(_shared_ratio_mask(postings, threshold))
        postings = postings.take(
            np.lexsort((postings.shingle, postings.holders, postings.set_id))
        )
        # Deduplicate, since a repeated input row emits each of its postings more than once.
        postings = postings.take(
            run_start_mask(postings.set_id) | run_start_mask(postings.shingle)
        )
        postings = postings.take(_shared_ratio_mask(postings, threshold))
        starts = np.flatnonzero(run_start_mask(postings.set_id))
        offsets = np.append(starts, len(postings.set_id))
        sets = RaggedArray(postings.shingle, offsets)
        return pa.record_batch(
            {
                "set_id": postings.set_id[starts],
                "size": postings.size[starts],
                "shingles": sets.to_lists(),
                "digest": pa.array(
                    list(map(xxhash.xxh3_128_digest, sets.arrays())), pa.binary()
                ),
                "holders": RaggedArray(postings.holders, offsets).to_lists(),
            }
        )

    shared_postings = shingle_shuffle.deliver(
        map_batches(texts, emit_postings, PACKET_SCHEMA), count_shingles, PACKET_SCHEMA
    )
    schema = "set_id long, size long, shingles array<long>, digest binary, holders array<int>"
    return set_shuffle.deliver(shared_postings, assemble_sets, schema)


def _shared_ratio_mask(postings: Postings, threshold: Fraction) -> np.ndarray:
    """Flag the postings of sets that share at least ``threshold`` of their shingles, which any match requires."""
    set_idx, _ = pd.factorize(postings.set_id)
    return (
        np.bincount(set_idx)[set_idx] * threshold.denominator
        >= postings.size * threshold.numerator
    )
