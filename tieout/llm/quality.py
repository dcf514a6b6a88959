"""Document quality classifier: an additive model over text statistics, trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    xxhash64,
)

from tieout.llm.additive_model import AdditiveModel, fit_additive_model
from tieout.llm.batches import RaggedArray
from tieout.llm.corpus import sanitize_text
from tieout.llm.scaling import limit_arrow_batch_size
from tieout.llm.text_features import FEATURES, extract_text_features

DEFAULT_QUALITY_THRESHOLD = 0.3


def is_held_out(folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the held-out evaluation fold; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 0, lit(False))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 30_000
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` from text alone.

    The model is fitted on at most ``max_examples`` labelled documents, sampled by a hash of their id. Features are
    computed on the executors, so the texts are never collected. Labels other than 0 and 1, and those with a null id or
    no matching document, are ignored. Duplicate ids count once, with their lowest label.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = valid.groupBy("doc_id").agg(F.min("quality").alias("label"))
    sampled = deduplicated.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)

    @arrow_udf("array<double>")
    def featurise(texts: pa.Array) -> pa.Array:
        return RaggedArray.of_sizes(
            extract_text_features(texts).ravel(), np.full(len(texts), len(FEATURES))
        ).to_lists()

    labelled = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    with_features = labelled.withColumn("x", featurise(sanitize_text()))
    examples = (
        with_features.groupBy("doc_id", "label")
        .agg(F.min("x").alias("x"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = RaggedArray.of_lists(examples["x"]).values.reshape(
        -1, len(FEATURES)
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that a row's full ``text`` is high quality. A null text is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    return score(sanitize_text())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace the ``score`` column. Rows are scored independently, without a shuffle."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("score", quality_score(model))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose score is at least ``threshold``, preserving all columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(quality_score(model) >= threshold)
