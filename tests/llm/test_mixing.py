"""Tests for source mixing: per-source targets, epochs and weighted sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from tests.llm.texts import EDGE_CASE_TEXTS, random_words, split_words
from tieout.llm.mixing import mix_sources, plan_mix

SCHEMA = "doc_id long, source string, text string"


def make_uniform_docs(spark, counts):
    """Create the given number of ten-word documents for each source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    return spark.createDataFrame(
        [
            (doc_id, source, "a b c d e f g h i j")
            for doc_id, source in enumerate(sources)
        ],
        SCHEMA,
    )


def test_weights_cycle_in_code_point_order_and_capped_excess_is_redistributed(spark):
    # Weights 1, 2, 3, 1, 2 over 9000 words. "b" hits its cap immediately; "é" only after receiving its share of the excess.
    plan = plan_mix(
        make_uniform_docs(spark, {"Z": 500, "a": 250, "b": 10, "é": 40, None: 100})
    ).collect()
    expected_targets = {"Z": 1500, "a": 3000, "b": 300, "é": 1200, None: 3000}
    assert {row.source: row.target for row in plan} == pytest.approx(expected_targets)
    assert Counter((row.source, row.copies) for row in plan) == {
        ("Z", 0): 350,
        ("Z", 1): 150,
        ("a", 1): 200,
        ("a", 2): 50,
        ("b", 3): 10,
        ("é", 3): 40,
        (None, 3): 100,
    }


def test_source_totals_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, configure
):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randint(1, 80))) for _ in range(900)),
    ]
    docs = spark.createDataFrame(
        [(doc_id, rng.choice("aaaabcd"), text) for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    plan = sorted(plan_mix(docs).collect())
    assert [row.size for row in plan] == [len(split_words(text)) for text in texts]
    for source, target in {(row.source, row.target) for row in plan}:
        assert (
            abs(
                sum(row.size * row.copies for row in plan if row.source == source)
                - target
            )
            <= 40
        )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert sorted(plan_mix(docs.repartition(3)).collect()) == plan


def test_samples_documents_in_proportion_to_quality(spark):
    quality = expr("array(1D, 4D, NULL, double('nan'), -1D)[int(doc_id % 5)]")
    plan = plan_mix(
        make_uniform_docs(spark, {"a": 10_000}), total_share=0.04, quality=quality
    ).filter("copies = 1")
    sample_counts = Counter(row.doc_id % 5 for row in plan.collect())
    assert (
        sample_counts.keys() == {0, 1}
        and sample_counts.total() == 400
        and 2.8 < sample_counts[1] / sample_counts[0] < 4.8
    )


def test_upsampling_preserves_all_columns(spark, without_broadcasts):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z z"),
        (2, "b", "p q r s t u"),
        (3, "a", None),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit(7) for name in ("place", "version", "size")}
    )
    mixed_df = mix_sources(docs, {"a": 1})
    assert Counter(map(tuple, mixed_df.collect())) == {
        (1, "a", "x y", 7, 7, 7): 4,
        (None, "a", "z z", 7, 7, 7): 2,
    }


def test_handles_empty_input_and_null_text(spark):
    assert plan_mix(make_uniform_docs(spark, {})).count() == 0
    (row,) = plan_mix(spark.createDataFrame([(1, None, None)], SCHEMA)).collect()
    assert (row.size, row.source_size, row.target, row.copies) == (0, 0, 0.0, 0)
