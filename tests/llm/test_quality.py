"""Tests for the quality classifier on held-out documents. The low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import EDGE_CASE_TEXTS, make_docs_df, random_prose
from tieout.llm.additive_model import fit_additive_model
from tieout.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tieout.llm.queries import quality_scores
from tieout.llm.text_features import FEATURES, extract_text_features

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_meets_target_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    scores = sorted(quality_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    held_out = {
        row.doc_id: row.predicted
        for row in scores
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([predicted == labels[doc_id] for doc_id, predicted in held_out.items()])
        >= 0.95
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": 1 - label if doc_id in held_out else label}
        for doc_id, label in labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == scores


def test_drops_low_quality_docs_after_training_on_capped_sample_with_dirty_labels(
    spark,
):
    rng = random.Random(9)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 60,
    ]
    texts = [random_prose(rng, rng.randint(3, 40)) for _ in range(600)]
    texts[::4] = [rng.choice(corruptions)(text) for text in texts[::4]]
    docs_df = make_docs_df(spark, texts).withColumn("score", lit("mine"))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (2, 7),
        (9999, 0),
    ]
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=250
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert sorted(filtered_df.select("doc_id", "score").collect()) == [
        (doc_id, "mine") for doc_id in range(600) if doc_id % 4
    ]

    edge_case_rows = (
        score_quality(
            make_docs_df(spark, [*EDGE_CASE_TEXTS, random_prose(rng, 50_000)]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        all(0 <= row.score <= 1 for row in edge_case_rows)
        and edge_case_rows[0].score == edge_case_rows[1].score
    )


def test_score_defaults_to_half_without_labels(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {0.5}
    assert score_quality(docs_df.limit(0), model).count() == 0


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(10).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def accuracy(pairs):
        model = fit_additive_model(features[:3000], labels[:3000], pairs=pairs)
        return np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])

    assert accuracy(pairs=0) < 0.6 and accuracy(pairs=1) > 0.95


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(FEATURES, extract_text_features(pa.array(["Go go go go go\n#1."]))[0])
    )
    char_counts = {
        "lower_case": 9,
        "upper_case": 1,
        "digits": 1,
        "sentence_marks": 1,
        "symbols": 1,
        "line_breaks": 1,
    }
    expected = {name: count / 18 for name, count in char_counts.items()}
    expected |= {
        "log_words": np.log(7),
        "word_length": 13 / 6,
        "short_words": 1,
        "word_variety": np.log(4) / np.log(7),
    }
    assert features == pytest.approx(
        expected | {"commonest_word": 3 / 6, "repeated_triples": 1 / 4}
    )
