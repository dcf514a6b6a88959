"""Tests for the permutation index, compared with a brute-force search."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tieout.llm.neighbours import PermutationIndex
from tieout.llm.queries import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>"


def recall(neighbours, vectors):
    """Return recall@10, after asserting that each query's ranking and distances are correct."""
    query_ids = {row.query_id for row in neighbours}
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [distances[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10].tolist())
        )
    return hits / (10 * len(query_ids))


def test_nearest_neighbours_meets_recall_target_on_sample(spark, sample_dir):
    vectors = np.array(
        pq.read_table(f"{sample_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    neighbours = nearest_neighbours(spark, sample_dir).collect()
    assert {row.query_id for row in neighbours} == set(range(0, len(vectors), 100))
    assert recall(neighbours, vectors) >= 0.9


def test_sharded_index_meets_recall_target_with_clustered_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(9000, 48))
    vectors[::3] = vectors[0] + rng.normal(size=(3000, 48)) * 1e-4
    vectors[1:3000:7] = vectors[1]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    neighbours = (
        PermutationIndex.build(vectors_df, shard_size=4000)
        .search(vectors_df.filter("vec_id % 50 = 0"))
        .collect()
    )
    assert len(neighbours) == 1800 and recall(neighbours, vectors) >= 0.95


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [1.0, -2.0]),
        (4, [1.0, 0.0]),
        (5, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])], SCHEMA
    )
    vectors_df = vectors_df.selectExpr("*", "1 AS shard", "2 AS score")
    neighbours_df = PermutationIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 4, 0.0),
        (0, 2, 3, 2.0),
        (0, 3, 5, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_with_fewer_than_two_vectors(spark, rows):
    vectors_df = spark.createDataFrame(rows, SCHEMA)
    assert PermutationIndex.build(vectors_df).search(vectors_df).count() == 0
