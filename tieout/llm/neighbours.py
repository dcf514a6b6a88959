"""Approximate nearest neighbour search with a permutation index (Amato, Gennaro and Savino, "MI-File", 2014).

Nearby vectors rank a fixed set of pivots in a similar order. Each vector is added to the posting lists of its nearest
pivots, along with each pivot's rank. A query scans the lists of its own nearest pivots, ranks vectors by the footrule
distance between the two permutations, and computes exact distances only for the top candidates.

The index is sharded by id rather than by content, so shards stay balanced however the vectors cluster.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, size, xxhash64

from tieout.llm.batches import RaggedArray, concat_ranges
from tieout.runtime import checkpoint, checkpoint_with_aggregate

_QUERIES_PER_BLOCK = 4096
_CANDIDATES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class _Shard(NamedTuple):
    """Vectors sorted by id, and an inverted index from each pivot to row indices and its rank-based closeness."""

    ids: np.ndarray
    vectors: np.ndarray
    list_offsets: np.ndarray
    rows: np.ndarray
    closeness: np.ndarray

    def to_row(self) -> dict[str, list[bytes]]:
        """Serialise each array in NumPy's ``.npy`` format, which preserves shape and dtype."""
        buffers = {name: io.BytesIO() for name in self._fields}
        for buffer, array in zip(buffers.values(), self):
            np.save(buffer, array)
        return {name: [buffer.getvalue()] for name, buffer in buffers.items()}

    @classmethod
    def of_row(cls, table: pa.Table) -> _Shard:
        return cls(
            *(np.load(io.BytesIO(table[name][0].as_py())) for name in cls._fields)
        )

    def footrule(self, nearest_pivots: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to a pivot ranking. Missing pivots get rank ``depth + 1``."""
        depth = len(nearest_pivots)
        lengths = np.diff(self.list_offsets)[nearest_pivots]
        entries = concat_ranges(self.list_offsets[nearest_pivots], lengths)
        agreement = np.minimum(
            self.closeness[entries],
            np.arange(depth, 0, -1, dtype=np.int16).repeat(lengths),
        )
        return depth * (depth + 1) - 2 * np.bincount(
            self.rows[entries], agreement, len(self.ids)
        )

    def rerank(
        self, query: np.ndarray, ranking: np.ndarray, k: int, min_window: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest top candidates, doubling the window while its second half contains any of them."""
        scores = np.empty(0)
        while True:
            next_rows = ranking[len(scores) : max(min_window, 2 * len(scores))]
            scores = np.append(
                scores, np.sqrt(np.square(self.vectors[next_rows] - query).sum(axis=1))
            )
            top_k = np.lexsort((ranking[: len(scores)], scores))[:k]
            if len(scores) == len(ranking) or 2 * top_k.max() < len(scores):
                return self.ids[ranking[top_k]], scores[top_k]


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index: the pivots, the number of pivots stored per vector, and one inverted file per shard."""

    pivots: np.ndarray
    depth: int
    shards: int
    files: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        pivots: int = 512,
        depth: int = 64,
        sample: int = 4096,
        shard_size: int = 8192,
    ) -> PermutationIndex:
        """Index every valid (``vec_id``, ``embedding``) row. ``sample`` only limits the rows used to select pivots.

        Rows with a null id are skipped, as are vectors that are null, all zero, contain a null or non-finite value, or
        do not have the most common length. A duplicate id is returned once, with its smallest distance. Other columns
        are not read.
        """
        valid = _filter_valid_vectors(vectors)
        length_counts = valid.groupBy(size("embedding").alias("length")).count()
        dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid = valid.filter(size("embedding") == dimensions)
        sampled = valid.orderBy(xxhash64("vec_id", "embedding")).limit(sample).toArrow()
        pivot_matrix = _farthest_first_traversal(
            _to_embedding_matrix(sampled, dimensions).astype(np.float64), pivots
        )
        depth, n_shards = min(depth, -(-len(pivot_matrix) // 2)), max(
            1, -(-count // shard_size)
        )

        def build_shard(table: pa.Table) -> pa.Table:
            ids, matrix = _deduplicate_vectors(
                table["vec_id"].to_numpy(), _to_embedding_matrix(table, dimensions)
            )
            pivot_ids = _nearest_pivots(matrix, pivot_matrix, depth).ravel()
            rows, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), depth)
            posting_lists = RaggedArray.of_sizes(
                _downcast(rows), np.bincount(pivot_ids, minlength=len(pivot_matrix))
            )
            shard = _Shard(
                ids,
                matrix,
                posting_lists.offsets,
                posting_lists.values,
                _downcast(depth - ranks),
            )
            return pa.table({"shard": table["shard"][:1], **shard.to_row()})

        sharded = valid.withColumn(
            "shard", pmod(xxhash64("vec_id"), lit(n_shards)).cast("int")
        )
        schema = ", ".join(
            ["shard int", *(f"`{name}` binary" for name in _Shard._fields)]
        )
        return cls(
            pivot_matrix,
            depth,
            n_shards,
            checkpoint(sharded.groupBy("shard").applyInArrow(build_shard, schema)),
        )

    def search(self, queries: DataFrame, k: int = 10, *, rerank: int = 20) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the Euclidean distance, with ties broken by the smaller id. ``queries`` has the same schema and
        validity rules as the indexed rows, and a query never matches its own id. Each shard reranks at least
        ``rerank * k`` candidates, and more while that improves the result. Queries are cogrouped with shards in blocks,
        so neither side has to be small.
        """
        pivots, depth = self.pivots, self.depth
        valid = _filter_valid_vectors(queries).filter(
            size("embedding") == pivots.shape[1]
        )
        checkpointed, n_queries = checkpoint_with_aggregate(valid, F.count("*"))
        n_blocks = max(1, -(-n_queries // _QUERIES_PER_BLOCK))

        def iter_candidates(shard: _Shard, block: pa.Table) -> Iterator[pa.RecordBatch]:
            matrix = _to_embedding_matrix(block, pivots.shape[1]).astype(np.float64)
            permutations = _nearest_pivots(matrix, pivots, depth)
            for query_id, query, permutation in zip(
                block["vec_id"].to_numpy(), matrix, permutations
            ):
                ranking = np.argsort(shard.footrule(permutation), kind="stable")
                ids, scores = shard.rerank(
                    query, ranking[shard.ids[ranking] != query_id], k, rerank * k
                )
                yield pa.record_batch(
                    [np.full(len(ids), query_id), ids, scores],
                    schema=_CANDIDATES_SCHEMA,
                )

        def search_shard(shard_row: pa.Table, block: pa.Table) -> pa.Table:
            batches = (
                iter_candidates(_Shard.of_row(shard_row), block)
                if len(shard_row) and len(block)
                else []
            )
            return pa.Table.from_batches(batches, _CANDIDATES_SCHEMA).combine_chunks()

        replicated_shards = self.files.selectExpr(
            "*", f"explode(sequence(0, {n_blocks - 1})) AS block"
        )
        replicated_queries = checkpointed.selectExpr(
            "*",
            f"explode(sequence(0, {self.shards - 1})) AS shard",
            f"int(pmod(xxhash64(vec_id), {n_blocks})) AS block",
        )
        cogrouped = replicated_shards.groupBy("shard", "block").cogroup(
            replicated_queries.groupBy("shard", "block")
        )
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        nearest = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("score").alias("score"))
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return nearest.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero embedding.

    Embeddings are stored and shuffled in their original precision. Distances are always computed in double precision.
    """
    typed = vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding")
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    return typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_embedding_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    return RaggedArray.of_lists(table["embedding"]).values.reshape(-1, dimensions)


def _deduplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop duplicate (id, vector) rows and sort by id."""
    row_by_key = {
        (vec_id, vector.tobytes()): row
        for row, (vec_id, vector) in enumerate(zip(ids.tolist(), vectors))
    }
    rows = [row_by_key[key] for key in sorted(row_by_key)]
    return ids[rows], vectors[rows]


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _farthest_first_traversal(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots farthest-first, so a dense cluster of near duplicates yields one pivot rather than many."""
    selected: list[int] = []
    min_sq_dist = np.full(len(sample), np.inf)
    while len(selected) < n_pivots and min_sq_dist.max(initial=0) > 0:
        selected.append(int(min_sq_dist.argmax()))
        min_sq_dist = np.minimum(
            min_sq_dist, np.square(sample - sample[selected[-1]]).sum(axis=1)
        )
    return sample[selected]


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
    return np.argsort(np.square(pivots).sum(axis=1) - 2 * vectors @ pivots.T, axis=1)[
        :, :depth
    ]
