"""Compact shuffle for postings, of which a corpus has one per word.

Stored as one row each, postings would be many times larger than the texts. They are instead serialised into binary
packets, one per chunk and destination bucket, which Spark compresses to about nine bytes per posting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tieout.llm.batches import RaggedArray, mix64
from tieout.llm.scaling import map_batches, get_shuffle_partitions

PACKET_SCHEMA = "bucket int, shingles binary, holders binary, owners binary"

# A task holds one bucket in memory at a time, at about 100 bytes per posting.
_POSTINGS_PER_BUCKET = 1_500_000
# With more destination buckets than this, a chunk's packets would hold only a few postings each.
_MAX_DIRECT_BUCKETS = 8192


class Postings(NamedTuple):
    """Parallel arrays: a shingle, the number of sets containing it (if known), and the id and size of one such set."""

    shingle: np.ndarray
    holders: np.ndarray
    set_id: np.ndarray
    size: np.ndarray

    def take(self, rows: np.ndarray) -> Postings:
        """Select postings by index or boolean mask."""
        return Postings(*(column[rows] for column in self))


class ShufflePlan(NamedTuple):
    """Hash-partitions postings by ``key`` into ``buckets`` buckets, distributed over ``tasks`` tasks.

    With ``lanes == 1``, postings are shuffled directly to their bucket. Otherwise the shuffle has two stages: buckets
    form groups of ``lanes``, each task sends all postings for a group to one intermediate bucket in it, and the second
    stage forwards them to their final bucket. The extra stage keeps packets large at any scale.
    """

    key: Callable[[Postings], np.ndarray]
    buckets: int
    lanes: int
    tasks: int

    def send(self, postings: Postings) -> pa.RecordBatch:
        """Serialise postings into packets for the first shuffle stage. Must be called inside a task."""
        bucket = self._bucket_of(postings)
        if self.lanes > 1:
            bucket = (
                bucket
                - bucket % self.lanes
                + TaskContext.get().partitionId() % self.lanes
            )
        return _pack(postings, bucket)

    def deliver(
        self,
        packets: DataFrame,
        handler: Callable[[Postings], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the packets and apply ``handler`` to each complete bucket."""

        def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _pack(part, self._bucket_of(part))
                for part in _unpack(batches, _POSTINGS_PER_BUCKET)
            )

        def shuffle_by_bucket(df: DataFrame) -> DataFrame:
            return df.repartitionById(self.tasks, "bucket").sortWithinPartitions(
                "bucket"
            )

        if self.lanes > 1:
            packets = map_batches(shuffle_by_bucket(packets), rebucket, PACKET_SCHEMA)
        return map_batches(
            shuffle_by_bucket(packets),
            lambda batches: map(handler, _unpack(batches)),
            schema,
        )

    def _bucket_of(self, postings: Postings) -> np.ndarray:
        return (mix64(self.key(postings)) % np.uint64(self.buckets)).astype(
            np.min_scalar_type(self.buckets)
        )


def plan_shuffle(
    spark: SparkSession, n_postings: int, key: Callable[[Postings], np.ndarray]
) -> ShufflePlan:
    """Plan a shuffle of ``n_postings`` postings with buckets sized to fit in a task's memory."""
    partitions = get_shuffle_partitions(spark)
    n_buckets = max(partitions, -(-n_postings // _POSTINGS_PER_BUCKET))
    lanes = 1 if n_buckets <= _MAX_DIRECT_BUCKETS else math.isqrt(n_buckets)
    return ShufflePlan(
        key,
        -(-n_buckets // lanes) * lanes,
        lanes,
        min(n_buckets, max(partitions, _MAX_DIRECT_BUCKETS)),
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _pack(postings: Postings, bucket: np.ndarray) -> pa.RecordBatch:
    """Serialise postings into one packet per bucket, run-length encoding the set ids and sizes."""
    order = np.argsort(bucket, kind="stable")
    bucket, postings = bucket[order], postings.take(order)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket)), len(bucket))
    starts = np.flatnonzero(run_start_mask(bucket) | run_start_mask(postings.set_id))
    runs = np.stack(
        [
            postings.set_id[starts],
            postings.size[starts],
            np.diff(starts, append=len(bucket)),
        ]
    )
    columns = {
        "shingles": [
            part.tobytes() for part in RaggedArray(postings.shingle, offsets).arrays()
        ],
        "holders": [
            _to_byte_planes(part)
            for part in RaggedArray(postings.holders, offsets).arrays()
        ],
        "owners": [
            _to_byte_planes(part.T)
            for part in RaggedArray(runs.T, np.searchsorted(starts, offsets)).arrays()
        ],
    }
    packed = {name: pa.array(values, pa.binary()) for name, values in columns.items()}
    return pa.record_batch({"bucket": bucket[offsets[:-1]].astype(np.int32), **packed})


def _unpack(
    batches: Iterable[pa.RecordBatch], soft_limit: float = math.inf
) -> Iterator[Postings]:
    """Yield each bucket's postings, starting a new part after the packet that reaches ``soft_limit`` postings."""
    packets = (packet for batch in batches for packet in zip(*batch.columns))
    for _, bucket_packets in groupby(packets, key=lambda packet: packet[0].as_py()):
        while len((part := _unpack_packets(bucket_packets, soft_limit)).shingle):
            yield part


def _unpack_packets(
    packets: Iterator[tuple[pa.Scalar, ...]], soft_limit: float
) -> Postings:
    shingle_bytes = bytearray()
    frequency_bytes = bytearray()
    run_bytes = bytearray()
    for _, *payload in packets:
        shingle_bytes += payload[0].as_py()
        frequency_bytes += _from_byte_planes(payload[1].as_py(), np.int32).tobytes()
        run_bytes += (
            _from_byte_planes(payload[2].as_py(), np.int64).reshape(3, -1).T.tobytes()
        )
        if len(shingle_bytes) >= 8 * soft_limit:
            break
    set_ids, sizes, run_lengths = np.frombuffer(run_bytes, np.int64).reshape(-1, 3).T
    shingles = np.frombuffer(shingle_bytes, np.int64)
    frequencies = np.frombuffer(frequency_bytes, np.int32)
    return Postings(
        shingles, frequencies, set_ids.repeat(run_lengths), sizes.repeat(run_lengths)
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Group bytes by their position within each value, so small integers produce long, compressible runs."""
    return values.flatten().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_byte_planes(data: bytes, dtype: type) -> np.ndarray:
    return (
        np.frombuffer(data, np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.flatten()
        .view(dtype)
    )
