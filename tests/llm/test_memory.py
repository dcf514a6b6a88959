"""Tests for the memory usage of Python tasks. All texts and sets are synthetic."""

import tracemalloc
from fractions import Fraction

import pyarrow as pa

from tieout.llm.batches import CHUNK_BYTES
from tieout.llm.scaling import map_batches
from tieout.llm.set_join import SETS_PER_BLOCK, _join_tile


def test_map_batches_limits_batch_size_in_bytes(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(2000, numPartitions=1).selectExpr(
        "lpad(string(id), 10000, 'word ') AS text"
    )
    batch_stats = map_batches(
        texts_df, measure_batches, "n_rows long, n_bytes long"
    ).collect()
    assert sum(batch.n_rows for batch in batch_stats) == 2000
    assert max(batch.n_bytes for batch in batch_stats) <= 2 * CHUNK_BYTES


def test_joining_full_tile_of_near_duplicates_has_bounded_peak_memory():
    shingles = list(range(200))
    tile_coords = {"block": 0, "low": 0, "high": 0}
    keys = dict.fromkeys(("posted", "probed", "cell_keys"), shingles[:40])
    shared_fields = {
        "size": 201,
        "copies": 1,
        "shingles": shingles,
        **keys,
        **tile_coords,
    }
    tile = pa.Table.from_pylist(
        [
            {"set_id": set_id, "clique": set_id, **shared_fields}
            for set_id in range(SETS_PER_BLOCK)
        ]
    )
    tracemalloc.start()
    try:
        result = _join_tile(tile, Fraction(4, 5))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["links"].to_pylist() == [SETS_PER_BLOCK - 1] * SETS_PER_BLOCK
    assert peak_bytes < 24 << 20
