"""An exact, size-aware Jaccard similarity self-join.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (SIGMOD 2018), with prefix filtering:
with elements ordered rarest first, two similar sets must share one prefix element, and two if the prefix is extended by one.

* *Light* (small) sets enumerate the two-element subsets of the extended prefix and are matched on equal subsets.
* *Heavy* (large) sets would have too many subsets. They scan the inverted lists of their prefix elements instead.

In both cases a set has *blocking keys*, each with an inverted list. Lists with the same first set form a *cell*, so that
a group of similar sets is shuffled once rather than once per key. A large cell is split into blocks, and each pair of
blocks is a *tile* of bounded size. Pairs are materialized only within a tile, which emits one row per matched set.

The near-duplicates in a large cell mostly form a clique (see ``cliques``). They are assigned separate blocks, which are
compared only with the cell's other sets, so the cost of such a group is linear in its size rather than quadratic.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, greatest, lit, struct, when

from tieout.llm.batches import RaggedArray, concat_ranges, spans
from tieout.llm.cliques import clique_links, find_cliques
from tieout.llm.scaling import with_group_totals
from tieout.operators.components import local_connected_components
from tieout.runtime import checkpoint

SETS_PER_BLOCK = 512
_ELEMENTS_PER_BLOCK = 500_000
# A step uses about 40 bytes per entry. Only tiles from a large group of near-duplicates reach this limit.
_ENTRIES_PER_STEP = 1 << 18

# Cost is measured in list entries scanned: a key goes through several shuffles, while an entry is one array access.
_KEY_COST = 300
_MAX_BOUNDARY = 64


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the set size up to which enumerating subsets is estimated to be cheaper than scanning lists, or 0 if none.

    A heavy set's cost covers each prefix element and the entries of its inverted list. A light set's cost covers each
    subset and the sets that share it, estimated as the square root of the document frequency of its rarer element.
    """
    prefix_len = _prefix_length_expr(threshold)
    scan_cost = f"aggregate(slice(holders, 1, {prefix_len}), 0D, (cost, n) -> cost + {_KEY_COST} + n)"
    subset_costs = f"transform(slice(holders, 1, {prefix_len}), (n, i) -> ({prefix_len} - i) * ({_KEY_COST} + sqrt(n)))"
    saving = expr(
        f"sum({scan_cost} - aggregate({subset_costs}, 0D, (cost, part) -> cost + part))"
    )
    by_size = sorted(
        sets.filter(col("size") <= _MAX_BOUNDARY).groupBy("size").agg(saving).collect()
    )
    cumulative_savings = {0: 0.0} | dict(
        zip((size for size, _ in by_size), accumulate(gain for _, gain in by_size))
    )
    return max(cumulative_savings, key=cumulative_savings.get)


def find_similar_sets(
    sets: DataFrame,
    threshold: Fraction,
    boundary: int | None = None,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Find all pairs of ``sets`` (``ShingleSets.contenders`` with ``copies``) whose similarity is at least ``threshold``.

    Returns one row per matched set in each tile or clique: ``set_id``, ``links`` (the total copies of its matches there)
    and ``other``, a set in the same connected component. Each link is counted in exactly one place, and ``other`` yields
    the same components as the full edge list. Neither ``boundary`` nor ``block_size`` affects these totals.
    """
    boundary = choose_size_boundary(sets, threshold) if boundary is None else boundary
    # The smaller set of a pair needs a higher overlap ratio, so indexing a shorter prefix is sufficient.
    keyed_sets = sets.selectExpr(
        "set_id",
        "size",
        "copies",
        "shingles",
        f"{_blocking_keys_expr(threshold, threshold, boundary)} AS probed",
        f"{_blocking_keys_expr(2 * threshold / (1 + threshold), threshold, boundary)} AS posted",
    )
    # Each set has a minimum load, so a single total bounds both the set count and the element count of a block.
    load = greatest("size", lit(_ELEMENTS_PER_BLOCK // block_size))
    members = checkpoint(_group_keys_by_cell(keyed_sets).withColumn("load", load))
    cliques = find_cliques(sets, _split_skewed_cells(members), threshold)
    tiles = (
        _assign_blocks(members, cliques)
        .join(keyed_sets, "set_id")
        .selectExpr("*", "explode(sequence(0, faced - 1)) AS facing")
    )
    tiles = tiles.selectExpr(
        "*", "least(block, facing) AS low", "greatest(block, facing) AS high"
    )
    tile_links = tiles.groupBy("cell", "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, threshold), "set_id long, other long, links long"
    )
    return tile_links.unionByName(clique_links(cliques))


def _num_blocks_expr(load: str) -> str:
    return f"int(ceil({load} / {_ELEMENTS_PER_BLOCK}))"


def _block_id_expr(num_blocks: str) -> str:
    return f"int(pmod(xxhash64(set_id, cell), greatest({num_blocks}, 1)))"


def _split_skewed_cells(members: DataFrame) -> DataFrame:
    """Return the members of cells that need multiple ``blocks``, each hash-partitioned into a ``block``."""
    loads = with_group_totals(
        members.select("cell", "set_id", "load"),
        ["cell"],
        "set_id",
        total=(F.sum, "load"),
    )
    skewed = loads.selectExpr(
        "cell", "set_id", f"{_num_blocks_expr('total')} AS blocks"
    ).filter("blocks > 1")
    return skewed.selectExpr("*", f"{_block_id_expr('blocks')} AS block")


def _assign_blocks(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Assign each member its ``clique``, its ``block`` and ``faced``, the number of leading blocks it is compared with.

    The blocks of the cell's own clique are numbered last and are not compared with each other.
    """
    flagged = members.join(cliques, "set_id", "left").selectExpr(
        "cell",
        "set_id",
        "cell_keys",
        "load",
        "clique",
        "coalesce(array_contains(home_cells, cell), false) AS at_home",
    )
    load_aggs = {
        "homes": (F.sum, expr("if(at_home, load, 0)")),
        "guests": (F.sum, expr("if(at_home, 0, load)")),
    }
    clique_blocks, other_blocks = map(_num_blocks_expr, load_aggs)
    assignments = with_group_totals(
        flagged, ["cell"], "set_id", **load_aggs
    ).selectExpr(
        "cell",
        "set_id",
        "cell_keys",
        "clique",
        f"if(at_home, {other_blocks} + {_block_id_expr(clique_blocks)}, {_block_id_expr(other_blocks)}) AS block",
        f"if(at_home, {other_blocks}, {other_blocks} + {clique_blocks}) AS faced",
    )
    return assignments.filter("faced > 0")


def _prefix_length_expr(overlap_ratio: Fraction) -> str:
    """Build SQL for the prefix length that guarantees a common element with any set overlapping by ``overlap_ratio``.

    Elements unique to a set sort first and have already been removed, so only shared elements are counted.
    """
    min_overlap = f"(size * {overlap_ratio.numerator} + {overlap_ratio.denominator - 1}) DIV {overlap_ratio.denominator}"
    return f"int(greatest(cardinality(shingles) - {min_overlap} + 1, 0))"


def _blocking_keys_expr(
    overlap_ratio: Fraction, threshold: Fraction, boundary: int
) -> str:
    """Build SQL for a set's blocking keys: subsets if it is light, and elements if it is heavy or could match a heavy set."""
    prefix_len, (numerator, denominator) = (
        _prefix_length_expr(overlap_ratio),
        threshold.as_integer_ratio(),
    )
    prefix = f"slice(shingles, 1, {prefix_len})"
    pair_hashes = f"transform(slice(shingles, i + 2, {prefix_len} - i), later -> xxhash64(element, later))"
    subset_keys = f"flatten(transform({prefix}, (element, i) -> {pair_hashes}))"
    can_match_heavy = f"size * {denominator} >= {(boundary + 1) * numerator}"
    one_element_suffices = f"size * {numerator} <= {denominator}"
    element_keys = f"if({can_match_heavy} OR {one_element_suffices}, {prefix}, array())"
    return f"concat({element_keys}, if(size <= {boundary}, {subset_keys}, array()))"


def _group_keys_by_cell(keyed_sets: DataFrame) -> DataFrame:
    """Return one row per cell and set, with the set's keys in that cell. Lists with no candidate pair are dropped."""
    entries = keyed_sets.selectExpr(
        "set_id",
        "size",
        "posexplode(array(posted, array_except(probed, posted))) AS (probe_only, keys)",
    ).selectExpr("set_id", "size", "probe_only", "explode(keys) AS key")
    sort_key = struct("size", "set_id")
    inverted_lists = with_group_totals(
        entries,
        ["key"],
        "set_id",
        head=(F.min, when(col("probe_only") == 0, sort_key)),
        tail=(F.max, sort_key),
    )
    candidates = inverted_lists.filter(
        (col("tail") > col("head")) & (sort_key >= col("head"))
    )
    members = candidates.groupBy(col("head.set_id").alias("cell"), "set_id", "size")
    return members.agg(collect_list("key").alias("cell_keys"))


def _join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by([("size", "ascending"), ("set_id", "ascending")])
    ids, sizes, copies, block = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies", "block")
    )
    smaller, larger = _find_candidate_pairs(
        *(
            RaggedArray.of_lists(tile[name])
            for name in ("posted", "probed", "cell_keys")
        )
    )
    to_verify = (
        sizes[smaller] * threshold.denominator >= sizes[larger] * threshold.numerator
    )
    in_clique = tile["clique"].is_valid().to_numpy()
    clique = tile["clique"].fill_null(0).to_numpy()
    to_verify &= ~(
        in_clique[smaller] & in_clique[larger] & (clique[smaller] == clique[larger])
    )
    if tile["low"][0] != tile["high"][0]:
        to_verify &= block[smaller] != block[larger]
    smaller = smaller[to_verify]
    larger = larger[to_verify]
    if to_verify.any():
        overlap = _pairwise_intersection_sizes(RaggedArray.of_lists(tile["shingles"]))[
            smaller, larger
        ]
        is_similar = (
            overlap * threshold.denominator
            >= (sizes[smaller] + sizes[larger] - overlap) * threshold.numerator
        )
        smaller = smaller[is_similar]
        larger = larger[is_similar]
    link_counts = np.bincount(smaller, copies[larger], len(ids)) + np.bincount(
        larger, copies[smaller], len(ids)
    )
    root_ids = ids[local_connected_components(smaller, larger, len(ids))]
    return pa.table(
        {"set_id": ids, "other": root_ids, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _find_candidate_pairs(
    index_keys: RaggedArray, probe_keys: RaggedArray, cell_keys: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Scan the tile's inverted lists for pairs that share a key, keeping those whose lowest shared key is in this cell."""
    num_sets = len(index_keys.sizes)
    keys, probe_key_idx = np.unique(probe_keys.values, return_inverse=True)
    postings = np.sort(probe_key_idx * num_sets + probe_keys.owners())
    key_idx = np.searchsorted(keys, index_keys.values)
    set_idx = index_keys.owners()
    starts = np.searchsorted(postings, key_idx * num_sets + set_idx, "right")
    lengths = np.searchsorted(postings, (key_idx + 1) * num_sets) - starts
    posting_sets = postings % num_sets
    min_shared_key = np.full(num_sets * num_sets, len(keys))
    for span in spans(lengths, _ENTRIES_PER_STEP):
        pairs = (set_idx[span] * num_sets).repeat(lengths[span]) + posting_sets[
            concat_ranges(starts[span], lengths[span])
        ]
        np.minimum.at(min_shared_key, pairs, key_idx[span].repeat(lengths[span]))
    in_cell = np.zeros(len(keys) + 1, bool)
    in_cell[np.searchsorted(keys, cell_keys.values)] = True
    return np.divmod(np.flatnonzero(in_cell[min_shared_key]), num_sets)


def _pairwise_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets from their incidence matrix, in column chunks."""
    num_sets = len(sets.sizes)
    order = np.argsort(sets.values)
    _, doc_freqs = np.unique(sets.values[order], return_counts=True)
    columns = RaggedArray.of_sizes(
        sets.owners()[order][(doc_freqs > 1).repeat(doc_freqs)],
        doc_freqs[doc_freqs > 1],
    )
    column_idx = columns.owners()
    num_columns = len(columns.sizes)
    overlaps = np.zeros((num_sets, num_sets), np.int64)
    chunk_width = max(1, _ENTRIES_PER_STEP // num_sets)
    for start in range(0, num_columns, chunk_width):
        end = min(start + chunk_width, num_columns)
        entries = slice(columns.offsets[start], columns.offsets[end])
        incidence = np.zeros((num_sets, end - start), np.float32)
        incidence[columns.values[entries], column_idx[entries] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
