"""Connected components for grouping transitively linked codes or documents."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tieout.runtime import checkpoint, checkpoint_with_aggregate

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_CHUNK = 1_000_000


def connected_components(
    links: DataFrame, within: Sequence[str], *, chunk_size: int = _EDGES_PER_CHUNK
) -> DataFrame:
    """Label every ``node`` with a ``component``, identified by one of the nodes in that component.

    ``links`` is an undirected edge list with the ``within`` columns, ``node`` and ``other``, all non-null.

    Each task contracts its edges into local components, one bounded chunk at a time. A node that appears in several
    chunks connects their components, and these cross-chunk edges form a smaller graph that is solved the same way.
    Edges are range-partitioned, so most neighbours are merged in the first pass, while a high-degree node is spread
    over many tasks. Each local component has a random member as its root, so even the longest chain needs only a
    logarithmic number of passes. Iteration stops once the remaining edges fit in one chunk.
    """
    node_cols = [*within, "node"]
    links = links.select(*node_cols, "other")
    labels_by_pass: list[DataFrame] = []
    while True:
        contractor = _make_chunk_contractor(
            within, chunk_size, seed=len(labels_by_pass)
        )
        local_roots = checkpoint(
            links.repartitionByRange(*node_cols, "other").mapInPandas(
                contractor, links.schema
            )
        )
        labels = local_roots.groupBy(*node_cols).agg(F.min("other").alias("component"))
        labels_by_pass.append(labels)
        cross_edges = local_roots.join(labels, node_cols).where("other != component")
        contracted_graph = cross_edges.selectExpr(
            *within, "component AS node", "other"
        ).distinct()
        links, num_edges = checkpoint_with_aggregate(contracted_graph, count("*"))
        if num_edges <= chunk_size:
            break

    final_roots = links.coalesce(1).mapInPandas(contractor, links.schema)
    result = checkpoint(final_roots.withColumnRenamed("other", "component"))
    for labels in reversed(labels_by_pass):
        merged = result.selectExpr(*within, "node AS component", "component AS merged")
        result = labels.join(merged, [*within, "component"], "left").selectExpr(
            *node_cols, "coalesce(merged, component) AS component"
        )
    return result


def local_connected_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node id in each node's component, for an in-memory graph with nodes numbered from 0."""
    parent = np.arange(num_nodes)
    while (parent[left] != parent[right]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[left], parent[right]),
            np.minimum(parent[left], parent[right]),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _make_chunk_contractor(
    within: Sequence[str], chunk_size: int, seed: int
) -> Callable:
    """Build a ``mapInPandas`` function that replaces each chunk of edges with one edge from each node to its local root."""
    node_cols = [*within, "node"]

    def contract_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat(
            [chunk[node_cols], chunk[[*within, "other"]].set_axis(node_cols, axis=1)],
            ignore_index=True,
        )
        # Number nodes in a pseudo-random order that is the same in every task; the lowest number becomes the root.
        endpoints["lot"] = pd.util.hash_pandas_object(
            endpoints["node"].astype(str), index=False, hash_key=f"{seed:016d}"
        )
        node_ids = endpoints.groupby(["lot", *node_cols]).ngroup().to_numpy()
        nodes = endpoints[node_cols].iloc[np.unique(node_ids, return_index=True)[1]]
        return nodes.assign(
            other=nodes["node"].to_numpy()[
                local_connected_components(*np.split(node_ids, 2), len(nodes))
            ]
        )

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= chunk_size:
                yield contract_chunk(pd.concat(buffer))
                buffer = []
        if buffer:
            yield contract_chunk(pd.concat(buffer))

    return contract_partition
