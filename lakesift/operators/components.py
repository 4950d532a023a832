"""Connected components that scale to graphs with long paths and high-degree nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lakesift.operators.lookup import Lookup
from lakesift.workspace import materialize, materialize_as_table, materialize_with_count

# Finish in a single task once at most this many edges (8 MB) remain; further shuffles are not worth the cost.
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every non-isolated node, given edges ``(a, b)`` between 64-bit ids.

    A component is labelled with one of its node ids. Each iteration maps every node to the member of its
    neighbourhood with the smallest hash and contracts the edges, which removes a constant fraction
    of the nodes (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The number
    of iterations is therefore logarithmic in the graph's size, regardless of its diameter.
    """
    edges, n_edges = materialize_with_count(_simple_graph(edges, "a", "b"))
    mappings: list[Lookup] = []
    while n_edges > edges_per_task:
        mapping = Lookup(_assign_to_neighbour(edges, seed=len(mappings)))
        partially_mapped = mapping.onto(edges, "a", node="a", component="new_a")
        mapped_edges = mapping.onto(partially_mapped, "b", node="b", component="new_b")
        edges = materialize_as_table(_simple_graph(mapped_edges, "new_a", "new_b"))
        n_edges = edges.count()
        mappings.append(mapping)

    labels = edges.coalesce(1).mapInArrow(_label_remainder, "node long, component long")
    for mapping in reversed(mappings):
        propagated = Lookup(labels.toDF("component", "later")).onto(
            mapping.rows, "component", "left"
        )
        labels = propagated.select(
            "node", coalesce("later", "component").alias("component")
        )
    return materialize(labels)


def _simple_graph(edges: DataFrame, *endpoint_cols: str) -> DataFrame:
    ordered = edges.select(
        least(*endpoint_cols).alias("a"), greatest(*endpoint_cols).alias("b")
    )
    return ordered.where(col("a") != col("b")).distinct()


def _assign_to_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = xxhash64("a", lit(seed))
    hash_b = xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("target"),
        least(hash_a, hash_b).alias("priority"),
    )
    return candidates.groupBy("node").agg(
        min_by("target", "priority").alias("component")
    )


def _label_remainder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
