"""Connected components for skewed graphs, where one node may be adjacent to a large fraction of the others.

Each task first contracts its local edges into stars. Components that span tasks are merged with the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), salting high-degree nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from fleetframe.llm.joins import materialise_compactly, with_group_aggregates
from fleetframe.sources.scratch import materialise

EDGES_PER_TASK = 500_000


def contract_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the minimum node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _contract_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def build_star_edges(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        nodes, roots = contract_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffered))
        )
        return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if sum(map(len, buffered)) >= edges_per_task:
                yield build_star_edges(buffered)
                buffered = []
        if buffered:
            yield build_star_edges(buffered)

    return edges.coalesce(edges.count() // edges_per_task + 1).mapInArrow(
        contract_batches, "node long, root long"
    )


def _run_star_contraction(edges: DataFrame) -> DataFrame:
    """Reattach each node's larger neighbours (large-star), then its smaller ones (small-star), to its local minimum."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (node, root)"
    )
    with_min_neighbour = with_group_aggregates(
        symmetric_edges, "node", "root", least=F.min("root")
    )
    large_star = with_min_neighbour.filter("root > node").selectExpr(
        "root AS node", "least(least, node) AS root"
    )
    with_min_root = with_group_aggregates(
        materialise_compactly(large_star, "links"), "node", "root", least=F.min("root")
    )
    return with_min_root.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_leaf) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum of its component. ``edges`` has two long columns."""
    edges = materialise(
        _contract_partitions(materialise_compactly(edges, "links"), edges_per_task),
        "links",
    )
    while not _is_star_forest(edges):
        edges = materialise_compactly(_run_star_contraction(edges), "links")
    return edges


def with_root(df: DataFrame, roots: DataFrame, output_col: str = "root") -> DataFrame:
    """Add the component root of each row's ``node``, defaulting to the node itself if it is not in ``roots``."""
    return df.join(roots.toDF("node", output_col), "node", "left").withColumn(
        output_col, coalesce(output_col, "node")
    )
