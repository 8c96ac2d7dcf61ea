"""Connected-component labelling of grid cells.

Components are first labelled within square tiles, each a group of bounded size. Only components that
touch across a tile boundary are then merged with a distributed algorithm: the alternating large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), whose number
of iterations grows logarithmically rather than linearly with path length.
"""

import sys
from itertools import product

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetframe.sources.scratch import materialise

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_CELLS = 256

_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=2) if offset != (0, 0)
]
_FORWARD_OFFSETS = [
    offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)
]  # Visits each pair of neighbours once


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    larger_neighbours = symmetric_edges.filter("other > node").join(
        _find_min_neighbours(symmetric_edges), "node"
    )
    return larger_neighbours.selectExpr("other AS node", "least(least, node) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = edges.join(_find_min_neighbours(edges), "node")
    return edges_with_min.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge, which points to a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_leaf)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("max(is_leaf) AND count(*) > 1 AS loose"))
        .filter("loose")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum node of its component."""
    directed_edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    directed_edges = materialise(directed_edges.distinct(), "links")
    while not _is_star_forest(directed_edges):
        directed_edges = materialise(_small_star(_large_star(directed_edges)), "links")
    return directed_edges.withColumnRenamed("other", "root")


def _label_tile(tile: pa.Table) -> pa.Table:
    """Flood-fill one tile. Seeds are visited in ascending order, so each component's label is its minimum cell."""
    cells = list(zip(tile["y"].to_pylist(), tile["x"].to_pylist(), strict=True))
    label_by_cell = dict.fromkeys(sorted(cells))
    for seed in label_by_cell:
        frontier = [seed]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in label_by_cell and label_by_cell[cell] is None:
                label_by_cell[cell] = seed
                frontier += [(y + dy, x + dx) for dy, dx in _NEIGHBOUR_OFFSETS]
    cell_type = pa.struct([("y", pa.int32()), ("x", pa.int32())])
    return pa.table(
        {
            "cell": pa.array(label_by_cell.keys(), cell_type),
            "patch": pa.array(label_by_cell.values(), cell_type),
        }
    )


def label_grid_components(cells: DataFrame, tile_size: int = TILE_CELLS) -> DataFrame:
    """Label each distinct cell (int ``y``, ``x``) with ``patch``, the minimum cell of its 8-connected component."""

    def build_tile_key_sql(y: str, x: str) -> str:
        return f"named_struct('y', floor({y} / {tile_size}), 'x', floor({x} / {tile_size}))"

    tiles = cells.selectExpr(
        "y", "x", f"{build_tile_key_sql('y', 'x')} AS tile"
    ).groupBy("tile")
    local_labels = materialise(
        tiles.applyInArrow(
            _label_tile, "cell struct<y: int, x: int>, patch struct<y: int, x: int>"
        ),
        "patches",
    )
    forward_neighbours_sql = ", ".join(
        f"named_struct('y', cell.y + {dy}, 'x', cell.x + {dx})"
        for dy, dx in _FORWARD_OFFSETS
    )
    cross_tile_edges = (
        local_labels.selectExpr(
            "patch AS near",
            "cell",
            f"explode(array({forward_neighbours_sql})) AS neighbour",
        )
        .filter(
            f"{build_tile_key_sql('cell.y', 'cell.x')} <> {build_tile_key_sql('neighbour.y', 'neighbour.x')}"
        )
        .join(local_labels.selectExpr("cell AS neighbour", "patch AS far"), "neighbour")
    )
    roots = connected_components(
        cross_tile_edges.select("near", "far")
    ).withColumnRenamed("node", "patch")
    return local_labels.join(roots, "patch", "left").selectExpr(
        "cell.y", "cell.x", "coalesce(root, patch) AS patch"
    )
