"""Find near-duplicate vectors by cosine similarity, using a robust-pruned graph built in overlapping shards.

1. Deduplicate exact copies into one *node*. Assign each node to its nearest cells; split oversized cells into blocks.
2. Build a graph for each resulting *shard*, and merge each node's adjacency lists across its shards.
3. For every node, run a range-expanding greedy search from the medoid of every block in its cells.
4. Audit recall by brute force for every id divisible by 20, and for more nodes (up to all) if edges are sparse.
   If recall is too low for any group size, retry with cells that keep clusters intact, more overlap and a wider
   search. The audit is exact, so its cost is quadratic in the table size.

Tasks return counts and spanning edges, never all pairs within a group. A pair that shares several cells is counted
in the one with the lowest id. Vectors are shuffled at their input precision, and steps 2 and 3 share one shuffle.

A cluster larger than a shard gets a *core*, whose members are guaranteed to match each other. They are indexed and
searched as usual, but searches between the core's blocks are skipped, so its cost is linear rather than quadratic.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    array_size,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType

from fleetframe.llm.arrays import (
    from_utf8_buffers,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from fleetframe.llm.components import find_component_roots, contract_edges, with_root
from fleetframe.llm.joins import (
    broadcast_if_small,
    aggregate_by_key,
    join_aggregates,
    materialise_compactly,
    with_group_aggregates,
)
from fleetframe.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    graph_from_edges,
    range_search,
)
from fleetframe.llm.sharing import broadcast_worker_singleton
from fleetframe.llm.vector_cells import Cells, deduplicate_vectors
from fleetframe.llm.vector_cores import NO_CORE, Cores
from fleetframe.sources.scratch import materialise

THRESHOLD = 0.9
AUDIT_SAMPLE_INTERVAL = 20

_LOW_DEGREE_THRESHOLD = 10
_BATCH_ROWS = 1024
_SORT_KEYS = [("rank", "ascending"), ("node", "ascending")]


class IndexSettings(NamedTuple):
    """Index build and recall audit settings. Only cells, cores and the audit use samples; every row is indexed.

    ``shard_rows`` is the target cell size; cells over twice that size are split. Cells are fitted on at most
    ``fit_rows`` vectors. Recall is measured for every id divisible by ``AUDIT_SAMPLE_INTERVAL`` and a hash sample of
    about ``audit_rows`` vectors, which grows until it includes ``audit_linked`` nodes from pairs and small groups.
    Audited vectors are compared in blocks of about ``audit_block_values`` elements. Up to ``audit_rows`` of those with
    at least ``shard_rows`` neighbours seed the cores.
    """

    shard_rows: int = 1024
    overlap: int = 3
    degree: int = 16
    width: int = 24
    fit_rows: int = 16384
    audit_rows: int = 2048
    min_recall: float = 0.95
    attempts: int = 4
    audit_linked: int = 60
    audit_block_values: int = 1 << 22


DEFAULT_INDEX = IndexSettings()


def _to_normalised_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid, equal-length vectors to L2-normalised float64 rows, scaling first to avoid overflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_vector_digest(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` at its input precision, and a ``digest`` of its direction (null if invalid)."""

    def add_directions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
            values = batch["vector"].flatten().fill_null(np.nan).to_numpy()
            row_ids = offsets_to_segment_ids(lengths_to_offsets(lengths))
            max_abs = np.zeros(len(batch))
            np.maximum.at(
                max_abs,
                row_ids,
                np.where(np.isnan(values), np.inf, np.abs(values, dtype=np.float64)),
            )
            is_valid = np.isfinite(max_abs) & (max_abs > 0)
            scaled = values[is_valid[row_ids]] / max_abs[row_ids[is_valid[row_ids]]]
            direction = from_utf8_buffers(
                scaled.view(np.uint8),
                lengths_to_offsets(lengths * is_valid) * scaled.itemsize,
            )
            yield batch.append_column("direction", direction.cast(pa.binary()))

    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    vector_type = (
        "array<float>"
        if dict(vectors.dtypes)["vector"] == "array<float>"
        else "array<double>"
    )
    with_directions = vectors.withColumn(
        "vector", col("vector").cast(vector_type)
    ).mapInArrow(add_directions, f"vec_id long, vector {vector_type}, direction binary")
    return with_directions.selectExpr(
        "vec_id", "vector", "unhex(sha2(nullif(direction, X''), 256)) AS digest"
    )


def _sample_nodes(nodes: DataFrame, n_nodes: int, max_rows: int) -> pa.Table:
    sampled = nodes.withColumn("draw", xxhash64("digest") / 2.0**64 + 0.5).filter(
        col("draw") <= max_rows / n_nodes
    )
    return sampled.orderBy("draw").limit(max_rows).select("node", "vector").toArrow()


def _assign_cells(
    nodes: DataFrame, cells: Cells, cores: Cores, overlap: int
) -> DataFrame:
    """Assign each node its ``cells``, its ``core``, and a ``rank`` for deterministic ordering across runs."""
    get_models = broadcast_worker_singleton(nodes.sparkSession, lambda: (cells, cores))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_cells, all_cores = get_models()
        for batch in batches:
            vectors = _to_normalised_matrix(batch["vector"])
            nearest = all_cells.nearest(vectors, overlap)
            cell_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * nearest.shape[1], nearest.ravel()
            )
            yield batch.append_column("cells", cell_lists).append_column(
                "core", pa.array(all_cores.of(vectors))
            )

    ranked = nodes.select("node", "copies", xxhash64("digest").alias("rank"), "vector")
    schema = (
        ranked.schema.toNullable()
        .add("cells", ArrayType(LongType()))
        .add("core", LongType())
    )
    return ranked.mapInArrow(assign_batches, schema)


def _find_oversized_cells(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Find cells to split into ``core_blocks`` for their largest core (``main_core``) and ``blocks`` for the rest."""
    sizes = (
        assignments.select(explode("cells").alias("cell"), "core")
        .groupBy("cell", "core")
        .count()
    )
    largest_core = F.max(when(col("core") != NO_CORE, struct("count", "core")))
    cells = sizes.groupBy("cell").agg(
        F.sum("count").alias("size"), largest_core.alias("main")
    )
    return cells.filter(col("size") > block_rows).selectExpr(
        "cell",
        "main.core AS main_core",
        f"ceil(coalesce(main.count, 0) / {block_rows}) AS core_blocks",
        f"greatest(ceil((size - coalesce(main.count, 0)) / {block_rows}), 1) AS blocks",
    )


def _group_by_tile(assignments: DataFrame, oversized_cells: DataFrame) -> GroupedData:
    """Group nodes by cell and block pair (``upper``, ``lower``), replicating each to the pairs that include its block.

    Main core blocks have negative ids. Each is paired only with itself and with the blocks outside the core.
    """
    cell_members = assignments.withColumn("cell", explode("cells")).join(
        oversized_cells, "cell", "left"
    )
    block = expr(
        "IF(core = main_core, -1 - pmod(rank, core_blocks), pmod(rank, blocks))"
    )
    paired_blocks = expr(
        "IF(block < 0, array_append(sequence(0, blocks - 1), block), sequence(-core_blocks, blocks - 1))"
    )
    with_blocks = cell_members.fillna({"core_blocks": 0, "blocks": 1}).withColumn(
        "block", block
    )
    replicated = with_blocks.withColumn("partner", explode(paired_blocks))
    tiles = replicated.withColumns(
        {"upper": greatest("block", "partner"), "lower": least("block", "partner")}
    )
    return tiles.drop("main_core", "core_blocks", "blocks", "partner").groupBy(
        "cell", "upper", "lower"
    )


def _build_merged_adjacency(tiles: GroupedData, settings: IndexSettings) -> DataFrame:
    """Build each shard's graph in its diagonal tile, then merge each node's ``neighbours`` across shards."""

    def build_shard_graph(tile: pa.Table) -> pa.Table:
        shard = tile.filter(pc.equal(tile["upper"], tile["lower"])).sort_by(_SORT_KEYS)
        neighbours = pa.array([], pa.list_(pa.int64()))
        if len(shard):
            graph = build_graph(
                _to_normalised_matrix(shard["vector"]), settings.degree, settings.width
            )
            nodes = shard["node"].to_numpy()
            is_edge = graph != NO_NODE
            neighbours = pa.ListArray.from_arrays(
                lengths_to_offsets(is_edge.sum(axis=1)), nodes[graph[is_edge]]
            )
        return shard.select(["node", "rank", "cells", "core"]).append_column(
            "neighbours", neighbours
        )

    adjacency = tiles.applyInArrow(
        build_shard_graph,
        "node long, rank long, cells array<long>, core long, neighbours array<long>",
    )
    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    return adjacency.groupBy("node", "rank", "cells", "core").agg(
        merged_neighbours.alias("neighbours")
    )


class _Block(NamedTuple):
    nodes: np.ndarray
    copies: np.ndarray
    cells: np.ndarray
    cores: np.ndarray
    vectors: np.ndarray
    graph: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table, adjacency: pa.Table, block_id: int) -> "_Block":
        """Extract one block from a tile, along with its induced subgraph of the merged graph."""
        rows, block_adjacency = (
            table.filter(pc.equal(table["block"], block_id)).sort_by(_SORT_KEYS)
            for table in (tile, adjacency)
        )
        nodes = rows["node"].combine_chunks()
        neighbours = block_adjacency["neighbours"].combine_chunks()
        targets = pc.index_in(neighbours.flatten(), nodes)
        sources = neighbours.value_parent_indices().filter(targets.is_valid())
        graph = graph_from_edges(
            sources.to_numpy(), targets.drop_null().to_numpy(), len(rows)
        )
        cells = pc.list_flatten(rows["cells"]).to_numpy().reshape(len(rows), -1)
        copies, cores = (rows[name].to_numpy() for name in ("copies", "core"))
        return cls(
            nodes.to_numpy(),
            copies,
            cells,
            cores,
            _to_normalised_matrix(rows["vector"]),
            graph,
        )


def _search_neighbours(
    assignments: DataFrame, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return, per tile and matched ``node``, its neighbour count (``partners``), their ``rows`` and a local ``root``.

    Edges between members of the same core are handled by ``_build_core_edges``.
    """
    empty_edges = pa.table(
        dict.fromkeys(("node", "root", "partners", "rows"), np.zeros(0, np.int64))
    )

    def search_tile(key: tuple, tile: pa.Table, adjacency: pa.Table) -> pa.Table:
        cell, *block_ids = (scalar.as_py() for scalar in key)
        if max(block_ids) < 0 or set(block_ids) != set(
            pc.unique(tile["block"]).to_pylist()
        ):
            return empty_edges
        upper, lower = (_Block.of(tile, adjacency, block_id) for block_id in block_ids)
        if block_ids[0] == block_ids[1]:
            is_match = range_search(
                upper.vectors, upper.graph, None, threshold, settings.width
            )
            is_match = np.triu(is_match | is_match.T, 1)
        else:
            is_match = range_search(
                lower.vectors, lower.graph, upper.vectors, threshold, settings.width
            )
            is_match |= range_search(
                upper.vectors, upper.graph, lower.vectors, threshold, settings.width
            ).T
        left, right = np.nonzero(
            is_match
            & ((upper.cores[:, None] != lower.cores) | (lower.cores == NO_CORE))
        )
        for earlier_cell in np.where(upper.cells < cell, upper.cells, -1).T:
            is_first_shared_cell = (earlier_cell[left, None] != lower.cells[right]).all(
                axis=1
            )
            left = left[is_first_shared_cell]
            right = right[is_first_shared_cell]
        nodes, roots = contract_edges(upper.nodes[left], lower.nodes[right])
        endpoints = np.searchsorted(
            nodes, np.concatenate((upper.nodes[left], lower.nodes[right]))
        )
        row_counts = np.bincount(
            endpoints, np.concatenate((lower.copies[right], upper.copies[left]))
        ).astype(np.int64)
        return pa.table(
            [nodes, roots, np.bincount(endpoints), row_counts], empty_edges.schema
        )

    oversized_cells = broadcast_if_small(
        _find_oversized_cells(assignments, 2 * settings.shard_rows), "crowded-cells"
    )
    # The graph build and the search reuse the same shuffle of the vectors.
    tiles = _group_by_tile(assignments, oversized_cells)
    with_edges = tiles.cogroup(
        _group_by_tile(_build_merged_adjacency(tiles, settings), oversized_cells)
    )
    return with_edges.applyInArrow(
        search_tile, "node long, root long, partners long, rows long"
    )


def _build_core_edges(assignments: DataFrame) -> DataFrame:
    """Return the edges within cores in the ``_search_neighbours`` schema, treating each core as a clique."""
    members = assignments.filter(col("core") != NO_CORE).select(
        "node", "core", "copies"
    )
    with_core_stats = with_group_aggregates(
        members,
        "core",
        "node",
        root=F.min("node"),
        nodes=count("*"),
        all_rows=F.sum("copies"),
    )
    return with_core_stats.selectExpr(
        "node", "root", "nodes - 1 AS partners", "all_rows - copies AS rows"
    )


def _count_exact_neighbours(
    audited: DataFrame,
    nodes: DataFrame,
    n_nodes: int,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Count each audited ``node``'s neighbours (``true_partners``) by brute force, omitting nodes that have none."""

    def count_neighbours(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        query_ids = query_block["node"].to_numpy()
        counts = np.zeros(len(query_block), np.int64)
        if len(query_block) and len(candidate_block):
            queries = _to_normalised_matrix(query_block["vector"])
            candidates = _to_normalised_matrix(candidate_block["vector"])
            candidate_ids = candidate_block["node"].to_numpy()
            for row_start, col_start in product(
                range(0, len(query_ids), _BATCH_ROWS),
                range(0, len(candidate_ids), _BATCH_ROWS),
            ):
                rows = slice(row_start, row_start + _BATCH_ROWS)
                columns = slice(col_start, col_start + _BATCH_ROWS)
                is_match = (queries[rows] @ candidates[columns].T >= threshold) & (
                    query_ids[rows, None] != candidate_ids[columns]
                )
                counts[rows] += is_match.sum(axis=1)
        return pa.table({"node": query_ids[counts > 0], "partners": counts[counts > 0]})

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("node"), lit(n_blocks)).cast("int")

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def group_into_tiles(
        df: DataFrame, tile_row: Column, tile_col: Column
    ) -> GroupedData:
        return df.select(
            "node", "vector", tile_row.alias("down"), tile_col.alias("across")
        ).groupBy("down", "across")

    n_query_blocks = max(math.ceil(audited.count() / block_rows), 1)
    n_candidate_blocks = max(
        math.ceil(n_nodes / block_rows),
        math.ceil(nodes.sparkSession.sparkContext.defaultParallelism / n_query_blocks),
    )
    query_tiles = group_into_tiles(
        audited, hash_to_block(n_query_blocks), explode_blocks(n_candidate_blocks)
    )
    candidate_tiles = group_into_tiles(
        nodes, explode_blocks(n_query_blocks), hash_to_block(n_candidate_blocks)
    )
    tile_counts = query_tiles.cogroup(candidate_tiles).applyInArrow(
        count_neighbours, "node long, partners long"
    )
    return materialise_compactly(
        tile_counts.groupBy("node").agg(F.sum("partners").alias("true_partners")),
        "audit",
    )


def _compute_ground_truth(
    nodes: DataFrame,
    n_nodes: int,
    dimension: int,
    threshold: float,
    settings: IndexSettings,
) -> DataFrame:
    """Run ``_count_exact_neighbours`` on the ``always_audited`` nodes and a sample of the rest.

    A sample with too few pairs or small groups cannot measure recall for them, so the sampling fraction grows until
    there are enough or every node is audited. An empty result means that no two nodes match.
    """
    # Use a different hash from the cell training sample, since the cells fit that sample better than the other nodes.
    sample_key = when(col("always_audited"), -1).otherwise(
        F.hash("digest") / 2.0**32 + 0.5
    )
    block_rows = max(settings.audit_block_values // dimension, 1)
    results = []
    n_low_degree = 0
    lower_bound = -1.0
    upper_bound = settings.audit_rows / n_nodes
    while lower_bound < 1 and n_low_degree < max(settings.audit_linked, 1):
        results.append(
            _count_exact_neighbours(
                nodes.filter((sample_key >= lower_bound) & (sample_key < upper_bound)),
                nodes,
                n_nodes,
                threshold,
                block_rows,
            )
        )
        n_low_degree += (
            results[-1].filter(col("true_partners") <= _LOW_DEGREE_THRESHOLD).count()
        )
        lower_bound = upper_bound
        upper_bound = 5 * max(upper_bound, 1 / AUDIT_SAMPLE_INTERVAL)
    return reduce(DataFrame.union, results)


def _compute_min_recall(edges: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lowest micro- or macro-averaged recall across node degree buckets.

    Buckets hold nodes with 1 true neighbour, up to 10, up to 100 and so on, so large groups cannot mask smaller ones.
    """
    counts = ground_truth.join(
        edges.groupBy("node").agg(F.sum("partners").alias("found")), "node", "left"
    ).fillna(0)
    recall = expr(
        "least(sum(found) / sum(true_partners), avg(found / true_partners)) AS recall"
    )
    return (
        counts.groupBy(ceil(log10("true_partners")))
        .agg(recall)
        .agg(F.min("recall"))
        .first()[0]
    )


def _build_cores(
    nodes: DataFrame,
    ground_truth: DataFrame,
    sample: np.ndarray,
    threshold: float,
    settings: IndexSettings,
) -> Cores:
    high_degree_nodes = nodes.join(
        ground_truth.filter(col("true_partners") >= settings.shard_rows),
        "node",
        "left_semi",
    )
    seeds = (
        high_degree_nodes.orderBy("digest")
        .limit(settings.audit_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    return Cores.around(
        _to_normalised_matrix(seeds) if len(seeds) else sample[:0], sample, threshold
    )


def _find_edges_with_recall_check(
    nodes: DataFrame,
    n_nodes: int,
    ground_truth: DataFrame,
    threshold: float,
    settings: IndexSettings,
) -> tuple[DataFrame, float]:
    n_cells = math.ceil(n_nodes * settings.overlap / settings.shard_rows)
    sample = _to_normalised_matrix(
        _sample_nodes(nodes, n_nodes, settings.fit_rows)["vector"]
    )
    cores = _build_cores(nodes, ground_truth, sample, threshold, settings)
    for attempt in range(settings.attempts):
        cells = Cells.fit(
            (
                deduplicate_vectors(sample, threshold)
                if attempt
                else cores.collapsed(sample)
            ),
            n_cells,
        )
        assignments = materialise(
            _assign_cells(nodes, cells, cores, settings.overlap), "routes"
        )
        edges = materialise(
            _search_neighbours(assignments, threshold, settings).union(
                _build_core_edges(assignments)
            ),
            "vector-links",
        )
        recall = _compute_min_recall(edges, ground_truth)
        if recall >= settings.min_recall:
            return edges, recall
        settings = settings._replace(
            overlap=2 * settings.overlap,
            degree=settings.degree + 8,
            width=2 * settings.width,
        )
    raise RuntimeError(
        f"recall is {recall:.3f} after {settings.attempts} attempts; use larger shards or more overlap"
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    settings: IndexSettings = DEFAULT_INDEX,
) -> DataFrame:
    """Match the rows of a table with ``vec_id`` and ``embedding`` whose cosine similarity is at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of direct matches), ``component_id`` (the
    minimum id in its connected component), ``kept`` (whether that is its own id) and the index's ``audited_recall``.
    Recall is null if no two distinct directions match, which has then been verified by exhaustive comparison.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. Vectors of different
    dimensions are indexed separately and never match. Duplicate rows match each other, and rows that share an id
    are treated as separate vectors. Null ids rank last. Other columns are ignored, and empty input returns no rows.
    """
    vectors = materialise(_with_vector_digest(embeddings), "vectors")
    is_valid = isnotnull("digest")
    deduplicated = aggregate_by_key(
        vectors.filter(is_valid),
        "digest",
        "vec_id",
        first=F.min("vec_id"),
        copies=count("*"),
        vector=any_value("vector"),
        always_audited=bool_or(col("vec_id") % AUDIT_SAMPLE_INTERVAL == 0),
    )
    nodes = materialise(
        deduplicated.withColumn("node", monotonically_increasing_id()), "nodes"
    )

    edges = nodes.selectExpr(
        "node", "node AS root", "0L AS partners", "0L AS rows"
    ).filter("false")
    recalls = []
    for dimension, n_nodes in (
        nodes.groupBy(array_size("vector")).count().filter("count > 1").collect()
    ):
        same_dim_nodes = nodes.filter(array_size("vector") == dimension)
        ground_truth = _compute_ground_truth(
            same_dim_nodes, n_nodes, dimension, threshold, settings
        )
        if not ground_truth.isEmpty():
            new_edges, recall = _find_edges_with_recall_check(
                same_dim_nodes, n_nodes, ground_truth, threshold, settings
            )
            edges = edges.unionByName(new_edges)
            recalls = [*recalls, recall]

    with_match_counts = nodes.drop("vector").join(
        edges.groupBy("node").agg(F.sum("rows").alias("rows")), "node", "left"
    )
    nodes_with_roots = with_root(
        with_match_counts, find_component_roots(edges.select("node", "root"))
    )
    components = with_group_aggregates(
        nodes_with_roots, "root", "node", component_id=F.min("first")
    )
    valid_rows = join_aggregates(
        vectors.filter(is_valid), components, "digest", "vec_id"
    ).selectExpr("vec_id", "coalesce(rows, 0) + copies - 1 AS n_links", "component_id")
    invalid_rows = vectors.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_rows.union(invalid_rows).withColumns(
        {
            "kept": expr("vec_id <=> component_id"),
            "audited_recall": lit(min(recalls, default=None)).cast("double"),
        }
    )
