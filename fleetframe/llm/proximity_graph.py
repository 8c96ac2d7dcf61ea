"""A single-layer proximity graph over one shard of unit vectors, based on Subramanya et al., "DiskANN" (2019).

A graph is stored as a matrix with one row of out-neighbours per vector, padded with ``NO_NODE``. Similarity is the
dot product. All functions are vectorised over nodes or queries.
"""

import numpy as np

from fleetframe.llm.arrays import concat_ranges

NO_NODE = -1

_ALPHA = 1.2
_BATCH_ROWS = 256
_EXPANDED_PER_STEP = 4


def find_medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def graph_from_edges(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Build a graph with ``n_nodes`` nodes from an edge list, dropping duplicate edges."""
    sources, targets = np.divmod(np.unique(sources * n_nodes + targets), n_nodes)
    degrees = np.bincount(sources, minlength=n_nodes)
    graph = np.full((n_nodes, max(degrees.max(), 1)), NO_NODE)
    graph[sources, concat_ranges(0, degrees)] = targets
    return graph


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an index tuple that selects the ``k`` highest scores in each row, in arbitrary order."""
    k = min(k, scores.shape[1])
    return (
        np.arange(len(scores))[:, None],
        np.argpartition(-scores, k - 1, axis=1)[:, :k],
    )


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return each query's ``beam_width`` nearest nodes found by best-first search from ``entry_point``."""
    beam = np.full((len(queries), beam_width), NO_NODE)
    scores = np.full((len(queries), beam_width), -np.inf, vectors.dtype)
    beam[:, 0], scores[:, 0] = entry_point, queries @ vectors[entry_point]
    in_frontier = beam != NO_NODE
    # The extra last column is a sentinel indexed by NO_NODE.
    is_visited = np.zeros((len(queries), len(vectors) + 1), bool)
    is_visited[:, [entry_point, NO_NODE]] = True
    while len(active := np.flatnonzero(in_frontier.any(axis=1))):
        _, selected = _top_k_indices(
            np.where(in_frontier[active], scores[active], -np.inf), _EXPANDED_PER_STEP
        )
        parents = np.where(
            in_frontier[active[:, None], selected],
            beam[active[:, None], selected],
            entry_point,
        )
        in_frontier[active[:, None], selected] = False

        neighbours = np.sort(graph[parents].reshape(len(active), -1), axis=1)
        is_new = ~is_visited[active[:, None], neighbours] & (
            np.diff(neighbours, axis=1, prepend=NO_NODE) != 0
        )
        query_ids = active[np.nonzero(is_new)[0]]
        nodes = neighbours[is_new]
        is_visited[query_ids, nodes] = True
        neighbour_scores = np.full(neighbours.shape, -np.inf, vectors.dtype)
        neighbour_scores[is_new] = np.einsum(
            "ij,ij->i", queries.take(query_ids, axis=0), vectors.take(nodes, axis=0)
        )

        all_scores = np.hstack((scores[active], neighbour_scores))
        top_k = _top_k_indices(all_scores, beam_width)
        beam[active] = np.hstack((beam[active], np.where(is_new, neighbours, NO_NODE)))[
            top_k
        ]
        scores[active], in_frontier[active] = (
            all_scores[top_k],
            np.hstack((in_frontier[active], is_new))[top_k],
        )
    return beam


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours per node, nearest first, pruning redundant candidates.

    A candidate is pruned if a selected neighbour is closer to it than the node is, by a factor of alpha. Edges that
    pass at alpha = 1 are selected first, so edges within a dense cluster cannot displace those that lead out of it.
    """
    rows = np.arange(len(nodes))
    candidate_vectors = vectors[candidates]

    def compute_squared_distances(targets: np.ndarray) -> np.ndarray:
        return np.maximum(2 - 2 * (candidate_vectors @ targets[:, :, None])[:, :, 0], 0)

    dist_to_node = compute_squared_distances(vectors[nodes])
    dist_to_node[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    dist_to_selected = np.full_like(dist_to_node, np.inf)
    selected = np.full((len(nodes), max_degree), NO_NODE)
    occlusion_penalty = 4  # the maximum squared distance between two unit vectors
    for slot in range(max_degree):
        cost = np.where(
            _ALPHA**2 * dist_to_selected > dist_to_node,
            dist_to_node + occlusion_penalty * (dist_to_selected <= dist_to_node),
            np.inf,
        )
        best = cost.argmin(axis=1)
        selected[:, slot] = np.where(
            np.isfinite(cost[rows, best]), candidates[rows, best], NO_NODE
        )
        dist_to_selected = np.minimum(
            dist_to_selected, compute_squared_distances(candidate_vectors[rows, best])
        )
        dist_to_node[rows, best] = np.inf
    return selected


def build_graph(vectors: np.ndarray, max_degree: int, beam_width: int) -> np.ndarray:
    """Insert vectors in batches of doubling size: search for candidates, prune them, and add reverse edges."""
    vectors = vectors.astype(np.float32)
    graph = np.full((len(vectors), max_degree), NO_NODE)
    entry_point = find_medoid(vectors)
    pending = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(vectors)), entry_point)
    )
    n_inserted = 1
    while len(pending):
        batch, pending = np.split(pending, [min(n_inserted, _BATCH_ROWS)])
        n_inserted += len(batch)
        graph[batch] = robust_prune(
            vectors,
            batch,
            greedy_search(vectors, graph, entry_point, vectors[batch], beam_width),
            max_degree,
        )
        rows, slots = np.nonzero(graph[batch] != NO_NODE)
        reverse_graph = graph_from_edges(
            graph[batch[rows], slots], batch[rows], len(vectors)
        )
        targets = np.flatnonzero(reverse_graph[:, 0] != NO_NODE)
        merged = -np.sort(-np.hstack((graph[targets], reverse_graph[targets])), axis=1)
        graph[targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), _BATCH_ROWS):
            prune_rows = overflow_rows[start : start + _BATCH_ROWS]
            graph[targets[prune_rows]] = robust_prune(
                vectors, targets[prune_rows], merged[prune_rows], max_degree
            )
    return graph


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray | None,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    """Return a boolean query-by-vector matrix of the matches found with a similarity of at least ``threshold``.

    A greedy search from the medoid locates each query's neighbourhood. The search then expands along edges in both
    directions until it finds no new matches, so the number of results is unbounded. Matches are verified in double
    precision. If ``queries`` is None, the vectors themselves are used as queries.
    """
    is_self_search = queries is None
    vectors_f32 = vectors.astype(np.float32)
    entry_point = find_medoid(vectors)
    queries = vectors if is_self_search else queries
    adjacency = np.zeros((len(vectors), len(vectors) + 1), np.float32)
    adjacency[np.arange(len(vectors))[:, None], graph] = 1
    adjacency = np.maximum(adjacency[:, :NO_NODE], adjacency[:, :NO_NODE].T)
    matches = np.zeros((len(queries), len(vectors)), bool)
    for start in range(0, len(queries), _BATCH_ROWS):
        batch = queries[start : start + _BATCH_ROWS]
        rows = np.arange(len(batch))
        is_visited = np.zeros((len(batch), len(vectors) + 1), bool)
        is_visited[
            rows[:, None],
            greedy_search(
                vectors_f32, graph, entry_point, batch.astype(np.float32), beam_width
            ),
        ] = True
        if is_self_search:
            is_visited[rows, start + rows] = True
        in_frontier = is_visited = is_visited[:, :NO_NODE]
        while in_frontier.any():
            query_ids = np.flatnonzero(in_frontier.any(axis=1))
            nodes = np.flatnonzero(in_frontier.any(axis=0))
            is_match = in_frontier[np.ix_(query_ids, nodes)] & (
                batch[query_ids] @ vectors[nodes].T >= threshold
            )
            matches[np.ix_(start + query_ids, nodes)] |= is_match
            is_reached = np.zeros_like(is_visited)
            is_reached[query_ids] = is_match.astype(np.float32) @ adjacency[nodes] > 0
            in_frontier = is_reached & ~is_visited
            is_visited = is_reached | is_visited
    return matches
