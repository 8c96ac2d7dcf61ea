import math

import numpy as np
import pytest

from fleetframe.llm.embedding_duplicates import (
    IndexSettings,
    _group_by_tile,
    _find_oversized_cells,
    find_embedding_duplicates,
)
from fleetframe.llm.proximity_graph import (
    NO_NODE,
    build_graph,
    range_search,
    robust_prune,
)
from fleetframe.llm.vector_cells import Cells, deduplicate_vectors
from fleetframe.llm.vector_cores import NO_CORE, Cores
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import find_connected_components
from tests.made_up import make_df


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clusters(sizes, noise, seed=1, dimensions=32):
    rng = np.random.default_rng(seed)
    centroids = np.repeat(
        normalize_vectors(rng.standard_normal((len(sizes), dimensions))), sizes, axis=0
    )
    return normalize_vectors(
        centroids + noise * normalize_vectors(rng.standard_normal(centroids.shape))
    )


def table(spark, vectors):
    return with_conflicting_columns(
        make_df(spark, list(vectors), "vec_id long, embedding array<double>")
    )


def brute_force_duplicates(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    components = find_connected_components(
        len(vectors), zip(*np.nonzero(adjacency), strict=True)
    )
    return [
        (node, adjacency[node].sum() - 1, min(component), node == min(component), 1.0)
        for node, component in enumerate(components)
    ]


def test_robust_prune_drops_candidates_reachable_via_closer_neighbor():
    angles = np.radians([0, 10, 20, 30, -15])
    vectors = np.column_stack((np.cos(angles), np.sin(angles)))
    assert robust_prune(
        vectors, np.array([0]), np.array([[0, 3, 2, 1, 4, NO_NODE]]), 3
    ).tolist() == [[1, 4, NO_NODE]]


def test_range_search_from_medoid_is_not_limited_by_beam_width():
    vectors = generate_clusters([400, 60, *[2] * 500], noise=0.3)
    indexed, queries = vectors[::2], vectors[1::2]
    matches = range_search(indexed, build_graph(indexed, 16, 24), queries, 0.9, 24)
    ground_truth = queries @ indexed.T >= 0.9
    assert not (matches & ~ground_truth).any()
    assert (
        matches[:200].sum() >= 0.99 * ground_truth[:200].sum()
        and matches[230:].sum() >= 0.95 * ground_truth[230:].sum()
    )


def test_cells_do_not_split_near_duplicate_cluster():
    vectors = generate_clusters([2_000, *[1] * 4_000], noise=0.15)
    sample = deduplicate_vectors(vectors, 0.9)
    assert len(sample) == 4_001
    assert (
        np.bincount(Cells.fit(sample, 400).nearest(vectors[:2_000], 3).ravel()).max()
        >= 1_990
    )


def test_matches_brute_force_with_skewed_clusters_and_small_shards(spark):
    vectors = generate_clusters([300, 40, *[3] * 100, *[1] * 260], noise=0.15)
    vectors = np.vstack((vectors, vectors[:5], vectors[-5:] * 2))
    result_df = find_embedding_duplicates(
        table(spark, enumerate(vectors.tolist())), settings=IndexSettings(shard_rows=64)
    )
    assert_rows_equal(result_df, brute_force_duplicates(vectors))


def test_core_radius_is_half_the_threshold_angle():
    angles = math.acos(0.9) / 2 * np.array([0, 0.999, -0.999, 1.001, -1.001])
    vectors = np.column_stack((np.cos(angles), np.sin(angles)))
    assert Cores.around(vectors[:3], vectors, 0.9).of(vectors).tolist() == [
        0,
        0,
        0,
        NO_CORE,
        NO_CORE,
    ]
    assert Cores.around(vectors[:0], vectors, 0.9).of(vectors).tolist() == [NO_CORE] * 5


@pytest.mark.parametrize("members", [1_000, 10_000])
def test_tile_count_scales_linearly_with_core_size(spark, members):
    routed_df = spark.range(members + 50).selectExpr(
        "id AS node",
        "id AS rank",
        "array(7L) AS cells",
        f"IF(id < {members}, 0L, {NO_CORE}L) AS core",
    )
    tile_sizes = [
        size
        for *_, size in rows(
            _group_by_tile(routed_df, _find_oversized_cells(routed_df, 100)).count()
        )
    ]
    assert sorted(tile_sizes) == [50] + [100] * (members // 100) + [150] * (
        members // 100
    )


def test_edges_between_core_and_non_core_vectors_are_counted_once(spark):
    vectors = np.vstack(
        [
            generate_clusters([300, 200], noise=0.15),
            generate_clusters([40, 40], noise=0.4),
            generate_clusters([1] * 200, 0.0, seed=2),
        ]
    )
    vectors = np.vstack((vectors, vectors[295:305], vectors[500:505]))
    settings = IndexSettings(shard_rows=64, min_recall=1.0)
    result_df = find_embedding_duplicates(
        table(spark, enumerate(vectors.tolist())), settings=settings
    )
    assert_rows_equal(result_df, brute_force_duplicates(vectors))


def test_audit_retries_with_wider_index_on_low_recall(spark):
    vectors = generate_clusters([2] * 300, noise=0.3)
    low_recall_settings = IndexSettings(shard_rows=32, overlap=1)
    with pytest.raises(RuntimeError, match="recall"):
        find_embedding_duplicates(
            table(spark, enumerate(vectors.tolist())),
            settings=low_recall_settings._replace(attempts=1),
        )
    result_rows = sorted(
        rows(
            find_embedding_duplicates(
                table(spark, enumerate(vectors.tolist())), settings=low_recall_settings
            )
        )
    )
    edge_counts = np.array([row[1] for row in result_rows])
    true_edge_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (edge_counts <= true_edge_counts).all()
    assert (
        result_rows[0][-1] == pytest.approx(edge_counts.sum() / true_edge_counts.sum())
        and result_rows[0][-1] >= 0.95
    )


def compute_edge_recall(result_rows, vectors, subset):
    true_edge_counts = (vectors[subset] @ vectors.T >= 0.9).sum(axis=1) - 1
    return (
        np.array([row[1] for row in result_rows])[subset].sum() / true_edge_counts.sum()
    )


def test_every_id_divisible_by_twenty_is_audited_against_all_rows(spark):
    vectors = generate_clusters([2] * 800, noise=0.3)
    lenient_settings = IndexSettings(
        shard_rows=64,
        overlap=1,
        audit_rows=0,
        min_recall=0.0,
        audit_block_values=64 * 32,
    )
    result_rows = sorted(
        rows(
            find_embedding_duplicates(
                table(spark, enumerate(vectors.tolist())), settings=lenient_settings
            )
        )
    )
    assert result_rows[0][-1] == pytest.approx(
        compute_edge_recall(result_rows, vectors, slice(0, None, 20))
    )
    assert result_rows[0][-1] < 0.95


def test_finds_rare_pairs_outside_initial_audit_sample(spark):
    vectors = generate_clusters([*[2] * 20, *[1] * 960], noise=0.3)
    low_recall_settings = IndexSettings(shard_rows=32, overlap=1, audit_rows=4)
    odd_id_rows = zip(range(1, 2 * len(vectors), 2), vectors.tolist(), strict=True)
    result_rows = sorted(
        rows(
            find_embedding_duplicates(
                table(spark, odd_id_rows), settings=low_recall_settings
            )
        )
    )
    assert compute_edge_recall(result_rows, vectors, slice(40)) >= 0.95
    assert result_rows[0][-1] == pytest.approx(
        compute_edge_recall(result_rows, vectors, slice(40))
    )


def test_large_cluster_does_not_mask_missed_pairs(spark):
    vectors = np.vstack(
        (
            generate_clusters([*[2] * 30, *[1] * 400], noise=0.3),
            generate_clusters([1_500], noise=0.05, seed=2),
        )
    )
    low_recall_settings = IndexSettings(shard_rows=64, overlap=1)
    result_rows = sorted(
        rows(
            find_embedding_duplicates(
                table(spark, enumerate(vectors.tolist())), settings=low_recall_settings
            )
        )
    )
    assert compute_edge_recall(result_rows, vectors, slice(60)) >= 0.95


def test_recall_is_null_without_ground_truth_edges(spark):
    result_df = find_embedding_duplicates(table(spark, enumerate(np.eye(5).tolist())))
    assert_rows_equal(
        result_df, [(vec_id, 0, vec_id, True, None) for vec_id in range(5)]
    )


def test_handles_edge_case_vectors(spark):
    def make_vector_with_cosine(cosine, sign):
        return [cosine, sign * math.sqrt(1 - cosine**2), 0.0]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, math.nan, 0.0],
        [math.inf, 0.0, 0.0],
    ]
    vectors = [
        (1, [1e300, 0.0, 0.0]),
        (2, make_vector_with_cosine(0.9 + 1e-12, 1)),
        (3, make_vector_with_cosine(0.9 - 1e-12, -1)),
    ]
    vectors += [
        (4, [0.0, 0.0, 1e-300]),
        (4, [0.0, 0.0, 1e-300]),
        (None, [0.0, 0.1, 1.0]),
        (5, [1.0, 0.0]),
        (5, [-1.0]),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 2, 4, False),
    ]
    expected += [
        (vec_id, 0, vec_id, True)
        for vec_id in (5, 5, *range(10, 10 + len(invalid_vectors)))
    ]
    result_df = find_embedding_duplicates(
        table(spark, [*vectors, *enumerate(invalid_vectors, 10)])
    )
    assert_rows_equal(result_df.drop("audited_recall"), expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(find_embedding_duplicates(table(spark, []))) == []
