"""Test route simplification and connected-component labelling against reference implementations on synthetic data."""

import math
import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from fleetframe.operators.components import connected_components, label_grid_components
from fleetframe.operators.polyline import simplify
from fleetframe.plans.places import simplify_routes
from fleetframe.session import session_settings
from tests.compare import assert_rows_equal, run_query, rows
from tests.made_up import make_df

TOLERANCE = 0.0002
ROUTE_GAP_MS = 300_000


def distance_to_segment(point, start, end):
    dx, dy = end[0] - start[0], end[1] - start[1]
    projection = (
        ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / (dx * dx + dy * dy)
        if dx or dy
        else 0
    )
    projection = min(max(projection, 0), 1)
    return math.dist(point, (start[0] + projection * dx, start[1] + projection * dy))


def douglas_peucker(points, tolerance):
    retained_indices = {0, len(points) - 1}
    pending_segments = [(0, len(points) - 1)]
    while pending_segments:
        first, last = pending_segments.pop()
        distances = {
            i: distance_to_segment(points[i], points[first], points[last])
            for i in range(first + 1, last)
        }
        if (
            distances
            and distances[farthest := max(distances, key=distances.get)] > tolerance
        ):
            retained_indices.add(farthest)
            pending_segments += [(first, farthest), (farthest, last)]
    return sorted(retained_indices)


def assert_within_tolerance(points, retained_indices, tolerance):
    assert (retained_indices[0], retained_indices[-1]) == (0, len(points) - 1)
    for first, last in pairwise(retained_indices):
        assert all(
            distance_to_segment(point, points[first], points[last]) <= tolerance
            for point in points[first:last]
        )


@pytest.mark.parametrize("tables", ["odd_dir", "fleet_dir"])
def test_simplified_routes_are_within_tolerance_and_near_reference_point_count(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    routes = defaultdict(dict)
    route_key = (None, None)
    last_ms = None
    gps_fixes = run_query(data_dir, "SELECT vin, ts_ms, latitude, longitude FROM fixes")
    for vin, ts_ms, *position in sorted(rows(gps_fixes)):
        if vin != route_key[0] or ts_ms - last_ms > ROUTE_GAP_MS:
            route_key = (vin, ts_ms)
        routes[route_key][ts_ms], last_ms = position, ts_ms

    retained_timestamps = defaultdict(list)
    for vin, ts_ms, route_start_ms, *position in sorted(
        rows(simplify_routes(spark, data_dir))
    ):
        assert routes[vin, route_start_ms][ts_ms] == position
        retained_timestamps[vin, route_start_ms].append(ts_ms)

    assert retained_timestamps.keys() == routes.keys()
    for key, route in routes.items():
        assert_within_tolerance(
            list(route.values()),
            list(map(list(route).index, retained_timestamps[key])),
            TOLERANCE,
        )
    reference_point_count = sum(
        len(douglas_peucker(list(route.values()), TOLERANCE))
        for route in routes.values()
    )
    assert sum(map(len, retained_timestamps.values())) <= 1.05 * reference_point_count


@pytest.fixture(scope="module")
def wandering_lines():
    rng = random.Random(11)
    lines = {
        "point": [(1.0, 1.0)],
        "standing": [(2.0, 2.0)] * 40,
        "return": [(0.0, 0.0), (9.0, 0.0), (0.0, 0.0)],
    }
    lines["long"] = [
        (30 * math.cos(step / 90) + rng.random(), 20 * math.sin(step / 40))
        for step in range(1_500)
    ]
    return lines


def simplify_polylines(spark, lines, **options):
    point_rows = [
        (name, index, *point)
        for name, line in lines.items()
        for index, point in enumerate(line)
    ]
    points_df = make_df(
        spark, point_rows, "name string, place bigint, x double, y double"
    )
    retained_indices = defaultdict(list)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        for name, index, _, _ in sorted(
            rows(simplify(points_df, ["name"], "place", "x", "y", 1.0, **options))
        ):
            retained_indices[name].append(index)
    return retained_indices


def test_polylines_spanning_arrow_batches_match_reference(spark, wandering_lines):
    assert simplify_polylines(spark, wandering_lines) == {
        name: douglas_peucker(line, 1.0) for name, line in wandering_lines.items()
    }


def test_polylines_split_into_sections_retain_no_extra_points(spark, wandering_lines):
    lines = {
        **wandering_lines,
        "straight": [(float(step), 0.0) for step in range(1_000)],
    }
    assert simplify_polylines(spark, lines, section_points=400) == {
        name: douglas_peucker(line, 1.0) for name, line in lines.items()
    }


def flood_fill(cells):
    labels = {}
    for seed in sorted(cells):
        stack = [] if seed in labels else [seed]
        while stack:
            y, x = stack.pop()
            labels[y, x] = seed
            neighbours = product(range(y - 1, y + 2), range(x - 1, x + 2))
            stack += [
                cell for cell in neighbours if cell in cells and cell not in labels
            ]
    return labels


@pytest.mark.parametrize("tile_cells", [4, 256])
def test_grid_components_are_merged_across_tiles(spark, tile_cells):
    rng = random.Random(12)
    cells = {cell for cell in product(range(-20, 20), repeat=2) if rng.random() < 0.33}
    cells |= {(100 + step, -step) for step in range(300)}
    labelled_df = label_grid_components(
        make_df(spark, list(cells), "y int, x int"), tile_cells
    ).select("y", "x", "patch.*")
    assert_rows_equal(
        labelled_df.toDF(*"abcd"),
        [(*cell, *label) for cell, label in flood_fill(cells).items()],
    )


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(13).sample(range(200), 200)
    edges_df = make_df(
        spark,
        [*pairwise(nodes), (500, 501), (501, 500), (900, 900)],
        "a bigint, b bigint",
    )
    assert_rows_equal(
        connected_components(edges_df),
        [(node, 0) for node in range(1, 200)] + [(501, 500)],
    )
