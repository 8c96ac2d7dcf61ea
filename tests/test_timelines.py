"""Test that time-sliced windows match a sequential pass over each key's history, for any slice width."""

import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead

from fleetframe.operators.runs import Runs
from fleetframe.operators.smoothing import exponential_moving_average
from fleetframe.operators.timeline import Measure, Timeline
from tests.compare import assert_rows_equal
from tests.made_up import make_df

MAX_GAP = 5


@pytest.fixture(scope="module")
def histories() -> dict[str, list[tuple[int, int]]]:
    """Return a (time, value) series per key: dense, sparse, single-row, and one with negative times."""
    rng = random.Random(3)
    times_by_key = {
        "dense": range(400),
        "uneven": sorted(rng.sample(range(-300, 600), 300)),
        "sparse": range(0, 9_000, 301),
        "single": [17],
    }
    return {
        key: [(time, rng.choice([1, 1, 1, 1, 2])) for time in times]
        for key, times in times_by_key.items()
    }


@pytest.fixture(scope="module")
def points(spark, histories):
    records = [(key, *point) for key, history in histories.items() for point in history]
    random.Random(4).shuffle(records)
    return make_df(spark, records, "key string, time bigint, value bigint")


@pytest.fixture(params=[MAX_GAP, 64, 100_000], ids="slices of {}".format)
def timeline(request) -> Timeline:
    return Timeline(("key",), "time", request.param)


def iter_rows_with_neighbours(histories):
    """Yield (key, time, preceding rows, following rows) for each row."""
    for key, history in histories.items():
        for index, (time, _) in enumerate(history):
            yield key, time, history[:index], history[index + 1 :]


def split_into_runs(histories):
    for key, history in histories.items():
        run = []
        for time, value in history:
            if run and (time - run[-1][0] > MAX_GAP or value != run[-1][1]):
                yield key, run
                run = []
            run.append((time, value))
        yield key, run


def test_lag_and_lead_span_multiple_slices(points, histories, timeline):
    def build_neighbour_columns(window):
        return {
            "third_before": lag("time", 3).over(window),
            "next": lead("time").over(window),
        }

    expected = [
        (
            key,
            time,
            before[-3][0] if len(before) >= 3 else None,
            after[0][0] if after else None,
        )
        for key, time, before, after in iter_rows_with_neighbours(histories)
    ]
    assert_rows_equal(
        timeline.with_neighbours(
            points, build_neighbour_columns, before=3, after=1
        ).drop("value"),
        expected,
    )


@pytest.mark.parametrize("group_slices", [None, 4])
def test_running_totals_include_all_preceding_rows(
    points, histories, timeline, group_slices
):
    totals_df = timeline.with_earlier(
        points, group_slices, total=Measure(F.sum, col("value"))
    )
    expected = [
        (key, time, sum(value for _, value in before) or None)
        for key, time, before, _ in iter_rows_with_neighbours(histories)
    ]
    assert_rows_equal(totals_df.select("key", "time", "total"), expected)


def test_with_previous_respects_max_gap(points, histories, timeline):
    expected = [
        (
            key,
            time,
            before[-1][0] if before and time - before[-1][0] <= MAX_GAP else None,
        )
        for key, time, before, _ in iter_rows_with_neighbours(histories)
    ]
    assert_rows_equal(
        timeline.with_previous(points, ["time"], MAX_GAP).drop("value"), expected
    )


def test_as_of_forward_fills_values_until_stale(points, histories, timeline):
    sparse_df = points.withColumn("value", expr("IF(value = 2, -time, NULL)"))
    expected = []
    for key, history in histories.items():
        for now, _ in history:
            recent_times = [
                time
                for time, value in history
                if value == 2 and now - MAX_GAP <= time <= now
            ]
            expected.append(
                (key, now, -recent_times[-1], recent_times[-1])
                if recent_times
                else (key, now, None, None)
            )
    assert_rows_equal(
        timeline.as_of(sparse_df, ["value"], MAX_GAP).select(
            "key", "time", "value", "value_at"
        ),
        expected,
    )


def test_overlap_can_exceed_slice_width(points):
    narrow_timeline, wide_timeline = (
        Timeline(("key",), "time", width) for width in (MAX_GAP, 100_000)
    )
    assert_rows_equal(
        narrow_timeline.with_previous(points, ["time"], 301),
        wide_timeline.with_previous(points, ["time"], 301),
    )


def test_runs_are_merged_across_slices_before_filtering(points, histories, timeline):
    runs_df = Runs(timeline, MAX_GAP, "value").summarise(
        points, "run_rows >= 7", total=Measure(F.sum, col("time"))
    )
    expected = [
        (key, run[0][0], run[-1][0], len(run), sum(time for time, _ in run))
        for key, run in split_into_runs(histories)
        if len(run) >= 7
    ]
    assert_rows_equal(runs_df, expected)


def test_label_adds_run_start_and_position(points, histories, timeline):
    expected = [
        (key, *row, run[0][0], position)
        for key, run in split_into_runs(histories)
        for position, row in enumerate(run)
    ]
    assert_rows_equal(Runs(timeline, MAX_GAP, "value").label(points), expected)


@pytest.mark.parametrize("gain", [0.1, 0.9])
def test_ema_matches_recursive_formula_across_blocks(spark, gain):
    rng = random.Random(5)
    sizes = {"long": 12_000, "one": 1}
    series = [
        (key, position, rng.uniform(0, 100))
        for key, size in sizes.items()
        for position in range(size)
    ]
    expected = []
    for _, group in groupby(series, key=itemgetter(0)):
        smoothed = None
        for key, position, value in group:
            smoothed = (
                value if smoothed is None else (1 - gain) * smoothed + gain * value
            )
            expected.append((key, position, value, smoothed))
    series_df = make_df(spark, series, "key string, place bigint, value double")
    assert_rows_equal(
        exponential_moving_average(series_df, ["key"], "place", "value", gain), expected
    )
