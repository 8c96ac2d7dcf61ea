"""Test that operators stay correct and balance partitions on input skewed by a hot key or duplicate rows."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from fleetframe.functions.layout import SPEED
from fleetframe.operators.lookup import skew_safe_join
from fleetframe.operators.ordering import (
    with_row_numbers,
    estimate_num_partitions,
    range_partition_and_sort,
    top_rows,
)
from fleetframe.operators.runs import Runs
from fleetframe.operators.timeline import Measure, Timeline
from fleetframe.plans.feed import late_frame_loss, late_frames_by_watermark_delay
from fleetframe.session import session_settings
from fleetframe.sources.inputs import read_input
from tests.compare import assert_rows_equal, run_sql_definition, rows
from tests.made_up import make_df, make_record, write_tables
from tests.physical import plan_of

ROWS = 24_000


@pytest.fixture
def lopsided(spark):
    """Yield a DataFrame where half the rows share key 0 and one ``value``, with AQE partition coalescing disabled."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(ROWS, numPartitions=16).selectExpr(
            "IF(id % 2 = 0, 0, id % 501) AS key",
            "id AS time",
            "IF(id % 2 = 0, 7, id) AS value",
        )


def compute_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in rows(df.withColumn("partition", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_range_partitioning_spreads_duplicates_in_sorted_order(lopsided):
    sorted_df = range_partition_and_sort(lopsided.drop("time"), "key", "value")
    assert compute_max_partition_fraction(sorted_df) < 0.25
    assert rows(sorted_df) == sorted(rows(lopsided.drop("time")))


def test_range_based_row_numbers_match_window_function(lopsided):
    sensor_df = lopsided.selectExpr("key % 3 AS sensor", "value")
    expected_df = sensor_df.withColumn(
        "rn", row_number().over(Window.partitionBy("sensor").orderBy("value"))
    )
    assert_rows_equal(
        with_row_numbers(sensor_df, "sensor", [0, 2], ["value"]),
        rows(expected_df.filter("sensor <> 1")),
    )


def test_window_operators_spread_hot_key_across_partitions(lopsided):
    timeline = Timeline(("key",), "time", 50)
    assert (
        compute_max_partition_fraction(
            timeline.with_earlier(lopsided, total=Measure(F.sum, col("value")))
        )
        < 0.25
    )
    assert (
        compute_max_partition_fraction(timeline.as_of(lopsided, ["value"], 10)) < 0.25
    )
    assert compute_max_partition_fraction(Runs(timeline, 10).label(lopsided)) < 0.25


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_is_salted_when_lookup_exceeds_broadcast_limit(spark, lopsided, how):
    lookup_df = make_df(
        spark,
        [(key, f"name {key}") for key in (None, *range(300))],
        "key bigint, name string",
    )
    broadcast_df = skew_safe_join(lopsided, lookup_df, "key", how)
    salted_df = skew_safe_join(lopsided, lookup_df, "key", how, limit_bytes=99)
    assert "BroadcastHashJoin" in plan_of(broadcast_df)
    assert "Broadcast" not in plan_of(salted_df)
    assert compute_max_partition_fraction(salted_df) < 0.3
    assert_rows_equal(salted_df, lopsided.join(lookup_df, "key", how))
    assert_rows_equal(broadcast_df, salted_df)


def test_late_frame_counts_are_correct_when_burst_spans_queues(spark, tmp_path):
    timings = (
        (record_id, record_id * 37 % 101 - 100, record_id % 7 / 4)
        for record_id in range(300)
    )
    records = [
        make_record(
            record_id, "A", event_time, SPEED, 1, lag_seconds=arrival_time - event_time
        )
        for record_id, event_time, arrival_time in timings
    ]
    data_dir = write_tables(tmp_path, can_frames=records + records[:1] * 150)
    actual_df = late_frames_by_watermark_delay(
        read_input(spark, data_dir, "can_frames"), frames_per_queue=140
    )
    assert_rows_equal(actual_df, run_sql_definition(late_frame_loss, data_dir))


def test_partition_estimate_exceeds_session_default_for_large_tables(spark):
    assert [
        estimate_num_partitions(spark.range(count)) for count in (1_000, 1 << 32)
    ] == [8, 1024]


def test_top_rows_bounds_final_merge_size_for_large_limit(lopsided):
    assert "Coalesce 5" in plan_of(top_rows(lopsided, 10_000_000, "time"))
    assert rows(top_rows(lopsided.select("time"), 2, desc("time"))) == [
        (ROWS - 1,),
        (ROWS - 2,),
    ]
