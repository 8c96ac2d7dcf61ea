"""Check that the jobs' physical plans keep the properties needed to scale on a large cluster."""

import inspect
import re
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from fleetframe.jobs import JOBS
from fleetframe.operators import align
from fleetframe.operators.frames import vehicle_frames
from fleetframe.session import run_concurrently
from fleetframe.sources.inputs import read_input
from tests.physical import plan_of

SINGLE_PLAN_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def plans(spark, small_fleet_dir) -> dict[str, str]:
    """Return physical plans by job name, with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    results = run_concurrently(
        session,
        (partial(JOBS[name], session, small_fleet_dir) for name in SINGLE_PLAN_JOBS),
    )
    return dict(zip(SINGLE_PLAN_JOBS, map(plan_of, results), strict=True))


def find_jobs_by_plan_pattern(plans, pattern):
    return {name for name, plan in plans.items() if re.search(pattern, plan)}


def test_no_job_uses_cartesian_or_nested_loop_join(plans):
    assert not find_jobs_by_plan_pattern(
        plans, "CartesianProduct|BroadcastNestedLoopJoin"
    )


def test_no_job_uses_unbounded_aggregation_buffers(plans):
    assert not find_jobs_by_plan_pattern(
        plans, r"collect_list|collect_set|percentile\("
    )


def test_only_route_simplification_and_cycle_counting_use_python_udfs(plans):
    assert find_jobs_by_plan_pattern(plans, "Python|Pandas|Arrow") == {
        "simplify_routes",
        "engine_load_cycles",
    }


def test_only_tables_of_known_size_are_broadcast(plans):
    bounded_lookup_jobs = {
        "decode_by_dictionary",
        "signal_range_violations",
        "stratified_scatter_sample",
    }
    row_number_jobs = {"align_positional", "positional_alignment_audit"}
    statistics_jobs = {
        "approx_heavy_senders",
        "arrival_lag_percentiles",
        "late_frame_loss",
        "signal_drift",
    }
    assert (
        find_jobs_by_plan_pattern(plans, "BroadcastExchange")
        == bounded_lookup_jobs | row_number_jobs | statistics_jobs
    )


def test_late_frame_loss_uses_one_hash_shuffle(plans):
    assert plans["late_frame_loss"].count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("frame_quarantine", 1),
        ("deduplicate_frames", 2),
        ("align_by_key", 1),
        ("produce_frames", 1),
        ("batch_ingestion", 3),
        ("incremental_wide_upsert", 1),
        ("compact_decoded_table", 1),
        ("stream_low_latency_feed", 1),
        ("stream_fleet_sliding_speed", 3),
    ],
)
def test_write_plans_avoid_cartesian_joins_udfs_and_extra_shuffles(
    spark, small_fleet_dir, name, most_shuffles
):
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        write_plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        JOBS[name](session, small_fleet_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|Python|Pandas", "".join(write_plans)
    )
    assert (
        max(
            len(re.findall("Exchange (hash|range)partitioning", plan))
            for plan in write_plans
        )
        <= most_shuffles
    )


def test_no_filter_repeats_expensive_expression(plans):
    """The optimiser inlines a projected expression into a filter once per reference to its column."""
    assert not find_jobs_by_plan_pattern(plans, r"Filter (.*?(md5|conv)\(){5}")


@pytest.mark.parametrize(
    "name",
    ["decode_frames", "decode_all_signals", "unpack_wide_hex", "recover_glued_frames"],
)
def test_decoding_does_not_shuffle(plans, name):
    assert "Exchange" not in plans[name]


@pytest.mark.parametrize(
    "name", ["latest_frames", "latest_gps_points", "rpm_speed_points"]
)
def test_previews_avoid_global_sort(plans, name):
    assert "TakeOrderedAndProject" in plans[name]
    assert "Exchange" not in plans[name]


@pytest.mark.parametrize(
    "name",
    [
        "minute_summary",
        "metric_profile",
        "event_time_summaries",
        "encode_roundtrip_error",
        "shard_load",
    ],
)
def test_multiple_metrics_share_one_scan(plans, name):
    assert plans[name].count("FileScan") == 1


def test_aligning_six_sensors_takes_one_scan_and_one_shuffle(spark, small_fleet_dir):
    plan = plan_of(
        align.by_key(vehicle_frames(read_input(spark, small_fleet_dir, "can_frames")))
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort")) == (
        1,
        1,
        0,
    )
    assert "IsNotNull(vin)" in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("speed_histogram", {"speed_kmh"}),
        ("throughput_estimate", {"event_time"}),
        ("minute_summary", {"payload", "processed_at"}),
        ("approx_signal_quantiles", {"payload"}),
        ("shard_load", {"vin", "processed_at"}),
        ("battery_health_trend", {"reading_id", "vin", "event_time", "battery_v"}),
    ],
)
def test_scans_prune_unused_columns(plans, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plans[name])
    assert {field.partition(":")[0] for field in schema.split(",")} == columns
