"""Test that streaming output is unaffected by micro-batch boundaries, restarts and failed commits."""

import shutil
from dataclasses import replace
from operator import itemgetter

import pytest

from fleetframe.functions.layout import BATTERY, FUEL, GPS, RPM, SENSORS, SPEED
from fleetframe.jobs import JOBS
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming import alerts, layers, windows
from fleetframe.streaming.arrivals import FRAME_BYTES
from fleetframe.streaming.progress import commit_metrics
from fleetframe.streaming.runtime import CannotResumeError, StreamSettings
from tests.compare import (
    to_arrow_table,
    assert_rows_equal,
    run_sql_definition,
    run_query,
    rows,
)
from tests.failures import delete_last_checkpoint_commits, stop_before_publishing
from tests.made_up import deliver, make_record, write_table, write_tables

ORDER_INDEPENDENT_JOBS = [
    "stream_decode_append",
    "stream_summary_upsert",
    "stream_bronze_silver_gold",
    "stream_vehicle_state",
]
EVENT_TIME_JOBS = {
    "stream_closed_windows": [SPEED, RPM, FUEL],
    "stream_fleet_sliding_speed": [SPEED],
    "stream_trip_sessions": [SPEED],
    "stream_align_sensors": SENSORS,
    "stream_low_voltage_alerts": [BATTERY],
    "stream_rpm_anomalies": [RPM],
    "stream_braking_locations": [GPS],
}


def make_micro_batch_settings(frames_per_batch: int) -> StreamSettings:
    return StreamSettings(
        max_bytes_per_commit=frames_per_batch * FRAME_BYTES,
        state_partitions=2,
        compact_every=2,
    )


@pytest.mark.parametrize("waves", [1, 6])
@pytest.mark.parametrize("name", EVENT_TIME_JOBS)
def test_restart_midway_through_input_matches_single_run(
    outcome_of, tmp_path, odd_rows, odd_dir, name, waves
):
    sorted_records = sorted(odd_rows["can_frames"], key=itemgetter(3, 0))
    on_time_counts = dict(
        rows(
            run_query(odd_dir, "SELECT sensor_type, count(*) FROM on_time GROUP BY ALL")
        )
    )

    def run_scenario(spark, name, waves):
        scenario_dir = tmp_path / f"{name}-{waves}"
        num_frames = sum(
            on_time_counts[sensor.name] for sensor in EVENT_TIME_JOBS[name]
        )
        settings = replace(
            (
                make_micro_batch_settings(num_frames // waves)
                if waves > 1
                else StreamSettings()
            ),
            record_progress=True,
        )
        job_args = (
            spark,
            deliver(scenario_dir, sorted_records[: len(sorted_records) // 2]),
            str(scenario_dir / "warehouse"),
            settings,
        )
        write_tables(scenario_dir, vehicles=odd_rows["vehicles"])
        assert_rows_equal(
            JOBS[name](*job_args), run_sql_definition(JOBS[name], str(scenario_dir))
        )
        delete_last_checkpoint_commits(str(scenario_dir / "warehouse"))
        deliver(scenario_dir, sorted_records[len(sorted_records) // 2 :])
        result = to_arrow_table(JOBS[name](*job_args))
        metrics_df = commit_metrics(Warehouse(spark, str(scenario_dir / "warehouse")))
        return (
            result,
            to_arrow_table(
                metrics_df.filter("stream NOT LIKE '%arrivals'").orderBy("batch_id")
            ).to_pydict(),
        )

    result, metrics = outcome_of(run_scenario)
    assert_rows_equal(result, run_sql_definition(JOBS[name], odd_dir))
    assert sum(count > 0 for count in metrics["input_rows"]) >= max(waves - 1, 2)
    assert not any(metrics["rows_behind_watermark"])
    frames_within_watermark = run_query(
        odd_dir,
        "FROM on_time QUALIFY ts_ms >= max(ts_ms) OVER (PARTITION BY can_id) - 600000",
    )
    assert metrics["state_rows"][-1] <= 40 + frames_within_watermark.num_rows


def test_end_input_flushes_state_and_rejects_later_records(
    spark, tmp_path, warehouse, output_dir
):
    job = windows.stream_trip_sessions
    settings = StreamSettings(state_partitions=2, record_progress=True)
    data_dir = deliver(
        tmp_path,
        [make_record(second, "A", second, SPEED, 100) for second in (0, 300, 600, 700)],
    )
    open_sessions = rows(job(spark, data_dir, output_dir, settings))
    assert (len(open_sessions), rows(warehouse.read(windows.TRIP_TABLE))) == (1, [])
    assert (
        rows(job(spark, data_dir, output_dir, replace(settings, end_input=True)))
        == open_sessions
    )
    assert rows(warehouse.read(windows.TRIP_TABLE)) == open_sessions
    assert commit_metrics(warehouse).orderBy("batch_id").tail(1)[0].state_rows == 0
    deliver(tmp_path, [make_record(1, "A", 800, SPEED, 100)])
    for _ in range(2):
        with pytest.raises(CannotResumeError, match="was ended"):
            job(spark, data_dir, output_dir, settings)


def test_late_frames_are_counted_after_restart(spark, tmp_path, warehouse, output_dir):
    for seconds in ([1_000], [399.999, 400]):
        records = [
            make_record(int(second), "A", second, SPEED, 100) for second in seconds
        ]
        windows.stream_closed_windows(spark, deliver(tmp_path, records), output_dir)
        delete_last_checkpoint_commits(output_dir)
    assert rows(warehouse.read("reports/frames_left_out")) == [(0, 0, 1)]


def test_failure_between_alert_and_state_commits_does_not_duplicate_alerts(
    spark, odd_dir, output_dir
):
    job = alerts.stream_low_voltage_alerts
    settings = make_micro_batch_settings(500)
    with stop_before_publishing(
        f"carries/{alerts.VOLTAGE_ALERT_TABLE}/version=0/commit=1"
    ):
        job(spark, odd_dir, output_dir, settings)
    assert_rows_equal(
        job(spark, odd_dir, output_dir, settings), run_sql_definition(job, odd_dir)
    )


def test_silver_layer_recovers_without_data_loss_or_duplicates(
    spark, odd_rows, odd_dir, warehouse, output_dir
):
    job = layers.stream_bronze_silver_gold
    with stop_before_publishing(f"{layers.RULE_TABLE}/version=0/commit=0"):
        job(spark, odd_dir, output_dir)
    assert_rows_equal(job(spark, odd_dir, output_dir), run_sql_definition(job, odd_dir))
    assert_rows_equal(
        warehouse.read(layers.BRONZE_TABLE).drop("arrival_date"),
        run_query(odd_dir, "FROM records"),
    )

    null_vin_sql = "SELECT record_id, vin, payload, processed_at, 'null_vin' FROM valid WHERE vin IS NULL"
    rejected = run_query(odd_dir, f"FROM rejected UNION ALL {null_vin_sql}")
    assert_rows_equal(warehouse.read(layers.REJECTED_TABLE), rejected)
    passed_count = len(odd_rows["can_frames"])
    expected = []
    for rule in layers.RULES:
        failed_count = rejected["reason"].to_pylist().count(rule)
        passed_count -= failed_count
        expected.append((rule, passed_count, failed_count))
    assert_rows_equal(warehouse.read("reports/silver_rules"), expected)


@pytest.mark.parametrize("name", ["stream_decode_append", "stream_land_raw"])
def test_resuming_without_checkpoint_raises(spark, tmp_path, output_dir, name):
    JOBS[name](spark, deliver(tmp_path, [make_record(1, "A", 0, SPEED, 1)]), output_dir)
    copied_dir = shutil.copytree(
        output_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoints")
    )
    with pytest.raises(CannotResumeError, match="lost its checkpoint"):
        JOBS[name](
            spark,
            deliver(tmp_path, [make_record(2, "A", 1, SPEED, 1)]),
            str(copied_dir),
        )


def test_raw_landing_deduplicates_and_preserves_ingestion_time(
    spark, tmp_path, odd_rows, odd_dir, output_dir
):
    records = odd_rows["can_frames"]
    initial_rows = rows(
        layers.stream_land_raw(spark, deliver(tmp_path, records[::2]), output_dir)
    )
    delete_last_checkpoint_commits(output_dir)
    all_rows = rows(
        layers.stream_land_raw(spark, deliver(tmp_path, records), output_dir)
    )

    expected = run_query(
        odd_dir,
        "SELECT DISTINCT record_id, vin, lower(hex(payload)), processed_at FROM records",
    )
    assert_rows_equal([row[:-1] for row in all_rows], rows(expected))
    assert set(initial_rows) < set(all_rows)
    assert max(row[-1] for row in initial_rows) < min(
        row[-1] for row in set(all_rows) - set(initial_rows)
    )
