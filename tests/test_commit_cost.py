"""Tests that per-commit I/O scales with micro-batch size rather than table size."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import input_file_name, timestamp_millis

from fleetframe.functions.layout import GPS, RPM, SENSORS, SPEED
from fleetframe.plans import incremental
from fleetframe.sources.files import Location
from fleetframe.streaming import alerts, arrivals, vehicles
from fleetframe.streaming.hourly_index import HourlyIndex
from fleetframe.streaming.layers import LANDED_TABLE, stream_land_raw
from fleetframe.streaming.progress import commit_metrics
from fleetframe.streaming.runtime import Streams, StreamSettings
from tests.compare import assert_rows_equal, run_sql_definition, rows
from tests.made_up import START_MS, deliver, make_record

SINGLE_PARTITION_SETTINGS = StreamSettings(state_partitions=1)


def test_io_per_commit_stays_bounded_with_late_duplicates_in_every_batch(
    spark, tmp_path, output_dir
):
    def make_batch_records(batch_id):
        return [
            make_record(
                10 * batch_id + offset, "A", 1_800 * batch_id + offset, SPEED, 1
            )
            for offset in range(10)
        ]

    num_commits, lookup_costs, listings = 50, [], []
    for batch_id in range(num_commits):
        deliver(
            tmp_path,
            make_batch_records(batch_id) + make_batch_records(batch_id // 2)[:2],
        )
    original_earlier_near = HourlyIndex.earlier_near
    original_names = Location.names

    def spy_on_lookup(*args):
        matches_df = original_earlier_near(*args)
        lookup_costs.append((len(matches_df.inputFiles()), len(matches_df.collect())))
        return matches_df

    def spy_on_listing(location):
        listings.append(original_names(location))
        return listings[-1]

    with (
        mock.patch.object(HourlyIndex, "earlier_near", spy_on_lookup),
        mock.patch.object(Location, "names", spy_on_listing),
    ):
        landed_df = stream_land_raw(
            spark, str(tmp_path), output_dir, StreamSettings(max_bytes_per_commit=1)
        )
    assert landed_df.count() == 10 * num_commits
    assert len(list(Path(output_dir, LANDED_TABLE).glob("*/commit=*"))) == num_commits
    files_read, rows_read = zip(*lookup_costs, strict=True)
    assert (
        max(files_read) <= 3 and max(rows_read) <= 10 and max(map(len, listings)) <= 2
    )


@pytest.mark.parametrize(("state_partitions", "waves"), [(1, 3), (2, 2)])
def test_backlog_is_split_into_batches_within_task_row_limit(
    spark, warehouse, state_partitions, waves
):
    num_rows = 2_400_000
    job = replace(vehicles.ALIGNMENT_JOB, frames=lambda df: df, condense=lambda df: df)
    timestamps_df = spark.range(START_MS, START_MS + num_rows).toDF("ts_ms")
    arrival_log = arrivals.ArrivalLog(
        warehouse, job, StreamSettings(state_partitions=state_partitions)
    )
    arrival_log.file(
        timestamps_df.withColumns(
            dict.fromkeys(["event_time", "processed_at"], timestamp_millis("ts_ms"))
        ),
        0,
    )

    logged_df = spark.read.parquet(
        (warehouse.root / "arrivals").path,
        recursiveFileLookup=True,
        pathGlobFilter="part-*",
    )
    rows_per_file = [
        row_count for _, row_count in rows(logged_df.groupBy(input_file_name()).count())
    ]
    assert (
        len(list(arrival_log.waiting([0]))),
        len(rows_per_file),
        sum(rows_per_file),
    ) == (waves, waves * state_partitions, num_rows)
    assert max(rows_per_file) <= 1_000_000


def test_sensors_split_across_batches_align_into_one_wide_row(
    spark, tmp_path, warehouse, output_dir
):
    records = [
        make_record(
            10 * second + index,
            "A",
            second,
            sensor,
            *[second] * len(sensor.signals),
            lag_seconds=20 * index,
        )
        for second in range(100)
        for index, sensor in enumerate(SENSORS)
    ]
    data_dir = deliver(tmp_path, records)
    with mock.patch.object(arrivals, "FRAMES_PER_TASK", 250):
        wide_df = vehicles.stream_align_sensors(
            spark,
            data_dir,
            output_dir,
            replace(SINGLE_PARTITION_SETTINGS, record_progress=True),
        )
    assert wide_df.count() == 100
    assert_rows_equal(
        wide_df, run_sql_definition(vehicles.stream_align_sensors, data_dir)
    )
    batch_sizes = [
        row.input_rows
        for row in commit_metrics(warehouse)
        .filter("stream NOT LIKE '%arrivals'")
        .collect()
    ]
    assert sum(batch_sizes) == len(records) and max(batch_sizes) <= 250


def test_table_is_compacted_only_after_doubling_in_size(spark, warehouse):
    def make_keys_df(start, end):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "xxhash64(id) AS key"
        )

    table = warehouse.table("keys").replace(make_keys_df(0, 5_000), ["key"])
    streams = Streams(warehouse, StreamSettings(compact_every=1))
    for batch_id, (batch_df, expected_superseded_count) in enumerate(
        [(make_keys_df(0, 100), 0), (make_keys_df(0, 5_000), 1)], start=1
    ):
        table.commit(batch_df, batch_id)
        streams.compact_if_due(table, batch_id)
        assert len(table.superseded_folders()) == expected_superseded_count


def test_writes_baselines_only_for_vehicles_in_batch(
    spark, tmp_path, warehouse, output_dir
):
    for records in ([(1, "A", 0), (2, "B", 0), (3, "B", 1_000)], [(4, "C", 2_000)]):
        alerts.stream_rpm_anomalies(
            spark,
            deliver(tmp_path, [make_record(*fields, RPM, 4) for fields in records]),
            output_dir,
            SINGLE_PARTITION_SETTINGS,
        )
    state_table = warehouse.table(f"carries/{alerts.RPM_ANOMALY_TABLE}")
    sample_count_exprs = ("vin", "array_size(samples)")
    assert rows(
        state_table.read_commit(state_table.last_commit()).selectExpr(
            *sample_count_exprs
        )
    ) == [("B", 2)]
    assert_rows_equal(
        state_table.read().selectExpr(*sample_count_exprs), [("A", 1), ("B", 2)]
    )


def test_gps_fix_stays_in_state_only_while_it_can_match_braking_event(
    spark, tmp_path, warehouse, output_dir
):
    gps_fixes = [
        make_record(record_id, *fields, GPS, 1, 1)
        for record_id, fields in enumerate(
            [("A", 0), ("B", 0.001), ("C", 10.001), ("D", 999)]
        )
    ]
    alerts.stream_braking_locations(
        spark, deliver(tmp_path, gps_fixes), output_dir, SINGLE_PARTITION_SETTINGS
    )
    state_table = warehouse.table(f"carries/{alerts.BRAKING_TABLE}")
    assert_rows_equal(
        state_table.read_commit(state_table.last_commit()).select("vin"),
        [("B",), ("C",)],
    )


def test_reloading_date_writes_only_new_arrivals(
    spark, tmp_path, warehouse, output_dir
):
    table = warehouse.table(incremental.INCREMENTAL_TABLE)
    rows_written = []
    for records in (
        [make_record(1, "A", 0, SPEED, 100), make_record(2, "B", 0, SPEED, 200)],
        [make_record(3, "A", 0, RPM, 4, lag_seconds=9)],
        [],
    ):
        wide_df = incremental.incremental_wide_upsert(
            spark, deliver(tmp_path, records), output_dir
        )
        rows_written.append(table.read_commit(table.last_commit()).count())
    assert rows_written == [2, 1, 0]
    assert_rows_equal(
        wide_df.select("vin", "speed_kmh", "rpm"), [("A", 1.0, 1.0), ("B", 2.0, None)]
    )
