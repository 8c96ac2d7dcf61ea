"""Tests for the incremental output and monitoring reports of long-running streaming queries."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from fleetframe.functions.layout import BATTERY, RPM, SENSORS, SIGNAL_NAMES, SPEED
from fleetframe.sources.tables import MissingTableError
from fleetframe.sources.warehouse import DECODED_TABLE, SUMMARY_TABLE
from fleetframe.streaming import alerts, chain, live_feed, vehicles, windows
from fleetframe.streaming.arrivals import ArrivalLog
from fleetframe.streaming.records import read_record_stream, from_messages
from fleetframe.streaming.runtime import Streams, StreamSettings
from tests.compare import assert_rows_equal, get_single_row, run_query, rows
from tests.made_up import START_MS, make_df, deliver, frame, make_record, write_table

ORDERED_FILES_SETTINGS = StreamSettings(files_in_order=True, state_partitions=2)


def test_running_streams_process_new_files(tmp_path, warehouse):
    def read_summary():
        return rows(
            warehouse.read(SUMMARY_TABLE).select(
                "sensor_type", "frame_count", "avg_speed_kmh"
            )
        )

    data_dir = deliver(tmp_path, [make_record(1, "A", 0, SPEED, 1_000)])
    with Streams(
        warehouse, StreamSettings(commit_interval="100 milliseconds")
    ) as streams:
        chain.start_chain(streams, read_record_stream(streams, data_dir))
        streams.drain()
        assert read_summary() == [("SPEED", 1, 10.0)]
        deliver(tmp_path, [make_record(2, "A", 86_400, RPM, 4_000)])
        streams.drain()
        deliver(tmp_path, [make_record(3, "B", 59, SPEED, 2_000)])
        streams.drain()
        assert_rows_equal(read_summary(), [("SPEED", 2, 15.0), ("RPM", 1, None)])
        streams.stop()


def test_query_failure_stops_other_queries_and_restores_session_config(
    spark, tmp_path, warehouse
):
    def fail_batch(batch_df, batch_id):
        raise ValueError("a failure made up for the test")

    data_dir = deliver(tmp_path, [make_record(1, "A", 0, SPEED, 1)])
    original_conf = spark.conf.getAll
    live_settings = StreamSettings(commit_interval="1 second", record_progress=True)
    with pytest.raises(StreamingQueryException, match="made up"), Streams(
        warehouse, live_settings
    ) as streams:
        chain.start_chain(streams, read_record_stream(streams, data_dir))
        streams.each_commit(
            read_record_stream(streams, data_dir), "failing", fail_batch
        )
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_decodes_records_from_generic_connector(spark, tmp_path, warehouse):
    schema = "position int, key binary, value binary"
    source_dir = str(tmp_path / "bus")
    make_df(
        spark, [(7, b"A", frame(START_MS, SPEED.can_id, (1_234, 2)))], schema
    ).write.orc(source_dir)
    messages_df = spark.readStream.schema(schema).orc(source_dir)
    with Streams(warehouse) as streams:
        chain.start_decode(
            streams,
            from_messages(messages_df, col("position"), col("key"), col("value")),
        )
    decoded_df = warehouse.read(DECODED_TABLE).filter(
        "processed_at > current_timestamp() - INTERVAL 1 HOUR"
    )
    assert rows(decoded_df.select("record_id", "vin", "speed_kmh")) == [(7, "A", 12.34)]


def wait_until(condition, description: str) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline, f"gave up waiting for {description}"
        time.sleep(0.1)


@contextmanager
def running(spark, job, data_dir, output_dir, **options):
    """Run a streaming job in a background thread, then drain and stop all active queries on exit."""
    settings = StreamSettings("50 milliseconds", state_partitions=2, **options)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, output_dir, settings)
        try:
            yield
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.processAllAvailable()
                    query.stop()
                time.sleep(0.1)
        future.result()


def test_alert_is_written_while_open_and_updated_when_cleared(
    spark, tmp_path, warehouse, output_dir
):
    def ingest_and_read_alerts(*voltage_readings):
        records = [
            make_record(second, "A", second, BATTERY, centivolts, 80)
            for second, centivolts in voltage_readings
        ]
        alerts.stream_low_voltage_alerts(
            spark, deliver(tmp_path, records), output_dir, ORDERED_FILES_SETTINGS
        )
        alerts_df = warehouse.read(alerts.VOLTAGE_ALERT_TABLE)
        return rows(
            alerts_df.selectExpr(
                "unix_seconds(cleared_at) - unix_seconds(opened_at)",
                "samples",
                "min_battery_v",
            )
        )

    assert ingest_and_read_alerts(
        (0, 1_250), (10, 1_170), (20, 1_200), (700, 1_150)
    ) == [(None, 2, 11.7)]
    assert ingest_and_read_alerts((710, 1_210), (2_000, 1_250)) == [(700, 3, 11.5)]


def test_late_frame_merges_two_trip_sessions_into_one(
    spark, tmp_path, warehouse, output_dir
):
    def ingest_and_read_trips(*records):
        windows.stream_trip_sessions(
            spark, deliver(tmp_path, list(records)), output_dir, ORDERED_FILES_SETTINGS
        )
        trips_df = warehouse.read(windows.TRIP_TABLE)
        return rows(
            trips_df.selectExpr(
                "unix_seconds(end_time) - unix_seconds(start_time)",
                "samples",
                "max_speed_kmh",
            )
        )

    assert (
        ingest_and_read_trips(
            *(
                make_record(second, "A", second, SPEED, 1_000)
                for second in (0, 600, 900)
            )
        )
        == []
    )
    late_record = make_record(901, "A", 300, SPEED, 5_000, lag_seconds=600)
    assert ingest_and_read_trips(
        late_record, make_record(902, "B", 5_000, SPEED, 0)
    ) == [(900, 4, 50.0)]


def test_wide_row_is_emitted_on_sixth_sensor_and_not_duplicated_on_resend(
    spark, tmp_path, warehouse, output_dir
):
    def ingest_and_read_wide_rows(sensors, value, lag):
        records = [
            make_record(
                100 * lag + index,
                "A",
                0,
                sensor,
                *[value] * len(sensor.signals),
                lag_seconds=lag,
            )
            for index, sensor in enumerate(sensors)
        ]
        vehicles.stream_align_sensors(
            spark, deliver(tmp_path, records), output_dir, ORDERED_FILES_SETTINGS
        )
        return rows(
            warehouse.read(vehicles.ALIGNED_TABLE).selectExpr(
                "speed_kmh", "unix_millis(completed_at) - ts_ms"
            )
        )

    assert ingest_and_read_wide_rows(SENSORS[:5], 100, lag=1) == []
    assert (
        ingest_and_read_wide_rows(SENSORS[::5], 200, lag=2)
        == ingest_and_read_wide_rows(SENSORS, 50, lag=3)
        == [(1.0, 2_000)]
    )


def test_event_time_job_processes_live_data_after_backfill(
    spark, tmp_path, warehouse, output_dir
):
    def read_closed_windows():
        return rows(warehouse.read(windows.CLOSED_WINDOWS_TABLE).select("frame_count"))

    data_dir = deliver(
        tmp_path, [make_record(2, "A", 700, SPEED, 1), make_record(1, "A", 0, SPEED, 1)]
    )
    assert windows.stream_closed_windows(spark, data_dir, output_dir).count() == 1
    with running(spark, windows.stream_closed_windows, data_dir, output_dir):
        for expected_count, seconds in enumerate(
            ([701, 2_000], [2_001, 2_002, 4_000]), start=2
        ):
            deliver(
                tmp_path,
                [make_record(second, "A", second, SPEED, 1) for second in seconds],
            )
            wait_until(
                lambda expected_count=expected_count: len(read_closed_windows())
                == expected_count,
                "a closed minute",
            )
    assert_rows_equal(read_closed_windows(), [(1,), (2,), (3,)])


def test_live_backlog_spanning_multiple_commits_is_globally_sorted(
    spark, tmp_path, warehouse, output_dir
):
    data_dir = deliver(tmp_path, [make_record(0, "A", 0, SPEED, 1)])
    backlog_dir = tmp_path / "backlog"
    for age_seconds, second in enumerate((100, 2_000, 4_000), start=1):
        path = backlog_dir / f"{second}.parquet"
        write_table(path, "can_frames", [make_record(second, "A", second, SPEED, 1)])
        # The newest frame is in the oldest file, which is read first.
        os.utime(path, (time.time() - age_seconds,) * 2)
    arrival_log = ArrivalLog(warehouse, windows.CLOSED_WINDOWS_JOB, StreamSettings())
    with running(
        spark,
        windows.stream_closed_windows,
        data_dir,
        output_dir,
        max_bytes_per_commit=path.stat().st_size,
    ):
        wait_until(lambda: len(spark.streams.active) == 2, "the live queries")
        backlog_dir.rename(tmp_path / "can_frames.parquet" / "backlog")
        wait_until(
            lambda: len(arrival_log.batch_ids()) > 1
            and not any(arrival_log.waiting(arrival_log.batch_ids())),
            "the backlog",
        )
    assert get_single_row(arrival_log.left_out())["overtaken_frames"] == 0
    assert_rows_equal(
        warehouse.read(windows.CLOSED_WINDOWS_TABLE).select("frame_count"), [(1,)] * 3
    )


def test_dropped_late_and_early_frames_are_counted(
    spark, odd_dir, warehouse, output_dir
):
    windows.stream_closed_windows(spark, odd_dir, output_dir)
    counts_sql = """SELECT count(*) FILTER (processed_at > event_time + INTERVAL 600 SECOND) AS late_frames,
                       count(*) FILTER (processed_at < event_time) AS early_frames, 0::BIGINT AS overtaken_frames
                FROM summarised"""
    assert_rows_equal(
        warehouse.read("reports/frames_left_out"), run_query(odd_dir, counts_sql)
    )


def test_verification_writes_previews_and_quarantines_unreadable_records(
    spark, odd_dir, warehouse, output_dir
):
    metrics = get_single_row(
        chain.stream_verification_report(spark, odd_dir, output_dir)
    )
    assert metrics["summarised_frames"] == metrics["eligible_frames"] > 0
    assert list(dict(rows(warehouse.read("reports/chain_objects")))) == [
        "source",
        DECODED_TABLE,
        SUMMARY_TABLE,
    ]
    assert_rows_equal(
        warehouse.read("reports/chain_newest_frames").select("record_id"),
        run_query(
            odd_dir,
            "SELECT record_id FROM readable ORDER BY ts_ms DESC, record_id DESC LIMIT 5",
        ),
        ordered=True,
    )
    window_starts = rows(warehouse.read("reports/chain_summary").select("window_start"))
    assert (len(window_starts), window_starts) == (
        metrics["summary_rows"],
        sorted(window_starts, reverse=True),
    )
    expected_unreadable = run_query(
        odd_dir, "FROM rejected WHERE reason IN ('null_payload', 'length', 'ts_range')"
    )
    assert_rows_equal(
        warehouse.read(chain.UNREADABLE_TABLE).drop("received_at"), expected_unreadable
    )


def test_verification_error_identifies_missing_table_or_source(
    spark, tmp_path, odd_dir, output_dir
):
    with pytest.raises(
        MissingTableError, match=f"{DECODED_TABLE} or .*{SUMMARY_TABLE}"
    ):
        chain.stream_verification_report(spark, odd_dir, output_dir, catch_up=False)
    with pytest.raises(MissingTableError, match="no record source"):
        chain.stream_verification_report(spark, str(tmp_path / "nowhere"), output_dir)


def test_live_feed_latency_is_under_five_seconds(
    spark, tmp_path, warehouse, output_dir
):
    data_dir = deliver(tmp_path, [make_record(0, "A", 0, SPEED, 1)])
    feed_table = warehouse.table(live_feed.FEED_TABLE)
    with running(spark, live_feed.stream_low_latency_feed, data_dir, output_dir):
        wait_until(lambda: feed_table.has_seen(0), "the first commit")
        for index in range(1, 21):
            deliver(tmp_path, [make_record(index, "A", index, SPEED, 1)])
            time.sleep(0.2)
    latencies = [
        latency
        for (latency,) in rows(
            live_feed.read_delivered_frames(warehouse)
            .filter("record_id > 0")
            .select("latency_ms")
        )
    ]
    assert len(latencies) == 20 and 0 < min(latencies) and max(latencies) < 5_000


def test_summary_interval_is_twice_commit_interval_unless_overridden():
    assert (
        StreamSettings("1 minute 0.5 seconds").summary_interval
        == "2 minute 1.0 seconds"
    )
    assert (
        StreamSettings("10 seconds", summary_commit_interval="1 hour").summary_interval
        == "1 hour"
    )


def test_each_consumer_receives_its_valid_frames_exactly_once(
    spark, odd_dir, warehouse, output_dir
):
    delivered_df = live_feed.stream_low_latency_feed(spark, odd_dir, output_dir)
    expected = run_query(
        odd_dir,
        f"""SELECT if(sensor_type IN ('SPEED', 'ACCEL', 'GPS'), 'assistance', 'alarms') AS consumer,
                   record_id, vin, event_time, sensor_type, {", ".join(SIGNAL_NAMES)}, processed_at FROM valid""",
    )
    assert_rows_equal(
        delivered_df.filter("latency_ms >= 0").select(*expected.column_names), expected
    )
    report_df = warehouse.read("reports/feed_latency").select("consumer", "frames")
    assert_rows_equal(report_df, rows(delivered_df.groupBy("consumer").count()))
