"""Tests for jobs that write tables, covering output, reports, failure recovery and idempotency."""

import re
from datetime import date
from unittest import mock

from pyspark.sql.functions import input_file_name

from fleetframe.functions.layout import MAX_TS_MS, RPM, SPEED
from fleetframe.operators.frames import DECODED_COLUMNS
from fleetframe.plans import (
    alignment,
    compaction,
    decoding,
    incremental,
    ingestion,
    quality,
    summaries,
)
from fleetframe.plans.end_to_end import end_to_end_run
from fleetframe.sources.compacted import HISTORY_TABLE
from fleetframe.sources.inputs import read_input
from fleetframe.sources.warehouse import (
    DECODED_TABLE,
    RECORDS_TABLE,
    SUMMARY_TABLE,
    WIDE_TABLE,
)
from fleetframe.streaming.chain import stream_decode_append
from tests.compare import (
    assert_rows_equal,
    run_sql_definition,
    get_single_row,
    run_query,
    rows,
)
from tests.failures import stop_before_publishing
from tests.made_up import deliver, make_record, write_tables
from tests.physical import plan_of

SECONDS_PER_DAY = 86_400


def test_batch_ingestion_is_idempotent_and_reports_row_counts(
    spark, odd_rows, odd_dir, warehouse, output_dir
):
    expected_wide = run_sql_definition(ingestion.batch_ingestion, odd_dir)
    expected_summary = run_sql_definition(ingestion.load_summary_table, odd_dir)
    invalid_timestamp_rows = [
        row
        for row in odd_rows["frame_extract"]
        if row[0] is None or not 0 <= row[0] <= MAX_TS_MS
    ]
    for _ in range(2):
        ingestion.batch_ingestion(spark, odd_dir, output_dir)
    assert_rows_equal(warehouse.read(WIDE_TABLE), expected_wide)
    assert_rows_equal(warehouse.read(SUMMARY_TABLE), expected_summary)
    assert_rows_equal(
        warehouse.read(ingestion.EXTRACT_QUARANTINE_TABLE), invalid_timestamp_rows
    )
    assert get_single_row(warehouse.read("reports/ingestion")) == {
        "frames_fetched": len(odd_rows["frame_extract"]),
        "frames_set_aside": len(invalid_timestamp_rows),
        "wide_rows_written": expected_wide.num_rows,
        "summary_rows_fetched": expected_summary.num_rows,
        "summary_rows_written": expected_summary.num_rows,
    }


def test_summary_load_overwrites_existing_rows(
    spark, odd_dir, small_fleet_dir, warehouse, output_dir
):
    ingestion.load_summary_table(spark, small_fleet_dir, output_dir)
    expected = run_sql_definition(ingestion.load_summary_table, odd_dir)
    assert_rows_equal(
        ingestion.load_summary_table(spark, odd_dir, output_dir), expected
    )
    assert rows(warehouse.read("reports/summary_load")) == [(expected.num_rows,)]
    expected_latest = expected.sort_by(
        [("window_start", "descending"), ("sensor_type", "ascending")]
    )[:10]
    assert_rows_equal(
        warehouse.read("reports/summary_newest"), expected_latest, ordered=True
    )


def test_wide_table_can_be_filtered_to_complete_rows(
    spark, odd_dir, warehouse, output_dir
):
    alignment.align_by_key(spark, odd_dir, output_dir, complete_only=True)
    complete_rows = [
        row
        for row in rows(run_sql_definition(alignment.align_by_key, odd_dir))
        if row[-1] == 6
    ]
    assert complete_rows
    assert_rows_equal(warehouse.read(WIDE_TABLE), complete_rows)


def test_union_of_valid_and_quarantined_records_equals_input(
    spark, odd_dir, warehouse, output_dir
):
    quality.frame_quarantine(spark, odd_dir, output_dir)
    combined_df = warehouse.read(quality.VALID_TABLE).union(
        warehouse.read(quality.QUARANTINE_TABLE).drop("reason")
    )
    assert_rows_equal(combined_df, run_query(odd_dir, "FROM records"))
    expected_reason_counts = run_query(
        odd_dir, "SELECT reason, count(*) AS records FROM rejected GROUP BY reason"
    )
    assert_rows_equal(
        warehouse.read("reports/quarantine_reasons"), expected_reason_counts
    )


def test_upsert_fills_missing_signals_without_overwriting_newer_frames(
    spark, tmp_path, output_dir
):
    records = [
        make_record(5, "A", 0, SPEED, 5_000),
        make_record(4, "A", 0, SPEED, 4_000, lag_seconds=SECONDS_PER_DAY),
        make_record(6, "A", 0, RPM, 8_000, lag_seconds=2 * SECONDS_PER_DAY),
    ]
    data_dir = write_tables(tmp_path, can_frames=records)

    def run_upsert(before=None):
        wide_df = incremental.incremental_wide_upsert(
            spark, data_dir, output_dir, before
        )
        return rows(
            wide_df.selectExpr("speed_kmh", "rpm", "day(first_load)", "day(last_load)")
        )

    assert run_upsert(before=date(2025, 3, 10)) == [(50.0, None, 9, 9)]
    assert run_upsert(before=date(2025, 3, 11)) == [(50.0, None, 9, 10)]
    assert run_upsert() == run_upsert() == [(50.0, 2_000.0, 9, 11)]


def test_incremental_load_resumes_from_last_committed_date(
    spark, odd_dir, warehouse, output_dir
):
    job = incremental.incremental_wide_upsert
    table = warehouse.table(incremental.INCREMENTAL_TABLE)
    epoch_days = run_query(
        odd_dir,
        "SELECT DISTINCT processed_at::DATE - DATE '1970-01-01' AS day FROM sent ORDER BY day",
    )
    commit_ids = [
        day * incremental.COMMITS_PER_DATE for day in epoch_days["day"].to_pylist()
    ]
    with stop_before_publishing(f"commit={commit_ids[3]}"):
        job(spark, odd_dir, output_dir)
    assert table.commits() == commit_ids[:3]
    assert_rows_equal(job(spark, odd_dir, output_dir), run_sql_definition(job, odd_dir))
    assert table.commits() == sorted([*commit_ids, commit_ids[2] + 1])


def test_interrupted_compaction_preserves_change_log_and_retry_is_idempotent(
    spark, odd_rows, odd_dir, warehouse, output_dir
):
    change_log = warehouse.table(summaries.CHANGE_LOG_TABLE)
    change_count = len(odd_rows["summary_changes"])
    expected = run_sql_definition(summaries.compact_summary_changes, odd_dir).select(
        ["change_id", "versions"]
    )
    with stop_before_publishing(f"{summaries.CHANGE_LOG_TABLE}/version=1"):
        summaries.compact_summary_changes(spark, odd_dir, output_dir)
    assert_rows_equal(
        change_log.read().drop("versions"), run_query(odd_dir, "FROM summary_changes")
    )
    for rows_before in (change_count, expected.num_rows):
        assert summaries.compact_change_log(change_log) == {
            "rows_before": rows_before,
            "rows_after": expected.num_rows,
        }
        assert_rows_equal(change_log.read().select("change_id", "versions"), expected)


def test_interrupted_compaction_preserves_rows_and_retry_reduces_file_count(
    spark, fleet_dir, warehouse, output_dir
):
    expected = run_sql_definition(decoding.decode_frames, fleet_dir)
    with stop_before_publishing(f"{HISTORY_TABLE}/version=1"):
        compaction.compact_decoded_table(spark, fleet_dir, output_dir)
    assert_rows_equal(warehouse.read(HISTORY_TABLE).select(*DECODED_COLUMNS), expected)

    compaction.compact_decoded_table(spark, fleet_dir, output_dir)
    history_df = warehouse.read(HISTORY_TABLE)
    report = get_single_row(warehouse.read("reports/decoded_compaction"))
    assert_rows_equal(history_df.select(*DECODED_COLUMNS), expected)
    assert report["rows_before"] == report["rows_after"] == expected.num_rows
    assert (
        len(history_df.inputFiles())
        == report["files_after"]
        < report["files_before"] / 2
    )


def test_compaction_task_count_scales_with_input_in_every_step(
    spark, tmp_path, warehouse, output_dir
):
    records = [
        make_record(index, "A", index / 10, SPEED, 100) for index in range(9_000)
    ]
    data_dir = write_tables(tmp_path, can_frames=records + records[::10])
    with mock.patch.object(compaction, "ROWS_PER_TASK", 500):
        stats_df = compaction.compact_decoded_table(spark, data_dir, output_dir)
    history_table = warehouse.table(HISTORY_TABLE)
    for version_dir in (
        *history_table.superseded_folders(),
        history_table.folder().path,
    ):
        rows_per_file = [
            row_count
            for _, row_count in rows(
                spark.read.parquet(version_dir).groupBy(input_file_name()).count()
            )
        ]
        # Range partition boundaries are estimated by sampling, so allow some skew.
        assert sum(rows_per_file) == 9_900 and max(rows_per_file) < 750
    assert re.findall(
        r"Exchange hashpartitioning\(.*record_id#\w+, (\d+)\)", plan_of(stats_df)
    ) == ["20"]
    assert rows(stats_df.select("row_count", "distinct_records")) == [(9_900, 9_000)]
    assert rows(warehouse.read("reports/decoded_compaction")) == [
        (40, 20, 9_900, 9_900)
    ]


def test_decode_stream_output_is_compacted_by_event_date(
    spark, tmp_path, warehouse, output_dir
):
    for day in range(3):
        data_dir = deliver(
            tmp_path,
            [make_record(day, "A", 0, SPEED, 100, lag_seconds=day * SECONDS_PER_DAY)],
        )
    stream_decode_append(spark, data_dir, output_dir)
    stats_df = compaction.compact_decoded_table(spark, "unused", output_dir)
    assert rows(stats_df.select("event_date", "row_count")) == [(date(2025, 3, 9), 3)]
    assert rows(warehouse.read("reports/decoded_compaction")) == [(3, 1, 3, 3)]

    stream_decode_append(
        spark, deliver(tmp_path, [make_record(3, "A", 0, SPEED, 100)]), output_dir
    )
    with stop_before_publishing(f"warehouse/{HISTORY_TABLE}/version=0/commit=1"):
        compaction.compact_decoded_table(spark, "unused", output_dir)
    decoded_df = read_input(spark, output_dir, "frame_extract")
    assert (decoded_df.count(), len(decoded_df.inputFiles())) == (4, 2)
    assert rows(
        compaction.compact_decoded_table(spark, "unused", output_dir).select(
            "row_count"
        )
    ) == [(4,)]
    assert rows(warehouse.read("reports/decoded_compaction")) == [(1, 1, 1, 1)]
    assert read_input(spark, output_dir, "frame_extract").count() == 4


def test_end_to_end_run_writes_no_duplicates_after_failure_at_any_stage(
    spark, odd_dir, warehouse, output_dir
):
    first_commits = [
        f"{name}/version=0/commit" for name in (RECORDS_TABLE, SUMMARY_TABLE)
    ]
    for stage in (*first_commits, WIDE_TABLE, "reports/fill_rates"):
        with stop_before_publishing(stage):
            end_to_end_run(spark, odd_dir, output_dir)
    expected_daily = run_sql_definition(end_to_end_run, odd_dir)
    assert_rows_equal(end_to_end_run(spark, odd_dir, output_dir), expected_daily)

    decoded_df = warehouse.read(DECODED_TABLE)
    producer_report = get_single_row(warehouse.read("reports/produced"))
    assert (
        decoded_df.count()
        == warehouse.read(RECORDS_TABLE).count()
        == producer_report["frames"]
    )
    summarised_count = decoded_df.filter(
        "sensor_type IN ('SPEED', 'RPM', 'FUEL')"
    ).count()
    assert rows(warehouse.read(SUMMARY_TABLE).selectExpr("sum(frame_count)")) == [
        (summarised_count,)
    ]
    for report_name in ("overall_stats", "fill_rates"):
        assert get_single_row(warehouse.read(f"reports/{report_name}"))[
            "total_records"
        ] == sum(expected_daily["wide_rows"].to_pylist())
