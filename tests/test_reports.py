"""Test the side outputs of the analysis, monitoring and status jobs."""

from fleetframe.plans import analysis, ingestion, monitoring, status
from fleetframe.sources.inputs import read_input
from fleetframe.sources.warehouse import SUMMARY_TABLE, WIDE_TABLE
from tests.compare import assert_rows_equal, run_sql_definition, rows
from tests.made_up import write_tables


def get_expected_table_sizes(tables):
    return [
        (WIDE_TABLE, len(tables["wide_history"]), 9),
        (SUMMARY_TABLE, len(tables["summary_extract"]), 8),
    ]


def test_analysis_writes_schema_preview_charts_and_table_sizes(
    spark, odd_rows, odd_dir, warehouse, output_dir
):
    analysis.analysis_report(spark, odd_dir, output_dir)
    chart_jobs = (
        analysis.speed_histogram,
        analysis.summary_rounded,
        analysis.latest_gps_points,
        analysis.rpm_speed_points,
    )
    for job in chart_jobs:
        assert_rows_equal(
            warehouse.report(job.__name__).read(),
            run_sql_definition(job, odd_dir),
            ordered=True,
        )
    assert (
        rows(warehouse.read("reports/wide_schema"))
        == read_input(spark, odd_dir, "wide_history").dtypes
    )
    assert warehouse.read("reports/wide_preview").count() == analysis.PREVIEW_ROWS
    assert_rows_equal(
        warehouse.read("reports/analysed_tables"), get_expected_table_sizes(odd_rows)
    )


def test_monitoring_writes_profile_throughput_summary_and_table_sizes(
    spark, odd_rows, odd_dir, warehouse, output_dir
):
    monitoring.monitoring_report(spark, odd_dir, output_dir)
    for job in (monitoring.metric_profile, monitoring.throughput_estimate):
        assert_rows_equal(
            warehouse.report(job.__name__).read(), run_sql_definition(job, odd_dir)
        )
    summary = run_sql_definition(ingestion.load_summary_table, odd_dir)
    sorted_summary = summary.sort_by(
        [("window_start", "descending"), ("sensor_type", "ascending")]
    )
    assert_rows_equal(
        warehouse.read("reports/summary_full"), sorted_summary, ordered=True
    )
    assert_rows_equal(
        warehouse.read("reports/monitored_tables"), get_expected_table_sizes(odd_rows)
    )


def test_table_status_continues_after_unreadable_table(
    spark, tmp_path, odd_rows, caplog
):
    data_dir = write_tables(tmp_path, wide_history=odd_rows["wide_history"][:3])
    (tmp_path / "can_frames.parquet").write_text("damage made up for the test")
    (tmp_path / "frame_extract.parquet").unlink()
    assert rows(status.table_status(spark, data_dir)) == [
        ("can_frames", None, None),
        ("frame_extract", None, None),
        ("wide_history", 3, 9),
        ("summary_extract", 0, 8),
    ]
    assert "table frame_extract cannot be read" in caplog.text
