"""Tests for running pipeline jobs from the CLI and for querying and exporting their output."""

import inspect
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetframe.cli import build_parser, main
from fleetframe.functions.layout import ACCEL, SIGNAL_NAMES, SPEED
from fleetframe.jobs import JOBS
from fleetframe.sources.warehouse import Warehouse
from tests.compare import get_single_row
from tests.made_up import make_df, make_reading, make_record, write_tables


@pytest.fixture(scope="module")
def flow(spark, tmp_path_factory) -> str:
    """Run the five core jobs on two readings and return the warehouse path."""
    base_dir = tmp_path_factory.mktemp("flow")
    values = dict.fromkeys(SIGNAL_NAMES, 10.0)
    readings = [
        make_reading(second, "A", second, **{**values, "speed_kmh": 10.0 * second})
        for second in (1, 2)
    ]
    data_dir = write_tables(base_dir, sensor_readings=readings)
    streams_dir = str(base_dir / "streams")
    warehouse_dir = str(base_dir / "out")
    for job, source, target in [
        ("produce_frames", data_dir, streams_dir),
        ("stream_summary_upsert", streams_dir, streams_dir),
        ("batch_ingestion", streams_dir, warehouse_dir),
        ("analysis_report", warehouse_dir, warehouse_dir),
        ("monitoring_report", warehouse_dir, warehouse_dir),
    ]:
        assert main(["run", job, "--data", source, "--output", target]) == 0
    return warehouse_dir


@pytest.fixture
def printed(capsys):
    """Return a function that runs a CLI command and parses the printed table into rows, excluding the header."""

    def run_cli(*args):
        assert main(args) == 0
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_cli


def test_each_job_reads_upstream_output(spark, flow):
    statistics = get_single_row(Warehouse(spark, flow).read("reports/overall_stats"))
    assert (
        statistics["total_records"],
        statistics["avg_speed_kmh"],
        statistics["avg_lat"],
    ) == (2, 15.0, 10.0)


def test_tables_and_reports_can_be_listed_and_queried(flow, printed):
    assert ["frames_wide", "2", "10"] in printed("tables", flow)
    statement = "SELECT max(rpm), (SELECT gps_fill_pct FROM reports_fill_rates) FROM frames_wide"
    assert printed("sql", flow, statement) == [["10.0", "100.0"]]


def test_job_reads_exported_table_from_catalog(spark, flow, printed, tmp_path):
    spark.sql(f"CREATE SCHEMA exported LOCATION '{tmp_path / 'catalog'}'")
    for _ in range(2):
        assert printed("export", flow, "exported", "frames_wide") == [
            ["exported.frames_wide", "2", "10"]
        ]
    assert printed("run", "speed_histogram", "--data", "catalog:exported") == [
        ["10", "1"],
        ["20", "1"],
    ]


def test_job_without_output_tables_writes_result_as_report(
    small_fleet_dir, printed, warehouse, output_dir
):
    assert (
        len(
            printed(
                "run",
                "shard_load",
                "--data",
                small_fleet_dir,
                "--output",
                output_dir,
                "--shards",
                "2",
            )
        )
        == 2
    )
    assert warehouse.read("reports/shard_load").count() == 2


def test_threshold_option_is_passed_to_job(spark, tmp_path, printed):
    data_dir = write_tables(
        tmp_path, can_frames=[make_record(1, "A", 0, ACCEL, 5_500, 8_000, 17_800)]
    )
    assert printed("run", "harsh_driving_events", "--data", data_dir) == []
    (event,) = printed(
        "run", "harsh_driving_events", "--data", data_dir, "--threshold", "2.5"
    )
    assert (event[1], event[-1]) == ("brake", "2.5")


def test_stream_applies_format_and_window_duration_options(
    spark, tmp_path, printed, output_dir
):
    records = [
        make_record(1, "A", 0, SPEED, 1_000),
        make_record(2, "A", 299, SPEED, 2_000),
    ]
    make_df(spark, records, "can_frames").write.orc(str(tmp_path / "can_frames.orc"))
    options = [
        "--source-format",
        "orc",
        "--sink-format",
        "orc",
        "--window-minutes",
        "5",
    ]
    (window,) = printed(
        "run",
        "stream_summary_upsert",
        "--data",
        str(tmp_path),
        "--output",
        output_dir,
        *options,
    )
    assert window[1:5] == ["2025-03-09 23:25:00", "SPEED", "2", "15.0"]
    assert list(Path(output_dir).glob("frames_decoded/*/*.orc"))


def test_source_format_accepts_connector_name(spark, printed, output_dir):
    """Use Spark's built-in rate-micro-batch source to simulate a message bus."""
    payload = make_record(0, "A", 0, SPEED, 1_234)[2].hex()
    source_args = [
        "--source-format",
        "rate-micro-batch",
        "--source-options",
        "rowsPerBatch=2",
    ]
    column_args = ["--source-columns", "value", "'A'", f"X'{payload}'"]
    decoded = printed(
        "run",
        "stream_decode_append",
        "--data",
        "unused",
        "--output",
        output_dir,
        *source_args,
        *column_args,
    )
    assert sorted((row[0], row[7]) for row in decoded) == [
        ("0", "12.34"),
        ("1", "12.34"),
    ]


def test_each_sink_uses_its_own_trigger_interval(spark, empty_dir, output_dir):
    interval_args = [
        "--commit-interval",
        "3 seconds",
        "--summary-commit-interval",
        "7 seconds",
    ]
    with (
        mock.patch.object(
            DataStreamWriter,
            "trigger",
            autospec=True,
            side_effect=DataStreamWriter.trigger,
        ) as trigger,
        mock.patch.object(StreamingQuery, "awaitTermination", return_value=True),
    ):
        assert (
            main(
                [
                    "run",
                    "stream_catalog_sinks",
                    "--data",
                    empty_dir,
                    "--output",
                    output_dir,
                    *interval_args,
                ]
            )
            == 0
        )
    assert [call.kwargs["processingTime"] for call in trigger.call_args_list] == [
        "3 seconds",
        "7 seconds",
    ]


def test_missing_input_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert main(["run", "speed_histogram", "--data", str(tmp_path)]) == 1
    assert "wide_history.parquet" in caplog.text
    assert main(["tables", str(tmp_path)]) == 1


def test_option_types_are_inferred_from_job():
    def parse_job_args(job, *options):
        return build_parser().parse_args(
            ["run", job, "--data", "in", "--output", "out", *options]
        )

    assert parse_job_args(
        "incremental_wide_upsert", "--before", "2025-03-10"
    ).before == date(2025, 3, 10)
    assert parse_job_args("fuel_use_model", "--no-retrain").retrain is False
    assert (
        parse_job_args(
            "stream_trip_sessions", "--lateness-seconds", "30"
        ).lateness_seconds
        == 30
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"[`{name}`]" not in readme] == []


def test_every_job_docstring_starts_with_one_line_summary():
    assert [
        name
        for name, job in JOBS.items()
        if not inspect.getdoc(job).partition("\n")[0].endswith(".")
    ] == []
