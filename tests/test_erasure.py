"""Tests that erasure leaves the archive as if unlisted vehicles had never sent data. All vehicles are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetframe.functions.layout import BATTERY, FUEL, RPM, SPEED
from fleetframe.plans.erasure import Archive, erase_vehicle_data
from fleetframe.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, get_single_row, rows
from tests.failures import stop_before_publishing
from tests.made_up import START_MS, make_df, ms_to_datetime, make_record, write_tables

RETAINED_RECORDS = [
    make_record(1, "A", 0, SPEED, 1_000),
    make_record(2, "B", 59.999, SPEED, 3_000),
    make_record(3, None, 2, SPEED, 2_000),
    make_record(4, "A", 120, FUEL, 255),
]
ERASED_RECORDS = [
    *[make_record(5, "a", 3, SPEED, 9_000)] * 2,
    make_record(6, "A ", 4, RPM, 4_000),
    make_record(7, "", 120, BATTERY, 1_200, 50),
    (8, "GONE", b"cut", ms_to_datetime(START_MS)),
]
REPORT_COLUMNS = (
    "sensor_type",
    "erased_frames",
    "frame_count",
    "avg_speed_kmh",
    "max_speed_kmh",
    "avg_rpm",
)
EXPECTED_ROWS = [("SPEED", 2, 3, 20.0, 30.0, None), ("RPM", 1, 0, None, None, None)]


def write_fleet_tables(directory, *listed_vins):
    return write_tables(
        directory,
        can_frames=RETAINED_RECORDS + ERASED_RECORDS,
        vehicles=[(vin, 1, "Van", 2020, 50.0) for vin in listed_vins],
    )


def assert_archive_matches_rebuild(warehouse, records):
    rebuilt_archive = Archive.of(Warehouse(warehouse.spark))
    rebuilt_archive.store_missing(make_df(warehouse.spark, records, "can_frames"))
    for table, expected in zip(Archive.of(warehouse), rebuilt_archive, strict=True):
        assert_rows_equal(table.read(), expected.read())


def find_files_with_vin(directory, vin):
    columns_by_path = {
        path: pq.ParquetFile(path).read().to_pydict()
        for path in Path(directory).rglob("*.parquet")
    }
    return [
        path
        for path, columns in columns_by_path.items()
        if vin in columns.get("vin", [])
    ]


def test_first_run_leaves_no_erased_records_on_disk(
    spark, tmp_path, output_dir, warehouse
):
    assert_rows_equal(
        erase_vehicle_data(
            spark, write_fleet_tables(tmp_path, "A", "B"), output_dir
        ).select(*REPORT_COLUMNS),
        EXPECTED_ROWS,
    )
    assert_archive_matches_rebuild(warehouse, RETAINED_RECORDS)
    assert find_files_with_vin(output_dir, "A") and not any(
        find_files_with_vin(output_dir, vin) for _, vin, *_ in ERASED_RECORDS
    )
    assert rows(warehouse.read("reports/erasure_purge_list")) == []
    assert list(get_single_row(warehouse.read("reports/erasure")).values()) == [
        9,
        8,
        3,
        4,
        4,
        2,
    ]


def test_rerun_does_not_rewrite_archive(spark, tmp_path, output_dir, warehouse):
    for _ in range(2):
        assert_rows_equal(
            erase_vehicle_data(
                spark, write_fleet_tables(tmp_path, "A", "B"), output_dir
            ).select(*REPORT_COLUMNS),
            EXPECTED_ROWS,
        )
        assert [table.version() for table in Archive.of(warehouse)] == [1, 1, 1]


@pytest.mark.parametrize(
    "step",
    ["losses/version=0", "frames/version=1", "summary/version=1", "records/version=1"],
)
def test_rerun_completes_interrupted_erasure(
    spark, tmp_path, output_dir, warehouse, step
):
    data_dir = write_fleet_tables(tmp_path, "A", "B")
    with stop_before_publishing(step):
        erase_vehicle_data(spark, data_dir, output_dir)
    assert all(table.read().count() for table in Archive.of(warehouse))
    assert_rows_equal(
        erase_vehicle_data(spark, data_dir, output_dir).select(*REPORT_COLUMNS),
        EXPECTED_ROWS,
    )
    assert_archive_matches_rebuild(warehouse, RETAINED_RECORDS)


def test_subsequent_erasure_reports_superseded_files_in_purge_list(
    spark, tmp_path, output_dir, warehouse
):
    erase_vehicle_data(
        spark, write_fleet_tables(tmp_path / "earlier", "A", "B"), output_dir
    )
    result_df = erase_vehicle_data(
        spark, write_fleet_tables(tmp_path / "later", "A"), output_dir
    )
    assert_rows_equal(
        result_df.select(*REPORT_COLUMNS),
        [("SPEED", 3, 2, 15.0, 20.0, None), EXPECTED_ROWS[1]],
    )
    assert_archive_matches_rebuild(
        warehouse, [row for row in RETAINED_RECORDS if row[1] != "B"]
    )
    purge_dirs = [
        path for (path,) in rows(warehouse.read("reports/erasure_purge_list"))
    ]
    stale_files = find_files_with_vin(output_dir, "B")
    assert stale_files and all(
        any(path.is_relative_to(directory) for directory in purge_dirs)
        for path in stale_files
    )
