"""Tests that catalog tables return their latest committed rows when read by name."""

from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fleetframe.functions.layout import RPM, SPEED
from fleetframe.sources.catalog import CatalogTable, create_schema
from fleetframe.streaming.catalog_sinks import (
    DECODED_NAME,
    SUMMARY_NAME,
    stream_catalog_sinks,
)
from fleetframe.streaming.runtime import CannotResumeError
from tests.compare import assert_rows_equal, rows
from tests.failures import delete_last_checkpoint_commits
from tests.made_up import deliver, make_record


@pytest.fixture
def schema(spark, tmp_path) -> str:
    name = f"schema_{uuid4().hex}"
    create_schema(spark, name, str(tmp_path / "it's a catalog"))
    return name


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_second_run_appends_frames_and_upserts_summary(
    spark, tmp_path, output_dir, schema, table_format
):
    options = {"table_format": table_format, "schema": schema}
    stream_catalog_sinks(
        spark,
        deliver(
            tmp_path,
            [make_record(1, "A", 0, SPEED, 1_000), make_record(2, "A", 0, RPM, 4)],
        ),
        output_dir,
        **options,
    )
    delete_last_checkpoint_commits(output_dir)
    stream_catalog_sinks(
        spark,
        deliver(tmp_path, [make_record(3, "A", 1, SPEED, 2_000)]),
        output_dir,
        **options,
    )

    reader_session = spark.newSession()
    decoded_df, summary_df = (
        reader_session.table(f"{schema}.{name}")
        for name in (DECODED_NAME, SUMMARY_NAME)
    )
    assert_rows_equal(decoded_df.select("record_id"), [(1,), (2,), (3,)])
    assert_rows_equal(
        summary_df.select("sensor_type", "frame_count", "avg_speed_kmh"),
        [("SPEED", 2, 15.0), ("RPM", 1, None)],
    )
    assert all(
        path.endswith(table_format)
        for path in decoded_df.inputFiles() + summary_df.inputFiles()
    )
    with pytest.raises(CannotResumeError, match="no checkpoint"):
        stream_catalog_sinks(spark, str(tmp_path), str(tmp_path / "other"), **options)


def test_failed_write_leaves_table_unchanged(spark, schema):
    initial_df = spark.range(1).selectExpr("id AS key")
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "IF(id < 7, id, raise_error('lost')) AS key"
    )
    append_table = CatalogTable(spark, schema, "appended").create(
        initial_df.schema, for_appending=True
    )
    overwrite_table = CatalogTable(spark, schema, "replaced")
    append_table.add_commit(initial_df, 0)
    overwrite_table.replace(initial_df)
    for table, write in (
        (append_table, lambda: append_table.add_commit(failing_df, 1)),
        (overwrite_table, lambda: overwrite_table.replace(failing_df)),
    ):
        with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
            write()
        assert rows(table.read().select("key")) == [(0,)]
    with pytest.raises(ValueError, match="other columns"):
        overwrite_table.replace(spark.range(1))
