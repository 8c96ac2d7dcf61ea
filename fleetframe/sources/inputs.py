"""Input tables and their declared schemas.

A job's ``data_dir`` is one of:

* a directory containing each input as a Parquet file or directory named ``<name>.parquet``;
* a warehouse, so that a job can read the output of an upstream job;
* for batch jobs, ``catalog:<schema>``, a schema in the session's catalog that holds the inputs or an
  exported warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetframe.functions.layout import NUMERIC_COLUMNS, SIGNAL_NAMES
from fleetframe.sources.compacted import DecodedFiles
from fleetframe.sources.files import Location
from fleetframe.sources.warehouse import (
    DECODED_TABLE,
    RECORDS_TABLE,
    SUMMARY_TABLE,
    WIDE_TABLE,
    Warehouse,
)

CATALOG_PREFIX = "catalog:"
SUMMARY_KEY = ("window_start", "sensor_type")
SUMMARY_MEASURES = ("avg_speed_kmh", "max_speed_kmh", "avg_rpm", "min_fuel_pct")


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_SUMMARY_COLUMNS = (
    "window_start timestamp, window_end timestamp, sensor_type string, frame_count bigint, "
    f"{_columns_ddl(SUMMARY_MEASURES, 'decimal(20,10)')}"
)

SCHEMAS = {
    "can_frames": "record_id bigint, vin string, payload binary, processed_at timestamp",
    "sensor_readings": f"reading_id bigint, vin string, event_time timestamp, {_columns_ddl(SIGNAL_NAMES, 'double')}",
    "frame_extract": f"ts_ms bigint, sensor_type string, {_columns_ddl(NUMERIC_COLUMNS, 'string')}, data_hex string",
    "wide_history": (
        f"ts_ms bigint, event_time timestamp, {_columns_ddl(NUMERIC_COLUMNS, 'double')}, accel_hex string, battery_hex string"
    ),
    "summary_extract": _SUMMARY_COLUMNS,
    "summary_changes": f"change_id bigint, committed_at timestamp, {_SUMMARY_COLUMNS}",
    "can_signals": (
        "signal_name string, can_id int, start_byte int, byte_count int, is_signed boolean, divisor decimal(10,2), "
        "bias decimal(10,2), places int, unit_name string, min_value double, max_value double"
    ),
    "vehicles": "vin string, fleet_id bigint, model_name string, model_year int, tank_litres double",
    "battery_checks": "check_id bigint, vin string, checked_at timestamp, failed boolean",
}

# Maps each input name to the warehouse table read in its place.
_FALLBACK_TABLES = {
    "can_frames": RECORDS_TABLE,
    "frame_extract": DECODED_TABLE,
    "wide_history": WIDE_TABLE,
    "summary_extract": SUMMARY_TABLE,
}


def read_input(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read an input table. Files use the declared schema, or an inferred one if ``declared`` is false."""
    data_dir = str(data_dir)
    warehouse_table = _FALLBACK_TABLES.get(name)
    if data_dir.startswith(CATALOG_PREFIX):
        schema = data_dir.removeprefix(CATALOG_PREFIX)
        is_exported = warehouse_table and spark.catalog.tableExists(
            f"{schema}.{warehouse_table}"
        )
        return spark.table(f"{schema}.{warehouse_table if is_exported else name}")
    warehouse = Warehouse(spark, data_dir)
    if warehouse_table and warehouse.has(warehouse_table):
        return (
            DecodedFiles(warehouse).read()
            if warehouse_table == DECODED_TABLE
            else warehouse.read(warehouse_table)
        )
    reader = spark.read.schema(SCHEMAS[name]) if declared else spark.read
    return reader.parquet((warehouse.root / f"{name}.parquet").path)


def record_location(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> Location:
    """Return the streaming source location: a warehouse's published records, or a data directory's record files."""
    if str(data_dir).startswith(CATALOG_PREFIX):
        raise ValueError(
            "streaming jobs follow a folder; give a table's stream to their start functions instead"
        )
    warehouse = Warehouse(spark, data_dir)
    records_table = warehouse.table(RECORDS_TABLE)
    return (
        records_table.folder()
        if records_table.exists()
        else warehouse.root / f"can_frames.{file_format}"
    )
