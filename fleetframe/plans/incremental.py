"""Incremental upserts into the wide table, with one load per arrival date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    expr,
    lit,
    max_by,
    octet_length,
    timestamp_micros,
    unix_date,
)

from fleetframe.functions.clock import DAY, utc_date
from fleetframe.functions.layout import SENSORS, Sensor
from fleetframe.operators import align
from fleetframe.operators.frames import vehicle_frames
from fleetframe.operators.lookup import BROADCAST_LIMIT_BYTES
from fleetframe.sources.inputs import read_input
from fleetframe.sources.scratch import materialise
from fleetframe.sources.tables import COMMIT, MAX_LISTED_DATES, Table
from fleetframe.sources.warehouse import Warehouse

INCREMENTAL_TABLE = "frames_wide_incremental"
COMMITS_PER_DATE = 100_000  # commit id = arrival epoch day * COMMITS_PER_DATE + previous loads of that date

_KEY = ("vin", "ts_ms")
_KEY_OVERHEAD_BYTES = 40


def _record_id_column(sensor: Sensor) -> str:
    """Return the name of the sensor's record id column, which later loads use to pick the newer data word."""
    return f"{sensor.name.lower()}_record_id"


def _as_wide_rows(frames: DataFrame) -> DataFrame:
    """Convert each frame to a sparse wide row with only its own sensor's columns populated."""
    columns = [
        date_from_unix_date("load").alias(name) for name in ("first_load", "last_load")
    ]
    for sensor in SENSORS:
        columns.append(align.when_sensor(sensor, "data").alias(sensor.data_column))
        columns.append(
            align.when_sensor(sensor, "record_id").alias(_record_id_column(sensor))
        )
    return frames.select(
        "load", utc_date("timestamp_millis(ts_ms)").alias("event_date"), *_KEY, *columns
    )


def _merged_columns() -> list[Column]:
    """Build the aggregates that merge a key's incoming and stored rows.

    ``differs`` is true if the result differs from merging the stored rows alone.
    """
    aggs = {
        "first_load": "min",
        "last_load": "max",
        **{_record_id_column(sensor): "max" for sensor in SENSORS},
    }
    is_unchanged = (
        f"{agg}({name}) <=> {agg}({name}) FILTER (WHERE {COMMIT} IS NOT NULL)"
        for name, agg in aggs.items()
    )
    return [
        *(expr(f"{agg}({name}) AS {name}") for name, agg in aggs.items()),
        *(
            max_by(sensor.data_column, _record_id_column(sensor)).alias(
                sensor.data_column
            )
            for sensor in SENSORS
        ),
        expr(f"NOT ({' AND '.join(is_unchanged)}) AS differs"),
    ]


def _read_merge_candidates(table: Table, incoming: DataFrame, load: Row) -> DataFrame:
    """Read the stored rows a load may update: all rows for its date, plus rows with matching keys on other dates."""
    stored = table.history(load.event_dates)
    is_load_date = unix_date("event_date") == load.load
    late_keys = incoming.filter(~is_load_date).select(*_KEY)
    if load.late_bytes <= BROADCAST_LIMIT_BYTES:
        late_keys = broadcast(late_keys)
    return stored.filter(is_load_date).unionByName(
        stored.filter(~is_load_date).join(late_keys, list(_KEY), "left_semi")
    )


def _merge_load(table: Table, incoming: DataFrame, load: Row) -> None:
    """Upsert the new and changed rows for one arrival date. The commit marks that date as loaded."""
    # The merge is idempotent, so superseded row versions do not need to be filtered out first.
    versions = incoming.unionByName(
        _read_merge_candidates(table, incoming, load), allowMissingColumns=True
    )
    merged = versions.groupBy("event_date", *_KEY).agg(*_merged_columns())
    base_id = load.load * COMMITS_PER_DATE
    last_id = table.last_commit()
    table.commit(
        merged.filter("differs"),
        base_id if last_id is None else max(base_id, last_id + 1),
    )


def _start_of_day(epoch_day: int) -> Column:
    return timestamp_micros(lit(epoch_day * DAY))


def _plan_loads(arrivals: DataFrame) -> list[Row]:
    """Return one row per ``load``, ordered by arrival date.

    ``event_dates`` lists the affected partitions, or is null if there are more than ``MAX_LISTED_DATES``.
    ``late_bytes`` estimates the size of the keys whose event date differs from the arrival date.
    """
    key_bytes = F.sum(octet_length("vin") + _KEY_OVERHEAD_BYTES).alias("key_bytes")
    # The number of (arrival date, event date) pairs is bounded by the date range, not by the data volume.
    loads = arrivals.groupBy("load", "event_date").agg(key_bytes).groupBy("load")
    event_dates = expr(
        f"IF(count(*) <= {MAX_LISTED_DATES}, collect_list(string(event_date)), NULL) AS event_dates"
    )
    late_bytes = expr(
        "sum(IF(unix_date(event_date) = load, 0, key_bytes)) AS late_bytes"
    )
    return sorted(loads.agg(event_dates, late_bytes).collect())


def load_arrival_dates(
    records: DataFrame, table: Table, before: date | None = None
) -> DataFrame:
    """Load arrival dates in order, up to but excluding ``before``, and return the table's rows.

    Resumes from the last loaded date, since more records may have arrived for it.
    """
    if (last_id := table.last_commit()) is not None:
        records = records.filter(
            col("processed_at") >= _start_of_day(last_id // COMMITS_PER_DATE)
        )
    if before is not None:
        records = records.filter(
            col("processed_at") < _start_of_day((before - date(1970, 1, 1)).days)
        )
    frames = vehicle_frames(records).select(
        unix_date(utc_date("processed_at")).alias("load"),
        *_KEY,
        "can_id",
        "record_id",
        "data",
    )
    # Partition the frames by arrival date in one pass so that each load scans only its own partition.
    arrivals = _as_wide_rows(materialise(frames, "arrivals", partition_by=["load"]))
    table.create(arrivals.drop("load").schema, key=_KEY, partition_by=["event_date"])
    for load in _plan_loads(arrivals):
        _merge_load(table, arrivals.filter(col("load") == load.load), load)
    return table.read()


def incremental_wide_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: date | None = None,
) -> DataFrame:
    """Upsert each day's arrivals into the wide table, so late-arriving frames complete or correct existing rows.

    Safe to run at any time of day because the last loaded date is reprocessed. ``before`` is an exclusive
    upper bound on arrival dates. Returns the table, with the first and last arrival date that affected each row.
    """
    table = Warehouse(spark, output_dir).table(INCREMENTAL_TABLE)
    stored = load_arrival_dates(
        read_input(spark, data_dir, "can_frames"), table, before
    )
    return stored.select(*_KEY, *align.wide_value_columns(), "first_load", "last_load")
