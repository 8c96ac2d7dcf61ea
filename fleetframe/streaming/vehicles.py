"""Streaming vehicle-level views: aligned six-sensor rows and each vehicle's last known values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    greatest,
    min_by,
    unix_millis,
)

from fleetframe.functions.layout import SENSORS, SIGNAL_NAMES
from fleetframe.operators import align
from fleetframe.operators.frames import vehicle_frames
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.arrivals import EventTimeJob, run_in_arrival_order
from fleetframe.streaming.event_time import (
    bare_frames,
    is_early,
    with_settling_watermark,
)
from fleetframe.streaming.records import run_on_feed
from fleetframe.streaming.runtime import CATCH_UP, Streams, StreamSettings

ALIGNED_TABLE = "frames_wide_live"
STATE_TABLE = "vehicle_state"

# Pack (arrival time, record id) into one numeric ordering key. Unlike a struct, it can be aggregated without a sort.
_ARRIVAL_ORDER_SQL = (
    f"CAST(unix_micros(processed_at) AS DECIMAL(18, 0)) * {1 << 64} + record_id"
)


def _start_alignment(streams: Streams, frames: DataFrame) -> None:
    """Keep each sensor's first frame per vehicle and event time, and append a row once all six have arrived.

    The state tracks the micro-batch in which each sensor was first seen, so a resent frame adds no duplicate row.
    State is evicted once the watermark passes its event time, whether or not the row is complete.
    """

    def get_completion_time(time_column: str) -> Column:
        return greatest(
            *(F.min(align.when_sensor(sensor, time_column)) for sensor in SENSORS)
        )

    timestamped_df = frames.withColumns(
        {"arrival_order": expr(_ARRIVAL_ORDER_SQL), "commit_time": current_timestamp()}
    )
    grouped = with_settling_watermark(streams, timestamped_df, ALIGNED_TABLE).groupBy(
        "settles_at", "vin"
    )
    first_frames_df = grouped.agg(
        *(
            min_by("data", align.when_sensor(sensor, "arrival_order")).alias(
                sensor.data_column
            )
            for sensor in SENSORS
        ),
        get_completion_time("processed_at").alias("completed_at"),
        get_completion_time("commit_time").alias("completed_in"),
    )
    completed_df = first_frames_df.filter(
        (align.count_sensors_present() == len(SENSORS))
        & (col("completed_in") == current_timestamp())
    )
    wide_df = completed_df.select(
        "vin",
        unix_millis("settles_at").alias("ts_ms"),
        *align.wide_value_columns(),
        "completed_at",
    )
    streams.upsert(wide_df, ALIGNED_TABLE)


ALIGNMENT_JOB = EventTimeJob(
    ALIGNED_TABLE, vehicle_frames, bare_frames, _start_alignment
)


def stream_align_sensors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Stream one wide row for each vehicle and event time at which all six sensors' frames arrive on time.

    If a sensor sends conflicting frames, the first to arrive is kept, so a row can be written as soon as its
    last sensor reports. ``completed_at`` is that frame's arrival time.
    """
    return run_in_arrival_order(
        Warehouse(spark, output_dir), data_dir, ALIGNMENT_JOB, settings
    )


def start_vehicle_state(streams: Streams, records: DataFrame) -> None:
    """Upsert each vehicle's latest frame per sensor. Using max allows partial aggregation before the shuffle."""
    frame_expr = "struct(ts_ms, record_id, data)"
    latest_df = (
        vehicle_frames(records)
        .filter(~is_early())
        .groupBy("vin")
        .agg(
            F.max("event_time").alias("last_event_time"),
            F.max("processed_at").alias("last_arrival"),
            *(
                F.max(align.when_sensor(sensor, frame_expr))["data"].alias(
                    sensor.data_column
                )
                for sensor in SENSORS
            ),
        )
        .withColumns(align.decode_signal_values())
    )
    streams.upsert(
        latest_df.select("vin", "last_event_time", "last_arrival", *SIGNAL_NAMES),
        STATE_TABLE,
        ["vin"],
    )


def stream_vehicle_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Maintain a table of every vehicle's last known sensor values, for health monitoring.

    An out-of-order frame never overwrites a newer one. Future-dated frames caused by clock skew are
    ignored, as they would mask subsequent valid frames.
    """
    warehouse = Warehouse(spark, output_dir)
    run_on_feed(warehouse, data_dir, start_vehicle_state, settings)
    return warehouse.read(STATE_TABLE)
