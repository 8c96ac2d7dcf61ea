"""Streaming event-time windows: tumbling minute summaries, sliding fleet speed windows and trip sessions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window, window

from fleetframe.functions.clock import MINUTE, period_start
from fleetframe.functions.layout import SPEED
from fleetframe.operators.frames import readable_frames, vehicle_frames
from fleetframe.operators.readings import SPEED_LIMIT_KMH, TRIP_GAP
from fleetframe.operators.summary import (
    SUMMARY_SENSORS,
    SUMMARY_SIGNALS,
    SUMMARY_STATE_PARTITIONS,
    window_summary,
)
from fleetframe.sources.inputs import read_input
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.arrivals import ArrivalLog, EventTimeJob, run_in_arrival_order
from fleetframe.streaming.event_time import (
    bare_frames,
    settled_samples,
    with_settling_time,
    with_settling_watermark,
    with_window_watermark,
)
from fleetframe.streaming.runtime import CATCH_UP, Streams, StreamSettings, read_state

CLOSED_WINDOWS_TABLE = "minute_summary_closed"
FLEET_SPEED_TABLE = "fleet_speed"
TRIP_TABLE = "trips_live"

# Partial trip aggregates: column name -> (SQL expression for a single sample, merge function).
_TRIP_AGGREGATES = {
    "start_ms": ("ts_ms", F.min),
    "ts_ms": ("ts_ms", F.max),
    "samples": ("1L", F.sum),
    "speed_sum": ("speed_kmh", F.sum),
    "max_speed_kmh": ("speed_kmh", F.max),
}


def _start_closed_windows(streams: Streams, frames: DataFrame) -> None:
    """Append each one-minute event-time window once the watermark passes it, which also evicts its state."""
    summary_df = window_summary(with_window_watermark(streams, frames), "event_time")
    streams.append(
        summary_df, CLOSED_WINDOWS_TABLE, state_partitions=SUMMARY_STATE_PARTITIONS
    )


CLOSED_WINDOWS_JOB = EventTimeJob(
    CLOSED_WINDOWS_TABLE,
    frames=partial(readable_frames, sensors=SUMMARY_SENSORS),
    condense=lambda frames: frames.select(
        "ts_ms", "processed_at", "sensor_type", *SUMMARY_SIGNALS
    ),
    start=_start_closed_windows,
)


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Append each event-time minute's summary exactly once, after the allowed lateness has passed.

    Late and future-dated frames are counted in the ``frames_left_out`` report.
    Returns the closed windows; the most recent windows are still open and have no row yet.
    """
    warehouse = Warehouse(spark, output_dir)
    closed_windows_df = run_in_arrival_order(
        warehouse, data_dir, CLOSED_WINDOWS_JOB, settings
    )
    warehouse.deliver(
        frames_left_out=ArrivalLog(warehouse, CLOSED_WINDOWS_JOB, settings).left_out()
    )
    return closed_windows_df


def _aggregate_speed_by_vehicle_minute(
    frames: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Aggregate speed per vehicle and minute, then join to add the fleet id.

    Aggregation leaves few rows per vehicle, so the join needs no skew handling.
    """
    vehicle_minutes_df = frames.groupBy(
        "vin", period_start("event_time", MINUTE).alias("minute")
    ).agg(
        F.max("ts_ms").alias("ts_ms"),
        F.max("processed_at").alias("processed_at"),
        count("*").alias("frames"),
        count_if(col("speed_kmh") > SPEED_LIMIT_KMH).alias("speeding"),
        F.sum("speed_kmh").alias("speed_sum"),
        F.max("speed_kmh").alias("top_speed"),
    )
    return vehicle_minutes_df.join(
        vehicles.filter("fleet_id IS NOT NULL").select("vin", "fleet_id"), "vin"
    ).drop("vin", "minute")


def _start_fleet_speed(streams: Streams, minutes: DataFrame) -> None:
    """Upsert each fleet's speed metrics over five-minute windows that slide every minute."""
    metrics = {
        "frame_count": "sum(frames)",
        "speeding_frames": "sum(speeding)",
        "avg_speed_kmh": "sum(speed_sum) / sum(frames)",
        "max_speed_kmh": "max(top_speed)",
    }
    windowed_df = (
        with_window_watermark(streams, minutes)
        .groupBy("fleet_id", window("event_time", "5 minutes", "1 minute"))
        .agg(*(F.expr(agg_expr).alias(name) for name, agg_expr in metrics.items()))
        .selectExpr(
            "fleet_id",
            "window.start AS window_start",
            "window.end AS window_end",
            *metrics,
        )
    )
    streams.upsert(windowed_df, FLEET_SPEED_TABLE, ("fleet_id", "window_start"))


def stream_fleet_sliding_speed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Maintain fleet speed metrics over five-minute windows sliding every minute, for an operator dashboard.

    Returns one row per fleet and window with the frame count, the count above 120 km/h, and average and maximum speed.
    """
    pre_aggregate = partial(
        _aggregate_speed_by_vehicle_minute,
        vehicles=read_input(spark, data_dir, "vehicles"),
    )
    job = EventTimeJob(
        FLEET_SPEED_TABLE,
        partial(vehicle_frames, sensors=[SPEED]),
        pre_aggregate,
        _start_fleet_speed,
    )
    return run_in_arrival_order(Warehouse(spark, output_dir), data_dir, job, settings)


def _build_partial_trips(frames: DataFrame) -> DataFrame:
    sample_exprs = (f"{expr} AS {name}" for name, (expr, _) in _TRIP_AGGREGATES.items())
    return settled_samples(frames, SPEED).selectExpr("vin", "settles_at", *sample_exprs)


def _aggregate_trip_sessions(partial_trips_df: DataFrame) -> DataFrame:
    sessions = partial_trips_df.groupBy(
        "vin", session_window("settles_at", f"{TRIP_GAP} microseconds")
    )
    return sessions.agg(
        *(
            merge_fn(name).alias(name)
            for name, (_, merge_fn) in _TRIP_AGGREGATES.items()
        )
    ).selectExpr(
        "vin",
        "timestamp_millis(start_ms) AS start_time",
        "timestamp_millis(ts_ms) AS end_time",
        "samples",
        "speed_sum / samples AS avg_speed_kmh",
        "max_speed_kmh",
    )


def _start_trip_sessions(streams: Streams, frames: DataFrame) -> None:
    """Append each trip once no late frame can extend it or merge it with another, so written trips are final."""
    streams.append(
        _aggregate_trip_sessions(
            _build_partial_trips(with_settling_watermark(streams, frames, TRIP_TABLE))
        ),
        TRIP_TABLE,
    )


def _read_with_open_trips(warehouse: Warehouse, unsettled: DataFrame) -> DataFrame:
    """Return closed and open trips, treating each session in the state store as one pre-aggregated sample at its end."""
    partial_trips_df = _build_partial_trips(with_settling_time(unsettled))
    if (state_df := read_state(warehouse, TRIP_TABLE)) is not None:
        partial_trips_df = partial_trips_df.unionByName(
            with_settling_time(
                state_df.toDF("vin", "session", *_TRIP_AGGREGATES).drop("session")
            )
        )
    return warehouse.read(TRIP_TABLE).union(_aggregate_trip_sessions(partial_trips_df))


TRIP_SESSIONS_JOB = EventTimeJob(
    TRIP_TABLE,
    partial(vehicle_frames, sensors=[SPEED]),
    bare_frames,
    _start_trip_sessions,
    _read_with_open_trips,
)


def stream_trip_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Group streaming speed frames into trips using session windows; a gap of over five minutes ends a trip.

    Returns one row per trip, closed or still open, with its start and end time, sample count, and
    average and maximum speed.
    """
    return run_in_arrival_order(
        Warehouse(spark, output_dir), data_dir, TRIP_SESSIONS_JOB, settings
    )
