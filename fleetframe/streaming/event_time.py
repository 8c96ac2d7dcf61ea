"""Event-time helpers for streams: lateness checks, watermarks and sample finalization.

Frames affected by clock skew or long outages are filtered out before the watermark is applied, by
comparing their event and arrival times. Otherwise a single future timestamp would advance the
watermark past every valid frame. Because records are read in arrival order, no remaining frame can
be behind the watermark, so results do not depend on micro-batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, timestamp_millis, unix_millis

from fleetframe.functions import decode
from fleetframe.functions.clock import DAY, MILLISECOND, SECOND
from fleetframe.functions.layout import MAX_TS_MS, Sensor
from fleetframe.sources.files import Location
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.runtime import Streams

_LAG_US = "unix_micros(processed_at) - unix_micros(event_time)"
_END_SIGNAL = "end_of_input"
_MAX_TIMESTAMP = f"timestamp_micros({MAX_TS_MS * MILLISECOND + DAY})"


def is_early() -> Column:
    """Return whether a frame arrived before its event time, which indicates clock skew."""
    return expr(f"{_LAG_US} < 0")


def is_late(lateness_seconds: int) -> Column:
    return expr(f"{_LAG_US} > {lateness_seconds * SECOND}")


def bare_frames(frames: DataFrame) -> DataFrame:
    """Select the base columns from which all other fields of a valid frame can be derived."""
    return frames.select("vin", "ts_ms", "can_id", "record_id", "data", "processed_at")


def with_window_watermark(streams: Streams, frames: DataFrame) -> DataFrame:
    """Add ``event_time`` with a watermark that closes a window once the allowed lateness has passed since its end."""
    timestamped = frames.withColumn("event_time", timestamp_millis("ts_ms"))
    return timestamped.withWatermark(
        "event_time", f"{streams.settings.lateness_seconds} seconds"
    )


def _signal_folder(warehouse: Warehouse, stream_name: str) -> Location:
    return warehouse.root / "signals" / stream_name


def has_input_ended(warehouse: Warehouse, stream_name: str) -> bool:
    return (_signal_folder(warehouse, stream_name) / _END_SIGNAL).exists()


def end_input(warehouse: Warehouse, stream_name: str) -> None:
    """Signal that a stream's input has permanently ended, so that it flushes its buffered state."""
    if not has_input_ended(warehouse, stream_name):
        _signal_folder(warehouse, stream_name).publish_text(
            _END_SIGNAL, "no more records\n"
        )


def with_settling_time(df: DataFrame) -> DataFrame:
    """Add ``settles_at``, which the watermark passes once no more frames with that ``ts_ms`` can arrive.

    The value is the event time plus one microsecond. Spark drops rows exactly on the watermark, so
    without the offset a frame arriving at the maximum allowed lateness would be lost.
    """
    return df.withColumn(
        "settles_at", expr(f"timestamp_micros(ts_ms * {MILLISECOND} + 1)")
    )


def with_settling_watermark(
    streams: Streams, df: DataFrame, stream_name: str
) -> DataFrame:
    """Add ``settles_at`` with a watermark that advances past all event times on the end-of-input signal."""
    signals = streams.spark.readStream.text(
        _signal_folder(streams.warehouse, stream_name).make_folder().path
    )
    return (
        with_settling_time(df)
        .unionByName(
            signals.selectExpr(f"{_MAX_TIMESTAMP} AS settles_at"),
            allowMissingColumns=True,
        )
        .withWatermark("settles_at", f"{streams.settings.lateness_seconds} seconds")
        .filter(f"settles_at < {_MAX_TIMESTAMP}")
    )


def settled_samples(frames: DataFrame, sensor: Sensor) -> DataFrame:
    """Return one sensor's deduplicated samples. A stream emits each sample once, after it is final.

    All samples in a micro-batch are therefore later than those in previous micro-batches.
    """
    deduplicated = frames.groupBy("vin", "settles_at").agg(
        max_by("data", "record_id").alias("data")
    )
    values = decode.decode_sensor_values(sensor)
    return deduplicated.withColumns(values).select(
        "vin", "settles_at", unix_millis("settles_at").alias("ts_ms"), *values
    )
