"""Parsing of raw records into frames and samples. Everything but ``get_sensor_samples`` also works on a stream.

* A *readable* frame has 20 bytes and a timestamp in range.
* An *intact* frame is readable and has the correct data length code (DLC) and checksum.
* A *valid* frame is intact and comes from one of the six sensors.
* A *sample* is the last valid frame sent for a given vehicle, sensor and timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    max_by,
    stack,
    timestamp_millis,
    when,
)

from fleetframe.functions import decode
from fleetframe.functions.layout import DATA_BYTES, NUMERIC_COLUMNS, SENSORS, Sensor

PREVIEW_FRAMES = 5
PREVIEW_COLUMNS = ("record_id", "ts_ms", "sensor_type", *NUMERIC_COLUMNS)

# Reasons a record can fail validation, in the order they are checked.
REJECT_REASONS = ("null_payload", "length", "ts_range", "dlc", "checksum", "unknown_id")

DECODED_COLUMNS = (
    "record_id",
    "vin",
    "ts_ms",
    "can_id",
    "can_id_hex",
    "sensor_type",
    "data_hex",
    *NUMERIC_COLUMNS,
    "crc_hex",
    "processed_at",
)


def _decode_header_and_data() -> dict[str, Column]:
    return {"can_id": decode.can_id(), "dlc": decode.dlc(), "data": decode.data_word()}


def _decode_all_fields() -> dict[str, Column]:
    return {"ts_ms": decode.ts_ms(), **_decode_header_and_data()}


def _add_columns_with_pushdown_barrier(
    records: DataFrame, **columns: Column
) -> DataFrame:
    """Add columns through a single-row generator to block predicate pushdown.

    The optimiser pushes a filter below a projection by inlining the projected expressions, which
    would decode the data bytes once for each term of the checksum. It does not inline generator output.
    """
    return records.select("*", stack(lit(1), *columns.values()).alias(*columns))


def with_derived_columns(
    frames: DataFrame, sensors: Sequence[Sensor] = SENSORS
) -> DataFrame:
    """Add the event time, sensor name and signal values derived from ``ts_ms``, ``can_id`` and ``data``."""
    return frames.withColumns(
        {
            "event_time": timestamp_millis("ts_ms"),
            "sensor_type": decode.sensor_type(),
            **decode.decode_frame_values(sensors),
        }
    )


def readable_frames(
    records: DataFrame, sensors: Sequence[Sensor] | None = None
) -> DataFrame:
    """Return the readable frames from ``sensors`` (default: any CAN ID) with header fields, data word and values."""
    if sensors:
        records = records.filter(decode.is_from_sensors(sensors))
    return with_derived_columns(
        records.filter(decode.is_readable()).withColumns(_decode_all_fields()),
        sensors or SENSORS,
    )


def parse_intact_frames(records: DataFrame) -> DataFrame:
    """Return the intact frames for any CAN ID, with header fields and data word."""
    frames = _add_columns_with_pushdown_barrier(
        records.filter(decode.is_readable()), **_decode_all_fields()
    )
    return frames.filter(f"dlc = {DATA_BYTES}").filter(decode.checksum_matches())


def decode_valid_frames(
    records: DataFrame, sensors: Sequence[Sensor] = SENSORS
) -> DataFrame:
    """Decode the valid frames from ``sensors``. Other sensors' frames are filtered out before decoding."""
    return with_derived_columns(
        parse_intact_frames(records.filter(decode.is_from_sensors(sensors))), sensors
    )


def vehicle_frames(
    records: DataFrame, sensors: Sequence[Sensor] = SENSORS
) -> DataFrame:
    """Return the valid frames with a non-null VIN."""
    return decode_valid_frames(records.filter("vin IS NOT NULL"), sensors)


def get_sensor_samples(
    records: DataFrame, sensors: Sequence[Sensor] = SENSORS
) -> DataFrame:
    """Deduplicate valid frames by vehicle, sensor and timestamp, keeping the last one sent.

    Only the data word is shuffled; signal values are decoded afterwards.
    """
    frames = vehicle_frames(records, sensors)
    latest_frames = frames.groupBy("vin", "can_id", "ts_ms").agg(
        max_by("data", "record_id").alias("data")
    )
    return with_derived_columns(latest_frames, sensors)


def decode_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode each readable frame into a row of the decoded table, passing through ``extra_columns``."""
    hex_columns = {
        "can_id_hex": decode.can_id_hex(),
        "data_hex": decode.data_hex(),
        "crc_hex": decode.checksum_hex(),
    }
    return (
        readable_frames(records)
        .withColumns(hex_columns)
        .select(*DECODED_COLUMNS, *extra_columns)
    )


def preview_latest_frames(decoded_frames: DataFrame) -> DataFrame:
    """Return a preview of the decoded frames with the latest event times."""
    return (
        decoded_frames.select(*PREVIEW_COLUMNS)
        .orderBy(desc("ts_ms"), desc("record_id"))
        .limit(PREVIEW_FRAMES)
    )


def preview_latest_records(records: DataFrame) -> DataFrame:
    """Return a preview of the latest frames from raw records, decoding only the rows returned."""
    sorted_records = records.filter(decode.is_readable()).orderBy(
        decode.time_bytes().desc(), desc("record_id")
    )
    # The optimiser would move a plain projection between the limit and its sort, forcing a full sort.
    return with_derived_columns(
        _add_columns_with_pushdown_barrier(
            sorted_records.limit(PREVIEW_FRAMES), **_decode_all_fields()
        )
    ).select(*PREVIEW_COLUMNS)


def unpivot_signals(frames: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot decoded frames into one row per non-null signal, with ``signal_name`` and ``value``."""
    # A frame populates at most three of the ten value columns, so stack three rows per frame instead of ten.
    stack_args = []
    for signal_index in range(max(len(sensor.signals) for sensor in SENSORS)):
        signals = [
            (sensor.can_id, sensor.signals[signal_index].name)
            for sensor in SENSORS
            if signal_index < len(sensor.signals)
        ]
        stack_args.append(
            "CASE can_id "
            + " ".join(f"WHEN {can_id} THEN '{name}'" for can_id, name in signals)
            + " END"
        )
        stack_args.append("coalesce(" + ", ".join(name for _, name in signals) + ")")
    stack_sql = f"stack({len(stack_args) // 2}, {', '.join(stack_args)}) AS (signal_name, value)"
    return frames.selectExpr(*id_columns, stack_sql).filter("value IS NOT NULL")


def unreadable_reason() -> Column:
    """Return the reason a record is not a readable frame, or null if it is readable."""
    return (
        when(isnull("payload"), "null_payload")
        .when(~decode.has_frame_length(), "length")
        .when(~decode.has_time_in_range(), "ts_range")
    )


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: the first of ``REJECT_REASONS`` that applies, or null for a valid frame."""
    reason = (
        unreadable_reason()
        .when(col("dlc") != DATA_BYTES, "dlc")
        .when(~decode.checksum_matches(), "checksum")
        .when(~decode.is_from_sensors(SENSORS), "unknown_id")
    )
    return _add_columns_with_pushdown_barrier(
        records, **_decode_header_and_data()
    ).select(*records.columns, reason.alias("reason"))
