"""Alignment of per-frame rows into *wide* rows with all six sensors."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    least,
    max_by,
    timestamp_millis,
)

from fleetframe.functions import decode
from fleetframe.functions.layout import (
    ACCEL,
    BATTERY,
    NUMERIC_COLUMNS,
    NUMERIC_SENSORS,
    SENSORS,
    SPEED,
    Sensor,
)
from fleetframe.operators.ordering import with_row_numbers
from fleetframe.operators.timeline import sample_timeline

DATA_COLUMNS = tuple(sensor.data_column for sensor in SENSORS)
_HEX_COLUMNS = {"accel_hex": ACCEL, "battery_hex": BATTERY}


def decode_signal_values(sensors: Iterable[Sensor] = SENSORS) -> dict[str, Column]:
    """Return expressions that decode each sensor's data word column into physical values, keyed by signal name."""
    values_per_sensor = (
        decode.decode_sensor_values(sensor, sensor.data_column) for sensor in sensors
    )
    return {
        name: value for values in values_per_sensor for name, value in values.items()
    }


def wide_value_columns() -> list[Column]:
    """Return the value columns of a wide row, decoded from its six data words."""
    hex_columns = {
        name: decode.word_to_hex(sensor.data_column)
        for name, sensor in _HEX_COLUMNS.items()
    }
    return [
        column.alias(name)
        for name, column in (
            decode_signal_values(NUMERIC_SENSORS) | hex_columns
        ).items()
    ]


def count_sensors_present() -> Column:
    return expr(" + ".join(f"CAST({name} IS NOT NULL AS INT)" for name in DATA_COLUMNS))


def when_sensor(sensor: Sensor, value: str) -> Column:
    """Return ``value`` for this sensor's frames and null otherwise, for conditional aggregation."""
    return expr(f"IF(can_id = {sensor.can_id}, {value}, NULL)")


def pivot_sensor_data(frames: DataFrame) -> DataFrame:
    """Pivot to one row per vehicle and timestamp with each sensor's last sent data word.

    Uses a single aggregation and no joins.
    """
    return frames.groupBy("vin", "ts_ms").agg(
        *(
            max_by("data", when_sensor(sensor, "record_id")).alias(sensor.data_column)
            for sensor in SENSORS
        )
    )


def pivot_sensor_presence(frames: DataFrame) -> DataFrame:
    """Pivot to one row per vehicle and timestamp with a boolean ``has_<sensor>`` for each sensor."""
    bit_cases = " ".join(
        f"WHEN {sensor.can_id} THEN {1 << index}"
        for index, sensor in enumerate(SENSORS)
    )
    masks = frames.groupBy("vin", "ts_ms").agg(
        expr(f"bit_or(CASE can_id {bit_cases} END) AS sensor_mask")
    )
    flags = (
        f"sensor_mask & {1 << index} > 0 AS {presence_column_name(sensor)}"
        for index, sensor in enumerate(SENSORS)
    )
    return masks.selectExpr("*", *flags)


def presence_column_name(sensor: Sensor) -> str:
    return f"has_{sensor.name.lower()}"


def by_key(frames: DataFrame, complete_only: bool = False) -> DataFrame:
    """Align frames into wide rows by vehicle and timestamp.

    Missing sensors produce nulls; ``complete_only`` drops those rows instead.
    """
    wide_df = pivot_sensor_data(frames).select(
        "vin",
        "ts_ms",
        timestamp_millis("ts_ms").alias("event_time"),
        *wide_value_columns(),
        count_sensors_present().alias("sensors_present"),
    )
    return (
        wide_df.filter(f"sensors_present = {len(SENSORS)}")
        if complete_only
        else wide_df
    )


def by_latest_value(frames: DataFrame, max_age_ms: int) -> DataFrame:
    """Return one wide row per speed sample, forward-filling the other sensors for up to ``max_age_ms``."""
    fill_columns = [name for name in DATA_COLUMNS if name != SPEED.data_column]
    filled_df = sample_timeline().as_of(
        pivot_sensor_data(frames), fill_columns, max_age_ms
    )
    oldest_age = col("ts_ms") - least("ts_ms", *(f"{name}_at" for name in fill_columns))
    return filled_df.filter(isnotnull(SPEED.data_column)).select(
        "vin", "ts_ms", *wide_value_columns(), oldest_age.alias("oldest_age_ms")
    )


def align_by_position(decoded_frames: DataFrame) -> DataFrame:
    """Align the n-th row of each sensor, for decoded frames without a VIN. Timestamps come from the speed sensor.

    One lost frame misaligns all later rows, so prefer ``by_key`` when a VIN is available. Timestamp
    ties are broken by row content, which makes the result independent of the input order.
    """
    sensor_names = [sensor.name for sensor in SENSORS]
    order_by = ["ts_ms", "data_hex", *NUMERIC_COLUMNS]
    numbered_df = with_row_numbers(
        decoded_frames.select("sensor_type", *order_by),
        "sensor_type",
        sensor_names,
        order_by,
    )

    def pivot_column(sensor: Sensor, column: str, alias: str) -> Column:
        return expr(
            f"max(IF(sensor_type = '{sensor.name}', {column}, NULL)) AS {alias}"
        )

    # Shuffle first: rows sharing a row number are in different partitions, so partial aggregation would not help.
    grouped = numbered_df.repartition("rn").groupBy("rn")
    aligned_df = grouped.agg(
        count("*").alias("sensors"),
        pivot_column(SPEED, "ts_ms", "ts_ms"),
        *(
            pivot_column(sensor, signal.name, signal.name)
            for sensor in NUMERIC_SENSORS
            for signal in sensor.signals
        ),
        *(
            pivot_column(sensor, "data_hex", name)
            for name, sensor in _HEX_COLUMNS.items()
        ),
    )
    return aligned_df.filter(f"sensors = {len(SENSORS)}").select(
        "rn",
        "ts_ms",
        timestamp_millis("ts_ms").alias("event_time"),
        *NUMERIC_COLUMNS,
        *_HEX_COLUMNS,
    )
