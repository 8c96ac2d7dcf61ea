"""Deduplication and frame encoding of physical sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, unix_micros, unix_millis, when

from fleetframe.functions import encode
from fleetframe.functions.clock import SECOND
from fleetframe.functions.layout import MAX_TS_MS, SENSORS, SIGNAL_NAMES
from fleetframe.functions.numbers import finite_or_null

TOP_SPEED_KMH = 180
SPEED_LIMIT_KMH = 120
HARSH_ACCEL = 3  # in m/s^2, on any horizontal axis
TRIP_GAP = 300 * SECOND  # a longer gap between readings ends a trip


def has_plausible_speed() -> Column:
    return expr(f"speed_kmh BETWEEN 0 AND {TOP_SPEED_KMH}")


def has_plausible_voltage() -> Column:
    return expr("battery_v BETWEEN 6 AND 18")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the last logged reading per vehicle and event time, replace NaN and infinity with null, and add ``ts_us``.

    Each signal is aggregated separately so that column pruning can skip the ones a job does not use.
    """
    latest = readings.groupBy("vin", "event_time").agg(
        F.max("reading_id").alias("reading_id"),
        *(
            max_by(finite_or_null(name), "reading_id").alias(name)
            for name in SIGNAL_NAMES
        ),
    )
    return latest.withColumn("ts_us", unix_micros("event_time"))


def with_data_words(readings: DataFrame) -> DataFrame:
    """Convert each reading to ``ts_ms`` and one data word per sensor, which is null if no frame can be encoded."""
    has_valid_time = expr(f"unix_millis(event_time) BETWEEN 0 AND {MAX_TS_MS}")
    word_cols = (
        when(has_valid_time, encode.encode_data_word(sensor)).alias(sensor.data_column)
        for sensor in SENSORS
    )
    return readings.select(
        "reading_id",
        "vin",
        "event_time",
        unix_millis("event_time").alias("ts_ms"),
        *word_cols,
    )


def encode_frames(data_words: DataFrame) -> DataFrame:
    """Unpivot ``with_data_words`` output into one ``sensor_no``/``payload`` row per non-null word, preserving order."""
    stack_args = ", ".join(
        f"{sensor_no}, {sensor.can_id}, {sensor.data_column}"
        for sensor_no, sensor in enumerate(SENSORS)
    )
    return (
        data_words.selectExpr(
            "reading_id",
            "vin",
            "ts_ms",
            f"stack({len(SENSORS)}, {stack_args}) AS (sensor_no, can_id, data)",
        )
        .filter("data IS NOT NULL")
        .select(
            "reading_id", "vin", "sensor_no", encode.encode_frame().alias("payload")
        )
    )
