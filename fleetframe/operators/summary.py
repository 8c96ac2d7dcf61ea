"""Tumbling-window sensor summaries for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, expr, lit, window

from fleetframe.functions.clock import MILLISECOND, MINUTE
from fleetframe.functions.layout import FUEL, RPM, SPEED
from fleetframe.sources.inputs import SUMMARY_MEASURES

SUMMARY_SENSORS = (SPEED, RPM, FUEL)
SUMMARY_SIGNALS = tuple(
    signal.name for sensor in SUMMARY_SENSORS for signal in sensor.signals
)
SUMMARY_STATE_PARTITIONS = 2  # each window has three rows, regardless of fleet size
SUMMARY_COLUMNS = (
    "window_start",
    "window_end",
    "sensor_type",
    "frame_count",
    *SUMMARY_MEASURES,
)


def is_summary_sensor() -> Column:
    return col("sensor_type").isin(*(sensor.name for sensor in SUMMARY_SENSORS))


def window_summary(decoded: DataFrame, time_col: str, minutes: int = 1) -> DataFrame:
    """Aggregate frame counts and measures per sensor and tumbling window on the timestamp column ``time_col``."""
    window_aggs = decoded.groupBy(
        window(time_col, f"{minutes} minutes"), "sensor_type"
    ).agg(
        count("*").alias("frame_count"),
        avg("speed_kmh").alias("avg_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        avg("rpm").alias("avg_rpm"),
        F.min("fuel_pct").alias("min_fuel_pct"),
    )
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return window_aggs.withColumns(bounds).select(*SUMMARY_COLUMNS)


def event_time_rollups(decoded: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Roll up one-minute aggregates into event-time summaries for each of ``window_sizes``, given in minutes."""
    minute_ms = MINUTE // MILLISECOND
    minute_aggs = decoded.groupBy(
        expr(f"ts_ms DIV {minute_ms} AS minute"), "sensor_type"
    ).agg(
        count("*").alias("frames"),
        F.sum("speed_kmh").alias("speed_sum"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.sum("rpm").alias("rpm_sum"),
        F.min("fuel_pct").alias("min_fuel_pct"),
    )
    window_aggs = (
        minute_aggs.withColumn("window_minutes", explode(lit(list(window_sizes))))
        .groupBy(
            "window_minutes",
            expr("minute - minute % window_minutes AS first_minute"),
            "sensor_type",
        )
        .agg(
            F.sum("frames").alias("frame_count"),
            expr("sum(speed_sum) / sum(frames) AS avg_speed_kmh"),
            F.max("max_speed_kmh").alias("max_speed_kmh"),
            expr("sum(rpm_sum) / sum(frames) AS avg_rpm"),
            F.min("min_fuel_pct").alias("min_fuel_pct"),
        )
    )
    bounds = {
        "window_start": expr(f"timestamp_millis(first_minute * {minute_ms})"),
        "window_end": expr(
            f"timestamp_millis((first_minute + window_minutes) * {minute_ms})"
        ),
    }
    return window_aggs.withColumns(bounds).select("window_minutes", *SUMMARY_COLUMNS)


def cast_measures_to_double(summary: DataFrame) -> DataFrame:
    return summary.withColumns(
        {name: expr(f"CAST({name} AS DOUBLE)") for name in SUMMARY_MEASURES}
    )


def sort_latest_first(summary: DataFrame) -> DataFrame:
    return summary.orderBy(desc("window_start"), "sensor_type")
