"""Time alignment of each vehicle's sensor data, and alignment quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, sequence

from fleetframe.functions import decode
from fleetframe.functions.layout import SENSORS, SPEED
from fleetframe.functions.numbers import percent
from fleetframe.operators import align
from fleetframe.operators.frames import (
    decode_records,
    get_sensor_samples,
    vehicle_frames,
)
from fleetframe.operators.ordering import with_row_numbers
from fleetframe.operators.timeline import sample_timeline
from fleetframe.sources.inputs import read_input
from fleetframe.sources.warehouse import WIDE_TABLE, Warehouse

GRID_STEP_MS = 1_000


def align_by_key(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    complete_only: bool = False,
) -> DataFrame:
    """Overwrite the wide table with one row per vehicle and timestamp.

    Sensors without a frame are null. With ``complete_only``, only rows that have all six sensors are kept.
    """
    wide = align.by_key(
        vehicle_frames(read_input(spark, data_dir, "can_frames")), complete_only
    )
    return (
        Warehouse(spark, output_dir)
        .table(WIDE_TABLE)
        .replace(wide, key=("vin", "ts_ms"))
        .read()
    )


def align_as_of(
    spark: SparkSession, data_dir: str, max_age_ms: int = 10_000
) -> DataFrame:
    """As-of join each speed sample to the latest values of the other sensors, which may report at different times.

    Values older than ``max_age_ms`` are ignored; ``oldest_age_ms`` is the age of the oldest value in the row.
    """
    return align.by_latest_value(
        vehicle_frames(read_input(spark, data_dir, "can_frames")), max_age_ms
    )


def align_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch load's wide rows directly from raw records by joining the n-th decodable frame of each sensor."""
    return align.align_by_position(
        decode_records(read_input(spark, data_dir, "can_frames"))
    )


def audit_positional_pairs(records: DataFrame) -> DataFrame:
    """Count each sensor's frames that match the speed frame at the same position on vehicle, timestamp or both."""
    deduplicated = (
        vehicle_frames(records).select("can_id", "ts_ms", "record_id", "vin").distinct()
    )
    numbered = with_row_numbers(
        deduplicated,
        "can_id",
        [sensor.can_id for sensor in SENSORS],
        ["ts_ms", "record_id"],
    )
    is_speed = col("can_id") == SPEED.can_id
    speed_frames = numbered.filter(is_speed).selectExpr(
        "rn", "vin AS speed_vin", "ts_ms AS speed_ms"
    )
    return (
        numbered.filter(~is_speed)
        .join(speed_frames, "rn")
        .groupBy(decode.sensor_type().alias("sensor_type"))
        .agg(
            expr("count(*) AS pairs"),
            expr("count_if(vin = speed_vin) AS same_vehicle"),
            expr("count_if(ts_ms = speed_ms) AS same_time"),
            expr("count_if(vin = speed_vin AND ts_ms = speed_ms) AS correct_pairs"),
            expr("max(abs(ts_ms - speed_ms)) AS max_offset_ms"),
        )
    )


def positional_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of the positional join that produces the batch load's wide rows.

    Repeats the join on records that identify their vehicle. Returns, per sensor, the number of frames
    paired with the speed frame of the same vehicle and timestamp, and the maximum time offset.
    """
    return audit_positional_pairs(read_input(spark, data_dir, "can_frames"))


def sensor_fill_rates(records: DataFrame) -> DataFrame:
    """Return each vehicle's distinct timestamp count (``moments``) and its fill rate per sensor and for all six."""
    conditions = {
        f"{sensor.name.lower()}_fill_pct": align.presence_column_name(sensor)
        for sensor in SENSORS
    }
    conditions["complete_pct"] = " AND ".join(conditions.values())
    return (
        align.pivot_sensor_presence(vehicle_frames(records))
        .groupBy("vin")
        .agg(
            count("*").alias("moments"),
            *(
                percent(f"count_if({condition})", "count(*)").alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def vehicle_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify missing and intermittent sensors that a fleet-wide fill rate would hide.

    Returns, per vehicle, the percentage of timestamps with data from each sensor and from all six.
    """
    return sensor_fill_rates(read_input(spark, data_dir, "can_frames"))


def speed_on_grid(
    records: DataFrame, step_ms: int = GRID_STEP_MS, max_gap_ms: int = 30_000
) -> DataFrame:
    """Resample each vehicle's speed at multiples of ``step_ms``, linearly interpolating gaps up to ``max_gap_ms``."""
    speeds = get_sensor_samples(records, [SPEED]).select("vin", "ts_ms", "speed_kmh")
    intervals = sample_timeline().with_previous(
        speeds, ["ts_ms", "speed_kmh"], max_gap_ms
    )
    # Each sample generates the grid points in the interval (previous_ts_ms, ts_ms].
    tick_bounds = {
        "first_tick": expr(
            f"(coalesce(previous_ts_ms, ts_ms - 1) + {step_ms}) DIV {step_ms}"
        ),
        "last_tick": expr(f"ts_ms DIV {step_ms}"),
    }
    fraction = "(grid_ms - previous_ts_ms) / (ts_ms - previous_ts_ms)"
    interpolated_speed = (
        f"previous_speed_kmh + (speed_kmh - previous_speed_kmh) * {fraction}"
    )
    return (
        intervals.withColumns(tick_bounds)
        .filter("first_tick <= last_tick")
        .withColumn("tick", explode(sequence("first_tick", "last_tick")))
        .withColumn("grid_ms", col("tick") * step_ms)
        .selectExpr(
            "vin",
            "grid_ms",
            f"IF(grid_ms = ts_ms, speed_kmh, {interpolated_speed}) AS speed_kmh",
            "grid_ms <> ts_ms AS interpolated",
        )
    )


def resample_speed(
    spark: SparkSession, data_dir: str, step_ms: int = GRID_STEP_MS
) -> DataFrame:
    """Resample speed to whole seconds so that vehicles with different sampling rates are weighted equally.

    Values between samples are flagged as ``interpolated``; gaps longer than 30 seconds are not filled.
    """
    return speed_on_grid(read_input(spark, data_dir, "can_frames"), step_ms=step_ms)
