"""Per-sensor fault detection: dropouts, stuck values and GPS jumps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, struct

from fleetframe.functions import decode, geo
from fleetframe.functions.clock import HOUR, MILLISECOND
from fleetframe.functions.layout import GPS, RPM, SENSORS, SPEED, Sensor
from fleetframe.operators import align
from fleetframe.operators.frames import get_sensor_samples, vehicle_frames
from fleetframe.operators.runs import Runs
from fleetframe.operators.timeline import Measure, sample_timeline
from fleetframe.sources.inputs import read_input

MIN_MISSED = 3
MIN_STUCK = 8


def _missed_sample_count(sensor: Sensor) -> Measure:
    reference_sensor = RPM if sensor is SPEED else SPEED
    return Measure(
        F.sum,
        expr(
            f"bigint({align.presence_column_name(reference_sensor)} AND NOT {align.presence_column_name(sensor)})"
        ),
    )


def find_dropouts(records: DataFrame, min_missed: int = MIN_MISSED) -> DataFrame:
    """Find gaps between a sensor's frames during which the vehicle reported at least ``min_missed`` times.

    The speed sensor is the reference for whether the vehicle was reporting, and is itself checked against RPM.
    Each timestamp gets a running count of earlier missed samples, so a gap's count is the difference between its ends.
    """
    timeline = sample_timeline()
    missed_measures = {
        f"missed_{sensor.name}": _missed_sample_count(sensor) for sensor in SENSORS
    }
    presence = timeline.with_earlier(
        align.pivot_sensor_presence(vehicle_frames(records)), **missed_measures
    )

    # A gap can only start or end where the set of reporting sensors changes, so most rows can be filtered out.
    mask = col("sensor_mask")
    previous_mask = lag(mask).over(timeline.in_slice)
    next_mask = lead(mask).over(timeline.in_slice)
    stack_args = ", ".join(
        f"'{sensor.name}', {align.presence_column_name(sensor)}, coalesce({missed_col}, 0)"
        for sensor, missed_col in zip(SENSORS, missed_measures, strict=True)
    )
    boundary_samples = (
        presence.withColumn(
            "is_steady", mask.eqNullSafe(previous_mask) & mask.eqNullSafe(next_mask)
        )
        .filter("NOT is_steady")
        .selectExpr(
            "vin",
            "ts_ms",
            f"stack({len(SENSORS)}, {stack_args}) AS (sensor_type, is_heard, missed_so_far)",
        )
        .filter("is_heard")
    )
    gaps = sample_timeline("sensor_type").with_neighbours(
        boundary_samples,
        lambda window: {
            "gap_start_ms": lag("ts_ms").over(window),
            "missed": col("missed_so_far") - lag("missed_so_far").over(window),
        },
    )
    return gaps.filter(f"missed >= {min_missed}").selectExpr(
        "vin", "sensor_type", "gap_start_ms", "ts_ms AS gap_end_ms", "missed"
    )


def sensor_dropouts(
    spark: SparkSession, data_dir: str, min_missed: int = MIN_MISSED
) -> DataFrame:
    """List outages of individual sensors, as opposed to a parked vehicle or a lost connection.

    Returns each gap between a sensor's frames during which the vehicle reported at least ``min_missed`` times.
    """
    return find_dropouts(
        read_input(spark, data_dir, "can_frames"), min_missed=min_missed
    )


def find_stuck_values(
    records: DataFrame, min_samples: int = MIN_STUCK, max_gap_ms: int = 300_000
) -> DataFrame:
    """Find runs of at least ``min_samples`` identical speed or RPM values, ignoring 0 (a stationary vehicle)."""
    samples = get_sensor_samples(records, [SPEED, RPM]).selectExpr(
        "vin", "can_id", "ts_ms", "coalesce(speed_kmh, rpm) AS value"
    )
    runs = Runs(sample_timeline("can_id"), max_gap_ms, "value").summarise(
        samples,
        keep=f"run_rows >= {min_samples} AND stuck_value <> 0",
        stuck_value=Measure(F.max, col("value")),
    )
    return runs.withColumn("sensor_type", decode.sensor_type()).selectExpr(
        "vin",
        "sensor_type",
        "run_start AS start_ms",
        "run_end AS end_ms",
        "run_rows AS samples",
        "stuck_value",
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_samples: int = MIN_STUCK
) -> DataFrame:
    """List periods in which speed or RPM repeats exactly, which is rare for a working sensor.

    Returns each run of at least ``min_samples`` identical non-zero samples, with its time range and value.
    """
    return find_stuck_values(
        read_input(spark, data_dir, "can_frames"), min_samples=min_samples
    )


def find_jumps(
    records: DataFrame,
    min_km: float = 0.1,
    max_kmh: float = geo.MAX_PLAUSIBLE_SPEED_KMH,
) -> DataFrame:
    """Find GPS fixes that are more than ``min_km`` from the previous fix and imply a speed above ``max_kmh``.

    A single outlier usually produces two rows: the jump to it and the jump back.
    """
    fixes = (
        get_sensor_samples(records, [GPS])
        .filter(geo.is_valid_coordinate())
        .select("vin", "ts_ms", struct("latitude", "longitude").alias("position"))
    )
    fix_pairs = sample_timeline().with_neighbours(
        fixes,
        lambda window: {
            "previous_ms": lag("ts_ms").over(window),
            "origin": lag("position").over(window),
        },
    )
    return (
        fix_pairs.withColumn("distance_km", geo.distance_km("origin", "position"))
        .withColumn(
            "implied_kmh",
            expr(f"distance_km / ((ts_ms - previous_ms) / {HOUR // MILLISECOND})"),
        )
        .filter(f"distance_km > {min_km} AND implied_kmh > {max_kmh}")
        .select("vin", "ts_ms", "previous_ms", "distance_km", "implied_kmh")
    )


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List GPS fixes that imply a speed above 300 km/h, which indicates a receiver error.

    Returns each fix with its distance from the previous fix and the implied speed.
    """
    return find_jumps(read_input(spark, data_dir, "can_frames"))
