"""Fuel analytics: refuel detection, fuel level smoothing, and consumption by model and speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead

from fleetframe.functions import decode
from fleetframe.functions.clock import HOUR, MILLISECOND, SECOND
from fleetframe.functions.layout import FUEL
from fleetframe.functions.numbers import floor_to, is_finite, percent
from fleetframe.operators.frames import get_sensor_samples
from fleetframe.operators.readings import (
    TRIP_GAP,
    has_plausible_speed,
    deduplicate_readings,
)
from fleetframe.operators.runs import Runs
from fleetframe.operators.smoothing import exponential_moving_average
from fleetframe.operators.timeline import reading_timeline, sample_timeline
from fleetframe.sources.inputs import read_input

FULL_LEVEL = 255
REFILL_LEVELS = 26  # about 10% of tank capacity
MAX_SLOSH_PCT = (
    5  # a larger increase between consecutive readings is treated as a refill
)


def filter_known_tank_capacity(vehicles: DataFrame) -> DataFrame:
    """Return vehicles with a finite, positive tank capacity, which is needed to convert fuel levels to litres."""
    return vehicles.filter(is_finite("tank_litres") & (col("tank_litres") > 0))


def fuel_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and keep those with a plausible speed and fuel level."""
    return deduplicate_readings(readings).filter(
        has_plausible_speed() & expr("fuel_pct BETWEEN 0 AND 100")
    )


def _fuel_samples(records: DataFrame) -> DataFrame:
    return get_sensor_samples(records, [FUEL]).select(
        "vin", "ts_ms", "fuel_pct", decode.field(*FUEL.signals).alias("level")
    )


def find_refills(
    records: DataFrame, vehicles: DataFrame, min_increase: int = REFILL_LEVELS
) -> DataFrame:
    """Return samples where the raw fuel level increases by at least ``min_increase``.

    The next sample must confirm the increase to rule out fuel slosh. ``litres`` is null if the tank
    capacity is unknown.
    """
    samples_with_neighbours = sample_timeline().with_neighbours(
        _fuel_samples(records),
        lambda window: {
            "previous_ms": lag("ts_ms").over(window),
            "before_pct": lag("fuel_pct").over(window),
            "level_before": lag("level").over(window),
            "level_next": lead("level").over(window),
        },
        after=1,
    )
    refills = samples_with_neighbours.filter(
        f"level - level_before >= {min_increase} AND level_next - level_before >= {min_increase}"
    )
    return refills.join(filter_known_tank_capacity(vehicles), "vin", "left").selectExpr(
        "vin",
        "ts_ms",
        "previous_ms",
        "before_pct",
        "fuel_pct AS after_pct",
        f"(level - level_before) / {FULL_LEVEL} * tank_litres AS litres",
    )


def refuel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect refuel events from fuel gauge data for reconciliation against receipts.

    Returns each sustained increase of about 10% of tank capacity or more, with the levels before and
    after and, if the capacity is known, the litres added.
    """
    return find_refills(
        read_input(spark, data_dir, "can_frames"),
        read_input(spark, data_dir, "vehicles"),
    )


def smooth_fuel_level(
    records: DataFrame, alpha: float = 0.1, min_jump: int = REFILL_LEVELS
) -> DataFrame:
    """Return each fuel sample with its exponential moving average.

    The average resets on a new trip or a raw level change of at least ``min_jump``, flagged by ``restarted``.
    """
    runs = Runs(
        sample_timeline(),
        TRIP_GAP // MILLISECOND,
        "level",
        lambda prev, curr: F.abs(curr - prev) >= min_jump,
    )
    labelled = runs.label(_fuel_samples(records))
    smoothed = exponential_moving_average(
        labelled, ["vin", "run_start"], "run_position", "fuel_pct", alpha
    )
    return smoothed.selectExpr(
        "vin",
        "ts_ms",
        "fuel_pct",
        "run_position = 0 AS restarted",
        "smoothed AS smoothed_pct",
    )


def smoothed_fuel_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth fuel levels for display, filtering out slosh from cornering and braking.

    The exponential moving average resets (``restarted``) after a time gap or a level jump, so refills
    appear immediately.
    """
    return smooth_fuel_level(read_input(spark, data_dir, "can_frames"))


def consumption(
    readings: DataFrame,
    vehicles: DataFrame,
    band_kmh: int = 30,
    max_step_seconds: int = 30,
) -> DataFrame:
    """Aggregate distance and litres used by vehicle model and speed band.

    Each step between consecutive readings uses the later reading's speed. Small level increases count as
    negative consumption so that slosh cancels out. Refills and steps over ``max_step_seconds`` are excluded.
    """
    levels = fuel_readings(readings).select("vin", "ts_us", "speed_kmh", "fuel_pct")
    # Pre-aggregate so the join with the vehicle registry sees only one row per vehicle and speed band.
    per_vehicle = (
        reading_timeline()
        .with_previous(levels, ["ts_us", "fuel_pct"], max_step_seconds * SECOND)
        .filter(f"fuel_pct - previous_fuel_pct <= {MAX_SLOSH_PCT}")
        .groupBy("vin", floor_to("speed_kmh", band_kmh).cast("int").alias("speed_band"))
        .agg(
            expr("count(*) AS steps"),
            expr(f"sum(speed_kmh * ((ts_us - previous_ts_us) / {HOUR})) AS km"),
            expr("sum(previous_fuel_pct - fuel_pct) AS used_pct"),
        )
    )
    return (
        per_vehicle.join(filter_known_tank_capacity(vehicles), "vin")
        .groupBy("model_name", "speed_band")
        .agg(
            expr("sum(steps) AS step_count"),
            expr("sum(km) AS distance_km"),
            expr("sum(used_pct / 100 * tank_litres) AS litres"),
        )
        .withColumn("litres_per_100km", percent("litres", "distance_km"))
    )


def fuel_efficiency_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute actual fuel consumption per vehicle model and 30 km/h band, for purchasing and speed policies.

    Returns the distance driven, the litres used and the litres per 100 km.
    """
    return consumption(
        read_input(spark, data_dir, "sensor_readings"),
        read_input(spark, data_dir, "vehicles"),
    )
