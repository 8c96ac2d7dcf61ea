"""Driving behaviour: harsh manoeuvres, driver scores, and the correlation between engine and road speed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, expr, lit

from fleetframe.functions.clock import SECOND
from fleetframe.functions.layout import ACCEL
from fleetframe.operators.frames import get_sensor_samples
from fleetframe.operators.readings import (
    HARSH_ACCEL,
    SPEED_LIMIT_KMH,
    has_plausible_speed,
    deduplicate_readings,
)
from fleetframe.operators.runs import Runs
from fleetframe.operators.timeline import (
    Measure,
    drop_overlap_rows,
    reading_timeline,
    sample_timeline,
)
from fleetframe.sources.inputs import read_input

EMERGENCY_BRAKING = (
    "accel_x BETWEEN -15 AND -4"  # in m/s^2; anything stronger is a sensor fault
)
RUNNING_ENGINE = "rpm BETWEEN 700 AND 7000"
MIN_READINGS = 30
BRAKING_CONTEXT_SECONDS = 10

# Points deducted when all of a vehicle's moving readings are harsh, or all exceed the speed limit.
HARSH_PENALTY = 500
SPEEDING_PENALTY = 100


def find_harsh_events(
    records: DataFrame, threshold: float = HARSH_ACCEL, max_gap_ms: int = 30_000
) -> DataFrame:
    """Find runs of braking, acceleration or cornering samples of at least ``threshold`` m/s^2, with their peaks.

    The two axes are evaluated independently, so braking in a curve produces one event of each kind.
    """
    axis_samples = (
        get_sensor_samples(records, [ACCEL])
        .selectExpr(
            "vin",
            "ts_ms",
            "stack(2, false, accel_x, true, abs(accel_y)) AS (is_sideways, accel)",
        )
        .withColumn(
            "direction", expr(f"IF(abs(accel) >= {threshold}, signum(accel), 0)")
        )
    )
    events = Runs(sample_timeline("is_sideways"), max_gap_ms, "direction").summarise(
        axis_samples,
        keep="side <> 0",
        side=Measure(F.max, col("direction")),
        peak=Measure(F.max, F.abs("accel")),
    )
    return events.selectExpr(
        "vin",
        "CASE WHEN is_sideways THEN 'corner' WHEN side < 0 THEN 'brake' ELSE 'accelerate' END AS kind",
        "run_start AS start_ms",
        "run_end AS end_ms",
        "run_rows AS samples",
        "peak",
    )


def harsh_driving_events(
    spark: SparkSession, data_dir: str, threshold: float = HARSH_ACCEL
) -> DataFrame:
    """List manoeuvres of at least ``threshold`` (3 m/s^2 by default), for driver coaching.

    Consecutive samples are grouped into one brake, accelerate or corner event, with its time range and
    peak acceleration.
    """
    return find_harsh_events(
        read_input(spark, data_dir, "can_frames"), threshold=threshold
    )


def score_vehicles(
    readings: DataFrame, vehicles: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Score each vehicle from 0 to 100, penalising the share of moving readings that are harsh or speeding.

    Tied scores get the same ``fleet_rank``. The rank is null for vehicles without a known fleet.
    """
    penalty_sql = (
        f"({HARSH_PENALTY} * harsh + {SPEEDING_PENALTY} * speeding) DIV moving"
    )
    scores = (
        deduplicate_readings(readings)
        .filter(has_plausible_speed() & (col("speed_kmh") > 0))
        .groupBy("vin")
        .agg(
            expr("count(*) AS moving"),
            expr(
                f"count_if(greatest(abs(accel_x), abs(accel_y)) >= {HARSH_ACCEL}) AS harsh"
            ),
            expr(f"count_if(speed_kmh > {SPEED_LIMIT_KMH}) AS speeding"),
        )
        .filter(f"moving >= {min_readings}")
        .withColumn("score", expr(f"CAST(greatest(100 - {penalty_sql}, 0) AS INT)"))
        .join(vehicles.select("vin", "fleet_id"), "vin", "left")
    )
    # Rank from each fleet's score histogram (at most 101 rows), so no task has to sort a whole fleet.
    rank_window = (
        Window.partitionBy("fleet_id")
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        scores.groupBy("fleet_id", "score")
        .count()
        .withColumn(
            "fleet_rank",
            (coalesce(F.sum("count").over(rank_window), lit(0)) + 1).cast("int"),
        )
    )
    return scores.join(ranks, ["fleet_id", "score"], "left").select(
        "vin", "fleet_id", "moving", "harsh", "speeding", "score", "fleet_rank"
    )


def driver_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a driving score from 0 to 100 for each vehicle and rank it within its fleet.

    Points are deducted for the share of moving readings that are harsh or above 120 km/h. Vehicles with
    fewer than 30 moving readings are excluded.
    """
    return score_vehicles(
        read_input(spark, data_dir, "sensor_readings"),
        read_input(spark, data_dir, "vehicles"),
    )


def find_readings_around_braking(
    readings: DataFrame, seconds: int = BRAKING_CONTEXT_SECONDS
) -> DataFrame:
    """Return the readings within ``seconds`` of each emergency braking onset.

    An onset is an emergency braking reading with no other in the preceding ``seconds``. Onsets are therefore
    more than ``seconds`` apart, so a reading can match only the latest onset at or before it and the first
    one after it. Two running aggregates find these without a self-join.
    """
    context_us = seconds * SECOND
    timeline = reading_timeline()
    value_cols = ["speed_kmh", "accel_x", "accel_y", "latitude", "longitude"]
    preceding_window = timeline.in_slice.rowsBetween(Window.unboundedPreceding, -1)
    running_window = timeline.in_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    following_window = timeline.in_slice.orderBy(desc("ts_us")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Double the lookback: detecting an onset at the start of the context requires the interval before it too.
    with_onsets = (
        timeline.overlapped(
            deduplicate_readings(readings).select("vin", "ts_us", *value_cols),
            back=2 * context_us,
            ahead=context_us,
        )
        .withColumn("hard_us", expr(f"IF({EMERGENCY_BRAKING}, ts_us, NULL)"))
        .withColumn("last_hard_us", F.max("hard_us").over(preceding_window))
        .withColumn(
            "onset_us",
            expr(f"IF(hard_us - last_hard_us <= {context_us}, NULL, hard_us)"),
        )
        .withColumn("last_onset_us", F.max("onset_us").over(running_window))
        .withColumn("next_onset_us", F.min("onset_us").over(following_window))
    )
    return (
        drop_overlap_rows(with_onsets)
        .withColumn("trigger_us", explode(array("last_onset_us", "next_onset_us")))
        .filter(f"abs(ts_us - trigger_us) <= {context_us}")
        .selectExpr(
            "vin",
            "timestamp_micros(trigger_us) AS trigger_time",
            "timestamp_micros(ts_us) AS event_time",
            *value_cols,
        )
    )


def braking_event_context(
    spark: SparkSession, data_dir: str, seconds: int = BRAKING_CONTEXT_SECONDS
) -> DataFrame:
    """Extract the readings within ``seconds`` (ten by default) of each emergency braking event.

    The output is used to tune driver assistance systems. Each reading is tagged with the
    ``trigger_time`` of its event.
    """
    return find_readings_around_braking(
        read_input(spark, data_dir, "sensor_readings"), seconds=seconds
    )


def fit_rpm_to_speed(
    readings: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Fit ``rpm = intercept + slope * speed_kmh`` and compute the Pearson correlation per vehicle.

    Vehicles with constant speed or RPM are excluded.
    """
    return (
        deduplicate_readings(readings)
        .filter(has_plausible_speed() & expr(RUNNING_ENGINE))
        .groupBy("vin")
        .agg(
            expr("count(*) AS pairs"),
            expr(
                "try_divide(covar_pop(speed_kmh, rpm), stddev_pop(speed_kmh) * stddev_pop(rpm)) AS correlation"
            ),
            expr("regr_slope(rpm, speed_kmh) AS slope"),
            expr("regr_intercept(rpm, speed_kmh) AS intercept"),
            expr(
                "min(speed_kmh) < max(speed_kmh) AND min(rpm) < max(rpm) AS both_vary"
            ),
        )
        .filter(f"pairs >= {min_readings} AND both_vary")
        .drop("both_vary")
    )


def rpm_speed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of engine speed on road speed to characterise each vehicle's drivetrain.

    A weak correlation or an unusual slope may indicate a slipping clutch or a faulty sensor.
    """
    return fit_rpm_to_speed(read_input(spark, data_dir, "sensor_readings"))
