"""Streaming detection of low battery voltage, engine speed anomalies and hard braking."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    isnotnull,
    lag,
    max_by,
    pmod,
    row_number,
    struct,
)

from fleetframe.functions.layout import ACCEL, BATTERY, GPS, RPM
from fleetframe.operators import align
from fleetframe.operators.frames import vehicle_frames
from fleetframe.operators.lookup import NUM_SALTS
from fleetframe.operators.readings import HARSH_ACCEL
from fleetframe.operators.timeline import Measure, sample_timeline
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.arrivals import EventTimeJob, run_in_arrival_order
from fleetframe.streaming.carry import StatefulLogic
from fleetframe.streaming.event_time import bare_frames, settled_samples
from fleetframe.streaming.runtime import CATCH_UP, StreamSettings

VOLTAGE_ALERT_TABLE = "low_voltage_alerts"
RPM_ANOMALY_TABLE = "rpm_anomalies"
BRAKING_TABLE = "braking_locations"

ALERT_BELOW_V = 11.8
RECOVERED_AT_V = 12.1
BASELINE_SAMPLES = 20
ANOMALY_RPM = 500
ANOMALY_DEVIATIONS = 4
MAX_FIX_AGE_MS = 10_000


def _job(
    frames: Callable[[DataFrame], DataFrame], logic: StatefulLogic
) -> EventTimeJob:
    return EventTimeJob(
        logic.name, frames, bare_frames, logic.start, logic.read_with_open
    )


def _voltage_alerts(samples: DataFrame, open_alerts: DataFrame) -> DataFrame:
    """Return the alerts that are open at any point in the batch.

    An alert carried over from an earlier batch is treated as one sample weighted by its sample count.
    """
    voltages = samples.selectExpr("vin", "ts_ms", "battery_v", "1L AS weight").union(
        open_alerts.selectExpr(
            "vin", "unix_millis(opened_at)", "min_battery_v", "samples"
        )
    )
    is_low = f"battery_v < {ALERT_BELOW_V}D"
    is_recovered = f"battery_v >= {RECOVERED_AT_V}D"
    history = sample_timeline().with_earlier(
        voltages,
        last_sag_ms=Measure(F.max, expr(f"IF({is_low}, ts_ms, NULL)")),
        last_recovery_ms=Measure(F.max, expr(f"IF({is_recovered}, ts_ms, NULL)")),
    )
    # At most one alert falls between two recoveries, from the first low sample to the second recovery.
    return (
        history.filter(f"{is_low} OR last_sag_ms > coalesce(last_recovery_ms, -1)")
        .groupBy("vin", "last_recovery_ms")
        .agg(
            expr("timestamp_millis(min(ts_ms)) AS opened_at"),
            expr(
                f"timestamp_millis(max(ts_ms) FILTER (WHERE {is_recovered})) AS cleared_at"
            ),
            expr(f"sum(weight) FILTER (WHERE NOT {is_recovered}) AS samples"),
            expr("min(battery_v) AS min_battery_v"),
        )
        .drop("last_recovery_ms")
    )


# An alert is upserted when it opens, continues or clears. Open alerts are kept as state between batches.
VOLTAGE_ALERTS = _job(
    partial(vehicle_frames, sensors=[BATTERY]),
    StatefulLogic(
        VOLTAGE_ALERT_TABLE,
        events=partial(settled_samples, sensor=BATTERY),
        carry_schema="vin string, opened_at timestamp, samples bigint, min_battery_v double",
        results=_voltage_alerts,
        next_carry=lambda samples, open_alerts, alerts: alerts.filter(
            "cleared_at IS NULL"
        ),
        key=("vin", "opened_at"),
    ),
)


def stream_low_voltage_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Open an alert when battery voltage falls below 11.8 V, and clear it on recovery to 12.1 V.

    The hysteresis between the thresholds prevents alert flapping when voltage fluctuates.
    Returns one row per alert with its sample count and minimum voltage; ``cleared_at`` is null while it is open.
    """
    return run_in_arrival_order(
        Warehouse(spark, output_dir), data_dir, VOLTAGE_ALERTS, settings
    )


def _union_baseline_samples(samples: DataFrame, baselines: DataFrame) -> DataFrame:
    return samples.select("vin", "ts_ms", "rpm").union(
        baselines.select("vin", inline("samples"))
    )


def _rpm_anomalies(samples: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return the RPM samples that are outliers against their rolling baseline.

    Samples carried over from earlier batches lack a full preceding window, so they are not evaluated again.
    """
    n = BASELINE_SAMPLES

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-n, -1)
        return {
            "oldest_ms": lag("ts_ms", n).over(window),
            "total": F.sum("whole").over(baseline_window),
            "squares": F.sum(expr("whole * whole")).over(baseline_window),
        }

    # RPM values are integers, so scaling by the window size lets both threshold checks use exact arithmetic.
    series = _union_baseline_samples(samples, baselines).withColumn(
        "whole", col("rpm").cast("bigint")
    )
    scaled_diff = f"({n} * whole - total)"
    scaled_variance = f"({n} * squares - total * total)"
    return (
        sample_timeline()
        .with_neighbours(series, compute_rolling_stats, before=n)
        .filter(f"oldest_ms IS NOT NULL AND abs{scaled_diff} > {n * ANOMALY_RPM}")
        .filter(
            f"{n - 1} * {scaled_diff} * {scaled_diff} > {n * ANOMALY_DEVIATIONS**2} * {scaled_variance}"
        )
        .selectExpr(
            "vin",
            "ts_ms",
            "rpm",
            f"total / {n} AS baseline_mean",
            f"sqrt({scaled_variance} / {n * (n - 1)}) AS baseline_stddev",
        )
    )


def _next_baselines(
    samples: DataFrame, baselines: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return the latest samples per vehicle. Spark also applies a small row number limit before the shuffle."""
    row_num = row_number().over(Window.partitionBy("vin").orderBy(desc("ts_ms")))
    latest_df = (
        _union_baseline_samples(samples, baselines)
        .withColumn("recency", row_num)
        .filter(f"recency <= {BASELINE_SAMPLES}")
    )
    return latest_df.groupBy("vin").agg(
        collect_list(struct("ts_ms", "rpm")).alias("samples")
    )


RPM_ANOMALIES = _job(
    partial(vehicle_frames, sensors=[RPM]),
    StatefulLogic(
        RPM_ANOMALY_TABLE,
        events=partial(settled_samples, sensor=RPM),
        carry_schema="vin string, samples array<struct<ts_ms: bigint, rpm: double>>",
        results=_rpm_anomalies,
        next_carry=_next_baselines,
        carry_by_vehicle=True,
    ),
)


def stream_rpm_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Detect engine speed anomalies against a rolling baseline of the vehicle's previous 20 samples.

    A sample is an anomaly if it is more than 500 rpm and more than four standard deviations from the
    baseline mean. Returns the anomalies with their baseline mean and standard deviation.
    """
    return run_in_arrival_order(
        Warehouse(spark, output_dir), data_dir, RPM_ANOMALIES, settings
    )


def _union_gps_fixes(events: DataFrame, last_fixes: DataFrame) -> DataFrame:
    return (
        events.filter(isnotnull(GPS.data_column))
        .select(*last_fixes.columns)
        .union(last_fixes)
    )


def _locate_braking_events(events: DataFrame, last_fixes: DataFrame) -> DataFrame:
    """Match each braking event to its latest GPS fix with an as-of join.

    A frame can be resent any number of times, so the lookup is deduplicated to one row per salted join key.
    """
    salt = pmod(F.hash("record_id"), NUM_SALTS).alias("salt")
    join_keys = ["vin", "ts_ms", "salt"]
    brakings = events.filter("record_id IS NOT NULL").select(
        "record_id", "vin", "ts_ms", ACCEL.data_column, salt
    )
    timeline = (
        brakings.select(*join_keys)
        .distinct()
        .unionByName(_union_gps_fixes(events, last_fixes), allowMissingColumns=True)
    )
    return (
        brakings.join(
            sample_timeline().as_of(timeline, [GPS.data_column], MAX_FIX_AGE_MS),
            join_keys,
        )
        .withColumns(
            {
                **align.decode_signal_values([ACCEL, GPS]),
                "fix_ms": col(f"{GPS.data_column}_at"),
            }
        )
        .select(
            "record_id", "vin", "ts_ms", "accel_x", "fix_ms", "latitude", "longitude"
        )
    )


def _next_last_fixes(
    events: DataFrame, last_fixes: DataFrame, brakings: DataFrame
) -> DataFrame:
    """Return the latest GPS fix per vehicle, dropping fixes too old to match any future braking event."""
    recent_fixes = _union_gps_fixes(events, last_fixes).filter(
        col("ts_ms") >= events.agg(F.max("ts_ms")).first()[0] - MAX_FIX_AGE_MS
    )
    return recent_fixes.groupBy("vin").agg(
        F.max("ts_ms").alias("ts_ms"),
        max_by(GPS.data_column, "ts_ms").alias(GPS.data_column),
    )


def _braking_and_position_frames(records: DataFrame) -> DataFrame:
    return vehicle_frames(records, [ACCEL, GPS]).filter(
        f"can_id = {GPS.can_id} OR accel_x <= -{HARSH_ACCEL}"
    )


def _braking_and_gps_events(frames: DataFrame) -> DataFrame:
    """Aggregate braking and GPS frames into a single event stream.

    Sharing one watermark ensures that a braking event is never emitted before an earlier GPS fix.
    """
    return (
        frames.groupBy(
            "vin",
            "settles_at",
            align.when_sensor(ACCEL, "record_id").alias("braking_id"),
        )
        .agg(
            *(
                max_by("data", align.when_sensor(sensor, "record_id")).alias(
                    sensor.data_column
                )
                for sensor in (ACCEL, GPS)
            )
        )
        .selectExpr(
            "vin",
            "unix_millis(settles_at) AS ts_ms",
            "braking_id AS record_id",
            ACCEL.data_column,
            GPS.data_column,
        )
    )


# Use an as-of join; an interval join would match each braking event to about a hundred GPS fixes.
BRAKING_LOCATIONS = _job(
    _braking_and_position_frames,
    StatefulLogic(
        BRAKING_TABLE,
        events=_braking_and_gps_events,
        carry_schema=f"vin string, ts_ms bigint, {GPS.data_column} bigint",
        results=_locate_braking_events,
        next_carry=_next_last_fixes,
    ),
)


def stream_braking_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Locate hard braking events by joining the acceleration and GPS streams.

    Returns every frame with a deceleration of at least 3 m/s^2, along with the vehicle's latest
    position in the ten seconds up to that frame, or nulls if there is none.
    """
    return run_in_arrival_order(
        Warehouse(spark, output_dir), data_dir, BRAKING_LOCATIONS, settings
    )
