"""Daily fleet and vehicle metrics: usage, machine learning features, and battery health."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    max_by,
    regr_slope,
    try_divide,
    unix_date,
)

from fleetframe.functions.clock import MINUTE, period_start, utc_date
from fleetframe.functions.layout import BATTERY, RPM, SPEED
from fleetframe.operators import align
from fleetframe.operators.frames import vehicle_frames
from fleetframe.operators.readings import has_plausible_voltage, deduplicate_readings
from fleetframe.sources.inputs import read_input
from fleetframe.sources.warehouse import Warehouse

FEATURE_TABLE = "vehicle_features"
FEATURE_KEY = ("vin", "feature_date")
TRAILING_DAYS = 7


def daily_usage(records: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute active vehicles, active minutes and peak concurrent vehicles per fleet and event date.

    A vehicle is active in each minute in which it has a valid frame.
    """
    fleet_vehicles = vehicles.filter("fleet_id IS NOT NULL").select("vin", "fleet_id")
    active_minutes = (
        vehicle_frames(records)
        .select("vin", period_start("event_time", MINUTE).alias("minute"))
        .distinct()
        .join(fleet_vehicles, "vin")
        .withColumn("event_date", utc_date("minute"))
    )
    group_cols = ["fleet_id", "event_date"]
    # Grouping sets produce the per-vehicle and per-minute rows for each fleet and day in a single pass.
    subtotals = active_minutes.groupingSets(
        [[*group_cols, "vin"], [*group_cols, "minute"]], *group_cols, "vin", "minute"
    ).agg(expr("IF(minute IS NULL, NULL, count(*)) AS at_once"))
    usage = subtotals.groupBy(*group_cols).agg(
        expr("count(vin) AS active_vehicles"),
        expr("sum(at_once) AS active_minutes"),
        expr("max(at_once) AS peak_vehicles"),
        expr(
            "min_by(minute, struct(-at_once, minute)) FILTER (WHERE minute IS NOT NULL) AS peak_minute"
        ),
    )
    fleet_sizes = fleet_vehicles.groupBy("fleet_id").agg(count("*").alias("registered"))
    return usage.join(fleet_sizes, "fleet_id").select(
        *group_cols, "registered", *usage.drop(*group_cols).columns
    )


def fleet_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily and peak-minute fleet utilisation, for capacity planning.

    Returns one row per fleet and day with registered and active vehicles, active minutes and peak concurrency.
    """
    return daily_usage(
        read_input(spark, data_dir, "can_frames"),
        read_input(spark, data_dir, "vehicles"),
    )


def vehicle_features(records: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day features per vehicle and date.

    The window runs over daily aggregates rather than raw samples.
    """
    daily_stats = (
        align.pivot_sensor_data(vehicle_frames(records))
        .withColumns(align.decode_signal_values([SPEED, RPM, BATTERY]))
        .groupBy("vin", utc_date("timestamp_millis(ts_ms)").alias("feature_date"))
        .agg(
            F.sum(align.count_sensors_present()).alias("samples_1d"),
            F.sum("speed_kmh").alias("speed_sum"),
            count("speed_kmh").alias("speeds"),
            F.max("rpm").alias("max_rpm"),
            F.sum("battery_v").alias("voltage_sum"),
            count("battery_v").alias("voltages"),
            F.min("battery_v").alias("min_voltage"),
        )
    )
    week_window = (
        Window.partitionBy("vin")
        .orderBy("day_number")
        .rangeBetween(1 - TRAILING_DAYS, Window.currentRow)
    )
    enriched = daily_stats.join(vehicles, "vin", "left").withColumn(
        "day_number", unix_date("feature_date")
    )
    return enriched.select(
        *FEATURE_KEY,
        "model_name",
        "samples_1d",
        F.sum("samples_1d").over(week_window).alias("samples_7d"),
        count("*").over(week_window).cast("int").alias("active_days_7d"),
        try_divide(
            F.sum("speed_sum").over(week_window), F.sum("speeds").over(week_window)
        ).alias("avg_speed_7d"),
        F.max("max_rpm").over(week_window).alias("max_rpm_7d"),
        try_divide(
            F.sum("voltage_sum").over(week_window), F.sum("voltages").over(week_window)
        ).alias("avg_battery_v_7d"),
        F.min("min_voltage").over(week_window).alias("min_battery_v_7d"),
    )


def vehicle_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily and trailing seven-day usage and health features per vehicle.

    No row depends on a later date, so the table can be used for training without leaking future data.
    """
    features = vehicle_features(
        read_input(spark, data_dir, "can_frames"),
        read_input(spark, data_dir, "vehicles"),
    )
    return (
        Warehouse(spark, output_dir)
        .table(FEATURE_TABLE)
        .replace(features, FEATURE_KEY)
        .read()
    )


def voltage_trends(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the least-squares slope of daily mean voltage for each vehicle with at least ``min_days`` of data.

    All days are weighted equally.
    """
    return (
        deduplicate_readings(readings)
        .filter(has_plausible_voltage())
        .groupBy("vin", utc_date("event_time").alias("day"))
        .agg(avg("battery_v").alias("mean_v"), F.min("battery_v").alias("min_v"))
        .groupBy("vin")
        .agg(
            count("*").cast("int").alias("days_seen"),
            F.max("day").alias("last_date"),
            max_by("mean_v", "day").alias("last_mean_v"),
            F.min("min_v").alias("min_v"),
            regr_slope("mean_v", unix_date("day")).alias("slope_v_per_day"),
        )
        .filter(f"days_seen >= {min_days}")
    )


def battery_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each battery's daily mean voltage. A downward trend is an early warning of failure.

    Returns the slope in volts per day, the latest daily mean and the minimum voltage for vehicles with at
    least three days of data.
    """
    return voltage_trends(read_input(spark, data_dir, "sensor_readings"))
