"""Monitoring of the wide table's completeness, value ranges and volume.

All reports derive from the single row returned by ``compute_table_statistics``. The job therefore scans
the table once, and a report requested on its own computes only the aggregates it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from fleetframe.functions.clock import seconds_between
from fleetframe.functions.layout import FRAME_BYTES, SENSORS
from fleetframe.functions.numbers import BYTES_PER_MB, finite_or_null, percent
from fleetframe.operators import align
from fleetframe.operators.frames import vehicle_frames
from fleetframe.operators.summary import cast_measures_to_double, sort_latest_first
from fleetframe.plans.status import table_sizes
from fleetframe.sources.inputs import read_input
from fleetframe.sources.warehouse import SUMMARY_TABLE, WIDE_TABLE, Warehouse

# Display name, column and decimal places of the profiled metrics.
_METRICS = (
    ("Speed (km/h)", "speed_kmh", 2),
    ("RPM", "rpm", 0),
    ("Fuel (%)", "fuel_pct", 1),
)
_STATISTICS = ("min", "avg", "max", "stddev")
_FILL_RATES = {
    "speed_fill_pct": "speed_kmh",
    "rpm_fill_pct": "rpm",
    "fuel_fill_pct": "fuel_pct",
    "gps_fill_pct": "latitude",
}
_MINUTES_PER_DAY = 24 * 60
_MB_PER_TB = 1024 * 1024


def compute_table_statistics(wide: DataFrame) -> DataFrame:
    """Return one row with the wide table's row count, time range and statistics over its finite values."""
    return wide.withColumns(
        {column: finite_or_null(column) for column in _FILL_RATES.values()}
    ).selectExpr(
        "count(*) AS total_records",
        "min(event_time) AS first_event",
        "max(event_time) AS last_event",
        *(f"count({column}) AS count_{column}" for column in _FILL_RATES.values()),
        *(
            f"{stat}({column}) AS {stat}_{column}"
            for _, column, _ in _METRICS
            for stat in _STATISTICS
        ),
    )


def completeness(table_stats: DataFrame) -> DataFrame:
    """Return the time span and each sensor's fill rate as a percentage of rows."""
    return table_stats.select(
        "total_records",
        "first_event",
        "last_event",
        expr(
            "round((unix_seconds(last_event) - unix_seconds(first_event)) / 60, 1) AS duration_min"
        ),
        *(
            F.round(percent(f"count_{column}", "total_records"), 1).alias(name)
            for name, column in _FILL_RATES.items()
        ),
    )


def profile(table_stats: DataFrame) -> DataFrame:
    """Return one row per metric with its count, range, mean and sample standard deviation."""
    metric_structs = (
        struct(
            lit(metric).alias("metric"),
            col(f"count_{column}").alias("samples"),
            *(
                F.round(f"{stat}_{column}", decimals).alias(f"{stat}_val")
                for stat in _STATISTICS
            ),
        )
        for metric, column, decimals in _METRICS
    )
    return table_stats.select(inline(array(*metric_structs)))


def throughput(table_stats: DataFrame) -> DataFrame:
    """Estimate the wide row rate and equivalent raw frame volume. Rates are null if there is no time span."""
    duration = coalesce(seconds_between("first_event", "last_event"), lit(0.0))
    return (
        table_stats.select("total_records", duration.alias("duration_sec"))
        .withColumn("records_per_sec", try_divide("total_records", "duration_sec"))
        .withColumn(
            "mb_per_min",
            col("records_per_sec") * (len(SENSORS) * FRAME_BYTES) * 60 / BYTES_PER_MB,
        )
        .withColumn("tb_per_day", col("mb_per_min") * _MINUTES_PER_DAY / _MB_PER_TB)
    )


def monitor(wide: DataFrame, summary: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write all monitoring reports and return the fill rates."""
    warehouse.deliver(
        wide_measurements=compute_table_statistics(wide),
        summary_full=sort_latest_first(cast_measures_to_double(summary)),
        monitored_tables=table_sizes({WIDE_TABLE: wide, SUMMARY_TABLE: summary}),
    )
    stats = warehouse.report("wide_measurements").read()
    warehouse.deliver(
        fill_rates=completeness(stats),
        metric_profile=profile(stats),
        throughput_estimate=throughput(stats),
    )
    return warehouse.report("fill_rates").read()


def monitoring_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the wide table and the minute summary.

    Returns the time span and fill rates. The metric profile, throughput, full summary and table sizes
    are written as reports.
    """
    wide = read_input(spark, data_dir, "wide_history")
    summary = read_input(spark, data_dir, "summary_extract")
    return monitor(wide, summary, Warehouse(spark, output_dir))


def fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's time span and fill rates directly from the raw records.

    A wide table of complete rows always has 100% fill rates, so this counts every vehicle and timestamp
    with at least one frame.
    """
    return completeness(
        compute_table_statistics(
            align.by_key(vehicle_frames(read_input(spark, data_dir, "can_frames")))
        )
    )


def metric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of speed, RPM and fuel level.

    Implausible values are retained so that decoding or scaling errors are easy to spot.
    """
    return profile(
        compute_table_statistics(read_input(spark, data_dir, "wide_history"))
    )


def throughput_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's raw data volume from the wide table, for capacity planning.

    Returns rows per second, megabytes per minute and terabytes per day, assuming six frames per row.
    """
    return throughput(
        compute_table_statistics(read_input(spark, data_dir, "wide_history"))
    )
