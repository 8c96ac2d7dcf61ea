"""The analysis job: statistics and chart data from the wide table and the minute summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, isnotnull

from fleetframe.functions.numbers import finite_or_null, floor_to, is_finite
from fleetframe.operators.ordering import preview_rows, top_rows
from fleetframe.operators.summary import sort_latest_first
from fleetframe.plans.status import table_sizes
from fleetframe.sources.inputs import read_input
from fleetframe.sources.warehouse import (
    SUMMARY_TABLE,
    WIDE_TABLE,
    Warehouse,
    create_metrics_row,
)

SPEED_BUCKET_KMH = 10
PREVIEW_ROWS = 10

# Decimal places for display.
_SUMMARY_DECIMALS = {
    "avg_speed_kmh": 2,
    "max_speed_kmh": 2,
    "avg_rpm": 0,
    "min_fuel_pct": 1,
}
_MEANS = {
    "avg_speed_kmh": ("speed_kmh", 2),
    "avg_rpm": ("rpm", 0),
    "avg_fuel_pct": ("fuel_pct", 1),
    "avg_lat": ("latitude", 5),
    "avg_lon": ("longitude", 5),
}


def overall_statistics(wide: DataFrame) -> DataFrame:
    """Return one row with the row count, time range and rounded means, ignoring non-finite values."""
    return wide.agg(
        count("*").alias("total_records"),
        F.min("event_time").alias("oldest_event"),
        F.max("event_time").alias("latest_event"),
        *(
            F.round(avg(finite_or_null(column)), scale).alias(name)
            for name, (column, scale) in _MEANS.items()
        ),
    )


def histogram(wide: DataFrame, bucket_kmh: int = SPEED_BUCKET_KMH) -> DataFrame:
    """Count rows with a finite speed per bucket. Buckets are labelled by their lower bound."""
    return (
        wide.filter(is_finite("speed_kmh"))
        .groupBy(floor_to("speed_kmh", bucket_kmh).alias("speed_bucket"))
        .agg(count("*").alias("record_count"))
        .orderBy("speed_bucket")
    )


def round_for_display(summary: DataFrame) -> DataFrame:
    """Round the summary measures. Rounding precedes the cast to double so that decimal ties round correctly."""
    rounded_cols = (
        F.round(name, scale).cast("double").alias(name)
        for name, scale in _SUMMARY_DECIMALS.items()
    )
    return sort_latest_first(
        summary.select("window_start", "sensor_type", "frame_count", *rounded_cols)
    )


def map_points(wide: DataFrame, max_points: int = 10_000) -> DataFrame:
    """Return the latest GPS positions, breaking ties by coordinates so that the result is deterministic."""
    valid_df = wide.filter(
        isnotnull("event_time") & is_finite("latitude") & is_finite("longitude")
    )
    positions = valid_df.selectExpr("latitude AS lat", "longitude AS lon", "event_time")
    return top_rows(positions, max_points, desc("event_time"), "lat", "lon")


def scatter_points(wide: DataFrame, max_points: int = 5_000) -> DataFrame:
    """Return the earliest rows in which both speed and RPM are finite."""
    columns = ["event_time", "speed_kmh", "rpm"]
    valid_df = wide.filter(
        isnotnull("event_time") & is_finite("speed_kmh") & is_finite("rpm")
    )
    return top_rows(valid_df.select(*columns), max_points, *columns)


def analyse(wide: DataFrame, summary: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write all analysis reports and return the overall statistics."""
    warehouse.deliver(
        overall_stats=overall_statistics(wide),
        wide_schema=create_metrics_row(warehouse.spark, **dict(wide.dtypes)).unpivot(
            [], wide.columns, "column", "type"
        ),
        wide_preview=preview_rows(wide, PREVIEW_ROWS),
        speed_histogram=histogram(wide),
        summary_rounded=round_for_display(summary),
        latest_gps_points=map_points(wide),
        rpm_speed_points=scatter_points(wide),
        analysed_tables=table_sizes({WIDE_TABLE: wide, SUMMARY_TABLE: summary}),
    )
    return warehouse.report("overall_stats").read()


def analysis_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Analyse the wide table and the minute summary.

    Returns the overall statistics. The schema, preview, four chart datasets and table sizes are written as reports.
    """
    wide = read_input(spark, data_dir, "wide_history")
    summary = read_input(spark, data_dir, "summary_extract")
    return analyse(wide, summary, Warehouse(spark, output_dir))


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table's row count, time range and means without writing the other analysis reports."""
    return overall_statistics(read_input(spark, data_dir, "wide_history"))


def speed_histogram(
    spark: SparkSession, data_dir: str, bucket_kmh: int = SPEED_BUCKET_KMH
) -> DataFrame:
    """Count the wide table's rows per speed bucket (10 km/h by default), in ascending order, for a bar chart."""
    return histogram(read_input(spark, data_dir, "wide_history"), bucket_kmh=bucket_kmh)


def summary_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute summary for display, latest minute first and rounded to the sensors' precision."""
    return round_for_display(read_input(spark, data_dir, "summary_extract"))


def latest_gps_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10,000 most recent positions, roughly the most a browser can render on a map."""
    return map_points(read_input(spark, data_dir, "wide_history"))


def rpm_speed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 rows with both speed and RPM, for a scatter plot.

    These cover only the start of the table; ``stratified_scatter_sample`` samples the full table.
    """
    return scatter_points(read_input(spark, data_dir, "wide_history"))
