"""Trip segmentation and idling detection."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, struct, when

from fleetframe.functions import geo
from fleetframe.functions.clock import HOUR, SECOND
from fleetframe.operators.readings import (
    TRIP_GAP,
    has_plausible_speed,
    deduplicate_readings,
)
from fleetframe.operators.runs import Runs
from fleetframe.operators.timeline import Measure, reading_timeline
from fleetframe.sources.inputs import read_input

MIN_IDLE_SECONDS = 60


def _with_hop_distance(
    df: DataFrame, window: WindowSpec, from_col: str, to_col: str, since: str
) -> DataFrame:
    """Add ``hop_km``, the distance from the last non-null ``from_col`` fix in earlier rows to this row's ``to_col``.

    The distance is 0 if the earlier fix predates ``since`` or the implied speed is implausible.
    """
    origin = last(from_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    elapsed_hours = f"({to_col}.ts_us - origin.ts_us) / {HOUR}"
    is_valid_hop = f"origin.ts_us >= {since} AND hop_km / ({elapsed_hours}) <= {geo.MAX_PLAUSIBLE_SPEED_KMH}"
    return (
        df.withColumn("origin", origin)
        .withColumn("hop_km", geo.distance_km("origin", to_col))
        .withColumn("hop_km", expr(f"IF({is_valid_hop}, hop_km, 0)"))
    )


def segment_trips(readings: DataFrame) -> DataFrame:
    """Return one row per trip, numbered per vehicle, with its GPS distance and mean and maximum plausible speed."""
    samples = deduplicate_readings(readings).select(
        "vin",
        "ts_us",
        when(has_plausible_speed(), col("speed_kmh")).alias("speed"),
        when(geo.is_valid_coordinate(), struct("ts_us", "latitude", "longitude")).alias(
            "fix"
        ),
    )
    runs = Runs(reading_timeline(), TRIP_GAP)
    measures = {
        "distance_km": Measure(F.sum, col("hop_km")),
        "speed_sum": Measure(F.sum, col("speed")),
        "speeds": Measure(F.sum, expr("IF(speed IS NULL, NULL, 1)")),
        "max_speed_kmh": Measure(F.max, col("speed")),
    }
    partial_trips = runs.pieces(
        _with_hop_distance(
            runs.cut(samples), runs.timeline.in_slice, "fix", "fix", since="piece_start"
        ),
        first_fix=Measure(F.min, col("fix")),
        last_fix=Measure(F.max, col("fix")),
        **measures,
    )
    # Add the distance between consecutive parts of a trip after stitching them together.
    stitched = _with_hop_distance(
        runs.stitch(partial_trips),
        runs.across_pieces,
        "last_fix",
        "first_fix",
        since="run_start",
    )
    trips = runs.merge(
        stitched.withColumn("distance_km", expr("distance_km + hop_km")), **measures
    )
    # Trips are over five minutes apart, so a vin partition has at most 288 rows per day regardless of input volume.
    return trips.selectExpr(
        "vin",
        "row_number() OVER (PARTITION BY vin ORDER BY run_start) AS trip_no",
        "timestamp_micros(run_start) AS start_time",
        "timestamp_micros(run_end) AS end_time",
        "run_rows AS readings",
        "distance_km",
        "speed_sum / speeds AS avg_speed_kmh",
        "max_speed_kmh",
    )


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trip, where a gap of more than five minutes between readings ends a trip.

    Each row has the trip number, time range, distance, and mean and maximum speed. Implausible speeds
    and GPS jumps are excluded from these metrics.
    """
    return segment_trips(read_input(spark, data_dir, "sensor_readings"))


def find_idling(readings: DataFrame, min_seconds: int = MIN_IDLE_SECONDS) -> DataFrame:
    """Find runs of at least ``min_seconds`` with zero speed and positive RPM, skipping readings missing either."""
    states = (
        deduplicate_readings(readings)
        .filter("speed_kmh IS NOT NULL AND rpm IS NOT NULL")
        .selectExpr("vin", "ts_us", "rpm", "speed_kmh = 0 AND rpm > 0 AS idles")
    )
    episodes = Runs(reading_timeline(), TRIP_GAP, "idles").summarise(
        states,
        keep=f"is_idle AND run_end - run_start >= {min_seconds * SECOND}",
        is_idle=Measure(F.max, col("idles")),
        rpm_sum=Measure(F.sum, col("rpm")),
    )
    return episodes.selectExpr(
        "vin",
        "timestamp_micros(run_start) AS start_time",
        "timestamp_micros(run_end) AS end_time",
        f"(run_end - run_start) / {SECOND} AS idle_seconds",
        "run_rows AS readings",
        "rpm_sum / run_rows AS avg_rpm",
    )


def idle_episodes(
    spark: SparkSession, data_dir: str, min_seconds: int = MIN_IDLE_SECONDS
) -> DataFrame:
    """List idling episodes that waste fuel: at least ``min_seconds`` stationary with the engine running.

    Returns each episode with its time range and mean RPM.
    """
    return find_idling(
        read_input(spark, data_dir, "sensor_readings"), min_seconds=min_seconds
    )
