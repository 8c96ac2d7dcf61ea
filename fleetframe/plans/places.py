"""Geospatial analytics: GPS density grids, route simplification and stop hotspots."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, expr, lit

from fleetframe.functions import decode, geo
from fleetframe.functions.clock import MILLISECOND
from fleetframe.functions.layout import GPS
from fleetframe.operators.components import label_grid_components
from fleetframe.operators.frames import get_sensor_samples
from fleetframe.operators.polyline import simplify
from fleetframe.operators.readings import TRIP_GAP, deduplicate_readings
from fleetframe.operators.runs import Runs
from fleetframe.operators.timeline import sample_timeline
from fleetframe.sources.inputs import read_input
from fleetframe.sources.scratch import materialise

CELL_SIZES = (1_000, 10_000, 100_000)  # in the frame's units of 0.00001 degrees
ROUTE_TOLERANCE = 0.0002  # in degrees
MIN_STOPS = 3


def _positions(records: DataFrame) -> DataFrame:
    return get_sensor_samples(records, [GPS]).filter(geo.is_valid_coordinate())


def density_grid(
    records: DataFrame, cell_sizes: Sequence[int] = CELL_SIZES
) -> DataFrame:
    """Return the GPS fix count, distinct vehicle count and latest timestamp per grid cell.

    Cells are indexed from the south pole and the antimeridian. Fixes are pre-aggregated per vehicle at
    the finest resolution before being exploded by cell size.
    """
    base_size = math.gcd(*cell_sizes)
    latitude, longitude = map(decode.field, GPS.signals)
    vehicle_cells = (
        _positions(records)
        .withColumns({"y": latitude, "x": longitude})
        .groupBy(
            "vin", expr(f"y - y % {base_size} AS y"), expr(f"x - x % {base_size} AS x")
        )
        .agg(count("*").alias("fixes"), F.max("ts_ms").alias("last_ts_ms"))
    )
    return (
        vehicle_cells.withColumn("cell_size", explode(lit(list(cell_sizes))))
        .groupBy(
            "cell_size",
            expr("int(y DIV cell_size) AS cell_y"),
            expr("int(x DIV cell_size) AS cell_x"),
        )
        .agg(
            F.sum("fixes").alias("fixes"),
            count_distinct("vin").alias("vehicles"),
            F.max("last_ts_ms").alias("last_ts_ms"),
        )
    )


def gps_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GPS fixes and vehicles per grid cell of 0.01, 0.1 and 1 degree, for a zoomable heat map."""
    return density_grid(read_input(spark, data_dir, "can_frames"))


def thin_routes(
    records: DataFrame, tolerance_degrees: float = ROUTE_TOLERANCE
) -> DataFrame:
    """Simplify each trip's polyline to within ``tolerance_degrees``, preserving both endpoints."""
    positions = _positions(records).select("vin", "ts_ms", "latitude", "longitude")
    routes = Runs(sample_timeline(), TRIP_GAP // MILLISECOND).label(positions)
    simplified = simplify(
        routes,
        ["vin", "run_start"],
        "run_position",
        "longitude",
        "latitude",
        tolerance_degrees,
    )
    return simplified.selectExpr(
        "vin", "ts_ms", "run_start AS route_start_ms", "latitude", "longitude"
    )


def simplify_routes(
    spark: SparkSession, data_dir: str, tolerance_degrees: float = ROUTE_TOLERANCE
) -> DataFrame:
    """Keep only the positions needed to draw each trip within the tolerance (about 20 metres by default).

    Straight segments and stops are reduced to their endpoints. Each position includes its route's start time.
    """
    return thin_routes(
        read_input(spark, data_dir, "can_frames"), tolerance_degrees=tolerance_degrees
    )


def find_hotspots(
    readings: DataFrame, cells_per_degree: int = 1000, min_stops: int = MIN_STOPS
) -> DataFrame:
    """Find connected components of grid cells that each have at least ``min_stops`` stationary readings.

    Each component is identified by its minimum cell.
    """
    vehicle_cells = materialise(
        deduplicate_readings(readings)
        .filter((col("speed_kmh") == 0) & geo.is_valid_coordinate())
        .groupBy(
            expr(f"int(floor(latitude * {cells_per_degree})) AS y"),
            expr(f"int(floor(longitude * {cells_per_degree})) AS x"),
            "vin",
        )
        .agg(count("*").alias("stops")),
        "stops",
    )
    dense_cells = (
        vehicle_cells.groupBy("y", "x")
        .agg(F.sum("stops").alias("stops"))
        .filter(f"stops >= {min_stops}")
    )
    return (
        vehicle_cells.join(label_grid_components(dense_cells), ["y", "x"])
        .groupBy(expr("patch.y AS anchor_y"), expr("patch.x AS anchor_x"))
        .agg(
            count_distinct("y", "x").alias("cells"),
            F.sum("stops").alias("stops"),
            count_distinct("vin").alias("vehicles"),
        )
    )


def stop_hotspots(
    spark: SparkSession, data_dir: str, min_stops: int = MIN_STOPS
) -> DataFrame:
    """Detect the depots and car parks that the fleet uses, without reference map data.

    Adjacent cells of about 100 metres with frequent stops are clustered. Returns each cluster with its
    counts of cells, stationary readings and vehicles.
    """
    return find_hotspots(
        read_input(spark, data_dir, "sensor_readings"), min_stops=min_stops
    )
