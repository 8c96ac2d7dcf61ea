"""Geospatial column expressions. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371
MAX_PLAUSIBLE_SPEED_KMH = (
    300  # a higher implied speed between positions indicates a GPS receiver error
)


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    return expr(f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180")


def distance_km(origin: str, target: str) -> Column:
    """Return the great-circle distance between two structs with ``latitude`` and ``longitude`` fields."""
    haversine = (
        f"pow(sin(radians({target}.latitude - {origin}.latitude) / 2), 2)"
        f" + cos(radians({origin}.latitude)) * cos(radians({target}.latitude))"
        f" * pow(sin(radians({target}.longitude - {origin}.longitude) / 2), 2)"
    )
    # For antipodal points, floating-point error can push the haversine above 1, where asin returns NaN.
    return expr(f"{2 * EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)")
