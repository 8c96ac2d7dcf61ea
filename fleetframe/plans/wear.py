"""Engine wear estimation from RPM load cycles."""

from pyspark.sql import DataFrame, SparkSession

from fleetframe.functions.clock import HOUR, MILLISECOND
from fleetframe.functions.layout import RPM
from fleetframe.operators.frames import get_sensor_samples
from fleetframe.operators.rainflow import count_cycles
from fleetframe.sources.inputs import read_input

BUCKET_RPM = 250

_CHUNK_WIDTHS_MS = (HOUR // MILLISECOND, 256 * HOUR // MILLISECOND)


def count_load_cycles(records: DataFrame, bucket_rpm: int = BUCKET_RPM) -> DataFrame:
    """Count full and half RPM cycles over each vehicle's entire history, bucketed by cycle range."""
    return count_cycles(
        get_sensor_samples(records, [RPM]),
        "vin",
        "ts_ms",
        "rpm",
        bucket_rpm,
        _CHUNK_WIDTHS_MS,
    )


def engine_load_cycles(
    spark: SparkSession, data_dir: str, bucket_rpm: int = BUCKET_RPM
) -> DataFrame:
    """Count each vehicle's RPM cycles by range, as a measure of engine wear.

    Uses rainflow counting, as in fatigue analysis, so that small fluctuations do not mask a large cycle.
    """
    return count_load_cycles(read_input(spark, data_dir, "can_frames"), bucket_rpm)
