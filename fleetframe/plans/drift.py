"""Detection of drift in signal distributions against the preceding week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    least,
    lit,
    sequence,
)

from fleetframe.functions.clock import utc_date
from fleetframe.functions.layout import GPS, SIGNALS
from fleetframe.operators.lookup import skew_safe_join
from fleetframe.operators.readings import deduplicate_readings
from fleetframe.sources.inputs import read_input

BASELINE_DAYS = 7
DRIFT_SIGNALS = tuple(signal.name for signal in SIGNALS if signal not in GPS.signals)

# Each daily distribution is approximated by evenly spaced quantiles. The error on each side of a comparison is at
# most half the quantile spacing plus the sketch error, or 0.006 in total for both sides.
_QUANTILES = 200
_SKETCH_ACCURACY = 2000


def _daily_quantiles(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    models = vehicles.filter("model_name IS NOT NULL").select("vin", "model_name")
    enriched = skew_safe_join(deduplicate_readings(readings), models, "vin").withColumn(
        "day", utc_date("event_time")
    )
    values = enriched.unpivot(
        ["model_name", "day"], list(DRIFT_SIGNALS), "signal_name", "value"
    ).dropna(subset="value")
    probabilities_sql = ", ".join(
        f"{(i + 0.5) / _QUANTILES}D" for i in range(_QUANTILES)
    )
    return values.groupBy("model_name", "signal_name", "day").agg(
        count("*").alias("size"),
        expr(
            f"percentile_approx(value, array({probabilities_sql}), {_SKETCH_ACCURACY}) AS quantiles"
        ),
    )


def measure_drift(
    readings: DataFrame, vehicles: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance from the preceding ``baseline_days`` per model, signal and date.

    Readings are aggregated to one sketch per day, so the windows process at most a few hundred rows per day.
    """
    group_cols = ("model_name", "signal_name", "event_date")
    day_window = Window.partitionBy(*group_cols)
    comparisons = (
        _daily_quantiles(readings, vehicles)
        .withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
        .withColumn("event_date", date_add("day", col("age")))
        .withColumn("samples", expr("sum(IF(age = 0, size, 0))").over(day_window))
        .withColumn(
            "baseline_samples", expr("sum(IF(age = 0, 0, size))").over(day_window)
        )
        .filter("samples > 0 AND baseline_samples > 0")
    )
    cdf_steps = comparisons.selectExpr(
        *group_cols,
        "samples",
        "baseline_samples",
        f"IF(age = 0, 1, -size / baseline_samples) / {_QUANTILES} AS step",
        "explode(quantiles) AS value",
    )
    cdf_diffs = cdf_steps.withColumn(
        "gap", F.abs(F.sum("step").over(day_window.orderBy("value")))
    )
    return cdf_diffs.groupBy(*group_cols, "samples", "baseline_samples").agg(
        least(F.max("gap"), lit(1.0)).alias("drift")
    )


def signal_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Report each signal's drift from the preceding week per vehicle model and day, to detect sensor faults.

    ``drift`` ranges from 0 for identical distributions to 1 for disjoint ones, and is accurate to within 0.01.
    """
    return measure_drift(
        read_input(spark, data_dir, "sensor_readings"),
        read_input(spark, data_dir, "vehicles"),
        baseline_days,
    )
