"""Anomaly scoring of readings by Mahalanobis distance from their vehicle model's normal operating range.

The squared Mahalanobis distance of a deviation d is the squared norm of z in L z = d, where L is
the Cholesky factor of the covariance. With six signals, both L and z unroll into native Spark expressions.
"""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from fleetframe.operators.lookup import skew_safe_join
from fleetframe.operators.readings import deduplicate_readings
from fleetframe.sources.inputs import read_input
from fleetframe.sources.scratch import materialise
from fleetframe.sources.warehouse import Warehouse

RANGE_TABLE = "model_operating_ranges"
SCORED_SIGNALS = ("speed_kmh", "rpm", "accel_x", "accel_y", "accel_z", "battery_v")
ANOMALY_THRESHOLD = 22.46  # 99.9th percentile of the chi-squared distribution with six degrees of freedom
MIN_READINGS = 30
MIN_DETERMINANT = (
    1e-9  # Correlation matrix determinant below which the signals are nearly collinear
)

_NUM_SIGNALS = len(SCORED_SIGNALS)
_LOWER_TRIANGLE = [
    (row, column) for row in range(_NUM_SIGNALS) for column in range(row + 1)
]


def _covariance_entry_sql(row: int, column: int) -> str:
    return f"covariance[{row * _NUM_SIGNALS + column}]"


def _factor_entry_sql(row: int, column: int) -> str:
    return f"factor[{_LOWER_TRIANGLE.index((row, column))}]"


def _cholesky_expressions() -> Iterator[str]:
    """Yield SQL for the Cholesky factor entries ``l_<row>_<column>``, in dependency order."""
    for row, column in _LOWER_TRIANGLE:
        residual = " - ".join(
            [
                _covariance_entry_sql(row, column),
                *(f"l_{row}_{k} * l_{column}_{k}" for k in range(column)),
            ]
        )
        entry = (
            f"sqrt({residual})"
            if row == column
            else f"try_divide({residual}, l_{column}_{column})"
        )
        yield f"{entry} AS l_{row}_{column}"


def _whitening_expressions() -> Iterator[str]:
    """Yield SQL that computes the whitened signals ``z_<row>`` by forward substitution, in dependency order."""
    for row, name in enumerate(SCORED_SIGNALS):
        residual = " - ".join(
            [
                name,
                f"mean[{row}]",
                *(f"{_factor_entry_sql(row, k)} * z_{k}" for k in range(row)),
            ]
        )
        yield f"({residual}) / {_factor_entry_sql(row, row)} AS z_{row}"


def compute_operating_ranges(readings: DataFrame) -> DataFrame:
    """Compute the ``mean``, ``covariance`` and Cholesky ``factor`` for each vehicle model.

    Matrices are stored in row-major order. ``factor`` is null if there are too few readings or the
    covariance is degenerate.
    """
    # Symmetric entries share an aggregate, which keeps the buffer narrow enough for code generation.
    covariance_exprs = (
        f"var_samp({a})" if a == b else f"covar_samp({min(a, b)}, {max(a, b)})"
        for a, b in product(SCORED_SIGNALS, repeat=2)
    )
    moments = readings.groupBy("model_name").agg(
        count("*").alias("readings"),
        array(*(F.sum(name) / count("*") for name in SCORED_SIGNALS)).alias("mean"),
        expr(f"array({', '.join(covariance_exprs)})").alias("covariance"),
        expr(
            " AND ".join(f"min({name}) < max({name})" for name in SCORED_SIGNALS)
        ).alias("all_vary"),
    )
    determinant = " * ".join(
        f"try_divide(pow(l_{k}_{k}, 2), {_covariance_entry_sql(k, k)})"
        for k in range(_NUM_SIGNALS)
    )
    is_usable = f"readings >= {MIN_READINGS} AND all_vary AND nanvl({determinant}, 0) >= {MIN_DETERMINANT}"
    factor = ", ".join(f"l_{row}_{column}" for row, column in _LOWER_TRIANGLE)
    return moments.selectExpr("*", *_cholesky_expressions()).selectExpr(
        "model_name",
        "readings",
        "mean",
        "covariance",
        f"IF({is_usable}, array({factor}), NULL) AS factor",
    )


def join_vehicle_model(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Join deduplicated readings to their vehicle model, dropping those missing a scored signal or a model."""
    vehicle_models = vehicles.filter("model_name IS NOT NULL").select(
        "vin", "model_name"
    )
    complete_readings = deduplicate_readings(readings).dropna(subset=SCORED_SIGNALS)
    return skew_safe_join(
        complete_readings.select("reading_id", "vin", *SCORED_SIGNALS),
        vehicle_models,
        "vin",
    )


def score_readings(readings: DataFrame, operating_ranges: DataFrame) -> DataFrame:
    """Score readings by squared Mahalanobis distance from their model's mean; null without a usable range."""
    squared_norm = " + ".join(f"z_{row} * z_{row}" for row in range(_NUM_SIGNALS))
    return (
        skew_safe_join(
            readings,
            operating_ranges.select("model_name", "mean", "factor"),
            "model_name",
            "left",
        )
        .selectExpr("*", *_whitening_expressions())
        .selectExpr("reading_id", "vin", "model_name", f"{squared_norm} AS score")
        .withColumn("is_anomaly", col("score") > ANOMALY_THRESHOLD)
    )


def multivariate_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Score every reading by its distance from the normal operating range of its vehicle model.

    This detects values that are individually plausible but jointly anomalous, such as high RPM in a
    stationary car. The fitted ranges are saved; if ``retrain`` is false, the saved ranges are reused.
    """
    ranges_table = Warehouse(spark, output_dir).table(RANGE_TABLE)
    readings = join_vehicle_model(
        *(read_input(spark, data_dir, name) for name in ("sensor_readings", "vehicles"))
    )
    if retrain:
        readings = materialise(readings, "readings")
        ranges_table.replace(compute_operating_ranges(readings), key=["model_name"])
    return score_readings(readings, ranges_table.read())
