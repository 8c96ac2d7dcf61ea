"""Regression model for expected fuel consumption per trip."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit, struct

from fleetframe.functions.clock import HOUR
from fleetframe.functions.numbers import finite_or_null
from fleetframe.models.training import (
    feature_vector,
    build_zero_feature_examples,
    is_holdout,
    load_model,
    save_model,
)
from fleetframe.operators.readings import TRIP_GAP
from fleetframe.operators.runs import Runs
from fleetframe.operators.timeline import Measure, reading_timeline
from fleetframe.plans.fuel import fuel_readings, filter_known_tank_capacity
from fleetframe.sources.inputs import read_input
from fleetframe.sources.scratch import materialise
from fleetframe.sources.warehouse import Warehouse

MODEL_NAME = "fuel_use"
MIN_TRIP_READINGS = 10
REGULARISATION = 0.001

# The base features model engine running time, rolling resistance and air drag. Each also has an
# interaction term with tank capacity, a proxy for vehicle size.
_BASE_FEATURES = ("hours", "distance_km", "drag")
_FEATURES = (
    *_BASE_FEATURES,
    *(f"{feature} * tank_litres" for feature in _BASE_FEATURES),
)


def build_fuel_trips(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Sessionise readings into trips and return those that used fuel, with ``litres`` and the base features."""
    fuel_level = struct("ts_us", "fuel_pct")
    trips = Runs(reading_timeline(), TRIP_GAP).summarise(
        fuel_readings(readings),
        keep=f"run_rows >= {MIN_TRIP_READINGS}",
        departure=Measure(F.min, fuel_level),
        arrival=Measure(F.max, fuel_level),
        speed_sum=Measure(F.sum, col("speed_kmh")),
        speed_cubes=Measure(F.sum, expr("speed_kmh * speed_kmh * speed_kmh")),
    )
    trip_features = trips.join(filter_known_tank_capacity(vehicles), "vin").selectExpr(
        "vin",
        "timestamp_micros(run_start) AS start_time",
        "(departure.fuel_pct - arrival.fuel_pct) / 100 * tank_litres AS litres",
        "tank_litres",
        f"(run_end - run_start) / {HOUR} AS hours",
        "hours * speed_sum / run_rows AS distance_km",
        "hours * speed_cubes / run_rows AS drag",
    )
    return trip_features.filter("litres > 0")


def build_trip_examples(readings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build one example per trip that used fuel, including ``features``, ``weight`` and ``is_holdout``."""
    # Errors grow with distance, so down-weight long trips to keep a few of them from dominating the fit.
    return materialise(build_fuel_trips(readings, vehicles), "trips").withColumns(
        {
            "is_holdout": is_holdout(),
            "features": feature_vector(_FEATURES),
            "weight": expr("1 / (1 + distance_km)"),
        }
    )


def _summarise_training_trips(trips: DataFrame) -> Row:
    return (
        trips.filter("NOT is_holdout")
        .selectExpr("count(*) AS trips", "coalesce(avg(litres), 0) AS litres")
        .first()
    )


def score_trips(trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``predicted_litres``, clipped at zero, using the latest model in the warehouse."""
    model = load_model(LinearRegressionModel, warehouse, MODEL_NAME)
    return model.transform(trips).withColumn(
        "predicted_litres", greatest(finite_or_null("prediction"), lit(0.0))
    )


def train_and_score(trips: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit and save a model on the training trips, then score all trips with it.

    With no more trips than features the fit is underdetermined, so the model falls back to the training mean.
    """
    training_stats = _summarise_training_trips(trips)
    examples = trips.filter("NOT is_holdout").withColumnRenamed("litres", "label")
    if training_stats.trips <= len(_FEATURES):
        examples = build_zero_feature_examples(
            trips.sparkSession, len(_FEATURES), {training_stats.litres: 1.0}
        )
    regression = LinearRegression(
        weightCol="weight", regParam=REGULARISATION, solver="normal"
    )
    save_model(regression.fit(examples), warehouse, MODEL_NAME)
    return score_trips(trips, warehouse)


def evaluate_holdout(scored: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute error of the model and of a baseline that predicts the training mean."""
    return scored.filter("is_holdout").agg(
        count("*").alias("trips"),
        expr("avg(abs(litres - predicted_litres)) AS mean_abs_error"),
        avg(F.abs(col("litres") - _summarise_training_trips(scored).litres)).alias(
            "error_of_training_mean"
        ),
    )


def fuel_use_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Compare each trip's actual and predicted fuel use to identify inefficient trips and vehicles.

    A linear regression is trained on duration, distance and air drag. The model is saved; if ``retrain``
    is false, the saved model is reused. Its error on the holdout set (25% of vehicles) is written to
    the ``fuel_use_quality`` report.
    """
    warehouse = Warehouse(spark, output_dir)
    trips = build_trip_examples(
        read_input(spark, data_dir, "sensor_readings"),
        read_input(spark, data_dir, "vehicles"),
    )
    scored = (
        train_and_score(trips, warehouse) if retrain else score_trips(trips, warehouse)
    )
    warehouse.deliver(fuel_use_quality=evaluate_holdout(scored))
    return scored.select(
        "vin", "start_time", "litres", "is_holdout", "predicted_litres"
    )
