"""Classification model that predicts workshop battery test failures from earlier telemetry."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from fleetframe.models.training import (
    feature_vector,
    build_zero_feature_examples,
    is_holdout,
    load_model,
    save_model,
)
from fleetframe.operators.readings import has_plausible_voltage, deduplicate_readings
from fleetframe.operators.timeline import Measure, reading_timeline
from fleetframe.sources.inputs import read_input
from fleetframe.sources.scratch import materialise
from fleetframe.sources.warehouse import Warehouse

MODEL_NAME = "battery_failure"
REGULARISATION = 0.01
TOLERANCE = 1e-4

# Typical value of each feature, used to centre it and to impute nulls.
_FEATURE_BASELINES = {
    "mean_v": 12.4,
    "min_v": 12.1,
    "spread_v": 0.1,
    "mean_soc": 80,
    "model_year": 2020,
}
_FEATURE_EXPRESSIONS = (
    *(
        f"coalesce({name} - {baseline}, 0)"
        for name, baseline in _FEATURE_BASELINES.items()
    ),
    "mean_v IS NULL",
)


def add_point_in_time_features(checks: DataFrame, readings: DataFrame) -> DataFrame:
    """Add battery features to each check, using only its vehicle's readings from strictly before the check.

    Checks are unioned with the readings and take the running aggregates at their timestamp, which
    avoids a many-to-many join between a vehicle's checks and readings.
    """
    battery_readings = deduplicate_readings(readings).select(
        "vin",
        "ts_us",
        lit(True).alias("is_reading"),
        when(has_plausible_voltage(), col("battery_v")).alias("volts"),
        expr("IF(battery_soc BETWEEN 0 AND 100, battery_soc, NULL) AS charge"),
    )
    check_events = checks.selectExpr(
        "*", "unix_micros(checked_at) AS ts_us", "false AS is_reading"
    )
    running_totals = reading_timeline(ties=("is_reading",)).with_earlier(
        check_events.unionByName(battery_readings, allowMissingColumns=True),
        voltages=Measure(F.sum, expr("IF(volts IS NULL, NULL, 1L)")),
        volts_sum=Measure(F.sum, col("volts")),
        volts_squares=Measure(F.sum, expr("volts * volts")),
        min_v=Measure(F.min, col("volts")),
        charges=Measure(F.sum, expr("IF(charge IS NULL, NULL, 1L)")),
        charge_sum=Measure(F.sum, col("charge")),
    )
    return running_totals.filter("NOT is_reading").selectExpr(
        *checks.columns,
        "volts_sum / voltages AS mean_v",
        "min_v",
        "sqrt(abs(volts_squares / voltages - mean_v * mean_v)) AS spread_v",
        "charge_sum / charges AS mean_soc",
    )


def build_check_examples(
    checks: DataFrame, readings: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build one example per distinct check with a VIN, including ``features``, ``label`` and ``is_holdout``."""
    check_features = add_point_in_time_features(
        checks.filter("vin IS NOT NULL").distinct(), readings
    )
    model_years = vehicles.filter("model_year BETWEEN 1900 AND 2200").select(
        "vin", "model_year"
    )
    examples = materialise(check_features.join(model_years, "vin", "left"), "checks")
    return examples.withColumns(
        {
            "is_holdout": is_holdout(),
            "label": col("failed").cast("double"),
            "features": feature_vector(_FEATURE_EXPRESSIONS),
        }
    )


def score_checks(examples: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``failure_probability`` using the latest model in the warehouse."""
    model = load_model(LogisticRegressionModel, warehouse, MODEL_NAME)
    return model.transform(examples).withColumn(
        "failure_probability", vector_to_array("probability")[1]
    )


def train_and_score(examples: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit and save a model on the labelled training checks, then score all checks with it."""
    training = examples.filter("NOT is_holdout AND failed IS NOT NULL").withColumn(
        "weight", lit(1.0)
    )
    num_labelled, num_failures = training.selectExpr(
        "count(*)", "count_if(failed)"
    ).first()
    if not 0 < num_failures < num_labelled:
        # With fewer than two classes, fall back to a Laplace-smoothed base rate.
        label_weights = {
            0.0: num_labelled - num_failures + 1.0,
            1.0: num_failures + 1.0,
        }
        training = build_zero_feature_examples(
            examples.sparkSession, len(_FEATURE_EXPRESSIONS), label_weights
        )
    regression = LogisticRegression(
        weightCol="weight", regParam=REGULARISATION, tol=TOLERANCE
    )
    save_model(regression.fit(training), warehouse, MODEL_NAME)
    return score_checks(examples, warehouse)


def evaluate_holdout(scored: DataFrame) -> dict[str, int | float | None]:
    """Return the holdout set's check and failure counts, and its ROC AUC if both classes are present."""
    holdout = scored.filter("is_holdout AND failed IS NOT NULL")
    counts = (
        holdout.selectExpr("count(*) AS checks", "count_if(failed) AS failures")
        .first()
        .asDict()
    )
    has_both_classes = 0 < counts["failures"] < counts["checks"]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_probability")
    return {
        **counts,
        "area_under_roc": evaluator.evaluate(holdout) if has_both_classes else None,
    }


def battery_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict which batteries will fail their workshop test, so that they can be replaced before they do.

    A logistic regression is trained on each vehicle's model year and the voltage and state of charge it
    reported before a test. The model is saved; if ``retrain`` is false, the saved model is reused.
    Metrics on the holdout set (25% of vehicles) are written to the ``battery_failure_quality`` report.
    """
    warehouse = Warehouse(spark, output_dir)
    inputs = (
        read_input(spark, data_dir, name)
        for name in ("battery_checks", "sensor_readings", "vehicles")
    )
    examples = build_check_examples(*inputs)
    scored = (
        train_and_score(examples, warehouse)
        if retrain
        else score_checks(examples, warehouse)
    )
    warehouse.deliver_figures("battery_failure_quality", **evaluate_holdout(scored))
    return scored.select(
        "check_id", "vin", "failed", "is_holdout", "failure_probability"
    )
