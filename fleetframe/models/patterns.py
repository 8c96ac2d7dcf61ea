"""K-means clustering of driving minutes into patterns such as stationary, urban and motorway."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, broadcast, count, expr, lit, row_number

from fleetframe.functions.clock import MINUTE, period_start
from fleetframe.models.training import feature_vector
from fleetframe.operators.readings import has_plausible_speed, deduplicate_readings
from fleetframe.session import run_concurrently
from fleetframe.sources.inputs import read_input
from fleetframe.sources.scratch import materialise
from fleetframe.sources.warehouse import Warehouse

NUM_CLUSTERS = 4
MIN_MINUTE_READINGS = 5
NUM_INITIALISATIONS = (
    8  # K-means can converge to a poor local optimum, so keep the best of several runs
)
MAX_ITERATIONS = 100
TOLERANCE = 0.001  # In standard deviations

_FEATURES = ("avg_speed_kmh", "stop_share", "avg_abs_accel")


def aggregate_driving_minutes(readings: DataFrame) -> DataFrame:
    """Compute mean speed, stop share and mean absolute acceleration per vehicle and minute.

    Minutes with too few plausible readings are dropped.
    """
    return (
        deduplicate_readings(readings)
        .filter(has_plausible_speed() & expr("accel_x BETWEEN -10 AND 10"))
        .groupBy("vin", period_start("event_time", MINUTE).alias("minute_start"))
        .agg(
            expr("count(*) AS readings"),
            expr("avg(speed_kmh) AS avg_speed_kmh"),
            expr("count_if(speed_kmh = 0) / count(*) AS stop_share"),
            expr("avg(abs(accel_x)) AS avg_abs_accel"),
        )
        .filter(f"readings >= {MIN_MINUTE_READINGS}")
        .drop("readings")
    )


def _standardise_features(minutes: DataFrame) -> list[str]:
    """Return z-score SQL expressions for the non-constant features."""
    feature_stats = minutes.selectExpr(
        *(
            f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
            for name in _FEATURES
        )
    ).first()
    return [
        f"({name} - {mean!r}D) / {stddev!r}D"
        for name, (mean, stddev, has_variance) in zip(
            _FEATURES, feature_stats, strict=True
        )
        if has_variance
    ]


def _fit_best_k_means(examples: DataFrame) -> KMeansModel:
    make_estimator = partial(
        KMeans, k=NUM_CLUSTERS, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    models = run_concurrently(
        examples.sparkSession,
        [
            partial(make_estimator(seed=seed).fit, examples)
            for seed in range(NUM_INITIALISATIONS)
        ],
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_minutes(minutes: DataFrame) -> DataFrame:
    """Add the k-means ``cluster`` of each minute, fitted on the standardised features of all minutes."""
    minutes = materialise(minutes, "minutes")
    feature_exprs = _standardise_features(minutes)
    if not feature_exprs:
        return minutes.withColumn("cluster", lit(0))
    examples = minutes.withColumn("features", feature_vector(feature_exprs))
    return (
        _fit_best_k_means(examples)
        .transform(examples)
        .selectExpr(*minutes.columns, "prediction AS cluster")
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, centroid and ``pattern`` ID, numbered by ascending mean speed."""
    centroids = clustered.groupBy("cluster").agg(
        count("*").alias("minutes"), *(avg(name).alias(name) for name in _FEATURES)
    )
    # The unpartitioned window is safe: there is only one row for each of the four clusters.
    return centroids.withColumn(
        "pattern", row_number().over(Window.orderBy(*_FEATURES)) - 1
    )


def driving_pattern_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster driving minutes into four patterns, such as stationary, urban and motorway.

    Patterns are numbered from slow to fast. Their centroids and sizes are written to the ``driving_patterns`` report.
    """
    minutes = aggregate_driving_minutes(read_input(spark, data_dir, "sensor_readings"))
    clustered = cluster_minutes(minutes)
    centroids = (
        Warehouse(spark, output_dir)
        .report("driving_patterns")
        .replace(describe_clusters(clustered))
        .read()
    )
    # Safe to broadcast: one row for each of the four patterns.
    pattern_ids = broadcast(centroids.select("cluster", "pattern"))
    return clustered.join(pattern_ids, "cluster").select(*minutes.columns, "pattern")
