"""Test the ML jobs on holdout vehicles and on small synthetic fleets with known ground truth."""

import hashlib
import random
from statistics import fmean

import numpy as np
import pytest

from fleetframe.models import anomalies, battery, fuel_use, patterns
from fleetframe.sources.tables import MissingTableError
from tests.compare import (
    to_arrow_table,
    assert_rows_equal,
    get_single_row,
    run_query,
    rows,
)
from tests.made_up import (
    INF,
    NAN,
    START_MS,
    make_df,
    ms_to_datetime,
    make_reading,
    write_tables,
)

MINUTES_SQL = """
    SELECT vin, date_trunc('minute', event_time), avg(speed_kmh), avg((speed_kmh = 0)::INT), avg(abs(accel_x))
    FROM readings WHERE speed_kmh BETWEEN 0 AND 180 AND abs(accel_x) <= 10 GROUP BY ALL HAVING count(*) >= 5"""
TRIPS_SQL = """
    WITH kept AS (
        SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY vin ORDER BY ts_us) > 300000000 AS after_gap
        FROM readings JOIN tanks USING (vin) WHERE speed_kmh BETWEEN 0 AND 180 AND fuel_pct BETWEEN 0 AND 100),
    numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY vin ORDER BY ts_us) AS trip FROM kept)
    SELECT vin, min(event_time), (arg_min(fuel_pct, ts_us) - arg_max(fuel_pct, ts_us)) / 100 * tank_litres AS litres,
           md5(vin)[1] IN ('0', '1', '2', '3')
    FROM numbered GROUP BY vin, trip, tank_litres HAVING count(*) >= 10 AND litres > 0"""


def is_held_out(vin):
    return hashlib.md5(vin.encode()).hexdigest()[0] in "0123"


def area_under_roc(scored_df):
    holdout_pdf = to_arrow_table(
        scored_df.where("is_holdout AND failed IS NOT NULL")
    ).to_pandas()
    pos_scores, neg_scores = (
        holdout_pdf.failure_probability[holdout_pdf.failed == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2


def test_battery_model_meets_holdout_auc_threshold(
    spark, large_fleet_dir, warehouse, output_dir
):
    auc = area_under_roc(
        battery.battery_failure_model(spark, large_fleet_dir, output_dir)
    )
    assert auc >= 0.85
    report = get_single_row(warehouse.read("reports/battery_failure_quality"))
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.01)


def test_battery_features_use_only_valid_readings_before_check(spark):
    voltages = [
        (0, 12.0),
        (900, 99.0),
        (901, NAN),
        (902, None),
        (5_000, 6.5),
        (5_000, 13.0),
        (9_000, 7.0),
    ]
    readings = [
        make_reading(reading_id, "A", second, battery_v=volts)
        for reading_id, (second, volts) in enumerate(voltages)
    ]
    readings += [readings[0], make_reading(99, "a", 1, battery_v=8.0)]
    checks = [
        (check_id, "A", ms_to_datetime(START_MS + 1000 * second), True)
        for check_id, second in enumerate([0, 1, 9_000])
    ]
    features_df = battery.add_point_in_time_features(
        make_df(spark, checks, "battery_checks"),
        make_df(spark, readings, "sensor_readings"),
    )
    expected = [(0, None, None, None), (1, 12.0, 12.0, 0.0), (2, 12.5, 12.0, 0.5)]
    assert_rows_equal(
        features_df.select("check_id", "mean_v", "min_v", "spread_v"), expected
    )


def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, odd_rows, odd_dir, output_dir
):
    flipped_checks = [
        (
            check_id,
            vin,
            checked_at,
            not failed if vin is not None and is_held_out(vin) else failed,
        )
        for check_id, vin, checked_at, failed in odd_rows["battery_checks"]
    ]
    assert flipped_checks != odd_rows["battery_checks"]
    flipped_dir = write_tables(
        tmp_path, **{**odd_rows, "battery_checks": flipped_checks}
    )
    scored_df = battery.battery_failure_model(spark, odd_dir, output_dir)

    checks_with_vin = {
        check for check in odd_rows["battery_checks"] if check[1] is not None
    }
    expected = [
        (check_id, vin, failed, is_held_out(vin))
        for check_id, vin, _, failed in checks_with_vin
    ]
    assert_rows_equal(
        scored_df.where("failure_probability BETWEEN 0 AND 1").drop(
            "failure_probability"
        ),
        expected,
    )
    assert_rows_equal(
        battery.battery_failure_model(spark, flipped_dir).drop("failed"),
        scored_df.drop("failed"),
    )
    assert_rows_equal(
        battery.battery_failure_model(spark, odd_dir, output_dir, retrain=False),
        scored_df,
    )


def test_battery_model_predicts_base_rate_for_single_class_labels(spark, tmp_path):
    checks = [
        (check_id, vin, ms_to_datetime(START_MS), False)
        for check_id, vin in enumerate(["A", "B"])
    ]
    scored_df = battery.battery_failure_model(
        spark, write_tables(tmp_path, battery_checks=checks)
    )
    assert (
        rows(scored_df.select("is_holdout", "failure_probability"))
        == [(False, 0.25)] * 2
    )


@pytest.mark.parametrize(
    "job", [battery.battery_failure_model, fuel_use.fuel_use_model]
)
def test_constant_model_is_saved_and_reloaded(spark, tmp_path, output_dir, job):
    trip_readings = [
        make_reading(second, "A", second, speed_kmh=50.0, fuel_pct=50.0 - second)
        for second in range(11)
    ]
    tables = {
        "battery_checks": [(1, "A", ms_to_datetime(START_MS), True)],
        "vehicles": [("A", 1, "Van", 2020, 50.0)],
    }
    data_dir = write_tables(tmp_path, sensor_readings=trip_readings, **tables)
    predictions = rows(job(spark, data_dir, output_dir))
    assert [row[-1] for row in predictions] == [
        pytest.approx(5 if job is fuel_use.fuel_use_model else 2 / 3)
    ]
    assert rows(job(spark, data_dir, output_dir, retrain=False)) == predictions


def test_scoring_without_saved_model_raises(spark, empty_dir, output_dir):
    with pytest.raises(MissingTableError, match="no model"):
        fuel_use.fuel_use_model(spark, empty_dir, output_dir, retrain=False)


def test_fuel_use_model_beats_mean_baseline_on_holdout(
    spark, large_fleet_dir, warehouse, output_dir
):
    trips = rows(fuel_use.fuel_use_model(spark, large_fleet_dir, output_dir))
    assert_rows_equal(
        [trip[:4] for trip in trips], rows(run_query(large_fleet_dir, TRIPS_SQL))
    )

    training_mean = fmean(
        litres for _, _, litres, is_holdout, _ in trips if not is_holdout
    )
    holdout = [
        (litres, predicted)
        for _, _, litres, is_holdout, predicted in trips
        if is_holdout
    ]
    mae = fmean(abs(litres - predicted) for litres, predicted in holdout)
    baseline_mae = fmean(abs(litres - training_mean) for litres, _ in holdout)
    assert mae <= 0.25 * baseline_mae
    assert_rows_equal(
        warehouse.read("reports/fuel_use_quality"), [(len(holdout), mae, baseline_mae)]
    )


def test_edge_case_trips_have_finite_non_negative_predictions(spark, odd_dir):
    trips = rows(fuel_use.fuel_use_model(spark, odd_dir))
    assert trips
    assert_rows_equal([trip[:4] for trip in trips], rows(run_query(odd_dir, TRIPS_SQL)))
    assert all(0 <= trip[4] < INF for trip in trips)


def compute_squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_cost(points, seed):
    initial_centroids = points[
        random.Random(seed).sample(range(len(points)), patterns.NUM_CLUSTERS)
    ]
    labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(60):
        labels = compute_squared_distances(points, labels).argmin(axis=1)
    return compute_squared_distances(points, labels).min(axis=1).sum()


@pytest.mark.parametrize("tables", ["odd_dir", "large_fleet_dir"])
def test_clustering_cost_is_close_to_best_reference_kmeans_run(
    spark, request, tables, warehouse, output_dir
):
    data_dir = request.getfixturevalue(tables)
    minutes = rows(patterns.driving_pattern_clusters(spark, data_dir, output_dir))
    assert_rows_equal(
        [minute[:5] for minute in minutes], rows(run_query(data_dir, MINUTES_SQL))
    )

    features = np.array([minute[2:5] for minute in minutes])
    labels = np.array([minute[5] for minute in minutes])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    distances = compute_squared_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert distances[np.arange(len(labels)), labels].sum() <= 1.2 * min(
        compute_kmeans_cost(points, seed) for seed in range(10)
    )

    centroids = [
        (label, (labels == label).sum(), *features[labels == label].mean(axis=0))
        for label in range(4)
    ]
    assert centroids == sorted(centroids, key=lambda centroid: centroid[2])
    report_df = warehouse.read("reports/driving_patterns")
    assert_rows_equal(
        report_df.select(
            "pattern", "minutes", "avg_speed_kmh", "stop_share", "avg_abs_accel"
        ),
        centroids,
    )


def test_clustering_separates_closely_spaced_clusters(spark):
    features = [
        (speed + step / 1e5, 0.0, 0.0)
        for speed in (10, 50, 110.2, 110.5)
        for step in range(200)
    ]
    minutes_df = make_df(
        spark, features, "avg_speed_kmh double, stop_share double, avg_abs_accel double"
    )
    assert (
        rows(
            patterns.cluster_minutes(minutes_df)
            .groupBy("cluster")
            .count()
            .select("count")
        )
        == [(200,)] * 4
    )


def test_stationary_fleet_has_single_cluster(spark, tmp_path):
    readings = [
        make_reading(second, "A", second, speed_kmh=0.0, accel_x=0.1)
        for second in range(180)
    ]
    minutes_df = patterns.driving_pattern_clusters(
        spark, write_tables(tmp_path, sensor_readings=readings)
    )
    assert rows(minutes_df.select("stop_share", "pattern")) == [(1.0, 0)] * 3


def compute_mahalanobis_scores(data_dir):
    signals = ", ".join(anomalies.SCORED_SIGNALS)
    readings = run_query(
        data_dir,
        f"SELECT reading_id, vin, model_name, {signals} FROM readings JOIN vehicles USING (vin)",
    )
    for model_name, group in readings.to_pandas().dropna().groupby("model_name"):
        values = group[list(anomalies.SCORED_SIGNALS)].to_numpy()
        scores = [None] * len(values)
        if (
            len(values) >= 30
            and np.ptp(values, axis=0).all()
            and np.linalg.det(np.corrcoef(values.T)) >= 1e-9
        ):
            z_scores = (values - values.mean(axis=0)) / values.std(axis=0, ddof=1)
            scores = (
                (z_scores * np.linalg.solve(np.corrcoef(values.T), z_scores.T).T)
                .sum(axis=1)
                .tolist()
            )
        for reading_id, vin, score in zip(
            group.reading_id, group.vin, scores, strict=True
        ):
            yield reading_id, vin, model_name, score, score and score > anomalies.ANOMALY_THRESHOLD


@pytest.mark.parametrize("tables", ["odd_dir", "fleet_dir"])
def test_anomaly_scores_match_numpy_reference(spark, request, tables, output_dir):
    data_dir = request.getfixturevalue(tables)
    expected = list(compute_mahalanobis_scores(data_dir))
    assert any(is_anomaly for *_, is_anomaly in expected)
    assert_rows_equal(
        anomalies.multivariate_anomaly_scores(spark, data_dir, output_dir), expected
    )
    assert_rows_equal(
        anomalies.multivariate_anomaly_scores(
            spark, data_dir, output_dir, retrain=False
        ),
        expected,
    )


def test_anomaly_scores_are_null_for_small_samples_or_singular_covariance(
    spark, tmp_path
):
    rng, readings = random.Random(31), []
    for vin, count in {
        "usable": 30,
        "few": 29,
        "constant": 50,
        "dependent": 50,
    }.items():
        for second in range(count):
            values = {name: rng.random() for name in anomalies.SCORED_SIGNALS}
            values["rpm"] = {"constant": 0.1, "dependent": 3 * values["speed_kmh"]}.get(
                vin, values["rpm"]
            )
            readings.append(make_reading(len(readings), vin, second, **values))
    vehicles = [(vin, 1, vin, 2020, 50.0) for vin in {row[1] for row in readings}]
    data_dir = write_tables(tmp_path, sensor_readings=readings, vehicles=vehicles)
    scores = rows(anomalies.multivariate_anomaly_scores(spark, data_dir))
    assert {vin for _, vin, _, score, _ in scores if score is not None} == {"usable"}
    assert_rows_equal(scores, list(compute_mahalanobis_scores(data_dir)))
