"""Tests that compare sketch estimates and samples with exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from fleetframe.functions import encode
from fleetframe.functions.layout import SIGNAL_NAMES, SPEED
from fleetframe.operators.sampling import stratified_sample
from fleetframe.plans import estimates
from tests.compare import assert_rows_equal, run_query, rows
from tests.made_up import make_df


@pytest.fixture(params=["odd_dir", "large_fleet_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_vehicle_counts_are_within_tolerance_for_every_period(
    spark, data_dir, warehouse, output_dir
):
    exact = run_query(
        data_dir,
        """SELECT grain, date_trunc(grain, processed_at), count(*), count(DISTINCT vin)
           FROM records, unnest(['hour', 'day', 'week']) AS grains(grain) WHERE vin IS NOT NULL GROUP BY ALL""",
    )
    estimated = sorted(
        rows(estimates.approx_active_vehicles(spark, data_dir, output_dir))
    )
    for (*period, approx_count), (*expected_period, exact_count) in zip(
        estimated, sorted(rows(exact)), strict=True
    ):
        assert period == expected_period
        assert approx_count == pytest.approx(exact_count, rel=0.03)
    assert warehouse.read(estimates.SKETCH_TABLE).count() == sum(
        row[0] == "hour" for row in estimated
    )


def test_sketch_size_is_bounded_for_large_fleet(spark):
    fleet_size = 150_001
    records_df = spark.range(400_000).selectExpr(
        f"string(id % {fleet_size}) vin", "timestamp_seconds(id / 50) processed_at"
    )
    sketches_df = estimates.hourly_sketches(records_df)
    assert sketches_df.agg(F.max(length("vins"))).first()[0] < 20_000
    weekly_row = (
        estimates.vehicles_per_period(sketches_df).filter("grain = 'week'").first()
    )
    assert weekly_row.approx_vehicles == pytest.approx(fleet_size, rel=0.03)


def assert_rank_error_within_tolerance(quantiles, values_by_signal):
    assert sorted(
        (signal, percentile) for signal, percentile, _, _ in quantiles
    ) == sorted(
        (signal, percentile)
        for signal in values_by_signal
        for percentile in estimates.PERCENTILES
    )
    for signal, percentile, sample_count, value in quantiles:
        values = values_by_signal[signal]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = len(values) / 1000 + 1
        assert sample_count == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile * sample_count / 100
            <= max_rank + tolerance
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    unpivot_sql = f"UNPIVOT (FROM valid) ON {', '.join(SIGNAL_NAMES)} INTO NAME signal VALUE value"
    exact = run_query(
        data_dir,
        f"SELECT signal, list(value ORDER BY value) FROM ({unpivot_sql}) GROUP BY signal",
    )
    assert_rank_error_within_tolerance(
        rows(estimates.approx_signal_quantiles(spark, data_dir)), dict(rows(exact))
    )


def test_quantiles_stay_accurate_after_merging_many_full_sketches(spark):
    fields_df = spark.range(10 * 65_536, numPartitions=24).selectExpr(
        "id AS ts_ms",
        f"{SPEED.can_id} AS can_id",
        "shiftleft(id * 40503 % 65536, 48) AS data",
    )
    quantiles_df = estimates.signal_quantiles(
        fields_df.select(encode.encode_frame().alias("payload"))
    )
    assert_rank_error_within_tolerance(
        rows(quantiles_df),
        {
            "speed_kmh": [
                raw_value / 100 for raw_value in range(65_536) for _ in range(10)
            ]
        },
    )


def test_heavy_senders_are_vehicles_with_at_least_one_percent_of_daily_records(
    spark, data_dir
):
    exact = run_query(
        data_dir,
        """SELECT processed_at::DATE AS arrival_date, vin,
                  (sum(count(*)) OVER (PARTITION BY arrival_date))::BIGINT AS day_records, count(*) AS approx_records
           FROM records WHERE vin IS NOT NULL GROUP BY arrival_date, vin QUALIFY 100 * approx_records >= day_records""",
    )
    assert_rows_equal(estimates.approx_heavy_senders(spark, data_dir), exact)


def test_scatter_sample_is_uniform_within_each_bucket(spark, data_dir):
    eligible = run_query(
        data_dir,
        """SELECT (floor(speed_kmh)::INT // 10 * 10), event_time, speed_kmh, rpm
           FROM wide WHERE speed_kmh BETWEEN 0 AND 180 AND rpm IS NOT NULL AND event_time IS NOT NULL""",
    )
    points_by_bucket = defaultdict(list)
    samples_by_bucket = defaultdict(list)
    for bucket, *point in rows(eligible):
        points_by_bucket[bucket].append(tuple(point))
    for bucket, bucket_size, *point in rows(
        estimates.stratified_scatter_sample(spark, data_dir)
    ):
        assert bucket_size == len(points_by_bucket[bucket])
        samples_by_bucket[bucket].append(tuple(point))
    for bucket, points in points_by_bucket.items():
        event_times = [point[0] for point in points]
        assert len(samples_by_bucket[bucket]) == min(len(points), 250)
        assert Counter(samples_by_bucket[bucket]) <= Counter(points)
        assert (
            abs(
                fmean(point[0] for point in samples_by_bucket[bucket])
                - fmean(event_times)
            )
            <= 4 * pstdev(event_times) / 250**0.5
        )


def test_stratified_sample_is_order_independent_and_unbiased_for_duplicates(spark):
    input_rows = [
        (stratum, value)
        for stratum in range(20)
        for value in [-1] * 1_000 + list(range(2_000))
    ]
    shuffled_rows = random.Random(21).sample(input_rows, len(input_rows))
    sample, shuffled_sample = (
        sorted(
            rows(
                stratified_sample(
                    make_df(spark, data, "stratum int, value int"), "stratum", 150
                )
            )
        )
        for data in (input_rows, shuffled_rows)
    )
    assert sample == shuffled_sample
    assert fmean(value == -1 for _, value in sample) == pytest.approx(1 / 3, abs=0.03)
