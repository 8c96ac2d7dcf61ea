"""Tests that each job with a SQL definition returns the same rows as that query."""

from functools import partial

import pytest

from fleetframe.definitions import get_sql_definition
from fleetframe.jobs import JOBS
from tests.compare import to_arrow_table, assert_rows_equal, run_sql_definition

ORDERED_JOBS = {
    "latest_frames",
    "speed_histogram",
    "summary_rounded",
    "summary_full",
    "latest_gps_points",
    "rpm_speed_points",
}

parametrize_sql_defined_jobs = pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_sql_definition(job)]
)


def run_job(spark, name, data_dir, time_zone="UTC"):
    spark.conf.set("spark.sql.session.timeZone", time_zone)
    return to_arrow_table(JOBS[name](spark, data_dir))


@parametrize_sql_defined_jobs
def test_job_matches_sql_on_fleet_data(outcome_of, fleet_dir, name):
    expected = run_sql_definition(JOBS[name], fleet_dir)
    assert expected.num_rows > 0
    assert_rows_equal(
        outcome_of(partial(run_job, data_dir=fleet_dir)), expected, name in ORDERED_JOBS
    )


@parametrize_sql_defined_jobs
def test_job_matches_sql_on_edge_cases_in_non_utc_time_zone(outcome_of, odd_dir, name):
    expected = run_sql_definition(JOBS[name], odd_dir)
    assert expected.num_rows > 0
    assert_rows_equal(
        outcome_of(partial(run_job, data_dir=odd_dir, time_zone="Asia/Kathmandu")),
        expected,
        name in ORDERED_JOBS,
    )


def test_empty_file_produces_commits_with_zero_input_rows(spark, empty_dir):
    metrics_df = JOBS["stream_progress_metrics"](spark, empty_dir)
    assert_rows_equal(
        metrics_df.select("batch_id", "input_rows", "latency_ms").distinct(),
        [(0, 0, None)],
    )
