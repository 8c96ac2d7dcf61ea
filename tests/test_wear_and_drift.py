"""Test engine load cycles and signal drift against in-memory reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest

from fleetframe.plans.drift import DRIFT_SIGNALS, signal_drift
from fleetframe.plans.wear import engine_load_cycles
from tests.compare import assert_rows_equal, run_query, rows

parametrize_datasets = pytest.mark.parametrize("tables", ["odd_dir", "fleet_dir"])


def count_rainflow_cycles(values):
    deduped = [value for value, _ in groupby(values)]
    reversals = [
        b
        for a, b, c in zip(deduped, deduped[1:], deduped[2:], strict=False)
        if (b > a) == (b > c)
    ]
    points = [deduped[0], *reversals, *deduped[1:][-1:]]
    full_cycle_ranges = []
    # Scan backwards from the end, in the opposite direction to the job.
    index = len(points) - 4
    while index >= 0:
        a, b, c, d = points[index : index + 4]
        if abs(b - c) <= min(abs(a - b), abs(c - d)):
            full_cycle_ranges.append(abs(b - c))
            del points[index + 1 : index + 3]
            index = len(points) - 3
        index -= 1
    return full_cycle_ranges, [abs(start - end) for start, end in pairwise(points)]


@parametrize_datasets
def test_chunked_rainflow_counts_match_full_history(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    histories = run_query(
        data_dir,
        "SELECT vin, list(rpm::INT ORDER BY ts_ms) FROM samples WHERE can_id = 192 GROUP BY vin",
    )
    for vin, values in rows(histories):
        full_cycles, half_cycles = (
            Counter(rpm_range // 250 * 250 for rpm_range in ranges)
            for ranges in count_rainflow_cycles(values)
        )
        expected += [
            (vin, bucket, full_cycles[bucket], half_cycles[bucket])
            for bucket in full_cycles | half_cycles
        ]
    assert_rows_equal(engine_load_cycles(spark, data_dir), expected)


@parametrize_datasets
def test_drift_matches_exact_ks_statistic_within_tolerance(spark, request, tables):
    data_dir, daily_values = request.getfixturevalue(tables), defaultdict(list)
    sql = f"""SELECT model_name, name, event_time::DATE, list(value)
              FROM (UNPIVOT (FROM readings JOIN vehicles USING (vin)) ON {", ".join(DRIFT_SIGNALS)})
              WHERE model_name IS NOT NULL GROUP BY ALL"""
    daily_values |= {
        tuple(key): values for *key, values in rows(run_query(data_dir, sql))
    }
    expected = {}
    for (model, signal_name, day), values in list(daily_values.items()):
        if baseline := [
            value
            for days_ago in range(1, 8)
            for value in daily_values[model, signal_name, day - timedelta(days_ago)]
        ]:
            current_cdf, baseline_cdf = (
                np.searchsorted(sorted(sample), values + baseline, "right")
                / len(sample)
                for sample in (values, baseline)
            )
            expected[model, signal_name, day] = (
                len(values),
                len(baseline),
                pytest.approx(np.abs(current_cdf - baseline_cdf).max(), abs=0.01),
            )
    assert expected
    assert {row[:3]: row[3:] for row in rows(signal_drift(spark, data_dir))} == expected
