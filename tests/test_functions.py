"""Tests for timestamp, geospatial and numeric column expressions."""

import math
from datetime import date

import pytest

from fleetframe.functions import geo
from fleetframe.functions.clock import (
    DAY,
    FIRST_MONDAY,
    MINUTE,
    WEEK,
    period_start,
    utc_date,
)
from fleetframe.functions.numbers import floor_to, parse_decimal
from fleetframe.session import session_settings
from tests.compare import rows
from tests.made_up import make_df, ms_to_datetime


def test_periods_are_floored_in_utc_before_and_after_epoch(spark):
    timestamps_df = make_df(
        spark,
        [(ms_to_datetime(0, us),) for us in (-1, 0, 4 * DAY - 1, 4 * DAY)],
        "at timestamp",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"}):
        periods_df = timestamps_df.select(
            period_start("at", MINUTE),
            period_start("at", WEEK, FIRST_MONDAY),
            utc_date("at"),
        )
        assert rows(periods_df) == [
            (-MINUTE, -3 * DAY, date(1969, 12, 31)),
            (0, -3 * DAY, date(1970, 1, 1)),
            (4 * DAY - MINUTE, -3 * DAY, date(1970, 1, 4)),
            (4 * DAY, 4 * DAY, date(1970, 1, 5)),
        ]


def test_distance_km_returns_great_circle_distance(spark):
    degrees_between = {
        (10, 20, 10, 20): 0,
        (0, 179.5, 0, -179.5): 1,
        (0, 0, 90, 77): 90,
        (-12, -94, 12, 86): 180,
    }
    endpoints_df = make_df(
        spark, list(degrees_between), "a double, b double, c double, d double"
    ).selectExpr(
        "struct(a AS latitude, b AS longitude) AS origin",
        "struct(c AS latitude, d AS longitude) AS target",
    )
    expected = [
        math.radians(degrees) * geo.EARTH_RADIUS_KM
        for degrees in degrees_between.values()
    ]
    assert [
        km for (km,) in rows(endpoints_df.select(geo.distance_km("origin", "target")))
    ] == pytest.approx(expected)


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    # The malformed strings are synthetic test data.
    expected = {"1.5": 1.5, "  -2 ": -2.0, "+.5": 0.5, "6.": 6.0, "1E-2": 0.01}
    expected |= dict.fromkeys(
        [None, "", ".", "NaN", "inf", "1e999", "1d", "0x1p3", "1,5", "\t4", "4\n", "٤"]
    )
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(rows(input_df.select("text", parse_decimal("text")))) == expected


def test_floor_to_rounds_down_values_just_below_a_multiple(spark):
    expected = {-10.0: -10, -1e-300: -10, 0.0: 0, math.nextafter(30, 0): 20, 30.0: 30}
    input_df = make_df(spark, [(value,) for value in expected], "value double")
    assert dict(rows(input_df.select("value", floor_to("value", 10)))) == expected
