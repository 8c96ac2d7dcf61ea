"""Test jobs on small synthetic inputs against hand-computed results.

Each job threshold has one case on the boundary and one just beyond it.
"""

import math
from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from itertools import count
from typing import NamedTuple

import pytest

from fleetframe.functions.layout import ACCEL, BATTERY, FUEL, GPS, RPM, SPEED, Sensor
from fleetframe.jobs import JOBS
from tests.compare import assert_rows_equal, rows
from tests.made_up import (
    NAN,
    START_MS,
    frame,
    ms_to_datetime,
    make_reading,
    make_record,
    write_tables,
)

SECONDS_PER_DAY = 86_400
KM_PER_DEGREE = 6371 * math.pi / 180
SAMPLE_FIELDS_BY_SENSOR = {
    SPEED: (5_000,),
    RPM: (2_802,),
    FUEL: (128,),
    GPS: (13_700_000, 19_100_000),
    ACCEL: (-1_000, 8_000, 17_800),
    BATTERY: (1_250, 80),
}

_record_ids = count(1000)


class Example(NamedTuple):
    """A job test case. ``columns`` holds semicolon-separated SQL expressions to select from the job's result."""

    tables: dict[str, list[tuple]]
    columns: str
    expected: list[tuple]


def make_next_record(
    vin: str | None, seconds: float, sensor: Sensor, *fields: int, lag: float = 0
) -> tuple:
    """Build a record with an auto-incrementing ID."""
    return make_record(
        next(_record_ids), vin, seconds, sensor, *fields, lag_seconds=lag
    )


def make_constant_series(
    vin: str, sensor: Sensor, times: Iterable[float], *fields: int
) -> list[tuple]:
    return [make_next_record(vin, seconds, sensor, *fields) for seconds in times]


def make_value_series(
    vin: str, sensor: Sensor, values: Iterable[int], step: float = 1
) -> list[tuple]:
    return [
        make_next_record(vin, index * step, sensor, value)
        for index, value in enumerate(values)
    ]


def make_all_sensor_records(vin: str, seconds: float) -> list[tuple]:
    return [
        make_next_record(vin, seconds, sensor, *fields)
        for sensor, fields in SAMPLE_FIELDS_BY_SENSOR.items()
    ]


def make_raw_record(vin: str | None, payload: bytes | None, seconds: int = 0) -> tuple:
    return next(_record_ids), vin, payload, ms_to_datetime(START_MS + 1000 * seconds)


def read(vin: str, times: Iterable[float], **values: float) -> list[tuple]:
    return [
        make_reading(next(_record_ids), vin, seconds, **values) for seconds in times
    ]


def make_vehicle(
    vin: str, fleet_id: int | None = 1, tank_litres: float = 51.0
) -> tuple:
    return vin, fleet_id, "Van", 2020, tank_litres


def make_minute_summary_row(
    minute: int, frame_count: int, avg_speed: int | None, max_speed: int | None
) -> tuple:
    start, end = (
        ms_to_datetime(START_MS + 60_000 * offset) for offset in (minute, minute + 1)
    )
    return (
        start,
        end,
        "SPEED",
        frame_count,
        *(speed and Decimal(speed) for speed in (avg_speed, max_speed)),
        None,
        None,
    )


def make_signal_definition(
    name: str,
    start_byte: int = 0,
    size: int = 2,
    divisor: int = 4,
    limits: tuple = (None, None),
) -> tuple:
    return (
        name,
        99,
        start_byte,
        size,
        True,
        Decimal(divisor),
        Decimal(0),
        0,
        None,
        *limits,
    )


def ms_offset_expr(column: str) -> str:
    return f"{column} - {START_MS}"


def timestamp_offset_expr(column: str) -> str:
    return ms_offset_expr(f"unix_millis({column})")


MALFORMED_RECORDS = [
    make_raw_record("A", None),
    make_raw_record("A", bytes(19)),
    make_raw_record("A", frame(-1, SPEED.can_id)),
    make_raw_record("A", frame(START_MS, SPEED.can_id, dlc=7, checksum_error=1)),
    make_raw_record("a", frame(START_MS, 99, checksum_error=1)),
    make_raw_record(None, frame(START_MS, 99)),
    make_next_record("A", 0, SPEED, 1),
]
SUMMARY_TABLES = {
    "summary_extract": [
        make_minute_summary_row(0, 1, 10, 90),
        make_minute_summary_row(1, 3, 20, 30),
    ],
    "summary_changes": [
        (9, ms_to_datetime(START_MS), *make_minute_summary_row(0, 1, 40, 50)),
        (8, ms_to_datetime(START_MS + 1), *make_minute_summary_row(0, 7, 70, 99)),
        (7, ms_to_datetime(START_MS), *make_minute_summary_row(5, 2, None, None)),
        (6, ms_to_datetime(START_MS), *make_minute_summary_row(40, 0, 60, 60)),
    ],
}
SPEED_RECORDS = [
    make_next_record("A", 0, SPEED, 1_000),
    make_next_record(None, 59.999, SPEED, 3_000, lag=0.001),
    make_next_record("A", 300, SPEED, 8_000),
]

EXAMPLES = {
    "decode_all_signals": Example(
        {
            "can_frames": [
                *make_all_sensor_records("A", 0),
                make_raw_record("A", frame(START_MS, 99, checksum_error=1)),
                make_raw_record("A", bytes(21)),
            ]
        },
        "sensor_type; crc_ok; coalesce(speed_kmh, rpm, fuel_pct, latitude, accel_x, battery_v);"
        "coalesce(longitude, accel_z, battery_soc)",
        [
            ("SPEED", True, 50.0, None),
            ("RPM", True, 701.0, None),
            ("FUEL", True, 50.2, None),
            ("GPS", True, 47.0, 11.0),
            ("ACCEL", True, -9.0, 9.8),
            ("BATTERY", True, 12.5, 80.0),
            ("UNKNOWN", False, None, None),
        ],
    ),
    "decode_by_dictionary": Example(
        {
            "can_frames": [
                make_raw_record("A", frame(START_MS, 99, (-10, 2), (0, 4), (10, 2)))
            ]
            * 2,
            "can_signals": [
                make_signal_definition("first"),
                make_signal_definition("last", 6),
                make_signal_definition("beyond", 7),
                make_signal_definition("wide", size=5),
                make_signal_definition("void", divisor=0),
            ],
        },
        "signal_name; signal_value",
        [("first", -3.0), ("last", 3.0)],
    ),
    "unpack_wide_hex": Example(
        {
            "wide_history": [
                (1, *[None] * 6, "FC181f4045880000", "04e250000000000"),
                (2, *[None] * 7, "04e2500000000000"),
            ]
        },
        "*",
        [(1, -9.0, 0.0, 9.8, None, None), (2, None, None, None, 12.5, 80.0)],
    ),
    "encode_roundtrip_error": Example(
        {
            "sensor_readings": [
                read("A", [0], rpm=value)[0]
                for value in (16_383.75, 16_384.0, -0.125, -0.25, NAN)
            ]
        },
        "signal_name = 'rpm'; encoded; unencodable; mean_abs_error; max_abs_error",
        [(True, 2, 3, 0.1875, 0.25), *[(False, 0, 0, None, None)] * 9],
    ),
    "latest_frames": Example(
        {
            "can_frames": [
                *make_value_series("A", SPEED, [100, 200, 300, 400, 500]),
                make_next_record("A", 0, SPEED, 600),
            ]
        },
        "speed_kmh",
        [(5.0,), (4.0,), (3.0,), (2.0,), (6.0,)],
    ),
    "frame_quality": Example(
        {"can_frames": MALFORMED_RECORDS},
        "*",
        [
            (reason, 1)
            for reason in (
                "null_payload",
                "length",
                "ts_range",
                "dlc",
                "checksum",
                "unknown_id",
                "valid",
            )
        ],
    ),
    "vehicle_frame_quality": Example(
        {"can_frames": MALFORMED_RECORDS, "vehicles": [make_vehicle("A")]},
        "*",
        [
            ("A", True, 5, 3, 1, 0, 0, 1, 20.0),
            ("a", False, 1, 0, 0, 1, 0, 0, 0.0),
            (None, False, 1, 0, 0, 0, 1, 0, 0.0),
        ],
    ),
    "sensor_counts": Example(
        {"can_frames": MALFORMED_RECORDS},
        "*",
        [("SPEED", 2, 1, 50.0), ("UNKNOWN", 2, 1, 50.0)],
    ),
    "unlisted_senders": Example(
        {
            "can_frames": [*MALFORMED_RECORDS, make_raw_record("b ", None)],
            "vehicles": [make_vehicle("A"), make_vehicle("B"), make_vehicle("b")],
        },
        "vin; registered_vin; records",
        [("a", "A", 1), ("b ", None, 1)],
    ),
    "recover_glued_frames": Example(
        {
            "can_frames": [
                make_raw_record("A", frame(1, 99) + frame(2, RPM.can_id)),
                make_raw_record("A", frame(3, RPM.can_id) * 2 + b"\0"),
            ]
        },
        "piece; ts_ms; sensor_type",
        [(1, 2, "RPM")],
    ),
    "signal_range_violations": Example(
        {
            "can_frames": [
                *make_value_series("A", SPEED, [999, 1_000, 18_000]),
                make_next_record(None, 0, SPEED, 18_001),
            ],
            "can_signals": [make_signal_definition("speed_kmh", limits=(10.0, 180.0))],
        },
        "samples; below_min; above_max; vehicles_affected",
        [(4, 1, 1, 1), *[(0, 0, 0, 0)] * 9],
    ),
    "unknown_id_census": Example(
        {
            "can_frames": [make_raw_record("A", frame(0, 99, (0x0F, 1)))] * 2
            + [
                make_raw_record(None, frame(0, 99, (0x3C, 1)), 5),
                *MALFORMED_RECORDS[:5],
            ]
        },
        f"can_id; frame_count; vehicles; distinct_data; {timestamp_offset_expr('last_seen')}; changing_bits_hex",
        [(99, 2, 1, 2, 5_000, "3300000000000000")],
    ),
    "deduplicate_frames": Example(
        {
            "can_frames": [
                make_record(1, None, 0, SPEED, 1, lag_seconds=9),
                *[make_record(record_id, None, 0, SPEED, 1) for record_id in (3, 2, 2)],
            ]
        },
        "record_id; deliveries; sends",
        [(2, 4, 3)],
    ),
    "wrong_clock_senders": Example(
        {
            "can_frames": [
                make_next_record(vin, 0, SPEED, 1, lag=lag)
                for vin, lag in zip(
                    "AABC",
                    (0, 30 * SECONDS_PER_DAY, -0.001, 30 * SECONDS_PER_DAY + 0.001),
                    strict=True,
                )
            ]
        },
        "vin; ahead; behind; max_ahead_seconds",
        [("B", 1, 0, 0.001), ("C", 0, 1, None)],
    ),
    "align_as_of": Example(
        {
            "can_frames": [
                *make_constant_series("A", SPEED, [-1, 10, 10.001], 100),
                make_next_record("A", 0, RPM, 4),
                make_next_record("A", 0, RPM, 8),
                make_next_record("B", 9, RPM, 12),
            ]
        },
        f"{ms_offset_expr('ts_ms')}; rpm; oldest_age_ms",
        [(-1_000, None, 0), (10_000, 2.0, 10_000), (10_001, None, 0)],
    ),
    "align_positional": Example(
        {
            "can_frames": [
                *make_all_sensor_records("A", 5),
                make_next_record("B", 1, SPEED, 100),
            ]
        },
        f"rn; {ms_offset_expr('ts_ms')}; speed_kmh; rpm; battery_hex",
        [(1, 1_000, 1.0, 701.0, "04e2500000000000")],
    ),
    "positional_alignment_audit": Example(
        {
            "can_frames": [
                *make_constant_series("A", SPEED, [0, 1, 2], 1),
                *make_constant_series("A", RPM, [0, 9, 10], 1),
                make_next_record("B", 1, RPM, 1),
            ]
        },
        "*",
        [("RPM", 3, 2, 2, 1, 7_000)],
    ),
    "vehicle_fill_rates": Example(
        {
            "can_frames": [
                *make_all_sensor_records("A", 0),
                *make_constant_series("A", SPEED, [0, 1, 2], 1),
                make_next_record("A", 2.001, FUEL, 1),
            ]
        },
        "*",
        [("A", 4, 75.0, 25.0, 50.0, 25.0, 25.0, 25.0, 25.0)],
    ),
    "resample_speed": Example(
        {
            "can_frames": [
                make_next_record("A", 0, SPEED, 0),
                make_next_record("A", 30, SPEED, 6_000),
                make_next_record("A", 60.001, SPEED, 0),
            ]
        },
        f"{ms_offset_expr('grid_ms')}; speed_kmh; interpolated",
        [(1000 * second, 2.0 * second, 0 < second < 30) for second in range(31)],
    ),
    "minute_summary": Example(
        {"can_frames": SPEED_RECORDS},
        f"{timestamp_offset_expr('window_start')}; frame_count; avg_speed_kmh",
        [(0, 1, 10.0), (60_000, 1, 30.0), (300_000, 1, 80.0)],
    ),
    "event_time_summaries": Example(
        {"can_frames": SPEED_RECORDS},
        f"window_minutes; {timestamp_offset_expr('window_start')}; frame_count; avg_speed_kmh",
        [
            (1, 0, 2, 20.0),
            (1, 300_000, 1, 80.0),
            (5, 0, 2, 20.0),
            (5, 300_000, 1, 80.0),
            (60, -1_200_000, 3, 40.0),
        ],
    ),
    "window_clock_comparison": Example(
        {"can_frames": SPEED_RECORDS[:2]},
        f"{timestamp_offset_expr('window_start')}; arrival_count; event_count; both_count; arrival_mean; event_mean",
        [(0, 1, 2, 1, 10.0, 20.0), (60_000, 1, 0, 0, 30.0, None)],
    ),
    "summary_merge": Example(
        SUMMARY_TABLES,
        "frame_count; max_speed_kmh; outcome",
        [
            (1, 50.0, "updated"),
            (3, 30.0, "kept"),
            (2, None, "inserted"),
            (0, 60.0, "inserted"),
        ],
    ),
    "summary_hourly_rollup": Example(
        SUMMARY_TABLES,
        "minute_rows; frame_count; avg_speed_kmh; max_speed_kmh",
        [(3, 6, 25.0, 50.0), (1, 0, None, 60.0)],
    ),
    "summary_gaps": Example(
        SUMMARY_TABLES,
        f"{timestamp_offset_expr('gap_start')}; missing_minutes",
        [(120_000, 3), (360_000, 34)],
    ),
    "ingest_rate": Example(
        {
            "can_frames": [
                make_raw_record("A", None),
                make_raw_record("A", bytes(1024), 59),
                make_raw_record("A", bytes(1024), 120),
            ]
        },
        "records; payload_bytes; total_records; total_mb; avg_records_per_sec",
        [(2, 1024, 2, 1 / 1024, 2 / 60), (1, 1024, 3, 2 / 1024, 3 / 180)],
    ),
    "arrival_lag_percentiles": Example(
        {
            "can_frames": [
                make_next_record("A", 0, SPEED, 1, lag=lag)
                for lag in (-0.001, 0, 1, 1.001, *range(5, 21))
            ]
            * 2
        },
        "frame_count; ahead; within_second; p50_ms; p95_ms; p99_ms",
        [(20, 1, 2, 10_000, 19_000, 20_000)],
    ),
    "late_frame_loss": Example(
        {
            "can_frames": [
                make_next_record("A", 100, SPEED, 1),
                make_next_record("A", 0, SPEED, 1, lag=100),
                make_next_record("A", 9_000, SPEED, 1, lag=-8_950),
                make_next_record("B", 70, SPEED, 1, lag=30.001),
                *[make_next_record(None, 69.999, SPEED, 1, lag=40)] * 2,
            ]
        },
        "*",
        [
            (1, 4, 2, 50.0),
            (30, 4, 1, 25.0),
            *((delay, 4, 0, 0.0) for delay in (60, 600, 3_600, SECONDS_PER_DAY)),
        ],
    ),
    "sensor_dropouts": Example(
        {
            "can_frames": [
                *make_constant_series("A", SPEED, range(12), 1),
                *make_constant_series("A", FUEL, [0, 3, 7], 1),
            ]
        },
        f"sensor_type; {ms_offset_expr('gap_start_ms')}; {ms_offset_expr('gap_end_ms')}; missed",
        [("FUEL", 3_000, 7_000, 3)],
    ),
    "stuck_sensor_runs": Example(
        {
            "can_frames": [
                *make_constant_series("eight", SPEED, [*range(7), 306], 100),
                *make_constant_series("seven", SPEED, [*range(7), 306.001], 100),
                *make_constant_series("parked", SPEED, range(8), 0),
                *make_value_series("rounded", RPM, [3_998, 4_001] * 4),
            ]
        },
        f"vin; {ms_offset_expr('end_ms')}; samples; stuck_value",
        [("eight", 306_000, 8, 1.0), ("rounded", 7_000, 8, 1_000.0)],
    ),
    "gps_jumps": Example(
        {
            "can_frames": [
                make_next_record(
                    vin, step * seconds, GPS, 9_000_000 + step * raw_lat_delta, 0
                )
                for vin, seconds, raw_lat_delta in [
                    ("99 m", 1, 89),
                    ("100 m", 1, 90),
                    ("fast", 13.343, 1_000),
                    ("slow", 13.344, 1_000),
                ]
                for step in (0, 1)
            ]
        },
        "vin; distance_km; round(implied_kmh)",
        [
            ("100 m", 0.0009 * KM_PER_DEGREE, 360.0),
            ("fast", 0.01 * KM_PER_DEGREE, 300.0),
        ],
    ),
    "trip_segments": Example(
        {
            "sensor_readings": [
                *read("A", [0], speed_kmh=180.0, latitude=0.0, longitude=0.0),
                *read("A", [1], speed_kmh=180.01, latitude=90.01, longitude=0.0),
                *read("A", [301], speed_kmh=0.0, latitude=0.125, longitude=0.0),
                *read("A", [302, 602.001], latitude=5.0, longitude=0.0),
            ]
        },
        f"trip_no; {timestamp_offset_expr('end_time')}; readings; distance_km; avg_speed_kmh",
        [(1, 302_000, 4, 0.125 * KM_PER_DEGREE, 90.0), (2, 602_001, 1, 0.0, None)],
    ),
    "idle_episodes": Example(
        {
            "sensor_readings": [
                *read("minute", [0, 60], speed_kmh=0.0, rpm=800.0),
                *read("minute", [30], speed_kmh=9.0, rpm=NAN),
                *read("shorter", [0, 59.999], speed_kmh=0.0, rpm=800.0),
                *read("gaps", [0, 300, 600.001], speed_kmh=0.0, rpm=900.0),
                *read("off", [0, 60], speed_kmh=0.0, rpm=0.0),
            ]
        },
        "vin; idle_seconds; readings; avg_rpm",
        [("minute", 60.0, 2, 800.0), ("gaps", 300.0, 2, 900.0)],
    ),
    "driver_scores": Example(
        {
            "sensor_readings": [
                *(
                    row
                    for vin in "ABCDE"
                    for row in read(vin, range(29), speed_kmh=120.0, accel_x=-2.999)
                ),
                *(row for vin in "ABE" for row in read(vin, [29], speed_kmh=0.01)),
                *read("C", [29], speed_kmh=180.0, accel_y=-3.0),
                *read("D", [29], speed_kmh=180.01),
            ],
            "vehicles": [make_vehicle(vin) for vin in "ABCD"],
        },
        "vin; harsh; speeding; score; fleet_rank",
        [
            ("A", 0, 0, 100, 1),
            ("B", 0, 0, 100, 1),
            ("C", 1, 1, 80, 3),
            ("E", 0, 0, 100, None),
        ],
    ),
    "braking_event_context": Example(
        {
            "sensor_readings": [
                *read("A", [0, 10], accel_x=-4.0),
                *read("A", [20.001], accel_x=-15.0),
                *read("A", [-10.001, -10], accel_x=-3.999),
                *read("A", [99], accel_x=-15.001),
            ]
        },
        f"{timestamp_offset_expr('trigger_time')}; {timestamp_offset_expr('event_time')}",
        [(0, -10_000), (0, 0), (0, 10_000), (20_001, 20_001)],
    ),
    "rpm_speed_correlation": Example(
        {
            "sensor_readings": [
                *(
                    row
                    for vin in "AB"
                    for row in read(vin, range(29), speed_kmh=0.0, rpm=700.0)
                ),
                *read("A", [29], speed_kmh=180.0, rpm=7_000.0),
                *read("B", [29], speed_kmh=180.0, rpm=7_000.01),
            ]
        },
        "*",
        [("A", 30, 1.0, 35.0, 700.0)],
    ),
    "refuel_events": Example(
        {
            "can_frames": [
                *make_value_series("A", FUEL, [51, 77, 77], step=SECONDS_PER_DAY),
                *make_value_series("small", FUEL, [51, 76, 77]),
                *make_value_series("slosh", FUEL, [51, 77, 76]),
                *make_value_series("last", FUEL, [51, 77]),
            ],
            "vehicles": [make_vehicle("A")],
        },
        "vin; before_pct; after_pct; litres",
        [("A", 20.0, 30.2, 5.2)],
    ),
    "smoothed_fuel_level": Example(
        {
            "can_frames": [
                make_next_record("A", *point)
                for point in [
                    (0, FUEL, 51),
                    (300, FUEL, 76),
                    (301, FUEL, 102),
                    (601.001, FUEL, 101),
                ]
            ]
        },
        "fuel_pct; restarted; smoothed_pct",
        [
            (20.0, True, 20.0),
            (29.8, False, 20.98),
            (40.0, True, 40.0),
            (39.6, True, 39.6),
        ],
    ),
    "fuel_efficiency_by_model": Example(
        {
            "sensor_readings": [
                read("A", [seconds], speed_kmh=speed, fuel_pct=fuel)[0]
                for seconds, speed, fuel in [
                    (0, 0.0, 50.0),
                    (30, 120.0, 49.0),
                    (60.001, 120.0, 48.0),
                    (61, 0.0, 53.0),
                    (62, 0.0, 58.01),
                ]
            ],
            "vehicles": [make_vehicle("A", tank_litres=10.0)],
        },
        "speed_band; step_count; distance_km; litres; litres_per_100km",
        [(120, 1, 1.0, 0.1, 10.0), (0, 1, 0.0, -0.5, None)],
    ),
    "fleet_daily_usage": Example(
        {
            "can_frames": [
                *make_constant_series("A", SPEED, [0, 59.999, 60, 120], 1),
                *make_constant_series("B", RPM, [60, 120], 1),
                make_next_record("D", 0, RPM, 1),
            ],
            "vehicles": [
                make_vehicle("A"),
                make_vehicle("B"),
                make_vehicle("C"),
                make_vehicle("D", fleet_id=None),
            ],
        },
        f"registered; active_vehicles; active_minutes; peak_vehicles; {timestamp_offset_expr('peak_minute')}",
        [(3, 2, 5, 2, 60_000)],
    ),
    "vehicle_feature_table": Example(
        {
            "can_frames": [
                *make_constant_series("A", SPEED, [0, 1], 1_000),
                make_next_record("A", 6 * SECONDS_PER_DAY, SPEED, 4_000),
                make_next_record("A", 7 * SECONDS_PER_DAY, RPM, 8),
            ]
        },
        "feature_date; samples_1d; samples_7d; active_days_7d; avg_speed_7d; max_rpm_7d",
        [
            (date(2025, 3, 9), 2, 2, 1, 10.0, None),
            (date(2025, 3, 15), 1, 3, 2, 20.0, None),
            (date(2025, 3, 16), 1, 2, 2, 40.0, 2.0),
        ],
    ),
    "battery_health_trend": Example(
        {
            "sensor_readings": [
                read(vin, [seconds], battery_v=volts)[0]
                for vin, min_volts in [("A", 6.0), ("B", 5.99)]
                for seconds, volts in [
                    (0, 18.0),
                    (1, 12.0),
                    (SECONDS_PER_DAY, 12.0),
                    (3 * SECONDS_PER_DAY, min_volts),
                ]
            ]
        },
        "*",
        [("A", 3, date(2025, 3, 12), 6.0, 6.0, -3.0)],
    ),
    "gps_density_grid": Example(
        {
            "can_frames": [
                make_next_record(vin, 0, GPS, y, 0)
                for vin, y in zip("ABC", (999, 1_000, 18_000_001), strict=True)
            ]
        },
        "cell_size; cell_y; fixes; vehicles",
        [(1_000, 0, 1, 1), (1_000, 1, 1, 1), (10_000, 0, 2, 2), (100_000, 0, 2, 2)],
    ),
    "stop_hotspots": Example(
        {
            "sensor_readings": [
                row
                for vin, cell, stop_count in [
                    ("A", -1, 3),
                    ("B", 0, 4),
                    ("C", 1, 2),
                    ("D", 2, 3),
                ]
                for row in read(
                    vin,
                    range(stop_count),
                    speed_kmh=0.0,
                    latitude=(cell + 0.5) / 1000,
                    longitude=(cell + 0.5) / 1000,
                )
            ]
        },
        "*",
        [(-1, -1, 2, 7, 2), (2, 2, 1, 3, 1)],
    ),
    "engine_load_cycles": Example(
        {
            "can_frames": make_value_series(
                "A",
                RPM,
                [4 * rpm for rpm in (800, 900, 2_000, 2_000, 1_750, 2_000, 1_751)],
                step=5 * SECONDS_PER_DAY,
            )
        },
        "range_bucket; full_cycles; half_cycles",
        [(0, 0, 1), (250, 1, 0), (1_000, 0, 1)],
    ),
    "signal_drift": Example(
        {
            "sensor_readings": [
                *read("A", [0, 7 * SECONDS_PER_DAY], rpm=1.0),
                *read(
                    "A",
                    [
                        7 * SECONDS_PER_DAY + 1,
                        7 * SECONDS_PER_DAY + 2,
                        7 * SECONDS_PER_DAY + 3,
                        15 * SECONDS_PER_DAY,
                    ],
                    rpm=2.0,
                ),
            ],
            "vehicles": [make_vehicle("A")],
        },
        "*",
        [("Van", "rpm", date(2025, 3, 16), 4, 1, 0.75)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_hand_computed_result(outcome_of, tmp_path, name):
    def scenario(spark, name):
        tables, columns, _ = EXAMPLES[name]
        return rows(
            JOBS[name](spark, write_tables(tmp_path / name, **tables)).selectExpr(
                *columns.split(";")
            )
        )

    assert_rows_equal(outcome_of(scenario), EXAMPLES[name].expected)


def test_lookback_can_exceed_slice_width(spark, tmp_path):
    frames = [
        make_next_record("A", -1, RPM, 4),
        *make_constant_series("A", SPEED, [899, 899.001], 100),
    ]
    readings = [*read("A", [0, 301, 602.001], accel_x=-5.0)]
    data_dir = write_tables(tmp_path, can_frames=frames, sensor_readings=readings)
    assert_rows_equal(
        JOBS["align_as_of"](spark, data_dir, max_age_ms=900_000).select("rpm"),
        [(1.0,), (None,)],
    )
    braking_context_df = JOBS["braking_event_context"](
        spark, data_dir, seconds=301
    ).selectExpr(
        timestamp_offset_expr("trigger_time"), timestamp_offset_expr("event_time")
    )
    assert_rows_equal(braking_context_df, [(0, 0), (0, 301_000), (602_001, 602_001)])
