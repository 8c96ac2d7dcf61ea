"""Input table builders for tests. All vehicles, frames and data corruption are synthetic.

The edge case tables are small but cover values exactly at thresholds, gaps exactly at their limits,
histories that span many time slices, clock errors, duplicates, and data skew from one hot-key vehicle.
"""

import random
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import reduce
from operator import xor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetframe.functions.layout import (
    ACCEL,
    BATTERY,
    FUEL,
    GPS,
    MAX_TS_MS,
    RPM,
    SENSORS,
    SIGNAL_NAMES,
    SPEED,
    Sensor,
)
from fleetframe.sources.inputs import SCHEMAS

START_MS = (
    1_741_562_400_000  # 2025-03-09 23:20 UTC, shortly before a day and week boundary
)
NAN, INF = float("nan"), float("inf")
HOT_KEY_VIN = "BUSY"
VINS = (HOT_KEY_VIN, "busy", "BUSY ", "", "Café", "Café", "L" * 300, "UNLISTED")

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(20,10)": pa.decimal128(20, 10),
}


def ms_to_datetime(ms: int, microseconds: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=ms, microseconds=microseconds
    )


def frame(
    ts_ms: int,
    can_id: int,
    *fields: tuple[int, int],
    dlc: int = 8,
    checksum_error: int = 0,
) -> bytes:
    """Build a CAN frame payload whose data bytes encode the given ``(value, byte count)`` fields."""
    data = b"".join(value.to_bytes(size, signed=value < 0) for value, size in fields)
    body = can_id.to_bytes(2) + bytes([dlc]) + data + bytes(8 - len(data))
    return (
        ts_ms.to_bytes(8, signed=True)
        + body
        + bytes([reduce(xor, body, checksum_error)])
    )


def _make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    columns = dict(column.split(" ") for column in schema.split(", "))
    arrow_schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def make_record(
    record_id: int,
    vin: str,
    seconds: float,
    sensor: Sensor,
    *fields: int,
    lag_seconds: float = 0,
) -> tuple:
    """Build a valid record from the sensor's raw ``fields``, timestamped ``seconds`` after ``START_MS``."""
    ts_ms = START_MS + round(1000 * seconds)
    sized_fields = (
        (value, signal.byte_count)
        for value, signal in zip(fields, sensor.signals, strict=True)
    )
    return (
        record_id,
        vin,
        frame(ts_ms, sensor.can_id, *sized_fields),
        ms_to_datetime(ts_ms + round(1000 * lag_seconds)),
    )


def make_reading(
    reading_id: int, vin: str, seconds: float, **values: float | None
) -> tuple:
    """Build a reading timestamped ``seconds`` after ``START_MS``. Unspecified signals are null."""
    return (
        reading_id,
        vin,
        ms_to_datetime(START_MS + round(1000 * seconds)),
        *(values.get(name) for name in SIGNAL_NAMES),
    )


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write a Parquet file atomically, so a stream reading the directory never sees a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f"_{path.name}")
    pq.write_table(_make_arrow_table(rows, SCHEMAS[table_name]), staging_path)
    staging_path.rename(path)


def deliver(data_dir: Path, records: list[tuple]) -> str:
    """Append the records to the ``can_frames`` table as a new file and return the data directory."""
    table_dir = data_dir / "can_frames.parquet"
    write_table(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", "can_frames", records
    )
    return str(data_dir)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the input tables and return the data directory. Unspecified tables default to empty."""
    for name in SCHEMAS:
        if not (data_dir / f"{name}.parquet").is_dir():
            write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def _generate_value_runs(
    rng: random.Random, values: list, repeat_prob: float
) -> Iterator:
    """Yield runs of random values, repeating the previous value with probability ``repeat_prob``."""
    while True:
        value = rng.choice(values)
        yield value
        while rng.random() < repeat_prob:
            yield value


def _generate_timestamps(
    rng: random.Random, count: int, start_ms: int = START_MS
) -> Iterator[int]:
    gaps_ms = [
        1,
        100,
        1_000,
        2_500,
        10_000,
        10_001,
        30_000,
        30_001,
        60_000,
        300_000,
        300_001,
        4_000_000,
        86_400_000,
    ]
    weights = [4, 20, 60, 30, 40, 4, 30, 4, 8, 8, 3, 1, 1]
    for gap_ms in rng.choices(gaps_ms, weights, k=count):
        start_ms += gap_ms
        yield start_ms


def _generate_vehicle_frames(
    rng: random.Random, num_timestamps: int
) -> Iterator[tuple[int, int, tuple]]:
    raw_latitudes = [
        13_700_000,
        13_700_020,
        13_700_400,
        13_800_000,
        0,
        18_000_000,
        18_000_001,
        2**32 - 1,
    ]
    raw_accelerations = [
        8_000,
        8_000,
        5_000,
        5_001,
        11_000,
        10_999,
        2_000,
        14_000,
        -1_000,
        -32_768,
    ]
    field_specs = {
        SPEED.can_id: [([0, 5_000, 12_000, 12_001, 18_001, 65_535], 2, 0.8)],
        RPM.can_id: [
            ([0, 8_000, 8_001, 8_002, 8_100, 8_200, 10_000, 10_004, 30_000], 2, 0.85)
        ],
        FUEL.can_id: [([0, 100, 103, 125, 126, 152, 255], 1, 0.7)],
        GPS.can_id: [
            (raw_latitudes, 4, 0.6),
            ([18_900_000, 18_900_030, 0, 36_000_000, 36_000_001], 4, 0.8),
        ],
        ACCEL.can_id: [(raw_accelerations, 2, 0.6)] * 3,
        BATTERY.can_id: [
            ([800, 1_179, 1_180, 1_200, 1_209, 1_210, 1_260], 2, 0.7),
            ([0, 80, 101], 1, 0.9),
        ],
        0x2A5: [([0, 127, -128, -1], 1, 0), ([0], 2, 0), ([16, 48, 2**24 - 1], 3, 0)],
    }
    field_generators = {
        can_id: [
            (_generate_value_runs(rng, v, repeat_prob), size)
            for v, size, repeat_prob in spec
        ]
        for can_id, spec in field_specs.items()
    }
    reporting_flags = {
        can_id: _generate_value_runs(rng, [True] * 7 + [False], 0.7)
        for can_id in field_specs
    }
    for ts_ms in _generate_timestamps(rng, num_timestamps):
        for can_id, generators in field_generators.items():
            for _ in range(
                next(reporting_flags[can_id]) * rng.choices([1, 2], [20, 1])[0]
            ):
                yield ts_ms, can_id, tuple(
                    (next(values), size) for values, size in generators
                )


def _generate_records(rng: random.Random) -> list[tuple]:
    lags_us = [
        0,
        1_500,
        800_000,
        1_000_999,
        1_001_000,
        250_000_000,
        600_000_000,
        600_000_001,
        200_000_000_000,
        -1,
    ]
    lag_weights = [10, 30, 30, 3, 3, 5, 3, 1, 1, 1]
    rows = []
    for vin in (*VINS, None):
        for ts_ms, can_id, fields in _generate_vehicle_frames(
            rng, 500 if vin == HOT_KEY_VIN else 70
        ):
            for _ in range(rng.choices([1, 2], [25, 1])[0]):
                rows.append(
                    (
                        vin,
                        frame(ts_ms, can_id, *fields),
                        ms_to_datetime(ts_ms, rng.choices(lags_us, lag_weights)[0]),
                    )
                )
    valid_payload = frame(START_MS, SPEED.can_id, (1, 2))
    edge_case_payloads = [
        None,
        b"",
        valid_payload[:19],
        valid_payload[:9],
        valid_payload + valid_payload,
        b"\xff" * 20,
        bytes(20),
    ]
    edge_case_payloads += [
        frame(ts_ms, SPEED.can_id, (7, 2))
        for ts_ms in (-1, 0, 1_000, MAX_TS_MS, MAX_TS_MS + 1, -(2**63))
    ]
    edge_case_payloads += [
        frame(START_MS, can_id, (9, 2), dlc=dlc)
        for can_id in (RPM.can_id, 0xFFFF)
        for dlc in (0, 8, 255)
    ]
    edge_case_payloads += [
        frame(START_MS, can_id, (9, 2), checksum_error=128)
        for can_id in (FUEL.can_id, 0x7FF)
    ]
    rows += [
        (vin, payload, ms_to_datetime(START_MS, 17))
        for payload in edge_case_payloads
        for vin in (HOT_KEY_VIN, None, "ONLY-DAMAGE")
    ]
    rows += [
        ("EPOCH", frame(0, sensor.can_id, (900, 2)), ms_to_datetime(0))
        for sensor in SENSORS
    ]
    rng.shuffle(rows)
    records = [(i - 100, *record) for i, record in enumerate(rows)]
    return records + rng.sample(records, 150) + [records[0]] * 300


def _generate_readings(rng: random.Random) -> list[tuple]:
    invalid_values = [None, NAN, INF, -INF, 1e12]
    signal_specs = [
        (
            [
                0.0,
                0.0,
                0.0,
                -0.0,
                -0.005,
                29.99,
                30.0,
                64.07,
                120.0,
                120.01,
                180.0,
                180.01,
                655.35,
                655.36,
                -1.0,
            ],
            0.8,
        ),
        (
            [
                0.0,
                699.9,
                700.0,
                700.5,
                2_345.6,
                3_000.0,
                7_000.0,
                7_000.1,
                16_383.9,
                16_384.0,
            ],
            0.5,
        ),
        ([0.0, 40.0, 41.25, 45.0, 45.5, 50.0, 100.0, 100.3, 100.4], 0.6),
        (
            [
                47.0005,
                47.0015,
                47.0025,
                47.0045,
                -0.0005,
                0.0005,
                90.0,
                -90.0,
                90.1,
                -90.1,
            ],
            0.8,
        ),
        ([9.2155, 9.2165, 9.2175, -0.0005, 0.0005, 180.0, -180.0, 180.1], 0.8),
        (
            [
                0.0,
                0.0,
                0.4,
                1.5,
                2.99,
                3.0,
                -3.99,
                -4.0,
                -15.0,
                -15.01,
                24.767,
                24.768,
                -40.768,
                -40.77,
            ],
            0.3,
        ),
        ([0.0, 0.1, -0.7, 2.99, -3.0], 0.3),
        ([9.7, 9.81, 9.9], 0.2),
        ([5.99, 6.0, 11.7, 12.2, 12.43, 12.6, 18.0, 18.01], 0.3),
        ([0.0, 55.5, 100.0, 255.9, 256.0, -0.9], 0.3),
    ]
    rows = []
    history_specs = [
        *((vin, START_MS, 250) for vin in VINS),
        (HOT_KEY_VIN, START_MS, 700),
        ("OLD", -900_000, 80),
    ]
    for vin, start_ms, count in history_specs:
        generators = [
            _generate_value_runs(rng, values * 8 + invalid_values, repeat_prob)
            for values, repeat_prob in signal_specs
        ]
        for ts_ms in _generate_timestamps(rng, count, start_ms):
            for microseconds in rng.choices([[0], [0, 0], [0, 400]], [30, 1, 1])[0]:
                rows.append(
                    (vin, ms_to_datetime(ts_ms, microseconds), *map(next, generators))
                )
    rng.shuffle(rows)
    readings = [(i - 100, *reading) for i, reading in enumerate(rows)]
    return readings + rng.sample(readings, 60)


def _generate_frame_extract(rng: random.Random) -> list[tuple]:
    value_strings = ["1.5", "20", " 7.25 ", "-3", "+.5", "6.", "1e2", "1E-2"] * 3
    value_strings += [
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        "\t4",
        "5\n",
        "1 2",
    ]
    value_strings += ["9" * 500 + "?"]
    timestamps = [START_MS + step for step in range(6)] * 5 + [
        None,
        -1,
        0,
        MAX_TS_MS,
        MAX_TS_MS + 1,
    ]
    sensors = ["SPEED", "RPM", "FUEL", "GPS", "ACCEL", "BATTERY"] * 6 + [
        None,
        "UNKNOWN",
        "speed",
        "RPM ",
    ]
    hex_strings = [None, "", "00ff000000000000", "00FF000000000000", "é"]
    rows = [
        (
            rng.choice(timestamps),
            rng.choice(sensors),
            *rng.choices(value_strings, k=5),
            rng.choice(hex_strings),
        )
        for _ in range(900)
    ]
    return rows + [(START_MS + 2, "GPS", None, None, None, "1", "2", "ab")] * 400


def _generate_wide_history(rng: random.Random) -> list[tuple]:
    values = [
        None,
        NAN,
        INF,
        -INF,
        -0.0,
        -0.01,
        -10.0,
        9.99,
        10.0,
        29.999999999999996,
        61.3,
        180.0,
        655.35,
    ]
    hex_strings = [
        None,
        "",
        "fc187fff80000000",
        "FC187FFF80000000",
        "1f401d4c4588000",
        " 1f401d4c4588000",
    ]
    hex_strings += [
        "1f401d4c4588000g",
        "1f401d4c45880000\n",
        "-f401d4c45880000",
        "ffffffffffffffff",
    ]
    timestamps = [None, *(START_MS + 997 * step for step in range(40))]
    return [
        (
            ts_ms,
            ts_ms and ms_to_datetime(ts_ms),
            *rng.choices(values, k=5),
            *rng.choices(hex_strings, k=2),
        )
        for ts_ms in rng.choices(timestamps, k=700)
    ]


def _generate_summary_row(rng: random.Random, minute: int, sensor: str) -> tuple:
    values = [
        None,
        Decimal("61.245"),
        Decimal("2644.5"),
        Decimal("-0.05"),
        Decimal("1.0049999999"),
        Decimal("12.25"),
    ]
    start_ms = START_MS + 60_000 * minute
    return (
        ms_to_datetime(start_ms),
        ms_to_datetime(start_ms + 60_000),
        sensor,
        rng.choice([-2, 0, 1, 900]),
        *rng.choices(values, k=4),
    )


def _make_signal_definitions() -> list[tuple]:
    entries = [
        ("speed_kmh", SPEED.can_id, 0, 2, False, "100", "0", 2, "km/h", 0.0, 120.0),
        ("rpm", RPM.can_id, 0, 2, False, "4", "0", 0, None, NAN, 2_500.0),
        ("Fuel_pct", FUEL.can_id, 0, 1, False, "2.55", "0", 1, "%", 50.0, None),
        ("battery_v", BATTERY.can_id, 0, 2, False, "100", "0", 2, "V", 11.8, NAN),
        ("negative_halves", 0x2A5, 0, 1, True, "-2", "-0.00", 0, None, None, None),
        ("halves", 0x2A5, 3, 3, False, "320", "-0.1", 1, None, None, None),
        ("huge", GPS.can_id, 0, 4, False, "0.01", "99999999.99", 9, None, None, None),
        ("tiny", GPS.can_id, 4, 4, True, "99999999.97", "-0.01", 9, None, None, None),
        ("no_divisor", SPEED.can_id, 0, 2, False, "0", "0", 0, None, None, None),
        ("too_wide", SPEED.can_id, 0, 5, False, "1", "0", 0, None, None, None),
        ("past_the_end", SPEED.can_id, 7, 2, False, "1", "0", 0, None, None, None),
        (
            "far_past_the_end",
            SPEED.can_id,
            2**31 - 1,
            2,
            False,
            "1",
            "0",
            0,
            None,
            None,
            None,
        ),
        ("before_the_start", SPEED.can_id, -1, 2, False, "1", "0", 0, None, None, None),
        ("too_fine", SPEED.can_id, 0, 2, False, "1", "0", 10, None, None, None),
    ]
    return [
        (*entry[:5], Decimal(entry[5]), Decimal(entry[6]), *entry[7:])
        for entry in entries
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    sensors = ("SPEED", "RPM", "speed")
    changes = []
    for change_id in rng.sample(range(-200, 200), 250):
        committed_at = ms_to_datetime(START_MS + rng.randrange(10**7), 1)
        changes.append(
            (
                change_id,
                committed_at,
                *_generate_summary_row(rng, rng.randrange(30, 90), rng.choice(sensors)),
            )
        )
    battery_checks = [
        (
            check_id,
            rng.choice([*VINS, None, "SILENT"]),
            ms_to_datetime(ts_ms),
            rng.choice([True, False, None]),
        )
        for check_id, ts_ms in enumerate(_generate_timestamps(rng, 60))
    ]
    fleet_ids = [1, 1, 1, None, 2, 2, 1]
    tank_capacities = [50.0, 0.0, NAN, 40.0, None, INF, 61.5]
    models = ["Alpha", "alpha", None, None, "Vélo", "Alpha", ""]
    return {
        "can_frames": _generate_records(rng),
        "sensor_readings": _generate_readings(rng),
        "frame_extract": _generate_frame_extract(rng),
        "wide_history": _generate_wide_history(rng),
        "summary_extract": [
            _generate_summary_row(rng, minute, sensor)
            for minute in range(60)
            for sensor in sensors[:2]
        ],
        "summary_changes": changes + changes[:40],
        "can_signals": _make_signal_definitions(),
        "vehicles": [
            *zip(
                VINS[:-1],
                fleet_ids,
                models,
                [2015, None, -(2**31), 2024, 2019, 2022, 2021],
                tank_capacities,
                strict=True,
            ),
            ("SILENT", 2, "Alpha", 2020, -5.0),
        ],
        "battery_checks": battery_checks + battery_checks[:5],
    }
