"""Test the encoder and decoder against hand-computed frames and exact arithmetic. All frames are synthetic."""

import math
from fractions import Fraction
from functools import reduce
from operator import xor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fleetframe.functions import decode
from fleetframe.functions.layout import MAX_TS_MS, SENSORS, SIGNAL_NAMES, SIGNALS, SPEED
from fleetframe.operators.frames import (
    decode_records,
    unpivot_signals,
    decode_valid_frames,
    with_reject_reason,
)
from fleetframe.operators.readings import encode_frames, with_data_words
from fleetframe.plans.decoding import all_signals
from tests.compare import get_single_row, rows
from tests.made_up import (
    INF,
    NAN,
    START_MS,
    make_df,
    frame,
    ms_to_datetime,
    make_reading,
)

TIME_HEX = "0000018bcfe56800"  # 1,700,000,000,000 ms
KNOWN_CAN_IDS = [sensor.can_id for sensor in SENSORS]

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def make_records_df(spark, payloads):
    records = [
        (record_id, "V", payload, ms_to_datetime(0))
        for record_id, payload in enumerate(payloads)
    ]
    return make_df(spark, records, "can_frames")


def encode_readings(spark, readings):
    return encode_frames(with_data_words(make_df(spark, readings, "sensor_readings")))


def decode_exact_value(signal, field):
    scaled = (field / Fraction(str(signal.divisor)) + signal.bias) * 10**signal.places
    return (
        math.copysign(math.floor(abs(scaled) + Fraction(1, 2)), scaled)
        / 10**signal.places
    )


@pytest.mark.parametrize(
    ("body", "sensor", "values"),
    [
        ("00b0 08 1a58000000000000 fa", "SPEED", {"speed_kmh": 67.44}),
        ("00b0 08 ffffffffffffffff b8", "SPEED", {"speed_kmh": 655.35}),
        ("00c0 08 0af2000000000000 30", "RPM", {"rpm": 701.0}),
        ("01a0 08 8000000000000000 29", "FUEL", {"fuel_pct": 50.2}),
        (
            "0300 08 0089544100000000 97",
            "GPS",
            {"latitude": 0.00001, "longitude": -180.0},
        ),
        (
            "0400 08 fc181f4080000000 37",
            "ACCEL",
            {"accel_x": -9.0, "accel_y": 0.0, "accel_z": -40.768},
        ),
        (
            "0500 08 04d8500000000000 81",
            "BATTERY",
            {"battery_v": 12.4, "battery_soc": 80.0},
        ),
        ("07ff 08 0102030405060708 f8", "UNKNOWN", {}),
    ],
)
def test_decodes_hand_computed_frames(spark, body, sensor, values):
    decoded = get_single_row(
        all_signals(make_records_df(spark, [bytes.fromhex(TIME_HEX + body)]))
    )
    assert decoded["event_time"].isoformat() == "2023-11-14T22:13:20"
    assert (decoded["sensor_type"], decoded["dlc"], decoded["crc_ok"]) == (
        sensor,
        8,
        True,
    )
    assert {
        name: decoded[name] for name in SIGNAL_NAMES if decoded[name] is not None
    } == values


def test_only_data_hex_keeps_leading_zeros(spark):
    payloads = [
        frame(START_MS, can_id, (data_word, 8))
        for can_id in (0, 0xB0, 0xFFFF)
        for data_word in range(256)
    ]
    decoded_df = (
        decode_records(make_records_df(spark, payloads))
        .orderBy("record_id")
        .select("can_id_hex", "data_hex", "crc_hex")
    )
    assert rows(decoded_df) == [
        (f"{int.from_bytes(p[8:10]):x}", p[11:19].hex(), f"{p[19]:x}") for p in payloads
    ]


@pytest.mark.parametrize("signal", SIGNALS, ids=SIGNAL_NAMES)
def test_fields_decode_to_nearest_double_across_full_range(spark, signal):
    min_field, max_field = signal.field_range
    fields_df = spark.range(
        min_field,
        max_field + 1,
        1 if signal.bits <= 16 else 65_537 * 3,
        numPartitions=1,
    )
    for field, value in rows(
        fields_df.select("id", decode.field_to_value(signal, "id").alias("value"))
    ):
        assert value == decode_exact_value(signal, field)


def first_failed_check(payload):
    if payload is None:
        return "null_payload"
    if len(payload) != 20:
        return "length"
    checks = {
        "ts_range": 0 <= int.from_bytes(payload[:8], signed=True) <= MAX_TS_MS,
        "dlc": payload[10] == 8,
        "checksum": reduce(xor, payload[8:]) == 0,
        "unknown_id": int.from_bytes(payload[8:10]) in KNOWN_CAN_IDS,
    }
    return next((name for name, passed in checks.items() if not passed), None)


nearly_valid_frames = st.builds(
    frame,
    st.integers(0, MAX_TS_MS) | st.integers(-(2**63), 2**63 - 1),
    st.sampled_from(KNOWN_CAN_IDS) | st.integers(0, 0xFFFF),
    st.tuples(st.integers(0, 2**64 - 1), st.just(8)),
    dlc=st.just(8) | st.integers(0, 255),
    checksum_error=st.just(0) | st.integers(0, 255),
)


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.binary(max_size=45) | nearly_valid_frames,
        min_size=60,
        max_size=120,
    )
)
def test_reject_reason_is_first_failed_check(spark, payloads):
    records_df = make_records_df(spark, payloads)
    expected = list(enumerate(map(first_failed_check, payloads)))
    assert (
        rows(with_reject_reason(records_df).select("record_id", "reason")) == expected
    )
    assert rows(decode_valid_frames(records_df).select("record_id")) == [
        (record_id,) for record_id, reason in expected if not reason
    ]


def encodable_values(signal):
    return st.floats(
        *(field / signal.divisor + signal.bias for field in signal.field_range)
    )


@hypothesis_settings
@given(
    st.lists(
        st.fixed_dictionaries(
            {signal.name: encodable_values(signal) for signal in SIGNALS}
        ),
        min_size=10,
    )
)
def test_round_trip_is_lossless_except_for_truncation(spark, values):
    frames_df = decode_valid_frames(
        encode_readings(
            spark,
            [
                make_reading(index, "V", index, **row)
                for index, row in enumerate(values)
            ],
        )
    )
    assert sorted(rows(unpivot_signals(frames_df, "ts_ms"))) == sorted(
        (
            START_MS + 1000 * index,
            s.name,
            decode_exact_value(s, math.trunc((row[s.name] - s.bias) * s.divisor)),
        )
        for index, row in enumerate(values)
        for s in SIGNALS
    )


def test_unencodable_value_drops_only_its_own_frame(spark):
    invalid_latitudes = [None, NAN, INF, -INF, -90.1, 42_900.0]
    readings = [
        make_reading(0, "V", 0, speed_kmh=1.239, latitude=latitude, longitude=0.0)
        for latitude in invalid_latitudes
    ]
    pre_epoch_reading = make_reading(1, "V", -START_MS / 1000 - 1, speed_kmh=1.0)
    payloads_df = encode_readings(spark, [*readings, pre_epoch_reading]).select(
        col("payload")
    )
    assert rows(payloads_df) == [(frame(START_MS, SPEED.can_id, (123, 2)),)] * len(
        invalid_latitudes
    )
