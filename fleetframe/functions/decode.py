"""Column expressions for decoding frames. Arguments are column names.

Spark can only convert binary to a number via a string (``hex`` and ``conv``), which is far more
expensive than comparing bytes. These expressions therefore use byte comparisons where possible, and convert
the eight data bytes only once, to a bigint (the *data word*) from which signals are extracted by bit shifts.
"""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import expr

from fleetframe.functions.layout import (
    DATA_BYTES,
    FRAME_BYTES,
    MAX_TS_MS,
    SENSORS,
    UNKNOWN_SENSOR,
    Sensor,
    Signal,
)

_ALL_BYTES_LITERAL = f"X'{bytes(range(256)).hex()}'"


def _slice_bytes_sql(payload: str, offset: int, byte_count: int) -> str:
    return f"substring({payload}, {offset + 1}, {byte_count})"


def _hex_to_bigint_sql(hex_digits: str) -> str:
    # The negative base makes 16 digits wrap to a signed bigint instead of overflowing.
    return f"CAST(conv({hex_digits}, 16, -10) AS BIGINT)"


def _decode_small_int(
    field: str, byte_count: int, known_values: Iterable[int]
) -> Column:
    """Decode a binary field as an int, skipping the string conversion for ``known_values``."""
    when_clauses = " ".join(
        f"WHEN X'{value:0{2 * byte_count}x}' THEN {value}" for value in known_values
    )
    return expr(
        f"CASE {field} {when_clauses} ELSE CAST(conv(hex({field}), 16, 10) AS INT) END"
    )


def has_frame_length(payload: str = "payload") -> Column:
    return expr(f"length({payload}) = {FRAME_BYTES}")


def has_time_in_range(payload: str = "payload") -> Column:
    """Check that the event time is in range. Byte comparison is unsigned, so negative times also exceed the limit."""
    return expr(f"{_slice_bytes_sql(payload, 0, 8)} <= X'{MAX_TS_MS:016x}'")


def is_readable(payload: str = "payload") -> Column:
    """Check that the payload has the expected frame length and an event time that fits in a timestamp."""
    return has_frame_length(payload) & has_time_in_range(payload)


def is_from_sensors(sensors: Iterable[Sensor], payload: str = "payload") -> Column:
    id_literals = ", ".join(f"X'{sensor.can_id:04x}'" for sensor in sensors)
    return expr(f"{_slice_bytes_sql(payload, 8, 2)} IN ({id_literals})")


def time_bytes(payload: str = "payload") -> Column:
    """Return the raw event time bytes. For readable frames, these sort in the same order as ``ts_ms``."""
    return expr(_slice_bytes_sql(payload, 0, 8))


def ts_ms(payload: str = "payload") -> Column:
    """Decode the event time. Assumes a readable frame, whose first two bytes are zero."""
    return expr(_hex_to_bigint_sql(f"hex({_slice_bytes_sql(payload, 2, 6)})"))


def can_id(payload: str = "payload") -> Column:
    return _decode_small_int(
        _slice_bytes_sql(payload, 8, 2), 2, (sensor.can_id for sensor in SENSORS)
    )


def can_id_hex(can_id: str = "can_id") -> Column:
    """Format the CAN id as lower-case hex, without leading zeros."""
    when_clauses = " ".join(
        f"WHEN {sensor.can_id} THEN '{sensor.can_id:x}'" for sensor in SENSORS
    )
    return expr(f"CASE {can_id} {when_clauses} ELSE lower(hex({can_id})) END")


def dlc(payload: str = "payload") -> Column:
    return _decode_small_int(_slice_bytes_sql(payload, 10, 1), 1, [DATA_BYTES])


def data_word(payload: str = "payload") -> Column:
    return expr(_hex_to_bigint_sql(f"hex({_slice_bytes_sql(payload, 11, DATA_BYTES)})"))


def data_hex(payload: str = "payload") -> Column:
    return expr(f"lower(hex({_slice_bytes_sql(payload, 11, DATA_BYTES)}))")


def checksum_hex(payload: str = "payload") -> Column:
    """Format the checksum byte as lower-case hex, without a leading zero."""
    checksum_sql = _slice_bytes_sql(payload, 19, 1)
    return expr(
        f"lower(substring(hex({checksum_sql}), IF({checksum_sql} < X'10', 2, 1)))"
    )


def checksum_byte(can_id: str | int, dlc: str | int, data: str) -> Column:
    """Compute the XOR checksum of the CAN id, data length code and data word as a one-byte binary."""
    terms = [f"shiftright({can_id}, 8)", str(can_id), str(dlc)]
    terms += [f"shiftright({data}, {8 * index})" for index in range(DATA_BYTES)]
    return expr(
        f"substring({_ALL_BYTES_LITERAL}, CAST(({' ^ '.join(terms)}) & 255 AS INT) + 1, 1)"
    )


def checksum_matches(
    payload: str = "payload",
    can_id: str = "can_id",
    dlc: str = "dlc",
    data: str = "data",
) -> Column:
    return expr(_slice_bytes_sql(payload, 19, 1)) == checksum_byte(can_id, dlc, data)


def sensor_type(can_id: str = "can_id") -> Column:
    when_clauses = " ".join(
        f"WHEN {sensor.can_id} THEN '{sensor.name}'" for sensor in SENSORS
    )
    return expr(f"CASE {can_id} {when_clauses} ELSE '{UNKNOWN_SENSOR}' END")


def hex_to_word(text: str) -> Column:
    """Parse exactly 16 hex digits (case-insensitive) into a data word. Return null for any other string."""
    return expr(
        f"IF(octet_length({text}) = 16 AND unhex({text}) IS NOT NULL, {_hex_to_bigint_sql(text)}, NULL)"
    )


def word_to_hex(data: str) -> Column:
    return expr(f"lower(lpad(hex({data}), 16, '0'))")


def payload_hex(payload: str = "payload") -> Column:
    return expr(f"lower(hex({payload}))")


def _extract_field_sql(signal: Signal, data: str) -> str:
    shift_function = "shiftright" if signal.is_signed else "shiftrightunsigned"
    return f"{shift_function}(shiftleft({data}, {8 * signal.start_byte}), {64 - signal.bits})"


def _scale_field_sql(signal: Signal, field: str) -> str:
    """Build SQL that scales a raw field using fixed-point arithmetic, so only the final division is inexact."""
    scale = 10**signal.places
    multiplier = scale / Fraction(str(signal.divisor))
    scaled_sql = f"({field} * {multiplier.numerator} + {signal.bias * scale * multiplier.denominator})"
    if multiplier.denominator > 1:
        rounding_offset = f"IF({scaled_sql} < 0, -1, 1) * {multiplier.denominator}"
        scaled_sql = (
            f"((2 * {scaled_sql} + {rounding_offset}) DIV {2 * multiplier.denominator})"
        )
    return f"{scaled_sql} / {scale}D"


def field(signal: Signal, data: str = "data") -> Column:
    """Extract the signal's raw integer from the data word."""
    return expr(_extract_field_sql(signal, data))


def field_to_value(signal: Signal, field: str) -> Column:
    """Convert a raw integer to its physical value, using exact arithmetic and rounding half away from zero."""
    return expr(_scale_field_sql(signal, field))


def decode_sensor_values(sensor: Sensor, data: str = "data") -> dict[str, Column]:
    """Decode the physical values from a data word that is known to come from ``sensor``."""
    return {
        signal.name: expr(_scale_field_sql(signal, _extract_field_sql(signal, data)))
        for signal in sensor.signals
    }


def decode_frame_values(
    sensors: Iterable[Sensor] = SENSORS, can_id: str = "can_id", data: str = "data"
) -> dict[str, Column]:
    """Return one decoded column per signal in ``sensors``, null for frames from other sensors."""
    return {
        signal.name: expr(
            f"IF({can_id} = {sensor.can_id}, {_scale_field_sql(signal, _extract_field_sql(signal, data))}, NULL)"
        )
        for sensor in sensors
        for signal in sensor.signals
    }
