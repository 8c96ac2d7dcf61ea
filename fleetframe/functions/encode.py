"""Column expressions for encoding frames. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr

from fleetframe.functions.decode import checksum_byte
from fleetframe.functions.layout import DATA_BYTES, Sensor, Signal


def _encode_field_sql(signal: Signal) -> str:
    min_value, max_value = signal.field_range
    scaled_sql = f"({signal.name} - {signal.bias}D) * {signal.divisor}D"
    # NaN compares greater than any number, so the upper bound rejects both NaN and infinity.
    return f"IF({scaled_sql} > {min_value - 1} AND {scaled_sql} < {max_value + 1}, CAST({scaled_sql} AS BIGINT), NULL)"


def value_to_field(signal: Signal) -> Column:
    """Encode the column named after the signal as a truncated raw integer, or null if it is out of range."""
    return expr(_encode_field_sql(signal))


def encode_data_word(sensor: Sensor) -> Column:
    """Pack the sensor's signals into an eight-byte bigint, or return null if any value cannot be encoded."""
    fields = (
        f"shiftrightunsigned(shiftleft({_encode_field_sql(signal)}, {64 - signal.bits}), {8 * signal.start_byte})"
        for signal in sensor.signals
    )
    return expr(" | ".join(fields))


def encode_frame(
    ts_ms: str = "ts_ms", can_id: str = "can_id", data: str = "data"
) -> Column:
    """Build the 20-byte frame payload."""
    body = expr(
        f"unhex(concat(lpad(hex({ts_ms}), 16, '0'), lpad(hex({can_id}), 4, '0'),"
        f" '{DATA_BYTES:02x}', lpad(hex({data}), 16, '0')))"
    )
    return concat(body, checksum_byte(can_id, DATA_BYTES, data))
