"""Batch decoding of CAN frames using the built-in layout, a signal dictionary, or stored hex strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetframe.functions import decode
from fleetframe.functions.layout import ACCEL, BATTERY, DATA_BYTES, SIGNAL_NAMES
from fleetframe.operators.frames import (
    decode_records,
    parse_intact_frames,
    preview_latest_records,
    readable_frames,
)
from fleetframe.operators.lookup import skew_safe_join
from fleetframe.sources.inputs import read_input

MAX_DECIMAL_PLACES = 9

_VALID_SIGNAL_CONDITION = (
    f"byte_count BETWEEN 1 AND 4 AND start_byte BETWEEN 0 AND {DATA_BYTES}L - byte_count"
    f" AND divisor <> 0 AND places BETWEEN 0 AND {MAX_DECIMAL_PLACES}"
)


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the decoded table's rows in batch mode, for backfills that do not need streaming."""
    return decode_records(read_input(spark, data_dir, "can_frames"))


def latest_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five readable frames with the latest event times, newest first."""
    return preview_latest_records(read_input(spark, data_dir, "can_frames"))


def all_signals(records: DataFrame) -> DataFrame:
    """Decode all ten signals for every readable frame, even if ``dlc`` or ``crc_ok`` indicates corruption."""
    frames = readable_frames(records).withColumn("crc_ok", decode.checksum_matches())
    return frames.select(
        "record_id", "vin", "event_time", "sensor_type", "dlc", "crc_ok", *SIGNAL_NAMES
    )


def decode_all_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all ten signals from the readable frames and flag whether each checksum is valid.

    The decoded table leaves acceleration and battery as hex strings and performs no validation. This job
    also decodes corrupt frames, so that they can be investigated.
    """
    return all_signals(read_input(spark, data_dir, "can_frames"))


def _with_integer_scaling(dictionary: DataFrame) -> DataFrame:
    """Add fixed-point coefficients: a value is ``(field * slope + offset) / denominator`` units of ``10**-places``.

    ``is_small`` flags signals whose intermediate results are all exact as bigints, as for any real sensor.
    """
    exact_limit_sql = f"least({2**62}D, {2**53}D * denominator)"
    return dictionary.selectExpr(
        "*",
        "bigint(pow(10, places)) AS unit",
        "bigint(10000 * abs(divisor)) AS denominator",
        "10000 * unit * bigint(sign(divisor)) AS slope",
        "try_cast(bias * denominator * unit AS BIGINT) AS offset",
        f"pow(256, byte_count) * abs(slope) + abs(double(offset)) < {exact_limit_sql} AS is_small",
    )


def apply_dictionary(frames: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Decode ``signal_value`` for each frame and dictionary signal with the same CAN ID, skipping invalid entries."""
    left_aligned_sql = "shiftleft(data, 8 * start_byte)"
    shift_sql = "64 - 8 * byte_count"
    field_sql = f"IF(is_signed, shiftright({left_aligned_sql}, {shift_sql}), shiftrightunsigned({left_aligned_sql}, {shift_sql}))"
    numerator_sql = "(field * slope + offset)"
    bigint_sql = f"(({numerator_sql} + IF({numerator_sql} < 0, -1, 1) * (denominator DIV 2)) DIV denominator) / unit"
    # Decimal arithmetic is ten times slower. A quotient that is not a rounding tie differs from one within
    # 21 decimal places, so dividing at scale 25 cannot introduce a false tie.
    unrounded_sql = "CAST(field AS DECIMAL(35, 25)) / divisor + bias"
    decimal_cases_sql = " ".join(
        f"WHEN {places} THEN double(round({unrounded_sql}, {places}))"
        for places in range(MAX_DECIMAL_PLACES + 1)
    )
    return (
        skew_safe_join(
            frames,
            _with_integer_scaling(dictionary.filter(_VALID_SIGNAL_CONDITION)),
            "can_id",
        )
        .withColumn("field", expr(field_sql))
        .withColumn(
            "signal_value",
            expr(f"IF(is_small, {bigint_sql}, CASE places {decimal_cases_sql} END)"),
        )
    )


def decode_by_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode frames using the ``can_signals`` table, so supporting a new signal only requires adding a row.

    Returns one row per intact record and signal defined for its CAN ID, with the value and its unit.
    """
    frames = parse_intact_frames(read_input(spark, data_dir, "can_frames"))
    deduplicated_frames = frames.select(
        "record_id", "vin", "ts_ms", "can_id", "data"
    ).distinct()
    signal_values = apply_dictionary(
        deduplicated_frames, read_input(spark, data_dir, "can_signals")
    )
    return signal_values.select(
        "record_id", "signal_name", "vin", "ts_ms", "signal_value", "unit_name"
    )


def unpack_hex(wide_df: DataFrame) -> DataFrame:
    """Return ``ts_ms`` and the signals in both hex columns. A malformed string nulls only its own signals."""
    words = wide_df.withColumns(
        {
            "accel": decode.hex_to_word("accel_hex"),
            "battery": decode.hex_to_word("battery_hex"),
        }
    )
    signal_cols = decode.decode_sensor_values(
        ACCEL, "accel"
    ) | decode.decode_sensor_values(BATTERY, "battery")
    return words.withColumns(signal_cols).select("ts_ms", *signal_cols)


def unpack_wide_hex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the wide table's two hex columns into acceleration, voltage and charge.

    This works for historical data whose raw records are no longer retained.
    """
    return unpack_hex(read_input(spark, data_dir, "wide_history"))
