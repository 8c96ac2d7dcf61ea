"""Sender diagnostics: corrupt frames, unregistered VINs and clock skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    isnotnull,
    regexp_replace,
    unix_micros,
    upper,
)

from fleetframe.functions.clock import DAY, SECOND
from fleetframe.functions.numbers import percent
from fleetframe.operators.frames import vehicle_frames, with_reject_reason
from fleetframe.sources.inputs import read_input


def quality_per_sender(records: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count records by first failed check for each VIN (including null), and flag whether it is registered."""
    sender_counts = (
        with_reject_reason(records)
        .groupBy("vin")
        .agg(
            expr("count(*) AS records"),
            expr(
                "count_if(reason IN ('null_payload', 'length', 'ts_range')) AS unreadable"
            ),
            expr("count_if(reason = 'dlc') AS bad_dlc"),
            expr("count_if(reason = 'checksum') AS bad_checksum"),
            expr("count_if(reason = 'unknown_id') AS unknown_id"),
            expr("count_if(reason IS NULL) AS valid_frames"),
        )
    )
    return sender_counts.join(
        vehicles.selectExpr("vin", "true AS listed"), "vin", "left"
    ).select(
        "vin",
        isnotnull("listed").alias("is_registered"),
        *sender_counts.drop("vin").columns,
        percent("valid_frames", "records").alias("valid_pct"),
    )


def vehicle_frame_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down validation failures by sender, to trace corruption to a gateway or cable.

    Returns one row per VIN with its record counts by failure type, its percentage of valid frames, and
    whether it is a registered vehicle.
    """
    return quality_per_sender(
        read_input(spark, data_dir, "can_frames"),
        read_input(spark, data_dir, "vehicles"),
    )


def match_unregistered_vins(records: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Match each unregistered VIN to a registered one, ignoring case and whitespace.

    ``registered_vin`` is null if there is no match or the match is ambiguous.
    """
    normalised_vin = upper(regexp_replace("vin", r"\s", "")).alias("spelling")
    vin_lookup = vehicles.groupBy(normalised_vin).agg(
        expr("IF(count(*) = 1, max(vin), NULL) AS registered_vin")
    )
    return (
        records.filter("vin IS NOT NULL")
        .groupBy("vin")
        .agg(count("*").alias("records"), F.max("processed_at").alias("last_seen"))
        .join(vehicles, "vin", "left_anti")
        .select("*", normalised_vin)
        .join(vin_lookup, "spelling", "left")
        .select("vin", "registered_vin", "records", "last_seen")
    )


def unlisted_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unregistered senders, which per-fleet reports omit, with the likely registered VIN for each."""
    return match_unregistered_vins(
        read_input(spark, data_dir, "can_frames"),
        read_input(spark, data_dir, "vehicles"),
    )


def find_clock_skew(records: DataFrame, max_lag_days: int = 30) -> DataFrame:
    """Find vehicles with valid frames whose event time is ``ahead`` of their arrival time or too far ``behind`` it.

    A lag of up to ``max_lag_days`` is attributed to outages rather than clock skew.
    """
    is_ahead = "lag_us < 0"
    is_behind = f"lag_us > {max_lag_days * DAY}"
    return (
        vehicle_frames(records)
        .withColumn("lag_us", unix_micros("processed_at") - unix_micros("event_time"))
        .groupBy("vin")
        .agg(
            expr("count(*) AS frame_count"),
            expr(f"count_if({is_ahead}) AS ahead"),
            expr(f"count_if({is_behind}) AS behind"),
            expr(
                f"max(-lag_us) FILTER (WHERE {is_ahead}) / {SECOND} AS max_ahead_seconds"
            ),
            expr(
                f"max(processed_at) FILTER (WHERE {is_ahead} OR {is_behind}) AS last_wrong_at"
            ),
            expr("max(processed_at) AS last_seen"),
        )
        .filter("ahead + behind > 0")
    )


def wrong_clock_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose clock skew excludes their frames from event-time streams, and when it last occurred."""
    return find_clock_skew(read_input(spark, data_dir, "can_frames"))
