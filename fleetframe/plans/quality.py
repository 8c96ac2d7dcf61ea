"""Data quality checks on the raw feed: corrupt frames, duplicates, unknown CAN ids and out-of-range values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    length,
    lit,
    struct,
    when,
)

from fleetframe.functions import decode
from fleetframe.functions.layout import FRAME_BYTES, SENSORS, SIGNAL_NAMES
from fleetframe.operators.frames import (
    parse_intact_frames,
    unpivot_signals,
    decode_valid_frames,
    with_reject_reason,
)
from fleetframe.sources.inputs import read_input
from fleetframe.sources.warehouse import Warehouse

VALID_TABLE = "frames_valid"
QUARANTINE_TABLE = "frames_quarantine"
UNIQUE_TABLE = "frames_unique"


def count_reasons(classified: DataFrame) -> DataFrame:
    """Count records by reject ``reason``, labelling those without one as 'valid'."""
    return classified.groupBy(expr("coalesce(reason, 'valid') AS reason")).agg(
        count("*").alias("records")
    )


def frame_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid frames and failures per validation check, without writing any records."""
    return count_reasons(with_reject_reason(read_input(spark, data_dir, "can_frames")))


def quarantine(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Route every record to the valid or quarantine table, overwriting both, and return the rejected records."""
    classified = with_reject_reason(records)
    target_table = when(isnull("reason"), VALID_TABLE).otherwise(QUARANTINE_TABLE)
    warehouse.split(
        classified,
        target_table,
        {VALID_TABLE: records.columns, QUARANTINE_TABLE: classified.columns},
    )
    rejected = warehouse.read(QUARANTINE_TABLE)
    warehouse.deliver(quarantine_reasons=count_reasons(rejected))
    return rejected


def frame_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the input into valid frames and quarantined records tagged with their first failed check.

    Returns the quarantined records with hex-encoded payloads. Counts are written to the
    ``quarantine_reasons`` report.
    """
    return quarantine(
        read_input(spark, data_dir, "can_frames"), Warehouse(spark, output_dir)
    ).select(
        "record_id",
        "vin",
        "processed_at",
        "reason",
        length("payload").alias("payload_bytes"),
        decode.payload_hex().alias("payload_hex"),
    )


def split_concatenated_frames(records: DataFrame) -> DataFrame:
    """Explode payloads of two or more whole frames into one record per frame, with a zero-based ``piece`` index."""
    return (
        records.filter(
            f"length(payload) > {FRAME_BYTES} AND length(payload) % {FRAME_BYTES} = 0"
        )
        .withColumn(
            "piece",
            expr(f"explode(sequence(0, int(length(payload) DIV {FRAME_BYTES}) - 1))"),
        )
        .withColumn(
            "payload",
            expr(f"substring(payload, piece * {FRAME_BYTES} + 1, {FRAME_BYTES})"),
        )
    )


def recover_glued_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid frames that were quarantined because a gateway concatenated them into one payload."""
    recovered = decode_valid_frames(
        split_concatenated_frames(read_input(spark, data_dir, "can_frames"))
    )
    payload_hex = decode.payload_hex().alias("payload_hex")
    return recovered.select(
        "record_id", "piece", "vin", "ts_ms", "sensor_type", payload_hex, "processed_at"
    )


def check_ranges(records: DataFrame, signal_definitions: DataFrame) -> DataFrame:
    """Count out-of-range values and affected vehicles for each of the ten signals.

    Limits are inclusive. A missing, null or NaN limit is treated as unbounded.
    """
    # Signal names are unique in the definitions, so this has at most ten rows and is safe to broadcast.
    limits = signal_definitions.filter(
        col("signal_name").isin(*SIGNAL_NAMES)
    ).selectExpr(
        "signal_name",
        "nanvl(min_value, NULL) AS min_value",
        "nanvl(max_value, NULL) AS max_value",
    )
    per_vehicle = (
        unpivot_signals(decode_valid_frames(records), "vin")
        .join(broadcast(limits), "signal_name", "left")
        .groupBy("signal_name", "vin")
        .agg(
            expr("count(*) AS samples"),
            expr("count_if(value < min_value) AS below_min"),
            expr("count_if(value > max_value) AS above_max"),
        )
    )
    all_signals = records.sparkSession.tvf.explode(lit(list(SIGNAL_NAMES))).toDF(
        "signal_name"
    )
    return (
        per_vehicle.unionByName(all_signals, allowMissingColumns=True)
        .groupBy("signal_name")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("samples", "below_min", "above_max")
            ),
            expr(
                "count_if(vin IS NOT NULL AND below_min + above_max > 0) AS vehicles_affected"
            ),
        )
    )


def signal_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values outside the limits defined in ``can_signals``.

    These frames pass all wire format checks, so violations indicate a sensor fault rather than a
    transmission error. Returns one row per signal, with the number of affected vehicles.
    """
    return check_ranges(
        read_input(spark, data_dir, "can_frames"),
        read_input(spark, data_dir, "can_signals"),
    )


def describe_unknown_ids(records: DataFrame) -> DataFrame:
    """Return traffic statistics and a bitmask of changing data bits for each unknown CAN id in intact frames."""
    return (
        parse_intact_frames(records.filter(~decode.is_from_sensors(SENSORS)))
        .select("record_id", "can_id", "vin", "data", "processed_at")
        .distinct()
        .groupBy("can_id")
        .agg(
            count("*").alias("frame_count"),
            count_distinct("vin").alias("vehicles"),
            count_distinct("data").alias("distinct_data"),
            F.min("processed_at").alias("first_seen"),
            F.max("processed_at").alias("last_seen"),
            decode.word_to_hex("bit_or(data) ^ bit_and(data)").alias(
                "changing_bits_hex"
            ),
        )
    )


def unknown_id_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the traffic on CAN ids that match no known sensor, as a starting point for decoding it.

    Returns one row per id with its frame count, vehicle count and time span. The bitmask of changing
    data bits helps locate its fields.
    """
    return describe_unknown_ids(read_input(spark, data_dir, "can_frames"))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by VIN and payload, keeping the earliest arrival.

    ``deliveries`` counts all copies, and ``sends`` counts those with their own record id.
    """
    sends = records.groupBy("vin", "payload", "record_id", "processed_at").agg(
        count("*").alias("deliveries")
    )
    # This is a sort-based aggregate, so group by payload first: unlike VINs, payloads differ in their leading bytes.
    frames = sends.groupBy("payload", "vin").agg(
        F.min(struct("processed_at", "record_id")).alias("earliest"),
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("sends"),
    )
    return frames.select(
        "earliest.record_id",
        "vin",
        "payload",
        "earliest.processed_at",
        "deliveries",
        "sends",
    )


def deduplicate_frames(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate readable frames and store the earliest arrival of each.

    ``sends`` counts how often the vehicle sent the frame and ``deliveries`` how often it arrived, which
    distinguishes sender retries from stream redeliveries.
    """
    readable = read_input(spark, data_dir, "can_frames").filter(decode.is_readable())
    deduplicated = (
        Warehouse(spark, output_dir)
        .table(UNIQUE_TABLE)
        .replace(deduplicate_records(readable))
        .read()
    )
    payload_hex = decode.payload_hex().alias("payload_hex")
    return deduplicated.select(
        "record_id", "vin", payload_hex, "processed_at", "deliveries", "sends"
    )
