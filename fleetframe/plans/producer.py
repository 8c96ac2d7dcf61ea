"""Producer that encodes sensor readings as binary stream records."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from fleetframe.functions import decode, encode
from fleetframe.functions.layout import FRAME_BYTES, SENSORS, SIGNALS
from fleetframe.functions.numbers import BYTES_PER_MB
from fleetframe.operators.frames import readable_frames
from fleetframe.operators.ordering import (
    SEQUENCE_IDS_PER_PARTITION,
    range_partition_and_sort,
)
from fleetframe.operators.readings import encode_frames, with_data_words
from fleetframe.sources.inputs import read_input
from fleetframe.sources.tables import Table
from fleetframe.sources.warehouse import RECORDS_TABLE, Warehouse

SEND_BATCH_RECORDS = 500  # maximum records that a streaming service accepts per request


class DeliveryConflictError(ValueError):
    """A delivery number has already been used for other readings."""


def register_delivery(
    readings: DataFrame, warehouse: Warehouse, delivery: int | None = None
) -> int:
    """Register the readings' fingerprint (row count and checksum) under a delivery id and return the id.

    If ``delivery`` is omitted, previously registered readings reuse their id and new readings get the
    next one.
    """
    checksum = F.sum(xxhash64(*readings.columns).cast("decimal(38, 0)"))
    fingerprint = "{}_{}".format(*readings.agg(count("*"), checksum).first())
    folder = (warehouse.root / "deliveries").make_folder()
    entries = (name.split("=") for name in folder.names() if not name.startswith("_"))
    registry = {int(id_): stored_fingerprint for id_, stored_fingerprint in entries}
    if delivery is None:
        delivery = max(
            (id_ for id_ in registry if registry[id_] == fingerprint),
            default=max(registry, default=-1) + 1,
        )
    if delivery not in registry and not warehouse.table(RECORDS_TABLE).has_seen(
        delivery
    ):
        folder.publish_text(f"{delivery}={fingerprint}", "")
    elif registry.get(delivery) != fingerprint:
        raise DeliveryConflictError(
            f"delivery {delivery} in {warehouse.root.path} was made of other readings"
        )
    return delivery


def publish_readings(readings: DataFrame, warehouse: Warehouse, delivery: int) -> Table:
    """Encode a registered delivery's readings and append them to the stream table, unless already committed.

    Records are range-partitioned and sorted by vehicle and time. This keeps each vehicle's records contiguous
    and ordered, and avoids task skew by spreading a high-volume vehicle across consecutive files.
    """
    observation = Observation()
    count_sql = " + ".join(f"count({sensor.data_column})" for sensor in SENSORS)
    data_words = range_partition_and_sort(
        with_data_words(readings), "vin", "event_time", "reading_id"
    ).observe(
        observation,
        expr(f"{count_sql} AS frames"),
        expr(f"{len(SENSORS)} * count(*) - ({count_sql}) AS unencodable"),
    )
    records = (
        encode_frames(data_words)
        .withColumn("serial", monotonically_increasing_id())
        .selectExpr(
            f"shiftleft(reading_id, {len(SENSORS).bit_length()}) | sensor_no AS record_id",
            "vin",
            "payload",
            "current_timestamp() AS processed_at",
            "reading_id",
            f"serial - serial % {SEQUENCE_IDS_PER_PARTITION} % {SEND_BATCH_RECORDS} AS send_batch",
        )
    )
    stream = warehouse.table(RECORDS_TABLE).create(records.schema)
    if stream.commit(records, delivery):
        metrics = observation.get
        megabytes = metrics["frames"] * FRAME_BYTES / BYTES_PER_MB
        warehouse.deliver_figures(
            "produced", delivery=delivery, **metrics, megabytes=megabytes
        )
    return stream


def produce_frames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Encode each reading as up to six frames and publish them by vehicle in batches of 500.

    A sensor whose values do not fit the wire format emits no frame and is counted in the ``produced``
    report. Reruns on the same readings are idempotent unless given an unused ``delivery`` id; any other
    set of readings is published in full. Returns the stream's frames with hex-encoded payloads.
    """
    readings = read_input(spark, data_dir, "sensor_readings")
    warehouse = Warehouse(spark, output_dir)
    stream = publish_readings(
        readings, warehouse, register_delivery(readings, warehouse, delivery)
    )
    published = readable_frames(stream.read())
    return published.select(
        "reading_id", "vin", "sensor_type", decode.payload_hex().alias("payload_hex")
    )


def roundtrip_errors(readings: DataFrame) -> DataFrame:
    """Count the unencodable values per signal and measure the encode/decode round-trip error of the rest."""
    encoded = readings.withColumns(
        {f"{signal.name}_field": encode.value_to_field(signal) for signal in SIGNALS}
    )
    signal_stats = []
    for signal in SIGNALS:
        field = f"{signal.name}_field"
        abs_error = F.abs(decode.field_to_value(signal, field) - col(signal.name))
        signal_stats.append(
            struct(
                expr(f"'{signal.name}' AS signal_name"),
                expr(f"count({field}) AS encoded"),
                expr(f"count({signal.name}) - count({field}) AS unencodable"),
                avg(abs_error).alias("mean_abs_error"),
                F.max(abs_error).alias("max_abs_error"),
            )
        )
    return encoded.agg(array(*signal_stats).alias("signals")).select(inline("signals"))


def encode_roundtrip_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the wire format has enough precision and range for the sensor values.

    Returns one row per signal with the counts of encodable and unencodable values, and the mean and
    maximum absolute error between the original and decoded values.
    """
    return roundtrip_errors(read_input(spark, data_dir, "sensor_readings"))
