"""Low-latency delivery of decoded frames to consumers that cannot wait for the analytics tables."""

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, timestamp_millis

from fleetframe.functions.layout import (
    ACCEL,
    BATTERY,
    FUEL,
    GPS,
    RPM,
    SIGNAL_NAMES,
    SPEED,
)
from fleetframe.functions.numbers import percent
from fleetframe.operators.frames import decode_valid_frames
from fleetframe.operators.lookup import skew_safe_join
from fleetframe.sources.files import Location
from fleetframe.sources.tables import COMMIT
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.records import run_on_feed
from fleetframe.streaming.runtime import CATCH_UP, Streams, StreamSettings

FEED_TABLE = "live_feed"
LATENCY_BUDGET_MS = 1_000
CONSUMERS = {"assistance": (SPEED, ACCEL, GPS), "alarms": (RPM, FUEL, BATTERY)}


def route_frames(records: DataFrame) -> DataFrame:
    """Decode valid frames and assign each a ``consumer`` based on its CAN id."""
    routes = (
        f"WHEN {sensor.can_id} THEN '{name}'"
        for name, sensors in CONSUMERS.items()
        for sensor in sensors
    )
    return decode_valid_frames(records).selectExpr(
        f"CASE can_id {' '.join(routes)} END AS consumer",
        "record_id",
        "vin",
        "event_time",
        "sensor_type",
        *SIGNAL_NAMES,
        "processed_at",
        "received_at",
    )


def _receipts_folder(warehouse: Warehouse) -> Location:
    return (warehouse.root / "receipts" / FEED_TABLE).make_folder()


def start_live_feed(streams: Streams, records: DataFrame) -> None:
    """Write valid frames partitioned by consumer. With no state or shuffle, each commit runs as a single stage.

    Delivery time is recorded after the commit becomes visible, so a failure in between can only overstate latency.
    """
    frames = route_frames(records)
    receipts_dir = _receipts_folder(streams.warehouse)
    table = streams.warehouse.table(FEED_TABLE).create(
        frames.schema, partition_by=["consumer"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, batch_id)
        receipt = json.dumps(
            {COMMIT: batch_id, "handed_ms": time.time_ns() // 1_000_000}
        )
        if not (receipts_dir / f"{batch_id}.json").exists():
            receipts_dir.publish_text(f"{batch_id}.json", receipt)

    streams.each_commit(frames, FEED_TABLE, process_batch)


def read_delivered_frames(warehouse: Warehouse) -> DataFrame:
    """Return delivered frames with ``handed_at`` and ``latency_ms``. Safe to call while the feed is running."""
    receipts = warehouse.spark.read.schema(f"{COMMIT} bigint, handed_ms bigint").json(
        _receipts_folder(warehouse).path
    )
    timing_cols = {
        "handed_at": timestamp_millis("handed_ms"),
        "latency_ms": expr("handed_ms - unix_millis(received_at)"),
    }
    return (
        skew_safe_join(warehouse.table(FEED_TABLE).history(), receipts, COMMIT)
        .withColumns(timing_cols)
        .drop(*receipts.columns)
    )


def stream_low_latency_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Deliver each valid frame to the assistance or alarm consumer as soon as it is received.

    For live runs, use a commit interval of "0 seconds". Returns the delivered frames. ``latency_ms`` is
    measured from a record's receipt until its commit is visible to the consumer, so for stored records
    it includes time in storage. The ``feed_latency`` report shows the percentage delivered within one second.
    """
    warehouse = Warehouse(spark, output_dir)
    run_on_feed(warehouse, data_dir, start_live_feed, settings)
    delivered = read_delivered_frames(warehouse)
    latency_stats = delivered.groupBy("consumer").agg(
        count("*").alias("frames"),
        percent(f"count_if(latency_ms <= {LATENCY_BUDGET_MS})", "count(*)").alias(
            "within_budget_pct"
        ),
        avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    warehouse.deliver(feed_latency=latency_stats)
    return delivered
