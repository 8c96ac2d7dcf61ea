"""End-to-end pipeline that runs the core jobs in order against a shared warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_distinct

from fleetframe.functions import decode
from fleetframe.functions.clock import MILLISECOND, period_start, utc_date
from fleetframe.operators import align
from fleetframe.operators.readings import deduplicate_readings
from fleetframe.plans.analysis import analyse
from fleetframe.plans.monitoring import monitor
from fleetframe.plans.producer import publish_readings, register_delivery
from fleetframe.session import run_concurrently
from fleetframe.sources.inputs import read_input
from fleetframe.sources.warehouse import (
    DECODED_TABLE,
    SUMMARY_TABLE,
    WIDE_TABLE,
    Warehouse,
)
from fleetframe.streaming.chain import start_chain
from fleetframe.streaming.records import read_file_stream
from fleetframe.streaming.runtime import Streams


def rebuild_wide_table(warehouse: Warehouse) -> DataFrame:
    """Rebuild the wide table from the decoded table, keeping only rows with all six sensors."""
    decoded = (
        warehouse.read(DECODED_TABLE)
        .filter("vin IS NOT NULL")
        .withColumn("data", decode.hex_to_word("data_hex"))
    )
    return (
        warehouse.table(WIDE_TABLE)
        .replace(align.by_key(decoded, complete_only=True), key=("vin", "ts_ms"))
        .read()
    )


def daily_statistics(wide_df: DataFrame) -> DataFrame:
    """Compute row and vehicle counts and mean speed, RPM and fuel level per event date."""
    return wide_df.groupBy(utc_date("event_time").alias("event_date")).agg(
        count("*").alias("wide_rows"),
        count_distinct("vin").alias("vehicles"),
        *(avg(name).alias(f"avg_{name}") for name in ("speed_kmh", "rpm", "fuel_pct")),
    )


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery: int | None = None,
) -> DataFrame:
    """Run the core jobs in order: produce, decode and summarise, load, analyse, monitor.

    Returns daily statistics for the wide table. Reruns on the same ``output_dir`` are idempotent: the same
    readings are not republished, the streams resume from their checkpoints, and every downstream stage
    overwrites its output. Different readings are appended as the next ``delivery``.
    """
    warehouse = Warehouse(spark, output_dir)
    readings = read_input(spark, data_dir, "sensor_readings")
    # Frame timestamps have millisecond precision, so readings in the same millisecond are duplicates.
    deduplicated = deduplicate_readings(
        readings.withColumn("event_time", period_start("event_time", MILLISECOND))
    )
    published = publish_readings(
        deduplicated, warehouse, register_delivery(readings, warehouse, delivery)
    )

    with Streams(warehouse) as streams:
        start_chain(
            streams, read_file_stream(published.folder(), **streams.read_options)
        )

    wide_df = rebuild_wide_table(warehouse)
    summary_df = warehouse.read(SUMMARY_TABLE)
    run_concurrently(
        spark,
        (
            partial(report_fn, wide_df, summary_df, warehouse)
            for report_fn in (analyse, monitor)
        ),
    )
    return daily_statistics(wide_df)
