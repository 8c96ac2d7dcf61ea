"""Core streaming pipeline: raw records -> decoded table -> per-minute summary."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from fleetframe.functions.clock import utc_date
from fleetframe.operators.frames import (
    DECODED_COLUMNS,
    decode_records,
    preview_latest_frames,
    unreadable_reason,
)
from fleetframe.operators.summary import (
    SUMMARY_SIGNALS,
    SUMMARY_STATE_PARTITIONS,
    is_summary_sensor,
    sort_latest_first,
    window_summary,
)
from fleetframe.sources.files import Location
from fleetframe.sources.inputs import SUMMARY_KEY, record_location
from fleetframe.sources.tables import MissingTableError
from fleetframe.sources.warehouse import (
    DECODED_TABLE,
    SUMMARY_TABLE,
    Warehouse,
    create_metrics_row,
)
from fleetframe.streaming.progress import commit_metrics, observe_arrivals
from fleetframe.streaming.records import require_source, run_on_feed
from fleetframe.streaming.runtime import CATCH_UP, Streams, StreamSettings

UNREADABLE_TABLE = "frames_unreadable"


def summary_table_name(minutes: int) -> str:
    return SUMMARY_TABLE if minutes == 1 else f"summary_{minutes}min"


def start_decode(streams: Streams, records: DataFrame) -> None:
    """Append readable frames to the decoded table and quarantine unreadable records with their raw payloads."""
    decoded = decode_records(observe_arrivals(records), "received_at")
    streams.append(
        decoded.withColumn("arrival_date", utc_date("processed_at")),
        DECODED_TABLE,
        ["arrival_date"],
    )
    classified = observe_arrivals(records).withColumn("reason", unreadable_reason())
    streams.append(classified.filter("reason IS NOT NULL"), UNREADABLE_TABLE)


def start_summary(streams: Streams, minutes: int = 1) -> None:
    """Aggregate the decoded table into arrival-time windows and upsert them into the summary table.

    No watermark is set, so late frames are never dropped. State is limited to three rows per window.
    """
    source = streams.warehouse.sink(DECODED_TABLE).follow(**streams.read_options)
    decoded = observe_arrivals(
        source.select("sensor_type", *SUMMARY_SIGNALS, "processed_at", "received_at")
    )
    summary = window_summary(
        decoded.filter(is_summary_sensor()), "processed_at", minutes
    )
    interval = streams.settings.summary_interval
    streams.upsert(
        summary,
        summary_table_name(minutes),
        SUMMARY_KEY,
        SUMMARY_STATE_PARTITIONS,
        interval,
    )


def start_chain(streams: Streams, records: DataFrame, minutes: int = 1) -> None:
    start_decode(streams, records)
    streams.catch_up()
    start_summary(streams, minutes)


def verify_pipeline(warehouse: Warehouse, source: Location) -> DataFrame:
    """Return a one-row reconciliation of the decoded and summary tables, and publish previews of both.

    Neither table is modified, so this is safe to call while the streams are running elsewhere.
    """
    tables = (DECODED_TABLE, SUMMARY_TABLE)
    paths = {
        "source": require_source(source).path,
        **{name: (warehouse.root / name).path for name in tables},
    }
    if missing := [paths[name] for name in tables if not warehouse.has(name)]:
        raise MissingTableError(
            f"the stream chain has no table at {' or '.join(missing)}"
        )

    decoded, summary = map(warehouse.read, tables)
    warehouse.deliver(
        chain_objects=create_metrics_row(warehouse.spark, **paths).unpivot(
            [], list(paths), "name", "path"
        ),
        chain_newest_frames=preview_latest_frames(decoded),
        chain_summary=sort_latest_first(summary),
    )
    combined = decoded.select("ts_ms", "sensor_type").unionByName(
        summary.select("window_start", "frame_count"), allowMissingColumns=True
    )
    return combined.agg(
        count("ts_ms").alias("decoded_rows"),
        count("window_start").alias("summary_rows"),
        count_if(is_summary_sensor()).alias("eligible_frames"),
        coalesce(F.sum("frame_count"), lit(0)).alias("summarised_frames"),
        F.max("ts_ms").alias("latest_ts_ms"),
        F.max("window_start").alias("latest_window_start"),
    )


def stream_decode_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Decode the record stream into the append-only decoded table.

    Each readable frame produces one typed row, including duplicates and frames with invalid checksums.
    Unreadable records are written to ``frames_unreadable``. Returns the decoded table.
    """
    warehouse = Warehouse(spark, output_dir)
    run_on_feed(warehouse, data_dir, start_decode, settings)
    return warehouse.read(DECODED_TABLE).select(*DECODED_COLUMNS)


def stream_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
    window_minutes: int = 1,
) -> DataFrame:
    """Decode the record stream and maintain a summary by sensor and arrival minute.

    Each commit upserts the changed windows. Longer windows are computed from the same decoded table
    and written to a separate table, such as ``summary_5min``. Returns the summary table.
    """
    warehouse = Warehouse(spark, output_dir)
    run_on_feed(
        warehouse, data_dir, partial(start_chain, minutes=window_minutes), settings
    )
    return warehouse.read(summary_table_name(window_minutes))


def stream_verification_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catch_up: bool = True,
) -> DataFrame:
    """Return a one-row report showing whether the decoded and summary tables are populated and consistent.

    They are consistent if ``summarised_frames`` equals ``eligible_frames``. By default the streams first
    process all available input; pass ``catch_up=False`` if they are running elsewhere.
    """
    warehouse = Warehouse(spark, output_dir)
    if catch_up:
        run_on_feed(warehouse, data_dir, start_chain, CATCH_UP)
    return verify_pipeline(warehouse, record_location(spark, data_dir))


def stream_progress_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
) -> DataFrame:
    """Run the decode and summary streams, recording throughput, state size and latency for each commit.

    Returns one row per stream and commit. Other streaming jobs can enable the same log with ``record_progress``.
    """
    warehouse = Warehouse(spark, output_dir)
    settings = replace(settings, record_progress=True)
    run_on_feed(warehouse, data_dir, start_chain, settings)
    return commit_metrics(warehouse).orderBy("stream", "batch_id")
