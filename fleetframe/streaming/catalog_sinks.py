"""Write the core streams to catalog tables that consumers can read without this library."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from fleetframe.functions.clock import utc_date
from fleetframe.operators.frames import decode_records, readable_frames
from fleetframe.operators.summary import (
    SUMMARY_SENSORS,
    SUMMARY_STATE_PARTITIONS,
    window_summary,
)
from fleetframe.sources.catalog import CatalogTable, create_schema
from fleetframe.sources.inputs import SUMMARY_KEY
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.records import read_record_stream
from fleetframe.streaming.runtime import (
    CATCH_UP,
    CannotResumeError,
    Streams,
    StreamSettings,
)

DECODED_NAME = "can_frames_decoded"
SUMMARY_NAME = "vehicle_summary_1min"


def _check_resumable(streams: Streams, table: CatalogTable) -> None:
    """Raise ``CannotResumeError`` if the table and its checkpoint are inconsistent.

    A populated table with no checkpoint would receive duplicates, and a checkpoint with no table
    would skip rows that were already processed.
    """
    if streams.warehouse.checkpoint(table.name).exists():
        if not table.exists():
            raise CannotResumeError(
                f"{table.name} is no longer in the catalog; use another warehouse to rebuild it"
            )
    elif table.exists() and not table.read().isEmpty():
        raise CannotResumeError(
            f"{table.name} has rows but no checkpoint in {streams.warehouse.root.path}"
        )


def start_catalog_sinks(
    streams: Streams, records: DataFrame, decoded: CatalogTable, summary: CatalogTable
) -> None:
    """Start the queries that append decoded frames and upsert the minute summary, with separate trigger intervals."""
    for table in (decoded, summary):
        _check_resumable(streams, table)
    frames = decode_records(records)
    decoded.create(frames.schema, for_appending=True)
    if decoded.commits_by_itself:
        streams.start(
            frames.writeStream.format(decoded.table_format),
            decoded.name,
            to_table=decoded.name,
        )
    else:
        streams.each_commit(frames, decoded.name, decoded.add_commit)

    summary_df = window_summary(
        readable_frames(records, SUMMARY_SENSORS), "processed_at"
    )
    summary.create(summary_df.schema)
    writer = summary_df.writeStream.outputMode("update").foreachBatch(
        lambda df, _: summary.upsert(df, SUMMARY_KEY)
    )
    streams.start(
        writer,
        summary.name,
        SUMMARY_STATE_PARTITIONS,
        streams.settings.summary_interval,
    )


def control_totals(decoded_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Return row, distinct key and frame counts plus the latest arrival time, per table, arrival date and sensor."""

    def compute_totals(
        df: DataFrame, name: str, key_col: str, arrival_col: str, frame_count_expr: str
    ) -> DataFrame:
        grouped = df.groupBy(
            lit(name).alias("table_name"),
            utc_date(arrival_col).alias("arrival_date"),
            "sensor_type",
        )
        return grouped.agg(
            count("*").alias("row_count"),
            count_distinct(key_col).alias("distinct_keys"),
            expr(f"sum({frame_count_expr}) AS frames"),
            F.max(arrival_col).alias("last_arrival"),
        )

    decoded_totals = compute_totals(
        decoded_df, DECODED_NAME, "record_id", "processed_at", "1"
    )
    return decoded_totals.union(
        compute_totals(
            summary_df, SUMMARY_NAME, "window_start", "window_start", "frame_count"
        )
    )


def stream_catalog_sinks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
    table_format: str = "parquet",
    catalog: str = "spark_catalog",
    schema: str | None = None,
) -> DataFrame:
    """Stream decoded frames and the minute summary to catalog tables that other engines can read.

    Writes ``can_frames_decoded`` and ``vehicle_summary_1min`` to an existing ``schema``. If none is given,
    one is created under the warehouse root and named from a hash of its path. Returns control totals
    for both tables, read through the catalog; their frame counts match for the summarized sensors.
    """
    warehouse = Warehouse(spark, output_dir)
    if schema is None:
        schema = f"fleetframe_{hashlib.sha256(warehouse.root.path.encode()).hexdigest()[:12]}"
        create_schema(spark, f"{catalog}.{schema}", (warehouse.root / "catalog").path)
    decoded, summary = (
        CatalogTable(spark, f"{catalog}.{schema}", name, table_format)
        for name in (DECODED_NAME, SUMMARY_NAME)
    )
    with Streams(warehouse, settings) as streams:
        start_catalog_sinks(
            streams, read_record_stream(streams, data_dir), decoded, summary
        )
    return control_totals(decoded.read(), summary.read())
