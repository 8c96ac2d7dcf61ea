"""Streaming sources of raw records: ``record_id``, ``vin``, ``payload``, ``processed_at`` and ``received_at``.

``processed_at`` is the arrival time stored in the record. ``received_at`` is when the record became
available to this job, which is much later in a backfill. Latency is measured from ``received_at``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr

from fleetframe.sources.catalog import FILE_FORMATS
from fleetframe.sources.files import Location
from fleetframe.sources.inputs import SCHEMAS, record_location
from fleetframe.sources.tables import MissingTableError
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.runtime import Streams, StreamSettings

_FROM_EARLIEST = {
    "startingOffsets": "earliest"
}  # option name used by Spark's Kafka connector


def require_source(location: Location) -> Location:
    if not location.exists():
        raise MissingTableError(f"there is no record source at {location.path}")
    return location


def read_file_stream(
    location: Location,
    schema: str = SCHEMAS["can_frames"],
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream rows from a directory or a single file, reading existing files first and then new ones."""
    path = require_source(location).path
    if location.is_file():
        # The file source only accepts directories and globs, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = (
        location.spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup="true", **options)
    )
    return reader.load(path).selectExpr(
        "*", "_metadata.file_modification_time AS received_at"
    )


def read_record_stream(
    streams: Streams, data_dir: str, at_once: bool = False
) -> DataFrame:
    """Stream records from the configured source: a message bus, or files in a data directory or warehouse.

    Files are read oldest first in bounded micro-batches. Set ``at_once`` to read all new files in one batch.
    """
    source_format = streams.settings.source_format
    options = dict(option.split("=", 1) for option in streams.settings.source_options)
    if source_format not in FILE_FORMATS:
        messages = (
            streams.spark.readStream.format(source_format)
            .options(**(_FROM_EARLIEST | options))
            .load()
        )
        return from_messages(messages, *map(expr, streams.settings.source_columns))
    location = record_location(streams.spark, data_dir, source_format)
    rate_limits = {} if at_once else streams.read_options
    return read_file_stream(
        location, file_format=source_format, **(rate_limits | options)
    )


def run_on_feed(
    warehouse: Warehouse,
    data_dir: str,
    start_job: Callable[[Streams, DataFrame], None],
    settings: StreamSettings,
) -> None:
    """Run a streaming job that does not depend on record order."""
    with Streams(warehouse, settings) as streams:
        start_job(streams, read_record_stream(streams, data_dir))


def from_messages(
    messages: DataFrame,
    record_id: Column,
    vin: Column,
    payload: Column,
    arrival_time: Column | None = None,
) -> DataFrame:
    """Map the columns of any message-bus connector to the raw record schema.

    If ``arrival_time`` is omitted, records use the micro-batch timestamp, which Spark stores in the
    checkpoint and reuses when replaying the batch after a restart.
    """
    arrival_time = current_timestamp() if arrival_time is None else arrival_time
    return messages.select(
        record_id.cast("bigint").alias("record_id"),
        vin.cast("string").alias("vin"),
        payload.alias("payload"),
        arrival_time.alias("processed_at"),
        arrival_time.alias("received_at"),
    )
