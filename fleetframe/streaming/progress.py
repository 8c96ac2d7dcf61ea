"""Persistent log of Spark's progress report for each streaming commit. Enabled by ``record_progress``."""

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, substring_index
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from fleetframe.sources.files import Location
from fleetframe.sources.warehouse import Warehouse

# The subset of Spark's progress report fields that is read from the log.
_PROGRESS_SCHEMA = """
    name string, batchId bigint, timestamp timestamp, numInputRows bigint,
    inputRowsPerSecond double, processedRowsPerSecond double, durationMs struct<triggerExecution: bigint>,
    stateOperators array<struct<numRowsTotal: bigint, memoryUsedBytes: bigint, numRowsDroppedByWatermark: bigint>>,
    observedMetrics map<string, map<string, bigint>>
"""


def query_name(warehouse: Warehouse, stream_name: str) -> str:
    """Return a query name that is unique in the session and identifies the warehouse in progress reports."""
    return f"{stream_name}@{warehouse.root.path}"


def _log_folder(warehouse: Warehouse) -> Location:
    return (warehouse.root / "progress").make_folder()


def observe_arrivals(df: DataFrame) -> DataFrame:
    """Add the earliest receipt time and latest arrival time to each progress report as observed metrics."""
    return df.observe(
        "arrivals",
        expr("unix_millis(min(received_at)) AS first_received_ms"),
        expr("unix_millis(max(processed_at)) AS last_arrival_ms"),
    )


class ProgressLog(StreamingQueryListener):
    """Listener that writes one JSON progress file for each commit of a warehouse's streams."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._folder = _log_folder(warehouse)
        self._storing = threading.Lock()

    def onQueryStarted(self, event) -> None:
        """No-op: start events carry no metrics."""

    def onQueryProgress(self, event) -> None:
        self._store(event.progress)

    def onQueryTerminated(self, event) -> None:
        """No-op: termination events carry no metrics."""

    def complete(self, stopped_queries: Iterable[StreamingQuery]) -> None:
        """Backfill reports from each query's ``recentProgress``, since listener events may be delayed or lost."""
        for query in stopped_queries:
            for progress in query.recentProgress:
                self._store(progress)

    def _store(self, progress: StreamingQueryProgress) -> None:
        stream_name = (progress.name or "").partition("@")[0]
        if (
            progress.name == query_name(self._warehouse, stream_name)
            and "addBatch" in progress.durationMs
        ):
            filename = f"{stream_name}-{progress.batchId}.json"
            with self._storing:
                if not (self._folder / filename).exists():
                    self._folder.publish_text(filename, progress.json)


def read_progress_reports(warehouse: Warehouse) -> DataFrame:
    """Read the logged progress reports and add the stream name as a ``stream`` column."""
    reports = warehouse.spark.read.schema(_PROGRESS_SCHEMA).json(
        _log_folder(warehouse).path
    )
    return reports.withColumn("stream", substring_index("name", "@", 1))


def commit_metrics(warehouse: Warehouse) -> DataFrame:
    """Return one row of metrics per stream and commit. Safe to call while the streams are running.

    ``latency_ms`` is measured from the batch's earliest receipt time at the start of the pipeline to the
    end of the commit. ``backlog_ms`` is measured from its latest arrival time to the end of the commit.
    Both are null for streams that do not use ``observe_arrivals``.
    """

    def sum_state_metric(field: str) -> str:
        return f"aggregate(stateOperators.{field}, 0L, (total, part) -> total + part)"

    return read_progress_reports(warehouse).selectExpr(
        "stream",
        "batchId AS batch_id",
        "timestamp_millis(unix_millis(timestamp) + durationMs.triggerExecution) AS committed_at",
        "durationMs.triggerExecution AS duration_ms",
        "numInputRows AS input_rows",
        "inputRowsPerSecond AS input_rows_per_sec",
        "processedRowsPerSecond AS processed_rows_per_sec",
        f"{sum_state_metric('numRowsTotal')} AS state_rows",
        f"{sum_state_metric('memoryUsedBytes')} AS state_bytes",
        f"{sum_state_metric('numRowsDroppedByWatermark')} AS rows_behind_watermark",
        "unix_millis(committed_at) - observedMetrics.arrivals.first_received_ms AS latency_ms",
        "unix_millis(committed_at) - observedMetrics.arrivals.last_arrival_ms AS backlog_ms",
    )
