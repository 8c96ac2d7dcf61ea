"""Run streaming queries against a warehouse: triggers, checkpoints, state store settings and sinks."""

import re
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetframe.session import (
    FILE_SETTINGS,
    Setting,
    get_unset_defaults,
    session_settings,
    shuffle_partitions,
)
from fleetframe.sources.files import Location
from fleetframe.sources.scratch import materialise
from fleetframe.sources.tables import Table
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.progress import ProgressLog, query_name

BYTES_PER_CORE = 128 * 1024 * 1024

_POLL_INTERVAL_SECONDS = 1
_STREAMING = "org.apache.spark.sql.execution.streaming"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider"
}


class CannotResumeError(RuntimeError):
    """Raised when resuming a stream in this warehouse would lose or duplicate rows."""


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming job. Only ``lateness_seconds`` affects results.

    commit_interval: trigger interval, e.g. "10 seconds"; if unset, the job processes available data and stops.
    summary_commit_interval: trigger interval of the summary table in a live job; defaults to twice commit_interval.
    source_format: the file format of can_frames.<format> in the data directory, or a connector such as kafka.
    source_options: NAME=VALUE reader options, such as the broker address, topic and starting offsets.
    source_columns: SQL expressions mapping connector columns to record id, vin, payload and optional arrival time.
    sink_format: the file format of new append-only tables.
    files_in_order: whether records are already in arrival order, as written by a live feed, so that
        event-time jobs can skip a global sort of new records.
    lateness_seconds: maximum delay between a frame's event time and arrival for it to count in event-time jobs.
    end_input: make an event-time job flush all buffered data and reject any subsequent records.
    max_bytes_per_commit: maximum input size per micro-batch; defaults to 128 MB per core.
    state_partitions: number of state store partitions, fixed when a stream first starts; defaults to the
        session's spark.sql.shuffle.partitions if set, otherwise one per core.
    compact_every: number of commits after which an upserted table is compacted, if it has doubled in size.
    record_progress: write throughput, latency and exact state size for every micro-batch to the warehouse.
    """

    commit_interval: str | None = None
    summary_commit_interval: str | None = None
    source_format: str = "parquet"
    source_options: tuple[str, ...] = ()
    source_columns: tuple[str, ...] = (
        "shiftleft(offset, 16) | partition",
        "key",
        "value",
        "timestamp",
    )
    sink_format: str = "parquet"
    files_in_order: bool = False
    lateness_seconds: int = 600
    end_input: bool = False
    max_bytes_per_commit: int | None = None
    state_partitions: int | None = None
    compact_every: int = 100
    record_progress: bool = False

    @property
    def is_live(self) -> bool:
        return self.commit_interval is not None

    @property
    def summary_interval(self) -> str | None:
        if not self.is_live:
            return None
        doubled_interval = re.sub(
            r"[\d.]+", lambda match: str(2 * Decimal(match[0])), self.commit_interval
        )
        return self.summary_commit_interval or doubled_interval

    def commit_bytes(self, spark: SparkSession) -> int:
        return (
            self.max_bytes_per_commit
            or BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )

    def state_tasks(self, spark: SparkSession) -> int:
        return self.state_partitions or shuffle_partitions(spark)


CATCH_UP = StreamSettings()


def run_with_noop_sink(batch_df: DataFrame) -> None:
    """Execute a replayed micro-batch to update its state without rewriting its already committed output."""
    batch_df.write.format("noop").mode("append").save()


def read_state(warehouse: Warehouse, name: str) -> DataFrame | None:
    """Snapshot the state of a stream's last aggregation as positional columns; return None before its first commit."""
    spark = warehouse.spark
    checkpoint = warehouse.checkpoint(name)
    if not (checkpoint / "commits").names():
        return None
    with session_settings(spark, get_unset_defaults(spark, _STATE_STORE)):
        state_df = spark.read.format("statestore").load(checkpoint.path)
        # Spark names state columns after their aggregate functions, so names may be duplicated.
        field_ddls = (
            f"_{index}: {field.dataType.simpleString()}"
            for index, field in enumerate(state_df.schema["value"].dataType)
        )
        return materialise(
            state_df.select(
                inline(array(col("value").cast(f"struct<{', '.join(field_ddls)}>")))
            ),
            "state",
        )


class Streams:
    """Manage a job's streaming queries. Exiting the ``with`` block awaits them; if one fails, all are stopped.

    With ``more_follows``, output finalised by the watermark is deferred to the next run, saving a no-data micro-batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        settings: StreamSettings = CATCH_UP,
        more_follows: bool = False,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.settings = settings
        self.queries: list[StreamingQuery] = []
        self._more_follows = more_follows
        self._at_exit = ExitStack()

    def __enter__(self) -> "Streams":
        # File sources and sinks read the session config on every micro-batch, so keep it set for the whole block.
        self._at_exit.enter_context(
            session_settings(self.spark, get_unset_defaults(self.spark, FILE_SETTINGS))
        )
        if self.settings.record_progress:
            listener = ProgressLog(self.warehouse)
            self.spark.streams.addListener(listener)
            self._at_exit.callback(self.spark.streams.removeListener, listener)
            self._at_exit.callback(listener.complete, self.queries)
        self._at_exit.callback(self.stop)
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        with self._at_exit:
            if exc_value is None:
                self._wait()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def catch_up(self) -> None:
        """Wait for the queries started so far to finish, so that downstream queries see their full output.

        This is a no-op for live queries, which never finish and can run alongside their downstream queries.
        """
        if not self.settings.is_live:
            self._wait()

    def drain(self) -> None:
        """Block until each live query, in start order, has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    @property
    def read_options(self) -> dict[str, str]:
        """File source options that prevent a backlog from being read as one oversized micro-batch."""
        return {"maxBytesPerTrigger": str(self.settings.commit_bytes(self.spark))}

    def append(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        state_partitions: int | None = None,
    ) -> None:
        """Append each row exactly once to the table ``name``, creating the table if it does not exist.

        Pass a small ``state_partitions`` for queries whose state does not grow with fleet size.
        """
        sink = self.warehouse.sink(name).create(
            df.schema, partition_by, self.settings.sink_format
        )
        writer = df.writeStream.format(sink.layout().file_format).option(
            "path", sink.location.path
        )
        self.start(
            writer.partitionBy(*partition_by) if partition_by else writer,
            name,
            state_partitions,
        )

    def upsert(
        self,
        df: DataFrame,
        name: str,
        key_columns: Sequence[str] = (),
        state_partitions: int | None = None,
        interval: str | None = None,
    ) -> None:
        """Idempotently upsert an aggregation's updated rows into the table ``name`` on each micro-batch.

        Omit ``key_columns`` if the aggregation emits each row only once; this avoids a merge on read.
        """
        table = self.warehouse.table(name).create(df.schema, key_columns)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not table.commit(batch_df, batch_id):
                run_with_noop_sink(batch_df)
            if key_columns:
                self.compact_if_due(table, batch_id)

        self.start(
            df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            name,
            state_partitions,
            interval,
        )

    def each_commit(
        self, df: DataFrame, name: str, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its id. After a failure, the same batch and id are replayed."""
        self.start(df.writeStream.foreachBatch(process_batch), name)

    def compact_if_due(
        self, table: Table, batch_id: int, compact_every: int | None = None
    ) -> None:
        """Compact the table periodically, but only if it has doubled in size, to bound write amplification."""
        if (
            batch_id
            and batch_id % (compact_every or self.settings.compact_every) == 0
            and table.has_doubled()
        ):
            table.compact()

    def _checkpoint(self, name: str) -> Location:
        """Return the checkpoint location, raising if it is missing for a table that already has commits.

        A new checkpoint restarts batch ids at 0, so the table would skip new batches as replays.
        """
        checkpoint = self.warehouse.checkpoint(name)
        table = self.warehouse.table(name)
        sink = self.warehouse.sink(name)
        if not checkpoint.exists() and (
            max(table.commits(), default=-1) >= 0 or sink.has_commits()
        ):
            raise CannotResumeError(
                f"{table.location.path} has lost its checkpoint; use another warehouse"
            )
        return checkpoint

    def start(
        self,
        writer: DataStreamWriter,
        name: str,
        state_partitions: int | None = None,
        interval: str | None = None,
        to_table: str | None = None,
    ) -> None:
        """Start a query with the checkpoint ``name``. For a live query, ``interval`` overrides the trigger interval."""
        checkpoint = self._checkpoint(name)
        interval = interval or self.settings.commit_interval
        writer = (
            writer.trigger(processingTime=interval)
            if self.settings.is_live
            else writer.trigger(availableNow=True)
        )
        writer = writer.queryName(query_name(self.warehouse, name)).option(
            "checkpointLocation", checkpoint.path
        )
        # A query copies the session config at startup, so these settings are only needed during this call.
        with session_settings(
            self.spark, self._query_settings(checkpoint.is_posix(), state_partitions)
        ):
            self.queries.append(
                writer.toTable(to_table) if to_table else writer.start()
            )

    def _query_settings(
        self, is_posix: bool, state_partitions: int | None
    ) -> dict[str, Setting]:
        """Return the query's Spark config: defaults for keys unset in the session, plus stream-specific overrides."""
        defaults = {
            **_STATE_STORE,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": self.settings.is_live,
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": self.settings.record_progress,
            # Merge session windows before the shuffle to avoid skew from high-volume vehicles.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True,
        }
        if is_posix:
            # POSIX renames are already atomic, and the default manager spawns a process for each rename.
            manager_class = (
                f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
            )
            defaults["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
        num_partitions = state_partitions or self.settings.state_tasks(self.spark)
        return {
            **get_unset_defaults(self.spark, defaults),
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.streaming.noDataMicroBatches.enabled": not self._more_follows,
        }

    def _wait(self) -> None:
        active_queries = self.queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
