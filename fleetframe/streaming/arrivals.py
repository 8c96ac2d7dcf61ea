"""Run event-time jobs on records that arrive out of order within a delivery.

A watermark drops records that arrive too long after newer ones, so an archive with unordered files cannot be
streamed file by file. Each event-time job therefore has two queries. The first reads the source and writes the job's
frames to an *arrival log*; the second streams from that log. The same design is used at every data volume and for both
backfills and live feeds, so a job can be stopped, resumed with more records, or switched to a live feed at any time.
"""

import json
import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    pmod,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from fleetframe.sources.files import Location
from fleetframe.sources.inputs import SCHEMAS
from fleetframe.sources.tables import empty_dataframe
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.event_time import (
    end_input,
    has_input_ended,
    is_early,
    is_late,
)
from fleetframe.streaming.records import read_record_stream
from fleetframe.streaming.runtime import CannotResumeError, Streams, StreamSettings

FRAME_BYTES = 16  # approximate size of one frame in a Parquet file
FRAMES_PER_TASK = 1_000_000  # a task holds all of a commit's groups in memory, at up to about 1.3 kB each

_BATCH, _WAVE = "batch", "wave"
_COUNTERS_FILE = "tally.json"
_DROPPED_FRAME_COUNTERS = ("late_frames", "early_frames", "overtaken_frames")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventTimeJob:
    """Definition of an event-time job that maintains the table ``name``.

    frames: transforms records into the job's frames, with ``ts_ms``, ``event_time`` and ``processed_at``.
    condense: reduces on-time frames to arrival log rows, preserving ``ts_ms`` and ``processed_at``.
    start: starts the job's query on the arrival log stream.
    read_with_open: for a job that buffers rows, reads its table as if the input ended with the given unfinalized rows.
    """

    name: str
    frames: Callable[[DataFrame], DataFrame]
    condense: Callable[[DataFrame], DataFrame]
    start: Callable[[Streams, DataFrame], None]
    read_with_open: Callable[[Warehouse, DataFrame], DataFrame] | None = None


def _wave_number(arrival: str, upper_bounds: Sequence[int], first: int = 0) -> str:
    """Build a SQL expression that binary-searches the ascending upper bounds of all waves but the last."""
    if not upper_bounds:
        return str(first)
    middle = len(upper_bounds) // 2
    left_expr = _wave_number(arrival, upper_bounds[:middle], first)
    right_expr = _wave_number(arrival, upper_bounds[middle + 1 :], first + middle + 1)
    return f"IF({arrival} <= {upper_bounds[middle]}, {left_expr}, {right_expr})"


class ArrivalLog:
    """A job's frames, partitioned by arrival time into *waves* of about one commit each and moved to an inbox in order.

    A wave holds at most about ``FRAMES_PER_TASK`` frames per read or state task, so a larger backlog produces more
    commits rather than larger tasks.
    """

    def __init__(
        self, warehouse: Warehouse, job: EventTimeJob, settings: StreamSettings
    ):
        self._spark = warehouse.spark
        self._job = job
        self._settings = settings
        self._tasks = min(
            settings.state_tasks(self._spark),
            self._spark.sparkContext.defaultParallelism,
        )
        self.name = f"{job.name}_arrivals"
        self._batches = (
            warehouse.root / "arrivals" / job.name / "batches"
        ).make_folder()
        self._inbox = (warehouse.root / "arrivals" / job.name / "inbox").make_folder()

    def _batch(self, batch_id: int) -> Location:
        return self._batches / f"{_BATCH}={batch_id}"

    def batch_ids(self) -> list[int]:
        return self._batches.numbered(_BATCH)

    def _watermark_ms(self, batch_id: int) -> int:
        """Return the job's watermark after processing this batch."""
        return (
            json.loads((self._batch(batch_id) / _COUNTERS_FILE).read_text())[
                "watermark_ms"
            ]
            if batch_id >= 0
            else 0
        )

    def _in_waves(self, df: DataFrame, frames: int) -> DataFrame:
        estimated_commits = (
            frames * FRAME_BYTES / self._settings.commit_bytes(self._spark)
        )
        num_waves = math.ceil(
            max(estimated_commits, frames / (FRAMES_PER_TASK * self._tasks))
        )
        arrival = "unix_seconds(processed_at)"
        if num_waves <= 1:
            return df.withColumn(_WAVE, lit(0))
        bounds = df.agg(
            percentile_approx(
                expr(arrival), [i / num_waves for i in range(1, num_waves)]
            )
        ).first()[0]
        waves_df = df.withColumn(_WAVE, expr(_wave_number(arrival, bounds or [])))
        # Files of this size are not split on read, so each wave needs one file per task.
        partition_id = col(_WAVE) * self._tasks + pmod(F.hash("ts_ms"), self._tasks)
        return waves_df.repartitionById(num_waves * self._tasks, partition_id)

    def file(self, records: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's waves and dropped-frame counts. Idempotent when the batch is replayed."""
        if self._batch(batch_id).exists():
            return
        frames = self._job.frames(records)
        watermark_ms = self._watermark_ms(batch_id - 1)
        late, early, overtaken = _DROPPED_FRAME_COUNTERS
        status = (
            when(is_late(self._settings.lateness_seconds), late)
            .when(is_early(), early)
            .when(col("ts_ms") < watermark_ms, overtaken)
            .otherwise("taken")
        )
        by_status = {name: (0, 0) for name in (*_DROPPED_FRAME_COUNTERS, "taken")}
        by_status |= {
            name: stats
            for name, *stats in frames.groupBy(status)
            .agg(count("*"), F.max("ts_ms"))
            .collect()
        }
        (accepted_count, max_ts_ms), staging_dir = (
            by_status["taken"],
            self._batches.hidden_child(),
        )
        log_df = self._job.condense(frames.filter(status == "taken"))
        self._in_waves(log_df, accepted_count).write.parquet(
            staging_dir.path, partitionBy=_WAVE
        )
        watermark_ms = max(
            watermark_ms, max_ts_ms - 1000 * self._settings.lateness_seconds
        )
        stats = {
            "watermark_ms": watermark_ms,
            **{name: by_status[name][0] for name in _DROPPED_FRAME_COUNTERS},
        }
        staging_dir.publish_text(_COUNTERS_FILE, json.dumps(stats))
        staging_dir.publish_as(self._batch(batch_id))
        if stats[overtaken]:
            logger.warning(
                "%s leaves out %d frames that came after much newer ones",
                self._job.name,
                stats[overtaken],
            )

    def waiting(self, batch_ids: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Iterate in order over these batches' ``(batch_id, wave)`` pairs that are not in the inbox yet."""
        return (
            (batch_id, wave)
            for batch_id in batch_ids
            for wave in self._batch(batch_id).numbered(_WAVE)
        )

    def release(self, batch_id: int, wave: int) -> None:
        (self._batch(batch_id) / f"{_WAVE}={wave}").publish_as(
            self._inbox / f"{batch_id}-{wave}"
        )

    def file_and_release(self, records: DataFrame, batch_id: int) -> None:
        self.file(records, batch_id)
        for wave in self.waiting([batch_id]):
            self.release(*wave)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        schema = self._job.condense(
            self._job.frames(empty_dataframe(self._spark, SCHEMAS["can_frames"]))
        ).schema
        return (
            reader.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._inbox.path)
        )

    def follow(self) -> DataFrame:
        return self._load(self._spark.readStream)

    def unsettled(self) -> DataFrame:
        """Return rows at or after the watermark. Older rows are pruned using Parquet statistics."""
        watermark_ms = self._watermark_ms(max(self.batch_ids(), default=-1))
        return self._load(self._spark.read).filter(col("ts_ms") >= watermark_ms)

    def left_out(self) -> DataFrame:
        """Return one row counting frames dropped as late, early, or behind the watermark from an earlier batch."""
        reader = self._spark.read.schema(
            ", ".join(f"{name} bigint" for name in _DROPPED_FRAME_COUNTERS)
        )
        counters_df = reader.json(
            self._batches.path, recursiveFileLookup=True, pathGlobFilter=_COUNTERS_FILE
        )
        return counters_df.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in _DROPPED_FRAME_COUNTERS)
        )


def _catch_up(
    warehouse: Warehouse,
    data_dir: str,
    job: EventTimeJob,
    log: ArrivalLog,
    settings: StreamSettings,
) -> None:
    def run_job(more_follows: bool) -> None:
        with Streams(warehouse, settings, more_follows) as streams:
            job.start(streams, log.follow())

    with Streams(warehouse, settings) as streams:
        streams.each_commit(
            read_record_stream(streams, data_dir, at_once=not settings.files_in_order),
            log.name,
            log.file,
        )
    pending_waves = list(log.waiting(log.batch_ids()))
    if pending_waves and has_input_ended(warehouse, job.name):
        raise CannotResumeError(
            f"records have come after the input of {job.name} in {warehouse.root.path} was ended"
        )
    for wave in pending_waves:
        log.release(*wave)
        if wave != pending_waves[-1]:
            run_job(more_follows=True)
    if settings.end_input:
        # The end-of-input marker shares a micro-batch with the last wave, so it makes none of that wave's rows late.
        end_input(warehouse, job.name)
    run_job(more_follows=False)


def run_in_arrival_order(
    warehouse: Warehouse, data_dir: str, job: EventTimeJob, settings: StreamSettings
) -> DataFrame:
    """Process all new records, continue streaming if the settings enable live mode, and return the job's table.

    The result includes provisional rows for frames that are still buffered. Those rows are not persisted and the
    watermark does not advance, so the next run resumes as if the job had never stopped.
    """
    log = ArrivalLog(warehouse, job, settings)
    if log.batch_ids() and not warehouse.checkpoint(log.name).exists():
        raise CannotResumeError(
            f"{job.name} in {warehouse.root.path} has lost its checkpoint; use another warehouse"
        )
    if settings.is_live and (
        settings.end_input or has_input_ended(warehouse, job.name)
    ):
        raise CannotResumeError(
            f"{job.name} in {warehouse.root.path} cannot follow a feed once its input is ended"
        )
    _catch_up(warehouse, data_dir, job, log, replace(settings, commit_interval=None))
    if settings.is_live:
        with Streams(warehouse, settings) as streams:
            records = read_record_stream(
                streams, data_dir, at_once=not settings.files_in_order
            )
            streams.each_commit(records, log.name, log.file_and_release)
            job.start(streams, log.follow())
    elif job.read_with_open and not has_input_ended(warehouse, job.name):
        return job.read_with_open(warehouse, log.unsettled())
    return warehouse.read(job.name)
