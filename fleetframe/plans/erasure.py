"""Erasure of unregistered vehicles' archived records and their contribution to the per-minute summary.

The archive has three tables: raw records, decoded frames, and the frame summary. A fourth table tracks the number of
frames erased from each summary row and stores no VINs. Each step publishes one table atomically. The raw records are
rewritten last because they identify the vehicles to erase, so a rerun can recover from an interruption at any step.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, timestamp_seconds

from fleetframe.operators.frames import decode_records
from fleetframe.operators.lookup import skew_safe_join
from fleetframe.operators.summary import is_summary_sensor, window_summary
from fleetframe.session import FILE_SETTINGS, get_unset_defaults, session_settings
from fleetframe.sources.files import Location
from fleetframe.sources.inputs import SUMMARY_KEY, SUMMARY_MEASURES, read_input
from fleetframe.sources.scratch import materialise
from fleetframe.sources.tables import Table
from fleetframe.sources.warehouse import Warehouse

LOSSES_TABLE = "archive_losses"

logger = logging.getLogger(__name__)


class Archive(NamedTuple):
    """The three archive tables. Version n of ``summary`` is never older than version n of ``frames``."""

    records: Table
    frames: Table
    summary: Table

    @classmethod
    def of(cls, warehouse: Warehouse) -> "Archive":
        return cls(*(warehouse.table(f"archive_{name}") for name in cls._fields))

    def store_missing(self, records: DataFrame) -> list[Location]:
        """Build each missing table from its upstream source and return the folders created."""
        builders = (
            lambda: records,
            lambda: decode_records(self.records.read()),
            lambda: _summarise_frames(self.frames.read()),
        )
        steps = zip(self, builders, strict=True)
        return [
            table.replace(build()).folder()
            for table, build in steps
            if not table.exists()
        ]

    def row_counts(self, suffix: str) -> dict[str, int]:
        return {
            f"{name}_{suffix}": table.read().count()
            for name, table in self._asdict().items()
        }

    def unused_folders(self) -> list[str]:
        """List folders from old versions and interrupted writes. They are never read but may contain erased records."""
        paths = (
            (table.location / name).path
            for table in self
            for name in table.location.names()
        )
        return sorted(set(paths) - {table.folder().path for table in self})


def _summarise_frames(frames: DataFrame) -> DataFrame:
    return window_summary(frames.filter(is_summary_sensor()), "processed_at")


def _exclude_vins(df: DataFrame, vins: DataFrame) -> DataFrame:
    flagged = skew_safe_join(df, vins.withColumn("is_erased", lit(True)), "vin", "left")
    return flagged.filter("is_erased IS NULL").select(*df.columns)


def _record_erasure_counts(
    erasure_counts: Table, frames: Table, vins: DataFrame
) -> None:
    """Record how many frames will be erased from the current version, overwriting counts from an interrupted run."""
    version = frames.version()
    counts = _summarise_frames(skew_safe_join(frames.read(), vins, "vin")).select(
        *SUMMARY_KEY,
        col("frame_count").alias("erased_frames"),
        lit(version).alias("frames_version"),
    )
    erasure_counts.replace(
        counts.union(erasure_counts.read().filter(f"frames_version < {version}"))
        if erasure_counts.exists()
        else counts
    )


def _recompute_summary(archive: Archive, erasure_counts: DataFrame) -> None:
    """Recompute the summary rows affected by erasure, reading only the frames in their time range."""
    affected_keys = erasure_counts.filter(
        col("frames_version") >= archive.summary.version()
    ).select(*SUMMARY_KEY)
    min_start, max_start = affected_keys.selectExpr(
        "unix_seconds(min(window_start))", "unix_seconds(max(window_start))"
    ).first()
    in_range = col("processed_at").between(
        timestamp_seconds(lit(min_start)), timestamp_seconds(lit(max_start) + 60)
    )
    recomputed = _summarise_frames(archive.frames.read().filter(in_range)).join(
        affected_keys, list(SUMMARY_KEY), "left_semi"
    )
    existing = archive.summary.read()
    unaffected = existing.join(affected_keys, list(SUMMARY_KEY), "left_anti")
    archive.summary.replace(
        unaffected.unionByName(recomputed).select(*existing.columns)
    )


def erase_unregistered_vins(
    archive: Archive, erasure_counts: Table, vehicles: DataFrame
) -> None:
    """Remove all archived data for VINs missing from ``vehicles``. The archive is not rewritten if there are none."""
    archived_vins = (
        archive.records.read().select("vin").filter("vin IS NOT NULL").distinct()
    )
    unregistered_vins = materialise(
        archived_vins.join(vehicles, "vin", "left_anti"), "unlisted"
    )
    _record_erasure_counts(erasure_counts, archive.frames, unregistered_vins)
    has_unregistered = not unregistered_vins.isEmpty()
    if has_unregistered:
        archive.frames.replace(_exclude_vins(archive.frames.read(), unregistered_vins))
    while archive.summary.version() < archive.frames.version():
        _recompute_summary(archive, erasure_counts.read())
    if has_unregistered:
        archive.records.replace(
            _exclude_vins(archive.records.read(), unregistered_vins)
        )


def erase_vehicle_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase the archived records of unregistered vehicles and recompute the affected summary rows.

    Missing archive tables are first built from all records. VINs are matched exactly, and records with a null
    VIN are kept. Returns every summary row affected by this or an earlier run, with its erased frame count and
    remaining metrics. A row with no frames left is removed from the table but returned with a count of 0. The
    ``erasure`` report contains each table's row count before and after.

    The job deletes only files written during the current run. Files from earlier runs still contain the
    erased records until the storage owner deletes the folders listed in the ``erasure_purge_list`` report.
    """
    warehouse = Warehouse(spark, output_dir)
    archive = Archive.of(warehouse)
    erasure_counts = warehouse.table(LOSSES_TABLE)
    with session_settings(spark, get_unset_defaults(spark, FILE_SETTINGS)):
        created_folders = archive.store_missing(
            read_input(spark, data_dir, "can_frames")
        )
        counts_before = archive.row_counts("before")
        erase_unregistered_vins(
            archive, erasure_counts, read_input(spark, data_dir, "vehicles")
        )

    unused_paths = archive.unused_folders()
    for folder in created_folders:
        if folder.path in unused_paths:
            folder.discard()
    if purge_paths := archive.unused_folders():
        logger.warning(
            "erased records may remain until these folders are deleted: %s",
            ", ".join(purge_paths),
        )
    path_col = explode(lit(purge_paths).cast("array<string>")).alias("path")
    warehouse.deliver(
        erasure_purge_list=spark.range(1, numPartitions=1).select(path_col)
    )
    warehouse.deliver_figures("erasure", **counts_before, **archive.row_counts("after"))

    erased_totals = (
        erasure_counts.read()
        .groupBy(*SUMMARY_KEY)
        .agg(F.sum("erased_frames").alias("erased_frames"))
    )
    affected_summary = erased_totals.join(
        archive.summary.read(), list(SUMMARY_KEY), "left"
    ).fillna({"frame_count": 0})
    return affected_summary.select(
        *SUMMARY_KEY, "erased_frames", "frame_count", *SUMMARY_MEASURES
    )
