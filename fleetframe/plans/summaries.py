"""Batch window summaries and maintenance of the stored minute summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag, lit, struct, unix_micros

from fleetframe.functions.clock import DAY, HOUR, MINUTE, period_start, seconds_between
from fleetframe.operators.frames import readable_frames
from fleetframe.operators.summary import (
    SUMMARY_COLUMNS,
    SUMMARY_SENSORS,
    event_time_rollups,
    cast_measures_to_double,
    sort_latest_first,
    window_summary,
)
from fleetframe.operators.timeline import Timeline
from fleetframe.sources.inputs import SUMMARY_KEY, read_input
from fleetframe.sources.tables import Table
from fleetframe.sources.warehouse import Warehouse

MERGED_TABLE = "minute_summary_merged"
CHANGE_LOG_TABLE = "minute_summary_log"
WINDOW_MINUTES = (1, 5, 60)


def minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise speed, RPM and fuel per minute of arrival time, as the batch equivalent of the summary stream."""
    return window_summary(
        readable_frames(read_input(spark, data_dir, "can_frames"), SUMMARY_SENSORS),
        "processed_at",
    )


def event_time_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise speed, RPM and fuel by event time in 1-, 5- and 60-minute windows.

    Unlike in the arrival-time summary, a late frame counts towards the window in which it was measured.
    """
    frames = readable_frames(read_input(spark, data_dir, "can_frames"), SUMMARY_SENSORS)
    return event_time_rollups(frames, WINDOW_MINUTES)


def compare_arrival_and_event_time(records: DataFrame) -> DataFrame:
    """Return the frame count and mean value per sensor and minute, by both arrival time and event time."""
    minute_pairs = (
        readable_frames(records, SUMMARY_SENSORS)
        .groupBy(
            "sensor_type",
            period_start("processed_at", MINUTE).alias("arrived"),
            period_start("event_time", MINUTE).alias("happened"),
        )
        .agg(
            expr("count(*) AS frames"),
            expr("sum(coalesce(speed_kmh, rpm, fuel_pct)) AS total"),
        )
    )

    def mean_where(condition: str) -> Column:
        return expr(
            f"sum(total) FILTER (WHERE {condition}) / sum(frames) FILTER (WHERE {condition})"
        )

    return (
        minute_pairs.selectExpr(
            "*",
            "stack(2, arrived, true, happened, false) AS (window_start, by_arrival)",
        )
        .groupBy(*SUMMARY_KEY)
        .agg(
            expr("sum(IF(by_arrival, frames, 0)) AS arrival_count"),
            expr("sum(IF(by_arrival, 0, frames)) AS event_count"),
            expr("sum(IF(by_arrival AND arrived = happened, frames, 0)) AS both_count"),
            mean_where("by_arrival").alias("arrival_mean"),
            mean_where("NOT by_arrival").alias("event_mean"),
        )
    )


def window_clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival-time and event-time aggregates for each minute to show the effect of late frames.

    Returns both counts and both means per sensor and minute, plus the number of frames included in
    both.
    """
    return compare_arrival_and_event_time(read_input(spark, data_dir, "can_frames"))


def _latest_versions(df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Return the row with the highest ``change_id`` per summary key, plus the aggregates in ``extra_aggs``.

    Snapshot rows have a null id, which sorts below every change.
    """
    value_cols = [
        name
        for name in df.columns
        if name not in (*SUMMARY_KEY, "change_id", *extra_aggs)
    ]
    latest = df.groupBy(*SUMMARY_KEY).agg(
        F.max(struct("change_id", *value_cols)).alias("newest"),
        *(expr(agg_expr).alias(name) for name, agg_expr in extra_aggs.items()),
    )
    return latest.select(*SUMMARY_KEY, "newest.*", *extra_aggs)


def _as_versions(summary: DataFrame) -> DataFrame:
    change_id_expr = (
        "change_id"
        if "change_id" in summary.columns
        else "CAST(NULL AS BIGINT) AS change_id"
    )
    return summary.selectExpr(*SUMMARY_COLUMNS, change_id_expr)


def store_snapshot(table: Table, snapshot: DataFrame) -> Table:
    """Overwrite the table with the snapshot, initialising it as the target for ``upsert_changes``."""
    return table.replace(
        _as_versions(snapshot).withColumn("in_snapshot", lit(True)), key=SUMMARY_KEY
    )


def upsert_changes(
    table: Table, changes: DataFrame, commit_id: int | None = None
) -> None:
    """Upsert changes that are newer than the stored row for their key. Changes may arrive out of order."""
    existing = table.read().selectExpr(
        *SUMMARY_KEY, "change_id AS stored_id", "in_snapshot"
    )
    updates = (
        _latest_versions(_as_versions(changes))
        .join(existing, list(SUMMARY_KEY), "left")
        .filter("stored_id IS NULL OR change_id > stored_id")
        .fillna({"in_snapshot": False})
    )
    table.commit(updates, table.last_commit() + 1 if commit_id is None else commit_id)


def summary_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the summary snapshot and apply the stream's upserts, keeping the highest change id per key.

    Returns the stored rows, each with an ``outcome`` of kept, updated or inserted.
    """
    table = Warehouse(spark, output_dir).table(MERGED_TABLE)
    store_snapshot(table, read_input(spark, data_dir, "summary_extract"))
    upsert_changes(table, read_input(spark, data_dir, "summary_changes"))
    outcome = "CASE WHEN change_id IS NULL THEN 'kept' WHEN in_snapshot THEN 'updated' ELSE 'inserted' END AS outcome"
    return cast_measures_to_double(table.read()).selectExpr(*SUMMARY_COLUMNS, outcome)


def compact_change_log(change_log: Table) -> dict[str, int]:
    """Compact the log to the latest change per key, recording how many ``versions`` each row represents."""
    original = change_log.read()
    # Deduplicate replayed changes while preserving the counts from any earlier compaction.
    changes = original.groupBy(*original.drop("versions").columns).agg(
        F.max("versions").alias("versions")
    )
    change_log.replace(_latest_versions(changes, versions="sum(versions)"))
    return {"rows_before": original.count(), "rows_after": change_log.read().count()}


def compact_summary_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the summary change log and compact it to the latest version of each key.

    ``settle_seconds`` is the time from the end of a window to its last update. Row counts before and after
    compaction are written to the ``change_log_compaction`` report.
    """
    warehouse = Warehouse(spark, output_dir)
    changes = read_input(spark, data_dir, "summary_changes").selectExpr(
        "*", "1L AS versions"
    )
    change_log = warehouse.table(CHANGE_LOG_TABLE).replace(changes)
    warehouse.deliver_figures("change_log_compaction", **compact_change_log(change_log))
    settle_seconds = seconds_between("window_end", "committed_at").alias(
        "settle_seconds"
    )
    return cast_measures_to_double(change_log.read()).select(
        *SUMMARY_COLUMNS, "change_id", "versions", settle_seconds
    )


def current_summary(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest version of each summary row without writing the merged result."""
    versions = _as_versions(snapshot).unionByName(_as_versions(changes))
    return cast_measures_to_double(_latest_versions(versions)).select(*SUMMARY_COLUMNS)


def _read_current_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_summary(
        *(
            read_input(spark, data_dir, name)
            for name in ("summary_extract", "summary_changes")
        )
    )


def summary_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full minute summary with all upserts applied, unrounded and sorted latest first."""
    return sort_latest_first(_read_current_summary(spark, data_dir))


def rolled_up_measures() -> list[Column]:
    """Return the aggregate expressions for rolling up minute rows, with means weighted by frame count."""

    def weighted_mean(name: str) -> Column:
        filter_clause = f"FILTER (WHERE {name} IS NOT NULL AND frame_count > 0)"
        return expr(
            f"sum({name} * frame_count) {filter_clause} / sum(frame_count) {filter_clause} AS {name}"
        )

    return [
        count("*").alias("minute_rows"),
        F.sum("frame_count").alias("frame_count"),
        weighted_mean("avg_speed_kmh"),
        F.max("max_speed_kmh").alias("max_speed_kmh"),
        weighted_mean("avg_rpm"),
        F.min("min_fuel_pct").alias("min_fuel_pct"),
    ]


def roll_up_to_hours(summary: DataFrame) -> DataFrame:
    """Aggregate minute rows to one row per sensor and hour."""
    hourly_groups = summary.groupBy(
        period_start("window_start", HOUR).alias("hour_start"), "sensor_type"
    )
    return hourly_groups.agg(*rolled_up_measures())


def summary_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current minute summary to one row per sensor and hour, for long-range charts.

    Means are weighted by frame count, so they match the frame-level means without reading the frames.
    """
    return roll_up_to_hours(_read_current_summary(spark, data_dir))


def find_gaps(summary: DataFrame) -> DataFrame:
    """Find gaps between the end of one summary window and the start of the next, per sensor."""
    summary_windows = Timeline(("sensor_type",), "start_us", DAY).with_neighbours(
        summary.withColumn("start_us", unix_micros("window_start")),
        lambda window: {"gap_start": lag("window_end").over(window)},
    )
    return summary_windows.filter("gap_start < window_start").selectExpr(
        "sensor_type",
        "gap_start",
        "window_start AS gap_end",
        f"(start_us - unix_micros(gap_start)) DIV {MINUTE} AS missing_minutes",
    )


def summary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes missing from the current summary, which indicate a feed outage or need a backfill."""
    return find_gaps(_read_current_summary(spark, data_dir))
