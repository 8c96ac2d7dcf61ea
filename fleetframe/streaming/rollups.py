"""Rollups over longer windows, maintained incrementally from upserts to the minute summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, timestamp_micros, unix_micros

from fleetframe.functions.clock import MINUTE
from fleetframe.operators.summary import cast_measures_to_double
from fleetframe.plans.summaries import (
    rolled_up_measures,
    store_snapshot,
    upsert_changes,
)
from fleetframe.sources.files import Location
from fleetframe.sources.inputs import SCHEMAS, read_input
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.records import read_file_stream
from fleetframe.streaming.runtime import CATCH_UP, Streams, StreamSettings

ROLLUP_MINUTES = (5, 60)

_KEY = ["window_minutes", "window_start", "sensor_type"]


def _assign_windows(minutes: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Explode each minute row by window size and replace its bounds with those of the enclosing window."""
    length_us = f"window_minutes * {MINUTE}L"
    start_us = (
        f"unix_micros(window_start) - pmod(unix_micros(window_start), {length_us})"
    )
    bounds = {
        "window_start": f"timestamp_micros({start_us})",
        "window_end": f"timestamp_micros({start_us} + {length_us})",
    }
    exploded = minutes.withColumn("window_minutes", explode(lit(list(window_sizes))))
    return exploded.withColumns({name: expr(bound) for name, bound in bounds.items()})


def _roll_up(windowed: DataFrame) -> DataFrame:
    grouped = cast_measures_to_double(windowed).groupBy(
        "window_minutes", "window_start", "window_end", "sensor_type"
    )
    return grouped.agg(*rolled_up_measures())


def start_rollups(
    streams: Streams,
    snapshot: DataFrame,
    changes: DataFrame,
    table_name: str,
    window_sizes: Sequence[int],
) -> None:
    """Upsert changes into the minute table and recompute each affected rollup window from it.

    Windows are recomputed rather than adjusted by deltas because a maximum cannot be corrected by subtraction.
    """
    minute_table = streams.warehouse.table(f"carries/{table_name}")
    rollup_table = streams.warehouse.table(table_name)
    if not rollup_table.exists():
        rollup_table.replace(
            _roll_up(
                _assign_windows(
                    store_snapshot(minute_table, snapshot).read(), window_sizes
                )
            ),
            _KEY,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_changes(minute_table, batch, batch_id)
        affected = _assign_windows(batch, window_sizes)
        bounds = affected.agg(
            unix_micros(F.min("window_start")), unix_micros(F.max("window_end"))
        ).first()
        minutes_in_range = minute_table.read().filter(
            col("window_start").between(*(timestamp_micros(lit(us)) for us in bounds))
        )
        rollup_table.commit(
            _roll_up(
                _assign_windows(minutes_in_range, window_sizes).join(
                    affected, _KEY, "left_semi"
                )
            ),
            batch_id,
        )
        for table in (minute_table, rollup_table):
            streams.compact_if_due(table, batch_id)

    streams.each_commit(changes, table_name, process_batch)


def stream_summary_rollups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = CATCH_UP,
    window_minutes: tuple[int, ...] = ROLLUP_MINUTES,
) -> DataFrame:
    """Maintain five-minute and hourly rollups from the minute summary's snapshot and its upserts.

    A corrected minute replaces its previous contribution, even if it arrives late or out of order. Means are weighted
    by frame count. Returns the rollup table, named after the window sizes, e.g. ``summary_rollups_5_60``.
    """
    window_sizes = sorted(set(window_minutes))
    table_name = "_".join(["summary_rollups", *map(str, window_sizes)])
    snapshot = read_input(spark, data_dir, "summary_extract")
    with Streams(Warehouse(spark, output_dir), settings) as streams:
        source = Location(spark, data_dir) / "summary_changes.parquet"
        changes = read_file_stream(
            source, SCHEMAS["summary_changes"], **streams.read_options
        )
        start_rollups(streams, snapshot, changes, table_name, window_sizes)
    return streams.warehouse.read(table_name)
