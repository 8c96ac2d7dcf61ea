"""Batch ingestion of the decoded frame and minute summary extracts into warehouse tables."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull

from fleetframe.functions.layout import MAX_TS_MS, NUMERIC_COLUMNS
from fleetframe.functions.numbers import parse_decimal
from fleetframe.operators import align
from fleetframe.operators.summary import cast_measures_to_double, sort_latest_first
from fleetframe.session import run_concurrently
from fleetframe.sources.inputs import SUMMARY_KEY, read_input
from fleetframe.sources.tables import Table
from fleetframe.sources.warehouse import (
    SUMMARY_TABLE,
    WIDE_TABLE,
    Warehouse,
    create_metrics_row,
)

EXTRACT_QUARANTINE_TABLE = "extract_set_aside"
PREVIEW_ROWS = 10


class LoadMismatchError(RuntimeError):
    """Raised when a table's row count does not match the number of rows written."""


def _replace_and_verify(
    table: Table, rows: DataFrame, key: tuple[str, ...] = ()
) -> int:
    """Overwrite the table, verify that the written and read-back row counts match, and return the count."""
    observation = Observation()
    table.replace(rows.observe(observation, count("*").alias("rows")), key)
    written_count = observation.get["rows"]
    stored_count = table.read().count()
    if written_count != stored_count:
        raise LoadMismatchError(
            f"wrote {written_count} rows to {table.location.path} but read back {stored_count}"
        )
    return stored_count


def load_summary(extract: DataFrame, warehouse: Warehouse) -> int:
    """Cast decimals to doubles, overwrite the summary table and return its row count."""
    return _replace_and_verify(
        warehouse.table(SUMMARY_TABLE), cast_measures_to_double(extract), SUMMARY_KEY
    )


def load_wide(extract: DataFrame, warehouse: Warehouse) -> int:
    """Parse numeric strings, align sensors by position, overwrite the wide table and return its row count."""
    parsed = extract.withColumns(
        {name: parse_decimal(name) for name in NUMERIC_COLUMNS}
    )
    return _replace_and_verify(
        warehouse.table(WIDE_TABLE), align.align_by_position(parsed)
    )


def load_extracts(
    frames: DataFrame, summary: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load both extracts, report the fetched and written row counts, and return the wide table."""
    has_valid_ts = col("ts_ms").between(0, MAX_TS_MS)
    invalid_frames = frames.filter(isnull("ts_ms") | ~has_valid_ts)
    steps = {
        "frames_fetched": frames.count,
        "frames_set_aside": partial(
            _replace_and_verify,
            warehouse.table(EXTRACT_QUARANTINE_TABLE),
            invalid_frames,
        ),
        "wide_rows_written": partial(load_wide, frames.filter(has_valid_ts), warehouse),
        "summary_rows_fetched": summary.count,
        "summary_rows_written": partial(load_summary, summary, warehouse),
    }
    counts = dict(
        zip(steps, run_concurrently(warehouse.spark, steps.values()), strict=True)
    )
    warehouse.deliver_figures("ingestion", **counts)
    return warehouse.read(WIDE_TABLE)


def batch_ingestion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the wide and summary tables from their extracts.

    The frame extract has no vehicle identifier, so sensors are aligned by position and the wide row count
    equals the smallest per-sensor frame count. Rows without a valid timestamp are quarantined in
    ``extract_set_aside``, and row counts are written to the ``ingestion`` report. Returns the wide table.
    """
    frames = read_input(spark, data_dir, "frame_extract")
    summary = read_input(spark, data_dir, "summary_extract")
    return load_extracts(frames, summary, Warehouse(spark, output_dir))


def load_summary_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite only the summary table, casting decimals to doubles, and report its row count and ten latest rows."""
    warehouse = Warehouse(spark, output_dir)
    written_count = load_summary(
        read_input(spark, data_dir, "summary_extract"), warehouse
    )
    summary = warehouse.table(SUMMARY_TABLE).read()
    warehouse.deliver(
        summary_load=create_metrics_row(spark, rows_written=written_count),
        summary_newest=sort_latest_first(summary).limit(PREVIEW_ROWS),
    )
    return summary
