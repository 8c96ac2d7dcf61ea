"""Compaction of the decoded table from small files grouped by arrival into large files partitioned by event date."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, input_file_name

from fleetframe.functions.clock import HOUR, utc_date
from fleetframe.operators.frames import DECODED_COLUMNS, decode_records
from fleetframe.operators.ordering import (
    estimate_num_partitions,
    range_partition_and_sort,
    range_partition,
)
from fleetframe.session import shuffle_partitions
from fleetframe.sources.compacted import DecodedFiles
from fleetframe.sources.inputs import read_input
from fleetframe.sources.tables import Table
from fleetframe.sources.warehouse import DECODED_TABLE, Warehouse

ROWS_PER_TASK = 1_000_000  # about 250 MB during the sort, and a tenth of that on disk
MIN_ROWS_PER_FILE = (
    50_000  # below this size, extra parallelism is not worth the smaller files
)


def write_by_arrival(
    records: DataFrame, table: Table, commit_hours: int = 4
) -> DataFrame:
    """Decode stored records and write them by arrival period, simulating a stream that commits every ``commit_hours``.

    Each task sorts its decoded rows by period, so the partition count scales with the record count regardless of
    compression. Partitions are at most half the compaction target size, so these files stay smaller than compacted ones.
    """
    num_partitions = max(
        estimate_num_partitions(records), math.ceil(2 * records.count() / ROWS_PER_TASK)
    )
    partitioned = range_partition(
        records, "processed_at", "record_id", ranges=num_partitions
    )
    with_period = partitioned.withColumn(
        "arrival_period", expr(f"unix_micros(processed_at) DIV {commit_hours * HOUR}")
    )
    return table.replace(
        decode_records(with_period, "arrival_period"), partition_by=["arrival_period"]
    ).read()


def _count_files_and_rows(df: DataFrame) -> Row:
    rows_per_file = df.groupBy(input_file_name()).count()
    return rows_per_file.selectExpr(
        "count(*) AS files", "coalesce(sum(count), 0) AS rows"
    ).first()


def _rewrite(
    decoded: DataFrame, write_and_read: Callable[[DataFrame], DataFrame]
) -> dict[str, int]:
    """Compact decoded rows by event date using ``write_and_read``; return file and row counts before and after.

    Range partitioning spreads high-volume dates across tasks and writes low-volume dates to a single file.
    The sort order enables file skipping by sensor and time.
    """
    with_date = decoded.select(
        *DECODED_COLUMNS, utc_date("timestamp_millis(ts_ms)").alias("event_date")
    )
    before = _count_files_and_rows(decoded)
    parallelism = decoded.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(before.rows / ROWS_PER_TASK),
        min(before.rows // MIN_ROWS_PER_FILE, parallelism),
        1,
    )
    after = _count_files_and_rows(
        write_and_read(
            range_partition_and_sort(
                with_date, "event_date", "can_id", "ts_ms", ranges=num_partitions
            )
        )
    )
    return {
        "files_before": before.files,
        "files_after": after.files,
        "rows_before": before.rows,
        "rows_after": after.rows,
    }


def rewrite_by_event_date(decoded: DataFrame, table: Table) -> dict[str, int]:
    """Compact stored decoded rows into a new table version partitioned by event date."""
    return _rewrite(
        decoded, lambda df: table.replace(df, partition_by=["event_date"]).read()
    )


def rewrite_new_files(files: DecodedFiles) -> dict[str, int]:
    """Compact the rows written by the decode stream since the last compaction and append them to the history table."""
    commit_id, decoded = files.claim_new()

    def write_and_read(df: DataFrame) -> DataFrame:
        if commit_id == 0:
            files.history.replace(df.limit(0), partition_by=["event_date"])
        files.history.commit(df, commit_id)
        return files.history.read_commit(commit_id)

    return _rewrite(decoded, write_and_read)


def describe_dates(history: DataFrame) -> DataFrame:
    """Return the row count, distinct record count and time range per event date and sensor.

    Each task holds its distinct records in memory, so the partition count scales with the table size.
    """
    num_partitions = max(
        shuffle_partitions(history.sparkSession),
        math.ceil(history.count() / ROWS_PER_TASK),
    )
    partitioned = history.repartition(
        num_partitions, "event_date", "sensor_type", "record_id"
    )
    return partitioned.groupBy("event_date", "sensor_type").agg(
        count("*").alias("row_count"),
        count_distinct("record_id").alias("distinct_records"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )


def compact_decoded_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the small files from streaming commits into a decoded table partitioned by event date.

    Processes the files added by the warehouse's decode stream since the last run; batch jobs then read
    the compacted files. If there is no such stream, the records in ``data_dir`` are first written by arrival
    period. Writes file and row counts to the ``decoded_compaction`` report and returns statistics per date
    and sensor for the compacted table.
    """
    warehouse = Warehouse(spark, output_dir)
    files = DecodedFiles(warehouse)
    if warehouse.has(DECODED_TABLE):
        counts = rewrite_new_files(files)
    else:
        decoded = write_by_arrival(
            read_input(spark, data_dir, "can_frames"), files.history
        )
        counts = rewrite_by_event_date(decoded, files.history)
    warehouse.deliver_figures("decoded_compaction", **counts)
    return describe_dates(files.history.read())
