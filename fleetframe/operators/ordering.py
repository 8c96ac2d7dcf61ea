"""Sorting, row numbering and top-N selection for tables that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetframe.session import shuffle_partitions
from fleetframe.sources.scratch import materialise

SEQUENCE_ID = "_serial"
SEQUENCE_IDS_PER_PARTITION = (
    1 << 33
)  # Per-partition stride of monotonically_increasing_id

_INPUT_BYTES_PER_RANGE = 32 * 1024 * 1024
_MAX_MERGED_ROWS = 50_000_000
_MAX_PREVIEW_TASKS = 256


def preview_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return a preview that is cheap to write. A plain limit that is not collected opens every input split."""
    return df.coalesce(_MAX_PREVIEW_TASKS).limit(num_rows)


def top_rows(df: DataFrame, num_rows: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by ``order_by``.

    Spark merges that many rows from every scan task in a single final task. Coalescing first caps
    the number of scan tasks, which keeps the merge from growing with the number of input splits.
    """
    return (
        df.coalesce(max(_MAX_MERGED_ROWS // num_rows, 1))
        .orderBy(*order_by)
        .limit(num_rows)
    )


def estimate_num_partitions(
    df: DataFrame, bytes_per_partition: int = _INPUT_BYTES_PER_RANGE
) -> int:
    """Estimate a partition count from known source table sizes, with the session's shuffle partitions as a minimum."""
    spark = df.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(plan_leaves.apply(index).stats().sizeInBytes()))
        for index in range(plan_leaves.size())
    )
    return max(
        shuffle_partitions(spark),
        sum(size for size in sizes if size < unknown_size) // bytes_per_partition,
    )


def range_partition(
    df: DataFrame, *order_by: str, ranges: int | None = None
) -> DataFrame:
    """Range-partition into partitions of roughly equal row count, splitting hot keys by source partition ID.

    The partition count is explicit, since adaptive query execution uses compressed sizes and would
    coalesce the split rows again.
    """
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return tagged_df.repartitionByRange(
        ranges or estimate_num_partitions(df), *order_by, "_origin"
    ).drop("_origin")


def range_partition_and_sort(
    df: DataFrame, *order_by: str, ranges: int | None = None
) -> DataFrame:
    return range_partition(df, *order_by, ranges=ranges).sortWithinPartitions(*order_by)


def with_sequence_ids(df: DataFrame, *order_by: str) -> DataFrame:
    """Add ``SEQUENCE_ID``, increasing with ``order_by``: consecutive within a partition, with gaps between partitions.

    The result is materialised, since the partition boundaries are sampled and would differ on recomputation.
    """
    return materialise(
        range_partition_and_sort(df, *order_by).withColumn(
            SEQUENCE_ID, monotonically_increasing_id()
        ),
        "serials",
    )


def with_row_numbers(
    df: DataFrame,
    group_column: str,
    group_values: Sequence[str | int],
    order_by: Sequence[str],
) -> DataFrame:
    """Filter ``group_column`` to ``group_values`` and add ``rn``, a 1-based row number per group by ``order_by``.

    A window would sort each group in one task. Instead, rows are range-partitioned and numbered
    within their partition, then offset by the group's row count in the preceding partitions.
    """
    sorted_df = with_sequence_ids(
        df.filter(col(group_column).isin(*group_values)), group_column, *order_by
    )
    partitioned_df = sorted_df.withColumn(
        "_range", expr(f"{SEQUENCE_ID} DIV {SEQUENCE_IDS_PER_PARTITION}")
    )
    partition_sizes = partitioned_df.groupBy(group_column, "_range").agg(
        count("*").alias("size"), F.max(SEQUENCE_ID).alias("last_serial")
    )
    last_row_number = F.sum("size").over(
        Window.partitionBy(group_column).orderBy("_range")
    )
    # Safe to broadcast: ranges are contiguous, so there are at most as many offsets as partitions plus groups.
    offsets = broadcast(
        partition_sizes.select(
            group_column,
            "_range",
            (last_row_number - col("last_serial")).alias("_shift"),
        )
    )
    return partitioned_df.join(offsets, [group_column, "_range"]).selectExpr(
        *df.columns, f"{SEQUENCE_ID} + _shift AS rn"
    )
