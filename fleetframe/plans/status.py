"""Row and column counts for tables."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, lit, struct

from fleetframe.session import run_concurrently
from fleetframe.sources.inputs import read_input

FLOW_TABLES = ("can_frames", "frame_extract", "wide_history", "summary_extract")

logger = logging.getLogger(__name__)


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of the given DataFrames as a single query."""
    sizes = (
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, sizes)


def _measure_table(
    name: str, open_table: Callable[[], DataFrame]
) -> tuple[str, int | None, int | None]:
    try:
        df = open_table()
        return name, df.count(), len(df.columns)
    except (PySparkException, Py4JJavaError, OSError) as error:
        logger.warning(
            "table %s cannot be read: %s", name, str(error).partition("\n")[0]
        )
        return name, None, None


def _status_row(name: str, row_count: int | None, column_count: int | None) -> Column:
    return struct(
        lit(name).alias("table_name"),
        lit(row_count).cast("bigint").alias("row_count"),
        lit(column_count).cast("int").alias("column_count"),
    )


def measure_tables(
    spark: SparkSession, tables: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Return row and column counts per table. Unreadable tables are logged and get null counts."""
    sizes = run_concurrently(
        spark,
        (
            partial(_measure_table, name, open_table)
            for name, open_table in tables.items()
        ),
    )
    return spark.tvf.inline(array(*(_status_row(*size) for size in sizes)))


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and column counts for each table between the stream and the reports, or nulls if unreadable."""
    return measure_tables(
        spark,
        {
            name: partial(read_input, spark, data_dir, name, declared=False)
            for name in FLOW_TABLES
        },
    )
