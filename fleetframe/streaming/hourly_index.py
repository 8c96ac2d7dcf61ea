"""Time-based lookup of a stream's earlier rows, with cost scaling by micro-batch size rather than table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetframe.functions.clock import HOUR
from fleetframe.sources.tables import COMMIT, empty_dataframe
from fleetframe.sources.warehouse import Warehouse

MAX_LISTED_HOURS = 500  # lookups covering more hours fall back to a full index scan


def _in_any_range_sql(ranges: Sequence[Row]) -> str:
    """Build a balanced OR tree of range predicates, since a linear chain would be too deep for the planner."""
    if len(ranges) == 1:
        return f"at_us BETWEEN {ranges[0].low}L AND {ranges[0].high}L"
    middle = len(ranges) // 2
    return f"({_in_any_range_sql(ranges[:middle])}) OR ({_in_any_range_sql(ranges[middle:])})"


class HourlyIndex:
    """Append-only Parquet index of selected columns of ``table_name``, partitioned by the hour of ``time_col``.

    The table must have a commit for every micro-batch. Retrying a failed micro-batch duplicates index entries.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table_name: str,
        time_col: str,
        columns: Sequence[str],
    ):
        self._table = warehouse.table(table_name)
        self._folder = warehouse.root / "indexes" / table_name
        self._place = (
            f"unix_micros({time_col}) AS at_us",
            f"unix_micros({time_col}) DIV {HOUR} AS hour",
        )
        self._columns = columns

    def earlier_near(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Index the previous commit, then return earlier entries within the time range ``df`` covers in each hour.

        Entries include their ``commit``. Other hour partitions are not listed, and out-of-range row groups are skipped.
        """
        previous_commit = self._table.read_commit(batch_id - 1).selectExpr(
            *self._columns, f"{batch_id - 1}L AS {COMMIT}", *self._place
        )
        sorted_entries = previous_commit.hint("rebalance", "hour").sortWithinPartitions(
            "hour", "at_us"
        )
        sorted_entries.write.parquet(
            self._folder.path, mode="append", partitionBy="hour"
        )

        by_hour = df.selectExpr(*self._place).groupBy("hour")
        hourly_bounds = by_hour.agg(
            F.min("at_us").alias("low"), F.max("at_us").alias("high")
        )
        ranges = hourly_bounds.take(MAX_LISTED_HOURS + 1)
        reader = df.sparkSession.read.schema(previous_commit.schema)
        if len(ranges) > MAX_LISTED_HOURS:
            return reader.parquet(self._folder.path)
        ranges_by_path = {
            folder.path: row
            for row in ranges
            if (folder := self._folder / f"hour={row.hour}").exists()
        }
        if not ranges_by_path:
            return empty_dataframe(df.sparkSession, previous_commit.schema)
        return (
            reader.option("basePath", self._folder.path)
            .parquet(*ranges_by_path)
            .filter(_in_any_range_sql(list(ranges_by_path.values())))
        )
