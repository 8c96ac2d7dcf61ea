"""The root directory for job tables, reports, models and streaming checkpoints."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetframe.session import (
    FILE_SETTINGS,
    get_unset_defaults,
    run_concurrently,
    session_settings,
)
from fleetframe.sources.catalog import CatalogTable
from fleetframe.sources.files import Location
from fleetframe.sources.scratch import new_scratch_path
from fleetframe.sources.tables import SinkTable, Table

# Tables shared between jobs.
RECORDS_TABLE = "can_frames"
DECODED_TABLE = "frames_decoded"
WIDE_TABLE = "frames_wide"
SUMMARY_TABLE = "minute_summary"

_REPORTS = "reports"

logger = logging.getLogger(__name__)


def _sql_name(name: str) -> str:
    return name.replace("/", "_")


class Warehouse:
    """Access to the tables, reports and checkpoints under a root directory.

    If ``root`` is omitted, an empty temporary directory is used and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or new_scratch_path(spark, "warehouse"))
        if not root:
            self.root.make_folder().discard_at_exit()

    def table(self, name: str) -> Table:
        return Table(self.root / name)

    def sink(self, name: str) -> SinkTable:
        return SinkTable(self.root / name)

    def report(self, name: str) -> Table:
        return self.table(f"{_REPORTS}/{name}")

    def checkpoint(self, query_name: str) -> Location:
        return self.root / "checkpoints" / query_name

    def has(self, name: str) -> bool:
        return self.sink(name).exists() or self.table(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a versioned table, sink table or report (``reports/<report>``)."""
        sink = self.sink(name)
        return sink.read() if sink.exists() else self.table(name).read()

    def names(self) -> list[str]:
        """List the table and report names accepted by ``read``."""
        reports = [f"{_REPORTS}/{name}" for name in (self.root / _REPORTS).names()]
        return [name for name in self.root.names() + reports if self.has(name)]

    def register_views(self) -> None:
        """Register a snapshot of each table as a temp view of the same name, and each report as ``reports_<name>``."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(_sql_name(name))

    def export(self, name: str, schema: str, table_format: str = "parquet") -> str:
        """Copy a table or report to a catalog schema, overwriting any existing copy, and return its catalog name."""
        target = CatalogTable(self.spark, schema, _sql_name(name), table_format)
        target.replace(self.read(name))
        return target.name

    def split(
        self,
        df: DataFrame,
        target: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table named by ``target``.

        ``columns_by_table`` maps each table name to its output columns.
        """
        staging_dir = self.root.hidden_child()
        with session_settings(
            self.spark, get_unset_defaults(self.spark, FILE_SETTINGS)
        ):
            df.withColumn("target", target).write.partitionBy("target").parquet(
                staging_dir.path
            )
        for name, columns in columns_by_table.items():
            self.table(name).replace_with_files(
                staging_dir / f"target={name}", df.select(*columns).schema
            )

    def deliver(self, **reports: DataFrame) -> None:
        """Overwrite the named reports concurrently."""
        run_concurrently(
            self.spark,
            (partial(self.report(name).replace, df) for name, df in reports.items()),
        )

    def deliver_figures(self, name: str, **metrics: int | float | str | None) -> None:
        """Log job metrics and overwrite the report ``name`` with them as a single row."""
        logger.info(
            "%s: %s",
            name,
            ", ".join(f"{metric}={value}" for metric, value in metrics.items()),
        )
        self.report(name).replace(create_metrics_row(self.spark, **metrics))


def create_metrics_row(
    spark: SparkSession, **metrics: int | float | str | None
) -> DataFrame:
    """Create a single-row DataFrame of metric values. None indicates an unavailable metric."""
    types = {int: "bigint", str: "string"}
    columns = (
        lit(value).cast(types.get(type(value), "double")).alias(name)
        for name, value in metrics.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)
