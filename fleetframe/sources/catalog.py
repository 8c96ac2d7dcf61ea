"""Tables in the session's catalog, readable by name from any engine that shares the catalog.

Table formats such as Iceberg and Delta manage their own commits. For plain file formats, data is written to a new
directory and the catalog location is then updated. No rename is needed, so writes are atomic even on object
storage. Unreferenced directories are left for the storage lifecycle policy to expire.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

FILE_FORMATS = ("parquet", "orc", "avro", "json")
COMMIT_PARTITION = "commit_id"


def _location_clause(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def create_schema(spark: SparkSession, schema: str, path: str) -> None:
    """Create a schema located at ``path`` if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {_location_clause(path)}")


class CatalogTable:
    """A table in an existing ``schema``. The schema name may be qualified with its catalog."""

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        table: str,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.name = f"{schema}.{table}"
        self.table_format = table_format
        self._schema, self._table = schema, table

    @property
    def commits_by_itself(self) -> bool:
        return self.table_format not in FILE_FORMATS

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def create(
        self, columns: StructType, for_appending: bool = False
    ) -> "CatalogTable":
        """Create an empty table if it does not exist."""
        if not self.exists():
            columns_ddl = ", ".join(
                f"{column.name} {column.dataType.simpleString()}" for column in columns
            )
            statement = (
                f"CREATE TABLE {self.name} ({columns_ddl}) USING {self.table_format}"
            )
            if self.commits_by_itself:
                self.spark.sql(statement)
            else:
                partition_clause = (
                    f"PARTITIONED BY ({COMMIT_PARTITION} bigint)"
                    if for_appending
                    else ""
                )
                self._write_and_point(
                    self.spark.createDataFrame([], columns).limit(0),
                    f"{statement} {partition_clause}",
                )
        return self

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. For plain file formats, the existing schema and format must match."""
        if self.commits_by_itself:
            df.writeTo(self.name).using(self.table_format).createOrReplace()
            return
        self.create(df.schema)
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        if (
            metadata["Provider"].lower() != self.table_format
            or self.read().dtypes != df.dtypes
        ):
            raise ValueError(
                f"{self.name} has other columns or another format; drop it first"
            )
        self._write_and_point(df, f"ALTER TABLE {self.name} SET")

    def add_commit(self, df: DataFrame, commit_id: int) -> None:
        """Append rows to a file-based table created with ``for_appending``. Idempotent per ``commit_id``."""
        self._write_and_point(
            df,
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION ({COMMIT_PARTITION}={commit_id})",
        )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by ``key``. A file-based table is rewritten in full, so it should be small."""
        merge_condition = expr(
            " AND ".join(f"changed.{name} <=> {self._table}.{name}" for name in key)
        )
        updates = df.alias("changed")
        if self.commits_by_itself:
            updates.mergeInto(
                self.name, merge_condition
            ).whenMatched().updateAll().whenNotMatched().insertAll().merge()
            return
        try:
            self.replace(
                self.read()
                .join(updates.persist(), merge_condition, "left_anti")
                .unionByName(updates)
                .hint("rebalance")
            )
        finally:
            updates.unpersist()

    def _write_and_point(self, df: DataFrame, statement: str) -> None:
        """Write ``df`` to a new directory under the schema location, then run ``statement`` with that ``LOCATION``."""
        path = f"{self.spark.catalog.getDatabase(self._schema).locationUri}/{self._table}-files/{uuid4().hex}"
        df.write.format(self.table_format).save(path)
        self.spark.sql(f"{statement} {_location_clause(path)}")
