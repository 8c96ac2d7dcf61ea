"""Versioned Parquet tables with atomic overwrite, append and upsert.

::

    <table>/version=2/_table.json    schema, key and partition columns
    <table>/version=2/commit=7/      rows written by commit 7
    <table>/version=2/commit=8/

Spark writes to a hidden staging directory that is then renamed, so each write is atomic. An
overwrite creates a new version, and readers use the highest one. An upsert writes only the changed
rows, and readers select the latest row per key (merge-on-read). Files are never deleted, so queries
still reading an old version keep working; retention is left to the storage lifecycle policy.
Concurrent writers to the same table are not supported.
"""

import json
import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from fleetframe.sources.files import Location

COMMIT = "commit"
MAX_LISTED_DATES = 1_000  # above this many dates, fall back to a full table scan

_VERSION = "version"
_LAYOUT_FILE = "_table.json"
_SINK_LOG = "_spark_metadata"

logger = logging.getLogger(__name__)


class MissingTableError(FileNotFoundError):
    """Raised when a required table or source does not exist."""


@dataclass(frozen=True)
class Layout:
    """Table metadata: schema, key, partitioning and file format.

    If ``key`` is set, a row supersedes rows with the same key from earlier commits, and the key
    must determine the partition columns. ``base_commit`` represents all commits up to that ID,
    which an overwrite or compaction has merged into one.
    """

    schema: StructType
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    base_commit: int | None = None

    @classmethod
    def of(
        cls,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> "Layout":
        """Build a layout from a query's schema, dropping nullability constraints and watermark metadata."""
        normalized_schema = StructType(
            [StructField(column.name, column.dataType) for column in schema]
        )
        return cls(normalized_schema, key, partition_by)

    @classmethod
    def load(cls, directory: Location) -> "Layout":
        metadata = json.loads((directory / _LAYOUT_FILE).read_text())
        return cls(**{**metadata, "schema": StructType.fromJson(metadata["schema"])})

    def save(self, directory: Location) -> None:
        directory.publish_text(
            _LAYOUT_FILE, json.dumps({**vars(self), "schema": self.schema.jsonValue()})
        )

    def write(self, df: DataFrame, directory: Location) -> None:
        df.selectExpr(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
            directory.path
        )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer can recognize as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _schema_with_commit(layout: Layout) -> StructType:
    return StructType([*layout.schema, StructField(COMMIT, LongType())])


def _load(
    reader: DataFrameReader | DataStreamReader, version_dir: Location, source: Location
) -> DataFrame:
    schema = _schema_with_commit(Layout.load(version_dir))
    return (
        reader.schema(schema)
        .option("basePath", version_dir.path)
        .parquet(source.path)
        .selectExpr(*schema.names)
    )


def _read_version(version_dir: Location, dates: Collection[str] | None) -> DataFrame:
    spark = version_dir.spark
    if dates is None:
        return _load(spark.read, version_dir, version_dir)
    layout = Layout.load(version_dir)
    (partition_col,) = layout.partition_by
    pattern = version_dir / f"{COMMIT}=*/{partition_col}={{{','.join(dates)}}}"
    return (
        _load(spark.read, version_dir, pattern)
        if pattern.has_matches()
        else empty_dataframe(spark, _schema_with_commit(layout))
    )


def _latest_per_key(history_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the latest row for each key.

    Keys are unique within a commit, so every ``max_by`` picks the same row. Aggregating each column
    separately allows column pruning.
    """
    key_cols = [
        name
        for name in layout.schema.names
        if name in (*layout.key, *layout.partition_by)
    ]
    agg_exprs = (
        expr(f"max_by({name}, {COMMIT}) AS {name}")
        for name in layout.schema.names
        if name not in key_cols
    )
    return history_df.groupBy(*key_cols).agg(F.max(COMMIT), *agg_exprs)


class Table:
    """A versioned table written by batch jobs and ``foreachBatch`` handlers."""

    def __init__(self, location: Location):
        self.location = location

    def exists(self) -> bool:
        return bool(self.location.numbered(_VERSION))

    def create(
        self,
        schema: StructType,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish_version(Layout.of(schema, key, partition_by))
        return self

    def replace(
        self, df: DataFrame, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> "Table":
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        layout = Layout.of(df.schema, key, partition_by)
        self._publish_version(layout, partial(layout.write, df))
        return self

    def replace_with_files(self, source_dir: Location, schema: StructType) -> "Table":
        """Overwrite the table by moving ``source_dir`` into it. A missing directory yields an empty table."""
        self._publish_version(
            Layout.of(schema), source_dir.publish_as if source_dir.exists() else None
        )
        return self

    def commit(self, df: DataFrame, commit_id: int) -> bool:
        """Append ``df``, or upsert it if the table has a key. Upserts require one row per key.

        Commit IDs determine upsert order. Replaying an already committed ID writes nothing and returns False.
        """
        if self.has_seen(commit_id):
            logger.info("%s already has commit %d", self.location.path, commit_id)
            return False
        version_dir = self.folder()
        staging_dir = self.location.hidden_child()
        Layout.load(version_dir).write(df, staging_dir)
        staging_dir.publish_as(version_dir / f"{COMMIT}={commit_id}")
        logger.info("wrote commit %d of %s", commit_id, version_dir.path)
        return True

    def compact(self) -> None:
        """Merge all commits into one, rebalancing file sizes and dropping superseded rows."""
        layout = self.layout()
        self.replace(
            self.read().hint("rebalance", *layout.partition_by),
            layout.key,
            layout.partition_by,
        )

    def layout(self) -> Layout:
        return Layout.load(self.folder())

    def commits(self) -> list[int]:
        return self.folder().numbered(COMMIT) if self.exists() else []

    def last_commit(self) -> int | None:
        return max(self.commits(), default=None)

    def has_seen(self, commit_id: int) -> bool:
        """Check whether ``commit_id`` is already committed, without listing other commits."""
        if not self.exists():
            return False
        version_dir = self.folder()
        base_id = Layout.load(version_dir).base_commit
        return (base_id is not None and commit_id <= base_id) or (
            version_dir / f"{COMMIT}={commit_id}"
        ).exists()

    def has_doubled(self) -> bool:
        """Return True if the table is at least twice the size of its base commit, or has no base commit."""
        version_dir = self.folder()
        base_id = Layout.load(version_dir).base_commit
        return (
            base_id is None
            or version_dir.size() >= 2 * (version_dir / f"{COMMIT}={base_id}").size()
        )

    def version(self) -> int:
        """Return the current version number, which starts at 0 and increments on each overwrite."""
        versions = self.location.numbered(_VERSION)
        if not versions:
            raise MissingTableError(f"there is no table at {self.location.path}")
        return versions[-1]

    def folder(self) -> Location:
        """Return the current version's directory. For a keyed table, its files include superseded rows."""
        return self.location / f"{_VERSION}={self.version()}"

    def superseded_folders(self) -> list[str]:
        """Return the paths of earlier versions, which new readers no longer use."""
        return [
            (self.location / f"{_VERSION}={version}").path
            for version in self.location.numbered(_VERSION)[:-1]
        ]

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``dates``. Filters on key columns are pushed down."""
        # Resolve the version once, since a concurrent compaction may publish a new one.
        version_dir = self.folder()
        layout = Layout.load(version_dir)
        df = _read_version(version_dir, dates)
        if layout.key and len(version_dir.numbered(COMMIT)) > 1:
            df = _latest_per_key(df, layout)
        return df.selectExpr(*layout.schema.names)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the given keys, filtering by key before deduplicating."""
        version_dir = self.folder()
        layout = Layout.load(version_dir)
        matched_df = _read_version(version_dir, None).join(
            keys_df, list(layout.key), "left_semi"
        )
        return _latest_per_key(matched_df, layout).selectExpr(*layout.schema.names)

    def history(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read all stored rows with their commit IDs, including superseded rows.

        ``dates`` are partition values as strings. Other partitions are pruned before file listing.
        """
        return _read_version(self.folder(), dates)

    def read_commit(self, commit_id: int) -> DataFrame:
        """Read a single commit without listing the files of other commits."""
        version_dir = self.folder()
        return _load(
            version_dir.spark.read, version_dir, version_dir / f"{COMMIT}={commit_id}"
        ).drop(COMMIT)

    def follow(self, **options: str) -> DataFrame:
        """Read the current version as a stream, starting from its first commit."""
        version_dir = self.folder()
        return _load(
            version_dir.spark.readStream.options(**options), version_dir, version_dir
        ).drop(COMMIT)

    def _publish_version(
        self, layout: Layout, write_data: Callable[[Location], None] | None = None
    ) -> None:
        staging_dir = self.location.hidden_child()
        version_dir = self.location.next_numbered(_VERSION)
        # Preserve the last commit ID so streams can detect replayed batches after a compaction.
        base_id = max(self.commits(), default=-1) if write_data else None
        replace(layout, base_commit=base_id).save(staging_dir)
        if write_data:
            write_data(staging_dir / f"{COMMIT}={base_id}")
        staging_dir.publish_as(version_dir)
        logger.info("wrote %s", version_dir.path)


class SinkTable:
    """An append-only table written by Spark's streaming file sink, which keeps its own log of committed files.

    The stored layout allows batch and streaming reads before any rows have been written.
    """

    def __init__(self, location: Location):
        self.location = location

    def exists(self) -> bool:
        return (self.location / _LAYOUT_FILE).exists()

    def has_commits(self) -> bool:
        return bool((self.location / _SINK_LOG).names())

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> "SinkTable":
        """Create an empty table if it does not exist."""
        if not self.exists():
            replace(
                Layout.of(schema, partition_by=partition_by), file_format=file_format
            ).save(self.location)
        return self

    def layout(self) -> Layout:
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.location.path}")
        return Layout.load(self.location)

    def read(self) -> DataFrame:
        return self._load(self.location.spark.read)

    def follow(self, **options: str) -> DataFrame:
        """Read the committed rows as a stream, starting from the beginning."""
        return self._load(self.location.spark.readStream.options(**options))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        layout = self.layout()
        df = (
            reader.schema(layout.schema)
            .format(layout.file_format)
            .load(self.location.path)
        )
        return df.selectExpr(*layout.schema.names)
