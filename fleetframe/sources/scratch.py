"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Sequence
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fleetframe.sources.files import Location

SCRATCH_SETTING = "spark.checkpoint.dir"


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="fleetframe-")


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_SETTING} to a folder that all executors share"
        )
    return _create_local_temp_dir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory, which is configured by ``spark.checkpoint.dir``."""
    return f"{_scratch_root(spark).rstrip('/')}/fleetframe-{purpose}-{uuid4().hex}"


def materialise(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to scratch space and read it back, to snapshot its contents and truncate its lineage.

    The directory is only needed by this application and is deleted on exit.
    """
    spark = df.sparkSession
    scratch_dir = Location(spark, new_scratch_path(spark, purpose))
    df.write.partitionBy(*partition_by).parquet(scratch_dir.path, mode="errorifexists")
    scratch_dir.discard_at_exit()
    return spark.read.schema(df.schema).parquet(scratch_dir.path)
