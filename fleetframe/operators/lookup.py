"""Skew-safe joins to a lookup table of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024
NUM_SALTS = 128


def _byte_size_sql(column: StructField) -> str:
    if isinstance(column.dataType, StringType | BinaryType):
        return f"16 + coalesce(octet_length({column.name}), 0)"
    if isinstance(column.dataType, ArrayType):
        return f"24 + 8 * coalesce(array_size({column.name}), 0)"
    return "8"


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of string, binary, numeric and numeric array columns."""
    row_size_sql = " + ".join(["8L", *map(_byte_size_sql, df.schema)])
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[0]


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | list[str],
    how: str = "inner",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Perform an inner or left join without sending all rows of a hot key to one task.

    The lookup table is broadcast if its estimated size is within ``limit_bytes``. Otherwise the join key
    is salted, and each lookup row is replicated only for the salts that its key uses.
    """
    if estimate_size_bytes(lookup_df) <= limit_bytes:
        return df.join(broadcast(lookup_df), join_key, how)
    salted_key = (
        [join_key, "_salt"] if isinstance(join_key, str) else [*join_key, "_salt"]
    )
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), NUM_SALTS))
    salted_lookup_df = (
        salted_df.select(*salted_key).distinct().join(lookup_df.hint("merge"), join_key)
    )
    return salted_df.join(salted_lookup_df.hint("merge"), salted_key, how).drop("_salt")
