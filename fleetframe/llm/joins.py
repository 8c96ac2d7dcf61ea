"""Join helpers for skewed keys and inputs of unknown size.

Each key's rows are distributed over 64 salts. The other side is replicated only for the salts that the key uses, so
rare keys add no overhead. Both sides are reshuffled, which lets adaptive query execution split a salt further.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fleetframe.sources.scratch import materialise

BROADCAST_LIMIT_BYTES = 16 << 20

_NUM_SALTS = 64  # one per bit of a long bitmask


def _salt(salt_by: str) -> Column:
    return pmod(xxhash64(salt_by), lit(_NUM_SALTS)).cast("int")


def aggregate_by_key(
    df: DataFrame, key: str | list[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Return one row per key with the named aggregates and the ``salts`` bitmask that ``join_aggregates`` needs."""
    salt_mask = bit_or(call_function("shiftleft", lit(1).cast("long"), _salt(salt_by)))
    return df.groupBy(key).agg(
        salt_mask.alias("salts"),
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner-join ``df`` with its ``aggregate_by_key`` result, which may have been filtered or enriched."""
    used_salts = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: bit_get("salts", salt) == 1
    )
    replicated = aggregates.withColumn("salt", explode(used_salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(replicated.hint("merge"), [key, "salt"])
        .drop("salt")
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates and keep the keys that satisfy ``having``. A skew-safe alternative to a window by key."""
    return join_aggregates(
        df,
        aggregate_by_key(df, key, salt_by, **aggregates).filter(having),
        key,
        salt_by,
    )


def salted_join(df: DataFrame, lookup: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner-join ``df``, which may be skewed on ``key``, with a lookup table that has few rows per key."""
    return join_aggregates(
        df, aggregate_by_key(df, key, salt_by).join(lookup, key), key, salt_by
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    zero = lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return 16 + coalesce(octet_length(value), zero)
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value,
            zero,
            lambda acc, item: acc + _estimate_size_bytes(item, data_type.elementType),
        )
        return 24 + coalesce(element_bytes, zero)
    return 8 + zero


def materialise_compactly(df: DataFrame, label: str) -> DataFrame:
    """``materialise`` with one file per core, for results that are small relative to the shuffle that produced them.

    One file per shuffle partition would produce tiny files that cost more to create and list than repartitioning does.
    """
    return materialise(
        df.repartition(df.sparkSession.sparkContext.defaultParallelism), label
    )


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` and hint a broadcast join up to an estimated ``BROADCAST_LIMIT_BYTES``, else sort-merge."""
    df = materialise_compactly(df, label)
    size_bytes = (
        df.select(F.sum(_estimate_size_bytes(struct(*df.columns), df.schema))).first()[
            0
        ]
        or 0
    )
    return df.hint("broadcast" if size_bytes <= BROADCAST_LIMIT_BYTES else "merge")
