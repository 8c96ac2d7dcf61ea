"""Common input schema for document operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, a non-null ``text``, a join ``key``, and the original ``row`` as a struct.

    The key is never null, distinguishes different texts with the same id, and is deterministic across task retries.
    Nesting the input columns in ``row`` avoids name collisions with operator columns; they are pruned if it is unused.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text = coalesce(col("text").cast("string"), lit(""))
    key = struct(doc_id, xxhash64(text).alias("text_hash"))
    return docs.select(
        doc_id, text.alias("text"), key.alias("key"), struct("*").alias("row")
    )
