"""Removing lines that many documents share, such as menus and licence notes, with built-in functions only."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    isnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
)

from fleetframe.llm.documents import with_document_key
from fleetframe.llm.joins import broadcast_if_small, with_group_aggregates
from fleetframe.sources.scratch import materialise

MIN_DOCUMENTS = 3
MIN_LENGTH = 20


def _lower_ascii(text: Column) -> Column:
    """``lower`` is many times faster than ``translate``, but would also change letters beyond A-Z."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _find_positions_to_drop(
    documents: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """The ``dropped`` line positions of each document that loses any. Only hashes are shuffled, never lines."""
    lines = documents.select(
        "key", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(string.whitespace))).filter(
        length("line") >= min_length
    )
    line_hash = unhex(md5(_lower_ascii(col("line"))))
    hashed = materialise(
        stripped.select("key", "position", line_hash.alias("line_hash")), "line-hashes"
    )
    repeated = with_group_aggregates(
        hashed,
        "line_hash",
        "key",
        having=f"holders >= {min_documents}",
        holders=count_distinct(struct("key.doc_id")),
        keeper=F.max("key.doc_id"),
    )
    return (
        repeated.filter("NOT key.doc_id <=> keeper")
        .groupBy("key")
        .agg(collect_set("position").alias("dropped"))
    )


def deduplicate_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Drop the lines that ``min_documents`` or more documents hold from all but the one with the largest id.

    Texts are split at line feeds. Lines are compared by a 128-bit hash, without ASCII white space at their ends and
    with A-Z lower-cased; those that are then shorter than ``min_length`` code points always stay.

    Returns for each input row ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped`` and the input ``row``.
    A null or empty text is one empty line, and a text that loses all its lines becomes empty. Rows that share a
    ``doc_id`` count as one document, and null is an id below all others.
    """
    documents = with_document_key(docs)
    drops = broadcast_if_small(
        _find_positions_to_drop(documents, min_documents, min_length), "dropped-lines"
    )
    marked = documents.join(drops, "key", "left").withColumn(
        "lines", split("text", "\n")
    )
    staying = array_except(sequence(lit(0), array_size("lines") - 1), "dropped")
    reassembled = array_join(
        transform(staying, lambda position: col("lines")[position]), "\n"
    )
    return marked.select(
        "doc_id",
        when(isnull("dropped"), col("text")).otherwise(reassembled).alias("text"),
        array_size("lines").cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
        "row",
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """All rows and columns of ``docs``. Rows that lose lines get their new ``text`` and, if there, ``n_chars``."""
    shortened = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        shortened = shortened.withField("n_chars", length("text"))
    row = when(col("n_dropped") > 0, shortened).otherwise(col("row"))
    return deduplicate_lines(docs, min_documents, min_length).select(inline(array(row)))
