"""Queries that run the LLM operators on the tables in a data directory, reducing large outputs to hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    sha2,
    sort_array,
    transform,
)

from fleetframe.llm.chat import render_perspectives
from fleetframe.llm.decontamination import find_contamination
from fleetframe.llm.embedding_duplicates import find_embedding_duplicates
from fleetframe.llm.language_id import identify_languages, train_language_model
from fleetframe.llm.line_dedup import deduplicate_lines
from fleetframe.llm.near_duplicates import find_near_duplicates
from fleetframe.llm.packing import pack_documents
from fleetframe.llm.secret_scan import find_secrets
from fleetframe.llm.token_counts import count_tokens
from fleetframe.llm.token_store import TokenStore
from fleetframe.llm.tokenization import resolve_tokenizer_path
from fleetframe.sources.files import Location
from fleetframe.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
STORE_END_ID = 2
TOKEN_LIMIT = 2048
BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% split flagged ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def pieces_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, returning one row per piece."""
    return pieces_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, plus counts and a hash for the three base kinds."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            array_size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_findings(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each document's position, length and checksum.

    Without ``output_dir``, the store is written to scratch space and deleted when the application exits.
    """
    docs = read_table(spark, data_dir, "documents")
    path = output_dir or new_scratch_path(spark, "token-store")
    store = TokenStore.write(
        docs, path, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), STORE_END_ID
    )
    if not output_dir:
        Location(spark, path).discard_at_exit()
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, with a hash of the deduplicated text."""
    deduplicated = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the ids of the matched items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))
