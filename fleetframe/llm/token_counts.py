"""Count tokens per document without encoding the full texts.

A document's token count is the sum, over its distinct pre-tokens, of frequency times number of subword pieces. Each
distinct pre-token in the corpus is tokenised only once to get its piece count.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    sequence,
)

from fleetframe.llm.arrays import (
    offsets_to_segment_ids,
    iter_text_blocks,
    to_utf8_buffers,
)
from fleetframe.llm.documents import with_document_key
from fleetframe.llm.joins import BROADCAST_LIMIT_BYTES
from fleetframe.llm.tokenization import Encoder, broadcast_encoder
from fleetframe.sources.scratch import materialise

_VOCABULARY_BLOCK_BYTES = 8 << 20
_ENTRY_OVERHEAD_BYTES = 32


def _count_pieces_per_pre_token(
    documents: DataFrame, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``pieces`` count and ``popularity``, a log-scale frequency bucket."""

    def count_pre_tokens_per_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _VOCABULARY_BLOCK_BYTES):
            pre_tokens, _ = get_encoder().pre_tokens(block["text"])
            counts = np.bincount(pre_tokens.indices.to_numpy())
            yield pa.record_batch(
                {"pre_token": pre_tokens.dictionary.cast(pa.binary()), "uses": counts}
            )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece_counts = map(len, get_encoder().piece_ids(batch["pre_token"]))
            yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))

    block_counts = documents.select("text").mapInArrow(
        count_pre_tokens_per_block, "pre_token binary, uses long"
    )
    vocabulary = block_counts.groupBy("pre_token").agg(
        floor(2 * log2(F.sum("uses"))).alias("popularity")
    )
    return vocabulary.mapInArrow(
        count_pieces, "pre_token binary, popularity long, pieces long"
    )


def _count_pre_token_frequencies(
    documents: DataFrame, get_encoder: Callable[[], Encoder]
) -> DataFrame:
    """Return the ``frequency`` of each ``pre_token`` per document, plus one row per document with its ``n_bytes``."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            pre_tokens, offsets = get_encoder().pre_tokens(block["text"])
            pairs, frequency = np.unique(
                offsets_to_segment_ids(offsets) << 32 | pre_tokens.indices.to_numpy(),
                return_counts=True,
            )
            doc_keys = pa.table(block.select(["doc_id", "text_hash"]))
            pre_token = pre_tokens.dictionary.cast(pa.binary()).take(pairs & 0xFFFFFFFF)
            frequency_rows = doc_keys.take(pairs >> 32).append_column(
                "pre_token", pre_token
            )
            frequency_rows = frequency_rows.append_column("frequency", [frequency])
            size_rows = doc_keys.append_column(
                "n_bytes", [np.diff(to_utf8_buffers(block["text"])[1])]
            )
            yield from pa.concat_tables(
                [frequency_rows, size_rows], promote_options="default"
            ).to_batches()

    schema = (
        "doc_id long, text_hash long, pre_token binary, frequency long, n_bytes long"
    )
    return documents.select("key.*", "text").mapInArrow(count_frequencies, schema)


def _find_broadcast_cutoff(piece_counts: DataFrame, limit_bytes: int) -> int:
    """Return the lowest popularity such that all entries at or above it fit within ``limit_bytes``."""
    size = F.sum(octet_length("pre_token") + _ENTRY_OVERHEAD_BYTES)
    for popularity, bucket_bytes in sorted(
        piece_counts.groupBy("popularity").agg(size).collect(), reverse=True
    ):
        limit_bytes -= bucket_bytes
        if limit_bytes < 0:
            return popularity + 1
    return 0


def count_tokens(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Return each input row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, excluding BOS and EOS tokens.

    The most frequent pre-tokens, up to ``broadcast_bytes``, use a broadcast join. Only the rest are shuffled, and
    because they are rare they cannot skew that join. Null and empty texts count as 0 bytes and 0 tokens. Duplicate
    rows and rows with a duplicate or null id are each counted separately.
    """
    documents = with_document_key(docs)
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    piece_counts = materialise(
        _count_pieces_per_pre_token(documents, get_encoder), "piece-counts"
    )
    is_common = col("popularity") >= _find_broadcast_cutoff(
        piece_counts, broadcast_bytes
    )
    common_lookup = broadcast(
        piece_counts.filter(is_common).select("pre_token", "pieces")
    )
    rare_lookup = (
        piece_counts.filter(~is_common)
        .selectExpr("pre_token AS rare", "0L AS salt", "pieces")
        .hint("merge")
    )

    # A document's common pre-tokens aggregate into one row with a null ``rare`` key. Salt those rows to avoid skew.
    partial_sums = (
        _count_pre_token_frequencies(documents, get_encoder)
        .join(common_lookup, "pre_token", "left")
        .groupBy(
            "doc_id", "text_hash", expr("IF(pieces IS NULL, pre_token, NULL) AS rare")
        )
        .agg(
            expr("sum(frequency * coalesce(pieces, 1)) AS weight"),
            F.max("n_bytes").alias("n_bytes"),
            count("n_bytes").alias("copies"),
        )
        .withColumn("salt", expr("IF(rare IS NULL, xxhash64(doc_id, text_hash), 0L)"))
    )
    totals = (
        partial_sums.join(rare_lookup, ["rare", "salt"], "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            expr(
                "coalesce(sum(weight * coalesce(pieces, 1)), 0) DIV sum(copies) AS n_tokens"
            ),
            F.max("n_bytes").alias("n_bytes"),
            F.sum("copies").alias("copies"),
        )
    )
    return totals.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "doc_id", "n_bytes", "n_tokens"
    )
