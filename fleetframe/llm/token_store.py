"""An on-disk tokenised corpus that supports reads, counts and searches without a separate index.

``<path>/shards`` has one zstd-compressed Parquet file per shard, with a single row holding a wavelet matrix and its
document boundaries. Each write task numbers its tokens from 0; ``<path>/parts`` records each partition's start
position in the corpus and is written last. Spark commits all files, so a lost executor leaves no partial shard.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from fleetframe.llm.arrays import (
    from_utf8_buffers,
    lengths_to_offsets,
    iter_text_blocks,
)
from fleetframe.llm.documents import with_document_key
from fleetframe.llm.tokenization import ID_TYPE, broadcast_encoder
from fleetframe.llm.wavelet_matrix import BitPlane, WaveletMatrix
from fleetframe.operators.lookup import skew_safe_join
from fleetframe.operators.ordering import range_partition_and_sort

SHARD_TOKENS = 1 << 21

_UNBOUNDED_END = (1 << 63) - 1
_SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_tokens": pa.list_(pa.int64()),
        "alphabet": pa.binary(),
        "planes": pa.list_(pa.binary()),
    }
)
_SHARD_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
}


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> "_Shard":
        planes = [
            BitPlane(packed, row["n_tokens"].as_py())
            for packed in row["planes"].as_py()
        ]
        matrix = WaveletMatrix(np.frombuffer(row["alphabet"].as_py(), ID_TYPE), planes)
        return cls(
            row["start"].as_py(),
            row["doc_ids"].values,
            lengths_to_offsets(row["doc_tokens"].values.to_numpy()),
            matrix,
        )

    def locate(self, positions: np.ndarray) -> dict:
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        offsets = positions - self.doc_offsets[doc_indices]
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": offsets,
        }


def _build_shard_row(
    start_in_part: int, doc_ids: list[int | None], encoded_docs: list[np.ndarray]
) -> pa.RecordBatch:
    matrix = WaveletMatrix.of(np.concatenate(encoded_docs))
    row = {
        "part": TaskContext.get().partitionId(),
        "start_in_part": start_in_part,
        "n_tokens": matrix.length,
        "doc_ids": doc_ids,
        "doc_tokens": list(map(len, encoded_docs)),
        "alphabet": matrix.alphabet.tobytes(),
        "planes": [plane.packed for plane in matrix.planes],
    }
    return pa.RecordBatch.from_pylist([row], _SHARD_SCHEMA)


class TokenStore:
    """An on-disk token store. ``position`` is a zero-based token index in the corpus, ``offset`` in a document."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenise the documents, append ``end_id`` to each, and write them to a new directory sorted by ``doc_id``.

        A shard is flushed after the document that brings it to ``shard_tokens``, so documents never span shards. A
        null or empty text is stored as just ``end_id``. Every row is stored, including duplicates. Null ids sort
        first, and rows with the same id are ordered by text hash.
        """
        store = cls(docs.sparkSession, path)
        get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = 0
            n_tokens = 0
            doc_ids = []
            encoded_docs = []
            for block in iter_text_blocks(batches):
                ids, offsets = get_encoder().encode(block["text"], end_id)
                for doc_id, token_ids in zip(
                    block["doc_id"].to_pylist(),
                    np.split(ids, offsets[1:-1]),
                    strict=True,
                ):
                    doc_ids.append(doc_id)
                    encoded_docs.append(token_ids)
                    n_tokens += len(token_ids)
                    if n_tokens >= shard_tokens:
                        yield _build_shard_row(start, doc_ids, encoded_docs)
                        start = start + n_tokens
                        n_tokens = 0
                        doc_ids = []
                        encoded_docs = []
            if encoded_docs:
                yield _build_shard_row(start, doc_ids, encoded_docs)

        sorted_docs = range_partition_and_sort(
            with_document_key(docs).select("key.*", "text"), "doc_id", "text_hash"
        )
        shards = sorted_docs.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA))
        shards.write.options(**_SHARD_WRITE_OPTIONS).parquet(f"{store.path}/shards")
        # The unpartitioned window is safe because there is only one row per write task.
        part_sizes = (
            store._stored_shards().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        part_start = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes.select("part", part_start.alias("part_start")).write.parquet(
            f"{store.path}/parts"
        )
        return store

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(
            f"{self.path}/shards"
        )

    def _shards_between(self, start: int, end: int) -> DataFrame:
        """Return the shards that overlap ``[start, end)``, each with its corpus position in a ``start`` column."""
        parts = self.spark.read.schema("part int, part_start long").parquet(
            f"{self.path}/parts"
        )
        shards = self._stored_shards()
        if start > 0 or end < _UNBOUNDED_END:
            # Filter on a stored column for predicate pushdown, so only the footers of other parts' files are read.
            first_part, last_part = parts.selectExpr(
                f"max(IF(part_start <= {start}, part, 0))",
                f"max(IF(part_start < {end}, part, -1))",
            ).first()
            shards = shards.where(col("part").between(first_part, last_part))
        with_start = skew_safe_join(shards, parts, "part").withColumn(
            "start", expr("part_start + start_in_part")
        )
        return with_start.where(f"start < {end} AND start + n_tokens > {start}")

    def _ask_shards(
        self,
        query: Callable[[_Shard], dict],
        schema: str,
        start: int = 0,
        end: int = _UNBOUNDED_END,
    ) -> DataFrame:
        """Run ``query`` on every shard that overlaps ``[start, end)`` and return the combined results."""

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield pa.record_batch(query(_Shard.of(row)))

        return self._shards_between(start, end).mapInArrow(query_shards, schema)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_documents(shard: _Shard) -> dict:
            offsets = shard.doc_offsets
            ids = from_utf8_buffers(
                shard.matrix.decode().view(np.uint8), offsets * ID_TYPE.itemsize
            ).cast(pa.binary())
            starts = shard.start + offsets[:-1]
            return {
                "doc_id": shard.doc_ids,
                "start": starts,
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }

        return self._ask_shards(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return ``position``, ``doc_id``, ``offset`` and ``token_id`` for each position in ``[start, end)``."""

        def read_tokens(shard: _Shard) -> dict:
            positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.matrix.length)
            )
            return {
                **shard.locate(positions),
                "token_id": shard.matrix.access(positions).astype(np.int64),
            }

        return self._ask_shards(
            read_tokens,
            "position long, doc_id long, offset long, token_id long",
            start,
            end,
        )

    def counts(
        self, token_ids: Sequence[int], start: int = 0, end: int = _UNBOUNDED_END
    ) -> DataFrame:
        """Return ``token_id`` and ``occurrences`` for each of the given tokens that occurs in ``[start, end)``."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_in_shard(shard: _Shard) -> dict:
            counts = [
                shard.matrix.count(token_id, start - shard.start, end - shard.start)
                for token_id in unique_ids
            ]
            return {"token_id": unique_ids, "occurrences": np.array(counts, np.int64)}

        shard_counts = self._ask_shards(
            count_in_shard, "token_id long, occurrences long", start, end
        ).where("occurrences > 0")
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``offset`` for every occurrence of a token."""
        return self._ask_shards(
            lambda shard: shard.locate(shard.matrix.occurrences(token_id)),
            "position long, doc_id long, offset long",
        )
