"""Pack tokenised documents into fixed-length training sequences.

Placement follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm is online, so
each task packs its partition in a single pass without a shuffle.
"""

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetframe.llm.arrays import iter_text_blocks
from fleetframe.llm.documents import with_document_key
from fleetframe.llm.tokenization import ID_TYPE, broadcast_encoder

SEQUENCE_LENGTH = 1024
MAX_OPEN_WINDOWS = 8192

_SEQUENCES_PER_PARTITION = 1 << 32
_NUMBERS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _NUMBERS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Bin packer that keeps open window counts low and balanced across fill levels, so most pieces fit exactly."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_at_level = np.zeros(
            capacity + 1, np.int64
        )  # empty and full windows are not counted
        self._windows: list[list[list[Piece]]] = [[] for _ in range(capacity)]

    def best_level(self, length: int) -> int:
        """Return the highest fill level (0 for a new window) at which a piece minimises the sum of squared counts."""
        source_counts = self.open_at_level[: self.capacity - length + 1]
        target_counts = self.open_at_level[length:]
        cost_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * target_counts[:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any completed windows. Oversized documents are first split into full windows."""
        while len(piece.ids) > self.capacity:
            full_piece, piece = piece.cut(self.capacity)
            yield [full_piece]
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self.open_at_level[level] -= 1
        # Copy the slice so that a buffered piece does not keep its whole block of token ids in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self._windows[level].append(window)
            self.open_at_level[level] += 1

    def close(self, fill_gaps: bool) -> Iterator[list[Piece]]:
        """Flush all open windows. With ``fill_gaps``, the least full windows are split to fill the others."""
        pending = deque(window for windows in self._windows for window in windows)
        self._windows = [[] for _ in range(self.capacity)]
        self.open_at_level[:] = 0
        while pending:
            window = pending.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while fill_gaps and gap and pending:
                filler, remainder = pending[0].pop().cut(gap)
                window.append(filler)
                gap -= len(filler.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            yield window


def _build_piece_batch(
    windows: list[list[Piece]], first_sequence_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(windows, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_PIECE_SCHEMA)))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    fill_gaps: bool = True,
    max_open_windows: int = MAX_OPEN_WINDOWS,
) -> DataFrame:
    """Tokenise the documents, append ``eos_id`` to each, and pack the token ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``, ``sequence_id``
    (unique, not consecutive), ``offset`` within the sequence, and ``ids`` as little-endian unsigned 32-bit integers.

    Open windows are flushed at the end of a partition or when their count exceeds ``max_open_windows``. With
    ``fill_gaps``, each flush emits at most one partial window; without it, a document that fits in a sequence is never
    split. A null or empty text yields only ``eos_id``. Every row is packed, including duplicates and rows with a null
    id. Partitions are sorted first, so a retried task builds the same sequences.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def iter_completed_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[list[Piece]]]:
        packer = SumOfSquaresPacker(sequence_length)
        for block in iter_text_blocks(batches):
            ids, offsets = get_encoder().encode(block["text"], eos_id)
            documents = zip(
                block["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
            )
            yield [
                window
                for doc_id, tokens in documents
                for window in packer.add(Piece(doc_id, len(tokens), 0, tokens))
            ]
            if packer.open_at_level.sum() > max_open_windows:
                yield list(packer.close(fill_gaps))
        yield list(packer.close(fill_gaps))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        for windows in filter(None, iter_completed_windows(batches)):
            yield _build_piece_batch(windows, sequence_id)
            sequence_id += len(windows)

    sorted_df = (
        with_document_key(docs)
        .sortWithinPartitions("doc_id", "key.text_hash")
        .select("doc_id", "text")
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, per-piece ``offsets`` and ``doc_ids``, and ``ids``.

    Token ids are padded to ``sequence_length`` unless their count is a power of two, which can be batched as is.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(sequence_length)
        .cast("int")
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
        rpad(
            ids,
            padded_length * ID_TYPE.itemsize,
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
    )
