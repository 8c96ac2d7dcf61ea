"""Vectorised tokenisation and shingle hashing for batches of texts, without a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetframe.llm.arrays import (
    GOLDEN_RATIO,
    from_utf8_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    translate,
    to_utf8_buffers,
)


def _build_case_folding_table(word_characters: str) -> bytes:
    """Build a byte table that maps A-Z to a-z and non-word ASCII to 0. Non-ASCII bytes count as word characters."""
    ascii_table = (
        ord(chr(byte).lower()) if chr(byte) in word_characters else 0
        for byte in range(128)
    )
    return bytes([*ascii_table, *range(128, 256)])


LETTERS = _build_case_folding_table(string.ascii_letters)
LETTERS_AND_DIGITS = _build_case_folding_table(string.ascii_letters + string.digits)


class Words(NamedTuple):
    """Tokenised texts. Word i is ``data[bounds[i]:bounds[i + 1]]``, and text j starts at word ``offsets[j]``."""

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def strings(self) -> pa.Array:
        return from_utf8_buffers(self.data, self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by mixing and summing its eight-byte chunks."""
        lengths = np.diff(self.bounds)
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        excess_bits = (
            np.maximum(8 + chunk_offsets - np.repeat(lengths, chunk_counts), 0) << 3
        )
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = uint64_view[
            np.repeat(self.bounds[:-1], chunk_counts) + chunk_offsets
        ] << excess_bits.view(np.uint64)
        prefix_sums = np.cumsum(
            mix64(chunks + GOLDEN_RATIO * chunk_offsets.view(np.uint64))
        )
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))


def split_words(texts: pa.Array, alphabet: bytes = LETTERS_AND_DIGITS) -> Words:
    """Tokenise each text into runs of ``alphabet`` characters, lower-casing A-Z."""
    data, text_starts = to_utf8_buffers(texts)
    case_folded = translate(data, alphabet)
    is_word_byte = case_folded != 0
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[text_starts] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    ends = np.flatnonzero(is_word_byte & is_boundary[1:]) + 1
    return Words(
        case_folded[is_word_byte],
        lengths_to_offsets(ends - starts),
        np.searchsorted(starts, text_starts),
    )


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``shingle_size``-word shingles, in order, and the per-text offsets."""
    padded = np.concatenate((word_hashes, np.zeros(shingle_size, np.uint64)))
    shingle_hashes = np.zeros(len(word_hashes), np.uint64)
    for position in range(shingle_size):
        shingle_hashes *= GOLDEN_RATIO
        shingle_hashes += padded[position : position + len(shingle_hashes)]
    shingle_counts = np.maximum(np.diff(offsets) - shingle_size + 1, 0)
    return mix64(
        shingle_hashes[concat_ranges(offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)
