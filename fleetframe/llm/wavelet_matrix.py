"""Encode one shard of token ids as bit planes (Claude et al., "The wavelet matrix", 2015).

Each plane holds one bit of every token's code, after a stable sort of the tokens by the previous plane. Codes are
frequency ranks within the shard, which minimises the number of planes and makes the high-order ones compress well.
"""

from functools import cached_property

import numpy as np

from fleetframe.llm.arrays import lengths_to_offsets


class BitPlane:
    """A bit vector with rank and select. Its rank directory is computed lazily and is not persisted."""

    def __init__(self, packed: bytes, length: int):
        self.packed, self.length = packed, length
        self._words = np.frombuffer(packed, "<u8")

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        n_words = len(bits) // 64 + 1
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(8 * n_words, b"\0"),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        return np.unpackbits(
            self._words.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    @cached_property
    def _ones_before_word(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self._words))

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before_word[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(np.int64)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before_word[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of ``bit`` for each zero-based n in ``ranks``."""
        word_ranks = (
            self._ones_before_word
            if bit
            else 64 * np.arange(len(self._words) + 1) - self._ones_before_word
        )
        word_indices = np.searchsorted(word_ranks, ranks, side="right") - 1
        is_match = (
            np.unpackbits(
                self._words[word_indices].view(np.uint8), bitorder="little"
            ).reshape(-1, 64)
            == bit
        )
        exceeds_rank = (
            is_match.cumsum(axis=1, dtype=np.uint8)
            > (ranks - word_ranks[word_indices])[:, None]
        )
        return 64 * word_indices + exceeds_rank.argmax(axis=1)

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletMatrix:
    def __init__(self, alphabet: np.ndarray, planes: list[BitPlane]):
        """``alphabet`` maps each code to its token id, and ``planes`` are ordered most significant bit first."""
        self.alphabet = alphabet
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty array of token ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range(max((len(alphabet) - 1).bit_length(), 1))):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate((codes.compress(~bits), codes.compress(bits)))
        return cls(alphabet.astype(ids.dtype), planes)

    def decode(self) -> np.ndarray:
        """Return all token ids in order. Inverting each plane's sort is much cheaper than accessing every position."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            unsorted = np.empty_like(codes)
            unsorted[np.flatnonzero(~bits)] = codes[: plane.zeros]
            unsorted[np.flatnonzero(bits)] = codes[plane.zeros :] | (1 << shift)
            codes = unsorted
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.get(positions)
            codes = codes << 1 | bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def _code_and_run(self, token_id: int, start: int, end: int) -> tuple[int, range]:
        """Return a token's code and the range that its occurrences in ``[start, end)`` map to after the last plane."""
        codes = np.flatnonzero(self.alphabet == token_id)
        if not len(codes):
            return 0, range(0)
        code = int(codes[0])
        bounds = np.clip([start, end], 0, self.length)
        for shift, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.descend(bounds, code >> shift & 1)
        return code, range(*bounds)

    def count(self, token_id: int, start: int, end: int) -> int:
        """Count the token's occurrences in ``[start, end)``. Bounds outside the shard are clipped."""
        return len(self._code_and_run(token_id, start, end)[1])

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the token's positions in ascending order."""
        code, run = self._code_and_run(token_id, 0, self.length)
        positions = np.arange(run.start, run.stop)
        for shift, plane in enumerate(reversed(self.planes)):
            bit = code >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
