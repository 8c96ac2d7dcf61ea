"""Weighted set signatures, based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018).

Weights are discretised to integer units. Each unit of an element's weight has its own Poisson process with rate 1.
Its points are assigned to random signature slots, and each slot keeps the earliest point. The probability that two
bags collide in a slot therefore equals their weighted Jaccard similarity, independently of the other slots.

Processes are expanded lazily: one process represents a range of units and is bisected only while its first point
arrives early enough to affect the signature. Each bag costs one draw per element plus about ``slots * log(slots)``
points, regardless of its weights. Every draw is a hash of the element and range, so points are consistent across bags.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fleetframe.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from fleetframe.llm.words import hash_shingles, split_words

# RNG counters for each process's draws. Each point uses two counters, starting at _POINTS.
_FIRST_WAIT, _HEIR, _POINTS = 1, 2, 3


class Bags(NamedTuple):
    """A batch of multisets: distinct 64-bit ``elements``, positive integer ``weights`` and per-bag ``offsets``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return segment_sums(self.weights, self.offsets)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one hash per unit of weight, and per-bag offsets. The hash sets preserve the multisets' overlap."""
        unit_idx = concat_ranges(0, self.weights).view(np.uint64)
        return np.repeat(
            self.elements, self.weights
        ) + GOLDEN_RATIO * unit_idx, lengths_to_offsets(self.sizes())


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Build a count-weighted bag of ``width``-word shingles per text. Texts with fewer words, if any, yield one."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    pad_lengths = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded_hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], pad_lengths), 0
    )
    shingles, offsets = hash_shingles(
        padded_hashes, lengths_to_offsets(word_counts + pad_lengths), width
    )
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def _random_uint64(seeds: np.ndarray, counters: np.ndarray | int) -> np.ndarray:
    return mix64(seeds + GOLDEN_RATIO * np.atleast_1d(counters).astype(np.uint64))


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> 11).view(np.int64) + 0.5) * 2.0**-53)


def _find_units_within_horizon(
    elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return element index, seed and first arrival time for units that first arrive within their element's horizon."""

    def derive_seed(index: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return _random_uint64(
            elements[index], low + high
        )  # each range in the hierarchy has a unique midpoint

    def sample_first_wait(
        index: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return _to_exponential(
            _random_uint64(derive_seed(index, low, high), _FIRST_WAIT)
        ) / (high - low)

    # The top-level ranges are (0, 1], (1, 2], (2, 4] and so on, so the common case of weight 1 needs no split.
    range_counts = np.frexp(weights - 1)[1] + 1
    index, high = np.repeat(np.arange(len(elements)), range_counts), 1 << concat_ranges(
        0, range_counts
    )
    low = high >> 1
    arrival = sample_first_wait(index, low, high)
    results = []
    while len(index):
        active_idx = np.flatnonzero(
            (arrival <= horizon[index]) & (low < weights[index])
        )
        is_unit = high[active_idx] - low[active_idx] == 1
        unit_idx = active_idx[is_unit]
        split_idx = active_idx[~is_unit]
        results.append(
            (
                index[unit_idx],
                derive_seed(index[unit_idx], low[unit_idx], high[unit_idx]),
                arrival[unit_idx],
            )
        )

        # Bisect each range: one half inherits the first arrival time, and the other adds a new waiting time to it.
        index, low, high, arrival = (
            index[split_idx],
            low[split_idx],
            high[split_idx],
            arrival[split_idx],
        )
        upper_inherits = _random_uint64(derive_seed(index, low, high), _HEIR) & 1 == 1
        midpoint = (low + high) >> 1
        index, low, high = (
            np.tile(index, 2),
            np.concatenate((low, midpoint)),
            np.concatenate((midpoint, high)),
        )
        arrival = np.tile(arrival, 2) + np.concatenate(
            (upper_inherits, ~upper_inherits)
        ) * sample_first_wait(index, low, high)
    return [np.concatenate(column) for column in zip(*results, strict=True)]


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Return one signature row per bag, with the 64-bit hash of each slot's earliest point. Empty bags get zeros."""
    sizes = bags.sizes()
    element_bag_ids = offsets_to_segment_ids(bags.offsets)
    signatures = np.zeros(len(sizes) * num_slots, np.uint64)
    min_arrivals = np.full(len(sizes) * num_slots, np.inf)
    # About 95% of bags fill every slot within this horizon. The rest are retried with the horizon doubled.
    horizon = num_slots * (np.log(num_slots) + 3) / np.maximum(sizes, 1)
    is_pending = sizes > 0
    while is_pending.any():
        pending_idx = np.flatnonzero(is_pending[element_bag_ids])
        index, seeds, next_arrival = _find_units_within_horizon(
            bags.elements[pending_idx],
            bags.weights[pending_idx],
            horizon[element_bag_ids[pending_idx]],
        )
        bag_ids = element_bag_ids[pending_idx[index]]
        num_sampled = 0
        while len(bag_ids):
            # Few processes stay active for long, so sample progressively more points per process.
            counters = (
                _POINTS
                + 2
                * np.arange(num_sampled, num_sampled + 1 + num_sampled // 4)[:, None]
            )
            point_hashes = _random_uint64(seeds, counters)
            waits = _to_exponential(_random_uint64(seeds, counters + 1))
            arrivals = np.cumsum(np.vstack((next_arrival, waits)), axis=0)
            slot_idx = (
                bag_ids * num_slots
                + ((point_hashes >> 32) * num_slots >> 32).view(np.int64)
            ).ravel()
            np.minimum.at(min_arrivals, slot_idx, arrivals[:-1].ravel())
            min_idx = np.flatnonzero(min_arrivals[slot_idx] == arrivals[:-1].ravel())
            signatures[slot_idx[min_idx]] = point_hashes.ravel()[min_idx]
            active_idx = np.flatnonzero(arrivals[-1] <= horizon[bag_ids])
            bag_ids = bag_ids[active_idx]
            seeds = seeds[active_idx]
            next_arrival = arrivals[-1][active_idx]
            num_sampled = num_sampled + len(counters)
        is_pending &= min_arrivals.reshape(-1, num_slots).max(axis=1) > horizon
        horizon *= 2
    return signatures.reshape(-1, num_slots)
