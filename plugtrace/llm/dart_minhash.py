"""Weighted word shingle sets, DartMinHash signatures and exact weighted Jaccard similarity.

DartMinHash generates random points, called darts, in a weight-by-time plane for each shingle.
Darts are seeded only by the shingle, so they are identical across texts. A dart is a hit if it
falls below the shingle's weight in a text. Each dart maps to one signature coordinate, which
stores the earliest hit. Two texts then match in a coordinate with probability equal to their
weighted Jaccard similarity (Christiani, 2020). A signature of ``k`` coordinates needs about
``k ln k`` darts plus one per shingle, whereas classic MinHash needs ``k`` hashes per shingle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from plugtrace.llm.batches import expand_counts
from plugtrace.llm.words import (
    GOLDEN,
    RaggedArray,
    mix64,
    hash_ngrams,
    count_hashes,
    words_of,
)

_NO_DART = np.iinfo(np.uint64).max

# Poisson(1) CDF scaled to uint64. A unit cell gets one dart for each threshold its hash exceeds.
_DART_LIMITS = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(14)]) * 2.0**64
).astype(np.uint64)


def damped_counts(counts: np.ndarray) -> np.ndarray:
    """Return sublinear weights, ``1 + ln(count)``, so repeated lines do not dominate a text."""
    return 1 + np.log(counts)


class WeightedSets(NamedTuple):
    """The distinct shingles of each text, their weights, and each text's total weight."""

    shingles: RaggedArray
    weights: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class ShinglingConfig:
    """Shingling parameters. ``weigh`` maps shingle counts to weights of at least 1."""

    words: int = 5
    weigh: Callable[[np.ndarray], np.ndarray] = damped_counts

    def sets_of(self, texts: pa.Array) -> WeightedSets:
        """Convert texts to weighted shingle sets.

        A text shorter than one n-gram becomes a single shingle of its words, or of its raw bytes
        if it has no words.
        """
        words = words_of(texts)
        ngrams = hash_ngrams(words, self.words)
        short_indices = np.flatnonzero(ngrams.sizes == 0)
        fallback_hashes = []
        for index in short_indices:
            word_bytes = words.values[
                words.bounds[index] : words.bounds[index + 1]
            ].tobytes()
            fallback_hashes.append(
                xxhash.xxh3_64_intdigest(word_bytes or texts[index].as_py().encode())
            )
        hashes = np.concatenate([ngrams.values, np.array(fallback_hashes, np.uint64)])
        shingles, counts = count_hashes(
            hashes, np.concatenate([ngrams.owners, short_indices]), len(texts)
        )
        weights = self.weigh(counts).astype(np.float64)
        return WeightedSets(
            shingles, weights, np.add.reduceat(weights, shingles.bounds[:-1])
        )


def signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute each set's signature: the earliest hit time in each of ``num_hashes`` coordinates."""
    shingle_indices, levels = expand_counts(np.ceil(sets.weights).astype(np.int64))
    region_hashes = mix64(
        sets.shingles.values[shingle_indices] + levels.view(np.uint64) * GOLDEN
    )
    hit_thresholds = (
        np.minimum(1, sets.weights[shingle_indices] - levels) * (1 << 16)
    ).astype(np.uint64)
    set_indices = sets.shingles.owners[shingle_indices]

    # One time window fills most signatures. Incomplete ones continue with another of equal length.
    duration = np.ceil(num_hashes * (math.log(num_hashes) + 2) / sets.totals).astype(
        np.int64
    )
    min_times = np.full((len(duration), num_hashes), _NO_DART)
    elapsed = np.zeros_like(duration)
    while (is_incomplete := (min_times == _NO_DART).any(axis=1)).any():
        region_indices, times = expand_counts((duration * is_incomplete)[set_indices])
        times = (times + elapsed[set_indices][region_indices]).view(np.uint64)
        cell_hashes = darts = mix64(region_hashes[region_indices] + times * GOLDEN)
        for threshold in _DART_LIMITS:
            active = np.flatnonzero(cell_hashes > threshold)
            region_indices = region_indices[active]
            times = times[active]
            cell_hashes = cell_hashes[active]
            darts = mix64(darts[active] + GOLDEN)
            coordinates = ((darts >> 48) * num_hashes >> 16).view(np.int64)
            is_hit = darts >> 32 & 0xFFFF < hit_thresholds[region_indices]
            hit_times = np.where(is_hit, times << 32 | darts & 0xFFFFFFFF, _NO_DART)
            np.minimum.at(
                min_times.ravel(),
                set_indices[region_indices] * num_hashes + coordinates,
                hit_times,
            )
        elapsed += duration
    return min_times


def compute_band_keys(
    sets: WeightedSets, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Hash each signature band, together with its index, into an LSH bucket key."""
    banded = signatures(sets, num_bands * rows_per_band).reshape(
        -1, num_bands, rows_per_band
    )
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN
    for row in range(rows_per_band):
        keys = mix64(keys + banded[:, :, row])
    return keys.view(np.int64)


def weighted_jaccard(
    intersection: np.ndarray, left_total: np.ndarray, right_total: np.ndarray
) -> np.ndarray:
    """Return the weighted Jaccard similarity, rounded to be independent of summation order."""
    return np.round(intersection / (left_total + right_total - intersection), 12)


def paired_similarity(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return the exact weighted Jaccard similarity of the left and right sets at each index."""
    sides = left.shingles, right.shingles
    keys = [side.owners.view(np.uint64) << 48 | side.values for side in sides]
    common_keys, left_indices, right_indices = np.intersect1d(
        *keys, assume_unique=True, return_indices=True
    )
    weights = np.minimum(left.weights[left_indices], right.weights[right_indices])
    intersection = np.bincount(
        (common_keys >> 48).view(np.int64), weights, len(left.totals)
    )
    return weighted_jaccard(intersection, left.totals, right.totals)
