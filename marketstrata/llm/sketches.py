"""Shingle sets and parity sketches for text similarity search.

A set's sketch is a vector of 2**64 bits in which each shingle flips the bit indexed by its hash. Shared shingles cancel
when two sketches are compared, so their Hamming distance is a lower bound on the size of the symmetric difference.
The bound still holds when sketches are folded to a few bits per shingle for storage, and when they are split into
partitions that are each compared by the XOR of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketstrata.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_strings,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    find_run_starts,
    split_words,
)

# Use more partitions than can differ, to compensate for those that are empty or contain only frequent shingles.
_PARTITIONS_PER_DIFFERENCE = 1.5
_FOLDED_BITS_PER_SHINGLE = 2


class ShingleSets(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, stored as a ragged array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


class SketchPartitions(NamedTuple):
    """The non-empty sketch partitions of a batch of sets, for one size band per set.

    ``signatures`` identifies each partition and ``owners`` gives its set index. Each set in ``members`` is guaranteed
    to share a partition with every similar set in its band, even if ``spare`` of its partitions are ignored. A negative
    ``spare`` means there is no such guarantee.
    """

    signatures: np.ndarray
    owners: np.ndarray
    members: np.ndarray
    spare: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash and deduplicate each text's ``width``-word shingles after ASCII lowercasing.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(word_offsets)
    starts = word_offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(words) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = hash_strings(words)
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        window_hashes ^= window_hashes >> np.uint64(29)
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[step : step + len(window_hashes)]

    shingle_counts = np.minimum(lengths, np.maximum(lengths - width + 1, 1))
    hashes = mix64(window_hashes[concat_ranges(starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_indices = find_run_starts(hashes, offsets_to_row_indices(offsets))
    return ShingleSets(hashes[unique_indices], np.searchsorted(unique_indices, offsets))


def fold_sketches(
    sets: ShingleSets, width: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Fold each sketch into a power-of-two number of 64-bit words and return them as a ragged array.

    The number of words is ``width`` if given, and otherwise derived from each set's size.
    """
    default_widths = 1 << np.ceil(
        np.log2(np.maximum(sets.sizes * _FOLDED_BITS_PER_SHINGLE / 64, 1))
    ).astype(np.int64)
    widths = np.full_like(default_widths, width) if width else default_widths
    offsets = lengths_to_offsets(widths)
    set_ids = offsets_to_row_indices(sets.bounds)
    bit_indices = 64 * offsets[set_ids] + (
        sets.hashes.view(np.int64) & (64 * widths[set_ids] - 1)
    )
    parities = np.bincount(bit_indices, minlength=64 * offsets[-1]).astype(np.uint8) & 1
    return np.packbits(parities, bitorder="little").view("<i8"), offsets


def partition_sketches(
    sets: ShingleSets, threshold: Fraction
) -> Iterator[SketchPartitions]:
    """Partition each sketch for its own size band, then for each lower band that could contain a similar set.

    A pair is matched in the band of its smaller set, where sketches have ``2 ** band`` partitions. If that set has
    ``s`` shingles, similar sets differ in at most ``s * (1 - threshold) / threshold`` shingles, and therefore in at
    most that many partitions.
    """

    def get_max_differences(sizes: np.ndarray) -> np.ndarray:
        return (
            sizes * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    def get_bands(sizes: np.ndarray) -> np.ndarray:
        return np.ceil(
            np.log2(_PARTITIONS_PER_DIFFERENCE * (get_max_differences(sizes) + 1))
        ).astype(np.int64)

    sizes = sets.sizes
    max_bands = get_bands(sizes)
    min_bands = get_bands(-(-sizes * threshold.numerator // threshold.denominator))
    for band_offset in count():
        bands = max_bands - band_offset
        members = np.flatnonzero((sizes > 0) & (bands >= min_bands))
        if not len(members):
            return
        hashes = sets.hashes[concat_ranges(sets.bounds[members], sizes[members])]
        set_ids = np.repeat(members, sizes[members])
        hash_bands = bands.astype(np.uint64)[set_ids]
        starts = find_run_starts(set_ids, hashes >> (np.uint64(64) - hash_bands))
        signatures = mix64(np.bitwise_xor.reduceat(hashes, starts) + hash_bands[starts])
        band_max_differences = (
            (1 << bands[members]) / _PARTITIONS_PER_DIFFERENCE
        ).astype(np.int64) - 1
        n_required = (
            np.minimum(get_max_differences(sizes[members]), band_max_differences) + 1
        )
        yield SketchPartitions(
            signatures,
            set_ids[starts],
            members,
            np.bincount(set_ids[starts])[members] - n_required,
        )
