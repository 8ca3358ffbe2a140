"""Build a word-level suffix array for a training shard and search it for all test suffixes.

Word ids start at 1 and come from the vocabulary of the test items. The sentinel 0 marks an out-of-vocabulary word or
the end of a document or item. It never matches, so a suffix effectively ends at its first 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from marketstrata.llm.arrays import find_run_starts


class SuffixMatches(NamedTuple):
    """Test suffixes at ``starts`` and the suffix array ranges ``[lows, highs)`` sharing their first ``length`` words."""

    length: int
    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def build_suffix_array(word_ids: np.ndarray) -> np.ndarray:
    """Return the positions of the non-zero ``word_ids``, sorted by suffix. ``word_ids`` must end in 0.

    Uses prefix doubling (Larsson and Sadakane, 2007), re-sorting only the suffixes that are still tied.
    """
    suffix_array = np.flatnonzero(word_ids)
    sentinels = np.flatnonzero(word_ids == 0)
    suffix_lengths = np.repeat(sentinels, np.diff(sentinels, prepend=-1)) - np.arange(
        len(word_ids)
    )
    ranks = np.zeros(len(word_ids), np.int64)
    tied = np.arange(len(suffix_array))
    sort_keys = word_ids[suffix_array]
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(sort_keys)
        suffix_array[tied] = positions = suffix_array[tied][sort_order]
        group_starts = find_run_starts(sort_keys[sort_order])
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[positions] = np.repeat(tied[group_starts], group_sizes) + 1
        still_tied = np.repeat(group_sizes > 1, group_sizes) & (
            suffix_lengths[positions] >= prefix_length
        )
        tied = tied[still_tied]
        positions = positions[still_tied]
        sort_keys = (
            ranks[positions] * (len(suffix_array) + 1)
            + ranks[positions + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def _lower_bound(
    word_ids: np.ndarray,
    suffix_array: np.ndarray,
    depth: int,
    targets: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> np.ndarray:
    """Binary-search each suffix array range for the first suffix whose word id at ``depth`` is at least its target."""
    lows, highs = lows.copy(), highs.copy()
    active = np.flatnonzero(lows < highs)
    while len(active):
        mids = (lows[active] + highs[active]) // 2
        below_target = word_ids[suffix_array[mids] + depth] < targets[active]
        lows[active[below_target]], highs[active[~below_target]] = (
            mids[below_target] + 1,
            mids[~below_target],
        )
        active = active[lows[active] < highs[active]]
    return lows


def search_suffix_array(
    word_ids: np.ndarray,
    suffix_array: np.ndarray,
    test_word_ids: np.ndarray,
    prune_after: int,
) -> Iterator[SuffixMatches]:
    """Yield the matches of every test suffix, narrowing its range one word at a time until it is empty.

    ``test_word_ids`` must end in 0. Beyond ``prune_after`` words, a suffix is pruned once all its matches are contained
    in those of the preceding suffix. This keeps the search linear rather than quadratic for long verbatim copies.
    """
    starts = np.flatnonzero(test_word_ids)
    lows = np.zeros(len(starts), np.int64)
    highs = np.full(len(starts), len(suffix_array))
    for depth in count():
        targets = test_word_ids[starts + depth]
        previous_counts = highs - lows
        lows = _lower_bound(word_ids, suffix_array, depth, targets, lows, highs)
        highs = _lower_bound(word_ids, suffix_array, depth, targets + 1, lows, highs)
        active = (targets > 0) & (lows < highs)
        if depth >= prune_after:
            active[1:] &= (np.diff(starts) != 1) | (
                (highs - lows)[:-1] != previous_counts[1:]
            )
        starts = starts[active]
        lows = lows[active]
        highs = highs[active]
        if not len(starts):
            return
        yield SuffixMatches(depth + 1, starts, lows, highs)
