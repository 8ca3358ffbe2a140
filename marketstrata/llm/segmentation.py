"""Forward-backward algorithm over all segmentations of words into subword pieces from a fixed vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketstrata.llm.arrays import (
    RaggedWords,
    concat_ranges,
    get_utf8_buffers,
    row_sums,
    find_run_starts,
    chunk_strings,
    slice_texts,
)

# Longer words are scored in chunks of about this many bytes to limit memory use and the number of sequential steps.
_CHUNK_BYTES = 252
# Size budget per lattice: its input bytes times the number of languages being scored.
_LATTICE_CELLS = 1 << 18
_NOWHERE, _ROOT = 0, 1


def read_pieces(path: str) -> list[bytes]:
    """Read the vocabulary pieces from a tiktoken rank file."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    ]


class Vocabulary:
    """Subword pieces stored in a nibble trie. All single bytes are included so that any text can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.pieces = list(
            dict.fromkeys(
                [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
            )
        )
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = _ROOT
            for byte in piece:
                node = transitions.setdefault(
                    16 * node + (byte >> 4), len(transitions) + 2
                )
                node = transitions.setdefault(
                    16 * node + (byte & 15), len(transitions) + 2
                )
            terminal_nodes.append(node)
        self._children = np.full(16 * (len(transitions) + 2), _NOWHERE, np.int32)
        self._children[list(transitions)] = list(transitions.values())
        self.piece_at = np.full(len(transitions) + 2, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie node by one byte and return the resulting nodes."""
        return self._children[
            16 * self._children[16 * nodes + (next_bytes >> 4)] + (next_bytes & 15)
        ]


class _Lattice:
    """Segmentation lattice for a batch of chunks, where each piece occurrence is an edge between two byte boundaries.

    Edges are grouped by start offset within the chunk and by length, so the groups are in topological order and no two
    edges in a group share a source or a target.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary) -> None:
        data, offsets = get_utf8_buffers(texts)
        lengths = np.diff(offsets)
        self._firsts = offsets[:-1] + np.arange(len(texts))
        self._lasts = self._firsts + lengths
        self._size = len(data) + len(texts)

        offset_in_chunk = concat_ranges(0, lengths)
        remaining_bytes = np.repeat(lengths, lengths) - offset_in_chunk
        starts = np.arange(len(data))
        nodes = np.full(len(data), _ROOT, np.int32)
        matches = []
        for length in count(1):
            nodes = vocabulary.step(nodes, data[starts + length - 1])
            pieces = vocabulary.piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            matches.append(
                (
                    starts[matched],
                    np.full(len(matched), length, np.uint8),
                    pieces[matched],
                )
            )
            active = np.flatnonzero(
                (nodes != _NOWHERE) & (remaining_bytes[starts] > length)
            )
            if not len(active):
                break
            starts, nodes = starts[active], nodes[active]

        starts, spans, pieces = map(np.concatenate, zip(*matches))
        group_keys = (offset_in_chunk[starts] << 8 | spans).astype(np.uint16)
        order = np.argsort(group_keys, kind="stable")
        sources = concat_ranges(self._firsts, lengths)[starts[order]]
        splits = find_run_starts(group_keys[order])[1:]
        self._edges = list(
            zip(
                *(
                    np.split(part, splits)
                    for part in (sources, sources + spans[order], pieces[order])
                )
            )
        )

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full((self._size, *log_probabilities.shape[1:]), -np.inf)
        forward[self._firsts] = 0
        for sources, targets, pieces in self._edges:
            incoming = forward.take(sources, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            forward[targets] = np.logaddexp(forward.take(targets, axis=0), incoming)
        return forward

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        return self._forward(log_probabilities)[self._lasts]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        forward = self._forward(log_probabilities)
        backward = np.full(self._size, -np.inf)
        backward[self._lasts] = np.log(frequencies) - forward[self._lasts]
        counts = np.zeros(len(log_probabilities))
        for sources, targets, pieces in reversed(self._edges):
            outgoing = backward[targets] + log_probabilities[pieces]
            backward[sources] = np.logaddexp(backward[sources], outgoing)
            np.add.at(counts, pieces, np.exp(forward[sources] + outgoing))
        return counts


def _chunk_with_prefix_space(words: pa.Array) -> RaggedWords:
    """Prefix each word with a space to match the vocabulary, then split it into chunks."""
    return chunk_strings(pc.binary_join_element_wise("", words, " "), _CHUNK_BYTES)


def log_likelihoods(
    words: pa.Array, vocabulary: Vocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood, marginalised over segmentations, for each column of ``log_probabilities``."""
    chunks, offsets = _chunk_with_prefix_space(words)
    batches = slice_texts(chunks, -(-_LATTICE_CELLS // log_probabilities.shape[1]))
    scores = [
        _Lattice(chunks[batch], vocabulary).log_likelihoods(log_probabilities)
        for batch in batches
    ]
    return row_sums(np.concatenate(scores), offsets)


def expected_counts(
    words: pa.Array,
    frequencies: np.ndarray,
    vocabulary: Vocabulary,
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Return each piece's expected count over all segmentations, weighted by word frequency."""
    chunks, offsets = _chunk_with_prefix_space(words)
    weights = np.repeat(frequencies, np.diff(offsets))
    batches = slice_texts(chunks, _LATTICE_CELLS)
    return sum(
        _Lattice(chunks[batch], vocabulary).expected_counts(
            log_probabilities, weights[batch]
        )
        for batch in batches
    )
