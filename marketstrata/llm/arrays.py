"""Vectorized word splitting and string hashing on Arrow and NumPy arrays.

A ragged array is a flat array of ``values`` plus ``offsets``: row ``i`` is ``values[offsets[i] : offsets[i + 1]]``.
"""

from __future__ import annotations

from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(allowed_chars: str) -> bytes:
    return bytes(
        byte if byte >= 0x80 or chr(byte) in allowed_chars else 0x20
        for byte in range(256)
    ).lower()


# Translation tables that lowercase A-Z and replace other ASCII characters with spaces; the second keeps digits.
LETTERS = _build_translation_table(ascii_letters)
LETTERS_AND_DIGITS = _build_translation_table(ascii_letters + digits)


class RaggedWords(NamedTuple):
    """The words of a batch of texts, as a ragged array with row offsets in ``bounds``."""

    values: pa.Array
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_utf8_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of non-null strings, along with their offsets."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array of UTF-8 bytes to an Arrow string array."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return one or more consecutive slices whose ``sizes``, excluding the first of each, total less than ``limit``."""
    split_points = find_run_starts(np.cumsum(sizes, dtype=np.int64) // limit)[
        1:
    ].tolist()
    return [slice(*endpoints) for endpoints in pairwise([0, *split_points, len(sizes)])]


def slice_texts(texts: pa.Array, target_bytes: int) -> list[slice]:
    """Return consecutive, evenly sized slices of about ``target_bytes`` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy() + 1
    total_bytes = int(sizes.sum())
    return slice_by_size(
        sizes, total_bytes // max(round(total_bytes / target_bytes), 1) + 1
    )


def split_words(texts: pa.Array, byte_table: bytes | None = None) -> RaggedWords:
    """Split non-null texts on ASCII whitespace, first translating their bytes with ``byte_table`` if given."""
    if byte_table:
        data, offsets = get_utf8_buffers(texts)
        texts = to_string_array(data.tobytes().translate(byte_table), offsets)
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return RaggedWords(
        word_lists.flatten(),
        lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy()),
    )


def chunk_strings(strings: pa.Array, chunk_bytes: int) -> RaggedWords:
    """Split strings into chunks of about ``chunk_bytes`` at character boundaries. Empty strings yield no chunks."""
    data, offsets = get_utf8_buffers(strings)
    chunk_counts = -(-np.diff(offsets) // chunk_bytes)
    starts = np.repeat(offsets[:-1], chunk_counts) + chunk_bytes * concat_ranges(
        0, chunk_counts
    )
    for _ in range(3):
        starts -= data[starts] >> 6 == 0b10
    return RaggedWords(
        to_string_array(data, np.append(starts, len(data))),
        lengths_to_offsets(chunk_counts),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each string, deterministic across processes."""
    data, offsets = get_utf8_buffers(strings)
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    blocks = uint64_view[np.repeat(offsets[:-1], block_counts) + block_offsets]
    blocks &= _LOW_BYTE_MASKS[
        np.minimum(np.repeat(lengths, block_counts) - block_offsets, 8)
    ]
    block_hashes = mix64(
        mix64(blocks) + (block_offsets + 1).astype(np.uint64) * GOLDEN_GAMMA
    )
    return mix64(
        row_sums(block_hashes, lengths_to_offsets(block_counts))
        + lengths.astype(np.uint64)
    )
