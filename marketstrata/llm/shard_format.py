"""Token shard file format.

A shard's token ids are split into fixed-size blocks. Each block is transposed into planes that hold the same byte or
bit of every id, least significant first, and each plane is stored as one checksummed zstandard frame. High-order planes
are nearly constant, so they compress much better separately than interleaved with the low-order ones.

    frames of block 0 | frames of block 1 | ... | index | offset of the index (uint64, little-endian) | "TOKPLANE"

The index is a single-row Arrow stream holding the layout, each frame's end offset, and each document's id and length.
This allows any range of ids to be read by decompressing only the blocks it overlaps.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from marketstrata.llm.arrays import to_list_array, lengths_to_offsets

_FOOTER_FORMAT = "<Q8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MAGIC = b"TOKPLANE"


class ShardLayout(NamedTuple):
    """Bytes per id (2 or 4), bits per plane (8 or 1) and ids per block."""

    id_bytes: int
    plane_bits: int
    block_ids: int

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits


def encode_planes(token_ids: np.ndarray, layout: ShardLayout) -> np.ndarray:
    """Transpose a block of token ids into one row of bytes per plane."""
    planes = (
        token_ids.astype(f"<u{layout.id_bytes}")
        .view(np.uint8)
        .reshape(-1, layout.id_bytes)
        .T
    )
    if layout.plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=0, bitorder="little"), axis=1, bitorder="little"
        )
    return np.ascontiguousarray(planes)


def decode_planes(planes: np.ndarray, layout: ShardLayout, count: int) -> np.ndarray:
    """Decode ``count`` token ids from ``planes``. This is the inverse of :func:`encode_planes`."""
    if layout.plane_bits == 1:
        planes = np.unpackbits(planes, axis=1, count=count, bitorder="little")
    token_ids = np.zeros(count, np.uint32)
    for plane_index, plane in enumerate(planes):
        token_ids |= plane.astype(np.uint32) << np.uint32(
            plane_index * layout.plane_bits
        )
    return token_ids


class ShardWriter:
    """Appends documents to an open file, buffering less than one block of token ids."""

    def __init__(self, sink: pa.NativeFile, layout: ShardLayout, level: int) -> None:
        self._sink = sink
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._held = np.empty(0, f"<u{layout.id_bytes}")
        self._frame_ends: list[int] = []
        self._doc_ids: list[pa.Array] = []
        self._lengths: list[pa.Array] = []
        self.n_documents = self.n_tokens = 0

    def _write_block(self, token_ids: np.ndarray) -> None:
        for plane in encode_planes(token_ids, self._layout):
            self._sink.write(self._compressor.compress(plane))
            self._frame_ends.append(self._sink.tell())

    def add(self, doc_ids: pa.Array, token_ids: pa.ListArray) -> None:
        """Append a batch of documents, given their ids and one list of token ids per document."""
        # Copy the ids, because a slice would keep the whole batch in memory, including its text.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(token_ids.value_lengths())
        flat_ids = token_ids.flatten().to_numpy()
        self.n_documents += len(token_ids)
        self.n_tokens += len(flat_ids)
        pending = np.concatenate([self._held, flat_ids])
        *blocks, self._held = np.split(
            pending,
            range(self._layout.block_ids, len(pending) + 1, self._layout.block_ids),
        )
        for block in blocks:
            self._write_block(block)

    def finish(self) -> None:
        """Flush any remaining partial block, then write the index and footer."""
        if len(self._held):
            self._write_block(self._held)
        columns = {
            "frame_ends": pa.array(self._frame_ends, pa.int64()),
            "doc_ids": pa.concat_arrays(self._doc_ids),
            "lengths": pa.concat_arrays(self._lengths),
        }
        index = pa.record_batch(
            {name: [value] for name, value in self._layout._asdict().items()}
            | {
                name: to_list_array(values, np.array([0, len(values)]))
                for name, values in columns.items()
            }
        )
        index_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(index_buffer, index.schema) as stream:
            stream.write_batch(index)
        footer = struct.pack(_FOOTER_FORMAT, self._sink.tell(), _MAGIC)
        self._sink.write(index_buffer.getvalue())
        self._sink.write(footer)


class ShardReader:
    """Random-access shard reader. Document ``i`` has id ``doc_ids[i]`` and spans ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        index_end = max(source.size() - _FOOTER_BYTES, 0)
        footer = source.read_at(_FOOTER_BYTES, index_end)
        if not index_end or not footer.endswith(_MAGIC):
            raise ValueError("The file is not a complete token shard.")
        index_start, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index = pa.ipc.open_stream(
            source.read_at(index_end - index_start, index_start)
        ).read_next_batch()
        self.layout = ShardLayout(
            *(index[name][0].as_py() for name in ShardLayout._fields)
        )
        self.doc_ids = index["doc_ids"].flatten()
        self.bounds = lengths_to_offsets(index["lengths"].flatten().to_numpy())
        self._frame_bounds = [0, *index["frame_ends"].flatten().to_pylist()]
        self._decompressor = zstandard.ZstdDecompressor()

    def _block(self, index: int) -> np.ndarray:
        n_planes = self.layout.planes
        block_size = self.layout.block_ids
        block_start, *frame_ends = self._frame_bounds[
            index * n_planes : (index + 1) * n_planes + 1
        ]
        compressed = np.frombuffer(
            self._source.read_at(frame_ends[-1] - block_start, block_start), np.uint8
        )
        frames = np.split(compressed, np.array(frame_ends[:-1]) - block_start)
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        return decode_planes(
            np.stack(planes),
            self.layout,
            min(block_size, int(self.bounds[-1]) - index * block_size),
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        if not 0 <= start < stop <= self.bounds[-1]:
            raise IndexError(
                f"The shard has {self.bounds[-1]} ids, and so no range from {start} to {stop}."
            )
        first_block, offset = divmod(start, self.layout.block_ids)
        blocks = [
            self._block(index)
            for index in range(first_block, -(-stop // self.layout.block_ids))
        ]
        return np.concatenate(blocks)[offset : offset + stop - start]
