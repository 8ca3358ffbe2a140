"""Pigeonhole join: pair documents whose sketches have an identical part.

There is roughly one part per two shingles, and almost none of them match. Parts are therefore shuffled as packed arrays
into bounded-size slots and matched there by sorting. A part that occurs in more than a few documents is a *hot key*: it
generates no pairs and is only counted for each document that contains it. Only the few entries needed to detect a hot
key are sent to its slot, so even a part that occurs in a third of the corpus causes no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.arrays import to_list_array, mix64, concat_ranges, find_run_starts
from marketstrata.llm.sketches import build_shingle_sets, partition_sketches
from marketstrata.llm.tasks import iter_document_chunks, select_ids_and_texts

_SHINGLES_PER_SLOT = 1 << 20
_PAIRS_PER_BATCH = 1 << 18
# Within a slot, a part is keyed by another 32 bits of its signature. A hash collision can only add a candidate.
_HOT_KEY_MARKER = 0


def _excess_entry_mask(keys: np.ndarray, max_doc_freq: int) -> np.ndarray:
    """Return a mask of the entries beyond the ``max_doc_freq + 1`` per key that are needed to detect a hot key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    is_excess = np.zeros(len(keys), bool)
    is_excess[order[max_doc_freq + 1 :]] = (
        sorted_keys[max_doc_freq + 1 :] == sorted_keys[: -max_doc_freq - 1]
    )
    return is_excess


def _pack_signatures(
    signatures: np.ndarray, ids: np.ndarray, n_slots: int, max_doc_freq: int
) -> pa.RecordBatch:
    is_excess = _excess_entry_mask(signatures, max_doc_freq)
    keys = np.where(is_excess, _HOT_KEY_MARKER, signatures.astype(np.int32) | 1)
    slot = (
        np.where(is_excess, mix64(ids.view(np.uint64)), signatures) >> np.uint64(32)
    ).view(np.int64) % n_slots
    order = np.argsort(slot, kind="stable")
    run_starts = find_run_starts(slot[order])
    offsets = np.append(run_starts, len(order))
    columns = {
        "keys": to_list_array(keys[order], offsets),
        "ids": to_list_array(ids[order], offsets),
    }
    return pa.record_batch(
        {"slot": slot[order[run_starts]].astype(np.int32), **columns}
    )


def _iter_pair_batches(a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield from pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)}).to_batches(
        _PAIRS_PER_BATCH
    )


def _match_signatures(
    batches: Iterable[pa.RecordBatch], max_doc_freq: int
) -> Iterator[pa.RecordBatch]:
    keys = np.empty(0, np.int32)
    ids = np.empty(0, np.int64)
    prune_threshold = _SHINGLES_PER_SLOT
    for batch in batches:
        keys = np.concatenate([keys, batch["keys"].flatten().to_numpy()])
        ids = np.concatenate([ids, batch["ids"].flatten().to_numpy()])
        if len(keys) > prune_threshold:
            is_excess = _excess_entry_mask(keys, max_doc_freq)
            yield from _iter_pair_batches(ids[is_excess], ids[is_excess])
            keys, ids = keys[~is_excess], ids[~is_excess]
            prune_threshold = len(keys) + _SHINGLES_PER_SLOT

    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    run_lengths = np.diff(find_run_starts(keys), append=len(keys))
    doc_freqs = np.repeat(run_lengths, run_lengths)
    is_hot = (doc_freqs > max_doc_freq) | (keys == _HOT_KEY_MARKER)
    yield from _iter_pair_batches(ids[is_hot], ids[is_hot])
    remaining_in_run = np.where(
        is_hot, 0, doc_freqs - 1 - concat_ranges(0, run_lengths)
    )
    a = np.repeat(ids, remaining_in_run)
    b = ids[concat_ranges(np.arange(len(ids)) + 1, remaining_in_run)]
    yield from _iter_pair_batches(a[a != b], b[a != b])


def match_parts(
    documents: DataFrame,
    shingles: int,
    width: int,
    threshold: Fraction,
    max_doc_freq: int,
) -> DataFrame:
    """Count the sketch parts shared by each pair of documents.

    For ids ``a < b``, ``parts`` is the number of shared non-hot parts. For ``a == b``, it is that document's number of
    hot parts. ``shingles`` is the total size of all shingle sets, and a part is hot if it occurs in more than
    ``max_doc_freq`` documents.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slots = n_partitions * (1 + shingles // (n_partitions * _SHINGLES_PER_SLOT))

    def assign_to_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in iter_document_chunks(batches):
            for parts in partition_sketches(
                build_shingle_sets(texts, width), threshold
            ):
                yield _pack_signatures(
                    parts.signatures,
                    ids.to_numpy()[parts.owners],
                    n_slots,
                    max_doc_freq,
                )

    def match_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _match_signatures(batches, max_doc_freq)

    packed_signatures = select_ids_and_texts(documents).mapInArrow(
        assign_to_slots, "slot int, keys array<int>, ids array<long>"
    )
    matches = (
        packed_signatures.repartitionById(n_partitions, "slot")
        .groupBy("slot")
        .applyInArrow(match_slot, "a long, b long")
    )
    return matches.groupBy("a", "b").agg(F.count("*").alias("parts"))
