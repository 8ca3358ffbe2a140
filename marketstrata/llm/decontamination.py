"""Detect verbatim benchmark passages in training documents using suffix arrays over the training text.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. No text is shuffled. Items are broadcast in size-bounded
blocks, so a benchmark of any size can be processed with one corpus scan per block.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Positions are zero-based
word offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.arrays import (
    LETTERS_AND_DIGITS,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    split_words,
)
from marketstrata.llm.corpus import (
    read_benchmark,
    read_documents,
    filter_by_ids,
    text_or_empty,
)
from marketstrata.llm.suffix_arrays import (
    SuffixMatches,
    search_suffix_array,
    build_suffix_array,
)
from marketstrata.llm.tasks import (
    CHUNK_BYTES,
    iter_document_chunks,
    select_ids_and_texts,
    cache_per_worker,
)
from marketstrata.operators.frames import union_all
from marketstrata.operators.ranking import add_running_totals
from marketstrata.storage.scratch import materialize

BLOCK_BYTES = 8 << 20

_DOCUMENT_REPORT_SCHEMA = """
    doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>,
    longest_match long, longest_match_at long
"""
_ITEM_REPORT_SCHEMA = (
    "item_id string, longest_match long, item_at long, doc_id long, document_at long"
)


def _encode_word_ids(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a ragged array of word IDs, terminating each text with 0."""
    words, offsets = split_words(texts, LETTERS_AND_DIGITS)
    word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
    return np.insert(word_ids, offsets[1:], 0), offsets + np.arange(len(offsets))


class _BenchmarkBlock:
    """A block of benchmark items. ``windows`` holds the length of the window starting at each position, or 0."""

    def __init__(self, block: pa.Table, window: int) -> None:
        texts = block["text"].combine_chunks().cast(pa.string())
        self.ids = block["item_id"].combine_chunks().cast(pa.string())
        self.vocabulary = split_words(texts, LETTERS_AND_DIGITS).values.unique()
        self.words, self.bounds = _encode_word_ids(texts, self.vocabulary)
        self.item_at = offsets_to_row_indices(self.bounds)
        self.window = window
        lengths = np.minimum(np.diff(self.bounds) - 1, window)[self.item_at]
        self.windows = np.where(
            np.arange(len(self.words)) + lengths < self.bounds[self.item_at + 1],
            lengths,
            0,
        )


class _Shard:
    """A shard of complete documents, indexed by a suffix array for benchmark item lookups."""

    def __init__(self, ids: pa.Array, texts: pa.Array, items: _BenchmarkBlock) -> None:
        self._ids, self._items = ids, items
        self._words, self._bounds = _encode_word_ids(texts, items.vocabulary)
        self._document_at = offsets_to_row_indices(self._bounds)
        self._order = build_suffix_array(self._words)

    def _matches(self) -> Iterator[SuffixMatches]:
        return search_suffix_array(
            self._words, self._order, self._items.words, self._items.window
        )

    def _occurrences(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the suffix array ranges and return their word positions, each paired with its range start."""
        lows, first_indices = np.unique(lows, return_index=True)
        counts = highs[first_indices] - lows
        return self._order[concat_ranges(lows, counts)], np.repeat(lows, counts)

    def by_document(self) -> pa.RecordBatch:
        """Return the matched spans, matching item IDs and longest match for each document."""
        window_ends = np.zeros(len(self._words), np.int64)
        match_lengths = np.zeros(len(self._words), np.int64)
        pair_keys = [np.empty(0, np.int64)]
        for length, starts, lows, highs in self._matches():
            match_lengths[self._occurrences(lows, highs)[0]] = length
            if (is_full_window := self._items.windows[starts] == length).any():
                positions, window_ids = self._occurrences(
                    lows[is_full_window], highs[is_full_window]
                )
                window_ends[positions] = positions + length
                doc_windows = pa.table(
                    {"window": window_ids, "document": self._document_at[positions]}
                )
                item_windows = pa.table(
                    {
                        "window": lows[is_full_window],
                        "item": self._items.item_at[starts[is_full_window]],
                    }
                )
                doc_windows = _drop_duplicates(doc_windows)
                item_windows = _drop_duplicates(item_windows)
                pairs = doc_windows.join(item_windows, "window", use_threads=False)
                pair_keys.append(
                    pairs["document"].to_numpy() * len(self._items.ids)
                    + pairs["item"].to_numpy()
                )

        is_covered = np.maximum.accumulate(window_ends) > np.arange(len(self._words))
        starts, ends = (
            np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
        )
        doc_starts = self._bounds[self._document_at[starts]]
        spans = to_struct_array(start=starts - doc_starts, end=ends - doc_starts)
        doc_indices, item_indices = np.divmod(
            np.unique(np.concatenate(pair_keys)), max(len(self._items.ids), 1)
        )
        max_lengths, match_positions = _row_max_and_argmax(match_lengths, self._bounds)
        return pa.record_batch(
            {
                "doc_id": self._ids,
                "n_words": np.diff(self._bounds) - 1,
                "spans": to_list_array(spans, starts.searchsorted(self._bounds)),
                "items": to_list_array(
                    self._items.ids.take(item_indices),
                    lengths_to_offsets(
                        np.bincount(doc_indices, minlength=len(max_lengths))
                    ),
                ),
                "longest_match": max_lengths,
                "longest_match_at": match_positions,
            }
        )

    def by_item(self) -> pa.RecordBatch:
        """Return each item's longest match, if any, at the lowest document ID and position where that passage occurs."""
        doc_order = pc.sort_indices(self._ids).to_numpy().astype(np.int64)
        sorted_positions = concat_ranges(
            self._bounds[doc_order], np.diff(self._bounds)[doc_order]
        )
        position_ranks = np.argsort(sorted_positions)
        match_lengths, best_ranks = np.zeros((2, len(self._items.words)), np.int64)
        for length, starts, lows, highs in self._matches():
            positions, range_starts = self._occurrences(lows, highs)
            unique_range_starts, first_indices = np.unique(
                range_starts, return_index=True
            )
            match_lengths[starts] = length
            best_ranks[starts] = np.minimum.reduceat(
                position_ranks[positions], first_indices
            )[unique_range_starts.searchsorted(lows)]
        max_lengths, item_positions = _row_max_and_argmax(
            match_lengths, self._items.bounds
        )
        positions = sorted_positions[
            best_ranks[self._items.bounds[:-1] + item_positions]
        ]
        doc_indices = self._document_at[positions]
        doc_positions = positions - self._bounds[doc_indices]
        location = {
            "item_at": item_positions,
            "doc_id": self._ids.take(doc_indices),
            "document_at": doc_positions,
        }
        return pa.record_batch(
            {"item_id": self._items.ids, "longest_match": max_lengths, **location}
        ).filter(max_lengths > 0)


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _row_max_and_argmax(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's maximum and its first index within the row. The ragged array must have no empty rows."""
    row_max = np.maximum.reduceat(values, offsets[:-1])
    max_positions = np.flatnonzero(values == np.repeat(row_max, np.diff(offsets)))
    return (
        row_max,
        max_positions[max_positions.searchsorted(offsets[:-1])] - offsets[:-1],
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items in one or more blocks. A block may exceed ``block_bytes`` by less than one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("long") + 1
    num_blocks = -(-(items.agg(F.sum(item_bytes)).first()[0] or 1) // block_bytes)
    if num_blocks == 1:
        yield items.toArrow()
        return
    bucket = F.pmod(F.xxhash64(*items.columns), num_blocks)
    items_with_offsets = materialize(
        add_running_totals(items, bucket, items.columns, {"end": item_bytes})
    )
    for block_index in range(num_blocks):
        yield items_with_offsets.filter(
            F.col("end").between(
                block_index * block_bytes + 1, (block_index + 1) * block_bytes
            )
        ).toArrow()


def _search_shards(
    documents: DataFrame,
    benchmark: DataFrame,
    report_fn: Callable[[_Shard], pa.RecordBatch],
    schema: str,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Apply ``report_fn`` to every shard for each benchmark block and union the results."""

    def search_block(block: pa.Table) -> DataFrame:
        get_items = cache_per_worker(
            documents.sparkSession, lambda: _BenchmarkBlock(block, window)
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, texts in iter_document_chunks(batches, shard_bytes):
                yield report_fn(_Shard(ids, texts, get_items()))

        return materialize(
            select_ids_and_texts(documents).mapInArrow(search_partition, schema)
        )

    return union_all(search_block(block) for block in _blocks(benchmark, block_bytes))


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        new_words = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    initial_value = F.struct(F.lit(0), F.lit(0)).cast("struct<words: long, end: long>")
    return F.aggregate(spans, initial_value, merge_span)["words"]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each ``doc_id``, find spans that match ``window`` consecutive words of an item, or all of a shorter item.

    The result contains ``n_words``, the matched ``spans`` (``start`` inclusive, ``end`` exclusive), the matched word
    count ``n_hit``, the matching item IDs as sorted strings in ``items``, and a ``contaminated`` flag.
    ``longest_match`` is the length of the longest passage shared with any item, even if shorter than ``window``, and
    ``longest_match_at`` is the first position with a match of that length.

    Null document and item texts are treated as empty, and an empty benchmark flags no documents. Items with a null ID
    are matched but omitted from ``items``, and duplicate item IDs are listed once. Rows with the same ``doc_id``
    (including null) are merged into one result with the maximum ``n_words`` and the union of their spans and items.
    """
    reports = _search_shards(
        documents,
        benchmark,
        _Shard.by_document,
        _DOCUMENT_REPORT_SCHEMA,
        window,
        shard_bytes,
        block_bytes,
    )

    def union_arrays(column_name: str) -> Column:
        return F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(F.collect_set(column_name))))
        ).alias(column_name)

    best_match = F.max(
        F.struct("longest_match", (-F.col("longest_match_at")).alias("earliness"))
    )
    return (
        reports.groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            union_arrays("spans"),
            union_arrays("items"),
            best_match["longest_match"].alias("longest_match"),
            F.when(best_match["longest_match"] > 0, -best_match["earliness"]).alias(
                "longest_match_at"
            ),
        )
        .withColumns(
            {
                "n_hit": _count_covered_words(F.col("spans")),
                "contaminated": F.size("spans") > 0,
            }
        )
    )


def find_longest_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``longest_match`` (in words) and its location for each ``item_id`` that shares a word with the corpus.

    Ties are broken by the lowest ``item_at``, then the lowest ``doc_id``, then the lowest ``document_at``.
    """
    reports = _search_shards(
        documents,
        benchmark,
        _Shard.by_item,
        _ITEM_REPORT_SCHEMA,
        1,
        shard_bytes,
        block_bytes,
    )
    sort_key = F.struct(
        -F.col("longest_match"), "item_at", F.isnull("doc_id"), "doc_id", "document_at"
    )
    best_match = F.min_by(F.struct(*reports.columns[1:]), sort_key)
    return (
        reports.groupBy("item_id")
        .agg(best_match.alias("best"))
        .select("item_id", "best.*")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows whose ID is not contaminated, unchanged. Null-ID rows are kept only if all of them are clean."""
    contaminated_ids = materialize(
        find_contamination(documents, benchmark, window)
        .filter("contaminated")
        .select("doc_id")
    )
    clean_documents = filter_by_ids(documents, contaminated_ids, keep=False)
    return (
        clean_documents
        if contaminated_ids.filter(F.isnull("doc_id")).isEmpty()
        else clean_documents.filter(F.isnotnull("doc_id"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words covered by benchmark passages and a hash of the matching item IDs per document."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    item_columns = F.size("items").cast("long").alias("n_items"), F.sha2(
        F.array_join("items", ","), 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )
