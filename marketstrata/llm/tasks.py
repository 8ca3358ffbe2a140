"""Helpers for running vectorized text processing in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.arrays import slice_texts
from marketstrata.llm.corpus import text_or_empty

# Approximate chunk size; a longer document is processed whole. Working memory is about 20x the chunk size.
CHUNK_BYTES = 2 << 20
_MAX_CACHE_BYTES = 32 << 20
# Spark keeps several off-heap copies of each Arrow batch, so stay well below the default limit of 64 MB.
BATCH_BYTES = 8 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_T = TypeVar("_T")


def _prepare_text_column(spark: SparkSession) -> Column:
    """Return the text column as valid UTF-8, and cap the session's Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    return F.make_valid_utf8(text_or_empty())


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the text column as an Arrow UDF. Null texts are passed as empty strings."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk].cast(pa.string()))
            for chunk in slice_texts(texts, chunk_bytes)
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return apply_in_chunks(_prepare_text_column(SparkSession.active()))


def select_ids_and_texts(documents: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns that :func:`iter_document_chunks` expects."""
    return documents.select(
        F.col("doc_id").cast("long"),
        _prepare_text_column(documents.sparkSession).alias("text"),
    )


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield a partition's documents in chunks of ``(doc_ids, texts)``."""
    for batch in batches:
        for chunk in slice_texts(batch["text"], chunk_bytes):
            yield batch["doc_id"][chunk], batch["text"][chunk].cast(pa.string())
    pa.default_memory_pool().release_unused()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], _T]
) -> Callable[[], _T]:
    """Broadcast ``factory`` and return a getter that calls it once per Python worker and caches the result."""
    broadcast_state = spark.sparkContext.broadcast(
        {"build": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> _T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["build"])()
        return state["built"]

    return get_or_create


class WordCache:
    """LRU cache that evaluates an expensive function once per distinct word."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        memory_bytes: int = _MAX_CACHE_BYTES,
    ) -> None:
        self._compute = compute
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._results = compute(self._words)

    def __call__(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct ``words`` and each input word's index into those results."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary
        distinct_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(distinct_indices >= 0)
        unused = np.flatnonzero(distinct_indices < 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[distinct_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        recency_order = np.concatenate([cache_indices, unused])
        all_words = pa.concat_arrays([self._words, new_words]).take(recency_order)
        results = pa.concat_arrays([self._results, self._compute(new_words)]).take(
            recency_order
        )
        capacity = (
            len(all_words)
            * self._memory_bytes
            // max(all_words.nbytes + results.nbytes, self._memory_bytes)
        )
        self._words, self._results = all_words[:capacity], results[:capacity]
        return results[: len(distinct_words)], encoded.indices.to_numpy()
