"""Test the array helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketstrata.llm import arrays
from marketstrata.llm.fitting import minimise
from marketstrata.llm.tasks import WordCache

TEXTS = st.lists(st.text("aB9 \t\n\v\f\r\x00\x1c.é 📦", max_size=30), max_size=6)


def make_sliced_array(texts):
    return pa.array(["before", *texts, "after"], pa.string())[1:-1]


@given(TEXTS)
@settings(deadline=None)
def test_split_words_uses_only_ascii_delimiters(texts):
    raw_words = arrays.to_list_array(*arrays.split_words(make_sliced_array(texts)))
    assert raw_words.to_pylist() == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    normalized_words = arrays.to_list_array(
        *arrays.split_words(make_sliced_array(texts), arrays.LETTERS_AND_DIGITS)
    )
    assert normalized_words.to_pylist() == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_chunk_strings_bounds_size_and_respects_character_boundaries(texts):
    chunked_texts = arrays.to_list_array(
        *arrays.chunk_strings(make_sliced_array(texts), 5)
    ).to_pylist()
    assert list(map("".join, chunked_texts)) == texts
    assert all(
        0 < len(chunk.encode()) <= 5 + 3 for chunks in chunked_texts for chunk in chunks
    )


def test_hash_strings_uses_all_bytes_and_ignores_array_position():
    words = ["", "\0", "\0\0", "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    words += [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    hashes = arrays.hash_strings(make_sliced_array(words))
    assert len(set(hashes)) == len(words)
    assert (arrays.hash_strings(pa.array(words[::-1]))[::-1] == hashes).all()


def test_slice_by_size_covers_all_rows_with_bounded_slices():
    sizes = np.array([3, 3, 50, 1, 9, 9, 2])
    slices = arrays.slice_by_size(sizes, 10)
    assert (
        np.concatenate([sizes[row_slice] for row_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[row_slice][1:].sum() < 10 for row_slice in slices)


@pytest.mark.parametrize(("memory_bytes", "computed"), [(1000, "abcd"), (1, "abbcacd")])
def test_word_cache_results_are_independent_of_memory_limit(memory_bytes, computed):
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or pc.ascii_upper(words),
        memory_bytes,
    )
    for words in ("aba", "bc", "", "acda"):
        results, indices = cache(pa.array(list(words), pa.string()))
        assert "".join(results.take(indices).to_pylist()) == words.upper()
    assert "".join(cache_misses) == computed


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert minimise(rosenbrock, np.zeros(2), 200) == pytest.approx([1, 1], abs=1e-3)
