"""Test suffix arrays and benchmark matching against brute-force implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketstrata.llm import decontamination
from marketstrata.llm.suffix_arrays import build_suffix_array
from tests.llm.support import (
    make_benchmark_df,
    make_documents_df,
    enumerate_texts,
    generate_text,
    write_corpus,
)
from tests.support.comparing import assert_same_rows, expected, to_sorted_rows


def generate_small_vocab_texts(seed, num_texts, max_words):
    """Generate texts from a vocabulary small enough that long matches occur by chance."""
    rng = random.Random(seed)
    vocabulary = ["a ", "A, ", "b\n", "b_", "É ", "é!", f"only{seed} "]
    return [
        None,
        "?!",
        *(
            "".join(
                rng.choices(
                    vocabulary, [9, 9, 9, 9, 1, 1, 1], k=rng.randint(2, max_words)
                )
            )
            for _ in range(num_texts)
        ),
    ]


TEXTS = generate_small_vocab_texts(1, 40, 40)
ITEMS = generate_small_vocab_texts(2, 12, 16)


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_all_matches():
    """Yield (length, item ID, item offset, document ID, document offset) for every matching word sequence."""
    for item_id, item_words in enumerate_texts(map(words_of, ITEMS)):
        for doc_id, doc_words in enumerate_texts(map(words_of, TEXTS)):
            for item_offset in range(len(item_words)):
                for doc_offset in range(len(doc_words)):
                    is_equal = [
                        *(
                            a == b
                            for a, b in zip(
                                item_words[item_offset:], doc_words[doc_offset:]
                            )
                        ),
                        False,
                    ]
                    if is_equal[0]:
                        yield is_equal.index(
                            False
                        ), item_id, item_offset, doc_id, doc_offset


@given(st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 3]), max_size=60))
@settings(deadline=None)
def test_suffix_array_sorts_all_suffixes(word_ids):
    word_ids = [*word_ids, 0]
    suffix_array = build_suffix_array(np.array(word_ids)).tolist()
    suffixes = [word_ids[start : word_ids.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == np.flatnonzero(
        word_ids
    ).tolist() and suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    ("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (150, 120)]
)
def test_hits_and_longest_matches_are_independent_of_shard_and_block_size(
    spark, shard_bytes, block_bytes
):
    documents = make_documents_df(spark, enumerate_texts(TEXTS))
    benchmark = make_benchmark_df(spark, enumerate_texts(ITEMS))
    matches = list(find_all_matches())
    results = decontamination.find_contamination(
        documents, benchmark, 7, shard_bytes, block_bytes
    ).collect()
    assert len(results) == len(TEXTS) and {row.contaminated for row in results} == {
        False,
        True,
    }
    for row in results:
        doc_matches = [match for match in matches if match[3] == row.doc_id]
        hits = [
            match
            for match in doc_matches
            if match[0] >= min(7, len(words_of(ITEMS[match[1]])))
        ]
        hit_positions = {
            doc_offset + i for length, *_, doc_offset in hits for i in range(length)
        }
        assert {
            pos for span in row.spans for pos in range(*span)
        } == hit_positions and row.n_hit == len(hit_positions)
        assert row["items"] == sorted({str(match[1]) for match in hits})
        longest = max(
            doc_matches, key=lambda match: (match[0], -match[4]), default=(0, None)
        )
        assert (row.longest_match, row.longest_match_at) == (longest[0], longest[-1])

    longest = {
        match[1]: match
        for match in sorted(
            matches, key=lambda match: (-match[0], *match[2:]), reverse=True
        )
    }
    assert_same_rows(
        decontamination.find_longest_matches(
            documents, benchmark, shard_bytes, block_bytes
        ),
        [
            (str(item_id), length, *location)
            for length, item_id, *location in longest.values()
        ],
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    for data_dir in (
        sample_dir,
        write_corpus(
            tmp_path, enumerate_texts(TEXTS), benchmark=enumerate_texts(ITEMS)
        ),
    ):
        assert_same_rows(
            decontamination.benchmark_contamination(spark, data_dir),
            expected(data_dir, "benchmark_contamination"),
        )


def test_long_copied_passage_and_repetitive_text_are_fully_matched(spark):
    long_text = generate_text(0, 5000)
    documents = make_documents_df(
        spark, [(1, f"before {long_text} after"), (2, "again " * 100_000)]
    )
    result = decontamination.find_contamination(
        documents, make_benchmark_df(spark, [(1, long_text), (2, "again " * 30)])
    )
    assert to_sorted_rows(
        result.select("doc_id", "n_hit", "longest_match", "longest_match_at")
    ) == [(1, 5000, 5000, 1), (2, 100_000, 30, 0)]


def test_drops_all_rows_of_contaminated_doc_id_even_with_null_item_id(spark):
    rows = [
        (1, "a leak"),
        (1, "clean"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, "clean"),
        (4, "leaks"),
    ]
    benchmark = make_benchmark_df(spark, [(None, "Leak!"), (1, None)])
    decontaminated = decontamination.drop_contaminated(
        make_documents_df(spark, rows), benchmark
    )
    assert to_sorted_rows(decontaminated.select("doc_id", "text")) == to_sorted_rows(
        rows[2:]
    )
    assert decontamination.drop_contaminated(
        make_documents_df(spark, [(None, "leak")]), benchmark
    ).isEmpty()
