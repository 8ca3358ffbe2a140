"""Test line deduplication and quality rules against hand-computed cases and their reference SQL."""

import random

import pytest

from marketstrata.llm.corpus import read_documents
from marketstrata.llm.line_dedup import deduplicated_lines, drop_repeated_lines
from marketstrata.llm.quality_rules import (
    MEASURES,
    measure_texts,
    quality_rule_verdicts,
    remove_boilerplate,
)
from tests.llm.support import (
    make_documents_df,
    enumerate_texts,
    generate_text,
    write_corpus,
)
from tests.support.comparing import assert_same_rows, expected, to_sorted_rows


@pytest.fixture(scope="module")
def shuffled_lines_dir(tmp_path_factory):
    """Write a corpus from a small pool of lines that vary in case, padding and digits and straddle the length limit."""
    rng = random.Random(0)
    lines = [
        "x" * 39,
        "x" * 40,
        "É" * 40,
        "é" * 40,
        "📦" * 39,
        "",
        " ",
        "a # b | a # b |",
        "page  12",
        "Page 7",
    ]
    lines += [generate_text(seed, 12) for seed in range(60)]

    def sample_line():
        line = rng.choice(lines)
        return (
            rng.choice(["", "", " ", "\t\v", " "])
            + rng.choice([line, line.upper()])
            + rng.choice(["", "\r"])
        )

    texts = [
        None,
        "",
        "\n",
        *(
            "\n".join(sample_line() for _ in range(rng.randrange(12)))
            for _ in range(100)
        ),
    ]
    rows = [
        (doc_id, text, None, rng.choice(["web", "web", None]))
        for doc_id, text in enumerate(texts)
    ]
    return write_corpus(tmp_path_factory.mktemp("lines"), rows)


@pytest.mark.parametrize("query", [deduplicated_lines, quality_rule_verdicts])
@pytest.mark.parametrize("data", ["sample_dir", "shuffled_lines_dir"])
def test_query_matches_reference_sql(request, spark, query, data):
    data_dir = request.getfixturevalue(data)
    actual = query(spark, data_dir).toArrow()
    reference = expected(data_dir, query.__name__)
    assert (actual.column_names, actual.schema.types) == (
        reference.column_names,
        reference.schema.types,
    )
    assert_same_rows(actual, reference)


def test_duplicate_line_is_kept_only_in_last_document(spark):
    rows = [
        (1, "Shared\nown\nab"),
        (2, " shared\t\nab"),
        (3, "SHARED\nshared\nab"),
        (None, "shared\ntwice"),
        (6, None),
    ]
    rows += [(4, "twice"), (4, "twice"), (5, "twice"), (2, "other text\nshared")]
    deduplicated = drop_repeated_lines(
        make_documents_df(spark, rows), min_chars=3, min_documents=3
    )
    assert to_sorted_rows(
        deduplicated.select("doc_id", "kept_text", "n_lines", "n_dropped")
    ) == [
        (1, "own\nab", 3, 1),
        (2, "ab", 2, 1),
        (2, "other text", 2, 1),
        (3, "SHARED\nshared\nab", 3, 0),
        (4, "twice", 1, 0),
        (4, "twice", 1, 0),
        (5, "twice", 1, 0),
        (6, "", 1, 0),
        (None, "twice", 2, 1),
    ]


def test_measure_texts_computes_per_document_metrics(spark):
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "a a a": (3, 3, 0, 0, 0, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "a b c d a b c e f g h i": (12, 12, 0, 0, 6, False),
        "a b c d a b c d f g h i": (12, 12, 0, 0, 8, True),
        "a b c A b c": (6, 6, 0, 0, 0, False),
        "<📦>\n \n \n<📦>\n<📦> \n50%": (4, 12, 7, 1, 0, False),
        " ".join(map(str, [*range(100_000)] * 2)): (
            200_000,
            977_780,
            0,
            0,
            200_000,
            True,
        ),
    }
    metrics = measure_texts(
        make_documents_df(spark, enumerate_texts(cases)), min_words=4
    )
    assert metrics.orderBy("doc_id").select(*MEASURES, "base_failed").collect() == list(
        cases.values()
    )


def test_removes_boilerplate_per_host_and_flags_depleted_documents(spark):
    rows = [
        (1, "Page 1\nlong enough to stay", None, "a"),
        (2, "page  22\nshort", None, "a"),
        (3, "PAGE 3", None, "a"),
    ]
    rows += [
        (4, "page 4", None, "b"),
        (4, "page 4", None, "b"),
        (5, "page 5", None, "b"),
        (6, None, None, "a"),
    ]
    rows += [
        (doc_id, "page 0" if doc_id < 13 else f"own {'x' * doc_id}", None, None)
        for doc_id in range(10, 20)
    ]
    cleaned = remove_boilerplate(
        make_documents_df(spark, rows), max_documents=2, max_share=0.3, min_chars_left=6
    )
    assert cleaned.count() == len(rows)
    changed = cleaned.filter("n_lines_removed > 0 OR depleted")
    assert to_sorted_rows(
        changed.select("doc_id", "kept_text", "chars_left", "depleted")
    ) == [
        (1, "long enough to stay", 19, False),
        (2, "short", 5, True),
        (3, "", 0, True),
    ]


@pytest.mark.parametrize("host_size", [500, 50_000])
def test_shared_passage_verdict_is_independent_of_host_size(spark, tmp_path, host_size):
    # Synthetic passages shared by 20, 6 and 5 documents, on a host padded with one-word documents.
    texts = (
        [generate_text(1, 60)] * 20
        + [generate_text(2, 60)] * 6
        + [generate_text(3, 60)] * 5
    )
    texts += ["filler"] * (host_size - len(texts))
    data_dir = write_corpus(
        tmp_path,
        [(doc_id, text, None, "web") for doc_id, text in enumerate_texts(texts)],
    )
    verdicts = quality_rule_verdicts(spark, data_dir).toArrow().sort_by("doc_id")
    assert verdicts["kept"][:31].to_pylist() == [False] * 26 + [True] * 5
    assert verdicts["n_lines_removed"][:31].to_pylist() == [1] * 26 + [0] * 5
    assert_same_rows(verdicts, expected(data_dir, "quality_rule_verdicts"))


def test_metrics_are_computed_once_and_pruned_when_unused(spark, sample_dir):
    def count_array_sorts(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("sort_array")

    metrics = measure_texts(read_documents(spark, sample_dir))
    assert count_array_sorts(metrics.select("doc_id")) == 0
    assert (
        count_array_sorts(quality_rule_verdicts(spark, sample_dir))
        == count_array_sorts(metrics.select("n_repeat_words"))
        > 0
    )
