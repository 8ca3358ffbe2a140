"""Test every operator on edge-case rows with conflicting column names, and every query on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketstrata.llm import (
    decontamination,
    language,
    line_dedup,
    mixing,
    near_duplicates,
    quality_grades,
    quality_rules,
    surrogates,
    token_shards,
    toxicity,
)
from marketstrata.operators.frames import create_literal_df
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_benchmark_df,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.comparing import assert_same_rows


def make_labels_df(documents):
    rows = [(1, 1, 0), (3, 0, 1), (3, None, None), (-4, 0, 1), (5, 0, 0), (None, 1, 1)]
    return with_conflicting_columns(
        create_literal_df(
            documents.sparkSession, rows, "doc_id long, grade int, toxic int"
        )
    )


# Each operator and its expected output row count for the edge-case rows.
OPERATORS = {
    "language": (
        lambda df: language.identify_language(
            df, language.fit_language_model(df, [b"ka"])
        ),
        14,
    ),
    "mixing": (
        lambda df: mixing.apply_mixture(df, mixing.plan_mixture(df, max_epochs=1)),
        14,
    ),
    "grades": (
        lambda df: quality_grades.grade_documents(
            df, quality_grades.fit_grade_model(df, make_labels_df(df)), 1
        ),
        14,
    ),
    "rules": (
        lambda df: quality_rules.remove_boilerplate(
            quality_rules.measure_texts(df), max_documents=1
        ),
        14,
    ),
    "tokens": (token_shards.export_tokens, 14),
    "surrogates": (
        lambda df: surrogates.replace_personal_data(df, b"a key made up for the test"),
        14,
    ),
    "toxicity": (
        lambda df: toxicity.score_toxicity(
            df, toxicity.fit_toxicity_model(df, make_labels_df(df))
        ),
        14,
    ),
    "leaks": (
        lambda df: decontamination.drop_contaminated(
            df, make_benchmark_df(df.sparkSession, [])
        ),
        14,
    ),
    "duplicates": (near_duplicates.drop_near_duplicates, 11),
    "lines": (lambda df: line_dedup.drop_repeated_lines(df, min_documents=2), 14),
}

QUERIES = (
    language.document_languages,
    mixing.source_mixture,
    quality_grades.document_grades,
    quality_rules.quality_rule_verdicts,
    token_shards.token_shard_index,
    surrogates.pseudonymised_documents,
    toxicity.toxicity_scores,
    decontamination.benchmark_contamination,
    near_duplicates.near_duplicate_groups,
    line_dedup.deduplicated_lines,
)


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved_or_replaced_without_affecting_results(spark, name):
    operator, row_count = OPERATORS[name]
    documents = make_documents_df(spark, make_edge_case_rows())
    with ThreadPoolExecutor() as pool:
        baseline, with_extras = pool.map(
            lambda df: operator(df).toArrow(),
            [documents, with_conflicting_columns(documents)],
        )
    assert baseline.num_rows == row_count
    assert_same_rows(with_extras.select(baseline.column_names), baseline)
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMN_NAMES
        if column.lower() not in baseline.column_names and name != "tokens"
    ]
    extras = with_extras.drop_columns(baseline.column_names)
    assert (
        extras.to_pylist()
        == [dict.fromkeys(passthrough_columns, "untouched")] * row_count
    )


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(max_workers=5) as pool:
        assert list(
            pool.map(lambda query: query(spark, data_dir).collect(), QUERIES)
        ) == [[]] * len(QUERIES)
