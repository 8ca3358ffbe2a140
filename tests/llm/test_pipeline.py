"""Test each stage of the pipeline from documents to token shards."""

from collections import Counter

import corpus_pipeline
from marketstrata.llm.token_shards import read_token_shards
from marketstrata.storage.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.comparing import expected

QUESTION = generate_text("question", 15)
CLEAN_ROWS = [
    (100 + seed, generate_text(100 + seed, 900), "ka", "books" if seed < 3 else "web")
    for seed in range(40)
]
INJECTED_ROWS = [
    (200, "12 34 --", "ka", "web"),
    (201, CLEAN_ROWS[5][1].upper(), "ka", "web"),
    (202, f"{CLEAN_ROWS[6][1]} kati", "ka", "books"),
    (203, f"{generate_text(203, 50)} {QUESTION}", "ka", "web"),
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, QUESTION), (2, None)])
    stage_dfs = [
        with_conflicting_columns(
            make_documents_df(spark, make_edge_case_rows() + CLEAN_ROWS + INJECTED_ROWS)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))

    raw, language_filtered, deduplicated, decontaminated, mixed, exported = (
        Counter(df.collect()) for df in stage_dfs
    )

    def count_doc_ids(row_counts):
        return Counter(row.doc_id for row in row_counts.elements())

    assert (
        all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
        and mixed.keys() <= raw.keys()
    )
    assert count_doc_ids(raw - language_filtered).keys() - {2**62} == {
        -4,
        5,
        6,
        None,
        200,
    }
    assert count_doc_ids(language_filtered - deduplicated) == Counter(
        [1, 2, 3, 201, 202]
    )
    assert count_doc_ids(deduplicated - decontaminated) == Counter([203])
    assert {mixed[row] for row in decontaminated if row.source == "web"} == {0, 1}
    assert (
        min(mixed[row] for row in decontaminated if row.source != "web") >= 1
        and max(mixed.values()) > 1
    )
    assert count_doc_ids(exported) == count_doc_ids(mixed)


def test_sample_shards_exclude_duplicates_and_contaminated_documents(
    spark, sample_dir, tmp_path
):
    exported = corpus_pipeline.run(
        spark, sample_dir, str(tmp_path / "shards")
    ).toArrow()
    duplicates = expected(
        sample_dir,
        "near_duplicate_groups",
        "SELECT doc_id FROM result WHERE doc_id <> component_id",
    )
    contaminated = expected(
        sample_dir,
        "benchmark_contamination",
        "SELECT doc_id FROM result WHERE contaminated",
    )
    # Over a third of this French document is in another language.
    mixed_language_id = 39
    excluded_ids = {
        mixed_language_id,
        *duplicates["doc_id"].to_pylist(),
        *contaminated["doc_id"].to_pylist(),
    }
    assert set(exported["doc_id"].to_pylist()) == set(range(1000)) - excluded_ids
    assert (
        read_token_shards(spark, str(tmp_path / "shards")).count() == exported.num_rows
    )


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
