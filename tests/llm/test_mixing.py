"""Test temperature mixing against targets computed in plain Python."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from marketstrata.llm.mixing import apply_mixture, plan_mixture, source_mixture
from tests.llm.support import make_documents_df
from tests.support.comparing import to_sorted_rows

SOURCES = ["web"] * 900 + ["books"] * 90 + [None] * 10
ROWS = [
    (doc_id, "word " * (doc_id % 19), None, source)
    for doc_id, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = {
    source: sum(len(row[1].split()) + 1 for row in ROWS if row[3] == source)
    for source in set(SOURCES)
}


def compute_expected_weights(exponent):
    total = sum(tokens**exponent for tokens in TOKENS_BY_SOURCE.values())
    return {
        source: tokens**exponent / total for source, tokens in TOKENS_BY_SOURCE.items()
    }


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents_df(spark, ROWS)


@pytest.fixture(scope="module")
def mixture(documents):
    return plan_mixture(documents, target_entropy=0.7, max_epochs=50, block_tokens=100)


def test_exponent_meets_target_entropy(mixture):
    weights = compute_expected_weights(mixture.exponent)
    assert dict(mixture.weights.select("source", "weight").collect()) == pytest.approx(
        weights
    )
    assert -sum(
        weight * math.log(weight, 3) for weight in weights.values()
    ) == pytest.approx(0.7, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy(documents):
    exponent = plan_mixture(documents, target_entropy=1, max_epochs=2).exponent
    assert compute_expected_weights(exponent)[None] * sum(
        TOKENS_BY_SOURCE.values()
    ) / TOKENS_BY_SOURCE[None] == pytest.approx(2, abs=1e-5)
    assert plan_mixture(documents, budget=100, target_entropy=1).exponent == 0
    with pytest.raises(ValueError, match="cannot fill"):
        plan_mixture(documents, budget=10**9)


def test_each_source_fills_budget_with_full_epochs_and_one_partial_epoch(mixture):
    draws = mixture.draws.orderBy("offset").collect()
    for source, budget in mixture.weights.select("source", "budget").collect():
        source_draws = [draw for draw in draws if draw.source == source]
        *offsets, total_tokens = accumulate(
            (draw.n_tokens for draw in source_draws), initial=0
        )
        assert [draw.offset for draw in source_draws] == offsets and offsets[
            -1
        ] < budget <= total_tokens
        draw_counts = Counter(draw.doc_id for draw in source_draws)
        full_epochs = budget // TOKENS_BY_SOURCE[source]
        assert {draw_counts[row[0]] for row in ROWS if row[3] == source} <= {
            full_epochs,
            full_epochs + 1,
        }
    first_epoch, second_epoch = (
        [draw.doc_id for draw in draws if draw.source == "books" and draw.epoch == n]
        for n in (0, 1)
    )
    assert first_epoch[:20] != second_epoch[:20] and first_epoch != sorted(first_epoch)


def test_plan_depends_on_seed_but_not_partitioning(documents, mixture):
    def collect_draws(seed):
        return to_sorted_rows(
            plan_mixture(
                documents.repartition(7), None, 0.7, 50, block_tokens=100, seed=seed
            ).draws
        )

    assert collect_draws(0) == to_sorted_rows(mixture.draws) != collect_draws(1)


def test_apply_mixture_returns_one_row_per_draw(documents, mixture):
    assert to_sorted_rows(apply_mixture(documents, mixture)) == to_sorted_rows(
        [ROWS[draw.doc_id] for draw in mixture.draws.collect()]
    )


def test_balanced_sources_are_unchanged_including_edge_case_rows(spark):
    rows = [
        (1, "x", None, "a"),
        (1, "x", None, "a"),
        (None, None, None, "b"),
        (2, "", None, "b"),
    ]
    documents = make_documents_df(spark, rows)
    mixture = plan_mixture(documents, tokens=F.length("text"))
    assert mixture.exponent == 1 and to_sorted_rows(
        apply_mixture(documents, mixture)
    ) == to_sorted_rows(rows)


def test_source_mixture_uses_no_python_udfs(spark, sample_dir):
    draws = source_mixture(spark, sample_dir)
    assert draws.select("source").distinct().count() == 20
    assert not any(
        keyword in draws._jdf.queryExecution().toString()
        for keyword in ("Python", "Arrow", "Pandas")
    )
