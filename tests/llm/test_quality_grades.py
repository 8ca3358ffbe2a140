"""Tests for the ordinal regression gradient and predicted grades on unseen documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from marketstrata.llm import quality_grades
from marketstrata.llm.corpus import read_labels
from marketstrata.llm.fitting import sample_labelled_documents
from marketstrata.operators.frames import create_literal_df
from tests.llm.support import make_documents_df, enumerate_texts, generate_text

GRADES = (1, 2, 4, 7)


def generate_graded_text(seed, level):
    """Generate synthetic text with fewer corrupted words at higher quality levels."""
    rng = random.Random(seed)
    return " ".join(
        f"{word}###" if rng.random() > (level + 1) / 4 else word
        for word in generate_text(seed, 200).split()
    )


def make_ratings_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, grade int")


def test_gradient_matches_finite_differences():
    features = quality_grades.extract_text_features(
        pa.array([generate_graded_text(seed, seed % 4) for seed in range(12)]), 16
    )
    params = np.random.default_rng(0).normal(size=16 + 3)

    def loss_and_gradient(x):
        return quality_grades.penalised_loss(x, features, np.arange(12) % 4, 16, 0.5)

    numerical_gradient = [
        (loss_and_gradient(params + step)[0] - loss_and_gradient(params - step)[0])
        / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert loss_and_gradient(params)[1] == pytest.approx(
        numerical_gradient, rel=1e-4, abs=1e-6
    )


def test_model_separates_four_grades_with_shared_weights(spark):
    documents_df = make_documents_df(
        spark,
        [
            *((seed, generate_graded_text(seed, seed % 4)) for seed in range(400)),
            (400, None),
        ],
    )
    ratings_df = make_ratings_df(
        spark,
        [*((seed, GRADES[seed % 4]) for seed in range(300)), (301, None), (999, 9)],
    )
    model = quality_grades.fit_grade_model(documents_df, ratings_df)
    assert tuple(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()

    *held_out_rows, null_text_row = (
        quality_grades.grade_documents(documents_df, model, min_grade=3)
        .orderBy("doc_id")
        .collect()[300:]
    )
    assert (
        np.mean(
            [abs(row.expected_grade - GRADES[row.doc_id % 4]) for row in held_out_rows]
        )
        < 0.3
    )
    assert all(row.kept == (GRADES[row.doc_id % 4] >= 3) for row in held_out_rows)
    assert (
        null_text_row.expected_grade,
        null_text_row.tail_probability,
        null_text_row.kept,
    ) == (1, 0, False)


@pytest.mark.parametrize(
    ("ratings", "wanted"), [([], (0.0, 0.0, False)), ([(0, 3)], (3.0, 1.0, True))]
)
def test_fewer_than_two_grades_yields_constant_model(spark, ratings, wanted):
    documents_df = make_documents_df(spark, enumerate_texts(["some words"]))
    graded_df = quality_grades.grade_documents(
        documents_df,
        quality_grades.fit_grade_model(documents_df, make_ratings_df(spark, ratings)),
        1,
    )
    assert (
        graded_df.select("expected_grade", "tail_probability", "kept").first() == wanted
    )


def test_training_sample_is_bounded_and_deduplicated(spark):
    documents_df = make_documents_df(
        spark, [(doc_id % 30, "text") for doc_id in range(60)]
    )
    labels_df = make_ratings_df(
        spark, [(doc_id % 50, doc_id // 50) for doc_id in range(100)]
    )
    sample = sample_labelled_documents(documents_df, labels_df, 20).collect()
    assert len(sample) == len({row.doc_id for row in sample}) == 20 and {
        row.label for row in sample
    } == {1}


def test_quality_filter_accuracy_on_held_out_sample(spark, sample_dir):
    graded_pdf = (
        quality_grades.document_grades(spark, sample_dir)
        .join(read_labels(spark, sample_dir), "doc_id")
        .toPandas()
    )
    assert (graded_pdf.kept == (graded_pdf.quality == 1))[
        graded_pdf.held_out
    ].mean() >= 0.97
