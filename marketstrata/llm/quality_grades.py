"""Document quality classifier using ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed text feature and differ only in their ordered thresholds:

    P(grade > k | text) = sigmoid(weights . features(text) - threshold[k])

The cumulative probabilities are therefore monotonic, and yield both an expected grade and a tail probability
for filtering.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    hash_strings,
    mix64,
    get_utf8_buffers,
    offsets_to_row_indices,
    split_words,
)
from marketstrata.llm.corpus import held_out, read_documents, read_labels
from marketstrata.llm.fitting import (
    SparseRows,
    dot,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from marketstrata.llm.tasks import apply_text_udf, cache_per_worker
from marketstrata.storage.scratch import scratch_scope

# Grades derived from the corpus's quality and toxicity labels.
JUNK, TOXIC_PROSE, CLEAN_PROSE = 0, 1, 2

_MAX_ITERATIONS = 200


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return ord("a")
    if character.isupper():
        return ord("A")
    return ord("0") if character.isdigit() else byte


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint64)


class GradeModel(NamedTuple):
    """A fitted model: ascending ``grades``, the ascending ``thresholds`` between them, and one weight per bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def extract_text_features(texts: pa.Array, buckets: int) -> SparseRows:
    """Hash each text's words and word shapes into ``buckets`` and return their square-root relative frequencies.

    A shape encodes the character classes of a word's first byte and last two bytes, and whether it repeats the
    previous word. Shapes generalise to words not seen in training.
    """
    words, word_offsets = split_words(texts)
    word_hashes = hash_strings(pc.ascii_lower(words))
    text_indices = offsets_to_row_indices(word_offsets)
    data, byte_offsets = get_utf8_buffers(words)
    shapes = np.zeros(len(words), np.uint64)
    shapes[1:] = (word_hashes[1:] == word_hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    for positions in (
        byte_offsets[:-1],
        np.maximum(byte_offsets[1:] - 2, byte_offsets[:-1]),
        byte_offsets[1:] - 1,
    ):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[data[positions]]
    bucket_ids = np.concatenate(
        [word_hashes, mix64(shapes + GOLDEN_GAMMA)]
    ) % np.uint64(buckets)
    flat_indices, counts = np.unique(
        np.tile(text_indices, 2) * buckets + bucket_ids.view(np.int64),
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, buckets)
    values = np.sqrt(counts / np.diff(word_offsets)[rows]).astype(np.float32)
    return SparseRows(
        columns.astype(np.int32),
        values,
        rows.searchsorted(np.arange(len(word_offsets))),
    )


def _decode_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Decode ascending thresholds: the first parameter is used as is, and softplus maps the rest to positive gaps."""
    return np.cumsum(np.concatenate([parameters[:1], np.logaddexp(0, parameters[1:])]))


def penalised_loss(
    parameters: np.ndarray,
    features: SparseRows,
    levels: np.ndarray,
    buckets: int,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-penalised negative log-likelihood of the grade ``levels`` and its gradient.

    ``parameters`` holds the feature weights followed by the threshold parameters.
    """
    weights, raw_thresholds = np.split(parameters, [buckets])
    edges = np.concatenate([[-np.inf], _decode_thresholds(raw_thresholds), [np.inf]])
    scores = features.times(weights)
    lower = edges[levels] - scores
    upper = edges[levels + 1] - scores
    # Compute sigmoid(upper) - sigmoid(lower) as a product of three factors to avoid catastrophic cancellation.
    width = np.maximum(-np.expm1(lower - upper), np.finfo(float).tiny)
    loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)
    grad_lower = sigmoid(lower) + (1 - width) / width
    grad_upper = -sigmoid(-upper) - (1 - width) / width

    grad_thresholds = (
        np.bincount(levels, grad_lower, len(edges))
        + np.bincount(levels + 1, grad_upper, len(edges))
    )[1:-1]
    grad_raw_thresholds = np.cumsum(grad_thresholds[::-1])[::-1] * np.concatenate(
        [[1], sigmoid(raw_thresholds[1:])]
    )
    grad_weights = penalty * weights - features.transposed_times(
        grad_lower + grad_upper, buckets
    )
    return loss.sum() + penalty * dot(weights, weights) / 2, np.concatenate(
        [grad_weights, grad_raw_thresholds]
    )


def fit_grade_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 5000,
    buckets: int = 1 << 18,
    penalty: float = 0.1,
) -> GradeModel:
    """Fit a model to ``ratings`` (``doc_id`` and an integer ``grade``) using at most ``max_examples`` documents.

    Null grades and ratings of unknown documents are ignored. A document with several ratings uses the highest. If only
    one grade occurs, the model always predicts that grade; with no ratings, it always predicts 0.
    """

    def pack_features(texts: pa.Array) -> pa.Array:
        columns, values, offsets = extract_text_features(texts, buckets)
        return to_list_array(to_struct_array(column=columns, value=values), offsets)

    features_col = apply_text_udf(
        pack_features, "array<struct<column: int, value: float>>"
    )
    with scratch_scope():
        sample = sample_labelled_documents(
            documents, ratings.select("doc_id", "grade"), max_examples
        )
        examples = (
            sample.select("doc_id", "label", features_col.alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(
            grades if len(grades) else np.zeros(1, int), np.empty(0), np.zeros(buckets)
        )

    feature_lists = examples["features"].combine_chunks()
    columns, values = (field.to_numpy() for field in feature_lists.flatten().flatten())
    features = SparseRows(
        columns, values, lengths_to_offsets(feature_lists.value_lengths().to_numpy())
    )
    initial = np.zeros(buckets + len(grades) - 1)
    fitted = minimise(
        lambda params: penalised_loss(params, features, levels, buckets, penalty),
        initial,
        _MAX_ITERATIONS,
    )
    return GradeModel(grades, _decode_thresholds(fitted[buckets:]), fitted[:buckets])


def grade_documents(
    documents: DataFrame,
    model: GradeModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and a ``kept`` flag.

    A document is kept if its tail probability is at least ``min_probability``. Null or blank text gets the lowest grade
    with probability 1. Scoring reads only the text and needs no shuffle, so duplicate rows get identical results.
    """
    get_model = cache_per_worker(documents.sparkSession, lambda: model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        grades, thresholds, weights = get_model()
        features = extract_text_features(texts, len(weights))
        scores = np.where(
            np.diff(features.bounds) > 0, features.times(weights), -np.inf
        )
        tail_probs = np.vstack(
            [
                np.ones(len(texts)),
                sigmoid(scores - thresholds[:, None]),
                np.zeros(len(texts)),
            ]
        )
        expected = (grades[:, None] * -np.diff(tail_probs, axis=0)).sum(axis=0)
        return to_struct_array(
            expected=expected, tail=tail_probs[grades.searchsorted(min_grade)]
        )

    prediction = apply_text_udf(predict_batch, "expected double, tail double")
    output_columns = {
        "expected_grade": prediction["expected"],
        "tail_probability": prediction["tail"],
    }
    return documents.withColumns(
        {**output_columns, "kept": prediction["tail"] >= min_probability}
    )


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map the quality and toxicity labels to one of three grades. Prose with no toxicity label counts as clean."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, TOXIC_PROSE)
        .otherwise(CLEAN_PROSE)
    )
    return labels.filter(F.col("quality").isNotNull()).select(
        "doc_id", grade.alias("grade")
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is classified as prose rather than junk."""
    documents = read_documents(spark, data_dir)
    model = fit_grade_model(
        documents, labels_to_ratings(read_labels(spark, data_dir).filter(~held_out()))
    )
    graded = grade_documents(documents, model, min_grade=TOXIC_PROSE)
    return graded.select(
        "doc_id",
        "kept",
        "tail_probability",
        "expected_grade",
        held_out().alias("held_out"),
    )
