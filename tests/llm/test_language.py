"""Test language identification against brute-force segmentation and on held-out documents."""

import math
import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketstrata.llm import language
from marketstrata.llm.corpus import held_out, read_documents
from marketstrata.llm.segmentation import Vocabulary, expected_counts, log_likelihoods
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    enumerate_texts,
    generate_text,
)
from tests.support.comparing import to_sorted_rows

PIECES = [b" a", b"ab", b"ba", b"aba", b" abab", b"bb", "é".encode()]
WORDS = ["a", "abab", "babba", "ébé", "ababababa"]


def enumerate_segmentations(data, pieces):
    if not data:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(pieces)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(data[len(piece) :], pieces)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    pieces = [
        syllable.encode() for syllables in SYLLABLES.values() for syllable in syllables
    ]
    return language.fit_language_model(
        make_documents_df(spark, [*rows, (20, "123", "digits"), (21, "ka", None)]),
        pieces,
    )


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = Vocabulary(PIECES)
    probabilities = (
        np.random.default_rng(0).dirichlet(np.ones(len(vocabulary.pieces)), 2).T
    )
    frequencies = np.arange(1, len(WORDS) + 1)
    likelihoods = []
    counts = np.zeros(len(probabilities))
    for word, frequency in zip(WORDS, frequencies):
        segmentations = enumerate_segmentations(f" {word}".encode(), vocabulary.pieces)
        likelihoods.append(
            sum(probabilities[piece_ids].prod(axis=0) for piece_ids in segmentations)
        )
        for piece_ids in segmentations:
            np.add.at(
                counts,
                piece_ids,
                frequency * probabilities[piece_ids, 0].prod() / likelihoods[-1][0],
            )

    words = pa.array(WORDS)
    assert log_likelihoods(words, vocabulary, np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert expected_counts(
        words, frequencies, vocabulary, np.log(probabilities[:, 0])
    ) == pytest.approx(counts)


def test_log_likelihood_includes_every_byte_of_long_word():
    scores = log_likelihoods(
        pa.array(["x中" * 100_000]), Vocabulary([]), np.full((256, 1), -math.log(256))
    )
    assert scores == pytest.approx(-400_001 * math.log(256))


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mostly_ve_text = f"{generate_text(1, 3000)} {generate_text(2, 9000, 've')}"
    texts = [generate_text(99, 5).upper(), mostly_ve_text, None, "", "12 + 3 — 📦"]
    predictions = language.identify_language(
        make_documents_df(spark, enumerate_texts(texts)), model
    )
    assert model.languages == ["ka", "ve"]
    assert to_sorted_rows(
        predictions.select("doc_id", "lang_pred", F.round("score", 2))
    ) == [
        (0, "ka", 1.0),
        (1, "ve", 1.0),
        *((doc_id, "und", 0.0) for doc_id in (2, 3, 4)),
    ]


def test_ties_resolve_to_first_language_and_are_filtered_out(spark, model):
    tied_model = model._replace(log_probabilities=model.log_probabilities[:, [0, 0]])
    documents = make_documents_df(spark, [(1, "kati")])
    assert language.identify_language(documents, tied_model).select(
        "lang_pred", "score"
    ).first() == ("ka", 0.5)
    assert language.filter_by_language(documents, tied_model).isEmpty()


def test_filter_keeps_only_requested_languages(spark, model):
    documents = make_documents_df(
        spark, enumerate_texts([generate_text(1, 9), generate_text(1, 9, "ve"), "42"])
    )
    assert to_sorted_rows(
        language.filter_by_language(documents, model).select("doc_id")
    ) == [(0,), (1,)]
    assert to_sorted_rows(
        language.filter_by_language(documents, model, ["ve"]).select("doc_id")
    ) == [(1,)]


@pytest.mark.parametrize("words", [40, 4000])
def test_filter_drops_mixed_text_gibberish_and_unknown_languages_at_any_length(
    spark, model, words
):
    rng = random.Random(0)

    # Build synthetic words from an unknown language's syllables or from random letters.
    def generate_from_parts(parts):
        return " ".join("".join(rng.choices(parts, k=4)) for _ in range(words))

    valid_texts = [
        generate_text(50, words),
        generate_text(50, words, "ve"),
        f"{generate_text(51, words)} {generate_text(52, words // 10, 've')}",
    ]
    valid_texts.append(generate_text(53, words) + " — 📦📦 12" * words)
    mixed_text = (
        f"{generate_text(54, words * 3 // 5)} {generate_text(55, words * 2 // 5, 've')}"
    )
    invalid_texts = [
        mixed_text,
        generate_from_parts(["ak", "it", "om", "ur", "nes", "ip"]),
        generate_from_parts(ascii_lowercase),
    ]
    documents = make_documents_df(spark, enumerate_texts(valid_texts + invalid_texts))
    assert language.identify_language(documents, model).where("score < 0.65").isEmpty()
    assert to_sorted_rows(
        language.filter_by_language(documents, model).select("doc_id")
    ) == [(0,), (1,), (2,), (3,)]


def test_share_is_fraction_of_word_bytes_in_predicted_language(spark, model):
    texts = [
        "kati moru kasen vélor",
        "kati moru kasen vélor " * 1000,
        "kati — 📦",
        "12",
        None,
    ]
    predictions = language.identify_language(
        make_documents_df(spark, enumerate_texts(texts)), model, share="share"
    )
    assert [
        row.share for row in predictions.orderBy("doc_id").collect()
    ] == pytest.approx([13 / 19, 13 / 19, 1, 0, 0])


def test_held_out_documents_are_excluded_from_training(spark):
    documents = make_documents_df(
        spark, [(seed, generate_text(seed, 20), "ka") for seed in range(20)]
    )
    mislabelled = documents.withColumn(
        "lang", F.when(held_out(), "held out").otherwise(F.col("lang"))
    )
    assert language.fit_corpus_language_model(mislabelled).languages == ["ka"]
    empty_model = language.fit_corpus_language_model(mislabelled.where(held_out()))
    assert set(
        to_sorted_rows(
            language.identify_language(documents, empty_model).select(
                "lang_pred", "score"
            )
        )
    ) == {("und", 0)}


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    predictions = (
        language.document_languages(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .toPandas()
    )
    assert len(predictions) == 1000 and predictions.score.between(0, 1).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.99
