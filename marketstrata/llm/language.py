"""Language identification using unigram models over a public subword vocabulary (based on Kudo, ACL 2018).

Each language has its own probability distribution over the same subword pieces. The likelihood of a text is summed
over all segmentations with the forward algorithm, which avoids bias towards any one language's segmentation. Texts are
lowercased and split on non-letter ASCII characters, so the likelihood factorises over words and each distinct word is
scored only once.

The posterior only ranks the trained languages, and approaches 1 for almost any long text. To check that a text is
actually in the predicted language, use the share of the text attributed to it, which does not grow with text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.arrays import (
    LETTERS,
    RaggedWords,
    to_list_array,
    to_struct_array,
    row_sums,
    offsets_to_row_indices,
    split_words,
)
from marketstrata.llm.corpus import (
    held_out,
    read_documents,
    get_tokenizer_path,
    make_unique_column_name,
    text_or_empty,
)
from marketstrata.llm.segmentation import (
    Vocabulary,
    expected_counts,
    log_likelihoods,
    read_pieces,
)
from marketstrata.llm.tasks import (
    CHUNK_BYTES,
    WordCache,
    apply_text_udf,
    cache_per_worker,
)
from marketstrata.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Smoothing weights for interpolating each language with the mean of all languages and with the uniform distribution.
_POOLED_SHARE, _UNIFORM_SHARE = 0.01, 0.001
# Up to this many languages, memory per byte of text is low enough to use the default chunk size.
_SMALL_LANGUAGE_COUNT = 16
_SAMPLING_BUCKETS = 1 << 40
# A word is foreign to a language if an alternative is this many times more likely, so shared words are not foreign.
_FOREIGN_ODDS = 20


class LanguageModel(NamedTuple):
    """Log probabilities of each vocabulary piece (rows) in each language (columns)."""

    languages: list[str]
    vocabulary: Vocabulary
    log_probabilities: np.ndarray


def _words(texts: pa.Array) -> RaggedWords:
    return split_words(pc.utf8_lower(texts), LETTERS)


def _count_sampled_words(
    labelled: DataFrame, doc_counts: dict[str, int], examples_per_language: int
) -> DataFrame:
    language_index = (
        F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    )
    rate = F.lit(
        [examples_per_language / doc_count for doc_count in doc_counts.values()]
    )[language_index]
    sample = labelled.filter(
        F.pmod(F.xxhash64("doc_id", "text"), _SAMPLING_BUCKETS)
        < rate * _SAMPLING_BUCKETS
    )
    words = apply_text_udf(lambda texts: to_list_array(*_words(texts)), "array<string>")
    return (
        sample.select(language_index.alias("language"), F.explode(words).alias("word"))
        .groupBy("language", "word")
        .count()
    )


def _run_em_step(
    word_counts: DataFrame,
    get_vocabulary: Callable[[], Vocabulary],
    log_probs: np.ndarray,
) -> np.ndarray:
    """Run one expectation-maximisation step. Only one count per language and piece is collected to the driver."""
    log_probs_bc = word_counts.sparkSession.sparkContext.broadcast(log_probs)

    def count_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probs_bc.value.shape)
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["language"], language))
                words = language_batch["word"].cast(pa.string())
                occurrences = language_batch["count"].to_numpy()
                counts[:, language] += expected_counts(
                    words,
                    occurrences,
                    get_vocabulary(),
                    log_probs_bc.value[:, language],
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "uses": counts.flat[cells]})

    partial_counts = word_counts.mapInArrow(count_pieces, "cell long, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(log_probs.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    piece_probs = counts / np.maximum(counts.sum(axis=0), 1)
    background = _POOLED_SHARE * piece_probs.mean(
        axis=1, keepdims=True
    ) + _UNIFORM_SHARE / len(piece_probs)
    return np.log(
        (1 - _POOLED_SHARE - _UNIFORM_SHARE) * piece_probs + background
    ).astype(np.float32)


def fit_language_model(
    documents: DataFrame,
    pieces: Sequence[bytes],
    examples_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` by expectation maximisation.

    About ``examples_per_language`` whole documents per language are sampled by hash; languages with fewer are used in
    full. Rows with no language or no letters are ignored, and if no rows remain the model has no languages. The model
    takes four bytes per piece and language, regardless of corpus size.
    """
    vocabulary = Vocabulary(pieces)
    labelled = documents.select(
        "doc_id", text_or_empty().alias("text"), F.col("lang").cast("string")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    log_probs = np.full(
        (len(vocabulary.pieces), len(doc_counts)),
        -np.log(len(vocabulary.pieces)),
        np.float32,
    )
    if doc_counts:
        get_vocabulary = cache_per_worker(documents.sparkSession, lambda: vocabulary)
        with scratch_scope():
            word_counts = materialize(
                _count_sampled_words(labelled, doc_counts, examples_per_language)
            )
            for _ in range(iterations):
                log_probs = _run_em_step(word_counts, get_vocabulary, log_probs)
    return LanguageModel(list(doc_counts), vocabulary, log_probs)


def _compute_language_shares(
    words: RaggedWords, scores: np.ndarray, positions: np.ndarray, languages: np.ndarray
) -> np.ndarray:
    """Return each text's byte-weighted share of words that are not foreign to its entry in ``languages``.

    Words with no letters are ignored. ``scores`` has one row of log likelihoods per distinct word, and ``positions``
    maps each of ``words`` to its row.
    """
    occurrence_indices = np.empty(len(scores), np.int64)
    occurrence_indices[positions] = np.arange(len(positions))
    distinct_words = words.values.take(occurrence_indices)
    word_bytes = pc.if_else(
        pc.match_substring_regex(distinct_words, r"\pL"),
        pc.binary_length(distinct_words),
        0,
    ).to_numpy()
    in_language_bytes = word_bytes[:, None] * (
        scores.max(axis=1, keepdims=True) - scores < np.log(_FOREIGN_ODDS)
    )
    in_language_totals = row_sums(
        in_language_bytes[positions, languages[offsets_to_row_indices(words.bounds)]],
        words.bounds,
    )
    return in_language_totals / np.maximum(
        row_sums(word_bytes[positions], words.bounds), 1
    )


class _LanguageIdentifier:
    def __init__(self, model: LanguageModel, with_share: bool) -> None:
        self._model, self._with_share = model, with_share
        self._columns = model.log_probabilities
        if with_share:
            # A uniform distribution over pieces models random letters and languages not seen in training.
            uniform = np.full(
                len(self._columns), -np.log(len(self._columns)), np.float32
            )
            self._columns = np.column_stack([self._columns, uniform])
        self._word_scores = WordCache(self._log_likelihoods)

    def _log_likelihoods(self, words: pa.Array) -> pa.Array:
        scores = log_likelihoods(words, self._model.vocabulary, self._columns).astype(
            np.float32
        )
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), self._columns.shape[1])

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        scores, positions = self._word_scores(words.values)
        scores_by_word = scores.flatten().to_numpy().reshape(-1, self._columns.shape[1])
        scores_by_language = scores_by_word.T[: len(self._model.languages)]
        totals = np.stack(
            [
                row_sums(word_scores.astype(float)[positions], words.bounds)
                for word_scores in scores_by_language
            ]
        )
        posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        best_indices = totals.argmax(axis=0)
        labels = pa.array(self._model.languages).take(best_indices)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        result = {
            "lang": pc.if_else(has_letter, labels, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0.0),
        }
        if self._with_share:
            result["share"] = _compute_language_shares(
                words, scores_by_word, positions, best_indices
            )
        return to_struct_array(**result)


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    prediction: str = "lang_pred",
    score: str = "score",
    share: str | None = None,
) -> DataFrame:
    """Add each text's most likely language and its posterior probability under equal priors, without a shuffle.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties
    are broken alphabetically. The prediction depends only on the text, so duplicate rows get the same result.

    If ``share`` is given, add a column of that name with the byte-weighted share of words that are not foreign to the
    predicted language. A word is foreign if it is twenty times more likely under another language or under a uniform
    distribution over pieces. Words with no letters are ignored, and ``und`` has a share of 0.
    """
    metric_fields = {score: "score", share: "share"} if share else {score: "score"}
    if not model.languages:
        return documents.withColumns(
            {
                prediction: F.lit(UNDETERMINED),
                **dict.fromkeys(metric_fields, F.lit(0.0)),
            }
        )
    chunk_bytes = (
        CHUNK_BYTES
        * _SMALL_LANGUAGE_COUNT
        // max(len(model.languages), _SMALL_LANGUAGE_COUNT)
    )
    get_identifier = cache_per_worker(
        documents.sparkSession, lambda: _LanguageIdentifier(model, bool(share))
    )
    metric_schema = ", ".join(f"{field} double" for field in metric_fields.values())
    result = apply_text_udf(
        lambda texts: get_identifier()(texts),
        f"lang string, {metric_schema}",
        chunk_bytes,
    )
    return documents.withColumns(
        {
            prediction: result["lang"],
            **{name: result[field] for name, field in metric_fields.items()},
        }
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    min_share: float = 0.65,
) -> DataFrame:
    """Return the documents written in one of ``languages`` (by default, any trained language), unchanged.

    The predicted language needs a posterior of at least ``min_score``, which excludes ties, and a share of at least
    ``min_share``, which excludes mixed-language texts, random letters and unseen languages regardless of text length.
    """
    prediction, score, share = (
        make_unique_column_name(documents, name)
        for name in ("prediction", "score", "share")
    )
    is_target_language = F.col(prediction).isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_language(documents, model, prediction, score, share)
    is_confident = (F.col(score) >= min_score) & (F.col(share) >= min_share)
    return predictions.filter(is_target_language & is_confident).drop(
        prediction, score, share
    )


def fit_corpus_language_model(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Fit a model for the languages in the corpus, excluding held-out documents."""
    return fit_language_model(
        documents.filter(~held_out()),
        read_pieces(get_tokenizer_path(VOCABULARY_FILE, tokenizer_dir)),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted language and confidence score for each document."""
    documents = read_documents(spark, data_dir)
    predictions = identify_language(documents, fit_corpus_language_model(documents))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
