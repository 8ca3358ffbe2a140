"""Toxicity scoring of deobfuscated text (see ``deobfuscation``).

Texts are scored by logistic regression over word stems (prefixes and whole words). A stem counts once per distinct
word that matches it, and weights are non-negative, so benign words can never offset a toxic one. An L1 penalty
selects among the candidate stems, so the lexicon size is determined by the labelled data.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.arrays import (
    LETTERS_AND_DIGITS,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    split_words,
)
from marketstrata.llm.corpus import held_out, read_documents, read_labels
from marketstrata.llm.deobfuscation import (
    Deobfuscator,
    fit_character_model,
    deobfuscate_texts,
)
from marketstrata.llm.fitting import (
    SparseRows,
    dot,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from marketstrata.llm.tasks import apply_text_udf, cache_per_worker
from marketstrata.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

# Words are padded with a trailing space to distinguish a whole word from the prefix of a longer one.
_STEM_LENGTHS = (4, 5, 6, 7, 8, 32)
_MAX_ITERATIONS = 500


class ToxicityModel(NamedTuple):
    """Fitted parameters: the character model for deobfuscation, the stem weights, and the bias in log odds."""

    character_model: np.ndarray
    lexicon: dict[str, float]
    bias: float


def _find_stem_occurrences(
    texts: pa.Array, stems: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's stem indices, once per distinct matching word, as a ragged ``(values, offsets)`` array."""
    words, offsets = split_words(texts, LETTERS_AND_DIGITS)
    encoded = words.dictionary_encode()
    padded_words = pc.binary_join_element_wise(encoded.dictionary, "", " ")
    word_ids = encoded.indices.to_numpy()
    prefixes = (
        pc.utf8_slice_codeunits(padded_words, 0, length) for length in _STEM_LENGTHS
    )
    stem_ids = np.column_stack(
        [pc.index_in(prefix, stems).fill_null(-1).to_numpy() for prefix in prefixes]
    )
    is_match = (stem_ids >= 0) & (np.diff(stem_ids, prepend=-1) != 0)
    counts = is_match.sum(axis=1)

    matches = np.flatnonzero(counts[word_ids])
    radix = len(padded_words) + 1
    row_indices, word_ids = np.divmod(
        np.unique(offsets_to_row_indices(offsets)[matches] * radix + word_ids[matches]),
        radix,
    )
    occurrences = stem_ids[is_match][
        concat_ranges(lengths_to_offsets(counts)[word_ids], counts[word_ids])
    ]
    return (
        occurrences,
        lengths_to_offsets(counts[word_ids])[
            row_indices.searchsorted(np.arange(len(offsets)))
        ],
    )


def _select_candidate_stems(examples: DataFrame) -> list[str]:
    """Return the stems that occur in toxic examples more than once and more often than the base rate predicts."""
    words = apply_text_udf(
        lambda texts: to_list_array(*split_words(texts, LETTERS_AND_DIGITS)),
        "array<string>",
    )
    occurrences = examples.select(
        "label", F.explode(F.array_distinct(words)).alias("word")
    )
    aggregations = {"uses": F.sum("uses"), "toxic": F.sum("toxic")}
    word_counts = occurrences.groupBy("word").agg(
        F.count("*").alias("uses"), F.sum("label").alias("toxic")
    )
    word_counts, totals = materialize_with_metrics(word_counts, **aggregations)
    if not totals["toxic"]:
        return []
    padded_word = F.concat("word", F.lit(" "))
    stems = F.array_distinct(
        F.array(*(F.substring(padded_word, 1, length) for length in _STEM_LENGTHS))
    )
    toxic_count = F.col("toxic")
    expected_count = F.col("uses") * (totals["toxic"] / totals["uses"])
    candidates = (
        word_counts.withColumn("stem", F.explode(stems))
        .groupBy("stem")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter((toxic_count > 1) & (toxic_count > expected_count))
    )
    return sorted(candidates.select("stem").toArrow()["stem"].to_pylist())


def _fit_weights(
    features: SparseRows, labels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Each weight is a scaled square, making it non-negative and its L1 penalty smooth.

    Some benign stems correlate with the toxic label by chance, by about the square root of their count. A stem's
    penalty therefore grows with the square root of its non-toxic count, and equals ``penalty`` when that is zero.
    """
    scales = 1 / np.sqrt(1 + features.transposed_times(1 - labels, n_features))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        roots, bias = params[:-1], params[-1]
        logits = features.times(scales * roots**2) + bias
        errors = sigmoid(logits) - labels
        loss = (np.logaddexp(0, logits) - labels * logits).sum() + penalty * dot(
            roots, roots
        )
        gradient = scales * features.transposed_times(errors, n_features) + penalty
        return loss, np.append(2 * roots * gradient, errors.sum())

    solution = minimise(
        loss_and_gradient, np.append(np.full(n_features, 0.1), -3.0), _MAX_ITERATIONS
    )
    return np.round(scales * solution[:-1] ** 2, 3), float(solution[-1])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Fit the character model on all documents and the lexicon on at most ``max_examples`` labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null and unmatched labels are ignored, and conflicting labels
    resolve to toxic. If there are no toxic examples, the lexicon is empty and every text scores low.
    """
    character_model = fit_character_model(documents)
    with scratch_scope():
        sample = sample_labelled_documents(
            documents, labels.select("doc_id", F.col("toxic").cast("int")), max_examples
        )
        deobfuscated = deobfuscate_texts(sample, character_model)
        deobfuscated = materialize(
            deobfuscated.select("doc_id", "label", F.col("restored_text").alias("text"))
        )
        stems = pa.array(_select_candidate_stems(deobfuscated), pa.string())
        occurrences = apply_text_udf(
            lambda texts: to_list_array(*_find_stem_occurrences(texts, stems)),
            "array<int>",
        )
        examples = (
            deobfuscated.select("doc_id", "label", occurrences.alias("stems"))
            .toArrow()
            .sort_by("doc_id")
        )
    stem_lists = examples["stems"].combine_chunks()
    stem_ids = stem_lists.flatten().to_numpy().astype(np.intp)
    features = SparseRows(
        stem_ids,
        np.ones(len(stem_ids)),
        lengths_to_offsets(stem_lists.value_lengths().to_numpy()),
    )
    weights, bias = _fit_weights(
        features, examples["label"].to_numpy(), len(stems), penalty
    )
    lexicon = {
        stem: weight
        for stem, weight in zip(stems.to_pylist(), weights.tolist(), strict=True)
        if weight
    }
    return ToxicityModel(character_model, lexicon, bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add each deobfuscated text's ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Null and empty texts get the minimum score, as do texts with no lexicon match. Scoring depends only on the text
    and needs no shuffle, so duplicate rows get identical scores.
    """
    character_model, lexicon, bias = model
    get_deobfuscator = cache_per_worker(
        documents.sparkSession, lambda: Deobfuscator(character_model)
    )
    stems = pa.array(list(lexicon), pa.string())
    weights = np.array(list(lexicon.values()), float)

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        stem_ids, offsets = _find_stem_occurrences(get_deobfuscator()(texts), stems)
        return pa.array(
            sigmoid(
                SparseRows(stem_ids, np.ones(len(stem_ids)), offsets).times(weights)
                + bias
            )
        )

    score = apply_text_udf(predict_probabilities, "double")
    return documents.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the held-out labels."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        documents, read_labels(spark, data_dir).filter(~held_out())
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )
