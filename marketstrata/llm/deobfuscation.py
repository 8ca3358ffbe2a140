"""Normalise leetspeak, letter spacing and repeated characters using a noisy-channel model.

Each observed token forms a lattice: a character can be kept, replaced by a letter it resembles, or deleted if it is a
filler or a repeat. Each candidate has a channel cost, and the Viterbi algorithm finds the path that minimises that
cost plus the surprisal under a character language model. The model is fitted on the corpus, so spellings that are
common there, such as double letters and numbers, are preserved.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.llm.arrays import (
    RaggedWords,
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
    row_sums,
    offsets_to_row_indices,
    find_run_starts,
    split_words,
    chunk_strings,
    slice_texts,
)
from marketstrata.llm.tasks import (
    WordCache,
    iter_document_chunks,
    select_ids_and_texts,
    apply_text_udf,
    cache_per_worker,
)

# Maps digits, symbols and Cyrillic homoglyphs to the letters they may represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
# Separators inserted between the letters of a word. The last four are the soft hyphen and zero-width characters.
FILLERS = " .-_*~/\u00ad\u200b\u200c\u200d"
_CLOSING_PUNCTUATION = ".,;:!?"

# Channel costs, as negative natural logarithms.
_SUBSTITUTED = 2.0
_FILLER = 1.0
_DOUBLED = 5.0
_STRETCHED = 0.5
_MIN_SPACED_LETTERS = 3
# Longer tokens are decoded in chunks of about this many bytes to bound memory use and the number of sequential steps.
_CHUNK_BYTES = 256
_LATTICE_BYTES = 64 << 10

# The language model uses 4-grams over 32 character classes, five bits each. Letters a-z map to classes 1-26.
_ORDER, _BITS = 4, 5
_BOUNDARY = 0
_DIGIT = 27
_OTHER_LETTER = 28
_PUNCTUATION = 29
_SYMBOL = 30
_CLASSES = 1 << _BITS
_CONTEXTS = 1 << _BITS * (_ORDER - 1)
_NUM_TABLE_CODE_POINTS = 0x3100
_NONE_SENTINEL = -1


def _classify_character(character: str) -> int:
    if character.isspace():
        return _BOUNDARY
    if character.isalpha():
        return (
            ascii_lowercase.find(unicodedata.normalize("NFKD", character)[0].lower())
            + 1
            or _OTHER_LETTER
        )
    return (
        _DIGIT
        if character.isdigit()
        else _PUNCTUATION if character in _CLOSING_PUNCTUATION else _SYMBOL
    )


_CLASS_TABLE = np.array(
    [
        *(
            _classify_character(chr(code_point))
            for code_point in range(_NUM_TABLE_CODE_POINTS)
        ),
        _OTHER_LETTER,
    ],
    np.int32,
)


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = get_utf8_buffers(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CONTEXTS * _CLASSES, np.int64)
    for _, texts in iter_document_chunks(batches):
        code_points, offsets = _to_code_points(texts)
        classes = np.insert(
            _CLASS_TABLE.take(code_points, mode="clip"), offsets[1:], _BOUNDARY
        )
        ngrams = classes.copy()
        in_word = np.ones(len(classes), bool)
        for lag in range(1, _ORDER):
            lagged_classes = np.roll(classes, lag)
            in_word &= lagged_classes != _BOUNDARY
            ngrams |= (lagged_classes * in_word) << _BITS * lag
        counts += np.bincount(ngrams, minlength=len(counts))
    observed_ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_ngrams, "count": counts[observed_ngrams]})


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a within-word character 4-gram model on all texts with Witten-Bell smoothing and return its surprisals.

    At most 2**20 counts are collected to the driver. An empty corpus yields a uniform distribution.
    """
    partial_counts = select_ids_and_texts(documents).mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(_CONTEXTS * _CLASSES)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    probabilities = np.full((1, _CLASSES), 1 / _CLASSES)
    for order in range(_ORDER):
        ngram_counts = counts.reshape(-1, _CLASSES**order, _CLASSES).sum(axis=0)
        num_continuations = np.maximum(
            np.count_nonzero(ngram_counts, axis=1, keepdims=True), 1
        )
        lower_order_probs = np.tile(
            probabilities, (len(ngram_counts) // len(probabilities), 1)
        )
        probabilities = (ngram_counts + num_continuations * lower_order_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + num_continuations
        )
    return -np.log(probabilities).astype(np.float32).ravel()


def _tokenize(texts: pa.Array) -> RaggedWords:
    """Split texts into lowercase words, merging each run of several single characters into one token."""
    words, offsets = split_words(pc.utf8_lower(texts))
    is_single_char = np.zeros(len(words), bool)
    short_indices = np.flatnonzero(pc.binary_length(words).to_numpy() <= 4)
    is_single_char[short_indices] = (
        pc.utf8_length(
            pc.ascii_rtrim(words.take(short_indices), _CLOSING_PUNCTUATION)
        ).to_numpy()
        <= 1
    )
    run_starts = find_run_starts(is_single_char, offsets_to_row_indices(offsets))
    run_lengths = np.diff(run_starts, append=len(words))
    is_spaced = is_single_char[run_starts] & (run_lengths >= _MIN_SPACED_LETTERS)
    token_offsets = np.delete(
        np.arange(len(words) + 1),
        concat_ranges(run_starts[is_spaced] + 1, run_lengths[is_spaced] - 1),
    )
    return RaggedWords(
        pc.binary_join(to_list_array(words, token_offsets), " "),
        token_offsets.searchsorted(offsets),
    )


class Deobfuscator:
    """Decodes obfuscated text using the character model returned by :func:`fit_character_model`."""

    def __init__(self, surprisals: np.ndarray) -> None:
        self._surprise = surprisals
        self._look_alikes = np.zeros(
            (_NUM_TABLE_CODE_POINTS + 1, max(map(len, LOOK_ALIKES.values()))), np.int32
        )
        for character, letters in LOOK_ALIKES.items():
            self._look_alikes[ord(character), : len(letters)] = list(map(ord, letters))
        self._restored = WordCache(self._decode_all)

    def _readings(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's decoding candidates and their costs. Disallowed candidates have infinite cost."""
        token_indices = offsets_to_row_indices(offsets)
        classes = _CLASS_TABLE.take(code_points, mode="clip")
        substitutions = self._look_alikes.take(code_points, axis=0, mode="clip")
        is_letter = (classes > _BOUNDARY) & (classes < _DIGIT)
        is_filler = np.isin(code_points, list(map(ord, FILLERS)))

        # Ignore fillers when counting repeats to handle words that are both elongated and spaced out.
        non_filler_indices = np.flatnonzero(~is_filler)
        run_lengths = np.diff(
            find_run_starts(
                code_points[non_filler_indices], token_indices[non_filler_indices]
            ),
            append=len(non_filler_indices),
        )
        is_repeat, is_elongated = np.zeros((2, len(code_points)), bool)
        is_repeat[non_filler_indices] = (concat_ranges(0, run_lengths) > 0) & (
            is_letter | (substitutions[:, 0] > 0)
        )[non_filler_indices]
        is_elongated[non_filler_indices] = is_repeat[non_filler_indices] & np.repeat(
            run_lengths > 2, run_lengths
        )
        deletion_costs = np.select(
            [is_elongated, is_filler, is_repeat],
            [_STRETCHED, _FILLER, _DOUBLED],
            np.inf,
        )
        costs = np.column_stack(
            [
                np.zeros(len(code_points)),
                deletion_costs,
                np.where(substitutions > 0, _SUBSTITUTED, np.inf),
            ]
        )

        # Leave trailing punctuation and tokens with no Latin letters unchanged; they are assumed to be literal.
        cumulative_non_punctuation = lengths_to_offsets(classes != _PUNCTUATION)
        is_trailing_punctuation = (
            cumulative_non_punctuation[:-1]
            == cumulative_non_punctuation[offsets[1:]][token_indices]
        )
        costs[
            is_trailing_punctuation
            | (row_sums(is_letter.astype(int), offsets) == 0)[token_indices],
            1:,
        ] = np.inf
        return (
            np.column_stack(
                [code_points, np.full(len(code_points), _NONE_SENTINEL), substitutions]
            ),
            costs,
        )

    def _viterbi(
        self,
        candidates: np.ndarray,
        costs: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return each character's candidate on the lowest-cost path, vectorised across the given segments."""
        segment = np.arange(len(starts))
        context = np.zeros(len(starts), np.int64)
        cost = np.zeros(len(starts))
        active_states, backpointers = segment, []
        for step in range(lengths.max(initial=0)):
            active_index, candidate_index = np.nonzero(
                np.isfinite(costs[starts[segment[active_states]] + step])
            )
            parent = active_states[active_index]
            segment = segment[parent]
            position = starts[segment] + step
            candidate = candidates[position, candidate_index]
            char_class = _CLASS_TABLE.take(candidate, mode="clip")
            ngram = context[parent] << _BITS | char_class
            cost = (
                cost[parent]
                + costs[position, candidate_index]
                + np.where(candidate == _NONE_SENTINEL, 0, self._surprise[ngram])
            )
            context = np.select(
                [candidate == _NONE_SENTINEL, char_class == _BOUNDARY],
                [context[parent], 0],
                ngram % _CONTEXTS,
            )

            state = segment * _CONTEXTS + context
            order = np.lexsort((cost, state))
            best = order[find_run_starts(state[order])]
            segment = segment[best]
            context = context[best]
            cost = cost[best]
            is_final = lengths[segment] == step + 1
            active_states = np.flatnonzero(~is_final)
            final_states = np.flatnonzero(is_final)
            final_states = final_states[
                np.lexsort(
                    (
                        cost[final_states]
                        + self._surprise[context[final_states] << _BITS],
                        segment[final_states],
                    )
                )
            ]
            backpointers.append(
                (
                    parent[best],
                    position[best],
                    candidate[best],
                    final_states[find_run_starts(segment[final_states])],
                )
            )

        decoded = candidates[:, 0].copy()
        path = np.empty(0, np.int64)
        for parent, position, candidate, best_final_states in reversed(backpointers):
            path = np.concatenate([path, best_final_states])
            decoded[position[path]] = candidate[path]
            path = parent[path]
        return decoded

    def _decode(self, tokens: pa.Array) -> pa.Array:
        code_points, offsets = _to_code_points(tokens)
        candidates, costs = self._readings(code_points, offsets)
        is_ambiguous = row_sums(np.isfinite(costs[:, 1:]).sum(axis=1), offsets) > 0
        decoded = self._viterbi(
            candidates,
            costs,
            offsets[:-1][is_ambiguous],
            np.diff(offsets)[is_ambiguous],
        )
        delimited = np.insert(decoded, offsets[1:], ord("\n"))
        decoded_text = (
            delimited[delimited != _NONE_SENTINEL]
            .astype("<i4")
            .tobytes()
            .decode("utf-32-le")
        )
        return pa.array(decoded_text.split("\n")[:-1], pa.string())

    def _decode_all(self, tokens: pa.Array) -> pa.Array:
        chunks, token_offsets = chunk_strings(tokens, _CHUNK_BYTES)
        decoded = pa.concat_arrays(
            [
                self._decode(chunks[batch_slice])
                for batch_slice in slice_texts(chunks, _LATTICE_BYTES)
            ]
        )
        data, byte_offsets = get_utf8_buffers(decoded)
        return to_string_array(data, byte_offsets[token_offsets])

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the deobfuscated texts, lowercased and with words separated by single spaces."""
        tokens, offsets = _tokenize(texts)
        decoded_tokens, indices = self._restored(tokens)
        return pc.binary_join(to_list_array(decoded_tokens.take(indices), offsets), " ")


def deobfuscate_texts(documents: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Add ``restored_text``: the deobfuscated, lowercased, single-spaced text. Null text becomes an empty string."""
    get_deobfuscator = cache_per_worker(
        documents.sparkSession, lambda: Deobfuscator(character_model)
    )
    return documents.withColumn(
        "restored_text",
        apply_text_udf(lambda texts: get_deobfuscator()(texts), "string"),
    )
