"""Encode texts as token IDs using the ``tokenizers`` library."""

from __future__ import annotations

import os
from itertools import chain
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketstrata.llm.arrays import (
    RaggedWords,
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    get_utf8_buffers,
    split_words,
    slice_texts,
)
from marketstrata.llm.tasks import WordCache

# The tokenizers library uses about 100 bytes of memory per input byte in a batch.
_TOKENIZER_BATCH_BYTES = 64 << 10
# Covers features a tokenizer may merge or encode: case, trailing punctuation, and words across each type of whitespace.
_PROBE_TEXT = " The  cat's, 's\tof the.\nNew York\r\n\n1 2\v. e.g. Mr. etc.,\f- e \u0301 \u4e2d \u6587 ) "


def id_bytes(tokenizer: Tokenizer, eos_id: int) -> int:
    """Return the byte width (2 or 4) needed to store any token ID."""
    return 2 if max(eos_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4


def _split_normalized_words(texts: pa.Array) -> RaggedWords:
    """Split into words, lowercasing a leading capital and separating a trailing period or comma if adjacent to a-z."""
    words, text_offsets = split_words(texts)
    data, byte_offsets = get_utf8_buffers(words)
    first_positions = byte_offsets[:-1]
    last_positions = byte_offsets[1:] - 1

    def is_letter(positions: np.ndarray, alphabet_start: str) -> np.ndarray:
        return data[positions] - np.uint8(ord(alphabet_start)) < 26

    capitalized = np.flatnonzero(
        is_letter(first_positions, "A") & (first_positions < last_positions)
    )
    punctuated = np.flatnonzero(
        np.isin(data[last_positions], list(b".,"), kind="sort")
        & (first_positions < last_positions)
    )
    capitalized = capitalized[is_letter(first_positions[capitalized] + 1, "a")]
    punctuated = punctuated[is_letter(last_positions[punctuated] - 1, "a")]
    lowercased = data.copy()
    lowercased[first_positions[capitalized]] += ord("a") - ord("A")
    return RaggedWords(
        to_string_array(
            lowercased,
            np.insert(byte_offsets, punctuated + 1, last_positions[punctuated]),
        ),
        text_offsets + punctuated.searchsorted(text_offsets),
    )


def _wrap_whole_texts(texts: pa.Array) -> RaggedWords:
    return RaggedWords(texts, np.arange(len(texts) + 1))


class DocumentEncoder:
    """Encodes full texts as token IDs, appending ``eos_id`` to each instead of adding the tokenizer's special tokens.

    If the tokenizer discards whitespace and never merges across it, a text's encoding is the concatenation of its word
    encodings. Each distinct word is then encoded only once, which is several times faster. If the tokenizer is also
    case-insensitive and splits on punctuation, normalising further reduces the number of distinct words. These
    properties are detected with a probe text.
    """

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        self._id_type = f"u{id_bytes(self._tokenizer, eos_id)}"
        plain_words = pa.array(["a", "the", "unbelievably", ascii_lowercase])
        model_only_tokenizer = Tokenizer(self._tokenizer.model)
        can_skip_preprocessing = self._encode(plain_words, model_only_tokenizer).equals(
            self._encode(plain_words)
        ) and not any(
            token.content.isalpha()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._plain_tokenizer = (
            model_only_tokenizer if can_skip_preprocessing else self._tokenizer
        )
        self._word_ids = WordCache(self._encode_words)
        probe = pa.array([_PROBE_TEXT])
        expected_ids = self._encode(probe).flatten()
        splitters = (_split_normalized_words, split_words, _wrap_whole_texts)
        self._cut = next(
            splitter
            for splitter in splitters
            if self._encode(splitter(probe).values).flatten().equals(expected_ids)
        )
        self.word_by_word = self._cut is not _wrap_whole_texts

    def _encode(
        self, texts: pa.Array, tokenizer: Tokenizer | None = None
    ) -> pa.ListArray:
        encode_batch = (tokenizer or self._tokenizer).encode_batch_fast

        def encode_chunk(chunk: slice) -> pa.ListArray:
            encodings = encode_batch(
                texts[chunk].to_numpy(zero_copy_only=False).tolist(),
                add_special_tokens=False,
            )
            token_ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings),
                self._id_type,
            )
            return to_list_array(
                token_ids,
                lengths_to_offsets(np.fromiter(map(len, encodings), np.int64)),
            )

        return pa.concat_arrays(
            [
                encode_chunk(chunk)
                for chunk in slice_texts(texts, _TOKENIZER_BATCH_BYTES)
            ]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. Those containing only a-z skip normalisation and pre-tokenisation when both are no-ops."""
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        encoded = [
            self._encode(words.take(plain_indices), self._plain_tokenizer),
            self._encode(words.take(other_indices)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([plain_indices, other_indices]))
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        segments, text_offsets = self._cut(texts)
        encoded = (
            pa.Array.take(*self._word_ids(segments))
            if self.word_by_word
            else self._encode(segments)
        )
        token_offsets = lengths_to_offsets(encoded.value_lengths().to_numpy())[
            text_offsets
        ]
        token_ids = np.insert(
            encoded.flatten().to_numpy(), token_offsets[1:], self._end_id
        )
        return to_list_array(token_ids, token_offsets + np.arange(len(token_offsets)))
