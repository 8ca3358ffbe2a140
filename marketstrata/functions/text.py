"""Text normalization and tokenization, insensitive to case, accents and Unicode form."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def _build_ascii_folding_table() -> tuple[str, str]:
    """Return the ``translate`` arguments that map uppercase and accented Latin letters to a-z.

    Spark has no Unicode normalization, so the mapping is precomputed once. No character
    outside the Basic Multilingual Plane decomposes canonically into an ASCII letter.
    """
    ascii_by_char = {}
    for character in map(chr, range(0x10000)):
        base = unicodedata.normalize("NFD", character)[0]
        if base in string.ascii_letters and base.lower() != character:
            ascii_by_char[character] = base.lower()
    return "".join(ascii_by_char), "".join(ascii_by_char.values())


def fold_case_and_accents(text: Column | str) -> Column:
    """Fold Latin letters to unaccented lowercase and remove combining marks."""
    return F.regexp_replace(
        F.translate(text, *_build_ascii_folding_table()), r"\p{M}+", ""
    )


def words(text: Column | str) -> Column:
    """Fold case and accents, then tokenize the text into runs of a-z, preserving their order."""
    return F.regexp_extract_all(fold_case_and_accents(text), F.lit("[a-z]+"), 0)


def normalize_name(text: Column | str) -> Column:
    """Fold case and accents and keep only a-z and 0-9, so that "São João" matches "sao-joao"."""
    return F.regexp_replace(
        F.translate(text, *_build_ascii_folding_table()), "[^a-z0-9]+", ""
    )
