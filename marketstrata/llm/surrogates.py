"""Pseudonymise personal data (PII) with keyed, format-preserving surrogates, using Spark SQL functions.

Each distinct entity in the corpus gets one surrogate, derived from an HMAC of its canonical value and reformatted to
match each mention. Characters are replaced within their character class, preserving length, case, script and
punctuation. Check digits are recomputed, and prefixes and suffixes that only indicate the type of value are preserved.
Known given names are permuted among names of the same gender and script.

A candidate that collides with a real corpus value or another entity's surrogate is rejected and the next one is tried.
This keeps distinct entities distinct, maps all mentions of an entity consistently, and avoids emitting real values.
"""

from __future__ import annotations

import hashlib
import hmac
from itertools import pairwise
from string import digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm import entities
from marketstrata.llm.corpus import (
    read_documents,
    row_key,
    text_or_empty,
    join_annotations,
)
from marketstrata.llm.expressions import let
from marketstrata.operators.frames import pushdown_barrier, create_literal_df, union_all
from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize

# Spark redacts config values from its logs when the key contains "secret".
SECRET_KEY_CONF = "spark.marketstrata.surrogates.secret"

# Character class patterns mapped to their lowercase replacement alphabets. The first match takes precedence.
_ALPHABETS = {
    r"\p{N}": digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחלמנסרשת",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴徐孙",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Prefixes to preserve: country code, card network and key issuer.
_PRESERVED_PREFIX_PATTERNS = {
    "phone": r"^\+[17]|^\+\d\d|^0",
    "card": r"^\d",
    "iban": "^....",
    "key": "^A.IA|^[a-z]+[_-]",
}
# Suffixes to preserve: top-level domain and gendered name endings.
_PRESERVED_SUFFIX_PATTERNS = {
    "email": r"\.[^.]+$",
    "name": "(?<=..)(?:[ое]ва?|ина?|ск(?:ий|ая)|ov[aá]?|sk[aiy]|[οηα]ς|ου|[aoаяαη])$",
}

# Attempt numbers tried in each pass. Later attempts pad the value, because short values can run out of surrogates.
_ATTEMPT_RANGES = list(pairwise([0, 1, *range(8, 200, 8)]))
_ATTEMPTS_PER_LENGTH = 24
_ENTITY_COLUMNS = ["kind", "value"]


def _hmac(key: bytes, message: Column) -> Column:
    padded_key = hashlib.sha256(key).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _build_given_name_surrogates(key: bytes) -> dict[str, str]:
    """Map each given name to its successor in a keyed cyclic permutation of names with the same script and gender."""
    surrogates = {}
    for names in entities.GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        surrogates.update(pairwise([*cycle, cycle[0]]))
    return surrogates


def _scramble_text(text: Column, seed: Column, is_hex: Column) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        lower = F.lower(character)
        class_alphabets = (
            F.when(lower.rlike(pattern), alphabet)
            for pattern, alphabet in _ALPHABETS.items()
        )
        alphabet = F.coalesce(
            F.when(is_hex & lower.between("a", "f"), "abcdef"),
            *class_alphabets,
            character,
        )
        sampled = let(
            alphabet,
            lambda chars: F.substr(
                chars, F.pmod(F.xxhash64(seed, index), F.length(chars)) + 1, F.lit(1)
            ),
        )
        return F.when(character == lower, sampled).otherwise(F.upper(sampled))

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), replace_character),
        "",
    )


def _generate_candidates(pending: DataFrame, key: bytes, attempts: range) -> DataFrame:
    kind, value, seed, draft = map(F.col, ("kind", "value", "seed", "draft"))

    def extract_affix(patterns: dict[str, str]) -> Column:
        affixes = (
            F.when(kind == name, F.regexp_extract(value, pattern, 0))
            for name, pattern in patterns.items()
        )
        return F.coalesce(*affixes, F.lit(""))

    body = F.substr(
        value,
        F.length("head") + 1,
        F.length(value) - F.length("head") - F.length("tail"),
    )
    pad_length = F.floor(F.col("attempt") / _ATTEMPTS_PER_LENGTH).cast("int")
    padded_body = F.rpad(body, F.length(body) + pad_length, F.lower(body))
    card_body = F.left(draft, F.length(draft) - 1)
    iban_checksum = F.lpad(
        (98 - entities.iban_remainder(F.overlay(draft, F.lit("00"), 3))).cast("string"),
        2,
        "0",
    )
    octets = (
        F.pmod(F.xxhash64(seed, F.lit(index)), limit) + 1
        for index, limit in enumerate((223, 254, 254, 254))
    )
    candidate = (
        F.when(
            kind == "card",
            F.concat(
                card_body,
                (10 - entities.luhn_remainder(F.concat(card_body, F.lit("0")))) % 10,
            ),
        )
        .when(kind == "iban", F.overlay(draft, iban_checksum, 3))
        .when(kind == "ipv4", F.concat_ws(".", *octets))
        .otherwise(draft)
    )
    helper_columns = pushdown_barrier(
        seed=_hmac(key, F.concat_ws(" ", kind, "attempt", value)),
        head=extract_affix(_PRESERVED_PREFIX_PATTERNS),
        tail=extract_affix(_PRESERVED_SUFFIX_PATTERNS),
        hexadecimal=kind.isin("secret", "ipv6") & value.rlike("^[0-9A-Fa-f:-]+$"),
    )
    return (
        pending.withColumn("attempt", F.explode(F.lit(list(attempts))))
        .select("*", helper_columns)
        .select(
            "*",
            pushdown_barrier(
                draft=F.concat(
                    "head",
                    _scramble_text(padded_body, seed, F.col("hexadecimal")),
                    "tail",
                )
            ),
        )
        .select(*_ENTITY_COLUMNS, "attempt", pushdown_barrier(surrogate=candidate))
    )


def assign_surrogates(entities_df: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) pair a unique ``surrogate`` that does not match any real value.

    Given names may map to real values because there are too few of them. Collisions between entities are resolved by
    earliest attempt, then lowest value. Raises ``RuntimeError`` if a kind runs out of available surrogates.
    """
    entities_df = materialize(entities_df.select(*_ENTITY_COLUMNS).distinct())
    name_rows = [("name", *pair) for pair in _build_given_name_surrogates(key).items()]
    given_names = create_literal_df(
        entities_df.sparkSession,
        name_rows,
        "kind string, value string, surrogate string",
    )
    real_values = entities_df.select(F.col("value").alias("surrogate"))
    assigned = [given_names]
    pending = entities_df.join(given_names, _ENTITY_COLUMNS, "left_anti")
    for start, end in _ATTEMPT_RANGES:
        reserved = union_all([real_values, *assigned]).select("surrogate")
        accepted = (
            _generate_candidates(pending, key, range(start, end))
            .groupBy("surrogate")
            .agg(F.min(F.struct("attempt", *_ENTITY_COLUMNS)).alias("winner"))
            .join(reserved, "surrogate", "left_anti")
            .groupBy("winner.kind", "winner.value")
            .agg(F.min_by("surrogate", "winner.attempt").alias("surrogate"))
        )
        assigned.append(materialize(accepted))
        pending = materialize(pending.join(assigned[-1], _ENTITY_COLUMNS, "left_anti"))
        if pending.isEmpty():
            return union_all(
                [
                    given_names.join(entities_df, _ENTITY_COLUMNS, "left_semi"),
                    *assigned[1:],
                ]
            )
    raise RuntimeError(
        f"There are no free surrogates left for {pending.first().kind} values."
    )


def _apply_mention_format(mention: Column, value: Column, surrogate: Column) -> Column:
    """Format the surrogate with the separators and capitalisation that the mention adds to its canonical value."""

    def append_character(acc: Column, character: Column) -> Column:
        expected, replacement = (
            F.substr(text, acc["used"] + 1, F.lit(1)) for text in (value, surrogate)
        )
        substituted = F.when(character == expected, replacement).when(
            character.rlike(r"\p{L}"), F.upper(replacement)
        )
        text = F.concat(acc["text"], F.coalesce(substituted, character))
        return F.struct(
            text.alias("text"),
            (acc["used"] + substituted.isNotNull().cast("int")).alias("used"),
        )

    def append_rest(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(surrogate, acc["used"] + 1))

    initial = F.struct(F.lit(""), F.lit(0)).cast("struct<text: string, used: int>")
    return F.when(mention == value, surrogate).otherwise(
        F.aggregate(F.split(mention, ""), initial, append_character, append_rest)
    )


def _extract_mentions(documents: DataFrame) -> DataFrame:
    matches = F.regexp_extract_all(
        text_or_empty(), entities.mention_pattern(text_or_empty()), 0
    )
    return (
        documents.select(row_key().alias("row"), pushdown_barrier(mentions=matches))
        .select("row", F.posexplode("mentions").alias("position", "mention"))
        .select("*", pushdown_barrier(kind=entities.classify_mention(F.col("mention"))))
        .withColumn(
            "value", entities.canonicalize_mention(F.col("mention"), F.col("kind"))
        )
    )


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``entities``, each replacement's ``kind`` and ``surrogate`` in text order.

    Replaces names, email and IP addresses, phone, card, account and social security numbers, access keys and labelled
    secrets. Numbers with invalid check digits, text between mentions, and null or empty text are left unchanged. Every
    row is processed, including those with null or duplicate ids. The result is deterministic for the same rows and key.

    Query plans contain key material and scratch tables contain real values, so treat both as sensitive.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    mentions = materialize(_extract_mentions(documents))
    surrogates = assign_surrogates(
        mentions.filter(entities.has_valid_checksum(F.col("value"), F.col("kind"))), key
    )
    has_surrogate = F.col("surrogate").isNotNull()
    mention = F.col("mention")
    replacement = F.when(
        has_surrogate,
        _apply_mention_format(mention, F.col("value"), F.col("surrogate")),
    ).otherwise(mention)
    edit = F.struct(
        "position",
        F.when(has_surrogate, F.col("kind")).alias("kind"),
        replacement.alias("surrogate"),
    )
    edits = (
        lookup_join(mentions, surrogates, _ENTITY_COLUMNS)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )

    joined, temp_name = join_annotations(documents, row_key(), materialize(edits))
    row_edits = F.col(temp_name)
    gaps = F.split(text_or_empty(), entities.mention_pattern(text_or_empty()))
    rewritten = F.array_join(
        F.zip_with(
            gaps,
            row_edits["surrogate"],
            lambda gap, surrogate: F.concat_ws("", gap, surrogate),
        ),
        "",
    )
    applied_edits = F.filter(
        F.coalesce(row_edits, F.array()), lambda x: x["kind"].isNotNull()
    )
    output_columns = {
        "text": F.when(row_edits.isNull(), F.col("text")).otherwise(rewritten),
        "entities": F.transform(applied_edits, lambda x: x.dropFields("position")),
    }
    return joined.withColumns(output_columns).drop(temp_name)


def _derive_corpus_key(documents: DataFrame) -> bytes:
    """Derive a key from a corpus digest, so that reproducing it requires the entire raw corpus."""
    digests = (
        F.bit_xor(F.xxhash64(F.lit(salt), "doc_id", "text")) for salt in range(2)
    )
    return repr(tuple(documents.agg(*digests).first())).encode()


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its PII replaced by surrogates.

    The key is read from ``spark.marketstrata.surrogates.secret``. If unset, it falls back to a digest of the corpus, in
    which case the surrogates are stable only while the corpus is unchanged.
    """
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    key = spark.conf.get(SECRET_KEY_CONF, "").encode() or _derive_corpus_key(documents)
    replaced = replace_personal_data(documents, key)
    kinds = F.array_join(F.sort_array(F.array_distinct("entities.kind")), ",")
    return replaced.select(
        "doc_id",
        "text",
        F.size("entities").cast("long").alias("n_entities"),
        kinds.alias("kinds"),
    )
