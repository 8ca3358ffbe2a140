"""Detect PII in text with Spark SQL functions, using regex patterns, checksums and a list of given names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketstrata.llm.expressions import let

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Angela Anna Barbara Beatriz Camille Carmen Catherine Claire Claudia Elena Elizabeth Emily Emma "
        "Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria "
        "María Marie Mary Michelle Monika Nancy Nathalie Olivia Patricia Priya Rachel Sabine Sarah Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Edward "
        "François George Hans Henry Jacques James Javier John José Joseph Juan Kevin Klaus Luis Matthew Michael Miguel "
        "Mohammed Nicolas Paul Pedro Peter Pierre Rahul Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics that precede a name, and labels that precede a secret.
_TITLE_PATTERN = r"(?:Mrs|Mr|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sra|Srta|Sr)\.? "
_SECRET_LABELS = "password|passwd|pwd|secret|token|api[_-]?key"

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,30}+"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}"

# Regex for each entity type. If a mention matches several patterns, the first takes precedence.
ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "ipv6": rf"(?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}|(?:{_HEXTET_PATTERN}:){{2,6}}(?::{_HEXTET_PATTERN}){{1,5}}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+(?=(?:[ .()-]{0,2}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{1,8}){1,5}"
    ),
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "key": r"A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}|(?:sk|xox[abprs])-[A-Za-z0-9_-]{20,200}",
}
_LABELLED_SECRET_PATTERN = (
    rf"""(?<=[=:] ?["']?)(?<=(?i:{_SECRET_LABELS})["']? ?[=:] ?["']?)"""
    r"""(?:(?<!: ?)|(?=[^\s"']{0,2000}\d))[\p{L}\p{N}][^\s"',;]{3,2000}(?<![.)])"""
)
# Reject most words early: every pattern starts with two capitals or has a digit or symbol after its leading letters.
_STRUCTURED_LOOKAHEAD = r"(?=[A-Z]{2}|\p{L}{0,64}+[\p{N}._%+@(:-]\S)"
_STRUCTURED_ENTITY_PATTERN = f"{_STRUCTURED_LOOKAHEAD}(?:{'|'.join(ENTITY_PATTERNS.values())})|{_LABELLED_SECRET_PATTERN}"

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PERSON_PATTERN = (
    rf"(?={_NAME_PATTERN}\.? \p{{Lu}}){_START}(?:{_TITLE_PATTERN})*+(?:(?<={_TITLE_PATTERN})|(?=(?:{_GIVEN_NAME_PATTERN}) {_NAME_PATTERN}{_END}))"
    rf"({_NAME_PATTERN}(?:[ -]{_NAME_PATTERN}){{0,2}}){_END}"
)


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all entity mentions in ``text``.

    A person is detected by an honorific, or by a known given name followed by another name. Each part of that name
    then matches anywhere in the same text, so a later standalone surname is also found.
    """

    def build_pattern(person_names: Column) -> Column:
        name_parts = F.array_distinct(F.split(F.array_join(person_names, " "), "[ -]"))
        name_alternatives = F.when(
            F.size(person_names) > 0,
            F.concat(
                F.lit(r"|(?=\p{Lu})(?:"), F.array_join(name_parts, "|"), F.lit(")")
            ),
        )
        return F.concat_ws(
            "",
            F.lit(f"{_START}(?:{_STRUCTURED_ENTITY_PATTERN}"),
            name_alternatives,
            F.lit(f"){_END}"),
        )

    return let(F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 1), build_pattern)


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a mention: a key of ``ENTITY_PATTERNS``, ``name`` or ``secret``."""
    patterns = {**ENTITY_PATTERNS, "name": _NAME_PATTERN}
    return F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), entity_type)
            for entity_type, pattern in patterns.items()
        ),
        F.lit("secret"),
    )


def canonicalize_mention(mention: Column, entity_type: Column) -> Column:
    """Lowercase email and IPv6 addresses, and strip separators from phone numbers, card numbers and IBANs."""
    without_separators = F.regexp_replace(mention, "[ .()-]", "")
    cases = F.when(entity_type.isin("email", "ipv6"), F.lower(mention))
    return cases.when(
        entity_type.isin("phone", "card", "iban"), without_separators
    ).otherwise(mention)


def luhn_remainder(card_number: Column) -> Column:
    """Compute the Luhn sum modulo 10, which is 0 for a card number with a valid check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    terms = F.transform(F.split(F.reverse(card_number), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 remainder, which is 1 for an IBAN with valid check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(
        F.split(F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4))), ""),
        F.lit(0),
        update_remainder,
    )


def has_valid_checksum(value: Column, entity_type: Column) -> Column:
    """Validate the checksum of a canonical card number or IBAN. Other entity types always pass."""
    checks = F.when(entity_type == "card", luhn_remainder(value) == 0).when(
        entity_type == "iban", iban_remainder(value) == 1
    )
    return checks.otherwise(True)
