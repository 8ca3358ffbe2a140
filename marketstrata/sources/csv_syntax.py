"""Regular expressions and Spark expressions for parsing the source files' CSV dialect.

Spark's CSV reader is unsuitable here: it applies one header to all files, skips empty lines and repairs
invalid quoting, whereas the load must match columns by name and reject malformed files.

Records are terminated by LF, CRLF or end of file. Fields are comma-delimited, and surrounding spaces are
trimmed. A field that starts with a quote after trimming extends to its closing quote, with embedded quotes
escaped by doubling. All other quotes, and all backslashes, are literal characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, whether quoted or not.
NULL_VALUES = ("", "NULL")

# Atomic groups and possessive quantifiers prevent a regex stack overflow on long input.
_QUOTED_FIELD = r' *"[^"]*"(?:"[^"]*")*+ *'
_UNQUOTED_FIELD = r'(?! *")[^,\r\n]*(?:\r(?!\n)[^,\r\n]*)*+'
_FIELD = f"(?>{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"
_RECORD_END = r"(?:\r?\n|\z)"

# Fast path: most records are a single line without quotes, which the first alternative matches several times faster.
_RECORD = rf'(?>[^"\n]*\n|(?!\z){_FIELD}(?:,{_FIELD})*+{_RECORD_END})'
_RECORD_WITH_N_COMMAS = (
    rf'(?>(?:[^",\n]*,){{N}}+[^",\n]*\n|(?!\z){_FIELD}(?:,{_FIELD}){{N}}+{_RECORD_END})'
)


def extract_first_record(text: Column) -> Column:
    """Return the first record including its line terminator, or '' if that record is malformed."""
    return F.regexp_extract(text, rf"\A{_RECORD}", 0)


def records(text: Column) -> Column:
    """Split the text into records, stopping at the first malformed one."""
    return F.regexp_extract_all(text, F.lit(rf"\G{_RECORD}"), 0)


def extract_leading_records(text: Column) -> Column:
    """Return the text preceding the first malformed or incomplete record."""
    return F.regexp_extract(text, rf"\A(?:{_RECORD})*+", 0)


def _build_record_pattern(field_count: Column) -> Column:
    return F.replace(
        F.lit(_RECORD_WITH_N_COMMAS), F.lit("N"), (field_count - 1).cast("string")
    )


def has_only_complete_records(
    text: Column, field_count: Column | None = None
) -> Column:
    """Check that the text contains only complete records, each with ``field_count`` fields if specified."""
    record_pattern = (
        F.lit(_RECORD) if field_count is None else _build_record_pattern(field_count)
    )
    return F.rlike(text, F.concat(F.lit(r"\A(?:"), record_pattern, F.lit(r")*+\z")))


def split_record_blocks(text: Column, field_count: Column, block_size: int) -> Column:
    """Split text into blocks of up to ``block_size`` records, stopping at a record without ``field_count`` fields."""
    block_pattern = F.concat(
        F.lit(r"\G(?:"),
        _build_record_pattern(field_count),
        F.lit(f"){{1,{block_size}}}+"),
    )
    return F.regexp_extract_all(text, block_pattern, 0)


def fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes and surrounding spaces."""
    matched_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )
    line = F.replace(F.replace(record, F.lit("\r\n")), F.lit("\n"))
    return F.when(record.contains('"'), matched_fields).otherwise(F.split(line, ","))


def unquote_field(field_sql: str) -> str:
    """Build a SQL expression that trims a raw field, strips its enclosing quotes and unescapes doubled quotes."""
    trimmed = f"trim({field_sql})"
    unquoted = f"""replace(substr({trimmed}, 2, length({trimmed}) - 2), '""', '"')"""
    return (
        f"""CASE WHEN startswith({trimmed}, '"') THEN {unquoted} ELSE {trimmed} END"""
    )


def normalise_nulls(value_sql: str) -> str:
    """Build a SQL expression that converts values in ``NULL_VALUES`` to null."""
    return f"CASE WHEN {value_sql} NOT IN {NULL_VALUES} THEN {value_sql} END"


def column_name(header_text: Column) -> Column:
    """Normalise a header to a safe upper-case identifier: ``2nd export-tag`` becomes ``C_2ND_EXPORT_TAG``."""
    stripped = F.regexp_replace(header_text, r"(?U)\A\s+|\s+\z", "")
    return F.regexp_replace(
        F.regexp_replace(F.upper(stripped), "[^A-Z0-9_]+", "_"), r"\A(?=\d)", "C_"
    )
