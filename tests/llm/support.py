"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketstrata.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Two synthetic languages with disjoint syllable sets.
SYLLABLES = {
    "ka": ["ka", "ti", "mo", "ru", "sen", "na", "pi"],
    "ve": ["vé", "lor", "dzu", "ößt", "gla", "bry", "echt"],
}

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "a b key _key finding row line position hash host chars measures size count rank label word block epoch mention "
    "prediction Score lang_pred predicted kept kept_text n_words n_lines chars_left entities n_tokens component_id"
).split() + ["with.dot"]


def generate_text(seed, num_words, lang="ka"):
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark, rows):
    """Create a three-partition documents DataFrame from tuples that may omit the language and source."""
    return create_literal_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).repartition(3)


def enumerate_texts(texts):
    return list(enumerate(texts))


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("untouched")))


def make_edge_case_rows():
    """Return rows with nulls in every column; empty, blank, very long or duplicate texts; duplicate or negative IDs."""
    return [
        (1, generate_text(1, 80), "ka", "web"),
        (1, generate_text(1, 80), "ka", "web"),
        (2, generate_text(1, 80), "ka", None),
        (3, generate_text(3, 80, "ve"), "ve", "books"),
        (3, generate_text(4, 80, "ve"), None, "books"),
        (-4, None, "ka", "web"),
        (5, "", None, ""),
        (6, " \t\n\v\f\r", "ve", "web"),
        (7, generate_text(7, 30_000), "ka", "web"),
        (8, "ka" * 20_000, "ka", "web"),
        (9, "ka " * 20_000, "ka", "web"),
        (2**62, "📦 中文 İ é \x00   12", None, "web"),
        (None, generate_text(10, 80), "ka", "web"),
        (None, None, None, None),
    ]


def write_corpus(data_dir, documents=(), labels=(), benchmark=()):
    """Write the three corpus tables to ``data_dir`` as Parquet and return the directory path."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
            },
            documents,
        ),
        "labels": (
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
        "benchmark": ({"item_id": long_type, "text": string_type}, benchmark),
    }
    for name, (column_types, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)
