"""Corpus table readers, plus key, join and filter helpers that tolerate null and duplicate IDs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.operators.joins import lookup_join
from marketstrata.sources.inputs import input_path

# This many IDs take about 50 MB as a broadcast table. Larger sets use a shuffle join.
_MAX_BROADCAST_IDS = 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(input_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(input_path(data_dir, "benchmark"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a public tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is reserved for evaluation and never trained on."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key(*extra_cols: Column) -> Column:
    """Build a compact, non-null key that is equal for rows with the same ID, text and ``extra_cols``."""
    return F.struct("doc_id", F.xxhash64(text_or_empty(), *extra_cols).alias("content"))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_annotations(
    documents: DataFrame, join_key: Column, annotations: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join the two-column ``annotations`` on ``join_key`` and return the result and its annotation column name.

    Annotations grow with the corpus, so they are never broadcast, and trial runs use the same query plan as full runs.
    """
    key_col = make_unique_column_name(documents, "key")
    annotation_col = make_unique_column_name(documents, "finding")
    joined = lookup_join(
        documents.withColumn(key_col, join_key),
        annotations.toDF(key_col, annotation_col).hint("merge"),
        key_col,
        how,
    )
    return joined.drop(key_col), annotation_col


def filter_by_ids(documents: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``, or drop them if ``keep`` is false.

    Texts are shuffled only if ``ids`` is too large to broadcast. ``ids`` is evaluated twice, for the count and the
    join, so it should be read directly from stored tables.
    """
    id_col = make_unique_column_name(documents, "listed_id")
    ids = ids.select(F.col("doc_id").alias(id_col))
    if ids.count() <= _MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return documents.join(
        ids, F.col("doc_id") == F.col(id_col), "left_semi" if keep else "left_anti"
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each non-null ID. Texts are shuffled only if there are duplicate IDs."""
    documents = documents.filter(F.col("doc_id").isNotNull())
    if documents.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return documents
    rank_col = make_unique_column_name(documents, "rank")
    window = Window.partitionBy("doc_id").orderBy(F.desc_nulls_last("text"))
    return (
        documents.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
