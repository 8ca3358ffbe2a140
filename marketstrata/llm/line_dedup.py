"""Corpus-wide line deduplication using Spark SQL functions.

Lines are shuffled as 128-bit hashes, so collisions are negligible even among trillions of lines. Documents are counted
per hash with partial aggregation, and only the positions to drop are joined back, so each text is shuffled once and
never line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.corpus import (
    read_documents,
    row_key,
    text_or_empty,
    join_annotations,
)
from marketstrata.llm.expressions import WHITE_SPACE, ascii_lower, split_lines
from marketstrata.llm.lines import explode_lines, remove_lines_at
from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize

_HASH_COLUMNS = ["hash_high", "hash_low"]


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    stripped = F.btrim("line", F.lit(WHITE_SPACE))
    return (
        explode_lines(documents, row_key().alias("row"))
        .filter(F.length(stripped) >= min_chars)
        .select("row", "position", ascii_lower(stripped).alias("key"))
        .select(
            "row",
            "position",
            *(
                F.xxhash64(F.lit(hash_col), "key").alias(hash_col)
                for hash_col in _HASH_COLUMNS
            ),
        )
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Add ``kept_text`` with frequently repeated lines removed, ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line of at least ``min_chars`` code
    points that appears under at least ``min_documents`` distinct ids is kept only in the document with the highest id,
    which retains every occurrence. A null or empty text counts as one empty line. Rows that share an id count as one
    document, but each gets its own result. Rows with a null id are not counted, but still have repeated lines removed.
    """
    line_hashes = materialize(_hash_lines(documents, min_chars))
    repeated_hashes = (
        line_hashes.groupBy(*_HASH_COLUMNS)
        .agg(
            F.count_distinct("row.doc_id").alias("documents"),
            F.max("row.doc_id").alias("keeper"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    positions_to_drop = (
        lookup_join(line_hashes, materialize(repeated_hashes), _HASH_COLUMNS, "inner")
        .filter(~F.col("row.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("row")
        .agg(F.collect_set("position"))
    )
    joined, positions_col = join_annotations(
        documents, row_key(), materialize(positions_to_drop)
    )
    output_columns = {
        "n_lines": F.size(split_lines(text_or_empty())).cast("long"),
        "n_dropped": F.coalesce(F.array_size(positions_col), F.lit(0)).cast("long"),
        "kept_text": remove_lines_at(F.col(positions_col)),
    }
    return joined.withColumns(output_columns).drop(positions_col)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's original and dropped line counts, and the SHA-256 of its deduplicated text."""
    deduplicated = drop_repeated_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
