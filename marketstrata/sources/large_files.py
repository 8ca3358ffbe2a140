"""Read CSV files of any size in parallel, including files with multiline quoted fields.

Spark splits each file into lines, which are grouped into chunks. A chunk may start inside or outside a
quoted field, so its ending quote state is computed for both cases. Propagating these states through the
file resolves the actual starting state of every chunk. Complete records stay within their chunk, and only
the few records that span chunk boundaries are shuffled and reassembled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null
from marketstrata.operators.frames import explode_rows
from marketstrata.operators.joins import lookup_join
from marketstrata.sources import csv_syntax
from marketstrata.sources.inspection import (
    MALFORMED,
    SOUND,
    has_valid_header,
    with_header,
)
from marketstrata.storage.scratch import materialize

_LINES_PER_CHUNK = 1000

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _concat_lines(lines: DataFrame, size: int) -> DataFrame:
    """Concatenate up to ``size`` consecutive lines of a file split into one ``text`` value, without a shuffle."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line_offset = 0
        for batch in batches:
            is_chunk_start = np.arange(batch.num_rows) % size == 0
            for split_key in (batch["file_path"], batch["split_start"]):
                is_chunk_start[1:] |= np.asarray(
                    pc.not_equal(split_key[1:], split_key[:-1]), bool
                )
            chunk_starts = np.flatnonzero(is_chunk_start)
            texts = pc.binary_join(
                pa.ListArray.from_arrays(
                    [*chunk_starts, batch.num_rows], batch["value"]
                ),
                b"\n",
            )
            metadata = batch.drop_columns("value").take(chunk_starts)
            yield metadata.append_column(
                "line", pa.array(chunk_starts + line_offset)
            ).append_column("text", texts)
            line_offset += batch.num_rows

    binary_lines = lines.select(
        "file_path", "file_size", "split_start", F.col("value").cast("binary")
    )
    chunks = binary_lines.mapInArrow(
        chunk_batches,
        "file_path string, file_size long, split_start long, line long, text binary",
    )
    text = F.concat(F.col("text").cast("string"), F.lit("\n"))
    return chunks.select(
        "file_path",
        "file_size",
        F.struct("split_start", "line").alias("chunk"),
        text.alias("text"),
    )


def _build_chunks(lines: DataFrame) -> DataFrame:
    """Build ``text`` chunks that reproduce each file exactly when concatenated in ``chunk`` order.

    The text reader strips any byte-order mark and trailing newline, so both are inferred from the file size.
    """
    chunks = materialize(_concat_lines(lines, _LINES_PER_CHUNK))
    size_diff = F.max("file_size") - F.sum(F.octet_length("text"))
    boundary_chunks = chunks.groupBy("file_path").agg(
        F.when(size_diff >= 2, F.min("chunk")).alias("marked_chunk"),
        F.when(size_diff.isin(-1, 2), F.max("chunk")).alias("unended_chunk"),
    )
    bom = F.when(F.col("chunk") == F.col("marked_chunk"), BYTE_ORDER_MARK).otherwise("")
    unterminated_text = F.when(
        F.col("chunk") == F.col("unended_chunk"), F.left("text", F.length("text") - 1)
    )
    return lookup_join(chunks, materialize(boundary_chunks), "file_path").select(
        "file_path",
        "chunk",
        F.concat(bom, F.coalesce(unterminated_text, "text")).alias("text"),
    )


def _resolve_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's ``starts_quoted``, ``has_record_start`` and ``seam`` (its last record's reassembly key).

    A chunk either resets the quote state to a fixed value, preserves it, or inverts it. Its ending state is
    therefore that of the latest reset, flipped once per subsequent inversion. A file that ends inside a quoted
    field or is not valid UTF-8 is flagged ``is_damaged``, and its records are not reassembled.
    """
    text = F.col("text")
    quote_prefixed = F.concat(F.lit('"'), "text")
    from_outside = F.col("open_from_outside")
    from_inside = F.col("open_from_inside")
    window = Window.partitionBy("file_path").orderBy("chunk")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    inversions = F.col("inversions")
    last_reset_state = F.last(
        F.when(from_outside == from_inside, from_outside.cast("int") + inversions), True
    )
    return (
        chunks.select(
            "file_path",
            "chunk",
            F.is_valid_utf8(text).alias("is_text"),
            (~csv_syntax.has_only_complete_records(text)).alias("open_from_outside"),
            (~csv_syntax.has_only_complete_records(quote_prefixed)).alias(
                "open_from_inside"
            ),
            (csv_syntax.extract_first_record(quote_prefixed) != "").alias("can_close"),
        )
        .withColumn("inversions", F.count_if(from_outside & ~from_inside).over(window))
        .withColumn(
            "ends_quoted",
            (zero_if_null(last_reset_state.over(window)) + inversions) % 2 == 1,
        )
        .withColumn("starts_quoted", F.lag("ends_quoted", default=False).over(window))
        .withColumn("has_record_start", ~F.col("starts_quoted") | F.col("can_close"))
        .withColumn("seam", F.count_if("has_record_start").over(window))
        .withColumn(
            "is_damaged",
            ~F.bool_and("is_text").over(full_window)
            | F.last("ends_quoted").over(full_window),
        )
        .select(
            "file_path",
            "chunk",
            "starts_quoted",
            "has_record_start",
            "seam",
            "is_damaged",
        )
    )


def _blocks(chunks: DataFrame) -> DataFrame:
    """Realign chunks to record boundaries, returning one row per ``block`` with ``place`` as its sort key."""
    text, boundary_id = F.col("text"), F.col("seam")
    head = (
        F.when(~F.col("starts_quoted"), "")
        .when(
            F.col("has_record_start"),
            F.substr(
                csv_syntax.extract_first_record(F.concat(F.lit('"'), text)), F.lit(2)
            ),
        )
        .otherwise(text)
    )
    split_chunks = (
        lookup_join(
            chunks,
            materialize(_resolve_chunk_boundaries(chunks)),
            ["file_path", "chunk"],
            "inner",
        )
        .withColumn("head", head)
        .withColumn("rest", F.substr(text, F.length("head") + 1))
        .withColumn("middle", csv_syntax.extract_leading_records(F.col("rest")))
    )
    tail = F.substr("rest", F.length("middle") + 1)
    segments = materialize(
        split_chunks.filter(
            ~F.col("is_damaged") | (F.col("has_record_start") & (boundary_id == 1))
        ).select(
            "file_path",
            "chunk",
            "is_damaged",
            explode_rows(
                [
                    {
                        "seam": boundary_id - F.col("has_record_start").cast("int"),
                        "is_fragment": True,
                        "text": F.col("head"),
                    },
                    {
                        "seam": boundary_id,
                        "is_fragment": False,
                        "text": F.col("middle"),
                    },
                    {"seam": boundary_id, "is_fragment": True, "text": tail},
                ]
            ),
        )
    ).filter((text != "") | F.col("is_damaged"))

    sort_key = F.struct("seam", "is_fragment").alias("place")
    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("chunk", "text")))["text"], ""
    )
    reassembled = (
        segments.filter("is_fragment")
        .groupBy("file_path", sort_key)
        .agg(F.bool_or("is_damaged"), record)
    )
    return (
        segments.filter("NOT is_fragment")
        .select("file_path", sort_key, "is_damaged", text.alias("block"))
        .union(reassembled)
    )


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Validate files read as lines and split them into blocks of records.

    ``lines`` must contain ``file_path``, ``file_size``, ``split_start`` and ``value``, with rows in their original
    read order. The result has the same form as the output of :func:`inspect_files` for packed files.
    """
    blocks = _blocks(_build_chunks(lines))
    block = F.col("block")
    header_records = blocks.groupBy("file_path").agg(
        F.min("place").alias("first_place"),
        F.min_by(csv_syntax.extract_first_record(block), "place").alias(
            "header_record"
        ),
    )
    headers = materialize(with_header(header_records))
    matches_header = csv_syntax.has_only_complete_records(block, F.size("columns"))
    file_stats = (
        lookup_join(blocks, headers, "file_path", "inner")
        .groupBy("file_path")
        .agg(
            F.bool_and(matches_header & ~F.col("is_damaged")).alias("is_regular"),
            F.sum(F.size(csv_syntax.records(block))).alias("records"),
        )
    )
    is_valid = F.col("is_sound")
    is_first = F.col("place") == F.col("first_place")
    files = headers.join(file_stats, "file_path").withColumn(
        "is_sound", F.col("is_regular") & has_valid_header()
    )
    data_records = F.when(
        is_first, F.substr(block, F.length("header_record") + 1)
    ).otherwise(block)
    return (
        lookup_join(blocks, materialize(files), "file_path", "inner")
        .filter(is_valid | is_first)
        .select(
            "file_path",
            "header",
            "columns",
            F.when(is_valid, SOUND).otherwise(MALFORMED).alias("status"),
            F.when(is_valid, F.col("records") - 1).alias("record_count"),
            F.when(is_valid, data_records).alias("block"),
            is_first.alias("is_first"),
        )
    )
