"""Pre-load validation and reporting for delivered CSV files.

Files are represented as rows of ``file_path``, ``drop_id``, ``file_name`` and ``content``. A drop is one
delivery: a directory that should contain one file per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null
from marketstrata.operators.joins import lookup_join
from marketstrata.sources import csv_syntax
from marketstrata.sources.declarations import LOADED_AT, SOURCE_FILE, SOURCES, Source

SOUND = "sound"
MALFORMED = "malformed"
EMPTY = "empty"
UNKNOWN = "unknown"
MISSING = "missing"

# Spark reads Parquet in batches of a few thousand rows, so limit the number of records stored in each row.
RECORDS_PER_BLOCK = 200


def resolve_target_table() -> Column:
    """Map ``file_name`` to its target raw table, or to null for an unknown file."""
    when_clauses = " ".join(
        f"WHEN '{source.file_name}' THEN '{source.raw_table}'" for source in SOURCES
    )
    return F.expr(f"CASE file_name {when_clauses} END")


def with_header(files: DataFrame) -> DataFrame:
    """Parse ``header_record`` into ``header`` (unquoted fields) and ``columns`` (normalised column names)."""
    return (
        files.withColumn("header", csv_syntax.fields(F.col("header_record")))
        .withColumn(
            "header",
            F.expr(f"transform(header, field -> {csv_syntax.unquote_field('field')})"),
        )
        .withColumn("columns", F.transform("header", csv_syntax.column_name))
    )


def has_valid_header() -> Column:
    """Check that all names in ``columns`` are non-empty, unique and not reserved for load metadata."""
    reserved_names = F.lit(["", LOADED_AT.upper(), SOURCE_FILE.upper()])
    return F.size(F.array_except("columns", reserved_names)) == F.size("columns")


def inspect_files(files: DataFrame) -> DataFrame:
    """Validate each file in a single pass and split valid files into blocks that can be parsed independently.

    Returns one row per ``block`` of records, or a single row for a file with no blocks. ``is_first`` flags each
    file's first row. All rows include the file's ``table_name``, ``status``, ``header``, ``columns`` and, for
    valid files, ``record_count``. A single bad record or invalid UTF-8 byte marks the whole file as malformed.
    """
    content = F.col("content")
    body = F.substr(content, F.length("header_record") + 1)
    parsed_files = with_header(
        files.withColumn("header_record", csv_syntax.extract_first_record(content))
    ).withColumns(
        {
            "table_name": resolve_target_table(),
            "blocks": csv_syntax.split_record_blocks(
                body, F.size("columns"), RECORDS_PER_BLOCK
            ),
        }
    )

    parsed_bytes = F.aggregate(
        "blocks",
        F.octet_length("header_record"),
        lambda acc, block: acc + F.octet_length(block),
    )
    is_parseable = F.is_valid_utf8(content) & (parsed_bytes == F.octet_length(content))
    status = (
        F.when(F.isnull("table_name"), UNKNOWN)
        .when(content == "", EMPTY)
        .when(has_valid_header() & is_parseable, SOUND)
        .otherwise(MALFORMED)
    )

    last_block = F.coalesce(F.try_element_at("blocks", F.lit(-1)), F.lit(""))
    full_block_count = F.greatest(F.size("blocks") - 1, F.lit(0)).cast("long")
    record_count = full_block_count * RECORDS_PER_BLOCK + F.size(
        csv_syntax.records(last_block)
    )
    is_valid = F.col("status") == SOUND
    return (
        parsed_files.withColumn("status", status)
        .withColumn("record_count", F.when(is_valid, record_count))
        .select(
            "*",
            F.posexplode_outer(F.when(is_valid, F.col("blocks"))).alias(
                "block_number", "block"
            ),
        )
        .withColumn("is_first", zero_if_null("block_number") == 0)
        .drop("content", "header_record", "blocks", "block_number")
    )


def build_drop_report(
    files: DataFrame, expected: Sequence[Source] = SOURCES
) -> DataFrame:
    """Report the status of each expected and unexpected file per drop, and whether all expected files are valid.

    Only results for expected files are collected into a drop's row, so unexpected files cannot inflate its size.
    """
    expected_names = [source.file_name for source in expected]
    file_name = F.col("file_name")
    drop_summaries = (
        files.filter(file_name.isin(expected_names))
        .groupBy("drop_id")
        .agg(
            F.collect_list(F.struct("file_name", "status", "record_count")).alias(
                "findings"
            ),
            F.count_if(F.col("status") == SOUND).alias("sound_files"),
        )
    )
    present_or_expected = F.explode(F.array_append(F.lit(expected_names), file_name))
    report_keys = files.select(
        "drop_id", present_or_expected.alias("file_name")
    ).distinct()

    file_result = F.get(
        F.filter("findings", lambda result: result["file_name"] == file_name), 0
    )
    default_status = F.when(file_name.isin(expected_names), MISSING).otherwise(UNKNOWN)
    return lookup_join(report_keys, drop_summaries, "drop_id").select(
        "drop_id",
        "file_name",
        F.coalesce(file_result["status"], default_status).alias("status"),
        file_result["record_count"].alias("record_count"),
        F.col("sound_files").eqNullSafe(len(expected_names)).alias("drop_ready"),
    )


def build_header_report(files: DataFrame) -> DataFrame:
    """List each valid file's header fields with their column names, flagging those that the source declares."""
    declared_columns = [
        f"{source.raw_table}.{column.upper()}"
        for source in SOURCES
        for column in source.columns
    ]
    header_fields = F.when(F.col("status") == SOUND, F.arrays_zip("header", "columns"))
    return files.select(
        "file_path", "table_name", F.posexplode(header_fields).alias("index", "field")
    ).select(
        "file_path",
        (F.col("index") + 1).alias("position"),
        F.col("field.header").alias("header_text"),
        F.col("field.columns").alias("column_name"),
        F.concat_ws(".", "table_name", "field.columns")
        .isin(declared_columns)
        .alias("is_declared"),
    )
