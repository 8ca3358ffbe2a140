"""Locate input tables in a data directory and read them with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from marketstrata.sources.declarations import (
    LOADED_AT,
    ORDERS,
    SOURCE_FILE,
    SOURCES,
    Source,
)
from marketstrata.storage import files
from marketstrata.storage.tables import StoredTable
from marketstrata.storage.warehouse import RAW, Warehouse

# Two feeds in addition to the nine sources: order updates, and delivered files stored as one row per file.
ORDER_UPDATES = "raw_order_updates"
DELIVERED_FILES = "csv_files"

# Approximate input size per core for each micro-batch when a stream processes a backlog.
_BATCH_BYTES_PER_CORE = 256 << 20

RawTableReader = Callable[[Source], DataFrame]


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


_LOAD_METADATA = [StructField(LOADED_AT, TimestampType()), *_string_fields(SOURCE_FILE)]

SCHEMAS = {
    **{
        source.raw_table: StructType(
            [*_string_fields(*source.columns), *_LOAD_METADATA]
        )
        for source in SOURCES
    },
    ORDER_UPDATES: StructType(
        [
            StructField("update_id", LongType()),
            *_string_fields(*ORDERS.columns),
            StructField("updated_at", TimestampType()),
            *_LOAD_METADATA,
        ]
    ),
    DELIVERED_FILES: StructType(
        [
            *_string_fields("file_path"),
            StructField("drop_id", LongType()),
            *_string_fields("file_name"),
            StructField("arrived_at", TimestampType()),
            *_string_fields("content"),
        ]
    ),
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def _get_loaded_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> StoredTable:
    table = Warehouse(spark, data_dir).table(RAW, table_name)
    if not table.exists():
        raise FileNotFoundError(
            f"{data_dir} holds neither {table_name}.parquet nor a loaded table {table_name}"
        )
    return table


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from a directory of Parquet inputs, falling back to the raw layer of a warehouse."""
    path = input_path(data_dir, table_name)
    if files.exists(spark, path):
        return spark.read.schema(SCHEMAS[table_name]).parquet(path)
    return (
        _get_loaded_table(spark, data_dir, table_name)
        .read()
        .select(SCHEMAS[table_name].names)
    )


def read_input_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream an input table's Parquet files, oldest first, using its declared schema."""
    path = input_path(data_dir, table_name)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no feed at {path}")
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Use a glob pattern so that the path can be either a single file or a directory.
    parent_dir, _, basename = path.rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{basename}}}")


def create_raw_reader(spark: SparkSession, data_dir: str) -> RawTableReader:
    """Return a memoized function that reads the raw table of a declared source."""
    return cache(lambda source: read_input(spark, data_dir, source.raw_table))


def publish_source(warehouse: Warehouse, data_dir: str, source: Source) -> None:
    """Register a raw table from ``data_dir`` in the warehouse's raw namespace without copying its data."""
    spark = warehouse.spark
    table_name = source.raw_table
    path = input_path(data_dir, table_name)
    if files.exists(spark, path):
        warehouse.publish_files(
            RAW, table_name, path, SCHEMAS[table_name], source.description
        )
    else:
        warehouse.publish_table(
            _get_loaded_table(spark, data_dir, table_name), source.description
        )
