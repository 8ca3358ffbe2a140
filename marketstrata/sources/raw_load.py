"""Load delivered files into the raw layer as strings, with header-based column names and row-level lineage.

No casts are applied, so individual values cannot fail a load. A file that cannot be fully parsed is
skipped entirely and reported.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.concurrency import run_concurrently
from marketstrata.jobs import job
from marketstrata.operators.frames import named, explode_rows, union_all
from marketstrata.operators.joins import lookup_join, deduplicate_with_counts
from marketstrata.sources.declarations import (
    ORDER_REVIEWS,
    ORDERS,
    SOURCE_FILE,
    SOURCES,
    Source,
)
from marketstrata.sources.delivery import OTHER_COLUMNS, Delivery
from marketstrata.sources.inspection import SOUND, UNKNOWN, build_drop_report
from marketstrata.sources.landing import open_landing
from marketstrata.storage.scratch import scratch_scope
from marketstrata.storage.warehouse import AUDIT, RAW, Warehouse

log = logging.getLogger(__name__)

LANDING_REPORT_TABLE = "landing_report"
DELIVERED_COLUMNS_TABLE = "delivered_columns"


class IncompleteDelivery(Exception):
    """Raised when a strict load encounters a missing, empty or malformed file."""


def _write_landing_report(
    warehouse: Warehouse, delivery: Delivery, sources: Sequence[Source]
) -> dict[str, int]:
    """Write every file's status to the audit table and return file counts by status, excluding valid files."""
    report = warehouse.replace_table(
        AUDIT, LANDING_REPORT_TABLE, build_drop_report(delivery.files, sources)
    )
    issue_counts = dict(
        report.filter(F.col("status") != SOUND).groupBy("status").count().collect()
    )
    if issue_counts:
        log.warning(
            "Files not loaded: %s. See %s.",
            issue_counts,
            warehouse.catalog_name(AUDIT, LANDING_REPORT_TABLE),
        )
    declared = sorted(
        {column.upper() for source in sources for column in source.columns}
    )
    delivered = set(
        delivery.header_columns().filter(F.col("column_name").isin(declared)).collect()
    )
    for source in sources:
        if missing := [
            column
            for column in source.columns
            if (source.raw_table, column.upper()) not in delivered
        ]:
            log.warning(
                "No file of %s has the columns %s; they stay null.",
                source.raw_table,
                missing,
            )
    return issue_counts


def replace_raw_tables(
    warehouse: Warehouse,
    delivery: Delivery,
    sources: Sequence[Source] = SOURCES,
    strict: bool = False,
) -> None:
    """Overwrite the raw tables of ``sources`` with the rows from the delivery's valid files.

    The load is idempotent apart from the load timestamp, even after an interrupted run. With ``strict``,
    a missing, empty or malformed file aborts the load before any raw table is modified.
    """

    def load_source(source: Source) -> None:
        warehouse.replace_table(
            RAW, source.raw_table, delivery.rows(source), source.description
        )

    write_report = partial(_write_landing_report, warehouse, delivery, sources)
    steps = [partial(load_source, source) for source in sources]
    if not strict:
        steps.append(write_report)
    elif delivery.files.isEmpty():
        raise IncompleteDelivery("Nothing was loaded because no file was delivered")
    elif issue_counts := {
        status: count for status, count in write_report().items() if status != UNKNOWN
    }:
        raise IncompleteDelivery(
            f"Nothing was loaded because of these files: {issue_counts}"
        )
    run_concurrently(warehouse.spark, *steps)


def _unpivot_raw_table(warehouse: Warehouse, source: Source) -> DataFrame:
    """Unpivot a stored raw table's non-null values into ``table_name``, ``column_name`` and ``value`` rows."""
    df = warehouse.read(RAW, source.raw_table)
    declared = explode_rows(
        {"column_name": name.upper(), "value": F.col(name)} for name in source.columns
    )
    undeclared = F.explode(OTHER_COLUMNS).alias("column_name", "value")
    return (
        df.select(declared)
        .dropna()
        .union(df.select(undeclared))
        .withColumn("table_name", F.lit(source.raw_table))
    )


def compute_load_totals(warehouse: Warehouse, header_columns: DataFrame) -> DataFrame:
    """Compute control totals from the stored raw tables for each of a delivery's ``header_columns``."""
    keys = ["table_name", "column_name"]
    measures = {
        "filled_count": F.sum("count"),
        "distinct_count": F.count("*"),
        "total_chars": F.sum(F.length("value") * F.col("count")),
    }
    value_counts = (
        union_all(_unpivot_raw_table(warehouse, source) for source in SOURCES)
        .groupBy(*keys, "value")
        .count()
    )
    table_names = [source.raw_table for source in SOURCES]
    rows = union_all(
        warehouse.read(RAW, name).select(F.lit(name).alias("table_name"))
        for name in table_names
    )
    with_row_counts = lookup_join(
        header_columns, deduplicate_with_counts(rows, "row_count"), "table_name"
    )
    return lookup_join(
        with_row_counts, value_counts.groupBy(*keys).agg(*named(measures)), keys
    ).fillna(0)


def _is_file_of(source: Source) -> Column:
    return F.col("file_name") == source.file_name


def _read_with_source_file(warehouse: Warehouse, source: Source) -> DataFrame:
    return warehouse.read(RAW, source.raw_table).select(
        *source.columns, F.col(SOURCE_FILE).alias("source_file")
    )


@job
def load_raw_layer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite all nine raw tables from the files in a landing zone and return control totals per column."""
    warehouse = warehouse or Warehouse.trial(spark)
    with scratch_scope():
        delivery = open_landing(spark, data_dir).delivery()
        write_columns = partial(
            warehouse.replace_table,
            AUDIT,
            DELIVERED_COLUMNS_TABLE,
            delivery.header_columns(),
        )
        header_columns, _ = run_concurrently(
            spark, write_columns, partial(replace_raw_tables, warehouse, delivery)
        )
    return compute_load_totals(warehouse, header_columns)


@job
def load_raw_reviews(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reload the raw reviews, whose comments contain quotes and line breaks, and return them with source file paths."""
    warehouse = warehouse or Warehouse.trial(spark)
    delivery = open_landing(spark, data_dir).delivery(_is_file_of(ORDER_REVIEWS))
    replace_raw_tables(warehouse, delivery, [ORDER_REVIEWS])
    return _read_with_source_file(warehouse, ORDER_REVIEWS)


@job
def reload_raw_after_stop(
    spark: SparkSession,
    data_dir: str,
    first_load_until: datetime = datetime(2018, 9, 1, tzinfo=UTC),
) -> DataFrame:
    """Simulate failure recovery: load the raw orders, interrupt a full reload, rerun it, and return the table.

    The interruption covers the worst case, where all data files are written but not yet published.
    """
    warehouse = Warehouse.trial(spark)
    landing = open_landing(spark, data_dir)
    initial_delivery = landing.delivery(
        _is_file_of(ORDERS) & (F.col("arrived_at") < first_load_until)
    )
    replace_raw_tables(warehouse, initial_delivery, [ORDERS])

    delivery = landing.delivery(_is_file_of(ORDERS))
    warehouse.table(RAW, ORDERS.raw_table).write_unpublished(delivery.rows(ORDERS))
    replace_raw_tables(warehouse, delivery, [ORDERS])
    return _read_with_source_file(warehouse, ORDERS)
