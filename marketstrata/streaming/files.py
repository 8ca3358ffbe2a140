"""Exactly-once streaming ingestion of files into the raw layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketstrata.concurrency import run_concurrently
from marketstrata.functions.measures import zero_if_null
from marketstrata.jobs import job
from marketstrata.sources.declarations import SOURCES, Source
from marketstrata.sources.delivery import Delivery
from marketstrata.sources.landing import Landing, open_landing
from marketstrata.storage.scratch import materialize, scratch_scope
from marketstrata.storage.tables import StoredTable
from marketstrata.storage.warehouse import AUDIT, RAW, Warehouse
from marketstrata.streaming.runner import Streams

_LEDGER_SCHEMA = (
    "file_path string, table_name string, status string, rows_loaded bigint"
)


def _require_no_full_load(warehouse: Warehouse) -> None:
    """Raise if a raw table came from a full load, whose files the stream does not track and would ingest again."""
    for source in SOURCES:
        if any(
            part.position is None
            for part in warehouse.table(RAW, source.raw_table).live_parts()
        ):
            raise ValueError(
                f"{source.raw_table} comes from a full load; watch into another warehouse"
            )


def load_arriving_files(streams: Streams, landing: Landing) -> StoredTable:
    """Append each valid file to its raw table, record every file in the ledger, and return the ledger.

    Each table tracks its last committed batch ID, and the ledger is written last, so a batch replayed after a
    restart only writes to the tables that missed it. The file stream skips empty and hidden files, so these are
    listed separately at startup, and after each batch when the stream runs on an interval.
    """
    warehouse = streams.warehouse
    _require_no_full_load(warehouse)
    ledger = warehouse.table(AUDIT, "file_ledger")
    ledger.declare(StructType.fromDDL(_LEDGER_SCHEMA))

    def append_rows(
        delivery: Delivery, source: Source, batch_id: int, has_rows: bool
    ) -> None:
        table = warehouse.table(RAW, source.raw_table)
        if has_rows or not table.exists():
            if not table.has_applied(batch_id):
                table.append(delivery.rows(source), batch_id)
            warehouse.publish_table(table)

    def record_files(files_df: DataFrame, batch_id: int | None = None) -> None:
        rows_loaded = zero_if_null("record_count").alias("rows_loaded")
        ledger.append(
            files_df.select("file_path", "table_name", "status", rows_loaded), batch_id
        )
        warehouse.publish_table(ledger)

    @scratch_scope()
    def record_skipped_files() -> None:
        if (skipped_df := landing.inspect_unstreamed()) is not None:
            unrecorded_df = materialize(
                skipped_df.join(ledger.read(), "file_path", "left_anti")
            )
            if not unrecorded_df.isEmpty():
                record_files(unrecorded_df)

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if ledger.has_applied(batch_id):
            return
        delivery = Delivery(landing.inspect_arrived(batch_df))
        non_empty = delivery.tables_with_rows()
        tasks = (
            partial(
                append_rows, delivery, source, batch_id, source.raw_table in non_empty
            )
            for source in SOURCES
        )
        run_concurrently(batch_df.sparkSession, *tasks)
        record_files(delivery.files, batch_id)
        if streams.interval:
            record_skipped_files()

    record_skipped_files()
    streams.start(
        ledger, landing.arriving_files().writeStream.foreachBatch(process_batch)
    )
    return ledger


@job
def stream_load_raw_files(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest the files that have arrived since the last run, and return the full file ledger."""
    streams = Streams(warehouse or Warehouse.trial(spark), interval)
    ledger = load_arriving_files(streams, open_landing(spark, data_dir))
    streams.wait()
    return ledger.read()
