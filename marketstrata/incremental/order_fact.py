"""Incrementally refresh the order fact table from new loads.

Order items, payments, reviews and customers can arrive long before or after their order. A refresh therefore
finds the orders affected by new rows and recomputes only those, applying the regular model logic to all
data loaded so far. Loads are assumed to be append-only: orders deleted from the raw layer are not removed.

The core table is updated directly, so the BI views reflect each refresh immediately. If the warehouse has
a customer dimension, which the views use for addresses, new customers are upserted into it as well.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.incremental.loads import (
    LoadLedger,
    is_loaded_before,
    get_raw_layer_as_of,
    to_load_position,
)
from marketstrata.jobs import job
from marketstrata.models.access import ORDER_DETAIL_SOURCES, Models
from marketstrata.models.glossary import add_column_comments
from marketstrata.operators.frames import union_all
from marketstrata.operators.joins import semi_join, lookup_join
from marketstrata.plans.graph import MODELS
from marketstrata.sources.declarations import CUSTOMERS, ORDERS, Source
from marketstrata.sources.inputs import RawTableReader, create_raw_reader
from marketstrata.storage.scratch import materialize, scratch_scope
from marketstrata.storage.tables import StoredTable
from marketstrata.storage.warehouse import CORE, Warehouse

ORDER_SOURCES = (ORDERS, CUSTOMERS, *ORDER_DETAIL_SOURCES)
APPLIED_LOADS_TABLE = "order_fact_loads"

_INITIAL_BATCH_CUTOFFS = (
    datetime(2018, 12, 1, tzinfo=UTC),
    datetime(2019, 1, 1, tzinfo=UTC),
)


def open_order_fact(warehouse: Warehouse) -> StoredTable:
    """Open the order fact table for upserts. The merge key includes ``customer_id`` to handle null order IDs."""
    return warehouse.table(CORE, "fct_orders", key=["order_id", "customer_id"])


def _find_affected_orders(
    read_snapshot: RawTableReader, read_increment: RawTableReader
) -> DataFrame:
    """Return the raw orders affected by newly loaded rows, including all rows that share their key."""

    def flag_distinct_keys(dfs: list[DataFrame], key: str) -> DataFrame:
        return (
            union_all(df.select(key) for df in dfs)
            .distinct()
            .withColumn(f"new_{key}", F.lit(True))
        )

    order_keys = flag_distinct_keys(
        [read_increment(source) for source in (ORDERS, *ORDER_DETAIL_SOURCES)],
        "order_id",
    )
    customer_keys = flag_distinct_keys(
        [
            read_increment(CUSTOMERS).dropna(subset="customer_id"),
            read_increment(ORDERS).filter(F.isnull("order_id")),
        ],
        "customer_id",
    )
    changed_keys = materialize(union_all([order_keys, customer_keys]))
    orders = lookup_join(
        read_snapshot(ORDERS),
        changed_keys.filter("new_order_id").select(*order_keys.columns),
        "order_id",
    )
    customer_keys = changed_keys.filter("new_customer_id").select(
        *customer_keys.columns
    )
    orders = lookup_join(orders, customer_keys, "customer_id", nulls_match=True)
    return orders.filter("new_order_id OR new_customer_id").select(*ORDERS.columns)


def _refresh_customers(
    warehouse: Warehouse, raw: RawTableReader, new_customers: DataFrame
) -> None:
    table = warehouse.table(CORE, "dim_customers", key=["customer_id"])
    if table.exists() and not new_customers.isEmpty():
        customer_ids = materialize(new_customers.select("customer_id").distinct())
        customers = lookup_join(
            raw(CUSTOMERS), customer_ids, "customer_id", "left_semi", nulls_match=True
        )
        table.merge(
            Models(
                lambda source: customers if source is CUSTOMERS else raw(source)
            ).dim_customers()
        )
        warehouse.publish_table(table, MODELS[table.name].description)


def _build_changed_facts(
    read_snapshot: RawTableReader, read_increment: RawTableReader
) -> DataFrame:
    """Recompute facts for the affected orders, materializing those orders first so Spark can broadcast a small set."""
    orders = materialize(_find_affected_orders(read_snapshot, read_increment))
    affected_inputs = {
        source: semi_join(read_snapshot(source), orders, "order_id")
        for source in ORDER_DETAIL_SOURCES
    }
    affected_inputs |= {
        ORDERS: orders,
        CUSTOMERS: materialize(
            semi_join(read_snapshot(CUSTOMERS), orders, "customer_id")
        ),
    }
    return Models(affected_inputs.__getitem__).fct_orders()


@scratch_scope()
def refresh(
    warehouse: Warehouse, raw: RawTableReader, until: datetime | None = None
) -> None:
    """Apply pending loads to the order fact, optionally only those before ``until``. The first run is a full build.

    Applying loads is idempotent and the ledger is updated last, so an interrupted refresh is safe to rerun.
    Nothing is written if there are no pending loads.
    """
    table = open_order_fact(warehouse)
    ledger = LoadLedger(
        warehouse,
        APPLIED_LOADS_TABLE,
        {source.raw_table: raw(source) for source in ORDER_SOURCES},
    )
    pending_ranges = ledger.due()
    pending_end = max(
        (load_range.end for load_range in pending_ranges.values()), default=0
    )
    high_watermark = max(
        pending_end if until is None else min(pending_end, to_load_position(until)),
        ledger.position(),
    )
    read_snapshot = get_raw_layer_as_of(raw, high_watermark)

    def read_increment(source: Source) -> DataFrame:
        start = (
            pending_ranges[source.raw_table].start
            if source.raw_table in pending_ranges
            else high_watermark
        )
        return read_snapshot(source).filter(~is_loaded_before(start))

    if ledger.is_new() or not table.exists():
        table.replace(add_column_comments(Models(read_snapshot).fct_orders()))
    elif any(
        load_range.start < high_watermark for load_range in pending_ranges.values()
    ):
        table.merge(_build_changed_facts(read_snapshot, read_increment))
    else:
        return
    _refresh_customers(warehouse, raw, read_increment(CUSTOMERS))
    warehouse.publish_table(table, MODELS[table.name].description)
    ledger.record(high_watermark)


@job
def refresh_fct_orders_incrementally(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    stops: Sequence[datetime] = _INITIAL_BATCH_CUTOFFS,
) -> DataFrame:
    """Refresh and return the order fact table. A new table is backfilled in batches, with ``stops`` as cutoffs."""
    warehouse = warehouse or Warehouse.trial(spark)
    raw = create_raw_reader(spark, data_dir)
    table = open_order_fact(warehouse)
    for until in [None] if table.exists() else [*stops, None]:
        refresh(warehouse, raw, until)
    return table.read()
