"""Apply the order change feed, handling late, out-of-order and duplicate updates."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.concurrency import run_concurrently
from marketstrata.incremental.loads import LoadLedger, is_loaded_before
from marketstrata.jobs import job
from marketstrata.models.staging import stg_orders, clean_and_cast_rows
from marketstrata.operators.joins import lookup_join
from marketstrata.sources.declarations import ORDERS
from marketstrata.sources.inputs import ORDER_UPDATES, read_input
from marketstrata.storage.scratch import materialize, scratch_scope
from marketstrata.storage.warehouse import AUDIT, CORE, Warehouse

DEFAULT_NUM_BATCHES = 3
APPLIED_LOADS_TABLE = "order_update_loads"


def order_version() -> Column:
    """Return the sort key for order versions: update time, with ties broken by position in the feed."""
    return F.struct("updated_at", "update_id")


class CurrentOrders:
    """Maintain the latest typed record for each order, and an audit table of updates with no order ID."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.orders = warehouse.table(CORE, "current_orders", key=["order_id"])
        self.rejected = warehouse.table(
            AUDIT, "updates_without_order", key=["update_id"]
        )

    def start_from(self, staged_orders: DataFrame) -> None:
        """Initialize the table from the exported orders. They have no version, so any update replaces them."""
        null_version_cols = {
            "update_id": F.lit(None).cast("long"),
            "updated_at": F.lit(None).cast("timestamp"),
        }
        self.orders.replace(staged_orders.withColumns(null_version_cols))

    @scratch_scope()
    def apply(self, raw_updates: DataFrame) -> None:
        """Upsert a batch of updates. Only versions newer than the stored ones are applied, so this is idempotent."""
        updates = clean_and_cast_rows(
            ORDERS, raw_updates.dropna(subset="order_id"), "update_id", "updated_at"
        )
        latest_row = F.max_by(F.struct(*updates.columns), order_version()).alias("row")
        latest_updates = materialize(
            updates.groupBy("order_id").agg(latest_row).select("row.*")
        )
        existing_orders = lookup_join(
            self.orders.read().dropna(subset="update_id"),
            latest_updates,
            "order_id",
            "left_semi",
        )
        changes = (
            lookup_join(
                latest_updates,
                existing_orders.select("order_id", order_version().alias("stored")),
                "order_id",
            )
            .filter(F.isnull("stored") | (order_version() > F.col("stored")))
            .drop("stored")
        )
        rejected_updates = raw_updates.filter(F.isnull("order_id"))
        merge_tasks = partial(self.orders.merge, changes), partial(
            self.rejected.merge, rejected_updates
        )
        run_concurrently(raw_updates.sparkSession, *merge_tasks)

    @scratch_scope()
    def catch_up(
        self, raw_updates: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
    ) -> None:
        """Apply loads that are new or have new rows in ``num_batches`` equal load-time ranges, then publish the tables."""
        ledger = LoadLedger(
            self._warehouse, APPLIED_LOADS_TABLE, {ORDER_UPDATES: raw_updates}
        )
        pending_start, pending_end = ledger.due().get(ORDER_UPDATES, (0, 0))
        boundaries = sorted(
            {
                pending_start + (pending_end - pending_start) * i // num_batches
                for i in range(num_batches + 1)
            }
        )
        high_watermark = max(pending_end, ledger.position())
        for start, end in pairwise(boundaries):
            self.apply(
                raw_updates.filter(~is_loaded_before(start) & is_loaded_before(end))
            )
            ledger.record(end if end < pending_end else high_watermark)
        for table in (self.orders, self.rejected):
            if table.exists():
                self._warehouse.publish_table(table)

    def read(self) -> DataFrame:
        """Return the current orders with their source ``update_id``, which is null for orders never updated."""
        return self.orders.read().drop("updated_at")


@job
def upsert_order_updates(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert new and changed orders in batches and return the current orders table."""
    current_orders = CurrentOrders(warehouse or Warehouse.trial(spark))
    if not current_orders.orders.exists():
        current_orders.start_from(stg_orders(spark, data_dir))
    current_orders.catch_up(read_input(spark, data_dir, ORDER_UPDATES))
    return current_orders.read()
