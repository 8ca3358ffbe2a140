"""Streaming order aggregations: counts per purchase date and the current status of each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.orders import PURCHASED_AT, is_delivered, late_flag
from marketstrata.functions.times import (
    SECONDS_PER_HOUR,
    to_calendar_date,
    seconds_between,
    to_utc_timestamp_ntz,
)
from marketstrata.incremental.order_updates import order_version
from marketstrata.jobs import job
from marketstrata.models.staging import clean_and_cast_rows
from marketstrata.sources.declarations import LOADED_AT, ORDERS, SOURCE_FILE
from marketstrata.sources.inputs import ORDER_UPDATES
from marketstrata.storage.tables import StoredTable
from marketstrata.storage.warehouse import AUDIT, BI, Warehouse
from marketstrata.streaming.runner import Streams, run_streaming_job

# Orders loaded more than this many hours after purchase are excluded from the published counts.
MAX_LOAD_DELAY_HOURS = 60 * 24

FINAL_STATUSES = ("delivered", "canceled", "unavailable")


def count_daily_orders(streams: Streams, raw_orders: DataFrame) -> StoredTable:
    """Maintain order counts per purchase date, and write rejected rows to an audit table.

    Late-arriving rows are identified by their own load time. A watermark would depend on which rows happened to
    arrive earlier, and would drop late rows silently.
    """
    load_delay = seconds_between(PURCHASED_AT, to_utc_timestamp_ntz(LOADED_AT))
    rejection_reason = F.when(F.isnull(PURCHASED_AT), "no_purchase_time").when(
        load_delay > MAX_LOAD_DELAY_HOURS * SECONDS_PER_HOUR, "too_late"
    )
    orders = clean_and_cast_rows(ORDERS, raw_orders, LOADED_AT, SOURCE_FILE).withColumn(
        "problem", rejection_reason
    )
    daily_counts = (
        orders.filter(F.isnull("problem"))
        .groupBy(to_calendar_date(PURCHASED_AT).alias("purchase_date"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_delivered()).alias("delivered_orders"),
            F.count_if(late_flag() == 1).alias("late_deliveries"),
        )
    )
    table = streams.warehouse.table(BI, "daily_orders", key=["purchase_date"])
    streams.merge_into(table, daily_counts)
    streams.append_to(
        streams.warehouse.table(AUDIT, "uncounted_orders"),
        orders.filter(F.isnotnull("problem")),
    )
    return table


def track_order_progress(streams: Streams, raw_updates: DataFrame) -> StoredTable:
    """Maintain one current row per order, using only aggregates that are unaffected by out-of-order updates."""
    order_progress = (
        clean_and_cast_rows(
            ORDERS, raw_updates.dropna(subset="order_id"), "update_id", "updated_at"
        )
        .groupBy("order_id")
        .agg(
            F.max_by("order_status", order_version()).alias("current_status"),
            F.count("*").alias("updates"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
            F.min(F.when(is_delivered(), F.col("updated_at"))).alias(
                "first_delivered_at"
            ),
        )
        .withColumn(
            "is_open", ~F.col("current_status").isin(*FINAL_STATUSES).eqNullSafe(True)
        )
    )
    table = streams.warehouse.table(BI, "order_progress", key=["order_id"])
    streams.merge_into(table, order_progress)
    return table


@job
def stream_daily_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the order, delivery and late delivery counts per purchase date with newly loaded orders."""
    return run_streaming_job(
        count_daily_orders, [ORDERS.raw_table], spark, data_dir, warehouse, interval
    )


@job
def stream_order_progress(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Process the order update stream and return the current status of each order."""
    return run_streaming_job(
        track_order_progress, [ORDER_UPDATES], spark, data_dir, warehouse, interval
    )
