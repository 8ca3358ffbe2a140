"""Build order status history as contiguous validity periods (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.functions.times import SECONDS_PER_HOUR
from marketstrata.jobs import job
from marketstrata.operators.joins import lookup_join
from marketstrata.sources.declarations import ORDERS
from marketstrata.sources.inputs import ORDER_UPDATES, read_input
from marketstrata.storage.warehouse import CORE, Warehouse

HISTORY_TABLE = "order_status_history"

_ORDER_HOUR_KEYS = ["order_id", "hour"]


def _find_hourly_status_runs(raw_updates: DataFrame) -> DataFrame:
    """Return the first update and each later status change per order and hour, numbered in ``run``.

    The status is wrapped in a struct so that null statuses compare equal but differ from "no previous update".
    """
    status = F.struct(ORDERS.field("order_status").staged().alias("name"))
    versions = (
        raw_updates.dropna(subset="order_id")
        .groupBy("order_id", F.col("updated_at").alias("valid_from"))
        .agg(F.max_by(status, "update_id").alias("status"))
        .withColumn("hour", F.floor(F.unix_seconds("valid_from") / SECONDS_PER_HOUR))
    )
    hour_window = Window.partitionBy(*_ORDER_HOUR_KEYS).orderBy("valid_from")
    return (
        versions.withColumn(
            "is_unchanged",
            F.col("status").eqNullSafe(F.lag("status").over(hour_window)),
        )
        .filter("NOT is_unchanged")
        .withColumns(
            {
                "run": F.row_number().over(hour_window),
                "next_run": F.lead("valid_from").over(hour_window),
            }
        )
    )


def _link_hourly_runs(runs: DataFrame) -> DataFrame:
    """Link status runs across hour boundaries.

    For each order and hour, return whether it continues the previous period, the number of periods
    started in earlier hours, and the start time of the first period that begins in a later hour.
    """
    hourly_summary = runs.groupBy(*_ORDER_HOUR_KEYS).agg(
        F.count("*").alias("runs"),
        F.min_by(F.struct("status", "valid_from", "next_run"), "run").alias("first"),
        F.max_by("status", "run").alias("last_status"),
    )
    order_window = Window.partitionBy("order_id").orderBy("hour")
    later_hours_window = (
        Window.partitionBy("order_id")
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = F.col("continues")
    num_new_periods = F.col("runs") - is_continuation.cast("int")
    first_period_start = F.when(is_continuation, F.col("first.next_run")).otherwise(
        F.col("first.valid_from")
    )
    return hourly_summary.withColumn(
        "continues",
        F.col("first.status").eqNullSafe(F.lag("last_status").over(order_window)),
    ).select(
        *_ORDER_HOUR_KEYS,
        "continues",
        (F.sum(num_new_periods).over(order_window) - num_new_periods).alias(
            "periods_before"
        ),
        F.min(first_period_start).over(later_hours_window).alias("next_opening"),
    )


def build_status_periods(raw_updates: DataFrame) -> DataFrame:
    """Return one row per order and contiguous status period. Timestamp ties go to the highest ``update_id``.

    To handle skew, runs are computed per hour and then merged across hours. If a faulty source sends excessive
    updates for one order, they are spread over many tasks and the per-order window gets only one row per hour.
    """
    runs = _find_hourly_status_runs(raw_updates)
    period_number_in_hour = F.col("run") - F.col("continues").cast("int")
    valid_to = F.coalesce("next_run", "next_opening")
    return (
        lookup_join(runs, _link_hourly_runs(runs), _ORDER_HOUR_KEYS, "inner")
        .filter(period_number_in_hour > 0)
        .select(
            "order_id",
            (F.col("periods_before") + period_number_in_hour)
            .cast("int")
            .alias("version"),
            F.col("status.name").alias("order_status"),
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


@job
def order_status_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return the status history table, with a validity period for each status of each order."""
    periods = build_status_periods(read_input(spark, data_dir, ORDER_UPDATES))
    return (warehouse or Warehouse.trial(spark)).replace_table(
        CORE, HISTORY_TABLE, periods
    )
