"""Streaming review jobs: deduplicate reviews into staging and join them to deliveries for low-score alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.analytics.reviews import LOW_SCORES
from marketstrata.functions.orders import DELIVERED, late_flag
from marketstrata.functions.times import (
    SECONDS_PER_HOUR,
    to_calendar_date,
    seconds_between,
)
from marketstrata.jobs import job
from marketstrata.models.staging import clean_and_cast_rows
from marketstrata.sources.declarations import ORDER_REVIEWS, ORDERS
from marketstrata.storage.tables import StoredTable
from marketstrata.storage.warehouse import BI, STAGING, Warehouse
from marketstrata.streaming.runner import Streams, run_streaming_job

ALERT_DAYS = 7

_INPUT_GROUPS = 256


def deduplicate_reviews(streams: Streams, raw_reviews: DataFrame) -> StoredTable:
    """Append each distinct staged review once, no matter how far apart its duplicates arrive.

    The state store holds a hash of each review, never its comments. Deduplication runs within groups of input
    partitions first and then globally, so that a heavily duplicated review does not skew a single task.
    """
    reviews = clean_and_cast_rows(ORDER_REVIEWS, raw_reviews)
    row_json = F.to_json(
        F.array(*(F.col(column).cast("string") for column in reviews.columns))
    )
    unique_reviews = (
        reviews.withColumns(
            {
                "digest": F.unhex(F.sha2(row_json, 256)),
                "group": F.spark_partition_id() % _INPUT_GROUPS,
            }
        )
        .dropDuplicates(["digest", "group"])
        .dropDuplicates(["digest"])
        .select(reviews.columns)
    )
    table = streams.warehouse.table(STAGING, "unique_reviews")
    streams.append_to(table, unique_reviews)
    return table


def _alert_period(timestamp_column: str) -> Column:
    return F.floor(F.unix_date(to_calendar_date(timestamp_column)) / ALERT_DAYS)


def alert_on_low_reviews(
    streams: Streams, raw_orders: DataFrame, raw_reviews: DataFrame, spread: int = 4
) -> StoredTable:
    """Append an alert for each low-score review given within a week of delivery, whichever side arrives first.

    Only delivered orders and low-score reviews enter the join state. The join key is the order ID, the review week
    and a salt (``lane``) with ``spread`` values. Each delivery gets a random salt and is emitted for its own week and
    the next, while each review is replicated across all salts. Each pair therefore matches once, and the pairs for a
    skewed order ID are distributed across ``spread`` tasks per week.
    """
    deliveries = (
        clean_and_cast_rows(ORDERS, raw_orders)
        .select(
            "order_id",
            F.col(DELIVERED).alias("delivered_at"),
            late_flag().alias("is_late_delivery"),
        )
        .withColumn("lane", (F.rand() * spread).cast("int"))
        .withColumn(
            "period",
            F.explode(
                F.array(
                    _alert_period("delivered_at"), _alert_period("delivered_at") + 1
                )
            ),
        )
    )
    low_score_reviews = (
        clean_and_cast_rows(ORDER_REVIEWS, raw_reviews)
        .filter(F.col("review_score").isin(*LOW_SCORES))
        .select(
            "order_id",
            "review_id",
            "review_score",
            F.col("review_answer_timestamp").alias("answered_at"),
        )
        .withColumn("period", _alert_period("answered_at"))
        .withColumn("lane", F.explode(F.lit(list(range(spread)))))
    )
    alerts = (
        deliveries.join(low_score_reviews, ["order_id", "period", "lane"])
        .filter(
            seconds_between("delivered_at", "answered_at").between(
                0, ALERT_DAYS * 24 * SECONDS_PER_HOUR
            )
        )
        .select(
            "order_id",
            "review_id",
            "review_score",
            "delivered_at",
            "answered_at",
            "is_late_delivery",
        )
    )
    table = streams.warehouse.table(BI, "low_review_alerts")
    streams.append_to(table, alerts)
    return table


@job
def stream_deduplicate_reviews(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stage newly loaded reviews, dropping duplicates."""
    return run_streaming_job(
        deduplicate_reviews,
        [ORDER_REVIEWS.raw_table],
        spark,
        data_dir,
        warehouse,
        interval,
    )


@job
def stream_low_review_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Generate a customer support alert for each low-score review given within a week of delivery."""
    input_names = [ORDERS.raw_table, ORDER_REVIEWS.raw_table]
    return run_streaming_job(
        alert_on_low_reviews, input_names, spark, data_dir, warehouse, interval
    )
