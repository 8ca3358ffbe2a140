"""Delivery satisfaction metrics for the dashboard, updated incrementally with each micro-batch of reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null, safe_divide
from marketstrata.functions.orders import delivery_status
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.models.staging import clean_and_cast_rows
from marketstrata.operators.frames import union_all
from marketstrata.operators.joins import (
    get_row_weight,
    lookup_join,
    deduplicate_with_counts,
)
from marketstrata.sources.declarations import ORDER_REVIEWS
from marketstrata.sources.inputs import read_input_stream
from marketstrata.storage.scratch import materialize, scratch_scope
from marketstrata.storage.warehouse import BI, CORE, Warehouse
from marketstrata.streaming.runner import Streams

# Means are added and retracted as fixed-point decimals so rounding errors do not accumulate across batches.
_MEAN_TYPE = "decimal(22,12)"
_SUM_OF_MEANS_TYPE = "decimal(38,12)"
_SUM_COLUMNS = ("total_orders", "scored_orders", "sum_of_means")


def _mean(sum_col: str, count_col: str) -> Column:
    return zero_if_null(safe_divide(sum_col, count_col)).cast(_MEAN_TYPE)


class StreamingSatisfaction:
    """Maintains metrics per delivery status and the per-order score totals needed to update them.

    A new review for an order retracts that order's previous mean from the metrics and adds its new mean, so
    each batch writes only the orders it references.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._outcomes = warehouse.table(CORE, "order_outcomes")
        self._scores = warehouse.table(CORE, "order_score_totals", key=["order_id"])
        self._figures = warehouse.table(BI, "live_delivery_satisfaction")

    def start(
        self, runner: Streams, fct_orders: DataFrame, raw_reviews: DataFrame
    ) -> None:
        """Start the review stream. Orders are snapshotted on the first start and never refreshed."""
        if not self._figures.exists():
            row_weight = get_row_weight(fct_orders).alias("copies")
            outcomes = fct_orders.select(
                "order_id", delivery_status().alias("delivery_status"), row_weight
            )
            self._outcomes.replace(deduplicate_with_counts(outcomes, "copies"))
            initial_metrics = self._outcomes.read().select(
                "delivery_status",
                F.when(F.isnotnull("order_id"), F.col("copies"))
                .otherwise(0)
                .alias("total_orders"),
                F.lit(0).alias("scored_orders"),
                F.lit(0).cast(_SUM_OF_MEANS_TYPE).alias("sum_of_means"),
            )
            self._figures.replace(self._added_up(initial_metrics))
        self._warehouse.publish_table(self._figures)
        runner.start(self._figures, raw_reviews.writeStream.foreachBatch(self._apply))

    def read(self) -> DataFrame:
        """Return the published metrics as of the last completed batch."""
        return self._figures.read().select(
            "delivery_status", "total_orders", "avg_review_score"
        )

    @scratch_scope()
    def _apply(self, raw_reviews: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Score totals are published last so a replay reads the same previous means."""
        if self._scores.has_applied(batch_id):
            return
        updated_scores = self._revised_scores(
            clean_and_cast_rows(ORDER_REVIEWS, raw_reviews)
        )
        staged_part = self._scores.write_unpublished(updated_scores)
        if not self._figures.has_applied(batch_id):
            deltas = self._changes(self._scores.read_unpublished(staged_part))
            self._figures.replace(
                self._added_up(union_all([self._figures.read(), deltas])), batch_id
            )
        self._warehouse.publish_table(self._figures)
        self._scores.publish_merge(staged_part, batch_id)

    def _revised_scores(self, reviews: DataFrame) -> DataFrame:
        """Return the updated and previous score totals for each order reviewed in the batch."""
        batch_totals = (
            reviews.dropna(subset="order_id")
            .groupBy("order_id")
            .agg(
                F.count("review_score").alias("added_count"),
                F.sum("review_score").alias("added_sum"),
            )
            .filter(F.col("added_count") > 0)
        )
        old_totals = batch_totals.limit(0)
        if self._scores.exists():
            batch_totals = materialize(batch_totals)
            old_totals = lookup_join(
                self._scores.read(), batch_totals, "order_id", "left_semi"
            ).select("order_id", "count", "sum")
        return lookup_join(
            batch_totals,
            old_totals.toDF("order_id", "old_count", "old_sum"),
            "order_id",
        ).select(
            "order_id",
            (zero_if_null("old_count") + F.col("added_count")).alias("count"),
            (zero_if_null("old_sum") + F.col("added_sum")).alias("sum"),
            "old_count",
            "old_sum",
        )

    def _changes(self, updated_scores: DataFrame) -> DataFrame:
        row_weight = F.col("copies")
        mean_delta = (
            _mean("sum", "count") - _mean("old_sum", "old_count")
        ) * row_weight.cast("decimal(14,0)")
        return lookup_join(
            self._outcomes.read(), updated_scores, "order_id", "inner"
        ).select(
            "delivery_status",
            F.when(F.isnull("old_count"), row_weight).alias("scored_orders"),
            mean_delta.cast(_SUM_OF_MEANS_TYPE).alias("sum_of_means"),
        )

    @staticmethod
    def _added_up(partial_metrics: DataFrame) -> DataFrame:
        totals = partial_metrics.groupBy("delivery_status").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        return totals.withColumn(
            "avg_review_score", safe_divide("sum_of_means", "scored_orders")
        )


@job
def stream_delivery_satisfaction(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Process newly loaded reviews and return the order count and mean review score per delivery status."""
    runner = Streams(warehouse or Warehouse.trial(spark), interval)
    satisfaction = StreamingSatisfaction(runner.warehouse)
    orders = open_models(spark, data_dir).counted_orders(totals_of=[])
    satisfaction.start(
        runner, orders, read_input_stream(spark, data_dir, ORDER_REVIEWS.raw_table)
    )
    runner.wait()
    return satisfaction.read()
