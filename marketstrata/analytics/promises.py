"""Delivery estimate analytics: late delivery attribution and estimate calibration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.functions.measures import safe_divide, weighted_mean
from marketstrata.functions.orders import (
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
    delivery_days,
    late_flag,
)
from marketstrata.functions.times import (
    calendar_days_between,
    seconds_to_hours,
    truncate_to_month,
    seconds_between,
)
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.frames import pushdown_barrier, named
from marketstrata.operators.joins import (
    get_row_weight,
    weighted_count,
    lookup_join,
    deduplicate_with_counts,
)
from marketstrata.sources.declarations import CUSTOMERS, ORDER_REVIEWS, ORDERS

# Target on-time delivery percentage used to compute safe_promise_days.
SERVICE_LEVEL_PERCENT = 95


def summarize_lateness_causes(
    fct_orders: DataFrame, fct_order_items: DataFrame
) -> DataFrame:
    """Count late orders by purchase month and ``cause``, with their mean delay and review score.

    The cause is 'carrier' if the order was handed over by the latest shipping deadline of its items, 'seller' if
    it would have arrived on time without the handover delay, and 'both' otherwise. It is 'unknown' if the
    deadline or handover timestamp is missing.
    """
    deadlines = fct_order_items.groupBy("order_id").agg(
        F.max("shipping_limit_date").alias("deadline")
    )
    handover_delay = seconds_between("deadline", SHIPPED_AT)
    delivery_delay = seconds_between(ESTIMATED_DELIVERY_AT, DELIVERED)
    cause = (
        F.when(handover_delay.isNull(), "unknown")
        .when(handover_delay <= 0, "carrier")
        .when(handover_delay >= delivery_delay, "seller")
        .otherwise("both")
    )
    return (
        lookup_join(
            fct_orders.filter(F.col("is_late_delivery") == 1), deadlines, "order_id"
        )
        .groupBy(
            truncate_to_month(PURCHASED_AT).alias("purchase_month"),
            cause.alias("cause"),
        )
        .agg(
            weighted_count(fct_orders).alias("late_orders"),
            weighted_mean(
                seconds_to_hours(delivery_delay), get_row_weight(fct_orders)
            ).alias("avg_hours_late"),
            weighted_mean("avg_review_score", get_row_weight(fct_orders)).alias(
                "avg_review_score"
            ),
        )
    )


def calibrate_delivery_promises(
    stg_orders: DataFrame, stg_customers: DataFrame
) -> DataFrame:
    """Compute promised and actual delivery days per customer state, and the shortest promise meeting the service level.

    Estimates are midnight timestamps, so an order must arrive on an earlier day to be on time. The window
    runs over a histogram of delivery days, so its size does not grow with a state's order count.
    """
    delivery_metrics = pushdown_barrier(
        days=delivery_days(),
        promised=calendar_days_between(PURCHASED_AT, ESTIMATED_DELIVERY_AT),
        late=late_flag(),
    )
    deliveries = stg_orders.select("customer_id", delivery_metrics).dropna(
        subset=["days", "promised"]
    )
    customer_states = deduplicate_with_counts(
        stg_customers.select("customer_id", "customer_state"), "copies"
    )
    weighted_sums = {
        "orders": F.sum("copies"),
        **{name: F.sum(F.col(name) * F.col("copies")) for name in ("promised", "late")},
    }
    state_window = Window.partitionBy("customer_state")
    histogram = (
        lookup_join(deliveries, customer_states, "customer_id", "inner")
        .groupBy("customer_state", "days")
        .agg(*named(weighted_sums))
        .withColumns(
            {
                "arrived": F.sum("orders").over(state_window.orderBy("days")),
                "total": F.sum("orders").over(state_window),
            }
        )
    )

    def percentile_days(percent: int) -> Column:
        return F.min(
            F.when(F.col("arrived") * 100 >= F.col("total") * percent, F.col("days"))
        )

    return histogram.groupBy("customer_state").agg(
        F.sum("orders").alias("deliveries"),
        safe_divide(F.sum("late"), F.sum("orders")).alias("late_rate"),
        safe_divide(F.sum("promised"), F.sum("orders")).alias("avg_promised_days"),
        percentile_days(50).alias("median_days"),
        (percentile_days(SERVICE_LEVEL_PERCENT) + 1).alias("safe_promise_days"),
    )


@job
def late_delivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute late deliveries to sellers or carriers, by purchase month."""
    models = open_models(spark, data_dir)
    return summarize_lateness_causes(
        models.counted_orders(totals_of=[ORDER_REVIEWS]), models.fct_order_items()
    )


@job
def delivery_promise_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's promised delivery days with the shortest promise that 95% of orders would have met."""
    models = open_models(spark, data_dir)
    return calibrate_delivery_promises(models.staged(ORDERS), models.staged(CUSTOMERS))
