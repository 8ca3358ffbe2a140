"""Seller performance analytics: sales, on-time delivery and revenue concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.functions.measures import money, money_sum, zero_if_null, safe_divide
from marketstrata.functions.orders import (
    DELIVERED,
    SHIPPED_AT,
    delivery_days,
    is_delivered,
    late_flag,
)
from marketstrata.functions.times import to_calendar_date
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.effects import fit_member_effects
from marketstrata.operators.frames import pushdown_barrier, named
from marketstrata.operators.joins import (
    get_row_weight,
    weighted_count,
    semi_join,
    lookup_join,
    deduplicate_with_counts,
)
from marketstrata.operators.ranking import add_row_numbers
from marketstrata.sources.declarations import CUSTOMERS, ORDER_REVIEWS, ORDERS
from marketstrata.storage.scratch import materialize_with_metrics

TRAILING_DAYS = 30

# Regularization strength: shrinks a seller's delay effect towards zero as if it had this many extra zero-effect deliveries.
DELAY_PENALTY = 10.0

# Maps each scorecard metric to the fct_orders column it averages.
_ORDER_MEANS = {
    "late_rate": "is_late_delivery",
    "avg_delivery_days": "delivery_days",
    "avg_review_score": "avg_review_score",
}


def _get_seller_orders(fct_order_items: DataFrame) -> DataFrame:
    return fct_order_items.select("seller_id", "order_id").dropna().distinct()


def build_scorecard(fct_order_items: DataFrame, fct_orders: DataFrame) -> DataFrame:
    """Aggregate order lines, revenue, late handovers and order-level metrics for each seller.

    An order counts once per seller, even if several of its lines belong to that seller.
    """
    order_aggs = {"orders": weighted_count(fct_orders)}
    for name, column in _ORDER_MEANS.items():
        order_aggs[f"{name}_sum"] = F.sum(F.col(column) * get_row_weight(fct_orders))
        order_aggs[f"{name}_count"] = weighted_count(fct_orders, F.isnotnull(column))
    order_metrics = fct_orders.groupBy("order_id").agg(
        F.bool_or(is_delivered()).alias("is_delivered"),
        F.max(SHIPPED_AT).alias("last_handover"),
        *named(order_aggs),
    )
    order_lines = fct_order_items.dropna(subset="seller_id")
    seller_order_metrics = (
        lookup_join(order_lines, order_metrics, "order_id")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.when(F.col("is_delivered"), F.col("item_total_value"))).alias(
                "revenue"
            ),
            F.count_if(F.col("last_handover") > F.col("shipping_limit_date")).alias(
                "late_handover_lines"
            ),
            *(F.max(name).alias(name) for name in order_aggs),
        )
    )
    seller_metrics = seller_order_metrics.groupBy("seller_id").agg(
        F.sum("lines").alias("lines"),
        money_sum("revenue").alias("revenue"),
        F.sum("late_handover_lines").alias("late_handover_lines"),
        zero_if_null(F.sum("orders")).alias("orders"),
        *(
            safe_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in _ORDER_MEANS
        ),
    )
    product_counts = order_lines.groupBy("seller_id").agg(
        F.count_distinct("product_id").alias("products")
    )
    return seller_metrics.join(product_counts, "seller_id").select(
        "seller_id",
        "lines",
        "products",
        "revenue",
        "late_handover_lines",
        "orders",
        *_ORDER_MEANS,
    )


def compute_revenue_concentration(
    fct_order_items: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Rank sellers by descending delivered revenue, with cumulative revenue and cumulative share."""
    delivered_lines = semi_join(
        fct_order_items, stg_orders.filter(is_delivered()), "order_id"
    )
    seller_revenue = (
        delivered_lines.dropna(subset="seller_id")
        .groupBy("seller_id")
        .agg(F.coalesce(F.sum("item_total_value"), F.lit(0)).alias("revenue"))
    )
    revenue_cents = (F.col("revenue") * 100).cast("decimal(26,0)")
    return add_row_numbers(
        seller_revenue,
        [F.desc("revenue"), "seller_id"],
        totals={"cents": revenue_cents},
    ).select(
        "seller_id",
        money("revenue").alias("revenue"),
        "position",
        money(F.col("cents") / 100).alias("cumulative_revenue"),
        safe_divide("cents", "cents_overall").alias("cumulative_share"),
    )


def compute_rolling_late_rates(
    fct_order_items: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Compute the trailing 30-day late delivery rate per seller and delivery date.

    The window runs over daily aggregates, so even the largest seller's partition has only one row per day.
    """
    order_deliveries = (
        stg_orders.select(
            "order_id",
            pushdown_barrier(
                delivery_date=to_calendar_date(DELIVERED), late=late_flag()
            ),
        )
        .dropna()
        .groupBy("order_id", "delivery_date")
        .agg(F.count("*").alias("deliveries"), F.sum("late").alias("late"))
    )
    daily_totals = (
        lookup_join(
            _get_seller_orders(fct_order_items), order_deliveries, "order_id", "inner"
        )
        .groupBy("seller_id", "delivery_date")
        .agg(F.sum("deliveries").alias("deliveries"), F.sum("late").alias("late"))
    )
    trailing_window = (
        Window.partitionBy("seller_id")
        .orderBy(F.unix_date("delivery_date"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    return daily_totals.select(
        "seller_id",
        "delivery_date",
        "deliveries",
        F.sum("deliveries").over(trailing_window).alias("deliveries_30d"),
        F.sum("late").over(trailing_window).alias("late_30d"),
    ).withColumn("late_rate_30d", safe_divide("late_30d", "deliveries_30d"))


def compute_adjusted_delivery_days(
    fct_order_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame
) -> DataFrame:
    """Compute each seller's mean delivery days, both unadjusted and adjusted to the overall destination state mix."""
    durations = stg_orders.select(
        "order_id", "customer_id", pushdown_barrier(days=delivery_days())
    ).dropna()
    customer_states = stg_customers.select(
        "customer_id", F.col("customer_state").alias("setting")
    ).dropna()
    deliveries = (
        lookup_join(
            durations,
            deduplicate_with_counts(customer_states, "copies"),
            "customer_id",
            "inner",
        )
        .groupBy("order_id", "setting")
        .agg(
            F.sum("copies").alias("count"),
            F.sum(F.col("days") * F.col("copies")).alias("total"),
        )
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("count", "total")]
    seller_state_totals, overall_metrics = materialize_with_metrics(
        lookup_join(
            _get_seller_orders(fct_order_items), deliveries, "order_id", "inner"
        )
        .groupBy(F.col("seller_id").alias("member"), "setting")
        .agg(*sum_exprs),
        mean_days=safe_divide(F.sum("total"), F.sum("count")),
    )
    return (
        seller_state_totals.groupBy("member")
        .agg(*sum_exprs)
        .join(fit_member_effects(seller_state_totals, DELAY_PENALTY), "member")
        .select(
            F.col("member").alias("seller_id"),
            F.col("count").alias("observations"),
            safe_divide("total", "count").alias("mean_days"),
            (F.col("effect") + F.lit(overall_metrics["mean_days"])).alias(
                "adjusted_days"
            ),
        )
    )


@job
def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales volume, revenue, delivery performance and review scores for each seller."""
    models = open_models(spark, data_dir)
    return build_scorecard(
        models.fct_order_items(), models.counted_orders(totals_of=[ORDER_REVIEWS])
    )


@job
def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue to show how concentrated it is among the top sellers."""
    models = open_models(spark, data_dir)
    return compute_revenue_concentration(
        models.fct_order_items(), models.staged(ORDERS)
    )


@job
def seller_rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's trailing 30-day late delivery rate to detect declining performance."""
    models = open_models(spark, data_dir)
    return compute_rolling_late_rates(models.fct_order_items(), models.staged(ORDERS))


@job
def seller_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sellers' delivery times, controlling for destination state."""
    models = open_models(spark, data_dir)
    return compute_adjusted_delivery_days(
        models.fct_order_items(), models.staged(ORDERS), models.staged(CUSTOMERS)
    )
