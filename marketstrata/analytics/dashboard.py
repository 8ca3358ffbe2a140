"""Dashboard measures, computed from the BI layer only.

Revenue and average ticket cover delivered orders. The late rate excludes orders that have not arrived, as they
are neither late nor on time, and the average review score excludes orders without a score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.functions.measures import money, zero_if_null, safe_divide
from marketstrata.functions.orders import is_delivered
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.frames import (
    aggregate_grouping_sets,
    named,
    explode_rows,
    union_all,
)
from marketstrata.operators.joins import get_row_weight
from marketstrata.plans.single_models import read_dashboard_orders
from marketstrata.storage.warehouse import Warehouse

KPI_CARDS = ("revenue", "avg_ticket", "late_rate", "avg_review_score")

DRILLDOWN_LEVELS = {
    "total": (),
    "status": ("order_status",),
    "state": ("customer_state",),
    "city": ("customer_state", "customer_city"),
    "state_month": ("customer_state", "purchase_month"),
}

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Each sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY and is sampled at _SKETCH_STEPS evenly spaced
# quantiles. Together they bound a percentile's rank error to 0.15% of the rows.
_SKETCH_ACCURACY = 2000
_SKETCH_STEPS = 500


def _additive_aggregates(bi_orders: DataFrame) -> dict[str, Column]:
    weight = get_row_weight(bi_orders)
    is_late = F.col("is_late_delivery")
    score = F.col("avg_review_score")
    delivered_weight = F.when(is_delivered(), weight)
    return {
        "total_orders": zero_if_null(F.sum(weight)),
        "delivered_orders": zero_if_null(F.sum(delivered_weight)),
        "delivered_value": F.sum(F.col("order_value") * delivered_weight),
        "late_orders": F.sum(is_late * weight),
        "arrived_orders": F.sum(F.when(is_late.isNotNull(), weight)),
        "score_sum": F.sum(score * weight),
        "scored_orders": F.sum(F.when(score.isNotNull(), weight)),
    }


def _derive_measures(totals: DataFrame, *dimensions: str) -> DataFrame:
    return totals.select(
        *dimensions,
        "total_orders",
        "delivered_orders",
        money("delivered_value").alias("revenue"),
        safe_divide("delivered_value", "delivered_orders").alias("avg_ticket"),
        safe_divide("late_orders", "arrived_orders").alias("late_rate"),
        safe_divide("score_sum", "scored_orders").alias("avg_review_score"),
    )


def compute_kpis(bi_orders: DataFrame, *dimensions: str) -> DataFrame:
    """Compute order counts, revenue, average ticket, late rate and average review score by ``dimensions``."""
    return _derive_measures(
        bi_orders.groupBy(*dimensions).agg(*named(_additive_aggregates(bi_orders))),
        *dimensions,
    )


def build_drilldown(bi_orders: DataFrame) -> DataFrame:
    """Compute the KPIs at every drill-down level by aggregating once at the finest grain and rolling up."""
    dimensions = ("order_status", "customer_state", "customer_city", "purchase_month")
    aggregates = _additive_aggregates(bi_orders)
    finest_grain = bi_orders.groupBy(*dimensions).agg(*named(aggregates))
    rollups = aggregate_grouping_sets(
        finest_grain,
        DRILLDOWN_LEVELS,
        *(F.sum(name).alias(name) for name in aggregates),
    )
    return _derive_measures(rollups, "level", *dimensions)


def estimate_order_value_percentiles(bi_orders: DataFrame) -> DataFrame:
    """Estimate percentiles of delivered order value per state. Each estimate is an actual order value.

    ``percentile_approx`` does not support weights, so one sketch is built per state and row weight. The few
    sketches for each state are then merged by weight.
    """
    probabilities_sql = ", ".join(
        f"{(step + 0.5) / _SKETCH_STEPS}D" for step in range(_SKETCH_STEPS)
    )
    sketch = F.expr(
        f"percentile_approx(order_value, array({probabilities_sql}), {_SKETCH_ACCURACY})"
    )
    state_window = Window.partitionBy("customer_state")
    weight_sum = F.sum("weight")
    cdf = (
        bi_orders.filter(is_delivered())
        .withColumn("weight", get_row_weight(bi_orders))
        .groupBy("customer_state", F.col("weight").alias("copies"))
        .agg(weight_sum.alias("weight"), sketch.alias("values"))
        .select("customer_state", "weight", F.explode("values").alias("value"))
        .withColumn(
            "share",
            weight_sum.over(state_window.orderBy("value"))
            / weight_sum.over(state_window),
        )
    )
    percentiles = {
        name: F.min(F.when(F.col("share") >= q, F.col("value")))
        for name, q in _PERCENTILES.items()
    }
    order_count = F.expr(f"sum(weight) DIV {_SKETCH_STEPS}").alias("orders")
    return cdf.groupBy("customer_state").agg(order_count, *named(percentiles))


def build_dashboard_metrics(
    bi_orders: DataFrame,
    bi_delivery_satisfaction: DataFrame,
    bi_reviews_by_state: DataFrame,
) -> DataFrame:
    """Combine the metrics for the four KPI cards, the delivery bar chart and the state map in long format."""
    cards = explode_rows(
        {
            "panel": "card",
            "label": name,
            "total_orders": F.col("total_orders"),
            "value": F.col(name).cast("double"),
        }
        for name in KPI_CARDS
    )
    charts = {"delivery": bi_delivery_satisfaction, "state": bi_reviews_by_state}
    return union_all(
        [
            compute_kpis(bi_orders).select(cards),
            *(
                view.toDF("label", "total_orders", "value").withColumn(
                    "panel", F.lit(panel)
                )
                for panel, view in charts.items()
            ),
        ]
    )


@job
def kpi_headline(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the headline KPIs: revenue, average ticket, late delivery rate and average review score."""
    return compute_kpis(read_dashboard_orders(spark, data_dir, warehouse))


@job
def kpi_by_month(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the headline KPIs by purchase month."""
    return compute_kpis(
        read_dashboard_orders(spark, data_dir, warehouse), "purchase_month"
    )


@job
def kpi_drilldown(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report the headline KPIs in total and by status, state, city, and state and month."""
    return build_drilldown(read_dashboard_orders(spark, data_dir, warehouse))


@job
def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of delivered order value per state, to complement average ticket."""
    return estimate_order_value_percentiles(
        open_models(spark, data_dir).bi_orders(counted=True)
    )
