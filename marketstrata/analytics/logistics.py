"""Delivery performance: stage durations, open order backlog, and delivery time and cost per shipping lane."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions import orders as order_rules
from marketstrata.functions.geo import great_circle_km
from marketstrata.functions.measures import money_sum, zero_if_null, weighted_mean
from marketstrata.functions.orders import (
    APPROVED_AT,
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED_AT,
)
from marketstrata.functions.times import (
    to_calendar_date,
    seconds_to_hours,
    truncate_to_month,
    seconds_between,
)
from marketstrata.jobs import job
from marketstrata.models.access import Models, open_models
from marketstrata.operators.frames import pushdown_barrier, named, explode_rows
from marketstrata.operators.joins import lookup_join, deduplicate_with_counts
from marketstrata.operators.quantiles import exact_quantiles
from marketstrata.operators.ranking import add_running_totals
from marketstrata.sources.declarations import ORDERS, PRODUCTS
from marketstrata.storage.scratch import materialize_with_metrics

STAGES = {
    "approval": (PURCHASED_AT, APPROVED_AT),
    "handover": (APPROVED_AT, SHIPPED_AT),
    "transit": (SHIPPED_AT, DELIVERED),
    "total": (PURCHASED_AT, DELIVERED),
}

# Orders with these statuses will never be delivered, so they are excluded from the backlog.
_ABANDONED_STATUSES = ("canceled", "unavailable")

# Weight and distance are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-10


def compute_stage_durations(stg_orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile duration in hours per stage and purchase month."""
    durations = stg_orders.select(
        explode_rows(
            {
                "purchase_month": truncate_to_month(PURCHASED_AT),
                "stage": stage,
                "seconds": seconds_between(start, end),
            }
            for stage, (start, end) in STAGES.items()
        )
    ).filter(F.isnotnull("purchase_month") & (F.col("seconds") >= 0))
    quantiles = {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)}
    return exact_quantiles(
        durations, ["purchase_month", "stage"], "seconds", quantiles
    ).select(
        "purchase_month",
        "stage",
        F.col("value_count").alias("orders"),
        (seconds_to_hours("value_sum") / F.col("value_count")).alias("mean_hours"),
        *(seconds_to_hours(name).alias(name) for name in quantiles),
    )


def compute_daily_backlog(stg_orders: DataFrame) -> DataFrame:
    """Compute daily counts of placed, delivered, open and overdue orders.

    Each order emits at most four change events, so its processing cost does not depend on how long it
    stays open.
    """
    placed = F.col("placed")
    delivered = F.col("delivered")
    estimated = F.col("estimated")
    is_abandoned = F.col("order_status").isin(*_ABANDONED_STATUSES).eqNullSafe(True)
    dates = pushdown_barrier(
        placed=to_calendar_date(PURCHASED_AT),
        delivered=to_calendar_date(DELIVERED),
        estimated=to_calendar_date(ESTIMATED_DELIVERY_AT),
    )
    orders = (
        stg_orders.filter(~is_abandoned)
        .select(dates)
        .filter(F.coalesce(delivered, placed) >= placed)
    )

    overdue_from = F.when(
        estimated.isNotNull(), F.greatest(F.date_add(estimated, 1), placed)
    )
    becomes_overdue = overdue_from.isNotNull() & (
        delivered.isNull() | (delivered > overdue_from)
    )
    event_dates = {
        "placed_orders": placed,
        "delivered_orders": delivered,
        "fell_overdue": F.when(becomes_overdue, overdue_from),
        "delivered_overdue": F.when(becomes_overdue, delivered),
    }
    purchase_day = F.when(F.col("placed_orders") > 0, F.unix_date("day"))
    daily_events, date_range = materialize_with_metrics(
        orders.select(
            explode_rows(
                {"change": name, "day": day} for name, day in event_dates.items()
            )
        )
        .dropna(subset="day")
        .groupBy("day")
        .agg(
            *(F.count_if(F.col("change") == name).alias(name) for name in event_dates)
        ),
        first=zero_if_null(F.min(purchase_day)),
        after_last=zero_if_null(F.max(purchase_day) + 1),
    )

    calendar = stg_orders.sparkSession.range(
        date_range["first"], date_range["after_last"]
    ).select(F.date_from_unix_date(F.col("id").cast("int")).alias("day"))
    deltas = {
        "open_orders": F.col("placed_orders") - F.col("delivered_orders"),
        "overdue_orders": F.col("fell_overdue") - F.col("delivered_overdue"),
    }
    backlog = add_running_totals(
        lookup_join(calendar, daily_events, "day").fillna(0),
        F.year("day"),
        ["day"],
        deltas,
    )
    return backlog.select("day", "placed_orders", "delivered_orders", *deltas)


def build_shipments(models: Models) -> DataFrame:
    """Enrich order lines with seller and customer states, shipping distance and delivery outcome.

    ``copies`` is the row weight: the product of the order, customer and seller duplicate counts.
    """
    outcomes = models.staged(ORDERS).select(
        "order_id",
        "customer_id",
        order_rules.delivery_days().alias("delivery_days"),
        order_rules.late_flag().alias("is_late_delivery"),
    )
    customers = models.dim_customers().select(
        "customer_id", "customer_state", "customer_lat", "customer_lng"
    )
    sellers = models.dim_sellers().select(
        "seller_id", "seller_state", "seller_lat", "seller_lng"
    )

    orders = deduplicate_with_counts(outcomes, "order_copies")
    destinations = lookup_join(
        orders,
        deduplicate_with_counts(customers, "customer_copies"),
        "customer_id",
        "inner",
    )
    lines = lookup_join(
        models.fct_order_items(),
        deduplicate_with_counts(sellers, "seller_copies"),
        "seller_id",
        "inner",
    )
    return lookup_join(lines, destinations, "order_id", "inner").withColumns(
        {
            "copies": F.col("order_copies")
            * F.col("customer_copies")
            * F.col("seller_copies"),
            "distance_km": great_circle_km(
                "seller_lat", "seller_lng", "customer_lat", "customer_lng"
            ),
        }
    )


def compute_lane_performance(shipments: DataFrame) -> DataFrame:
    """Compute volume, freight, distance, delivery time and late rate per state pair from :func:`build_shipments`."""
    return shipments.groupBy("seller_state", "customer_state").agg(
        F.sum("copies").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        money_sum(F.col("freight_value") * F.col("copies")).alias("freight_value"),
        weighted_mean("distance_km", "copies").alias("avg_distance_km"),
        weighted_mean("delivery_days", "copies").alias("avg_delivery_days"),
        weighted_mean("is_late_delivery", "copies").alias("late_rate"),
    )


def fit_freight_tariff(shipments: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Fit a least-squares regression of freight on weight and distance, with the base charge as intercept.

    With two predictors the normal equations have a closed-form solution, so the fit needs a single aggregation.
    The coefficients and RMSE are null if the solution is not unique.
    """
    product_weights = stg_products.select(
        "product_id", (F.col("product_weight_g") / 1000).alias("kg")
    )
    variables = {
        "kg": F.col("kg"),
        "km": F.col("distance_km"),
        "freight": F.col("freight_value").cast("double"),
        "copies": F.col("copies") * F.col("product_copies"),
    }
    joined = lookup_join(
        shipments,
        deduplicate_with_counts(product_weights, "product_copies"),
        "product_id",
        "inner",
    )
    observations = joined.select(pushdown_barrier(**variables)).dropna()

    def mean(column: Column | str) -> Column:
        return weighted_mean(column, "copies")

    def covariance(x: str, y: str) -> Column:
        return mean(F.col(x) * F.col(y)) - mean(x) * mean(y)

    covariance_pairs = (
        "kg_kg",
        "km_km",
        "kg_km",
        "kg_freight",
        "km_freight",
        "freight_freight",
    )
    moments = observations.agg(
        zero_if_null(F.sum("copies")).alias("observations"),
        ((F.min("kg") < F.max("kg")) & (F.min("km") < F.max("km"))).alias("both_vary"),
        *(mean(name).alias(name) for name in ("kg", "km", "freight")),
        *(covariance(*pair.split("_")).alias(pair) for pair in covariance_pairs),
    )
    kg_kg, km_km, kg_km, kg_freight, km_freight, freight_freight = map(
        F.col, covariance_pairs
    )
    determinant = kg_kg * km_km - kg_km * kg_km
    is_full_rank = F.col("both_vary") & (
        determinant > _COLLINEARITY_TOLERANCE * F.abs(kg_kg * km_km)
    )
    per_kg = F.when(
        is_full_rank, (kg_freight * km_km - km_freight * kg_km) / determinant
    )
    per_km = F.when(
        is_full_rank, (km_freight * kg_kg - kg_freight * kg_km) / determinant
    )
    residual_variance = freight_freight - per_kg * kg_freight - per_km * km_freight
    tariff = {
        "base_charge": F.col("freight") - per_kg * F.col("kg") - per_km * F.col("km"),
        "per_kg": per_kg,
        "per_km": per_km,
        "rmse": F.when(is_full_rank, F.sqrt(F.greatest(residual_variance, F.lit(0.0)))),
    }
    return moments.select("observations", *named(tariff))


@job
def delivery_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval, carrier handover, transit and total delivery durations by month."""
    return compute_stage_durations(open_models(spark, data_dir).staged(ORDERS))


@job
def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day counts of undelivered orders and of those past their estimated delivery date."""
    return compute_daily_backlog(open_models(spark, data_dir).staged(ORDERS))


@job
def shipping_lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, cost, delivery time and late rate per shipping lane (seller state to customer state)."""
    return compute_lane_performance(build_shipments(open_models(spark, data_dir)))


@job
def fit_freight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a freight tariff from historical charges: a base charge plus per-kg and per-km rates."""
    models = open_models(spark, data_dir)
    return fit_freight_tariff(build_shipments(models), models.staged(PRODUCTS))
