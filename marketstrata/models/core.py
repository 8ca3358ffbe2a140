"""The core layer: a star schema of three dimensions and two fact tables built on the staging models.

All joins are left joins and nothing is deduplicated, so key violations stay visible for the data
tests to report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.functions import orders as order_rules
from marketstrata.functions.measures import money, zero_if_null
from marketstrata.operators.frames import named, union_all
from marketstrata.operators.joins import lookup_join, many_to_many_join

UNKNOWN_CATEGORY = "unknown"

FCT_ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "order_status",
    order_rules.PURCHASED_AT,
    order_rules.APPROVED_AT,
    order_rules.SHIPPED_AT,
    order_rules.DELIVERED,
    order_rules.ESTIMATED_DELIVERY_AT,
    "items_value",
    "freight_value",
    "order_value",
    "total_items_quantity",
    "total_payment_value",
    "total_payments_count",
    "avg_review_score",
    "delivery_days",
    "is_late_delivery",
)


def _with_coordinates(
    df: DataFrame, entity: str, id_columns: list[str], geolocation: DataFrame | None
) -> DataFrame:
    join_key = f"{entity}_zip_code_prefix"
    columns = [*id_columns, f"{entity}_city", f"{entity}_state", join_key]
    if geolocation is None:
        return df.select(*columns)
    centroids = geolocation.select(
        F.col("zip_code_prefix").alias(join_key), "lat", "lng"
    )
    return lookup_join(df, centroids, join_key).select(
        *columns,
        F.col("lat").alias(f"{entity}_lat"),
        F.col("lng").alias(f"{entity}_lng"),
    )


def dim_customers(
    stg_customers: DataFrame, stg_geolocation: DataFrame | None = None
) -> DataFrame:
    """Build the customer dimension, with zip prefix coordinates if ``stg_geolocation`` is given."""
    return _with_coordinates(
        stg_customers,
        "customer",
        ["customer_id", "customer_unique_id"],
        stg_geolocation,
    )


def dim_sellers(
    stg_sellers: DataFrame, stg_geolocation: DataFrame | None = None
) -> DataFrame:
    """Build the seller dimension, with zip prefix coordinates if ``stg_geolocation`` is given."""
    return _with_coordinates(stg_sellers, "seller", ["seller_id"], stg_geolocation)


def dim_products(
    stg_products: DataFrame, stg_category_translation: DataFrame
) -> DataFrame:
    """Build the product dimension with English category names, defaulting to 'unknown' if there is no translation."""
    category_column = "product_category_name"
    english_column = "product_category_name_english"
    return lookup_join(stg_products, stg_category_translation, category_column).select(
        "product_id",
        category_column,
        F.coalesce(english_column, F.lit(UNKNOWN_CATEGORY)).alias(english_column),
        *(
            column
            for column in stg_products.columns
            if column not in ("product_id", category_column)
        ),
    )


def line_value() -> Column:
    """Return price plus freight. If either is null, the total is null rather than understated."""
    return F.col("price") + F.col("freight_value")


def fct_order_items(stg_order_items: DataFrame) -> DataFrame:
    """Build the order line fact table, adding each line's total value."""
    return stg_order_items.withColumn("item_total_value", line_value())


def order_facts(
    stg_orders: DataFrame,
    stg_order_items: DataFrame | None = None,
    stg_order_payments: DataFrame | None = None,
    stg_order_reviews: DataFrame | None = None,
) -> DataFrame:
    """Return one row per staged order, with line, payment and review aggregates and delivery metrics.

    The three detail tables are unioned and aggregated to order grain in a single shuffle before the
    join. This prevents fan-out and shuffles the wide order rows once instead of three times. An
    omitted detail table is not read, and its aggregate columns are left out.
    """
    details: list[DataFrame] = []
    amounts: dict[str, Column] = {}
    counts: dict[str, Column] = {}
    means: dict[str, Column] = {}
    if stg_order_items is not None:
        details.append(
            stg_order_items.select(
                "order_id", "order_item_id", "price", "freight_value"
            )
        )
        amounts["items_value"] = F.sum("price")
        amounts["freight_value"] = F.sum("freight_value")
        amounts["order_value"] = F.sum(line_value())
        counts["total_items_quantity"] = F.count("order_item_id")
    if stg_order_payments is not None:
        details.append(
            stg_order_payments.select("order_id", "payment_sequential", "payment_value")
        )
        amounts["total_payment_value"] = F.sum("payment_value")
        counts["total_payments_count"] = F.count("payment_sequential")
    if stg_order_reviews is not None:
        details.append(stg_order_reviews.select("order_id", "review_score"))
        means["avg_review_score"] = F.avg("review_score")

    facts = stg_orders
    if details:
        totals = (
            union_all(details).groupBy("order_id").agg(*named(amounts | counts | means))
        )
        facts = lookup_join(facts, totals, "order_id")
    return facts.withColumns(
        {
            **{name: money(name) for name in amounts},
            **{name: zero_if_null(name) for name in counts},
            "delivery_days": order_rules.delivery_days(),
            "is_late_delivery": order_rules.late_flag(),
        }
    )


def join_order_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join :func:`order_facts` to every matching ``customers`` row, keeping ``copies`` if present."""
    facts = many_to_many_join(orders, customers, "customer_id").fillna(
        {"copies": 1} if "copies" in customers.columns else {}
    )
    return facts.select(
        *(
            column
            for column in (*FCT_ORDERS_COLUMNS, "copies")
            if column in facts.columns
        )
    )


def fct_orders(
    stg_orders: DataFrame, dim_customers: DataFrame, **details: DataFrame
) -> DataFrame:
    """Build the order fact table with customer ids, aggregates of the staged ``details`` and delivery metrics."""
    return join_order_customers(
        order_facts(stg_orders, **details),
        dim_customers.select("customer_id", "customer_unique_id"),
    )
