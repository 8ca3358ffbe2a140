"""Product analytics: revenue by category and product, and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.functions.measures import money_sum, safe_divide, weighted_mean
from marketstrata.functions.orders import PURCHASED_AT, is_delivered
from marketstrata.functions.times import truncate_to_month
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.models.core import UNKNOWN_CATEGORY
from marketstrata.operators.components import connected_components
from marketstrata.operators.frames import pushdown_barrier
from marketstrata.operators.joins import (
    get_row_weight,
    semi_join,
    lookup_join,
    deduplicate_with_counts,
)
from marketstrata.operators.pairs import (
    count_baskets,
    find_frequent_pairs,
    build_baskets,
)
from marketstrata.operators.ranking import top_n_per_group
from marketstrata.sources.declarations import ORDER_REVIEWS, ORDERS

DEFAULT_NUM_BESTSELLERS = 10


def _build_category_lookup(dim_products: DataFrame) -> DataFrame:
    categories = dim_products.select(
        "product_id", F.col("product_category_name_english").alias("category")
    )
    return deduplicate_with_counts(categories, "product_copies")


def _with_category(df: DataFrame, dim_products: DataFrame) -> DataFrame:
    defaults = {"category": UNKNOWN_CATEGORY, "product_copies": 1}
    return lookup_join(df, _build_category_lookup(dim_products), "product_id").fillna(
        defaults
    )


def compute_monthly_category_revenue(
    fct_order_items: DataFrame, stg_orders: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compute delivered revenue per English category and purchase month, with growth over the prior calendar month."""
    order_months = stg_orders.filter(is_delivered()).select(
        "order_id", pushdown_barrier(purchase_month=truncate_to_month(PURCHASED_AT))
    )
    lines = lookup_join(
        fct_order_items,
        deduplicate_with_counts(order_months.dropna(), "order_copies"),
        "order_id",
        "inner",
    )
    weight = F.col("order_copies") * F.col("product_copies")
    totals = (
        _with_category(lines, dim_products)
        .groupBy("category", "purchase_month")
        .agg(
            F.sum(weight).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            money_sum(F.col("item_total_value") * weight).alias("revenue"),
        )
    )
    window = Window.partitionBy("category").orderBy("purchase_month")
    is_consecutive = F.lag("purchase_month").over(window) == F.add_months(
        "purchase_month", -1
    )
    with_previous = totals.withColumn(
        "previous_revenue", F.when(is_consecutive, F.lag("revenue").over(window))
    )
    return with_previous.withColumn(
        "growth",
        safe_divide(F.col("revenue") - F.col("previous_revenue"), "previous_revenue"),
    )


def rank_bestsellers(
    fct_order_items: DataFrame,
    stg_orders: DataFrame,
    dim_products: DataFrame,
    top_n: int = DEFAULT_NUM_BESTSELLERS,
) -> DataFrame:
    """Return the top products by delivered revenue, ranked within every English category they are listed under."""
    product_sales = (
        semi_join(
            fct_order_items.dropna(subset="product_id"),
            stg_orders.filter(is_delivered()),
            "order_id",
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("units"), money_sum("item_total_value").alias("revenue")
        )
    )
    ranked = top_n_per_group(
        _with_category(product_sales, dim_products),
        ["category"],
        [F.desc("revenue"), "product_id"],
        top_n,
    )
    return ranked.select("category", "position", "product_id", "units", "revenue")


def compute_satisfaction_by_category(
    fct_order_items: DataFrame, fct_orders: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Compute late rate and review scores by product category, counting each order once per category."""
    order_categories = (
        _with_category(fct_order_items, dim_products)
        .select("order_id", "category")
        .distinct()
    )
    weight = get_row_weight(fct_orders).alias("copies")
    outcomes = deduplicate_with_counts(
        fct_orders.select("order_id", "is_late_delivery", "avg_review_score", weight),
        "copies",
    )
    on_time_score = F.when(F.col("is_late_delivery") == 0, F.col("avg_review_score"))
    return (
        lookup_join(order_categories, outcomes, "order_id", "inner")
        .groupBy("category")
        .agg(
            F.sum("copies").alias("orders"),
            weighted_mean("is_late_delivery", "copies").alias("late_rate"),
            weighted_mean("avg_review_score", "copies").alias("avg_review_score"),
            weighted_mean(on_time_score, "copies").alias("on_time_review_score"),
        )
    )


def find_product_pairs(fct_order_items: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and compute their lift."""
    baskets = build_baskets(fct_order_items, "order_id", "product_id")
    pairs = find_frequent_pairs(baskets).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.withColumn(
        "lift",
        F.col("pair_orders").cast("double") * count_baskets(baskets) / lift_denominator,
    )


def find_product_groups(fct_order_items: DataFrame) -> DataFrame:
    """Assign each sold product to its connected component in the graph of frequent product pairs."""
    baskets = build_baskets(fct_order_items, "order_id", "product_id")
    components = connected_components(
        find_frequent_pairs(baskets).select("item_a", "item_b")
    )
    return (
        baskets.select(F.col("item").alias("node"))
        .distinct()
        .join(components, "node", "left")
        .select(
            F.col("node").alias("product_id"),
            F.coalesce("component", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


@job
def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered revenue per category and month, with month-over-month growth."""
    models = open_models(spark, data_dir)
    return compute_monthly_category_revenue(
        models.fct_order_items(), models.staged(ORDERS), models.dim_products()
    )


@job
def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by delivered revenue in each category."""
    models = open_models(spark, data_dir)
    return rank_bestsellers(
        models.fct_order_items(), models.staged(ORDERS), models.dim_products()
    )


@job
def category_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores per category, overall and for on-time orders, to separate product from delivery issues."""
    models = open_models(spark, data_dir)
    orders = models.counted_orders(totals_of=[ORDER_REVIEWS])
    return compute_satisfaction_by_category(
        models.fct_order_items(), orders, models.dim_products()
    )


@job
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report frequently co-purchased product pairs and their lift, as candidates for cross-selling."""
    return find_product_pairs(open_models(spark, data_dir).fct_order_items())


@job
def copurchase_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are linked, directly or transitively, by repeated co-purchases."""
    return find_product_groups(open_models(spark, data_dir).fct_order_items())
