"""Recommend to each customer the best-selling products of the sellers they have bought from.

Repeat customers often return to the same seller. If a customer's sellers have fewer than ten products that the
customer has not bought, the list is filled with marketplace-wide bestsellers.

No product-product or customer-customer pairs are generated. Each seller, and the marketplace, has a paginated
popularity ranking, and a customer's pages are scanned until one contains ten products they have not bought.
Hot pages are replicated across salt buckets, so that their customers are not all processed by a single task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.analytics.customers import PERSON_KEY
from marketstrata.functions.measures import zero_if_null, safe_divide
from marketstrata.functions.orders import PURCHASED_AT
from marketstrata.jobs import job
from marketstrata.learning import evaluation
from marketstrata.learning.evaluation import DEFAULT_CUTOFF, is_before
from marketstrata.models.access import open_models
from marketstrata.operators.frames import union_all
from marketstrata.operators.joins import lookup_join
from marketstrata.operators.ranking import add_row_numbers, top_n_per_group
from marketstrata.sources.declarations import ORDERS
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import BI, Warehouse

RECOMMENDATIONS_NAME = "product_recommendations"
NUM_RECOMMENDATIONS = 10

# Somewhat larger than NUM_RECOMMENDATIONS, so that nearly all customers need only the first page of a ranking.
_PAGE_SIZE = 16
# A ranking has no more customers than sales, so this roughly caps the number of customers per salt bucket.
_SALES_PER_SALT_BUCKET = 500


def get_first_purchases(
    stg_orders: DataFrame, buyers: DataFrame, fct_order_items: DataFrame
) -> DataFrame:
    """Return the timestamp and seller of each customer's first purchase of each product."""
    orders = (
        stg_orders.groupBy("order_id", "customer_id")
        .agg(F.min(PURCHASED_AT).alias("bought_at"))
        .dropna()
    )
    first_by_customer_id = (
        lookup_join(
            fct_order_items.dropna(subset="product_id"), orders, "order_id", "inner"
        )
        .groupBy("customer_id", "product_id")
        .agg(F.min(F.struct("bought_at", "seller_id")).alias("first"))
    )
    return (
        lookup_join(
            buyers.dropna(subset=PERSON_KEY),
            first_by_customer_id,
            "customer_id",
            "inner",
        )
        .groupBy(PERSON_KEY, "product_id")
        .agg(F.min("first").alias("first"))
        .select(PERSON_KEY, "product_id", "first.*")
    )


def _collect_sorted(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _build_popularity_rankings(purchases: DataFrame) -> DataFrame:
    """Return each product's ``position`` and ``page`` by buyer count, in its seller and marketplace rankings.

    ``chart`` identifies the ranking: the product's most recent seller ID, or null for the marketplace.
    ``chart_length`` is the number of products in the ranking, and ``copies`` is its number of salt buckets.
    """
    products = purchases.groupBy("product_id").agg(
        F.count("*").alias("buyers"),
        F.max(F.struct("bought_at", "seller_id"))["seller_id"].alias("seller_id"),
    )
    ranking_key = F.explode(F.array_distinct(F.array("seller_id", F.lit(None))))
    entries = products.select(ranking_key.alias("chart"), "product_id", "buyers")
    totals = {"entries": F.lit(1), "sales": F.col("buyers")}
    return add_row_numbers(
        entries, [F.desc("buyers"), "product_id"], keys=["chart"], totals=totals
    ).select(
        "chart",
        "product_id",
        "position",
        F.expr(f"(position - 1) DIV {_PAGE_SIZE}").alias("page"),
        F.col("entries_overall").alias("chart_length"),
        F.ceil(F.col("sales_overall") / _SALES_PER_SALT_BUCKET).alias("copies"),
    )


def _find_candidate_pages(purchases: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each customer's candidate ranking pages, with the products they already bought in ``owned``.

    On the first page of a ranking, ``loyalty`` counts the customer's purchased products across the whole ranking.
    ``copy`` is the customer's salt bucket for that ranking.
    """
    group_cols = [PERSON_KEY, "chart", "chart_length", "copy"]
    owned_by_page = (
        lookup_join(purchases, rankings, "product_id", "inner")
        .withColumn("copy", F.pmod(F.xxhash64(PERSON_KEY), "copies"))
        .groupBy(*group_cols, "page")
        .agg(F.collect_list("product_id").alias("owned"))
    )
    owned_count = F.size("owned")
    page_dfs = [
        owned_by_page,
        owned_by_page.select(
            *group_cols, F.lit(0).alias("page"), owned_count.alias("loyalty")
        ),
        owned_by_page.filter(owned_count > _PAGE_SIZE - NUM_RECOMMENDATIONS).select(
            *group_cols, (F.col("page") + 1).alias("page"), F.lit(0).alias("loyalty")
        ),
    ]
    return (
        union_all(page_dfs)
        .groupBy(*group_cols, "page")
        .agg(
            F.sum("loyalty").alias("loyalty"),
            F.flatten(F.collect_list("owned")).alias("owned"),
        )
        .dropna(subset="loyalty")
    )


def _prune_candidate_pages(candidate_pages: DataFrame) -> DataFrame:
    """Keep each customer's pages with new products, in ``position`` order, until a full list is guaranteed.

    Pages are selected from counts alone, which avoids ranking rows that carry product arrays.
    """
    page_length = F.least(
        F.lit(_PAGE_SIZE), F.col("chart_length") - F.col("page") * _PAGE_SIZE
    )
    eligible_pages = candidate_pages.withColumn(
        "new", page_length - F.size(F.array_distinct("owned"))
    ).filter(F.col("new") > 0)
    is_marketplace = F.isnull("chart")
    # A product appears on at most two pages, so 2 * NUM_RECOMMENDATIONS pages always fill the list.
    top_pages = top_n_per_group(
        eligible_pages,
        [PERSON_KEY],
        [is_marketplace, "page", F.desc("loyalty"), "chart"],
        2 * NUM_RECOMMENDATIONS,
    )
    # The marketplace and seller rankings overlap, so only the larger of the two counts is a safe lower bound.
    preceding_window = (
        Window.partitionBy(PERSON_KEY)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_counts = [
        F.sum(F.when(condition, F.col("new"))).over(preceding_window)
        for condition in (is_marketplace, ~is_marketplace)
    ]
    return (
        top_pages.withColumn("listed", zero_if_null(F.greatest(*running_counts)))
        .filter(F.col("listed") < NUM_RECOMMENDATIONS)
        .select(PERSON_KEY, "position", "chart", "page", "copy", "owned")
    )


def _with_page_products(candidate_pages: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add the ``products`` of each candidate page using a salted join.

    Adaptive query execution detects skew by input size, so it misses a hot page whose many narrow input rows each
    gain an array in the output. Pages are replicated only for the salt buckets in use.
    """
    page_keys = ["chart", "page"]
    salted_keys = ["chart", "page", "copy"]
    pages = rankings.groupBy(*page_keys).agg(
        _collect_sorted("position", "product_id").alias("products")
    )
    salted_pages = lookup_join(
        candidate_pages.select(*salted_keys).distinct(),
        pages,
        page_keys,
        "inner",
        nulls_match=True,
    )
    return lookup_join(
        candidate_pages, salted_pages, salted_keys, "inner", nulls_match=True
    )


def recommend(purchases: DataFrame) -> DataFrame:
    """Recommend to each customer in :func:`get_first_purchases` up to ten products that only others have bought."""
    rankings = materialize(_build_popularity_rankings(purchases))
    candidate_pages = materialize(
        _prune_candidate_pages(_find_candidate_pages(purchases, rankings))
    )
    new_products = F.slice(F.array_except("products", "owned"), 1, NUM_RECOMMENDATIONS)
    candidates = _with_page_products(candidate_pages, rankings).withColumn(
        "products", new_products
    )
    top_products = F.slice(
        F.array_distinct(F.flatten(_collect_sorted("position", "products"))),
        1,
        NUM_RECOMMENDATIONS,
    )
    return (
        candidates.groupBy(PERSON_KEY)
        .agg(top_products.alias("products"))
        .select(PERSON_KEY, F.posexplode("products").alias("index", "product_id"))
        .select(PERSON_KEY, (F.col("index") + 1).alias("position"), "product_id")
    )


def hit_rate(
    recommendations: DataFrame, holdout_purchases: DataFrame
) -> dict[str, float | None]:
    """Count customers with recommendations and holdout purchases, and the share who bought a recommended product."""
    recommendation_lists = recommendations.groupBy(PERSON_KEY).agg(
        F.collect_list("product_id").alias("advised")
    )
    customer_hits = (
        lookup_join(holdout_purchases, recommendation_lists, PERSON_KEY, "inner")
        .groupBy(PERSON_KEY)
        .agg(
            F.bool_or(F.array_contains("advised", F.col("product_id"))).alias("is_hit")
        )
    )
    rate = safe_divide(F.count_if("is_hit"), F.count("*"))
    return (
        customer_hits.agg(F.count("*").alias("judged_people"), rate.alias("hit_rate"))
        .first()
        .asDict()
    )


@job
def recommend_products(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write and return up to ten product recommendations for each customer who bought before the cutoff."""
    warehouse = warehouse or Warehouse.trial(spark)
    models = open_models(spark, data_dir)
    purchases = materialize(
        get_first_purchases(
            models.staged(ORDERS), models.buyers(), models.fct_order_items()
        )
    )
    is_train = is_before("bought_at", cutoff)
    recommendations = warehouse.replace_table(
        BI, RECOMMENDATIONS_NAME, recommend(purchases.filter(is_train))
    )
    evaluation.log_model_metrics(
        warehouse,
        RECOMMENDATIONS_NAME,
        hit_rate(recommendations, purchases.filter(~is_train)),
    )
    return recommendations
