"""Customer retention. A customer here is a person, ``customer_unique_id``, never the per-order id.

The functions take the orders apart from their ``buyers``, the pairs of customer id and person with their ``copies``.
Orders are summed up per customer id before they meet the people, so an id that is repeated on both sides stays cheap.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.functions.measures import (
    MONEY_TOTAL_TYPE,
    distinct_sketch,
    money_sum,
    safe_divide,
)
from marketstrata.functions.orders import PURCHASED_AT, delivery_status, is_delivered
from marketstrata.functions.times import to_calendar_date, truncate_to_month
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.frames import (
    aggregate_grouping_sets,
    pushdown_barrier,
    create_literal_df,
    named,
    explode_rows,
)
from marketstrata.operators.joins import lookup_join, deduplicate_with_counts
from marketstrata.operators.quantiles import exact_quantiles
from marketstrata.sources.declarations import CUSTOMERS, ORDER_ITEMS, ORDERS
from marketstrata.storage.scratch import materialize_with_metrics

PERSON_KEY = "customer_unique_id"

_QUINTILES = {f"fifth_{step}": Fraction(step, 5) for step in range(1, 5)}
# Maps each score to the metric it is based on; higher is better for all three.
_RFM_SCORE_COLUMNS = {
    "recency_score": "last_day",
    "frequency_score": "frequency",
    "monetary_score": "monetary",
}

_ACTIVITY_LEVELS = {
    "state_month": ("customer_state", "purchase_month"),
    "state": ("customer_state",),
    "month": ("purchase_month",),
    "total": (),
}


def _group_by_person(
    orders: DataFrame, buyers: DataFrame, /, **aggregates: Column
) -> GroupedData:
    """Aggregate orders that have a purchase timestamp by customer id, join to ``buyers`` and group by person."""
    per_customer_id = (
        orders.dropna(subset=PURCHASED_AT)
        .groupBy("customer_id")
        .agg(*named(aggregates))
    )
    return lookup_join(
        buyers.dropna(subset=PERSON_KEY), per_customer_id, "customer_id", "inner"
    ).groupBy(PERSON_KEY)


def compute_repurchase_rates(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute the share of customers with two or more orders, overall and by first-order delivery status."""
    worst_outcome_first = -F.coalesce("is_late_delivery", F.lit(-1))
    sort_key = F.struct(
        PURCHASED_AT, "order_id", worst_outcome_first, "is_late_delivery"
    )
    aggregates = {
        "first": F.min(sort_key),
        "lowest_id": F.min("order_id"),
        "highest_id": F.max("order_id"),
    }
    customers = _group_by_person(
        orders.dropna(subset="order_id"), buyers, **aggregates
    ).agg(
        F.min("first")["is_late_delivery"].alias("is_late_delivery"),
        (F.min("lowest_id") != F.max("highest_id")).alias("came_back"),
    )
    labelled = customers.select(
        F.explode(F.array(delivery_status(), F.lit("all"))).alias("first_delivery"),
        "came_back",
    )
    total_placeholder = create_literal_df(
        orders.sparkSession, [("all", None)], "first_delivery string, came_back boolean"
    )
    return (
        labelled.unionByName(total_placeholder)
        .groupBy("first_delivery")
        .agg(
            F.count("came_back").alias("customers"),
            F.count_if("came_back").alias("repeat_customers"),
        )
        .withColumn("repurchase_rate", safe_divide("repeat_customers", "customers"))
    )


def compute_cohort_retention(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Each customer's ``collect_set`` is bounded by the number of calendar months, regardless of order volume.
    """
    months = (
        orders.select(
            "customer_id", pushdown_barrier(month=truncate_to_month(PURCHASED_AT))
        )
        .dropna()
        .distinct()
    )
    active_months = lookup_join(
        buyers.dropna(subset=PERSON_KEY), months, "customer_id", "inner"
    )
    customers = active_months.groupBy(PERSON_KEY).agg(
        F.collect_set("month").alias("months")
    )
    activity = customers.select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month")
    )
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    )
    return (
        activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention_rate", safe_divide("active_customers", "cohort_size"))
    )


def compute_rfm_scores(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value over delivered orders, scored from 1 to 5.

    A score is ``1 + floor(5 * share of customers who are strictly worse)``. It is computed by counting the exact
    quintile boundaries that the customer exceeds, which avoids a global ranking and gives ties the same score.
    """
    aggregates = {
        "last_purchase": F.max(PURCHASED_AT),
        "orders": F.count("*"),
        "spend": F.sum("order_value"),
    }
    customers, observed_metrics = materialize_with_metrics(
        _group_by_person(orders.filter(is_delivered()), buyers, **aggregates).agg(
            F.unix_date(F.max(to_calendar_date("last_purchase"))).alias("last_day"),
            F.sum(F.col("orders") * F.col("copies")).alias("frequency"),
            money_sum(F.col("spend") * F.col("copies")).alias("monetary"),
        ),
        latest_day=F.max("last_day"),
    )
    rfm_values = explode_rows(
        {"score": score, "value": F.col(metric).cast(MONEY_TOTAL_TYPE)}
        for score, metric in _RFM_SCORE_COLUMNS.items()
    )
    scores = dict.fromkeys(_RFM_SCORE_COLUMNS, F.lit(1))
    for boundaries in exact_quantiles(
        customers.select(rfm_values), ["score"], "value", _QUINTILES
    ).collect():
        metric = F.col(_RFM_SCORE_COLUMNS[boundaries.score])
        scores[boundaries.score] += sum(
            (metric > F.lit(boundaries[name])).cast("int") for name in _QUINTILES
        )

    recency_days = F.lit(observed_metrics["latest_day"]).cast("int") - F.col("last_day")
    return customers.select(
        PERSON_KEY,
        recency_days.alias("recency_days"),
        "frequency",
        "monetary",
        *named(scores),
    )


def active_customers(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Count orders and approximate distinct customers per state and month.

    Rollups merge the HLL sketches to avoid double counting customers.
    """
    purchases = stg_orders.select(
        "customer_id", pushdown_barrier(purchase_month=truncate_to_month(PURCHASED_AT))
    ).dropna()
    finest_grain = (
        lookup_join(
            stg_customers.dropna(subset=PERSON_KEY),
            deduplicate_with_counts(purchases, "orders"),
            "customer_id",
            "inner",
        )
        .groupBy("customer_state", "purchase_month")
        .agg(
            F.sum("orders").alias("orders"), distinct_sketch(PERSON_KEY).alias("people")
        )
    )
    return aggregate_grouping_sets(
        finest_grain,
        _ACTIVITY_LEVELS,
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("approx_customers"),
    )


@job
def customer_repurchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer repurchase rate, overall and by first delivery outcome."""
    models = open_models(spark, data_dir)
    return compute_repurchase_rates(models.order_facts(totals_of=[]), models.buyers())


@job
def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly customer cohort that purchases in each later month."""
    models = open_models(spark, data_dir)
    return compute_cohort_retention(models.staged(ORDERS), models.buyers())


@job
def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency and monetary (RFM) scores per customer for campaign targeting."""
    models = open_models(spark, data_dir)
    return compute_rfm_scores(
        models.order_facts(totals_of=[ORDER_ITEMS]), models.buyers()
    )


@job
def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active customers by state and month, and in total."""
    models = open_models(spark, data_dir)
    return active_customers(models.staged(ORDERS), models.staged(CUSTOMERS))
