"""Customer satisfaction analytics: review score drivers and complaint terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null, safe_divide, weighted_mean
from marketstrata.functions.orders import (
    DELIVERED,
    ESTIMATED_DELIVERY_AT,
    delivery_status,
)
from marketstrata.functions.text import words
from marketstrata.functions.times import calendar_days_between
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.frames import pushdown_barrier
from marketstrata.operators.joins import get_row_weight, weighted_count, lookup_join
from marketstrata.sources.declarations import ORDER_REVIEWS
from marketstrata.storage.scratch import materialize_with_metrics

LOW_SCORES = (1, 2)
HIGH_SCORES = (4, 5)

# Sentinel term appended to every message with at least one word, so the same pass also yields review totals.
_ANY_WORD = "*"


def compute_score_by_delay(fct_orders: DataFrame) -> DataFrame:
    """Aggregate review scores by calendar days between estimated and actual delivery."""
    score = F.col("avg_review_score")
    reviewed_count = weighted_count(fct_orders, score.isNotNull())
    return (
        fct_orders.select(
            "*",
            pushdown_barrier(
                days_late=calendar_days_between(ESTIMATED_DELIVERY_AT, DELIVERED)
            ),
        )
        .dropna(subset="days_late")
        .groupBy("days_late")
        .agg(
            weighted_count(fct_orders).alias("orders"),
            reviewed_count.alias("reviewed_orders"),
            weighted_mean(score, get_row_weight(fct_orders)).alias("avg_review_score"),
            safe_divide(
                weighted_count(fct_orders, score <= max(LOW_SCORES)), reviewed_count
            ).alias("low_score_share"),
        )
    )


def compare_score_weightings(
    fct_orders: DataFrame, stg_reviews: DataFrame
) -> DataFrame:
    """Compute the order-weighted and review-weighted mean scores for each delivery status."""
    row_weight = get_row_weight(fct_orders)
    order_scores = stg_reviews.groupBy("order_id").agg(
        F.count("review_score").alias("scores"),
        F.sum("review_score").alias("score_sum"),
    )
    return (
        lookup_join(
            fct_orders, order_scores.filter(F.col("scores") > 0), "order_id", "inner"
        )
        .groupBy(delivery_status().alias("delivery_status"))
        .agg(
            weighted_count(fct_orders).alias("reviewed_orders"),
            weighted_count(fct_orders, F.col("scores") > 1).alias(
                "multi_review_orders"
            ),
            F.sum(row_weight * F.col("scores")).alias("reviews"),
            weighted_mean(safe_divide("score_sum", "scores"), row_weight).alias(
                "mean_per_order"
            ),
            safe_divide(
                F.sum(row_weight * F.col("score_sum")),
                F.sum(row_weight * F.col("scores")),
            ).alias("mean_per_review"),
        )
    )


def compute_term_lifts(stg_reviews: DataFrame) -> DataFrame:
    """Compute the lift of each term in low-score reviews relative to high-score reviews, with add-one smoothing."""
    score = F.col("review_score")
    terms = F.col("terms")
    tokenized_reviews = stg_reviews.filter(
        score.isin(*LOW_SCORES, *HIGH_SCORES) & F.isnotnull("review_comment_message")
    ).select(
        score.isin(*LOW_SCORES).alias("is_low"),
        F.array_distinct(words("review_comment_message")).alias("terms"),
    )
    exploded_terms = tokenized_reviews.select(
        "is_low",
        F.explode(F.when(F.size(terms) > 0, F.array_append(terms, _ANY_WORD))).alias(
            "term"
        ),
    )
    low_count = F.col("low_reviews")
    high_count = F.col("high_reviews")
    is_total = F.col("term") == _ANY_WORD
    term_counts, review_totals = materialize_with_metrics(
        exploded_terms.groupBy("term").agg(
            F.count_if("is_low").alias("low_reviews"),
            F.count_if(~F.col("is_low")).alias("high_reviews"),
        ),
        low=zero_if_null(F.max(F.when(is_total, low_count))),
        high=zero_if_null(F.max(F.when(is_total, high_count))),
    )
    lift = ((low_count + 1) / (review_totals["low"] + 2)) / (
        (high_count + 1) / (review_totals["high"] + 2)
    )
    return term_counts.filter(~is_total & (low_count > 0)).withColumn("lift", lift)


@job
def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report review scores by the number of days an order arrived early or late."""
    return compute_score_by_delay(
        open_models(spark, data_dir).counted_orders(totals_of=[ORDER_REVIEWS])
    )


@job
def review_weighting_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dashboard's mean of per-order means with the mean over all reviews."""
    models = open_models(spark, data_dir)
    return compare_score_weightings(
        models.counted_orders(totals_of=[]), models.staged(ORDER_REVIEWS)
    )


@job
def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that distinguish low-score reviews from high-score reviews."""
    return compute_term_lifts(open_models(spark, data_dir).staged(ORDER_REVIEWS))
