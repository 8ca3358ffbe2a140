"""Discover recurring complaint topics in low-score review messages.

The only features are *complaint terms*: words that are much more frequent in low-score messages than in the others.
This keeps boilerplate and praise, which also appear in positive reviews, from forming topics. Messages are clustered
on normalized TF-IDF vectors, with feature hashing to avoid an unbounded vocabulary. Messages with identical terms are
deduplicated before clustering.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.analytics.reviews import LOW_SCORES
from marketstrata.concurrency import run_concurrently
from marketstrata.functions.text import words
from marketstrata.jobs import job
from marketstrata.models.access import open_models
from marketstrata.operators.joins import lookup_join, deduplicate_with_counts
from marketstrata.operators.ranking import top_n_per_group
from marketstrata.sources.declarations import ORDER_REVIEWS
from marketstrata.storage.scratch import materialize, materialize_with_metrics
from marketstrata.storage.warehouse import BI, Warehouse

TOPIC_COUNTS = (4, 8, 12, 16)
TOPIC_SUMMARY_TABLE = "complaint_topics"

_MESSAGE_COL = "review_comment_message"
_REVIEW_COLUMNS = ("review_id", "order_id", "review_score")
# Minimum ratio of a complaint term's frequency in low-score messages to its frequency in other messages.
_MIN_LIFT = 2.0
_NUM_HASH_FEATURES = 1 << 14
_TERMS_PER_LABEL = 6


def _hash_terms(terms_col: str) -> Column:
    return F.sha2(F.array_join(terms_col, " "), 256)


def _extract_complaints(stg_reviews: DataFrame) -> DataFrame:
    """Return low-score messages with their sorted complaint ``terms``, or null if they have none."""
    stop_words = words(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese")))
    )
    is_low_score = F.col("review_score").isin(*LOW_SCORES)
    count_exprs = {"low": F.count_if(is_low_score), "other": F.count_if(~is_low_score)}
    messages, totals = materialize_with_metrics(
        stg_reviews.filter(
            F.col("review_score").between(1, 5) & (F.col(_MESSAGE_COL) != "")
        ).select(
            *_REVIEW_COLUMNS,
            F.array_except(words(_MESSAGE_COL), stop_words).alias("words"),
        ),
        **count_exprs,
    )
    complaint_terms = (
        messages.withColumn("word", F.explode("words"))
        .groupBy("word")
        .agg(*(expr.cast("double").alias(name) for name, expr in count_exprs.items()))
        .filter(
            F.col("low") * totals["other"] >= _MIN_LIFT * F.col("other") * totals["low"]
        )
    )
    complaints = messages.filter(is_low_score).withColumn(
        "wording", _hash_terms("words")
    )
    tokens = complaints.select("wording", F.explode("words").alias("word"))
    complaint_tokens = lookup_join(tokens, complaint_terms, "word", "left_semi")
    term_sets = complaint_tokens.groupBy("wording").agg(
        F.sort_array(F.collect_set("word")).alias("terms")
    )
    return lookup_join(complaints, term_sets, "wording").select(
        *_REVIEW_COLUMNS, "terms"
    )


def _assign_clusters(
    term_sets: DataFrame, counts: Sequence[int], seed: int
) -> DataFrame:
    """Add each row's k-means ``cluster``, using the k in ``counts`` with the highest silhouette score."""
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="present",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    hashed = hashing_tf.transform(term_sets)
    tfidf = IDF(inputCol="present", outputCol="weights").fit(hashed).transform(hashed)
    normalized = Normalizer(inputCol="weights", outputCol="features").transform(tfidf)
    vectors = materialize(normalized.drop("present", "weights"))
    column_params = {"predictionCol": "cluster", "weightCol": "messages"}

    def fit_and_evaluate(k: int) -> tuple[float, DataFrame]:
        model = KMeans(k=k, seed=seed, initSteps=5, **column_params).fit(vectors)
        clustered = model.transform(vectors)
        has_multiple_clusters = sum(map(bool, model.summary.clusterSizes)) > 1
        return (
            ClusteringEvaluator(**column_params).evaluate(clustered)
            if has_multiple_clusters
            else -1.0
        ), clustered

    results = run_concurrently(
        term_sets.sparkSession, *(partial(fit_and_evaluate, k) for k in counts)
    )
    return max(results, key=lambda result: result[0])[1].drop("features")


def _label_clusters(clustered: DataFrame) -> DataFrame:
    """Label each cluster with a ``topic_id`` and ``topic_terms``, its most frequent and distinctive terms."""
    exploded_terms = clustered.withColumn("term", F.explode("terms"))
    term_counts = exploded_terms.groupBy("cluster", "term").agg(
        F.sum("messages").alias("uses")
    )
    term_weights = term_counts.withColumn(
        "weight", F.pow("uses", 2) / F.sum("uses").over(Window.partitionBy("term"))
    )
    label = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "term")))["term"], " "
    )
    top_terms = top_n_per_group(
        term_weights, ["cluster"], [F.desc("weight"), "term"], _TERMS_PER_LABEL
    ).groupBy("cluster")
    cluster_sizes = clustered.groupBy("cluster").agg(F.sum("messages").alias("size"))
    size_rank = F.row_number().over(
        Window.orderBy(F.desc("size"), "topic_terms", "cluster")
    )
    return cluster_sizes.join(
        top_terms.agg(label.alias("topic_terms")), "cluster"
    ).withColumn("topic_id", size_rank)


def complaint_topics(
    stg_reviews: DataFrame, counts: Sequence[int] = TOPIC_COUNTS, seed: int = 0
) -> DataFrame:
    """Assign each low-score message a ``topic_id`` (1 is the most common topic) and the topic's top terms.

    The number of topics is selected from ``counts`` by silhouette score. Messages with no complaint terms get
    topic 0 and an empty ``topic_terms``.
    """
    complaints = materialize(_extract_complaints(stg_reviews))
    term_sets = materialize(
        deduplicate_with_counts(
            complaints.select("terms").dropna(), "messages"
        ).orderBy("terms")
    )
    if term_sets.isEmpty():
        return complaints.select(
            *_REVIEW_COLUMNS, F.lit(0).alias("topic_id"), F.lit("").alias("topic_terms")
        )
    clustered = materialize(_assign_clusters(term_sets, counts, seed))
    assigned = lookup_join(
        complaints,
        lookup_join(clustered, materialize(_label_clusters(clustered)), "cluster"),
        "terms",
    )
    return assigned.select(*_REVIEW_COLUMNS, "topic_id", "topic_terms").fillna(
        {"topic_id": 0, "topic_terms": ""}
    )


def summarize_topics(topics: DataFrame) -> DataFrame:
    """Return the message count, share and mean score for each of the few topics from :func:`complaint_topics`."""
    return (
        topics.groupBy("topic_id", "topic_terms")
        .agg(
            F.count("*").alias("messages"),
            F.avg("review_score").alias("avg_review_score"),
        )
        .withColumn(
            "share", F.col("messages") / F.sum("messages").over(Window.partitionBy())
        )
    )


@job
def discover_complaint_topics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster low-score messages into topics, write the topic summary and return each message's topic."""
    topics = materialize(
        complaint_topics(open_models(spark, data_dir).staged(ORDER_REVIEWS))
    )
    (warehouse or Warehouse.trial(spark)).replace_table(
        BI, TOPIC_SUMMARY_TABLE, summarize_topics(topics)
    )
    return topics
