"""Find the exact set of item pairs that co-occur in two or more baskets, without a full self-join.

This uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). With baskets ordered by size, only
the largest basket that two items share can be either item's largest basket. Each item's largest basket
can therefore be excluded from candidate generation, and one lookup per pair then checks the single
basket that may not have been counted.

A single very large basket therefore generates no pairs, and a second one generates only pairs in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.functions.measures import zero_if_null
from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize

# Split the remaining items of a large basket into slices to spread the self-join across tasks.
_ITEMS_PER_SLICE = 256
_MAX_SLICES = 1024


def build_baskets(rows: DataFrame, basket: str, item: str) -> DataFrame:
    """Return the distinct non-null (``basket``, ``item``) pairs in ``rows``, with each basket's ``size``."""
    basket_items = (
        rows.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
        .dropna()
        .distinct()
    )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    return materialize(lookup_join(basket_items, basket_sizes, "basket", "inner"))


def count_baskets(baskets: DataFrame) -> int:
    """Count the distinct baskets from :func:`build_baskets` without shuffling their IDs again."""
    return (
        baskets.groupBy("size")
        .count()
        .agg(zero_if_null(F.expr("sum(count DIV size)")))
        .first()[0]
    )


def find_frequent_pairs(baskets: DataFrame) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least two baskets.

    ``shared`` is the co-occurrence count; ``baskets_a`` and ``baskets_b`` are each item's basket count.
    """
    item_stats = baskets.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.max(F.struct("size", "basket")).alias("largest"),
    )
    multi_item_baskets = baskets.filter(F.col("size") > 1)
    prefixes = lookup_join(multi_item_baskets, item_stats, "item", "inner").filter(
        F.col("basket") != F.col("largest.basket")
    )

    num_slices = F.least(F.ceil(F.col("size") / _ITEMS_PER_SLICE), F.lit(_MAX_SLICES))
    item_struct = F.struct("item", "baskets", "largest")
    left = prefixes.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_slices).alias("slice"),
        item_struct.alias("a"),
    )
    right = prefixes.select(
        "basket",
        F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice"),
        item_struct.alias("b"),
    )

    use_a_largest = F.col("a.largest") <= F.col("b.largest")
    candidates = (
        left.join(right, ["basket", "slice"])
        .filter(F.col("a.item") < F.col("b.item"))
        .groupBy(
            F.col("a.item").alias("item_a"),
            F.col("b.item").alias("item_b"),
            F.col("a.baskets").alias("baskets_a"),
            F.col("b.baskets").alias("baskets_b"),
            F.when(use_a_largest, F.col("a.largest.basket"))
            .otherwise(F.col("b.largest.basket"))
            .alias("basket"),
            F.when(use_a_largest, F.col("b.item"))
            .otherwise(F.col("a.item"))
            .alias("item"),
        )
        .agg(F.count("*").alias("counted"))
    )
    memberships = multi_item_baskets.select(
        "basket", "item", F.lit(1).alias("uncounted")
    )
    return (
        lookup_join(candidates, memberships, ["basket", "item"])
        .withColumn("shared", F.col("counted") + zero_if_null("uncounted"))
        .filter(F.col("shared") >= 2)
        .select("item_a", "item_b", "shared", "baskets_a", "baskets_b")
    )
