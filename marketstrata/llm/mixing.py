"""Temperature-based data mixing using Spark SQL functions: which documents to train on, how often, and in what order.

A source with share ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent of 1 keeps the
natural distribution and 0 weights all sources equally. Each source's documents are hashed into blocks. Every epoch
permutes the blocks and the documents within them, and sampling continues until the source's token budget is reached.
No task holds more than one block of a source at a time, and there can be as many sources as documents.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketstrata.llm.corpus import read_documents, text_or_empty, join_annotations
from marketstrata.llm.expressions import split_words
from marketstrata.operators.joins import lookup_join
from marketstrata.operators.ranking import add_running_totals
from marketstrata.storage.scratch import materialize, materialize_with_metrics

# One pass over the sources evaluates every midpoint reachable in six bisection steps, so four passes cover 24 steps.
_INTERVALS_PER_PASS, _PASSES = 64, 4
_TOLERANCE = 1e-12


class Mixture(NamedTuple):
    """A data mixing plan.

    ``weights`` has one row per ``source`` with its ``source_tokens``, ``weight`` and token ``budget``. ``draws`` has
    one row per sampled document and zero-based ``epoch``, with its ``n_tokens``, its ``offset`` within the source's
    sampled tokens, and ``progress`` from 0 to 1. Sorting by ``progress`` interleaves the sources evenly.
    """

    exponent: float
    weights: DataFrame
    draws: DataFrame


def _bisect(check_exponents: Callable[[Sequence[float]], Sequence[bool]]) -> float:
    """Return the lowest exponent that passes the check, or 1 if none does.

    The check must be monotonic: if an exponent passes, every higher exponent must pass too.
    """
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        exponents = [
            low + (high - low) * step / _INTERVALS_PER_PASS
            for step in range(_INTERVALS_PER_PASS + 1)
        ]
        first_valid = bisect_left(check_exponents(exponents), True)
        if first_valid in (0, len(exponents)):
            return high if first_valid else low
        low, high = exponents[first_valid - 1 : first_valid + 1]
    return high


def _compute_source_weights(
    source_sizes: DataFrame,
    budget: int | None,
    target_entropy: float,
    max_epochs: float,
) -> tuple[float, DataFrame]:
    tokens = F.col("source_tokens")
    source_sizes, totals = materialize_with_metrics(
        source_sizes, sources=F.count("*"), tokens=F.sum(tokens)
    )
    if not totals["sources"]:
        return 1.0, source_sizes.withColumns({"weight": F.lit(0.0), "budget": tokens})
    budget = totals["tokens"] if budget is None else budget
    if budget > max_epochs * totals["tokens"]:
        raise ValueError(
            f"{totals['tokens']} tokens cannot fill a budget of {budget} in {max_epochs} epochs."
        )
    share = tokens / totals["tokens"]

    def check_exponents(exponents: Sequence[float]) -> list[bool]:
        raw_weight = F.pow(share, "exponent")
        entropy = F.log(F.sum(raw_weight)) - F.sum(
            raw_weight * F.log(raw_weight)
        ) / F.sum(raw_weight)
        epochs = F.max(raw_weight / tokens) * budget / F.sum(raw_weight)
        max_entropy = target_entropy * math.log(totals["sources"])
        within_limits = (entropy <= max_entropy + _TOLERANCE) & (
            epochs <= max_epochs + _TOLERANCE
        )
        candidates = source_sizes.select(
            tokens, F.explode(F.lit(list(exponents))).alias("exponent")
        )
        return [
            is_valid
            for _, is_valid in sorted(
                candidates.groupBy("exponent").agg(within_limits).collect()
            )
        ]

    exponent = _bisect(check_exponents)
    weight = (
        F.pow(share, exponent)
        / source_sizes.agg(F.sum(F.pow(share, exponent))).first()[0]
    )
    source_budget = F.least(
        F.round(weight * budget).cast("long"), F.floor(tokens * max_epochs)
    )
    return exponent, source_sizes.withColumns(
        {"weight": weight, "budget": source_budget}
    )


def _sample_documents(
    token_counts: DataFrame, weights: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    def seeded_hash(*columns: str) -> Column:
        return F.xxhash64(F.lit(seed), "source", *columns)

    def with_weights(df: DataFrame) -> DataFrame:
        return lookup_join(df, weights, "source", "inner", nulls_match=True)

    block = F.pmod(seeded_hash("doc_id"), F.ceil(F.col("source_tokens") / block_tokens))
    block_assignments = with_weights(token_counts).select(
        *token_counts.columns, block.alias("block")
    )
    block_epochs = materialize(
        with_weights(
            block_assignments.groupBy("source", "block").agg(
                F.sum("n_tokens").alias("block_tokens")
            )
        )
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(F.lit(0), F.expr("int((budget - 1) div source_tokens)"))
            ),
        )
        .withColumn("turn", seeded_hash("epoch", "block"))
    )
    running_totals = {"spent": F.col("block_tokens")}
    start_offset = (
        F.col("epoch") * F.col("source_tokens") + F.col("spent") - F.col("block_tokens")
    )
    blocks_within_budget = (
        add_running_totals(
            block_epochs,
            F.shiftright("turn", 52),
            ["turn", "block"],
            running_totals,
            ["source", "epoch"],
        )
        .select(
            "source", "block", "epoch", "weight", "budget", start_offset.alias("start")
        )
        .filter(F.col("start").between(0, F.col("budget") - 1))
    )

    block_window = Window.partitionBy("source", "epoch", "block").orderBy(
        seeded_hash("epoch", "block", "doc_id"), "doc_id"
    )
    return (
        lookup_join(
            block_assignments,
            blocks_within_budget,
            ["source", "block"],
            "inner",
            nulls_match=True,
        )
        .withColumn(
            "offset",
            F.col("start") + F.sum("n_tokens").over(block_window) - F.col("n_tokens"),
        )
        .filter(F.col("offset") < F.col("budget"))
        .withColumn("progress", F.col("offset") / F.col("budget"))
        .select("doc_id", "source", "epoch", "n_tokens", "offset", "progress", "weight")
    )


def plan_mixture(
    documents: DataFrame,
    budget: int | None = None,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    block_tokens: int = 16_384,
    seed: int = 0,
) -> Mixture:
    """Build a plan that samples ``budget`` tokens (by default, the corpus size) across all values of ``source``.

    The exponent is lowered from 1 until the entropy of the weights reaches ``target_entropy``, as a fraction of the
    entropy of uniform weights, or until the smallest source would reach ``max_epochs`` epochs. A source exceeds its
    budget by less than one document. Raises ``ValueError`` if the corpus cannot fill the budget in ``max_epochs``.

    ``tokens`` is the document length, by default the word count plus one end-of-document token. It is clamped to at
    least 1, even if null, so empty texts are sampled like any other. A null source is treated as a separate source.
    Rows with the same source and id, including nulls, count as one document and are sampled together. The plan is
    deterministic for the same rows and seed; ties are broken by lowest id.
    """
    length = F.greatest(
        F.size(split_words(text_or_empty())) + 1 if tokens is None else tokens, F.lit(1)
    ).cast("long")
    token_counts = materialize(
        documents.groupBy("source", "doc_id").agg(F.sum(length).alias("n_tokens"))
    )
    source_sizes = token_counts.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    exponent, weights = _compute_source_weights(
        source_sizes, budget, target_entropy, max_epochs
    )
    return Mixture(
        exponent, weights, _sample_documents(token_counts, weights, block_tokens, seed)
    )


def apply_mixture(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row of ``documents``, unchanged, once for every time ``mixture`` samples it."""
    join_key = F.struct("source", "doc_id")
    draw_counts = materialize(
        mixture.draws.groupBy(join_key.alias("key")).agg(
            F.count("*").cast("int").alias("times")
        )
    )
    sampled, count_col = join_annotations(documents, join_key, draw_counts, "inner")
    return sampled.withColumn(
        count_col, F.explode(F.sequence(F.lit(1), count_col))
    ).drop(count_col)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draws for a corpus-sized training mixture, rebalanced so that no source dominates."""
    mixture = plan_mixture(read_documents(spark, data_dir))
    return mixture.draws.withColumn("exponent", F.lit(mixture.exponent))
