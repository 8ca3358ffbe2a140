"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstrata.session import enable_skew_join_optimization
from marketstrata.storage.scratch import materialize, materialize_with_metrics

_COALESCE_PARTITION_LIMIT = 1 << 24
# SQL hint for aggregates, equivalent to the coalesce that :func:`lookup_join` applies to ``table``.
SKEW_SPLIT_HINT = f"/*+ COALESCE({_COALESCE_PARTITION_LIMIT}) */"

# Join keys that produce more row pairs than this are salted into tiles of about this size.
_PAIRS_PER_TILE = 1 << 22
_MAX_PARTITIONS = 100_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts ``table`` if its measured size is small. Otherwise adaptive query execution (AQE) splits
    a skewed key across tasks, but only if both sides come directly from a shuffle. An aggregate on the join
    key does not, because the join reuses its partitioning. The coalesce below merges no partitions; it only
    discards the known output partitioning, at the cost of an extra shuffle of the smaller side.
    """
    enable_skew_join_optimization(rows.sparkSession)
    join_keys = [on] if isinstance(on, str) else list(on)
    table = table.coalesce(_COALESCE_PARTITION_LIMIT)
    if not nulls_match:
        return rows.join(table, join_keys, how)
    key_aliases = {key: f"_matching_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def _compute_salt_factors(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the keys that produce too many row pairs for one task, with each side's number of salt buckets."""
    tagged_keys = rows.select(key, F.lit(True).alias("left")).union(
        table.select(key, F.lit(False))
    )
    counts = (
        tagged_keys.dropna()
        .groupBy(key)
        .agg(F.count_if("left").alias("n"), F.count_if(~F.col("left")).alias("m"))
    )
    # Use try_divide: if a table is known to be empty, Spark evaluates this during planning, before any filter applies.
    rows_to_fill_tile = F.try_divide(F.lit(_PAIRS_PER_TILE), "m")
    left_per_tile = F.least(
        "n", F.greatest(F.lit(isqrt(_PAIRS_PER_TILE)), rows_to_fill_tile)
    )
    return counts.filter(
        F.col("n").cast("double") * F.col("m") > _PAIRS_PER_TILE
    ).select(
        key,
        F.ceil(F.col("n") / left_per_tile).alias("_left_part"),
        F.ceil(F.col("m") * left_per_tile / _PAIRS_PER_TILE).alias("_right_part"),
    )


def many_to_many_join(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform a left or inner :func:`lookup_join` where both sides may have duplicate keys.

    AQE detects skew by input size, so it misses keys where a few thousand rows per side produce billions of
    output rows. This join counts the row pairs per key first. Rows with skewed keys are assigned to salt buckets
    on each side, and each combination of a left and a right bucket (a tile) is joined separately.
    """
    tile_count = F.sum(F.col("_left_part") * F.col("_right_part"))
    salt_factors, metrics = materialize_with_metrics(
        _compute_salt_factors(rows, table, key), tiles=tile_count
    )
    if not metrics["tiles"]:
        return lookup_join(rows, table, key, how)
    salted_keys = [key, "_left_part", "_right_part"]

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        # Only a random salt can split identical rows, and it must be materialized to be safe under task retries.
        salted = materialize(
            lookup_join(df, salt_factors, key, "inner").withColumn(
                salt_col, F.floor(F.rand(0) * F.col(salt_col))
            )
        )
        replicated = salted.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1))
        )
        return replicated.repartition(
            min(metrics["tiles"], _MAX_PARTITIONS), *salted_keys
        )

    skewed = add_salt(rows, "_left_part", "_right_part").join(
        add_salt(table, "_right_part", "_left_part"), salted_keys
    )
    non_skewed = lookup_join(
        lookup_join(rows, salt_factors, key, "left_anti"),
        lookup_join(table, salt_factors, key, "left_anti"),
        key,
        how,
    )
    return non_skewed.unionByName(skewed.select(non_skewed.columns))


def semi_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` exists in ``other``, deduplicating its keys before the shuffle.

    If ``other`` is materialized and small enough to broadcast, ``rows`` is only scanned and never shuffled.
    """
    return lookup_join(rows, other.select(key).distinct(), key, "left_semi")


def deduplicate_with_counts(rows: DataFrame, name: str) -> DataFrame:
    """Deduplicate ``rows``, storing each row's occurrence count in the column ``name``.

    Reports that count row combinations across two tables can multiply these counts instead of generating
    the combinations, which grow quadratically when a key is duplicated on both sides.
    """
    value_cols = [column for column in rows.columns if column != "copies"]
    return rows.groupBy(*value_cols).agg(weighted_count(rows).alias(name))


def get_row_weight(rows: DataFrame) -> Column:
    """Return each row's weight: the ``copies`` column if present, otherwise 1."""
    return F.col("copies") if "copies" in rows.columns else F.lit(1)


def weighted_count(rows: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate that counts ``rows`` by their weight, optionally filtered by ``condition``."""
    weight = (
        get_row_weight(rows)
        if condition is None
        else F.when(condition, get_row_weight(rows))
    )
    return (
        F.coalesce(F.sum(weight), F.lit(0))
        if "copies" in rows.columns
        else F.count(weight)
    )
