"""Generate candidate pairs for documents whose sketches consist mostly of high-frequency parts.

These are members of large near-duplicate clusters, and texts dominated by one common passage. Their sketches are split
into single bits, one per shingle, and ordered rarest first for prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008). If
a bit is the first that two documents share, their overlap is limited to that bit and those after it. This gives an
upper bound on the other document's size, stored in ``reach``. Every similar pair therefore appears in some bit's
bucket with each document's size within the other's bound.

Bucket members are first compared with a pivot, the member most likely to match. Most buckets then form one connected
component, so a cluster of n near-duplicates costs O(n). In buckets that still have multiple components, members outside
the largest are compared with the other members by the Hamming distance of short sketches. The comparison runs in
bounded-size tiles that emit only the close pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketstrata.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    slice_by_size,
)
from marketstrata.operators.frames import named
from marketstrata.operators.joins import lookup_join
from marketstrata.storage.scratch import materialize

SHORT_SKETCH_WORDS = 32

_TILE_SIDE = 1024
_PAIRS_PER_BATCH = 1 << 15

_Numbers = TypeVar("_Numbers", Column, np.ndarray)


class _TileSide(NamedTuple):
    """The documents on one side of a batch of tiles, as a ragged array with one row per tile."""

    doc_id: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    earlier_bit: np.ndarray
    component: np.ndarray
    short_sketch: np.ndarray
    bounds: np.ndarray


def may_be_similar(
    distance: _Numbers, total_size: _Numbers, threshold: Fraction
) -> _Numbers:
    """Check if two sets of combined ``total_size`` can differ in ``distance`` shingles and meet the Jaccard threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    return distance * (denominator + numerator) <= total_size * (
        denominator - numerator
    )


def build_bit_buckets(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a prefix index from ``doc_id`` and ``shingles``.

    A document gets one row for each ``bit`` that could be the first it shares with a similar document.
    """
    bits = shingle_sets.select(
        "doc_id",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("bit"),
    )
    shared_bits = (
        bits.groupBy("bit")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "bit")
    suffix_length = F.row_number().over(frequency_window).cast("long")
    numerator, denominator = threshold.as_integer_ratio()
    prefix_cols = {
        "reach": F.floor(suffix_length * (numerator + denominator) / numerator)
        - F.col("size"),
        "earlier_bit": F.coalesce(F.lead("bit").over(frequency_window), "doc_id"),
    }
    return (
        lookup_join(bits, shared_bits, "bit", "inner")
        .select("bit", "doc_id", "size", *named(prefix_cols))
        .filter(F.col("reach") * denominator >= F.col("size") * numerator)
    )


def find_pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Pair bucket members with the pivot, the member with the most size slack, where both size bounds are met."""
    slack = F.col("reach") - F.col("size")
    pivots = buckets.groupBy("bit").agg(
        F.max(F.struct(slack, "doc_id", "size", "reach")).alias("pivot")
    )
    within_size_bounds = (F.col("size") <= F.col("pivot.reach")) & (
        F.col("pivot.size") <= F.col("reach")
    )
    pair_ids = F.col("doc_id"), F.col("pivot.doc_id")
    return (
        lookup_join(buckets, pivots, "bit", "inner")
        .filter(within_size_bounds & (pair_ids[0] != pair_ids[1]))
        .select(F.least(*pair_ids).alias("a"), F.greatest(*pair_ids).alias("b"))
    )


def _find_candidate_members(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Assign the members of multi-component buckets to the left and right sides of the comparison.

    Each member appears on the right, and also on the left (``is_left``) if it can be the smaller document of a pair.
    A pair needs at least one member outside the bucket's largest component. Left members are therefore compared with
    right members of the same ``bit`` that are ``outside`` it, and with the rest only if they are outside it themselves.
    """
    members = lookup_join(buckets, components, "doc_id").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    largest_component = F.max(F.struct("members", "component"))["component"].alias(
        "largest"
    )
    min_size = F.min("smallest").alias("smallest")
    max_size_bound = F.max("widest").alias("widest")
    multi_component_buckets = (
        members.groupBy("bit", "component")
        .agg(
            F.count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("widest"),
        )
        .groupBy("bit")
        .agg(
            F.count("*").alias("components"),
            largest_component,
            min_size,
            max_size_bound,
        )
        .filter(F.col("components") > 1)
    )
    is_outside_largest = F.col("component") != F.col("largest")
    can_be_smaller = F.col("reach") >= F.col("size")

    def make_assignment(is_left: bool, outside: Column | bool) -> Column:
        return F.struct(*named({"is_left": is_left, "outside": outside}))

    assignments = F.array(
        make_assignment(False, is_outside_largest),
        F.when(can_be_smaller, make_assignment(True, True)),
        F.when(can_be_smaller & is_outside_largest, make_assignment(True, False)),
    )
    return (
        lookup_join(members, multi_component_buckets, "bit", "inner")
        .filter(
            (F.col("reach") >= F.col("smallest")) & (F.col("size") <= F.col("widest"))
        )
        .select(*members.columns, F.inline(F.array_compact(assignments)))
    )


def _build_tiles(candidates: DataFrame, sketches: DataFrame) -> DataFrame:
    """Build one tile for each combination of a ``left`` block and a ``right`` block within a comparison group."""
    group_cols = ["bit", "outside"]
    is_left = F.col("is_left")
    block_counts = {
        "rows": F.ceil(F.count_if(is_left) / _TILE_SIDE),
        "columns": F.ceil(F.count_if(~is_left) / _TILE_SIDE),
    }
    grid_sizes = (
        candidates.groupBy(*group_cols)
        .agg(*named(block_counts))
        .filter(F.least("rows", "columns") > 0)
    )
    block_index = F.pmod(
        F.xxhash64("doc_id"), F.when(is_left, F.col("rows")).otherwise(F.col("columns"))
    )
    opposite_blocks = F.sequence(
        F.lit(0), F.when(is_left, F.col("columns")).otherwise(F.col("rows")) - 1
    )
    tile_key = F.when(is_left, F.array(block_index, "other")).otherwise(
        F.array("other", block_index)
    )
    member = F.struct(*_TileSide._fields[:-1])
    return (
        lookup_join(
            lookup_join(candidates, grid_sizes, group_cols, "inner"),
            sketches,
            "doc_id",
            "inner",
        )
        .withColumn("other", F.explode(opposite_blocks))
        .groupBy(*group_cols, tile_key)
        .agg(
            F.collect_list(F.when(is_left, member)).alias("left"),
            F.collect_list(F.when(~is_left, member)).alias("right"),
        )
        .select("left", "right")
    )


def _unpack_tile_side(member_lists: pa.ListArray) -> _TileSide:
    *scalar_cols, sketches = member_lists.flatten().flatten()
    sketch_matrix = (
        sketches.flatten().to_numpy().view(np.uint64).reshape(-1, SHORT_SKETCH_WORDS)
    )
    return _TileSide(
        *(column.to_numpy() for column in scalar_cols),
        sketch_matrix,
        lengths_to_offsets(member_lists.value_lengths().to_numpy()),
    )


def _iter_close_pairs(
    left: _TileSide, right: _TileSide, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    tile_indices = offsets_to_row_indices(left.bounds)
    starts = right.bounds[tile_indices]
    counts = np.diff(right.bounds)[tile_indices]
    for chunk in slice_by_size(counts, _PAIRS_PER_BATCH):
        left_idx = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        right_idx = concat_ranges(starts[chunk], counts[chunk])
        # Skip pairs with the same preceding bit; they are handled in that bit's bucket.
        is_new_pair = left.earlier_bit[left_idx] != right.earlier_bit[right_idx]
        left_idx = left_idx[is_new_pair]
        right_idx = right_idx[is_new_pair]
        is_smaller = left.size[left_idx] < right.size[right_idx] + (
            left.doc_id[left_idx] < right.doc_id[right_idx]
        )
        is_candidate = (
            is_smaller
            & (right.size[right_idx] <= left.reach[left_idx])
            & (left.component[left_idx] != right.component[right_idx])
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        distances = np.bitwise_count(
            left.short_sketch[left_idx] ^ right.short_sketch[right_idx]
        ).sum(axis=1, dtype=np.int64)
        is_close = may_be_similar(
            distances, left.size[left_idx] + right.size[right_idx], threshold
        )
        if is_close.any():
            a, b = np.sort(
                [left.doc_id[left_idx[is_close]], right.doc_id[right_idx[is_close]]],
                axis=0,
            )
            yield pa.record_batch({"a": a, "b": b, "distance": distances[is_close]})


def find_unconnected_candidates(
    buckets: DataFrame, components: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs ``a < b`` from different components, with the Hamming ``distance`` of their sketches.

    ``components`` has ``doc_id`` and ``component``, and ``sketches`` has ``doc_id`` and ``short_sketch``.
    """

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_close_pairs(
                _unpack_tile_side(batch["left"]),
                _unpack_tile_side(batch["right"]),
                threshold,
            )

    tiles = _build_tiles(
        materialize(_find_candidate_members(buckets, components)), sketches
    )
    return tiles.mapInArrow(compare_tiles, "a long, b long, distance long").distinct()
