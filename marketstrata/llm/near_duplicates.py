"""Near-duplicate detection by an exact Jaccard self-join on word shingles, using parity sketches.

1. Compute each text's shingle count, fingerprint and folded sketch. Identical sets form one equivalence class.
2. Generate candidate pairs with the pigeonhole join, which matches equal sketch parts within a size band.
3. Prune candidates by the Hamming distance between their sketches, and verify the rest against their shingle sets.
4. Match documents bit by bit if hot keys leave them too few parts for step 2 to guarantee recall (see ``crowds``).

Nothing is sampled or capped. Shingles are compared by 64-bit hashes and whole sets by 128-bit fingerprints.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.llm.arrays import to_list_array, to_struct_array, mix64, row_sums
from marketstrata.llm.corpus import deduplicate_by_id, read_documents, filter_by_ids
from marketstrata.llm.crowds import (
    SHORT_SKETCH_WORDS,
    build_bit_buckets,
    may_be_similar,
    find_pivot_pairs,
    find_unconnected_candidates,
)
from marketstrata.llm.pigeonhole import match_parts
from marketstrata.llm.sketches import (
    fold_sketches,
    build_shingle_sets,
    partition_sketches,
)
from marketstrata.llm.tasks import apply_text_udf
from marketstrata.operators.components import connected_components
from marketstrata.operators.joins import lookup_join
from marketstrata.operators.ranking import top_n_per_group
from marketstrata.storage.scratch import materialize, materialize_with_metrics

# Number of nearest pairs per document to verify first, which makes verifying most of the rest unnecessary.
_TRIED_FIRST = 4


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity join.

    ``members`` has one row per ``doc_id`` with ``n_shingles``, ``class_id`` (the lowest id with the same shingle set)
    and ``component_id`` (the lowest id in its connected component). ``links`` has pairs of classes ``a < b`` with their
    ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def _build_profiles(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    def compute_profiles(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, width)
        spare_parts = sets.sizes
        for parts in partition_sketches(sets, threshold):
            spare_parts[parts.members] = np.minimum(
                spare_parts[parts.members], parts.spare
            )
        high, low = (
            row_sums(hashes, sets.bounds).view(np.int64)
            for hashes in (sets.hashes, mix64(sets.hashes))
        )
        sketch = to_list_array(*fold_sketches(sets))
        return to_struct_array(
            size=sets.sizes, high=high, low=low, spare_parts=spare_parts, sketch=sketch
        )

    profile_struct = apply_text_udf(
        compute_profiles,
        "size long, high long, low long, spare_parts long, sketch array<long>",
    )
    return documents.select("doc_id", profile_struct.alias("profile")).select(
        "doc_id", "profile.*"
    )


def _assign_equivalence_classes(profiles: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign each document to an equivalence class.

    ``needed`` is the number of non-hot parts that the document is guaranteed to share with any similar document.
    """
    fingerprint_cols = ["size", "high", "low"]
    duplicate_classes = (
        profiles.filter(F.col("size") > 0)
        .groupBy(*fingerprint_cols)
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    hot_part_counts = matches.filter(F.col("a") == F.col("b")).select(
        F.col("a").alias("doc_id"), "parts"
    )
    joined = lookup_join(
        lookup_join(profiles, duplicate_classes, fingerprint_cols),
        hot_part_counts,
        "doc_id",
    )
    min_shared_parts = (F.col("spare_parts") + 1 - F.coalesce("parts", F.lit(0))).alias(
        "needed"
    )
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    return joined.select(
        "doc_id", F.col("size").alias("n_shingles"), class_id, min_shared_parts
    )


def _with_pair_values(
    pairs: DataFrame, table: DataFrame, value: Column | str
) -> DataFrame:
    """Look up ``value`` in ``table`` for both documents of each pair, and add it as ``of_a`` and ``of_b``."""
    for side in "ab":
        pairs = lookup_join(
            pairs, table.select("doc_id", value).toDF(side, f"of_{side}"), side, "inner"
        )
    return pairs


def _find_pigeonhole_candidates(matches: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the pairs of classes that share enough parts to be candidates."""
    class_ids = F.col("of_a.class_id"), F.col("of_b.class_id")
    return (
        _with_pair_values(
            matches.filter(F.col("a") != F.col("b")),
            classes,
            F.struct("class_id", "needed"),
        )
        .filter(
            (class_ids[0] != class_ids[1])
            & (F.col("parts") >= F.greatest("of_a.needed", "of_b.needed"))
        )
        .select(F.least(*class_ids).alias("a"), F.greatest(*class_ids).alias("b"))
        .distinct()
    )


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))


def hamming_distance(one: Column, other: Column) -> Column:
    """Count the bits that differ between two folded sketches, after folding the wider one to the narrower size."""
    n_words = F.least(F.size(one), F.size(other))

    def fold_word(sketch: Column, word_index: Column) -> Column:
        positions = F.sequence(word_index, F.size(sketch) - 1, n_words)
        folded = F.aggregate(
            positions,
            F.lit(0).cast("long"),
            lambda acc, position: acc.bitwiseXOR(sketch[position]),
        )
        return F.when(F.size(sketch) == n_words, sketch[word_index]).otherwise(folded)

    def add_word_distance(distance: Column, word_index: Column) -> Column:
        return distance + F.bit_count(
            fold_word(one, word_index).bitwiseXOR(fold_word(other, word_index))
        )

    return F.aggregate(F.sequence(F.lit(0), n_words - 1), F.lit(0), add_word_distance)


def _filter_by_sketch_distance(
    pairs: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    sizes = F.col("of_a.size"), F.col("of_b.size")
    min_distance = F.greatest(
        F.abs(sizes[0] - sizes[1]),
        hamming_distance(F.col("of_a.sketch"), F.col("of_b.sketch")),
    )
    is_candidate = may_be_similar(min_distance, sizes[0] + sizes[1], threshold)
    return (
        _with_pair_values(pairs, profiles, F.struct("size", "sketch"))
        .filter(is_candidate)
        .select("a", "b")
    )


def _build_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, width)
        short_sketches = to_list_array(*fold_sketches(sets, SHORT_SKETCH_WORDS))
        return to_struct_array(
            shingles=to_list_array(sets.hashes.view(np.int64), sets.bounds),
            short_sketch=short_sketches,
        )

    shingle_struct = apply_text_udf(
        compute_shingles, "shingles array<long>, short_sketch array<long>"
    )
    return documents.select("doc_id", shingle_struct.alias("set")).select(
        "doc_id", "set.*"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    intersection_size = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    with_sets = _with_pair_values(pairs, shingle_sets, "shingles")
    overlaps = materialize(
        with_sets.select(
            "a", "b", intersection_size.alias("shared"), total_size.alias("total")
        )
    )
    union_size = F.col("total") - F.col("shared")
    similar_pairs = overlaps.filter(
        F.col("shared") * threshold.denominator >= union_size * threshold.numerator
    )
    return similar_pairs.select(
        "a", "b", (F.col("shared") / union_size).alias("jaccard")
    )


def _find_components(materialized_links: DataFrame) -> DataFrame:
    components = connected_components(materialized_links.select("a", "b"), stored=True)
    return components.select(F.col("node").alias("doc_id"), "component")


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the pairs that span two components, with the component ids as ``of_a`` and ``of_b``."""
    for side in "ab":
        component_col = f"of_{side}"
        pairs = lookup_join(
            pairs, components.toDF(side, component_col), side
        ).withColumn(component_col, F.coalesce(component_col, side))
    return pairs.filter(F.col("of_a") != F.col("of_b"))


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components joined by ``links``. Only the small graph of affected components is recomputed."""
    merges = _find_components(
        materialize(
            _filter_cross_component_pairs(links, components)
            .select("of_a", "of_b")
            .toDF("a", "b")
        )
    )
    joined = lookup_join(components, merges.toDF("component", "merged"), "component")
    relabelled = joined.select(
        "doc_id", F.coalesce("merged", "component").alias("component")
    )
    return materialize(relabelled.union(merges).distinct())


def _select_nearest_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs that rank among the ``_TRIED_FIRST`` nearest for either of their documents."""
    pairs_by_document = pairs.withColumn("doc_id", F.explode(F.array("a", "b")))
    return top_n_per_group(
        pairs_by_document, ["doc_id"], ["distance", F.xxhash64("a", "b")], _TRIED_FIRST
    )


def jaccard_join(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    max_doc_freq: int = 8,
    all_links: bool = False,
) -> SimilarityJoinResult:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    The connected components are exact. To process large groups of near duplicates in linear time, a link within such a
    group is returned only if it is needed for connectivity or found at no extra cost; set ``all_links`` to return every
    link. A sketch part that occurs in more than ``max_doc_freq`` documents is treated as a hot key. This limit affects
    performance but not the components.

    Text is split on ASCII whitespace, with A to Z lowercased. A text of fewer than ``width`` words is one shingle; a
    null or blank text has no shingles and is never linked. The threshold is inclusive. Rows with a null id are
    excluded, and rows that share an id are deduplicated by keeping the one with the greatest text.
    """
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_jaccard <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    documents = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), "text")
    )
    profiles, metrics = materialize_with_metrics(
        _build_profiles(documents, width, min_jaccard), shingles=F.sum("size")
    )
    matches = materialize(
        match_parts(
            documents, metrics["shingles"] or 0, width, min_jaccard, max_doc_freq
        )
    )
    classes = materialize(_assign_equivalence_classes(profiles, matches))
    candidates = materialize(
        _filter_by_sketch_distance(
            _find_pigeonhole_candidates(matches, classes), profiles, min_jaccard
        )
    )

    fallback_ids = classes.filter(F.col("needed") <= 0).select(
        F.col("class_id").alias("doc_id")
    )
    shingle_sets = materialize(
        _build_shingle_sets(
            filter_by_ids(documents, _explode_pair_ids(candidates).union(fallback_ids)),
            width,
        )
    )
    buckets = materialize(
        build_bit_buckets(filter_by_ids(shingle_sets, fallback_ids), min_jaccard)
    )

    selected_pairs = materialize(candidates.union(find_pivot_pairs(buckets)).distinct())
    links = _verify_pairs(selected_pairs, shingle_sets, min_jaccard)
    components = materialize(_find_components(links))

    def get_pruning_components() -> DataFrame:
        return components.limit(0) if all_links else components

    pending_pairs = find_unconnected_candidates(
        buckets, get_pruning_components(), shingle_sets, min_jaccard
    )
    for is_last_pass in (False, True):
        pending_pairs = _filter_cross_component_pairs(
            pending_pairs.join(selected_pairs, ["a", "b"], "left_anti"),
            get_pruning_components(),
        )
        pending_pairs = materialize(pending_pairs.select("a", "b", "distance"))
        if pending_pairs.isEmpty():
            break
        selected_pairs = (
            (pending_pairs if is_last_pass else _select_nearest_pairs(pending_pairs))
            .select("a", "b")
            .distinct()
        )
        filtered_pairs = materialize(
            _filter_by_sketch_distance(selected_pairs, profiles, min_jaccard)
        )
        new_links = _verify_pairs(
            filtered_pairs,
            filter_by_ids(shingle_sets, _explode_pair_ids(filtered_pairs)),
            min_jaccard,
        )
        if not new_links.isEmpty():
            links, components = links.union(new_links), _merge_components(
                components, new_links
            )

    members = lookup_join(classes, components.toDF("class_id", "component"), "class_id")
    component_id = F.coalesce("component", "class_id").alias("component_id")
    return SimilarityJoinResult(
        members.select("doc_id", "n_shingles", component_id, "class_id"), links
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return the lowest-id row of each near-duplicate group and all rows with a null id, unchanged."""
    members = jaccard_join(documents, width, threshold).members
    duplicate_ids = materialize(
        members.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return filter_by_ids(deduplicate_by_id(documents), duplicate_ids, keep=False).union(
        documents.filter(F.col("doc_id").isNull())
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and its exact-duplicate and near-duplicate group ids."""
    return jaccard_join(read_documents(spark, data_dir)).members
