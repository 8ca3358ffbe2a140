"""Test the parity-sketch join against a brute-force all-pairs comparison."""

import random
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketstrata.llm import crowds, near_duplicates, pigeonhole
from marketstrata.llm.arrays import to_list_array
from marketstrata.llm.sketches import fold_sketches, build_shingle_sets
from marketstrata.operators.frames import create_literal_df
from tests.llm.support import make_documents_df, enumerate_texts, generate_text
from tests.support.comparing import assert_same_rows, expected, to_sorted_rows


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"new{rng.randrange(10**9)}"
        ] * rng.randrange(2)
    return " ".join(words)


def mixed_texts():
    """Generate near-threshold clusters of varying size, chains, a shared passage, duplicates and very short texts."""
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    for cluster_id, length in enumerate([6, 9, 14, 20, 33, 45, 66, 90, 130, 260]):
        texts += [
            apply_random_edits(
                generate_text(cluster_id, length), seed, 1 + seed % (1 + length // 15)
            )
            for seed in range(3 + 2 * cluster_id)
        ]
    chain_words = generate_text(50, 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)]
    texts += [
        f"{generate_text(100 + prefix_len, prefix_len)} {generate_text(51, 60)}"
        for prefix_len in range(1, 40)
    ]
    return texts + texts[20:40] + [generate_text(52, 30)] * 30


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def brute_force_near_duplicates(texts, width, threshold):
    shingle_sets = [shingles(text, width) for text in texts]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    components, links = list(class_ids), []
    for a, b in combinations(
        sorted(doc_id for doc_id in set(class_ids) if shingle_sets[doc_id]), 2
    ):
        if (
            jaccard := Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            )
        ) >= Fraction(str(threshold)):
            links.append((a, b, float(jaccard)))
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return (
        list(
            zip(range(len(shingle_sets)), map(len, shingle_sets), components, class_ids)
        ),
        links,
    )


def test_hamming_distance_never_exceeds_symmetric_difference(spark):
    texts = mixed_texts()[::3]
    sketches = to_list_array(
        *fold_sketches(build_shingle_sets(pa.array([text or "" for text in texts]), 5))
    ).to_pylist()
    shingle_sets = [shingles(text, 5) for text in texts]
    rows = [
        (sketches[a], sketches[b], len(shingle_sets[a] ^ shingle_sets[b]))
        for a, b in combinations(range(len(texts)), 2)
    ]
    pairs = create_literal_df(
        spark, rows, "one array<long>, other array<long>, differences int"
    )
    distances = pairs.select(
        near_duplicates.hamming_distance(F.col("one"), F.col("other")), "differences"
    ).collect()
    assert all(distance <= differences for distance, differences in distances)
    assert sum(row[0] for row in distances) > 0.3 * sum(row[1] for row in distances)


def centreless_family():
    """Generate variants of an omitted base text. Each replaces three random words, so few pairs are similar."""
    words = generate_text(0, 150).split()
    rng = random.Random(0)
    edit_positions = [rng.sample(range(4, 146), 3) for _ in range(400)]
    return [
        " ".join(
            str(rng.random()) if i in positions else word
            for i, word in enumerate(words)
        )
        for positions in edit_positions
    ]


def large_group():
    original = generate_text(0, 150)
    return [original, *(apply_random_edits(original, seed, 1) for seed in range(3000))]


# Each case is (text generator, shingle width, threshold, max documents sharing a part, whether to return all links).
CASES = {
    "as usual": (mixed_texts, 5, 0.75, 8, False),
    "no part crowded": (mixed_texts, 5, 0.75, 1000, True),
    "every part crowded": (mixed_texts, 5, 0.75, 1, True),
    "loose": (mixed_texts, 2, 0.5, 3, False),
    "strict": (mixed_texts, 3, 0.9, 8, True),
    "no centre": (centreless_family, 5, 0.75, 8, False),
}


@pytest.fixture(scope="module")
def joins(spark):
    """Compute members and links for all cases concurrently, since a single case leaves most cores idle."""

    def run_join(make_texts, *options):
        result = near_duplicates.jaccard_join(
            make_documents_df(spark, enumerate_texts(make_texts())), *options
        )
        return to_sorted_rows(result.members), to_sorted_rows(result.links)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor() as pool:
        patch.setattr(pigeonhole, "_SHINGLES_PER_SLOT", 200)
        patch.setattr(crowds, "_TILE_SIDE", 40)
        patch.setattr(near_duplicates, "_TRIED_FIRST", 1)
        return {
            name: pool.submit(run_join, *case)
            for name, case in {**CASES, "large group": [large_group]}.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_jaccard_join_matches_brute_force(joins, name):
    make_texts, width, threshold, _, all_links = CASES[name]
    expected_members, expected_links = brute_force_near_duplicates(
        make_texts(), width, threshold
    )
    actual_members, actual_links = joins[name].result()
    assert actual_members == expected_members
    assert (
        actual_links == expected_links
        if all_links
        else set(actual_links) < set(expected_links)
    )


def test_large_near_duplicate_group_needs_few_comparisons(joins):
    members, links = joins["large group"].result()
    assert [component for _, _, component, _ in members] == [0] * 3001 and len(
        links
    ) < 10 * len(members)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    threshold_rows = [(2, "a b c d e f g"), (1, "a b c d e f g h")]
    duplicate_rows = [(3, "twice")] * 2
    null_id_rows = [(None, "twice")] * 2
    blank_rows = [(4, None), (5, "")]
    deduplicated = near_duplicates.drop_near_duplicates(
        make_documents_df(
            spark, threshold_rows + duplicate_rows + null_id_rows + blank_rows
        )
    )
    assert to_sorted_rows(deduplicated.select("doc_id", "text")) == [
        threshold_rows[1],
        duplicate_rows[0],
        *blank_rows,
        *null_id_rows,
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicates.near_duplicate_groups(spark, sample_dir),
        expected(sample_dir, "near_duplicate_groups"),
    )
