"""Tests comparing the generic operators with brute-force results on skewed input."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketstrata.operators import components, geometric_median, joins, pairs
from marketstrata.operators.clustering import weighted_kmeans
from marketstrata.operators.components import connected_components
from marketstrata.operators.frames import aggregate_grouping_sets, create_literal_df
from marketstrata.operators.joins import lookup_join
from marketstrata.operators.nearest import nearest_sites
from marketstrata.operators.quantiles import exact_quantiles
from marketstrata.operators.ranking import add_row_numbers, top_n_per_group
from marketstrata.session import temporary_settings
from tests.support.comparing import assert_same_rows, to_sorted_rows

# Small inputs would otherwise be coalesced into one partition and never exercise the distributed steps.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
LOW_THRESHOLDS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def dice():
    return random.Random(11)


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_splits_skewed_key_when_joined_to_an_aggregate(spark):
    key_col = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 60_000, 1, 8).select(
        key_col, F.md5(F.col("id").cast("string")).alias("text")
    )
    counts_df = df.groupBy("key").count()
    with temporary_settings(spark, LOW_THRESHOLDS_CONF):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, counts_df, "key").agg(F.max("text"), F.sum("count"))
        )
        assert "skew=true" not in get_executed_plan(
            df.join(counts_df, "key", "left").agg(F.max("text"), F.sum("count"))
        )


@pytest.mark.parametrize(("left_copies", "right_copies"), [(1, 20_000), (300, 300)])
def test_many_to_many_join_spreads_hot_key_across_partitions_even_with_identical_rows(
    spark, monkeypatch, left_copies, right_copies
):
    monkeypatch.setattr(joins, "_PAIRS_PER_TILE", left_copies * right_copies // 16)
    left_df = spark.range(-5, left_copies).selectExpr("nullif(least(id, 0), -1) AS key")
    right_df = spark.range(-3, right_copies).selectExpr(
        "nullif(least(id, 0), -1) AS key", "'found' AS text"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = joins.many_to_many_join(left_df, right_df, "key")
        assert_same_rows(joined_df, lookup_join(left_df, right_df, "key"))
        assert (
            max(
                count
                for _, count in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < joined_df.count() / 3
        )
        assert "Union" not in get_executed_plan(
            joins.many_to_many_join(left_df, right_df.where("key < 0"), "key")
        )


def test_many_to_many_join_keeps_duplicates_when_right_side_is_empty(spark):
    left_df = spark.range(2).selectExpr("string(id DIV 2) AS key")
    right_df = create_literal_df(spark, [], "key string, text string")
    assert to_sorted_rows(joins.many_to_many_join(left_df, right_df, "key")) == [
        ("0", None),
        ("0", None),
    ]


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("group", F.col("id") % 2),
        ["group"],
        [F.desc("id")],
        2,
    )
    assert to_sorted_rows(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_grouping_sets_distinguish_null_values_from_ungrouped_columns(spark):
    df = create_literal_df(spark, [("a", 1), (None, 1), (None, 2)], "x string, y int")
    aggregated_df = aggregate_grouping_sets(
        df, {"all": (), "by_x": ("x",), "by_y": ("y",)}, F.count("*")
    )
    assert_same_rows(
        aggregated_df,
        [("all", None, None, 3), ("by_x", "a", None, 1), ("by_x", None, None, 2)]
        + [("by_y", None, 1, 2), ("by_y", None, 2, 1)],
    )


def test_row_numbers_and_running_totals_continue_across_partitions(spark, dice):
    rows = [
        (
            dice.choice(["a", "a", "b", None]),
            dice.choice([0, dice.randint(-50, 50)]),
            key,
        )
        for key in range(500)
    ]
    expected_rows = []
    for group in ("a", "b", None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        running_totals = list(accumulate(row[1] for row in group_rows))
        expected_rows += [
            (*row, i + 1, running_totals[i], running_totals[-1])
            for i, row in enumerate(group_rows)
        ]
    with temporary_settings(spark, MANY_PARTITIONS_CONF):
        df = create_literal_df(spark, rows, "group string, value int, key int")
        result_df = add_row_numbers(
            df, [F.desc("value"), "key"], ["group"], {"total": F.col("value")}
        )
        assert_same_rows(
            result_df.select(*df.columns, "position", "total", "total_overall"),
            expected_rows,
        )


def test_quantiles_are_exact_for_equal_close_and_scattered_values(spark, dice):
    groups = {
        "single": [5],
        "equal": [7] * 100 + [8],
        "close": [10**15 + dice.randrange(10**10) for _ in range(999)],
        None: [
            dice.choice([-1, 0, 1]) * int(10 ** dice.uniform(0, 12))
            for _ in range(1000)
        ],
    }
    quantiles = {
        "low": Fraction(1, 5),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
        "top": Fraction(1),
    }
    df = create_literal_df(
        spark,
        [(name, value) for name in groups for value in groups[name]],
        "name string, value long",
    )
    expected_rows = [
        (
            name,
            len(values),
            sum(values),
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["name"], "value", quantiles), expected_rows)


def test_frequent_pairs_match_brute_force(spark, dice, monkeypatch):
    monkeypatch.setattr(pairs, "_ITEMS_PER_SLICE", 7)
    baskets = [
        dice.sample(range(120), dice.choice([1, 2, 2, 3, 5])) + [0] * (i % 3 == 0)
        for i in range(300)
    ]
    baskets += [
        list(range(150)),
        list(range(60, 100)),
        dice.sample(range(150), 40),
        [500, 501],
        [501, 500, 500],
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    item_counts = Counter(item for basket in baskets for item in set(basket))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] + [(None, 1), (999, None)]

    baskets_df = pairs.build_baskets(
        create_literal_df(spark, rows, "b int, i int"), "b", "i"
    )
    assert pairs.count_baskets(baskets_df) == len(baskets)
    expected_rows = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(pairs.find_frequent_pairs(baskets_df), expected_rows)


def test_large_basket_is_counted_without_generating_all_pairs(spark):
    """Generating all 45 billion pairs of the large basket would not finish."""
    large_basket_df = spark.range(300_000).select(
        F.lit(0).alias("b"), F.col("id").alias("i")
    )
    df = large_basket_df.union(
        create_literal_df(spark, [(1, 5), (1, 6), (2, 7), (2, -1)], "b int, i long")
    )
    assert to_sorted_rows(
        pairs.find_frequent_pairs(pairs.build_baskets(df, "b", "i"))
    ) == [(5, 6, 2, 2, 2)]


@pytest.mark.parametrize("links_for_one_task", [0, 30])
def test_connected_components_of_chain_star_and_cycle(
    spark, monkeypatch, links_for_one_task
):
    monkeypatch.setattr(components, "_LINKS_FOR_ONE_TASK", links_for_one_task)
    chain = [(node, node + 1) for node in range(199)]
    star = [(1500, node) for node in range(1000, 1500)]
    cycles = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (3000, 3000)]
    expected_rows = [
        (node, nodes[0], len(nodes))
        for nodes in (range(200), range(1000, 1501), range(2000, 2003), [3000])
        for node in nodes
    ]
    assert_same_rows(
        connected_components(
            create_literal_df(spark, chain + star + cycles, "a int, b int")
        ),
        expected_rows,
    )


def test_nearest_sites_match_brute_force(spark, dice):
    def sample_points(count, lat, lng, stddev):
        return [
            (dice.gauss(lat, stddev), dice.gauss(lng, stddev)) for _ in range(count)
        ]

    def haversine_km(a, b):
        (lat_a, lng_a), (lat_b, lng_b) = np.radians([a, b])
        sin_half_dlat = math.sin((lat_b - lat_a) / 2)
        sin_half_dlng = math.sin((lng_b - lng_a) / 2)
        return 12742 * math.asin(
            math.sqrt(
                sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlng**2
            )
        )

    sites = [
        (40.0, 11.0),
        (40.0, 9.0),
        (40.0, 11.0),
        *sample_points(200, -23, -46, 0.01),
        *sample_points(60, -10, -55, 8),
    ]
    query_points = [
        (40.0, 10.0),
        sites[9],
        (80.0, -170.0),
        *sample_points(80, -23, -46, 0.02),
        *sample_points(80, -10, -55, 12),
    ]
    expected_rows = []
    for point_id, query_point in enumerate(query_points):
        _, site_id = min(
            (round(haversine_km(query_point, site), 9), index)
            for index, site in enumerate(sites)
        )
        expected_rows.append(
            (point_id, site_id, haversine_km(query_point, sites[site_id]))
        )

    def to_df(points):
        return create_literal_df(
            spark,
            [(key, *point) for key, point in enumerate(points)],
            "id int, a double, b double",
        )

    assert_same_rows(
        nearest_sites(to_df(query_points), to_df(sites), sites_per_leaf=20),
        expected_rows,
    )
    assert nearest_sites(to_df(query_points), to_df([])).isEmpty()


def find_min_total_distance(points):
    """Return the minimum total distance found by a coarse-to-fine grid search from the best input point."""

    def total_distances(candidates):
        return np.abs(candidates[:, None] - points).sum(axis=1)

    best = points[total_distances(points).argmin()]
    offsets = np.linspace(-1, 1, 11)
    for radius in np.abs(points - best).max() * 0.7 ** np.arange(50):
        grid = best + radius * (offsets[:, None] + 1j * offsets).ravel()
        best = grid[total_distances(grid).argmin()]
    return np.abs(points - best).sum()


@pytest.mark.parametrize("first_sectors", [4, 128])
def test_geometric_medians_are_within_one_percent_of_optimal(
    spark, monkeypatch, first_sectors
):
    monkeypatch.setattr(geometric_median, "_FIRST_SECTORS", first_sectors)
    rng = np.random.default_rng(5)

    def sample_points(count, centre, stddev):
        return centre + stddev * (rng.normal(size=count) + 1j * rng.normal(size=count))

    point_sets = [
        [3 + 4j],
        [1 + 1j] * 5,
        [0, 10],
        [0, 0, 0, 30 + 30j],
        [0, 1, 2, 3, 40],
        [0] * 500 + [9j] * 499,
        [0, 1, np.exp(2.09j)],
        [*sample_points(2000, -20 - 40j, 0.01), *sample_points(3, 0, 5)],
        [*sample_points(300, 0, 1e-4), *sample_points(280, 5, 1e-4)],
        *(sample_points(rng.integers(2, 9), 0, 1) ** 3 for _ in range(60)),
    ]
    groups = {
        100 * i - 300: np.array(point_set, complex)
        for i, point_set in enumerate(point_sets)
    }
    rows = [
        (key, point.real, point.imag)
        for key, points in groups.items()
        for point in points
    ]
    medians_df = geometric_median.geometric_medians(
        create_literal_df(spark, rows, "k int, x double, y double"), "k", "x", "y"
    )
    medians = medians_df.collect()
    assert sorted((key, count) for key, count, _, _ in medians) == [
        (key, len(points)) for key, points in groups.items()
    ]
    for key, count, x, y in medians:
        assert (
            np.abs(groups[key] - complex(x, y)).sum()
            <= 1.01 * find_min_total_distance(groups[key]) + 1e-6 * count
        )


@pytest.mark.parametrize("different_points", [1, 3, 5, 40])
def test_kmeans_converges_with_no_empty_clusters(spark, dice, different_points):
    distinct_points = [
        (dice.uniform(0, 1) ** 8 * 30, dice.uniform(0, 0.1))
        for _ in range(different_points)
    ]
    rows = [
        (*point, dice.choice([1, 3, 1000]))
        for point in distinct_points + distinct_points[:1] * 200
    ]
    result = weighted_kmeans(
        create_literal_df(spark, rows, "x double, y double, weight long"), 5, 0.01
    ).toPandas()
    assert len(result) == len(rows)
    assert sorted(set(result.cluster)) == list(range(1, min(5, different_points) + 1))

    points = (result.x + 1j * result.y).to_numpy()
    centres = (result.centre_x + 1j * result.centre_y).to_numpy()
    assert (
        np.abs(points - centres)
        <= np.abs(points[:, None] - centres).min(axis=1) + 1e-12
    ).all()
    for indices in result.groupby("cluster").indices.values():
        assert (
            abs(
                np.average(points[indices], weights=result.weight[indices])
                - centres[indices[0]]
            )
            <= 0.01
        )


def test_median_solver_bounds_batch_size_without_splitting_groups(monkeypatch):
    monkeypatch.setattr(geometric_median, "_CELLS_PER_CALL", 20)
    keys = np.repeat(np.arange(30), [50, *[5] * 29])
    cells = pd.DataFrame(
        {"key": keys, "points": 1}
        | dict.fromkeys(["centre_x", "centre_y", "dx", "dy", "mean_square"], 0.0)
    )
    results = list(
        geometric_median._solve_sorted_batches(
            cells[start : start + 7] for start in range(0, len(cells), 7)
        )
    )
    assert pd.concat(results).points.tolist() == [50, *[5] * 29]
    assert max(medians.points[medians.key > 0].sum() for medians in results) <= 20 + 7
