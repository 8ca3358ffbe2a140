"""Tests that compare approximation and optimisation jobs against exact values."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketstrata.analytics import dashboard, geography, logistics
from marketstrata.operators.frames import create_literal_df
from marketstrata.quality import sketches
from tests.support.comparing import expected, to_sorted_rows


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def value_counts(input_dir, table, column):
    return Counter(
        pq.read_table(f"{input_dir}/{table}.parquet")[column].drop_null().to_pylist()
    )


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_key_cardinalities(spark, folder):
    estimates = sketches.approx_key_cardinalities(spark, folder).collect()
    assert len(estimates) == 8
    for table, column, non_null_count, estimate in estimates:
        counts = value_counts(folder, table, column)
        assert non_null_count == counts.total() and is_close_count(
            estimate, len(counts)
        )


def test_heavy_hitters(spark, folder):
    heavy_hitters = sketches.approx_heavy_keys(spark, folder).collect()
    table_by_column = {
        "geolocation_zip_code_prefix": "raw_geolocation",
        "customer_unique_id": "raw_customers",
    }
    for column in (*table_by_column, "seller_id", "product_id"):
        counts = value_counts(
            folder, table_by_column.get(column, "raw_order_items"), column
        )
        total = counts.total()
        reported = {
            row.key_value: row for row in heavy_hitters if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.002 * total
        } <= reported.keys()
        for value, row in reported.items():
            assert (
                row.filled_rows == total
                and abs(row.approx_rows - counts[value])
                <= 0.001 * total
                <= counts[value]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 498 = 1 THEN '' WHEN id % 1101 = 2 THEN 'light'
                  ELSE string(id) END"""
    df = spark.range(0, 600_000, 1, 6).selectExpr(f"{key_expr} AS key")
    heavy_hitters = dict(
        sketches.find_heavy_hitters(df, "key")
        .select("key_value", "approx_rows")
        .collect()
    )
    assert heavy_hitters == {
        "hot": pytest.approx(200_000, abs=600),
        "": pytest.approx(1205, abs=600),
    }


def test_percentiles_are_weighted_by_copies_column(spark):
    copies_expr = "CASE WHEN id < 3000 THEN 40 WHEN id = 20000 THEN 9000 ELSE 1 + id % 2 END AS copies"
    orders_df = spark.range(30_000).selectExpr(
        "'VQ' customer_state", "'delivered' order_status", "id order_value", copies_expr
    )
    values = np.repeat(*np.array(orders_df.select("order_value", "copies").collect()).T)
    _, count, *percentiles = dashboard.estimate_order_value_percentiles(
        orders_df
    ).first()
    assert count == len(values)
    for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
        assert (
            np.mean(values < value) - 0.0015
            <= quantile
            <= np.mean(values <= value) + 0.0015
        )
    assert (
        dashboard.estimate_order_value_percentiles(orders_df.drop("copies"))
        .first()
        .orders
        == 30_000
    )


@pytest.mark.parametrize(
    ("distances", "tariff"),
    [
        ([100.0, 30.0, 700.0, 250.0], (5.0, 2.0, 0.1, 0.0)),
        ([0.1, 0.1, 0.1, 0.1], (None,) * 4),
        ([110.0, 210.0, 310.0, 410.0], (None,) * 4),
    ],
    ids=["exact fit", "constant distance", "distance follows weight"],
)
def test_freight_tariff_is_fitted_only_when_solution_is_unique(
    spark, distances, tariff
):
    order_items = [
        (kg, km, 5 + 2 * kg + 0.1 * km, kg) for kg, km in enumerate(distances, start=1)
    ]
    shipments_df = create_literal_df(
        spark,
        order_items,
        "product_id int, distance_km double, freight_value double, copies long",
    )
    products_df = create_literal_df(
        spark,
        [(kg, 1000 * kg) for kg in range(1, 5)],
        "product_id int, product_weight_g int",
    )
    assert tuple(
        logistics.fit_freight_tariff(shipments_df, products_df).first()
    ) == pytest.approx((10, *tariff), abs=1e-5)


def test_ten_hubs_cost_at_most_one_fifth_of_single_hub(spark, sample_dir):
    query = """SELECT customer_zip_code_prefix, count(*), customer_lat, customer_lng FROM result
               WHERE customer_lat IS NOT NULL GROUP BY ALL"""
    demand = np.array(to_sorted_rows(expected(sample_dir, "dim_customers", query)))
    assignments = np.array(
        to_sorted_rows(geography.delivery_hub_placement(spark, sample_dir))
    )
    assert (assignments[:, :2] == demand[:, :2]).all() and set(
        assignments[:, 2]
    ) == set(range(1, 11))
    weights, points = demand[:, 1], demand[:, 2:]
    single_hub = np.average(points, axis=0, weights=weights)
    cost, single_hub_cost = (
        weights @ ((points - hubs) ** 2).sum(axis=1)
        for hubs in (assignments[:, 3:], single_hub)
    )
    assert cost <= single_hub_cost / 5


def test_zip_prefix_median_minimises_total_distance_within_tolerance(spark, folder):
    query = """SELECT zip_code_prefix, list([lat::DOUBLE, lng::DOUBLE]) FROM result
               WHERE zip_code_prefix IS NOT NULL GROUP BY 1"""
    points_by_prefix = dict(
        to_sorted_rows(expected(folder, "points_in_country", query))
    )
    medians = to_sorted_rows(geography.zip_median_points(spark, folder))
    assert [row[:2] for row in medians] == [
        (prefix, len(points)) for prefix, points in points_by_prefix.items()
    ]
    for prefix, count, *median in medians:
        points = np.array(points_by_prefix[prefix])
        candidates = [points.mean(axis=0), np.median(points, axis=0), *points[:20]]
        cost, *candidate_costs = (
            np.hypot(*(points - centre).T).sum() for centre in [median, *candidates]
        )
        assert cost <= 1.01 * min(candidate_costs) + 1e-6 * count
