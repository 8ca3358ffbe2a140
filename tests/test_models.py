"""Tests for error-prone modelling logic, each using a few rows."""

from datetime import datetime
from decimal import Decimal

import pytest

from marketstrata.analytics.dashboard import compute_kpis
from marketstrata.models.access import Models
from marketstrata.sources.declarations import GEOLOCATION, SOURCES
from tests.support.comparing import assert_same_rows, to_sorted_rows
from tests.support.inputs import make_input_df


@pytest.fixture
def models(spark):
    """Return a factory that builds Models from tuples holding the leading columns of each named source."""

    def build_models(**tables):
        rows = {
            source: [
                dict(zip(source.columns, row)) for row in tables.get(source.name, [])
            ]
            for source in SOURCES
        }
        return Models(
            lambda source: make_input_df(spark, source.raw_table, rows[source])
        )

    return build_models


def order(
    order_id, delivered_at=None, estimated_at=None, customer="c1", status="delivered"
):
    return (
        order_id,
        customer,
        status,
        "2018-01-31 23:59:00",
        None,
        None,
        delivered_at,
        estimated_at,
    )


def test_late_delivery_flag_is_nullable_and_compares_timestamps(models):
    orders = [
        order("early", "2018-02-01 00:01:00", "2018-02-10"),
        order("same day", "2018-02-10 09:00:00", "2018-02-10"),
        order("on the dot", "2018-02-10", "2018-02-10"),
        order("no estimate", "2018-01-30"),
        order("under way", None, "2018-02-10"),
    ]
    assert_same_rows(
        models(orders=orders)
        .fct_orders()
        .select("order_id", "is_late_delivery", "delivery_days"),
        [
            ("early", 0, 1),
            ("same day", 1, 10),
            ("on the dot", 0, 10),
            ("no estimate", 0, -1),
            ("under way", None, None),
        ],
    )


def test_joining_items_payments_and_reviews_does_not_fan_out(models):
    orders_df = models(
        orders=[order("o1"), order("bare")],
        order_items=[
            ("o1", "1", "p", "s", None, "10", "1"),
            ("o1", "2", "p", "s", None, "20", "n/d"),
            ("o1", None),
        ],
        order_payments=[
            ("o1", "1", "boleto", "1", "5"),
            ("o1", "2", "voucher", "1", "6.005"),
        ],
        order_reviews=[("r", "o1", "5"), ("r", "o1", "2"), ("r", "o1", "n/d")],
    ).fct_orders()
    assert to_sorted_rows(orders_df.select("order_id", *orders_df.columns[9:16])) == [
        ("bare", 0, 0, 0, 0, 0, 0, None),
        ("o1", 30, 1, 11, 2, Decimal("11.01"), 2, 3.5),
    ]


def test_null_keys_never_match_and_duplicate_customers_fan_out_orders(models):
    sample_models = models(
        orders=[order("o1"), order(None, customer=None)],
        customers=[
            ("c1", "u1", None, "a", "VQ"),
            ("c1", "u2", None, "b", "TZ"),
            (None, "u3", None, "c", "ZN"),
        ],
        order_items=[(None, "1", "p", "s", None, "10", "1")],
    )
    orders_df = sample_models.fct_orders().select(
        "order_id", "customer_unique_id", "order_value"
    )
    assert to_sorted_rows(orders_df) == [
        ("o1", "u1", 0),
        ("o1", "u2", 0),
        (None, None, 0),
    ]
    assert to_sorted_rows(sample_models.bi_reviews_by_state()) == [
        ("TZ", 2, None),
        ("VQ", 2, None),
        (None, 1, None),
    ]


def test_zip_prefix_uses_mean_of_in_country_points_and_most_frequent_names(models):
    points = [
        ("01873", "-10", "-50", "b", "VQ"),
        ("1873", "-20", "-40", " a", None),
        ("1873", "-33.7500004", "-30", None, None),
        ("1873", "-33.7500005", "-40", "b", "TZ"),
        ("1873", "n/d", "-40", "b", "TZ"),
        ("s/n", "0", "-60", None, ""),
    ]
    sample_models = models(
        geolocation=points,
        customers=[("c1", "u1", "001873"), ("c2", "u2", "s/n"), ("c3", "u3", "5")],
    )
    centroid = (-63.75 / 3, -40.0)
    assert_same_rows(
        sample_models.staged(GEOLOCATION),
        [(1873, *centroid, "a", "VQ"), (None, 0.0, -60.0, None, "")],
    )
    locations_df = sample_models.dim_customers().select(
        "customer_id", "customer_lat", "customer_lng"
    )
    assert_same_rows(
        locations_df, [("c1", *centroid), ("c2", None, None), ("c3", None, None)]
    )


def test_untranslated_category_defaults_to_unknown(models):
    translations = [
        ("redes ", "nets"),
        ("redes", " hammocks"),
        ("bancos", None),
        (None, "x"),
        ("cestos", " "),
    ]
    products_df = models(
        products=[
            ("p1", " redes"),
            ("p2", "bancos"),
            ("p3", "Redes"),
            ("p4", None),
            ("p5", "cestos"),
        ],
        category_translation=translations,
    ).dim_products()
    assert to_sorted_rows(
        products_df.select("product_id", "product_category_name_english")
    ) == [
        ("p1", "hammocks"),
        ("p1", "nets"),
        ("p2", "unknown"),
        ("p3", "unknown"),
        ("p4", "unknown"),
        ("p5", ""),
    ]


def test_kpis_count_eligible_orders_and_weight_orders_equally(models):
    bi_orders_df = models(
        orders=[
            order("o1", "2018-03-01", "2018-02-10"),
            order("o2"),
            order("o3", "2018-02-01", status="canceled"),
        ],
        order_items=[
            ("o1", "1", "p", "s", None, "9", "1"),
            ("o3", "1", "p", "s", None, "500", "1"),
        ],
        order_reviews=[
            ("r", "o1", "1"),
            ("r", "o1", "1"),
            ("r", "o1", "1"),
            ("r", "o3", "5"),
        ],
    ).bi_orders()
    assert to_sorted_rows(compute_kpis(bi_orders_df, "purchase_month")) == [
        (datetime(2018, 1, 1), 3, 2, 10, 5.0, 0.5, 3.0)
    ]
