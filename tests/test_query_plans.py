"""Check scans and shuffles in the main query plans, where regressions only become noticeable at cluster scale."""

import re

import pytest

from marketstrata.incremental.loads import get_raw_layer_as_of
from marketstrata.models import staging
from marketstrata.models.access import CORE_TABLES, open_models
from marketstrata.quality import profiling, quarantine, validation
from marketstrata.quality.core_tests import CORE_RULES
from marketstrata.quality.rules import evaluate
from marketstrata.session import temporary_settings
from marketstrata.sources.declarations import GEOLOCATION, ORDERS, SOURCES
from marketstrata.storage.scratch import materialize


@pytest.fixture
def models(spark, odd_dir):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield open_models(spark, odd_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return sorted(
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )


def count_operators(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_satisfaction_view_prunes_unused_columns(models, plan_of):
    assert get_scanned_columns(plan_of(models.bi_delivery_satisfaction())) == [
        ["customer_id"],
        [
            "order_id",
            "customer_id",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ],
        ["order_id", "review_score"],
    ]


def test_fct_orders_scans_each_table_once_with_two_joins_and_no_forced_broadcast(
    models, plan_of
):
    plan = plan_of(models.fct_orders())
    assert [
        count_operators(plan, operator)
        for operator in ("Scan", "SortMergeJoin", "BroadcastExchange")
    ] == [5, 2, 0]


def test_staging_shuffles_only_preaggregated_geolocation(models, plan_of):
    for source in SOURCES:
        plan = plan_of(models.staged(source))
        assert count_operators(plan, "Scan") == 1
        assert (
            "partial_count" in plan
            if source is GEOLOCATION
            else count_operators(plan, "Exchange") == 0
        )


def test_country_filter_does_not_reparse_coordinates(models, plan_of):
    raw_df = models.raw(GEOLOCATION)
    assert plan_of(staging.points_in_country(raw_df)).count("RLIKE") == plan_of(
        staging.clean_and_cast_geolocation(raw_df)
    ).count("RLIKE")


def test_as_of_filter_is_pushed_down_to_parquet_scan(models, plan_of):
    assert re.search(
        r"PushedFilters: .*LessThan\(_loaded_at",
        plan_of(get_raw_layer_as_of(models.raw, 1)(ORDERS)),
    )


def test_column_profiles_scan_each_table_once(spark, odd_dir, plan_of):
    assert (
        count_operators(plan_of(profiling.profile_completeness(spark, odd_dir)), "Scan")
        == 9
    )
    assert (
        count_operators(plan_of(validation.validate_cast_loss(spark, odd_dir)), "Scan")
        == 8
    )


def test_data_tests_count_single_column_keys_in_one_scan_per_table(models, plan_of):
    tables = {name: materialize(models.named(name)) for name in CORE_TABLES}
    assert get_scanned_columns(plan_of(evaluate(tables, CORE_RULES))) == [
        ["customer_id"],
        ["order_id", "customer_id"],
        ["order_id", "order_item_id"],
        ["order_id", "product_id", "seller_id"],
        ["order_item_id"],
        ["order_value"],
        ["product_id"],
        ["seller_id"],
    ]


@pytest.mark.parametrize(
    ("broadcast_limit", "shuffles", "broadcasts"), [("1m", 0, 1), ("1", 2, 0)]
)
def test_quarantine_shuffles_only_when_conflicting_keys_exceed_broadcast_threshold(
    spark, models, plan_of, broadcast_limit, shuffles, broadcasts
):
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        plan = plan_of(
            quarantine.classify_rows(
                "dim_customers", models.dim_customers(coordinates=False), {}
            )
        )
    assert (
        count_operators(plan, "Exchange"),
        count_operators(plan, "BroadcastExchange"),
    ) == (shuffles, broadcasts)
