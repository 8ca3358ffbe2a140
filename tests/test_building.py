"""Tests for warehouse model builds and the end-to-end pipeline from files to dashboard."""

import pytest

from marketstrata.analytics.dashboard import kpi_by_month, kpi_drilldown, kpi_headline
from marketstrata.models.bi import COUNTED_ORDERS
from marketstrata.models.glossary import GLOSSARY
from marketstrata.operators.frames import create_literal_df
from marketstrata.plans import build, graph, single_models
from marketstrata.quality import core_tests
from marketstrata.storage.warehouse import AUDIT, BI, CORE, STAGING, Warehouse
from tests.support.comparing import assert_same_rows, expected, to_sorted_rows
from tests.support.failures import stopping_at


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    """Return a warehouse whose build was resumed after failing just before publishing ``fct_orders``."""
    warehouse = Warehouse.trial(spark)
    with stopping_at("fct_orders"):
        build.build(warehouse, odd_dir)
    assert (
        warehouse.table(CORE, "dim_customers").exists()
        and not warehouse.table(CORE, "fct_orders").exists()
    )
    build.build(warehouse, odd_dir, resume=True)
    return warehouse


def test_resumed_build_writes_only_missing_tables(built):
    assert [len(table.published_parts()) for table in built.stored_tables(CORE)] == [
        1
    ] * 5


def test_rebuild_overwrites_existing_tables(odd_dir, empty_dir, warehouse):
    build.build(warehouse, empty_dir, ["fct_order_items"], resume=True)
    build.build(warehouse, odd_dir, ["fct_order_items"])
    assert_same_rows(
        warehouse.read(CORE, "fct_order_items"), expected(odd_dir, "fct_order_items")
    )


def test_star_schema_column_comments_match_glossary(spark, built):
    tables = [built.catalog_name(CORE, name) for name in graph.list_layer_models(CORE)]
    comments = {
        row.col_name: row.comment
        for table in tables
        for row in spark.sql(f"DESCRIBE {table}").collect()
    }
    assert comments == GLOSSARY


def test_views_are_not_materialized_and_bi_reads_only_core_tables(built):
    assert built.stored_tables(STAGING) == built.stored_tables(BI) == []
    for name in graph.list_layer_models(BI):
        assert {path.split("/")[-4] for path in built.read(BI, name).inputFiles()} == {
            CORE
        }


def test_build_records_lineage(built):
    lineage_df = built.read(AUDIT, build.LINEAGE_TABLE)
    assert lineage_df.select("model").distinct().count() == 17
    assert to_sorted_rows(
        lineage_df.filter("model IN ('dim_sellers', 'stg_sellers')").select(
            "model", "reads"
        )
    ) == [
        ("dim_sellers", "stg_geolocation"),
        ("dim_sellers", "stg_sellers"),
        ("stg_sellers", "raw_sellers"),
    ]


@pytest.mark.parametrize("job", [kpi_headline, kpi_by_month, kpi_drilldown])
def test_dashboard_reads_from_bi_layer(spark, built, warehouse, job):
    late_orders_sql = f"SELECT * FROM {built.catalog_name(BI, COUNTED_ORDERS)} WHERE is_late_delivery = 1"
    warehouse.publish_view(BI, COUNTED_ORDERS, late_orders_sql)
    assert set(
        to_sorted_rows(job(spark, built.root, warehouse).select("late_rate"))
    ) == {(1.0,)}


def test_bi_view_reads_materialized_core_tables_without_explicit_warehouse(
    spark, odd_dir
):
    view_df = single_models.bi_reviews_by_state(spark, odd_dir)
    ((warehouse_name, layer),) = {
        tuple(path.split("/")[-5:-3]) for path in view_df.inputFiles()
    }
    assert (
        layer == CORE
        and spark.catalog.getTable(f"{warehouse_name}_bi.bi_reviews_by_state").tableType
        == "VIEW"
    )


def test_build_plan_includes_only_selection_and_upstream_models_in_dependency_order():
    steps = [
        [model.name for model in step]
        for step in graph.plan_build_steps(["dim_products", "stg_products"])
    ]
    assert steps == [["stg_category_translation", "stg_products"], ["dim_products"]]


def test_report_passes_only_if_all_data_tests_pass(spark, warehouse):
    key_schema = "order_id string, order_item_id string, customer_id string, product_id string, seller_id string"
    valid_df = create_literal_df(
        spark, [("o1", "1", "c1", "p1", "s1", 1)], f"{key_schema}, order_value int"
    )
    tables = dict.fromkeys(graph.list_layer_models(CORE), valid_df)
    passing_report = core_tests.run_and_record(warehouse, tables)
    assert (
        passing_report.passed and passing_report.results.filter("passed").count() == 19
    )

    failing_report = core_tests.run_and_record(
        warehouse, {**tables, "fct_orders": valid_df.replace(1, None)}
    )
    assert not failing_report.passed
    assert to_sorted_rows(failing_report.results.filter("NOT passed")) == [
        ("fct_orders", "order_value", "not_null", 1, False)
    ]
