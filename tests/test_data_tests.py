"""Tests for the core data quality rules, custom data tests and quarantine, using handcrafted rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marketstrata.cli import main
from marketstrata.models.access import open_models
from marketstrata.operators.frames import create_literal_df
from marketstrata.quality import quarantine
from marketstrata.quality.core_tests import CORE_RULES
from marketstrata.quality.custom_tests import run_tests
from marketstrata.quality.rules import NotNull, References, Unique, evaluate
from marketstrata.storage.warehouse import QUARANTINE, TESTED
from tests.support.comparing import to_sorted_rows
from tests.support.inputs import write_inputs

VALID_ROWS = {
    "dim_customers": ("customer_id", ("c",)),
    "dim_products": ("product_id", ("p",)),
    "dim_sellers": ("seller_id", ("s",)),
    "fct_orders": ("order_id customer_id order_value", ("o", "c", "1")),
    "fct_order_items": (
        "order_id order_item_id product_id seller_id",
        ("o", "1", "p", "s"),
    ),
}

# Maps each rule to a row that violates only that rule when added to the valid rows.
VIOLATING_ROWS = {
    ("dim_customers", "customer_id", "unique"): ("c",),
    ("dim_customers", "customer_id", "not_null"): (None,),
    ("dim_products", "product_id", "unique"): ("p",),
    ("dim_products", "product_id", "not_null"): (None,),
    ("dim_sellers", "seller_id", "unique"): ("s",),
    ("dim_sellers", "seller_id", "not_null"): (None,),
    ("fct_orders", "order_id", "unique"): ("o", "c", "2"),
    ("fct_orders", "order_id", "not_null"): (None, "c", "1"),
    ("fct_orders", "customer_id", "not_null"): ("o2", None, "1"),
    ("fct_orders", "customer_id", "relationships"): ("o2", "C", "1"),
    ("fct_orders", "order_value", "not_null"): ("o2", "c", None),
    ("fct_order_items", "order_id", "not_null"): (None, "1", "p", "s"),
    ("fct_order_items", "order_id", "relationships"): ("o ", "1", "p", "s"),
    ("fct_order_items", "order_item_id", "not_null"): ("o", None, "p", "s"),
    ("fct_order_items", "product_id", "not_null"): ("o", "2", None, "s"),
    ("fct_order_items", "product_id", "relationships"): ("o", "2", "", "s"),
    ("fct_order_items", "seller_id", "not_null"): ("o", "2", "p", None),
    ("fct_order_items", "seller_id", "relationships"): ("o", "2", "p", "p"),
    ("fct_order_items", "order_id,order_item_id", "unique_grain"): ("o", "1", "p", "s"),
}


def test_each_core_rule_fails_independently(spark):
    def make_model_df(model, *extra_rows):
        columns, row = VALID_ROWS[model]
        return create_literal_df(
            spark,
            [row, *extra_rows],
            ", ".join(f"{column} string" for column in columns.split()),
        ).coalesce(1)

    def get_failures(rule):
        tables = {model: make_model_df(model) for model in VALID_ROWS} | {
            rule[0]: make_model_df(rule[0], VIOLATING_ROWS[rule])
        }
        return [
            row[:4] for row in evaluate(tables, CORE_RULES).collect() if not row.passed
        ]

    assert len(VIOLATING_ROWS) == len(CORE_RULES)
    with ThreadPoolExecutor(max_workers=5) as pool:
        assert list(pool.map(get_failures, VIOLATING_ROWS)) == [
            [(*rule, 1)] for rule in VIOLATING_ROWS
        ]


def test_key_columns_with_shared_values_and_nulls_are_evaluated_independently(spark):
    child_rows = [
        ("x", "x", 1, 1),
        ("y", None, 1, 3),
        (None, "y", 2, 2),
        (None, "", None, 1),
        ("", "01", 3, 1),
    ]
    tables = {
        "child": create_literal_df(
            spark, child_rows, "id string, parent_id string, number int, copies long"
        ),
        "parent": create_literal_df(
            spark,
            [("x", "01"), ("x", "2"), (None, None), ("1", None)],
            "id string, code string",
        ),
    }
    rules = [
        Unique("child", "id"),
        NotNull("child", "id"),
        NotNull("child", "parent_id"),
        References("child", "parent_id", "parent", parent_column="id"),
        References("child", "number", "parent", parent_column="code"),
        Unique("parent", "id"),
        Unique("parent", "code"),
    ]
    assert to_sorted_rows(evaluate(tables, rules).drop("passed")) == [
        ("child", "id", "not_null", 3),
        ("child", "id", "unique", 1),
        ("child", "number", "relationships", 1),
        ("child", "parent_id", "not_null", 3),
        ("child", "parent_id", "relationships", 4),
        ("parent", "code", "unique", 0),
        ("parent", "id", "unique", 1),
    ]


@pytest.fixture
def flawed_dir(tmp_path):
    def make_order_item(order_id, item_id, price, seller_id="s"):
        return dict(
            order_id=order_id,
            order_item_id=item_id,
            product_id="p",
            seller_id=seller_id,
            price=price,
            freight_value="0",
        )

    customers = [
        ("good", "u1"),
        ("good", "u1"),
        ("torn", "u2"),
        ("torn", "good"),
        (None, "u3"),
    ]
    return write_inputs(
        tmp_path,
        raw_customers=[
            {"customer_id": customer_id, "customer_unique_id": unique_id}
            for customer_id, unique_id in customers
        ],
        raw_orders=[
            {"order_id": "o1", "customer_id": "good"},
            {"order_id": "o2", "customer_id": "unknown"},
        ],
        raw_order_items=[
            make_order_item("o1", "1", "1"),
            make_order_item("o1", "1", "2", None),
            make_order_item("o1", "2", "4"),
            make_order_item("o1", "2", "8"),
            make_order_item("o2", "1", "16"),
        ],
        raw_products=[{"product_id": "p"}],
        raw_sellers=[{"seller_id": "s"}],
    )


def test_custom_tests_support_arbitrary_queries_and_parent_columns(
    spark, flawed_dir, warehouse
):
    tests = {
        "costly": "SELECT * FROM {fct_order_items} JOIN {stg_orders} USING (order_id) WHERE price > 4",
        "free": lambda models: models.fct_order_items().filter("price = 0"),
        "own_ids": References(
            "dim_customers",
            "customer_id",
            "dim_customers",
            parent_column="customer_unique_id",
        ),
        "people": Unique("stg_customers", "customer_unique_id"),
    }
    report = run_tests(warehouse, open_models(spark, flawed_dir), tests)
    assert not report.passed and to_sorted_rows(report.results) == [
        ("costly", "singular", 2, False),
        ("free", "singular", 0, True),
        ("own_ids", "relationships", 2, False),
        ("people", "unique", 1, False),
    ]
    assert run_tests(
        warehouse, open_models(spark, flawed_dir), {"free": tests["free"]}
    ).passed


@pytest.mark.parametrize(
    ("rows", "exit_code"),
    [("{fct_orders} WHERE order_value < 0", 0), ("{fct_orders}", 1), ("{nothing}", 2)],
)
def test_cli_runs_sql_tests_from_directory(
    spark, flawed_dir, tmp_path, rows, exit_code
):
    (tmp_path / "own_test.sql").write_text(f"SELECT * FROM {rows}")
    assert (
        main(["run", "run_custom_tests", flawed_dir, "--tests", str(tmp_path)])
        == exit_code
    )


def test_rows_get_first_matching_outcome_and_quarantine_cascades_to_children(
    spark, flawed_dir, warehouse
):
    for _ in range(2):
        assert to_sorted_rows(
            quarantine.publish_tested_core(spark, flawed_dir, warehouse)
        ) == [
            ("dim_customers", "conflict", 2, None),
            ("dim_customers", "copy", 1, None),
            ("dim_customers", "null_value", 1, None),
            ("dim_customers", "published", 1, None),
            ("dim_products", "published", 1, None),
            ("dim_sellers", "published", 1, None),
            ("fct_order_items", "conflict", 2, 12),
            ("fct_order_items", "null_value", 1, 2),
            ("fct_order_items", "orphan", 1, 16),
            ("fct_order_items", "published", 1, 1),
            ("fct_orders", "copy", 1, 15),
            ("fct_orders", "orphan", 1, 16),
            ("fct_orders", "published", 1, 15),
        ]
    assert to_sorted_rows(warehouse.read(TESTED, "fct_order_items")) == [
        ("o1", "1", "p", "s", None, 1, 0, 1)
    ]
    orphans_df = warehouse.read(QUARANTINE, "fct_order_items").filter(
        "outcome = 'orphan'"
    )
    assert to_sorted_rows(orphans_df) == [
        ("o2", "1", "p", "s", None, 16, 0, 16, "orphan", 1)
    ]


def test_tested_and_quarantine_writes_read_disjoint_files(
    spark, flawed_dir, warehouse, monkeypatch
):
    replace_table = warehouse.replace_table
    files_read = {}
    original_conf = spark.conf.getAll

    def replace_table_spy(layer, name, df, *args):
        files_read[layer, name] = (
            set(df.select(F.input_file_name()).collect())
            if name == "dim_customers"
            else None
        )
        return replace_table(layer, name, df, *args)

    monkeypatch.setattr(warehouse, "replace_table", replace_table_spy)
    quarantine.publish_tested_core(spark, flawed_dir, warehouse)
    tested_files = files_read[TESTED, "dim_customers"]
    quarantined_files = files_read[QUARANTINE, "dim_customers"]
    assert (
        tested_files
        and quarantined_files
        and tested_files.isdisjoint(quarantined_files)
    )
    assert not any(
        "FileWriters" in key for key in spark.conf.getAll.keys() - original_conf.keys()
    )


def test_tested_and_quarantine_tables_are_created_even_when_empty(
    spark, tmp_path, warehouse
):
    sellers = [(None, "a"), (None, "a"), (None, "b"), ("", "a"), ("", None)]
    input_dir = write_inputs(
        tmp_path,
        raw_sellers=[
            {"seller_id": seller_id, "seller_city": city} for seller_id, city in sellers
        ],
        raw_products=[{"product_id": "p"}],
    )
    assert to_sorted_rows(
        quarantine.publish_tested_core(spark, input_dir, warehouse)
    ) == [
        ("dim_products", "published", 1, None),
        ("dim_sellers", "conflict", 2, None),
        ("dim_sellers", "null_value", 3, None),
    ]
    models = open_models(spark, input_dir)
    for model in VALID_ROWS:
        dtypes = models.named(model).dtypes
        assert warehouse.read(TESTED, model).dtypes == dtypes
        assert warehouse.read(QUARANTINE, model).dtypes == [
            *dtypes,
            ("outcome", "string"),
            ("copies", "bigint"),
        ]


def test_publish_fails_if_invalid_row_is_not_quarantined(
    spark, flawed_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(
        quarantine,
        "CORE_RULES",
        [rule for rule in CORE_RULES if not isinstance(rule, References)],
    )
    with pytest.raises(quarantine.DataTestError):
        quarantine.publish_tested_core(spark, flawed_dir, warehouse)
