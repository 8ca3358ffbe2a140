"""End-to-end CLI tests, from loading a landing directory to querying the BI layer."""

import csv
import re
from pathlib import Path

import pytest

from marketstrata.cli import main
from marketstrata.jobs import all_jobs
from marketstrata.sources.declarations import SOURCES
from tests.support.comparing import to_sorted_rows

# One valid synthetic record per source.
RECORDS = {
    "orders": "o1,c1,delivered,2018-01-01,2018-01-01,2018-01-02,2018-01-09,2018-01-05",
    "customers": "c1,u1,01873,porto,VQ",
    "order_items": "o1,1,p1,s1,2018-01-03,10.50,2",
    "order_payments": "o1,1,boleto,1,12.50",
    "order_reviews": 'r1,o1,2,,"Atrasou,\nque pena",2018-01-10,2018-01-11',
    "products": "p1,cestos,1,2,3,4,5,6,7",
    "sellers": "s1,01873,porto,VQ",
    "geolocation": "01873,-23.5,-46.6,porto,VQ",
    "category_translation": "cestos,baskets",
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for source in SOURCES:
        (landing_dir / source.file_name).write_text(
            ",".join(source.columns) + "\n" + RECORDS[source.name]
        )
    return landing_dir


def run(*args):
    return main([str(arg) for arg in args])


def test_load_build_test_and_query(spark, landing, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    assert run("check", landing) == 0
    assert run("load", landing, "--warehouse", warehouse_dir, "--strict") == 0
    assert run("build", "--warehouse", warehouse_dir) == 0
    assert run("test", "--warehouse", warehouse_dir) == 0

    query = "SELECT * FROM served.bi_delivery_satisfaction"
    namespace_args = ("--namespace", "bi=served", "--namespace", "core=star")
    assert (
        run(
            "sql",
            query,
            "--warehouse",
            warehouse_dir,
            *namespace_args,
            "--output",
            tmp_path / "result",
        )
        == 0
    )
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("late", 1, 2.0)
    ]

    capsys.readouterr()
    assert run("run", "top_products_per_category", warehouse_dir) == 0
    assert "baskets" in capsys.readouterr().out


def test_failed_checks_return_nonzero_exit_code(spark, landing, tmp_path, capsys):
    warehouse_dir = tmp_path / "warehouse"
    (landing / "sellers_dataset.csv").write_text("")
    assert run("check", landing) == 1
    assert run("nightly", landing, "--warehouse", warehouse_dir, "--strict") == 2
    assert run("nightly", landing, "--warehouse", warehouse_dir) == 1
    assert "avg_ticket" in capsys.readouterr().out
    assert run("run", "validate_row_parity", warehouse_dir) == 0
    assert run("run", "validate_bi_totals", warehouse_dir) == 1
    assert (
        run("sql", "SELECT nothing FROM bi.bi_orders", "--warehouse", warehouse_dir)
        == 2
    )
    assert run("watch", landing, "--warehouse", warehouse_dir) == 2
    assert "comes from a full load" in capsys.readouterr().err
    assert run("unused", "--warehouse", warehouse_dir) == 0
    assert capsys.readouterr().out.strip().endswith("landing_report/part-000001")


def test_loads_custom_file_names_and_round_trips_multiline_comment_to_csv(
    spark, landing, tmp_path
):
    for source in SOURCES:
        file_name = (
            "english.csv"
            if source.name == "category_translation"
            else f"shop_{source.file_name}"
        )
        (landing / source.file_name).rename(landing / file_name)
    warehouse_dir = tmp_path / "warehouse"
    file_name_args = ("--prefix", "shop_", "--file", "category_translation=english.csv")
    assert (
        run("load", landing, "--warehouse", warehouse_dir, "--strict", *file_name_args)
        == 0
    )
    assert (
        run(
            "run",
            "stg_order_reviews",
            warehouse_dir,
            "--output",
            tmp_path / "out",
            "--format",
            "csv",
        )
        == 0
    )
    with next((tmp_path / "out").glob("*.csv")).open(newline="") as csv_file:
        assert [row["review_comment_message"] for row in csv.DictReader(csv_file)] == [
            "Atrasou,\nque pena"
        ]


def test_watch_loads_each_file_once(spark, landing, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    assert run("watch", landing, "--warehouse", warehouse_dir) == 0
    (landing / "later").mkdir()
    (landing / "later" / "sellers_dataset.csv").write_text("seller_id\ns2\n")
    assert run("watch", landing, "--warehouse", warehouse_dir) == 0
    query = "SELECT seller_id FROM staging.stg_sellers"
    assert run("compact", "raw", "raw_sellers", "--warehouse", warehouse_dir) == 0
    assert (
        run("sql", query, "--warehouse", warehouse_dir, "--output", tmp_path / "out")
        == 0
    )
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("s1",),
        ("s2",),
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "nothing", "."], "no job named"),
        (["run", "stg_orders", "absent"], "holds neither"),
        (["run", "stg_orders", ".", "--warehouse", "absent"], "keeps nothing"),
        (["run", "stg_orders", ".", "--cutoff", "2018-06-01"], "takes no --cutoff"),
        (["run", "forecast_daily_orders", ".", "--reuse-model"], "stores no model"),
        (["compact", "core", "nothing", "--warehouse", "absent"], "No table"),
        (["check", "absent"], "does not exist"),
        (
            ["build", "--warehouse", "absent", "--namespace", "gold=x"],
            "no layers named",
        ),
    ],
)
def test_invalid_arguments_print_error_message(spark, capsys, arguments, message):
    assert run(*arguments) == 2
    assert message in capsys.readouterr().err


def test_unexpected_exception_exit_code_differs_from_failed_check(monkeypatch, capsys):
    monkeypatch.setattr("marketstrata.cli.all_jobs", lambda: 1 / 0)
    assert run("jobs") == 2
    assert "ZeroDivisionError" in capsys.readouterr().err


def test_jobs_and_lineage_are_listed(capsys):
    assert run("jobs") == run("lineage") == 0
    stdout = capsys.readouterr().out
    assert (
        "kpi_headline" in stdout
        and "core.dim_sellers (table) <- stg_sellers, stg_geolocation" in stdout
    )


def test_readme_lists_every_job():
    jobs_section = (
        (Path(__file__).parents[1] / "README.md")
        .read_text("utf-8")
        .partition("## The jobs")[2]
    )
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_section, re.MULTILINE)) == sorted(
        all_jobs()
    )
