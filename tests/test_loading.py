"""Tests for CSV loading against a character-by-character reference reader. All file contents are synthetic."""

import random
from collections import Counter

import pytest

from marketstrata.session import temporary_settings
from marketstrata.sources import inspection, landing, large_files, raw_load
from marketstrata.sources.declarations import ORDERS, SELLERS, SOURCES
from marketstrata.sources.delivery import OTHER_COLUMNS, Delivery
from marketstrata.sources.landing import open_landing
from marketstrata.sources.raw_load import (
    LANDING_REPORT_TABLE,
    IncompleteDelivery,
    replace_raw_tables,
)
from marketstrata.storage.warehouse import AUDIT, RAW
from tests.support import plain_csv
from tests.support.comparing import assert_same_rows, expected, to_sorted_rows
from tests.support.inputs import (
    make_file_record,
    make_input_df,
    write_inputs,
    write_landing_folder,
)
from tests.support.odd_marketplace import EDGE_CASE_FILES


def generate_random_files(count):
    """Generate CSV files with many quotes, spaces and line breaks, mutating one character in every third file."""
    rng = random.Random(3)
    tokens = ['"', '"', ",", "\n", "\n", "\r\n", "\r", " ", "a", "ç📦", "NULL"]

    def generate_field():
        text = "".join(rng.choices(tokens, k=rng.randrange(6)))
        if rng.random() < 0.7:
            return (
                rng.choice(["", " "])
                + '"'
                + text.replace('"', '""')
                + '"'
                + rng.choice(["", " "])
            )
        return rng.choice(["", "NULL", 'x"y', " a b ", "\\", "a\r"])

    def generate_content(drop_id):
        num_columns = rng.randint(1, 3)
        line_ending = rng.choice(["\n", "\r\n"])
        header = ",".join(
            rng.sample(
                ["seller_id", '"Seller\nCity"', " seller state ", "9 lives"],
                num_columns,
            )
        )
        records = [
            ",".join(generate_field() for _ in range(num_columns))
            for _ in range(rng.randrange(9))
        ]
        text = (
            rng.choice(["", "", "﻿"])
            + line_ending.join([header, *records])
            + rng.choice(["", line_ending])
        )
        position = rng.randrange(len(text))
        return (
            text
            if drop_id % 3
            else text[:position] + rng.choice('",\nx') + text[position + 1 :]
        )

    return [
        make_file_record(drop_id, SELLERS.file_name, generate_content(drop_id))
        for drop_id in range(10, 10 + count)
    ]


def count_normalized_rows(rows):
    rows = [
        {name.lower(): value for name, value in row.pop(OTHER_COLUMNS, [])} | row
        for row in rows
    ]
    normalized_rows = (
        {
            name: value
            for name, value in row.items()
            if value is not None and name != "_loaded_at"
        }
        for row in rows
    )
    return Counter(frozenset(row.items()) for row in normalized_rows)


def assert_matches_reference_reader(delivery, files, sources=(SELLERS, ORDERS)):
    expected_by_path = {file["file_path"]: plain_csv.read_file(file) for file in files}
    assert to_sorted_rows(
        delivery.files.select("file_path", "status", "record_count")
    ) == sorted(
        (path, status, len(rows) if status == "sound" else None)
        for path, (status, rows) in expected_by_path.items()
    )
    expected_tables = plain_csv.load(files)
    for source in sources:
        assert count_normalized_rows(
            delivery.rows(source).toArrow().to_pylist()
        ) == count_normalized_rows(expected_tables[source.raw_table])


def make_delivery(spark, *files):
    return Delivery(inspection.inspect_files(make_input_df(spark, "csv_files", files)))


def test_edge_case_and_random_files_match_reference_reader(spark, monkeypatch):
    monkeypatch.setattr(inspection, "RECORDS_PER_BLOCK", 3)
    files = EDGE_CASE_FILES + generate_random_files(1500)
    status_counts = Counter(plain_csv.read_file(file)[0] for file in files)
    assert status_counts["sound"] > 500 and status_counts["malformed"] > 200
    assert_matches_reference_reader(make_delivery(spark, *files), files)


def test_reads_large_field_and_many_records_without_truncation(spark):
    content = (
        'seller_id,seller_city\ns0,"' + 'a""\n' * 200_000 + '"\n' + "s1,porto\n" * 4001
    )
    files = [make_file_record(1, SELLERS.file_name, content)]
    assert_matches_reference_reader(make_delivery(spark, *files), files, [SELLERS])


def test_landing_folder_scan_includes_empty_and_unknown_files(spark, tmp_path):
    files = [
        *EDGE_CASE_FILES,
        {**EDGE_CASE_FILES[0], "file_path": "late drop + 100% é/sellers_dataset.csv"},
    ]
    files += [
        make_file_record(1, "_notes.txt", "hello"),
        make_file_record(1, ".keep", ""),
    ]
    landing_folder = open_landing(
        spark, write_landing_folder(tmp_path / "in box", files)
    )
    assert_matches_reference_reader(landing_folder.delivery(), files)


@pytest.mark.parametrize("lines_per_chunk", [1, 4])
def test_files_split_across_tasks_match_reference_reader(
    spark, tmp_path, monkeypatch, lines_per_chunk
):
    monkeypatch.setattr(large_files, "_LINES_PER_CHUNK", lines_per_chunk)
    long_file = make_file_record(
        9, SELLERS.file_name, "seller_id,seller_city\r\n" + 's,"a\r\n""\nb"\r\n' * 1000
    )
    files = [*EDGE_CASE_FILES, *generate_random_files(300), long_file]
    landing_folder = open_landing(spark, write_landing_folder(tmp_path, files))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.sources.binaryFile.maxLength": "20",
    }
    with temporary_settings(spark, small_partition_conf):
        delivery = landing_folder.delivery()
    assert_matches_reference_reader(delivery, files)


def test_quoted_field_spanning_chunks_is_malformed_only_if_unterminated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(large_files, "_LINES_PER_CHUNK", 5)
    unterminated = 'seller_id\ns1\n"s2\n' + "s3\n" * 500
    contents = [unterminated, unterminated + '"', "\N{BYTE ORDER MARK}", "\n", '"']
    files = [
        make_file_record(drop_id, SELLERS.file_name, content)
        for drop_id, content in enumerate(contents)
    ]
    delivery = open_landing(spark, write_landing_folder(tmp_path, files)).delivery()
    assert_matches_reference_reader(delivery, files, [SELLERS])


def test_non_utf8_files_are_marked_malformed(spark, tmp_path):
    (tmp_path / SELLERS.file_name).write_bytes(
        "seller_city\nsão joão\n".encode("latin-1")
    )
    (tmp_path / ORDERS.file_name).write_bytes("order_id\nã\n".encode("latin-1"))
    delivery = open_landing(spark, tmp_path).delivery()
    assert to_sorted_rows(delivery.files.select("status")) == [
        ("malformed",),
        ("malformed",),
    ]


def test_source_file_name_can_be_overridden(spark, tmp_path):
    (tmp_path / "shop_sellers.csv").write_text("seller_id\ns1\n")
    delivery = open_landing(spark, tmp_path, {"sellers": "shop_sellers.csv"}).delivery()
    assert to_sorted_rows(
        delivery.rows(SELLERS).select("seller_id", "_source_file")
    ) == [("s1", "shop_sellers.csv")]
    with pytest.raises(ValueError, match="no sources named"):
        open_landing(spark, tmp_path, {"vendors": "shop_sellers.csv"})


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        raw_load.load_raw_layer(spark, tmp_path / "absent")


@pytest.mark.parametrize(
    "job",
    [
        landing.normalize_csv_headers,
        raw_load.load_raw_reviews,
        raw_load.reload_raw_after_stop,
    ],
)
def test_landing_folder_and_csv_files_table_give_same_result(
    spark, tmp_path, odd_dir, job
):
    assert_same_rows(
        job(spark, write_landing_folder(tmp_path, EDGE_CASE_FILES)),
        expected(odd_dir, job.__name__),
    )


def test_unknown_columns_load_without_widening_schema(spark, tmp_path, warehouse):
    def generate_content(drop_id):
        return (
            ",".join(["seller_id", *(f"x{drop_id}_{index}" for index in range(8))])
            + "\ns,a,b,c,d,e,f,g,NULL"
        )

    input_dir = write_inputs(
        tmp_path,
        csv_files=[
            make_file_record(drop_id, SELLERS.file_name, generate_content(drop_id))
            for drop_id in range(1300)
        ],
    )
    totals_df = raw_load.load_raw_layer(spark, input_dir, warehouse).drop(
        "table_name", "column_name"
    )
    assert Counter(to_sorted_rows(totals_df)) == {
        (1300, 1300, 1, 1300): 1,
        (1300, 1, 1, 1): 7 * 1300,
        (1300, 0, 0, 0): 1300,
    }
    assert len(warehouse.read(RAW, SELLERS.raw_table).columns) == 7


def test_reload_overwrites_table_and_reports_skipped_files(spark, warehouse, caplog):
    replace_raw_tables(
        warehouse,
        make_delivery(spark, make_file_record(1, SELLERS.file_name, "seller_id\nold")),
        [SELLERS],
    )
    delivery = make_delivery(
        spark,
        make_file_record(1, SELLERS.file_name, "seller_id,Tag\ns1,x\ns1,x"),
        make_file_record(2, SELLERS.file_name, "seller_id\ns2\ns3,surplus"),
        make_file_record(3, "notes.txt", "hello"),
    )
    for _ in range(2):
        replace_raw_tables(warehouse, delivery, [SELLERS])
        raw_df = warehouse.read(RAW, SELLERS.raw_table)
        expected_row = (
            "s1",
            None,
            None,
            None,
            {"TAG": "x"},
            "drop_1/sellers_dataset.csv",
        )
        assert raw_df.drop("_loaded_at").collect() == [expected_row] * 2
    non_string_dtypes = {
        name: dtype for name, dtype in raw_df.dtypes if dtype != "string"
    }
    assert non_string_dtypes == {
        OTHER_COLUMNS: "map<string,string>",
        "_loaded_at": "timestamp",
    }
    report_df = warehouse.read(AUDIT, LANDING_REPORT_TABLE).select("drop_id", "status")
    assert to_sorted_rows(report_df) == [
        (1, "sound"),
        (2, "malformed"),
        (3, "missing"),
        (3, "unknown"),
    ]
    assert "Files not loaded" in caplog.text and "seller_city" in caplog.text


@pytest.mark.parametrize("contents", [[], [""], ["seller_id\ns1", 'seller_id\n"s2']])
def test_strict_load_writes_no_raw_tables_when_file_is_missing_or_invalid(
    spark, warehouse, contents
):
    files = [
        make_file_record(drop_id, SELLERS.file_name, text)
        for drop_id, text in enumerate(contents)
    ]
    delivery = make_delivery(spark, *files)
    with pytest.raises(IncompleteDelivery):
        replace_raw_tables(warehouse, delivery, [SELLERS], strict=True)
    assert not any(
        warehouse.table(RAW, source.raw_table).exists() for source in SOURCES
    )
