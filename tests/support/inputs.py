"""Helpers for building and writing small input tables."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketstrata.sources.inputs import SCHEMAS

LOADED_AT = datetime(2018, 6, 1, tzinfo=UTC)


def make_input_table(table_name, rows):
    """Build an Arrow input table from dicts. Omitted columns default to null, except for load metadata."""
    rows_with_metadata = [
        {
            "_loaded_at": LOADED_AT,
            "_source_file": "test.csv",
            "arrived_at": LOADED_AT,
            **row,
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        rows_with_metadata, to_arrow_schema(SCHEMAS[table_name])
    )


def make_input_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_input_table(table_name, rows), SCHEMAS[table_name]
    )


def write_inputs(data_dir, **rows_by_table):
    """Write every input table to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_input_table(table_name, rows_by_table.get(table_name, [])),
            Path(data_dir) / f"{table_name}.parquet",
        )
    return str(data_dir)


def append_feed_file(data_dir, table_name, rows):
    """Append a file to a feed using an atomic rename, so a running stream never reads a partial file."""
    feed_dir = Path(data_dir) / f"{table_name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_input_table(table_name, rows), feed_dir / "_incomplete")
    (feed_dir / "_incomplete").rename(
        feed_dir / f"{len(list(feed_dir.iterdir())):03d}.parquet"
    )


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def make_file_record(drop_id, file_name, content):
    return {
        "file_path": f"drop_{drop_id}/{file_name}",
        "drop_id": drop_id,
        "file_name": file_name,
        "content": content,
    }


def write_landing_folder(landing_dir, file_records):
    for file_record in file_records:
        path = Path(landing_dir) / file_record["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file_record["content"].encode())
    return str(landing_dir)
