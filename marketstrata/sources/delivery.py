"""Parse inspected CSV files into raw rows of strings, matching columns by name across files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstrata.sources import csv_syntax
from marketstrata.sources.declarations import LOADED_AT, SOURCE_FILE, Source
from marketstrata.sources.inspection import SOUND
from marketstrata.storage.scratch import materialize

# Non-null values of undeclared columns, keyed by column name. A single map keeps the schema fixed: files without
# a header row have data parsed as column names, which would otherwise add an unbounded number of columns.
OTHER_COLUMNS = "_other_columns"


class Delivery:
    """Record blocks from inspected files, materialized and partitioned by target table.

    This way the files are read only once, regardless of the number of target tables, and the blocks of a large
    file are parsed in parallel. ``files`` has one row per file.
    """

    def __init__(self, blocks: DataFrame) -> None:
        self._blocks = materialize(blocks, "table_name")
        self.files = self._blocks.filter("is_first").drop("block", "is_first")

    def header_columns(self) -> DataFrame:
        """Return the distinct ``table_name`` and ``column_name`` pairs from the headers of valid files."""
        valid_files = self.files.filter(F.col("status") == SOUND)
        return valid_files.select(
            "table_name", F.explode("columns").alias("column_name")
        ).distinct()

    def tables_with_rows(self) -> set[str]:
        """Return the names of the raw tables with at least one record in this delivery."""
        tables = self.files.filter("record_count > 0").select("table_name").distinct()
        return {row.table_name for row in tables.collect()}

    def rows(self, source: Source) -> DataFrame:
        """Return the source's raw rows: declared columns, a map of undeclared columns, and load metadata."""
        declared_sql = ", ".join(f"'{name.upper()}'" for name in source.columns)
        indexed_columns = "transform(columns, (name, place) -> (name, place))"
        records = (
            self._blocks.filter(F.col("table_name") == source.raw_table)
            .selectExpr(
                "file_path",
                "block",
                f"transform(array({declared_sql}), name -> int(array_position(columns, name)) - 1) AS places",
                f"filter({indexed_columns}, c -> c.name NOT IN ({declared_sql})) AS others",
            )
            .withColumn("record", F.explode(csv_syntax.records(F.col("block"))))
            .withColumn("fields", csv_syntax.fields(F.col("record")))
        )
        raw_fields = {
            name: f"get(fields, places[{index}])"
            for index, name in enumerate(source.columns)
        }
        unquoted_records = records.selectExpr(
            *(
                f"{csv_syntax.unquote_field(field)} AS `{name}`"
                for name, field in raw_fields.items()
            ),
            f"transform(others, c -> (c.name, {csv_syntax.unquote_field('fields[c.place]')} AS text)) AS others",
            f"file_path AS {SOURCE_FILE}",
        )
        non_null_undeclared = (
            f"filter(others, c -> {csv_syntax.normalise_nulls('c.text')} IS NOT NULL)"
        )
        return unquoted_records.selectExpr(
            *(
                f"{csv_syntax.normalise_nulls(f'`{name}`')} AS `{name}`"
                for name in source.columns
            ),
            f"map_from_entries({non_null_undeclared}) AS {OTHER_COLUMNS}",
            f"current_timestamp() AS {LOADED_AT}",
            SOURCE_FILE,
        )
