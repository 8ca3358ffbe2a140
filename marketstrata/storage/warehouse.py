"""Warehouse storage: tables under a single root folder, with one catalog namespace per layer."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketstrata.storage import files
from marketstrata.storage.scratch import shared_folder
from marketstrata.storage.tables import StoredTable

log = logging.getLogger(__name__)

RAW = "raw"
STAGING = "staging"
CORE = "core"
BI = "bi"
# Audit data for the other layers: file ledgers, test results, lineage, rejected rows and model quality.
AUDIT = "audit"
# Star schema rows that pass all data tests, and rows that fail at least one.
TESTED, QUARANTINE = "tested", "quarantine"
LAYERS = (RAW, STAGING, CORE, BI, AUDIT, TESTED, QUARANTINE)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """Stores tables under ``root/<layer>/<name>`` and registers tables and views in the catalog.

    ``namespaces`` maps each layer to its catalog namespace and defaults to the layer names. Layers missing
    from the mapping use ``default_namespace``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespaces: Mapping[str, str | None] | None = None,
        default_namespace: str = "default",
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._namespaces = (
            {layer: layer for layer in LAYERS}
            if namespaces is None
            else dict(namespaces)
        )
        self._default_namespace = default_namespace

    @classmethod
    def trial(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse in the shared checkpoint folder, with a unique root and unique namespaces."""
        name = f"trial_{uuid.uuid4().hex[:12]}"
        root = f"{shared_folder(spark)}/marketstrata/{name}"
        log.info("No warehouse was given; writing to %s", root)
        return cls(spark, root, {layer: f"{name}_{layer}" for layer in LAYERS})

    def namespace(self, layer: str) -> str:
        """Return the layer's configured namespace, trimmed and with no prefix added, or the default namespace."""
        return (self._namespaces.get(layer) or "").strip() or self._default_namespace

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the quoted, namespace-qualified name of a table or view."""
        return f"{_quote_identifier(self.namespace(layer))}.{_quote_identifier(name)}"

    def table(self, layer: str, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return a handle to a stored table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.root}/{layer}/{name}", key)

    def read(self, layer: str, name: str) -> DataFrame:
        """Read a published table or view through the catalog."""
        return self.spark.table(self.catalog_name(layer, name))

    def is_published(self, layer: str, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.catalog_name(layer, name))

    def replace_table(
        self,
        layer: str,
        name: str,
        df: DataFrame,
        description: str = "",
        position: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, register it in the catalog, and read it back."""
        table = self.table(layer, name)
        table.replace(df, position)
        self.publish_table(table, description)
        return self.read(layer, name)

    def publish_table(self, table: StoredTable, description: str = "") -> None:
        """Register a table's current snapshot in the catalog. The table may belong to another warehouse.

        A table with merge parts is registered as a view that filters out the replaced rows still in its files.
        """
        layer = table.path.split("/")[-2]
        if table.has_merges():
            if (
                self._kind_of_entry(
                    qualified_name := self.catalog_name(layer, table.name)
                )
                == "TABLE"
            ):
                self.spark.sql(f"DROP TABLE {qualified_name}")
            self.publish_view(layer, table.name, table.merged_query(), description)
            return
        part_folders = [part.path.rpartition("/")[2] for part in table.live_parts()]
        glob_pattern = (
            part_folders[0]
            if len(part_folders) == 1
            else "{" + ",".join(part_folders) + "}"
        )
        self.publish_files(
            layer,
            table.name,
            f"{table.path}/{glob_pattern}",
            table.read().schema,
            description,
        )

    def publish_files(
        self, layer: str, name: str, path: str, schema: StructType, description: str
    ) -> None:
        """Register existing Parquet files as an external table, so that the catalog never owns them."""
        self._create_namespace(layer)
        table_name = self.catalog_name(layer, name)
        path = files.qualify_path(self.spark, path)
        if table_type := self._kind_of_entry(table_name):
            if (
                table_type == "TABLE"
                and self.spark.table(table_name).schema.simpleString()
                == schema.simpleString()
            ):
                self.spark.sql(
                    f"ALTER TABLE {table_name} SET LOCATION {_quote_literal(path)}"
                )
                return
            self.spark.sql(f"DROP {table_type} {table_name}")
        self.spark.catalog.createTable(
            table_name, path, "parquet", schema.toNullable(), description
        )

    def publish_view(
        self, layer: str, name: str, query: str, description: str = ""
    ) -> None:
        """Create or replace a view, which stores no data and is evaluated at read time."""
        self._create_namespace(layer)
        view_name = self.catalog_name(layer, name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} COMMENT {_quote_literal(description)} AS {query}"
        )

    def stored_tables(self, layer: str) -> list[StoredTable]:
        """Return all tables in a layer that have been written to."""
        return [
            self.table(layer, name)
            for name in sorted(files.list_dir(self.spark, f"{self.root}/{layer}"))
        ]

    def unused_parts(self) -> list[str]:
        """Return the unused part folders of all tables. The library never deletes parts written by an earlier run."""
        return [
            part
            for layer in LAYERS
            for table in self.stored_tables(layer)
            for part in table.unused_parts()
        ]

    def _kind_of_entry(self, name: str) -> str | None:
        """Return "TABLE" or "VIEW", or None if the catalog has no such entry.

        Raises for managed tables: this library never creates them, and dropping one would delete its files.
        """
        if not self.spark.catalog.tableExists(name):
            return None
        table_type = self.spark.catalog.getTable(name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{name} exists and is not an external table; choose another namespace"
            )
        return "TABLE" if table_type == "EXTERNAL" else table_type

    def _create_namespace(self, layer: str) -> None:
        namespace = self.namespace(layer)
        location = _quote_literal(f"{self.root}/namespaces/{namespace}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {location}"
        )
