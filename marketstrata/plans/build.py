"""Build models into a warehouse in dependency order.

Each model is replaced atomically with a full refresh, so an interrupted build can be recovered by
rerunning it. Builds are numbered and each table records the build that wrote it, so an interrupted
build can also be resumed without recomputing its completed tables.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.concurrency import run_with_dependencies
from marketstrata.functions.measures import MONEY_TOTAL_TYPE, money_sum
from marketstrata.jobs import job
from marketstrata.models import bi
from marketstrata.models.core import UNKNOWN_CATEGORY
from marketstrata.models.glossary import add_column_comments
from marketstrata.operators.frames import (
    create_literal_df,
    named,
    explode_rows,
    union_all,
)
from marketstrata.operators.joins import weighted_count
from marketstrata.plans.graph import MODELS, Model, plan_build_steps, list_layer_models
from marketstrata.sources.declarations import GEOLOCATION, SOURCES
from marketstrata.sources.inputs import publish_source
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import AUDIT, CORE, LAYERS, RAW, STAGING, Warehouse

log = logging.getLogger(__name__)

LINEAGE_TABLE = "model_lineage"


def _get_catalog_name(warehouse: Warehouse, name: str) -> str:
    return warehouse.catalog_name(MODELS[name].layer if name in MODELS else RAW, name)


def publish_view(warehouse: Warehouse, model: Model) -> None:
    """Publish a view over its published inputs. For ``bi_orders``, also publish the count-weighted variant."""
    queries = {model.name: model.definition}
    if model.name == "bi_orders":
        queries[model.name] = bi.build_orders_query(
            warehouse.read(CORE, "dim_customers")
        )
        queries[bi.COUNTED_ORDERS] = bi.build_counted_orders_query()
    inputs = {name: _get_catalog_name(warehouse, name) for name in model.inputs}
    for name, query in queries.items():
        warehouse.publish_view(
            model.layer, name, query.format(**inputs), model.description
        )


def read_counted(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a published model for aggregation. Duplicate rows may be collapsed and weighted by ``copies``."""
    return warehouse.read(
        MODELS[name].layer, bi.COUNTED_ORDERS if name == "bi_orders" else name
    )


def store_table(
    warehouse: Warehouse, model: Model, df: DataFrame, build_number: int | None = None
) -> DataFrame:
    """Overwrite a model's table with ``df``, publish it with table and column comments, and read it back."""
    return warehouse.replace_table(
        model.layer,
        model.name,
        add_column_comments(df),
        model.description,
        build_number,
    )


class _BuildRun:
    """A single build run and the state shared across its models."""

    def __init__(self, warehouse: Warehouse, data_dir: str, number: int) -> None:
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._number = number
        self._mean_points_lock = Lock()

    def publish(self, model: Model) -> None:
        """Publish a model whose inputs are published, reusing its table if this build already wrote it."""
        warehouse = self._warehouse
        table = self._warehouse.table(model.layer, model.name)
        for source in SOURCES:
            if source.raw_table in model.inputs:
                publish_source(warehouse, self._data_dir, source)
        if model.materialization == "view":
            publish_view(warehouse, model)
        elif table.has_applied(self._number):
            warehouse.publish_table(table, model.description)
        else:
            df = model.definition(**{name: self._read(name) for name in model.inputs})
            store_table(warehouse, model, df, self._number)
        log.info(
            "Published %s %s",
            model.materialization,
            _get_catalog_name(warehouse, model.name),
        )

    def _read(self, name: str) -> DataFrame:
        if name != GEOLOCATION.staging_view:
            return self._warehouse.read(MODELS[name].layer, name)
        with self._mean_points_lock:
            return self._mean_points

    @cached_property
    def _mean_points(self) -> DataFrame:
        """Zip prefix centroids, materialized once because they scan the largest table and feed two dimensions."""
        geolocation = self._warehouse.read(STAGING, GEOLOCATION.staging_view)
        return materialize(geolocation.select("zip_code_prefix", "lat", "lng"))


def _start_build(warehouse: Warehouse, resume: bool) -> int:
    """Return the build number to use. A new build is registered by writing the model lineage table."""
    last_build_number = warehouse.table(AUDIT, LINEAGE_TABLE).position() or 0
    if resume and last_build_number:
        return last_build_number
    edges = [
        (model.name, model.layer, model.materialization, dep)
        for model in MODELS.values()
        for dep in model.inputs
    ]
    lineage = create_literal_df(
        warehouse.spark,
        edges,
        "model string, layer string, materialization string, reads string",
    )
    warehouse.replace_table(
        AUDIT, LINEAGE_TABLE, lineage.coalesce(1), position=last_build_number + 1
    )
    return last_build_number + 1


def build(
    warehouse: Warehouse,
    data_dir: str | None = None,
    targets: Iterable[str] = MODELS,
    resume: bool = False,
) -> None:
    """Build ``targets`` and their dependencies from ``data_dir``, defaulting to the warehouse's raw layer.

    With ``resume``, tables written by the last build are reused, so the raw data must be unchanged.
    """
    run = _BuildRun(
        warehouse, data_dir or warehouse.root, _start_build(warehouse, resume)
    )
    models = [model for step in plan_build_steps(targets) for model in step]
    run_with_dependencies(
        warehouse.spark,
        {model.name: (model.inputs, partial(run.publish, model)) for model in models},
    )


def register_existing_models(warehouse: Warehouse, data_dir: str | None = None) -> None:
    """Register existing tables and their dependent views in this session's catalog without recomputing them.

    Each table also gets a temp view under its unqualified name; on a name collision, the earliest layer wins.
    """
    for layer in reversed(LAYERS):
        for table in warehouse.stored_tables(layer):
            if table.exists():
                warehouse.publish_table(table)
                table.read().createOrReplaceTempView(table.name)
    for source in SOURCES if data_dir else ():
        publish_source(warehouse, data_dir, source)
    for model in MODELS.values():
        has_inputs = all(
            warehouse.spark.catalog.tableExists(_get_catalog_name(warehouse, name))
            for name in model.inputs
        )
        if model.materialization == "view" and has_inputs:
            publish_view(warehouse, model)


def check_renamed_columns(warehouse: Warehouse) -> None:
    """Raise ``ValueError`` unless the staging views expose each renamed column under its new name only."""
    for source in SOURCES:
        columns = warehouse.read(STAGING, source.staging_view).columns
        for field in source.fields:
            if field.renamed and (
                field.renamed not in columns or field.name in columns
            ):
                raise ValueError(
                    f"{source.staging_view} must show {field.name} as {field.renamed}"
                )


def profile_staging_columns(warehouse: Warehouse) -> DataFrame:
    """Return the ordinal position, data type and null count of each column in the published staging views."""
    row_count = F.count("*")

    def profile_view(name: str) -> DataFrame:
        view = warehouse.read(STAGING, name)
        return view.select(
            explode_rows(
                {
                    "view_name": name,
                    "column_name": column,
                    "position": position,
                    "data_type": data_type,
                    "row_count": row_count,
                    "null_count": F.count_if(F.isnull(column)),
                }
                for position, (column, data_type) in enumerate(view.dtypes, start=1)
            )
        )

    return union_all(map(profile_view, list_layer_models(STAGING)))


def compute_core_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per core table: rows, distinct keys, incomplete rows and, for facts, total value."""
    null_total = F.lit(None).cast(MONEY_TOTAL_TYPE)
    control_specs = {
        "dim_customers": ("customer_id", F.isnull("customer_lat"), null_total),
        "dim_sellers": ("seller_id", F.isnull("seller_lat"), null_total),
        "dim_products": (
            "product_id",
            F.col("product_category_name_english") == UNKNOWN_CATEGORY,
            null_total,
        ),
        "fct_order_items": (
            "order_id",
            F.isnull("item_total_value"),
            money_sum("item_total_value"),
        ),
        "fct_orders": (
            "order_id",
            F.isnull("customer_unique_id"),
            money_sum("order_value"),
        ),
    }
    return union_all(
        warehouse.read(CORE, name).agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("key_count"),
            F.count_if(is_incomplete).alias("incomplete_rows"),
            total_value.alias("total_value"),
        )
        for name, (key, is_incomplete, total_value) in control_specs.items()
    )


def count_model_rows(
    warehouse: Warehouse, model_names: Sequence[str] = tuple(MODELS)
) -> DataFrame:
    """Return the row count of each published model."""

    def count_rows(model: Model) -> DataFrame:
        df = read_counted(warehouse, model.name)
        labels = named(
            {
                "model": model.name,
                "layer": model.layer,
                "materialization": model.materialization,
            }
        )
        return df.agg(*labels, weighted_count(df).alias("row_count"))

    return union_all(count_rows(MODELS[name]) for name in model_names)


@job
def build_staging_layer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the nine staging views and profile their columns."""
    warehouse = warehouse or Warehouse.trial(spark)
    build(warehouse, data_dir, list_layer_models(STAGING))
    check_renamed_columns(warehouse)
    return profile_staging_columns(warehouse)


@job
def build_core_layer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the five tables of the star schema and return their control totals."""
    warehouse = warehouse or Warehouse.trial(spark)
    build(warehouse, data_dir, list_layer_models(CORE))
    return compute_core_totals(warehouse)


@job
def build_all_models(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build all 17 models and return their row counts, exercising recovery from an interrupted build.

    The first run simulates a worst-case failure: the order fact is written but not yet published.
    """
    warehouse, fact = warehouse or Warehouse.trial(spark), MODELS["fct_orders"]
    build(warehouse, data_dir, fact.inputs)
    fact_df = fact.definition(
        **{name: warehouse.read(MODELS[name].layer, name) for name in fact.inputs}
    )
    warehouse.table(CORE, fact.name).write_unpublished(fact_df)
    build(warehouse, data_dir, resume=True)
    return count_model_rows(warehouse)
