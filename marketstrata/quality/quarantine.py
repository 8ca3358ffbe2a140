"""Publish a copy of the star schema that passes all data tests, quarantining the rows that would fail them.

Values are never modified. Each row is assigned the first outcome that applies:

``null_value``  a required column is null
``conflict``    rows that share its key and have all required values differ, so none of them can be trusted
``copy``        it is an exact duplicate; one of the identical rows continues to the remaining checks
``orphan``      its parent row is not published, so quarantine cascades from customers to orders to order items
``published``   none of the above

Keys, required columns and relationships come from the declared tests. In quarantine, identical rows with the
same outcome are stored once, with their count in ``copies``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstrata.concurrency import run_concurrently, run_with_dependencies
from marketstrata.functions.measures import MONEY_TOTAL_TYPE, money_sum
from marketstrata.jobs import job
from marketstrata.models.access import Models, open_models
from marketstrata.models.glossary import add_column_comments
from marketstrata.operators.frames import named, explode_rows, union_all
from marketstrata.operators.joins import (
    weighted_count,
    lookup_join,
    deduplicate_with_counts,
)
from marketstrata.plans.graph import MODELS
from marketstrata.quality.core_tests import CORE_RULES, run_and_record
from marketstrata.quality.rules import NotNull, References, Tables, Unique, UniqueGrain
from marketstrata.session import temporary_settings
from marketstrata.storage.scratch import materialize
from marketstrata.storage.warehouse import AUDIT, QUARANTINE, TESTED, Warehouse

PUBLISHED = "published"
RESULTS_TABLE = "tested_core_results"

# Models in dependency order, each mapped to the amount column used for reconciliation.
_AMOUNT_COLUMNS = {
    "dim_customers": None,
    "dim_sellers": None,
    "dim_products": None,
    "fct_orders": "order_value",
    "fct_order_items": "item_total_value",
}

# A task writing to both layers' partition directories sorts its rows first, unless it can keep more than two files open.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


class DataTestError(Exception):
    """Raised when the published star schema fails its data tests."""


def classify_rows(model: str, rows: DataFrame, parents: Tables) -> DataFrame:
    """Return a core model's distinct rows, once per ``outcome``, with the number of ``copies`` having that outcome."""
    rules = [rule for rule in CORE_RULES if rule.model == model]
    key_columns = next(
        list(rule.columns) for rule in rules if isinstance(rule, Unique | UniqueGrain)
    )
    required_columns = [rule.columns[0] for rule in rules if isinstance(rule, NotNull)]
    deduplicated_df = materialize(deduplicate_with_counts(rows, "copies"))
    conflict_flags_df = (
        deduplicated_df.dropna(subset=required_columns)
        .groupBy(*key_columns)
        .agg((F.count("*") > 1).alias("is_contested"))
    )
    # Materialize the conflicting keys, or Spark only learns how few there are after shuffling all rows for the join.
    flagged_df = lookup_join(
        deduplicated_df,
        materialize(conflict_flags_df.filter("is_contested")),
        key_columns,
    )
    is_orphan = F.lit(False)
    for rule in rules:
        if isinstance(rule, References):
            match_column = f"in_{rule.parent}"
            flagged_df = lookup_join(
                flagged_df,
                parents[rule.parent].select(
                    *rule.columns, F.lit(True).alias(match_column)
                ),
                rule.columns,
            )
            is_orphan |= F.isnull(match_column)

    is_missing_required = F.array_contains(
        F.array(*map(F.isnull, required_columns)), True
    )
    rejection_reason = F.when(is_missing_required, "null_value").when(
        F.col("is_contested"), "conflict"
    )
    first_occurrence = {
        "outcome": rejection_reason.when(is_orphan, "orphan").otherwise(PUBLISHED),
        "copies": F.lit(1).cast("long"),
    }
    duplicates = {
        "outcome": rejection_reason.otherwise("copy"),
        "copies": F.col("copies") - 1,
    }
    return flagged_df.select(
        *deduplicated_df.drop("copies").columns,
        explode_rows([first_occurrence, duplicates]),
    ).filter("copies > 0")


def publish_tested_tables(warehouse: Warehouse, models: Models) -> None:
    """Overwrite the tested and quarantine tables, then raise :class:`DataTestError` if any data test fails."""

    def get_parent_models(model: str) -> list[str]:
        return [
            rule.parent
            for rule in CORE_RULES
            if rule.model == model and isinstance(rule, References)
        ]

    def publish_model(model: str, rows: DataFrame) -> None:
        parents = {
            name: warehouse.read(TESTED, name) for name in get_parent_models(model)
        }
        is_published = F.col("outcome") == PUBLISHED
        classified_df = materialize(
            classify_rows(model, rows, parents).withColumn(
                "is_published", is_published
            ),
            "is_published",
        )
        valid_df = add_column_comments(
            classified_df.filter("is_published").drop(
                "is_published", "outcome", "copies"
            )
        )
        quarantined_df = classified_df.filter("NOT is_published").drop("is_published")
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.replace_table,
                TESTED,
                model,
                valid_df,
                MODELS[model].description,
            ),
            partial(warehouse.replace_table, QUARANTINE, model, quarantined_df),
        )

    tables = {
        name: models.named(name) for name in _AMOUNT_COLUMNS if name != "fct_orders"
    }
    tables["fct_orders"] = models.fct_orders(counted=True)
    steps = {
        name: (get_parent_models(name), partial(publish_model, name, tables[name]))
        for name in _AMOUNT_COLUMNS
    }
    with temporary_settings(warehouse.spark, _UNSORTED_WRITE_SETTINGS):
        run_with_dependencies(warehouse.spark, steps)
    if not run_and_record(
        warehouse,
        {name: warehouse.read(TESTED, name) for name in _AMOUNT_COLUMNS},
        RESULTS_TABLE,
    ).passed:
        raise DataTestError(
            f"The tested layer fails its tests; see {warehouse.catalog_name(AUDIT, RESULTS_TABLE)}"
        )


def compute_outcome_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts and fact table amounts per model and outcome across the tested and quarantine layers."""

    def compute_model_totals(model: str, amount_column: str | None) -> DataFrame:
        published_df = warehouse.read(TESTED, model).select(
            "*", *named({"outcome": PUBLISHED, "copies": 1})
        )
        combined_df = published_df.unionByName(warehouse.read(QUARANTINE, model))
        total_value = (
            money_sum(F.col(amount_column) * F.col("copies"))
            if amount_column
            else F.lit(None).cast(MONEY_TOTAL_TYPE)
        )
        measures = named(
            {"row_count": weighted_count(combined_df), "total_value": total_value}
        )
        return combined_df.groupBy(F.lit(model).alias("model"), "outcome").agg(
            *measures
        )

    return union_all(
        compute_model_totals(model, amount_column)
        for model, amount_column in _AMOUNT_COLUMNS.items()
    )


@job
def publish_tested_core(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish a star schema that passes all data tests, quarantine the other rows, and return totals for both."""
    warehouse = warehouse or Warehouse.trial(spark)
    publish_tested_tables(warehouse, open_models(spark, data_dir))
    return compute_outcome_totals(warehouse)
