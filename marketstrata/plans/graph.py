"""The dependency graph of the 17 models, with their layers, inputs and descriptions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from marketstrata.models import bi, core, staging
from marketstrata.sources.declarations import SOURCES
from marketstrata.storage.warehouse import BI, CORE, STAGING


@dataclass(frozen=True)
class Model:
    """A view defined by SQL with ``{input}`` placeholders, or a table defined by a function of its inputs.

    The star schema is read far more often than it is built, so it is materialized as tables. Staging and BI
    models only reshape their inputs, so they are views.
    """

    name: str
    layer: str
    inputs: tuple[str, ...]
    definition: str | Callable[..., DataFrame]
    description: str

    @property
    def materialization(self) -> str:
        return "view" if isinstance(self.definition, str) else "table"


_STAGING_MODELS = tuple(
    Model(
        source.staging_view,
        STAGING,
        (source.raw_table,),
        staging.build_view_query(source),
        source.description,
    )
    for source in SOURCES
)
_CORE_MODELS = (
    Model(
        "dim_customers",
        CORE,
        ("stg_customers", "stg_geolocation"),
        core.dim_customers,
        "One row per customer_id, so per order placed, with the person behind it and their location.",
    ),
    Model(
        "dim_sellers",
        CORE,
        ("stg_sellers", "stg_geolocation"),
        core.dim_sellers,
        "One row per seller_id, with the seller's location.",
    ),
    Model(
        "dim_products",
        CORE,
        ("stg_products", "stg_category_translation"),
        core.dim_products,
        "One row per product_id, with its category in both languages and its measures.",
    ),
    Model(
        "fct_order_items",
        CORE,
        ("stg_order_items",),
        core.fct_order_items,
        "One row per order_id and order_item_id: a unit sold, with its product, seller and value.",
    ),
    Model(
        "fct_orders",
        CORE,
        (
            "stg_orders",
            "dim_customers",
            "stg_order_items",
            "stg_order_payments",
            "stg_order_reviews",
        ),
        core.fct_orders,
        "One row per order_id, with what it cost, what was paid, how it was rated and how it was delivered.",
    ),
)
_BI_MODELS = (
    Model(
        "bi_orders",
        BI,
        ("fct_orders", "dim_customers"),
        bi.ORDERS_QUERY,
        "Orders with address and purchase month: the base of the dashboard's cards and drill-downs.",
    ),
    Model(
        "bi_delivery_satisfaction",
        BI,
        ("fct_orders",),
        bi.build_delivery_satisfaction_query(),
        "Orders and mean review score per delivery outcome.",
    ),
    Model(
        "bi_reviews_by_state",
        BI,
        ("fct_orders", "dim_customers"),
        bi.build_reviews_by_state_query(),
        "Orders and mean review score per customer state.",
    ),
)

MODELS = {model.name: model for model in _STAGING_MODELS + _CORE_MODELS + _BI_MODELS}


def list_layer_models(layer: str) -> list[str]:
    """Return the names of the models in a layer."""
    return [model.name for model in MODELS.values() if model.layer == layer]


def plan_build_steps(targets: Iterable[str]) -> list[list[Model]]:
    """Topologically sort ``targets`` and their upstream models into steps that depend only on earlier steps."""
    upstream: dict[str, list[str]] = {}
    pending = list(targets)
    while pending:
        name = pending.pop()
        upstream[name] = [dep for dep in MODELS[name].inputs if dep in MODELS]
        pending += upstream[name]

    sorter = TopologicalSorter(upstream)
    sorter.prepare()
    steps = []
    while ready := sorter.get_ready():
        steps.append([MODELS[name] for name in sorted(ready)])
        sorter.done(*ready)
    return steps
