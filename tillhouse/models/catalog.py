"""Registry of models, their transformations and their dependencies."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import getitem

from pyspark.sql import DataFrame

from tillhouse.models import dimensions, facts, intermediate, marts, staging
from tillhouse.models.documentation import MODELS, with_column_metadata
from tillhouse.models.stored import ItemTable, StoredModels
from tillhouse.operators.joins import filter_by_key_ranges
from tillhouse.session import run_in_parallel
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import (
    CENTERS,
    SOURCE_SCHEMAS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    USERS,
)
from tillhouse.storage.changes import Change, Replace
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A model's transformation and dependencies.

    ``derive`` is called with ``inputs`` in order. ``also_needs`` lists models referenced only by foreign key.
    """

    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    also_needs: tuple[str, ...] = ()


CATALOG = {
    "stg_customers": Model(staging.stage_customers, (USERS,)),
    "stg_orders": Model(staging.stage_orders, (ORDERS,)),
    "stg_order_items": Model(staging.stage_order_items, (ORDER_ITEMS,)),
    "stg_products": Model(staging.stage_products, (PRODUCTS,)),
    "stg_distribution_centers": Model(staging.stage_centers, (CENTERS,)),
    "int_customer_orders": Model(intermediate.customer_lifetimes, ("stg_order_items",)),
    "int_order_items_enriched": Model(
        intermediate.enriched_items,
        ("stg_order_items", "stg_orders", "stg_products", "stg_distribution_centers"),
    ),
    "dim_customers": Model(
        dimensions.customer_dimension, ("stg_customers", "stg_order_items")
    ),
    "dim_products": Model(
        dimensions.product_dimension, ("stg_products", "stg_distribution_centers")
    ),
    "dim_distribution_centers": Model(
        dimensions.center_dimension, ("stg_distribution_centers",)
    ),
    "dim_dates": Model(dimensions.date_dimension, ("stg_orders", "stg_order_items")),
    "dim_date_spine": Model(dimensions.date_spine, ("stg_orders", "stg_order_items")),
    "fct_orders": Model(
        facts.order_fact,
        ("stg_orders", "stg_order_items", "stg_products"),
        also_needs=("stg_distribution_centers",),
    ),
    "fct_order_items": Model(
        facts.item_fact,
        ("stg_order_items", "stg_orders", "stg_products"),
        also_needs=("stg_distribution_centers",),
    ),
    "mart_revenue_by_segment": Model(
        marts.segment_mart, ("fct_order_items", "dim_customers")
    ),
    "mart_product_category_margin": Model(marts.category_mart, ("fct_order_items",)),
}

STAGING = (
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "stg_distribution_centers",
)
DIMENSIONS = ("dim_customers", "dim_products", "dim_distribution_centers", "dim_dates")
FACTS = ("fct_orders", "fct_order_items")
MARTS = ("mart_revenue_by_segment", "mart_product_category_margin")
TABLES = (*DIMENSIONS, *FACTS, *MARTS)

REVENUE_COLUMNS = {
    "fct_order_items": "sale_price",
    "fct_orders": "total_revenue",
    "mart_revenue_by_segment": "total_revenue",
    "mart_product_category_margin": "total_revenue",
}

# The snapshot accumulates history across runs, so it cannot be rebuilt from its upstream model.
SNAPSHOT = "snap_products"


def parents(name: str) -> set[str]:
    """Return the direct upstream models, which must be valid before ``name`` is built."""
    if name == SNAPSHOT:
        return {"stg_products"}
    if name not in CATALOG:
        raise ValueError(
            f"Unknown model {name!r}; choose from {sorted([*CATALOG, SNAPSHOT])}"
        )
    return {
        parent
        for parent in (*CATALOG[name].inputs, *CATALOG[name].also_needs)
        if parent in CATALOG
    }


def with_ancestors(name: str) -> set[str]:
    """Return ``name`` and all of its transitive upstream models."""
    return {name}.union(*map(with_ancestors, parents(name)))


class Models:
    """Resolves models by name, reading stored ones from the warehouse and deriving the rest lazily."""

    def __init__(self, sources: Sources, warehouse: Warehouse | None = None):
        self.sources = sources
        self.warehouse = warehouse
        self._stored = {} if warehouse is None else StoredModels(warehouse)
        self._computed: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.sources.table(name)
        if name in self._stored:
            return self._stored[name]
        return self._computed[name] if name in self._computed else self.derive(name)

    def computed_once(self, name: str) -> "Models":
        """Materialize a model in scratch storage for reuse, unless it is already stored or materialized."""
        if name not in self._stored and name not in self._computed:
            self._computed[name] = materialize(self.derive(name))
        return self

    def facts_of(self, items: DataFrame, *extra_columns: str) -> DataFrame:
        """Build item fact rows for a materialized batch of staged items, pruning orders to its key ranges."""
        orders = filter_by_key_ranges(self["stg_orders"], items, "order_key")
        # Shuffling one batch is cheaper than building a packed lookup of the whole product catalog.
        return facts.item_fact(
            items, orders, self["stg_products"], *extra_columns, join=DataFrame.join
        )

    def derive(self, name: str) -> DataFrame:
        """Recompute a model from its inputs, even if it is already stored."""
        model = CATALOG[name]
        # Resolve inputs in parallel, since opening a source runs a small job to read its schema.
        return model.derive(
            *run_in_parallel(
                self.sources.spark,
                [partial(getitem, self, name) for name in model.inputs],
            )
        )

    def rebuild(self, name: str) -> list[Change]:
        """Return the changes that fully refresh a stored model's data and documentation."""
        df = with_column_metadata(name, self.derive(name))
        description = MODELS[name].text
        if name == facts.ITEM_FACT:
            return ItemTable(self.warehouse, name).rebuild(
                df, facts.BY_ORDER_MONTH, description
            )
        return [Replace(name, df, description=description)]

    def expose(self, name: str) -> DataFrame:
        """Register a model as a temporary view and return its DataFrame."""
        df = self[name]
        df.createOrReplaceTempView(name)
        return df
