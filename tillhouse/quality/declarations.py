"""Data test declarations for the models."""

from dataclasses import dataclass

# Accepted values. Matching is sensitive to case and whitespace.
ORDER_STATUSES = ("Complete", "Processing", "Shipped", "Cancelled", "Returned")
GENDERS = ("M", "F")

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class DataTest:
    """A data quality test on a single column. All kinds except ``not_null`` ignore nulls.

    ``relationships`` checks that values exist in ``parent_column`` of ``parent``, which defaults to
    the column of the same name. ``accepted_values`` checks that they are in ``values``.
    """

    model: str
    column: str
    kind: str
    parent: str | None = None
    parent_column: str | None = None
    values: tuple[str, ...] = ()

    @property
    def models(self) -> set[str]:
        """The models that must exist for the test to run."""
        return {self.model, self.parent or self.model}


PRIMARY_KEYS = {
    "stg_customers": "customer_key",
    "stg_orders": "order_key",
    "stg_order_items": "order_item_key",
    "stg_products": "product_key",
    "stg_distribution_centers": "distribution_center_key",
    "dim_customers": "customer_key",
    "dim_products": "product_key",
    "dim_distribution_centers": "distribution_center_key",
    "dim_dates": "date_key",
    "fct_orders": "order_key",
    "fct_order_items": "order_item_key",
}

DATA_TESTS = (
    *(
        DataTest(model, key, kind)
        for model, key in PRIMARY_KEYS.items()
        for kind in (NOT_NULL, UNIQUE)
    ),
    DataTest("stg_orders", "customer_key", NOT_NULL),
    DataTest("stg_orders", "customer_key", RELATIONSHIPS, parent="stg_customers"),
    DataTest("stg_orders", "order_status", ACCEPTED_VALUES, values=ORDER_STATUSES),
    DataTest("stg_order_items", "order_key", NOT_NULL),
    DataTest("stg_order_items", "order_key", RELATIONSHIPS, parent="stg_orders"),
    DataTest("stg_order_items", "product_key", NOT_NULL),
    DataTest("stg_order_items", "customer_key", NOT_NULL),
    DataTest("dim_customers", "gender", ACCEPTED_VALUES, values=GENDERS),
    DataTest("fct_orders", "customer_key", NOT_NULL),
    DataTest("fct_orders", "customer_key", RELATIONSHIPS, parent="dim_customers"),
    DataTest("fct_order_items", "order_key", NOT_NULL),
    DataTest("fct_order_items", "order_key", RELATIONSHIPS, parent="fct_orders"),
    DataTest("fct_order_items", "product_key", NOT_NULL),
    DataTest("fct_order_items", "product_key", RELATIONSHIPS, parent="dim_products"),
    DataTest("fct_order_items", "customer_key", NOT_NULL),
    DataTest("mart_revenue_by_segment", "total_revenue", NOT_NULL),
    DataTest("mart_product_category_margin", "total_revenue", NOT_NULL),
)

# Multi-column grains, which the single-column tests do not cover.
COMPOSITE_GRAINS = {
    "mart_revenue_by_segment": ("traffic_source", "country"),
    "mart_product_category_margin": ("department", "category"),
    "fct_order_items": ("order_key", "order_item_key"),
    "stg_order_items": ("order_key", "inventory_item_id"),
    "product_extracts": ("id", "extracted_at"),
}
