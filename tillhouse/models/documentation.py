"""Model and column descriptions, persisted as table metadata and read back for the data dictionary."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, lit

from tillhouse.models.stored import StoredModels
from tillhouse.operators.frames import create_local_df, union_all
from tillhouse.storage.warehouse import Warehouse


class Description(NamedTuple):
    """A model's description and the columns that define its grain."""

    text: str
    grain: tuple[str, ...]


MODELS = {
    "dim_customers": Description(
        "Who the customers are and what they have bought in all. One row per customer account.",
        ("customer_key",),
    ),
    "dim_products": Description(
        "Today's catalog, with prices and the center that ships each product. One row per product.",
        ("product_key",),
    ),
    "dim_distribution_centers": Description(
        "Where goods are shipped from. One row per fulfilment center.",
        ("distribution_center_key",),
    ),
    "dim_dates": Description(
        "Calendar attributes. One row per day on which anything was ordered, shipped or delivered.",
        ("date_key",),
    ),
    "dim_date_spine": Description(
        "Calendar attributes without gaps. One row per day from the first activity to the last.",
        ("date_key",),
    ),
    "fct_orders": Description(
        "Order headers with the gross totals of their units. One row per order, even an empty one.",
        ("order_key",),
    ),
    "fct_order_items": Description(
        "Sales with their cost, margin and fate. One row per sold unit that has an order.",
        ("order_item_key",),
    ),
    "mart_revenue_by_segment": Description(
        "Gross sales to known customers. One row per acquisition channel and country.",
        ("traffic_source", "country"),
    ),
    "mart_product_category_margin": Description(
        "Gross sales, margin and returns. One row per department and product category.",
        ("department", "category"),
    ),
}

# Column descriptions are shared: a column name has the same meaning in every model.
COLUMNS = {
    "customer_key": "Id of the customer account; joins to dim_customers.",
    "first_name": "Given name, as the customer entered it.",
    "last_name": "Family name, as the customer entered it.",
    "email": "Contact address; several accounts may share one, and it may be a placeholder.",
    "age": "How old the customer says they are, in years.",
    "gender": "As recorded on the account, normally M or F.",
    "city": "Town of the customer's address.",
    "state": "Region of the customer's address.",
    "postal_code": "Postcode of the customer's address, as text to keep leading zeros.",
    "country": "Where the customer lives, spelled as in the source.",
    "traffic_source": "The marketing channel through which the customer signed up.",
    "customer_created_at": "When the account was opened, in UTC.",
    "lifetime_order_count": "Distinct orders among the customer's units; null if they never bought.",
    "lifetime_units": "Units ever sold to the customer, cancelled and returned ones included; null if none.",
    "lifetime_order_value": "Sum of the prices of all the customer's units; null if none has a price.",
    "first_order_date": "UTC day of the customer's earliest unit.",
    "most_recent_order_date": "UTC day of the customer's latest unit.",
    "product_key": "Id of the catalog entry; joins to dim_products.",
    "product_name": "Title under which the product is listed.",
    "brand": "The label that the product is sold under.",
    "category": "Kind of product in the catalog when the row was loaded; null for an unknown product.",
    "department": "Who the product is for, such as Women; null for an unknown product.",
    "sku": "Stock-keeping code, which the source sometimes reuses.",
    "cost": "What the store pays for one unit today.",
    "retail_price": "Today's list price of one unit.",
    "list_margin": "List price minus cost: what one undiscounted sale earns.",
    "distribution_center_key": "Id of the center that ships the product; joins to dim_distribution_centers.",
    "distribution_center_name": "What the fulfilment center is called; null for an unknown one.",
    "latitude": "Degrees north of the equator at which the center lies.",
    "longitude": "Degrees east of Greenwich at which the center lies.",
    "date_key": "The day itself; a fact's order_date joins to it.",
    "calendar_date": "The same day as date_key, for display.",
    "year": "Calendar year in which the day falls.",
    "quarter": "Quarter of the calendar year, from 1 to 4.",
    "month": "Month of the year, from 1 for January.",
    "month_name": "The month written out in English.",
    "day_of_month": "Position of the day in its month, from 1.",
    "day_of_week": "Position of the day in its week, from 1 for Sunday to 7 for Saturday.",
    "day_name": "The weekday in three English letters, such as Mon.",
    "is_weekend": "True on Saturdays and Sundays.",
    "is_observed": "True if anything was ordered, shipped or delivered that day.",
    "order_key": "Id of the order header; joins to fct_orders.",
    "order_date": "UTC day on which this row's order or unit was created; a unit's can differ from its order's.",
    "order_status": "Stage that the order as a whole has reached, such as Shipped.",
    "num_items": "How many units the header declares, which may differ from item_count.",
    "shipped_at": "When it left the center, in UTC; null until then.",
    "delivered_at": "When it reached the customer, in UTC; null until then.",
    "returned_at": "When it came back, in UTC; null unless it did.",
    "item_count": "Units actually recorded for the order; null if there are none.",
    "total_revenue": "Sum of the units' sale prices, before cancellations and returns.",
    "total_gross_margin": "Sum of sale price minus cost, over the units that have both.",
    "returned_item_count": "The order's units that have a return time; null if it has no units.",
    "order_item_key": "Id of one physical unit that was sold.",
    "item_status": "Stage that this unit has reached, which can differ from its order's.",
    "item_created_at": "When the unit was sold, in UTC. Incremental loads go by this time.",
    "is_returned": "True when the unit has a return time, whatever its status says.",
    "sale_price": "What the customer was charged for the unit.",
    "unit_cost": "The product's cost when the unit was loaded; null for an unknown product.",
    "gross_margin": "Sale price minus unit cost; null if either is missing.",
    "order_count": "Distinct orders that have a unit in the group.",
    "units_sold": "Number of units in the group, whatever their status.",
    "avg_order_value": "Revenue per distinct order, rounded to the cent.",
    "gross_margin_pct": "Total margin as a fraction of total revenue, to four places.",
    "units_returned": "Units in the group that have a return time.",
    "return_rate": "Returned units as a fraction of units sold, to four places.",
}

DICTIONARY_COLUMNS = """model string, column_name string, position bigint, data_type string, in_grain boolean,
    model_description string, column_description string, row_count bigint, null_count bigint"""


def with_column_metadata(name: str, df: DataFrame) -> DataFrame:
    """Attach ``comment`` and ``in_grain`` metadata to each column of a model."""
    by_column = {
        column: {"comment": COLUMNS[column], "in_grain": column in MODELS[name].grain}
        for column in df.columns
    }
    return df.select(
        *(
            col(column).alias(column, metadata=metadata)
            for column, metadata in by_column.items()
        )
    )


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of each documented model, with row and null counts, using only stored tables."""
    stored = StoredModels(warehouse)
    tables = {name: stored.tables_of(name)[0] for name in stored.names()}
    schemas = {
        name: warehouse.schema(table)
        for name, table in tables.items()
        if warehouse.description(table)
    }
    counts = [
        stored[name].agg(
            lit(name).alias("model"),
            count("*").alias("rows"),
            array(*map(count, schema.names)).alias("filled"),
        )
        for name, schema in schemas.items()
    ]
    entries = []
    for name, row_count, non_null_counts in (
        union_all(counts).collect() if counts else []
    ):
        for position, (field, non_null_count) in enumerate(
            zip(schemas[name], non_null_counts), start=1
        ):
            column_info = (
                field.name,
                position,
                field.dataType.simpleString(),
                field.metadata.get("in_grain", False),
            )
            descriptions = (
                warehouse.description(tables[name]),
                field.metadata.get("comment"),
            )
            entries.append(
                (
                    name,
                    *column_info,
                    *descriptions,
                    row_count,
                    row_count - non_null_count,
                )
            )
    return create_local_df(warehouse.spark, entries, DICTIONARY_COLUMNS)
