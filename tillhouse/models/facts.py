"""Item and order fact tables. Both report gross revenue, with no filtering by status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillhouse.functions.money import MONEY_TOTAL_TYPE
from tillhouse.models.intermediate import Join, enrich_items_with_costs
from tillhouse.operators.lookups import packed_join, with_totals
from tillhouse.storage.changes import by_month

ITEM_FACT = "fct_order_items"
BY_ORDER_MONTH = by_month("order_date")

# Output columns of the item fact, in order.
ITEM_FACT_COLUMNS = (
    "order_item_key",
    "order_key",
    "customer_key",
    "product_key",
    "category",
    "department",
    "distribution_center_key",
    "item_status",
    "order_date",
    "item_created_at",
    "shipped_at",
    "delivered_at",
    "returned_at",
    "is_returned",
    "sale_price",
    "unit_cost",
    "gross_margin",
)


def item_fact(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    *carried: str,
    join: Join = packed_join
) -> DataFrame:
    """Return one row per sold unit with a matching order. ``carried`` lists extra item columns to pass through."""
    order_lines = join(items, orders.select("order_key"), "order_key", "inner")
    product_lookup = products.select(
        "product_key", "category", "department", "distribution_center_key", "cost"
    )
    return enrich_items_with_costs(order_lines, product_lookup, join).selectExpr(
        *ITEM_FACT_COLUMNS, *carried
    )


def is_cancelled() -> Column:
    """Return a predicate matching cancelled staged items or fact rows. A null status evaluates to false."""
    return col("item_status").eqNullSafe("Cancelled")


def order_fact(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Return every order header with its line totals, which are null for orders without items.

    Duplicate headers fan out their lines, as in the item fact. Items are pre-aggregated and the totals
    multiplied by the header count, so only one row per order is shuffled for the join to the headers.
    """
    order_totals = (
        enrich_items_with_costs(
            items, products.select("product_key", "cost"), packed_join
        )
        .groupBy("order_key")
        .agg(
            count("*").alias("units"),
            F.sum("sale_price").alias("revenue"),
            F.sum("gross_margin").alias("margin"),
            count_if("is_returned").alias("returns"),
        )
    )
    duplicate_orders = (
        orders.groupBy("order_key")
        .agg(count("*").alias("headers"))
        .filter("headers > 1")
    )
    header_count = coalesce("headers", lit(1))
    measures = order_totals.join(duplicate_orders, "order_key", "left").select(
        "order_key",
        (col("units") * header_count).alias("item_count"),
        (col("revenue") * header_count).cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
        (col("margin") * header_count)
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_gross_margin"),
        (col("returns") * header_count).alias("returned_item_count"),
    )
    order_headers = orders.select(
        "order_key",
        "customer_key",
        "order_date",
        "order_status",
        "num_items",
        "shipped_at",
        "delivered_at",
        "returned_at",
    )
    return with_totals(order_headers, measures, "order_key")
