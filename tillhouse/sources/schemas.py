"""Required columns and target data types for each raw table."""

from tillhouse.functions.money import MONEY_TYPE

TIMESTAMP_TYPE = "timestamp_ntz"

USERS = "raw_users"
ORDERS = "raw_orders"
ORDER_ITEMS = "raw_order_items"
PRODUCTS = "raw_products"
CENTERS = "raw_distribution_centers"
ITEM_FEED = "order_item_feed"
PRODUCT_EXTRACTS = "product_extracts"
ITEM_ARRIVALS = "order_item_arrivals"
METRIC_REQUESTS = "metric_requests"

WAREHOUSE_SOURCES = (USERS, ORDERS, ORDER_ITEMS, PRODUCTS, CENTERS)

# For these sources, all files in an extract or delivery must be processed in the same micro-batch.
ATOMIC_DELIVERY_SOURCES = (PRODUCT_EXTRACTS, ITEM_ARRIVALS)

# Optional source partition column that holds the UTC date of ``created_at``.
CREATED_DATE = "created_date"

_LIFECYCLE_SCHEMA = {
    "created_at": TIMESTAMP_TYPE,
    "shipped_at": TIMESTAMP_TYPE,
    "delivered_at": TIMESTAMP_TYPE,
    "returned_at": TIMESTAMP_TYPE,
}

_ITEM_SCHEMA = {
    "id": "bigint",
    "order_id": "bigint",
    "user_id": "bigint",
    "product_id": "bigint",
    "inventory_item_id": "bigint",
    "status": "string",
    "sale_price": MONEY_TYPE,
    **_LIFECYCLE_SCHEMA,
}

_PRODUCT_SCHEMA = {
    "id": "bigint",
    "name": "string",
    "brand": "string",
    "category": "string",
    "department": "string",
    "sku": "string",
    "cost": MONEY_TYPE,
    "retail_price": MONEY_TYPE,
    "distribution_center_id": "bigint",
}

SOURCE_SCHEMAS: dict[str, dict[str, str]] = {
    USERS: {
        "id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "age": "bigint",
        "gender": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "country": "string",
        "traffic_source": "string",
        "created_at": TIMESTAMP_TYPE,
    },
    ORDERS: {
        "order_id": "bigint",
        "user_id": "bigint",
        "status": "string",
        "num_of_item": "bigint",
        **_LIFECYCLE_SCHEMA,
    },
    ORDER_ITEMS: _ITEM_SCHEMA,
    PRODUCTS: _PRODUCT_SCHEMA,
    CENTERS: {
        "id": "bigint",
        "name": "string",
        "latitude": "double",
        "longitude": "double",
    },
    ITEM_FEED: {
        "change_id": "bigint",
        "batch_no": "bigint",
        "changed_at": TIMESTAMP_TYPE,
        "is_deleted": "boolean",
        **_ITEM_SCHEMA,
    },
    PRODUCT_EXTRACTS: {**_PRODUCT_SCHEMA, "extracted_at": TIMESTAMP_TYPE},
    ITEM_ARRIVALS: {**_ITEM_SCHEMA, "arrived_at": TIMESTAMP_TYPE},
    METRIC_REQUESTS: {
        "request_id": "bigint",
        "time_grain": "string",
        "group_by": "array<string>",
        "filters": "array<struct<dimension:string,value:string>>",
        "first_day": "date",
        "last_day": "date",
    },
}


def declared_schema(name: str) -> str:
    """Return a source's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SOURCE_SCHEMAS[name].items()
    )
