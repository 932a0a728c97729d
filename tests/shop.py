"""Builders for small test source tables. All names, addresses and emails are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet

from tillhouse.sources.schemas import SOURCE_SCHEMAS, USERS

FILTER_TYPE = pyarrow.struct({"dimension": pyarrow.string(), "value": pyarrow.string()})
ARROW_TYPES = {
    "array<string>": pyarrow.list_(pyarrow.string()),
    "array<struct<dimension:string,value:string>>": pyarrow.list_(FILTER_TYPE),
    "bigint": pyarrow.int64(),
    "boolean": pyarrow.bool_(),
    "date": pyarrow.date32(),
    "decimal(18,2)": pyarrow.decimal128(18, 2),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}
UNDECLARED_COLUMNS = {
    USERS: {"street_address": "string", "latitude": "double", "longitude": "double"}
}
PARSERS = {
    "date": date.fromisoformat,
    "decimal(18,2)": Decimal,
    "timestamp_ntz": datetime.fromisoformat,
}


def append_rows(source_dir, table: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Decimals, dates and timestamps may be strings; missing columns are null."""
    column_types = SOURCE_SCHEMAS[table] | UNDECLARED_COLUMNS.get(table, {})
    parsed_rows = [
        {
            name: PARSERS.get(column_types[name], str)(v) if isinstance(v, str) else v
            for name, v in row.items()
        }
        for row in rows
    ]
    schema = pyarrow.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    table_dir = Path(source_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Write to a hidden file and rename it, so a streaming reader never sees a partial file.
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(parsed_rows, schema), table_dir / f".{name}"
    )
    (table_dir / f".{name}").rename(table_dir / name)


def write(source_dir, **tables: list[dict]) -> str:
    """Write all source tables and return their directory. Tables not provided are written empty."""
    assert tables.keys() <= SOURCE_SCHEMAS.keys()
    for table in SOURCE_SCHEMAS:
        append_rows(source_dir, table, tables.get(table, []))
    return str(source_dir)


def user(id, **values) -> dict:
    return {
        "id": id,
        "gender": "F",
        "traffic_source": "Search",
        "country": "US",
        "created_at": "2023-01-01",
    } | values


def order(order_id, user_id=1, **values) -> dict:
    return {
        "order_id": order_id,
        "user_id": user_id,
        "status": "Complete",
        "created_at": "2024-01-05",
    } | values


def item(id, order_id=100, **values) -> dict:
    defaults = {
        "user_id": 1,
        "product_id": 10,
        "status": "Complete",
        "sale_price": "50.00",
        "created_at": "2024-01-05",
    }
    return {"id": id, "order_id": order_id} | defaults | values


def product(id, **values) -> dict:
    defaults = {
        "name": "Jeans",
        "category": "Jeans",
        "department": "Men",
        "cost": "20.00",
        "retail_price": "50.00",
    }
    return {"id": id, "distribution_center_id": 1} | defaults | values


def change(
    change_id, batch_no, item_row, is_deleted=False, changed_at="2024-02-01"
) -> dict:
    return {
        "change_id": change_id,
        "batch_no": batch_no,
        "changed_at": changed_at,
        "is_deleted": is_deleted,
    } | item_row


def request(request_id, *filters: tuple, **values) -> dict:
    return {"request_id": request_id, "filters": list(filters) or None} | values


def make_clean_tables() -> dict[str, list[dict]]:
    """Return source tables that pass every data test and audit."""
    return {
        "raw_users": [user(1), user(2, gender="M", country="DE")],
        "raw_orders": [order(100), order(101, 2, created_at="2024-02-10")],
        "raw_order_items": [
            item(1),
            item(2, product_id=11),
            item(3, 101, user_id=2, created_at="2024-02-10"),
        ],
        "raw_products": [product(10), product(11, category="Socks")],
        "raw_distribution_centers": [{"id": 1, "name": "North"}],
    }


def flawed() -> dict[str, list[dict]]:
    """Return source tables with one case of each data quality issue, small enough to verify every model by hand."""
    shipping_times = {
        "shipped_at": "2024-01-07 08:00",
        "delivered_at": "2024-01-09 08:00",
    }
    return {
        "raw_users": [
            user(1),
            user(2, gender="M"),
            user(3, gender="X", traffic_source="Email", country=None),
            user(4, gender=None, traffic_source="Email", country="DE"),
        ],
        "raw_products": [
            product(10),
            product(11, cost=None, retail_price="30.00", distribution_center_id=9),
            product(
                12,
                department="Women",
                category="Socks",
                cost="2.00",
                retail_price="0.00",
            ),
        ],
        "raw_orders": [
            order(100, 1, created_at="2024-01-05 23:00"),
            order(101, 2, created_at="2024-01-07 10:00", status="Cancelled"),
            order(102, 3, created_at="2024-01-08 09:00", status="Shipped"),
            order(103, 1, created_at="2024-01-10 09:00", status="Processing"),
            order(104, 99, created_at="2024-01-08 12:00", status="Lost"),
        ],
        "raw_order_items": [
            item(1, created_at="2024-01-05 23:30", **shipping_times),
            item(
                2,
                product_id=11,
                sale_price="30.00",
                created_at="2024-01-06 00:30",
                **shipping_times,
            )
            | {"status": "Returned", "returned_at": "2024-01-20 08:00"},
            item(
                3,
                101,
                user_id=2,
                status="Cancelled",
                sale_price="45.01",
                created_at="2024-01-07 10:00",
            ),
            item(
                4,
                102,
                user_id=3,
                product_id=12,
                sale_price="0.00",
                created_at="2024-01-08 09:00",
            )
            | {"status": "Shipped", "shipped_at": "2024-01-09 08:00"},
            item(
                5,
                102,
                user_id=3,
                product_id=77,
                status="Returned",
                sale_price=None,
                created_at="2024-01-08 09:00",
            ),
            item(6, 999, sale_price="10.00", created_at="2024-01-12 08:00"),
            item(7, 104, user_id=99, sale_price="25.00", created_at="2024-01-08 12:00"),
        ],
        "raw_distribution_centers": [{"id": 1, "name": "North"}],
    }


class _MessyDataGenerator(random.Random):
    """Generates rows from small value pools so that ties, duplicates and boundary values are common."""

    # Month and year boundaries, a leap day, and local times skipped or repeated by DST transitions.
    MOMENTS = [
        datetime.fromisoformat(text)
        for text in (
            "2023-03-12 02:30",
            "2023-11-05 01:30",
            "2023-12-31 23:59:59.999999",
            "2024-02-29",
            "2024-03-10 02:15",
            "2024-07-01",
            "2024-10-01",
            "2024-11-30 23:50",
            "2024-12-29",
        )
    ]
    SPANS = [
        timedelta(hours=hours)
        for hours in (0, 0, 0, 1 / 6, -6, 72, 96, 28 * 24, -28 * 24, 30 * 24, 90 * 24)
    ]
    STATUSES = [
        "Complete",
        "Complete",
        "Shipped",
        "Processing",
        "Cancelled",
        "Returned",
        "returned",
        " Cancelled",
        "",
    ]

    def near(self, timestamp: datetime) -> datetime:
        return (
            timestamp
            + self.choice(self.SPANS)
            + timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        )

    def gappy(self, row: dict, *required_columns: str) -> dict:
        return {
            name: (
                None if name not in required_columns and self.random() < 0.06 else value
            )
            for name, value in row.items()
        }

    def with_repeats(self, make_row, keys) -> list[dict]:
        rows = [make_row(key) for key in [*keys, *self.sample(keys, len(keys) // 10)]]
        rows += self.choices(rows, k=len(keys) // 8)
        return self.sample(rows, len(rows))

    def journey(self, created_at: datetime) -> dict:
        timestamps = {"created_at": created_at}
        for column in ("shipped_at", "delivered_at", "returned_at")[
            : self.randint(0, 3)
        ]:
            timestamps[column] = created_at = self.near(created_at)
        return timestamps | {"status": self.choice(self.STATUSES)}

    def user(self, id: int) -> dict:
        values = {
            "first_name": self.choice(["Änne", " änne", "Bo", "", "ミル"]),
            "last_name": self.choice(["Vey", "VEY "]),
            "email": self.choice(
                [f"u{id}@mail.example"] * 4
                + [f" U{id // 2}@mail.example", "None@mail.example", " "]
            ),
            "age": self.choice([-1, 25, 60, 400]),
            "gender": self.choice("MMMFFFfX"),
            "postal_code": self.choice(["007", "7"]),
            "country": self.choice(["US", "US", "us ", "Côte"]),
            "traffic_source": self.choice(["Search", "Email"]),
            "created_at": self.choice(self.MOMENTS),
            "street_address": self.choice(["1 Elm Way", '2 "Oak"\nRoad']),
            "latitude": self.choice([0.0, 48.1, -90.0, 91.0]),
            "longitude": self.choice([11.6, 180.0, -73.9]),
        }
        return self.gappy(user(id, **values), "id")

    def product(self, id: int) -> dict:
        values = {
            "name": self.choice(["Slim Jeans", "Wool Socks"]),
            "category": self.choice(["Jeans", "Jeans", "Socks", "socks", "Écharpes"]),
            "department": self.choice(["Men", "Men", "Women"]),
            "cost": self.choice(["20.00", "20.00", "0.01"]),
            "retail_price": self.choice(["50.00", "50.00", "9.99"]),
            "distribution_center_id": self.randint(1, 4),
        }
        return self.gappy(product(id, **values), "id")

    def order(self, order_id: int) -> dict:
        lifecycle = self.journey(self.MOMENTS[order_id % len(self.MOMENTS)])
        return self.gappy(
            order(
                order_id,
                self.buyer(order_id),
                num_of_item=self.randint(1, 3),
                **lifecycle,
            ),
            "order_id",
        )

    def buyer(self, order_id: int) -> int:
        return 1 if order_id % 2 else order_id % 43

    def item(self, id: int) -> dict:
        order_id = self.randint(1, 210) if self.random() < 0.9 else 7
        values = {
            "user_id": (
                self.buyer(order_id) if self.random() < 0.9 else self.randint(1, 5)
            ),
            "product_id": self.choice([1, self.randint(1, 22)]),
            "inventory_item_id": self.randint(1, 30),
            "sale_price": self.choice(
                ["50.00", "50.00", "9.99", "0.01", "0.00", "-50.00"]
            ),
        }
        lifecycle = self.journey(self.near(self.MOMENTS[order_id % len(self.MOMENTS)]))
        return self.gappy(item(id, order_id, **values, **lifecycle), "id")

    def change(self, change_id: int) -> dict:
        row = self.item(self.randint(360, 440))
        batch_no = self.choice([2, 3, 7])
        if self.random() < 0.4:
            row |= self.journey(
                datetime(2025, 3, 27) + timedelta(days=self.randint(0, batch_no + 1))
            )
        return change(
            change_id,
            batch_no,
            row,
            self.random() < 0.15,
            self.near(datetime(2025, 1, 1)),
        )

    def arrival(self, id: int) -> dict:
        row = self.item(id)
        arrived_at = self.near(row["created_at"] or self.choice(self.MOMENTS))
        return row | {
            "arrived_at": arrived_at.replace(minute=0, second=0, microsecond=0)
        }

    def request(self, request_id: int) -> dict:
        valid_filters = [
            ("category", "Jeans"),
            ("category", None),
            ("country", "US"),
            ("item_status", "Complete"),
        ]
        values = {
            "time_grain": self.choice(
                [None, "day", "week", "month", "quarter", "year", "Year"]
            ),
            "group_by": self.choices(
                ["brand", "department", "distribution_center_name", "gender"],
                k=request_id % 4,
            ),
            "first_day": self.choice([None, None, "2024-02-29"]),
            "last_day": self.choice([None, None, "2023-12-31", "2024-07-01"]),
        }
        return request(
            request_id,
            *self.choices([*valid_filters * 3, (None, "US")], k=request_id % 3),
            **values,
        )


def messy(seed: int = 0) -> dict[str, list[dict]]:
    """Generate random source tables with nulls, duplicates, conflicts, orphans, skewed keys and boundary timestamps."""
    generator = _MessyDataGenerator(seed)
    changes = [generator.change(change_id) for change_id in range(150)]
    catalog, extracts = {id: generator.product(id) for id in range(1, 21)}, []
    for extracted_at in generator.MOMENTS[1:8:2]:
        catalog |= {
            id: generator.product(id) for id in generator.sample(sorted(catalog), 8)
        }
        products = generator.sample(list(catalog.values()), 16)
        rows = [
            *products,
            products[0],
            generator.product(products[1]["id"]),
            products[2] | {"sku": "relabelled"},
        ]
        extracts += [row | {"extracted_at": extracted_at} for row in rows]
    return {
        "raw_users": generator.with_repeats(generator.user, range(1, 41)),
        "raw_orders": generator.with_repeats(generator.order, range(1, 201)),
        "raw_order_items": generator.with_repeats(generator.item, range(1, 401)),
        "raw_products": generator.with_repeats(generator.product, range(1, 21)),
        "raw_distribution_centers": [
            {"id": 1, "name": "North", "latitude": 48.1, "longitude": 11.6},
            {"id": 2, "name": None, "latitude": 0.0, "longitude": 0.0},
            {"id": 3, "name": " Shed"},
        ],
        "order_item_feed": generator.sample(changes + changes[:20], 170),
        "product_extracts": extracts,
        "order_item_arrivals": _with_redeliveries(
            generator.with_repeats(generator.arrival, range(1, 301))
        ),
        "metric_requests": [generator.request(request_id) for request_id in range(24)],
    }


def _with_redeliveries(arrivals: list[dict]) -> list[dict]:
    return arrivals + [
        row | {"arrived_at": row["arrived_at"] + timedelta(days=200)}
        for row in arrivals[:30]
    ]
