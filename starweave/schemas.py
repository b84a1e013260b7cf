"""Declared schemas of the order feeds, the staging table, the star and the mart.

Every input column is nullable so that dirty rows load and can be reported on,
instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
AVERAGE_MONEY = T.DecimalType(10, 2)
MEDIAN_DAYS = T.DecimalType(10, 1)


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(15,2)": MONEY,
    "decimal(10,2)": AVERAGE_MONEY,
    "decimal(10,1)": MEDIAN_DAYS,
}


def _fields(spec: str) -> list[T.StructField]:
    out = []
    for part in spec.replace("decimal(15, 2)", "decimal(15,2)").split(", "):
        name, type_name = part.strip().split()
        out.append(T.StructField(name, _TYPES[type_name], True))
    return out


ORDER_COLS = "order_id bigint, order_created_date date, order_completion_date date, order_status string"
CRAFTSMAN_COLS = (
    "craftsman_id bigint, craftsman_name string, craftsman_address string, "
    "craftsman_birthday date, craftsman_email string"
)
PRODUCT_COLS = (
    "product_id bigint, product_name string, product_description string, "
    "product_type string, product_price decimal(15,2)"
)
CUSTOMER_COLS = (
    "customer_id bigint, customer_name string, customer_address string, "
    "customer_birthday date, customer_email string"
)
ARRIVED = "arrived_at timestamp_ntz"


def _schema(*groups: str) -> T.StructType:
    fields: list[T.StructField] = []
    for group in groups:
        fields.extend(_fields(group))
    return T.StructType(fields)


# The eight source tables of the four order feeds.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "market_wide": _schema(ORDER_COLS, CRAFTSMAN_COLS, PRODUCT_COLS, CUSTOMER_COLS, ARRIVED),
    "masters_products": _schema(CRAFTSMAN_COLS, PRODUCT_COLS),
    "orders_customers": _schema(
        ORDER_COLS, "craftsman_id bigint, product_id bigint", CUSTOMER_COLS, ARRIVED
    ),
    "market_orders": _schema(ORDER_COLS, "craftsman_id bigint", PRODUCT_COLS, "customer_id bigint", ARRIVED),
    "market_craftsmen": _schema(CRAFTSMAN_COLS),
    "market_customers": _schema(CUSTOMER_COLS),
    "external_orders": _schema(ORDER_COLS, CRAFTSMAN_COLS, PRODUCT_COLS, "customer_id bigint", ARRIVED),
    "external_customers": _schema(CUSTOMER_COLS),
}

# Order (delivery) table of each source, by source number.
ORDER_TABLES: dict[int, str] = {
    1: "market_wide",
    2: "orders_customers",
    3: "market_orders",
    4: "external_orders",
}

STAGING_SCHEMA = _schema("source int", ORDER_COLS, CRAFTSMAN_COLS, PRODUCT_COLS, CUSTOMER_COLS, ARRIVED)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]

FACT_COLUMNS = [
    "order_id",
    "product_id",
    "craftsman_id",
    "customer_id",
    "order_created_date",
    "order_completion_date",
    "order_status",
]

MART_SCHEMA = _schema(
    "id bigint, customer_id bigint, customer_name string, customer_address string, "
    "customer_birthday date, customer_email string, customer_money_spent decimal(15,2), "
    "platform_money decimal(15,2), count_order bigint, avg_price_order decimal(10,2), "
    "median_time_order_completed decimal(10,1), top_product_category string, "
    "favourite_craftsman bigint, count_order_created bigint, count_order_in_progress bigint, "
    "count_order_delivery bigint, count_order_done bigint, count_order_not_done bigint, "
    "report_period string"
)
MART_COLUMNS = [f.name for f in MART_SCHEMA.fields]
REPORT_COLUMNS = MART_COLUMNS[1:]
MART_KEY = ["customer_id", "report_period"]

# The order statuses the reports count by name, in lifecycle order.
KNOWN_STATUSES = ["created", "in progress", "delivery", "done"]
