"""The shop's table model: declared column types, load columns, links and tracked columns.

Every source table carries three load columns (the extract date, the load time and the
landed file). Business columns are everything else. Types are declared so that landing
CSV can be read back without inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAD_COLUMNS = ("ingestion_date", "_loaded_at", "_input_file_name")

# Business columns of the ten source tables, in landed order, as Spark DDL types.
TABLE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "categories": (("id", "bigint"), ("name", "string"), ("description", "string")),
    "customers": (("id", "bigint"), ("name", "string"), ("email", "string")),
    "addresses": (
        ("id", "bigint"), ("customer_id", "bigint"), ("street", "string"), ("city", "string"),
        ("state", "string"), ("zip_code", "string"), ("country", "string"),
    ),
    "products": (
        ("id", "bigint"), ("name", "string"), ("description", "string"), ("price", "string"),
        ("stock", "int"), ("category_id", "bigint"),
    ),
    "shop_orders": (
        ("id", "bigint"), ("customer_id", "bigint"), ("ordered_at", "string"), ("status", "string"),
    ),
    "order_items": (
        ("id", "bigint"), ("order_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"),
        ("price", "decimal(10,2)"),
    ),
    "payments": (
        ("id", "bigint"), ("order_id", "bigint"), ("method", "string"), ("amount", "decimal(10,2)"),
        ("paid_at", "timestamp_ntz"),
    ),
    "shipments": (
        ("id", "bigint"), ("order_id", "bigint"), ("address_id", "bigint"),
        ("shipped_at", "timestamp_ntz"), ("delivered_at", "timestamp_ntz"), ("status", "string"),
    ),
    "reviews": (
        ("id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"), ("rating", "int"),
        ("comment", "string"), ("reviewed_at", "timestamp_ntz"),
    ),
    "cart_items": (
        ("id", "bigint"), ("customer_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"),
    ),
}

TABLES = tuple(TABLE_COLUMNS)

# Foreign-key style links between the tables: (child table, column, parent table).
LINKS = (
    ("addresses", "customer_id", "customers"),
    ("shop_orders", "customer_id", "customers"),
    ("reviews", "customer_id", "customers"),
    ("cart_items", "customer_id", "customers"),
    ("order_items", "product_id", "products"),
    ("reviews", "product_id", "products"),
    ("cart_items", "product_id", "products"),
    ("products", "category_id", "categories"),
    ("order_items", "order_id", "shop_orders"),
    ("payments", "order_id", "shop_orders"),
    ("shipments", "order_id", "shop_orders"),
    ("shipments", "address_id", "addresses"),
)

# Columns whose change opens a new version in the type-2 dimensions.
CUSTOMER_TRACKED = ("name", "email")
PRODUCT_TRACKED = ("name", "description", "price")
CUSTOMER_DIM_COLUMNS = ("name", "email")
PRODUCT_DIM_COLUMNS = ("name", "description", "price", "stock", "category_id")

# Start of the fact watermark before anything has loaded.
INITIAL_WATERMARK = "1900-01-01 00:00:00"


def business_columns(table: str) -> list[str]:
    return [name for name, _ in TABLE_COLUMNS[table]]


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "decimal(10,2)": T.DecimalType(10, 2),
    "timestamp_ntz": T.TimestampNTZType(),
}


def landing_schema(table: str) -> T.StructType:
    """Declared schema of a table's landed CSV (business columns only)."""
    return T.StructType([T.StructField(name, _TYPES[dtype], True) for name, dtype in TABLE_COLUMNS[table]])
