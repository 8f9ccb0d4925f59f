"""Jobs on versioned source rows: latest versions, cleaned silver views, states and diffs."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import normalize_email
from starforge.model import TABLES
from starforge.operators import quality
from starforge.operators.cleaning import clean_table
from starforge.operators.merge import upsert
from starforge.operators.versions import change_feed as diff_extracts
from starforge.operators.versions import differs, latest_per_key, load_audit, state_as_of
from starforge.sources.shop import read_table

LATEST_SQL = "SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1"


def latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order id, the version loaded last, all columns unchanged."""
    return latest_per_key(read_table(spark, source_dir, "shop_orders"))


LATEST_ORDERS_SQL = LATEST_SQL.format(table="shop_orders")


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = clean_table(read_table(spark, source_dir, "customers"), "customers")
    return cleaned.select("id", "name", "email", "ingestion_date", "_loaded_at")


CLEAN_CUSTOMERS_SQL = f"""SELECT id, name, lower(trim(email, ' ')) AS email, ingestion_date, _loaded_at
FROM ({LATEST_SQL.format(table="customers")})"""


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = clean_table(read_table(spark, source_dir, "products"), "products")
    return cleaned.select(
        "id", "name", "description", "price", "stock", "category_id", "ingestion_date", "_loaded_at"
    )


# DuckDB reads exponents only through DOUBLE, so plain decimals are cast directly and
# exponent forms go through a wide decimal of the double (exact for the values that fit).
CLEAN_PRODUCTS_SQL = rf"""WITH p AS ({LATEST_SQL.format(table="products")}),
t AS (SELECT *, regexp_replace(price, '^\s+|\s+$', '', 'g') AS txt FROM p)
SELECT id, name, description,
       CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN try_cast(try_cast(txt AS DECIMAL(38,10)) AS DECIMAL(10,2))
            WHEN regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+')
              THEN try_cast(try_cast(try_cast(txt AS DOUBLE) AS DECIMAL(38,10)) AS DECIMAL(10,2)) END AS price,
       stock, category_id, ingestion_date, _loaded_at
FROM t"""


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = clean_table(read_table(spark, source_dir, "shop_orders"), "shop_orders")
    return cleaned.select("id", "customer_id", "ordered_at", "status", "ingestion_date", "_loaded_at")


CLEAN_ORDERS_SQL = rf"""SELECT id, customer_id,
       CASE WHEN regexp_full_match(ordered_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_cast(replace(ordered_at, 'T', ' ') AS TIMESTAMP) END AS ordered_at,
       status, ingestion_date, _loaded_at
FROM ({LATEST_SQL.format(table="shop_orders")})"""

SILVER_AS_OF_DATE = dt.date(2026, 6, 27)


def shipments_as_of(spark: SparkSession, source_dir: str, as_of: dt.date = SILVER_AS_OF_DATE) -> DataFrame:
    """Shipments as they stood after the extract of `as_of`: later loads play no part."""
    state = state_as_of(read_table(spark, source_dir, "shipments"), as_of)
    return state.select("id", "order_id", "address_id", "shipped_at", "delivered_at", "status", "ingestion_date")


SHIPMENTS_AS_OF_SQL = """SELECT id, order_id, address_id, shipped_at, delivered_at, status, ingestion_date
FROM shipments WHERE ingestion_date <= DATE '2026-06-27'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1"""

UPSERT_TARGET_DATE = dt.date(2026, 6, 26)
UPSERT_SOURCE_DATE = dt.date(2026, 6, 27)


def upsert_cart_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge one extract of cart lines into the cart lines as of the day before."""
    raw = read_table(spark, source_dir, "cart_items")
    target = state_as_of(raw, UPSERT_TARGET_DATE)
    source = latest_per_key(raw.where(F.col("ingestion_date") == F.lit(UPSERT_SOURCE_DATE)))
    merged = upsert(target, source, ["id"])
    return merged.select("id", "customer_id", "product_id", "quantity", "ingestion_date")


UPSERT_CART_ITEMS_SQL = """SELECT id, customer_id, product_id, quantity, ingestion_date
FROM cart_items WHERE ingestion_date <= DATE '2026-06-27'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1"""


def change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids inserted or updated at every extract date, for all ten tables."""
    frames = [diff_extracts(read_table(spark, source_dir, t), t) for t in TABLES]
    return reduce(DataFrame.unionByName, frames)


def bronze_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, loads, distinct ids, exact repeats and changed ids per table and extract date."""
    frames = [load_audit(read_table(spark, source_dir, t), t) for t in TABLES]
    return reduce(DataFrame.unionByName, frames)


DETECT_AS_OF = dt.date(2026, 6, 30)
DETECT_PREVIOUS = dt.date(2026, 6, 29)


def detect_customer_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers new or changed in name or normalised email between two extract states."""
    raw = read_table(spark, source_dir, "customers")

    def state(d):
        return state_as_of(raw, d).select("id", "name", normalize_email("email").alias("email"))

    source = state(DETECT_AS_OF).alias("s")
    previous = state(DETECT_PREVIOUS).alias("p")
    joined = source.join(previous, F.col("s.id") == F.col("p.id"), "left")
    changed = differs([F.col("s.name"), F.col("s.email")], [F.col("p.name"), F.col("p.email")])
    return joined.where(F.col("p.id").isNull() | changed).select(
        F.col("s.id").alias("id"),
        F.col("s.name").alias("name"),
        F.col("s.email").alias("email"),
        F.when(F.col("p.id").isNull(), "new").otherwise("changed").alias("change"),
    )


DETECT_CUSTOMER_CHANGES_SQL = """WITH
s AS (SELECT id, name, lower(trim(email, ' ')) AS email FROM customers WHERE ingestion_date <= DATE '2026-06-30'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
p AS (SELECT id, name, lower(trim(email, ' ')) AS email FROM customers WHERE ingestion_date <= DATE '2026-06-29'
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1)
SELECT s.id, s.name, s.email, CASE WHEN p.id IS NULL THEN 'new' ELSE 'changed' END AS change
FROM s LEFT JOIN p ON s.id = p.id
WHERE p.id IS NULL OR s.name IS DISTINCT FROM p.name OR s.email IS DISTINCT FROM p.email"""


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_emails(latest_per_key(read_table(spark, source_dir, "customers")))


DUPLICATE_CUSTOMER_EMAILS_SQL = f"""SELECT lower(trim(email, ' ')) AS email, count(DISTINCT id) AS customers,
       min(id) AS first_customer_id
FROM ({LATEST_SQL.format(table="customers")}) WHERE email IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2"""


def referential_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and dangling references of the twelve links, over latest child versions."""
    from starforge.model import LINKS

    frames = []
    for child, column, parent in LINKS:
        frames.append(
            quality.referential_integrity(
                f"{child}.{column}",
                latest_per_key(read_table(spark, source_dir, child)),
                column,
                read_table(spark, source_dir, parent).select("id"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def skewed_keys(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Reference values that hold at least 1% of a column's non-null values."""
    from starforge.model import LINKS

    latest = {}
    columns = {}
    for child, column, _ in LINKS:
        if child not in latest:
            latest[child] = latest_per_key(read_table(spark, source_dir, child))
        columns[f"{child}.{column}"] = latest[child].select(column)
    return quality.skewed_values(columns, min_share)

