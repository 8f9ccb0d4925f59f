"""The sales fact: order lines joined with their order, and the dimensions around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import calendar_date, date_key, line_revenue
from starforge.operators.cleaning import clean_orders
from starforge.operators.versions import latest_per_key

FACT_COLUMNS = ("order_id", "customer_id", "ordered_at", "status", "product_id", "quantity", "price")


def build_fact(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join of order lines to their order: one row per line, the line's id dropped.

    `orders` must hold one cleaned row per id (ordered_at as a timestamp) and `items` one row
    per line id. Lines of unknown or null orders and orders without lines drop out.
    """
    o = orders.select(
        F.col("id").alias("order_id"), "customer_id", "ordered_at", "status"
    )
    i = items.select("order_id", "product_id", "quantity", "price")
    return i.join(o, "order_id", "inner").select(*FACT_COLUMNS)


def sales_lines(raw_orders: DataFrame, raw_items: DataFrame, tasks: int | None = None) -> DataFrame:
    """The full fact from raw extracts: latest line versions joined with latest orders.

    With `tasks`, orders are dealt over so many tasks, whatever their size; by default Spark chooses.
    """
    lines = latest_per_key(raw_items)
    return build_fact(clean_orders(raw_orders), lines if tasks is None else lines.repartition(tasks, "order_id"))


def with_revenue(fact: DataFrame) -> DataFrame:
    return fact.withColumn("revenue", line_revenue())


def date_dimension(orders: DataFrame, time_column: str = "ordered_at") -> DataFrame:
    """Distinct calendar dates of the order times with their yyyymmdd key.

    A null time yields one row with both columns null.
    """
    dates = orders.select(calendar_date(time_column).alias("calendar_date")).distinct()
    return dates.select("calendar_date", date_key("calendar_date").alias("date_key"))
