"""Operational reports over payments, shipments and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.lake import stored
from starforge.functions import line_revenue, month_start

MONEY = "decimal(38,2)"
_OUTER_SPACE = r"^\s+|\s+$"


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments and amounts per month of payment (null month is a group) and exact method."""
    return payments.groupBy(month_start("paid_at").alias("month"), "method").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast(MONEY).alias("amount"),
    )


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's line total against what was paid, classified into a payment state.

    Lines and payments are summed per order before joining, so every join is one row per
    order on each side.
    """
    lines = items.groupBy("order_id").agg(F.sum(line_revenue()).alias("order_total"))
    paid = payments.groupBy("order_id").agg(
        F.sum("amount").alias("paid_total"), F.count(F.lit(1)).alias("payments")
    )
    joined = (
        orders.select(F.col("id").alias("order_id"))
        .join(lines, "order_id", "left")
        .join(paid, "order_id", "left")
    )
    balance = F.col("paid_total") - F.col("order_total")
    state = (
        F.when(F.col("order_total").isNull() & F.col("paid_total").isNull(), "empty")
        .when(F.col("order_total").isNull(), "no_lines")
        .when(F.col("paid_total").isNull(), "unpaid")
        .when(balance == 0, "paid")
        .when(balance < 0, "underpaid")
        .otherwise("overpaid")
    )
    return joined.select(
        "order_id",
        F.col("order_total").cast(MONEY).alias("order_total"),
        F.col("paid_total").cast(MONEY).alias("paid_total"),
        F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        balance.cast(MONEY).alias("balance"),
        state.alias("state"),
    )


def delivery_hours(shipped: str = "shipped_at", delivered: str = "delivered_at") -> F.Column:
    """Exact, fractional hours between two zone-free times."""
    micros = F.timestamp_diff("MICROSECOND", F.col(shipped), F.col(delivered))
    return micros.cast("double") / 3.6e9


def delivery_time_by_month(shipments: DataFrame, late_hours: float = 168.0) -> DataFrame:
    """Shipments, deliveries, average and longest delivery time, and late share per month."""
    delivered = F.col("delivered_at").isNotNull() & (F.col("delivered_at") >= F.col("shipped_at"))
    hours = F.when(delivered, delivery_hours())
    agg = (
        shipments.where(F.col("shipped_at").isNotNull())
        .select(month_start("shipped_at").alias("month"), hours.alias("_hours"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("shipments"),
            F.count("_hours").cast("bigint").alias("delivered"),
            F.avg("_hours").cast("double").alias("avg_hours"),
            F.max("_hours").cast("double").alias("max_hours"),
            F.count_if(F.col("_hours") > late_hours).alias("_late"),
        )
    )
    return agg.select(
        "month",
        "shipments",
        "delivered",
        "avg_hours",
        "max_hours",
        F.when(F.col("delivered") > 0, F.col("_late") / F.col("delivered")).cast("double").alias("late_share"),
    )


def delivery_timeline_violations(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Shipments delivered before shipped, or shipped before their order was placed.

    Both rules are evaluated in one pass over the joined rows.
    """
    order_time = stored(orders.select(F.col("id").alias("order_id"), F.col("ordered_at").alias("_ordered_at")), "order-times")
    joined = shipments.select(
        F.col("id").alias("shipment_id"), "order_id", "shipped_at", "delivered_at"
    ).join(order_time, "order_id", "left")
    rules = F.array(
        F.when(F.col("delivered_at") < F.col("shipped_at"), F.lit("delivered_before_shipped")),
        F.when(F.col("shipped_at") < F.col("_ordered_at"), F.lit("shipped_before_ordered")),
    )
    return joined.select(
        "shipment_id", "order_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule")
    )


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, ratings given, average rating, low ratings and written comments."""
    comment = F.regexp_replace(F.col("comment"), _OUTER_SPACE, "")
    return (
        reviews.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("reviews"),
            F.count("rating").cast("bigint").alias("rated"),
            F.avg("rating").cast("double").alias("avg_rating"),
            F.count_if(F.col("rating").isin(1, 2)).cast("bigint").alias("low_ratings"),
            F.count_if(F.length(comment) > 0).cast("bigint").alias("with_comment"),
        )
    )
