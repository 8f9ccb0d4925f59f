"""Payment, shipment and review reports over the latest version of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import operations
from starforge.operators.cleaning import clean_orders
from starforge.operators.versions import latest_per_key
from starforge.sources.shop import read_table


def _latest(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return latest_per_key(read_table(spark, source_dir, table))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.payment_method_mix(_latest(spark, source_dir, "payments"))


PAYMENT_METHOD_MIX_SQL = r"""
WITH p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1)
SELECT CAST(date_trunc('month', paid_at) AS DATE) AS month, method, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM p GROUP BY 1, 2"""


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.payment_reconciliation(
        _latest(spark, source_dir, "shop_orders"),
        _latest(spark, source_dir, "order_items"),
        _latest(spark, source_dir, "payments"),
    )


PAYMENT_RECONCILIATION_SQL = r"""
WITH o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
i AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
p AS (SELECT * FROM payments QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
lt AS (SELECT order_id, sum(quantity * price) AS order_total FROM i GROUP BY 1),
pt AS (SELECT order_id, sum(amount) AS paid_total, count(*) AS payments FROM p GROUP BY 1),
j AS (SELECT o.id AS order_id, lt.order_total, pt.paid_total, coalesce(pt.payments, 0) AS payments,
             pt.paid_total - lt.order_total AS balance
      FROM o LEFT JOIN lt ON lt.order_id = o.id LEFT JOIN pt ON pt.order_id = o.id)
SELECT order_id, CAST(order_total AS DECIMAL(38,2)) AS order_total, CAST(paid_total AS DECIMAL(38,2)) AS paid_total,
       payments, CAST(balance AS DECIMAL(38,2)) AS balance,
       CASE WHEN order_total IS NULL AND paid_total IS NULL THEN 'empty'
            WHEN order_total IS NULL THEN 'no_lines'
            WHEN paid_total IS NULL THEN 'unpaid'
            WHEN balance = 0 THEN 'paid' WHEN balance < 0 THEN 'underpaid' ELSE 'overpaid' END AS state
FROM j"""


def delivery_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.delivery_time_by_month(_latest(spark, source_dir, "shipments"))


DELIVERY_TIME_BY_MONTH_SQL = r"""
WITH s AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
h AS (SELECT CAST(date_trunc('month', shipped_at) AS DATE) AS month,
             CASE WHEN delivered_at IS NOT NULL AND delivered_at >= shipped_at
                  THEN epoch_us(delivered_at - shipped_at) / 3.6e9 END AS hours
      FROM s WHERE shipped_at IS NOT NULL)
SELECT month, count(*) AS shipments, count(hours) AS delivered, avg(hours) AS avg_hours, max(hours) AS max_hours,
       CASE WHEN count(hours) > 0 THEN count(*) FILTER (WHERE hours > 168) / count(hours) END AS late_share
FROM h GROUP BY 1"""


def delivery_timeline_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.delivery_timeline_violations(
        _latest(spark, source_dir, "shipments"), clean_orders(read_table(spark, source_dir, "shop_orders"))
    )


DELIVERY_TIMELINE_VIOLATIONS_SQL = r"""
WITH s AS (SELECT * FROM shipments QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
lo AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
o AS (SELECT id, CASE WHEN regexp_full_match(ordered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_cast(replace(ordered_at, 'T', ' ') AS TIMESTAMP) END AS ordered_at FROM lo)
SELECT s.id AS shipment_id, s.order_id, 'delivered_before_shipped' AS rule FROM s WHERE delivered_at < shipped_at
UNION ALL
SELECT s.id, s.order_id, 'shipped_before_ordered' FROM s JOIN o ON s.order_id = o.id WHERE s.shipped_at < o.ordered_at"""


def product_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return operations.product_rating_summary(_latest(spark, source_dir, "reviews"))


PRODUCT_RATING_SUMMARY_SQL = r"""
WITH r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1)
SELECT product_id, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating IN (1, 2)) AS low_ratings,
       count(*) FILTER (WHERE length(regexp_replace(comment, '^\s+|\s+$', '', 'g')) > 0) AS with_comment
FROM r WHERE product_id IS NOT NULL GROUP BY 1"""
