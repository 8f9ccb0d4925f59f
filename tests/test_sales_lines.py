"""The sales fact as rebuilt from all extracts."""

from starforge.operators.sales import sales_lines


def test_orders_are_dealt_over_as_many_tasks_as_asked_for(spark):
    orders = spark.sql("SELECT id, id AS customer_id, '2026-01-01 00:00:00' AS ordered_at, 'paid' AS status, 1 AS _loaded_at FROM range(50)")
    items = spark.sql("SELECT id, id % 50 AS order_id, 1L AS product_id, 1 AS quantity, 1.0 AS price, 1 AS _loaded_at FROM range(100)")
    lines = sales_lines(orders, items, tasks=16)
    assert lines.rdd.getNumPartitions() == 16 and lines.count() == 100
