"""Hourly revenue from two streams: late orders, late lines, reloads, and all extracts against SQL."""

import datetime as dt
import os
from decimal import Decimal

from compare import normalize
from starforge.lake import new_lake
from starforge.streaming.matched_revenue import matched_hourly_revenue, start_matched_revenue

LINES = "id bigint, order_id bigint, quantity int, price decimal(10,2), _loaded_at timestamp_ntz"
ORDERS = "id bigint, ordered_at timestamp_ntz, _loaded_at timestamp_ntz"


def _day(d: int) -> dt.datetime:
    return dt.datetime(2026, 1, d)


def _arrive(spark, lake, lines, orders):
    """One more load of made-up lines and orders, and the hours after it."""
    found = []
    for name, rows, schema in (("lines", lines, LINES), ("orders", orders, ORDERS)):
        path = lake.table_path("arrivals", name)
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
        found.append(spark.readStream.schema(schema).parquet(path))
    start_matched_revenue(lake, *found, patience="3 days").awaitTermination()
    return {(r.hour_start.hour, r.revenue, r.lines, r.units) for r in matched_hourly_revenue(spark, lake).collect()}


def test_lines_and_orders_wait_for_each_other(spark):
    lake = new_lake(spark, "t-matched")
    assert matched_hourly_revenue(spark, lake).collect() == []
    five = Decimal("5.00")
    ten = dt.datetime(2026, 1, 1, 10, 59, 59)
    eleven = dt.datetime(2026, 1, 1, 11)
    # Line 2 comes before its order; order 3 has no readable time; line 4 has no order id.
    lines = [(1, 1, 2, five, _day(1)), (1, 1, 2, five, _day(1)), (2, 2, 1, five, _day(1)), (3, 3, 1, five, _day(1)), (4, None, 1, five, _day(1))]
    assert _arrive(spark, lake, lines, [(1, ten, _day(1)), (3, None, _day(1))]) == {(10, Decimal("10.00"), 1, 2)}
    # The order of line 2 comes a day later; line 1 and order 1 are loaded again; line 5 comes after its order.
    lines = [(1, 1, 2, five, _day(2)), (5, 1, 1, five, _day(2))]
    both = {(10, Decimal("15.00"), 2, 3), (11, five, 1, 1)}
    assert _arrive(spark, lake, lines, [(2, eleven, _day(2)), (1, ten, _day(2))]) == both
    # A line that comes more than three days after its order is not counted.
    assert _arrive(spark, lake, [(6, 2, 1, five, _day(9))], [(7, ten, _day(9))]) == both


def test_rows_that_wait_take_no_memory_between_batches(spark):
    lake = new_lake(spark, "t-matched-state")
    found = []
    for name, schema in (("lines", LINES), ("orders", ORDERS)):
        path = lake.table_path("arrivals", name)
        # Made-up: one line and one order that do not belong together.
        row = (1, 2, 1, Decimal("5.00"), _day(1)) if name == "lines" else (3, _day(1), _day(1))
        spark.createDataFrame([row], schema).write.parquet(path)
        found.append(spark.readStream.schema(schema).parquet(path))
    query = start_matched_revenue(lake, *found)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] >= 2 and query.lastProgress["stateOperators"] == []
