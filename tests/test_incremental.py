"""The per-date fact load against a plain Python replay of the watermark rules."""

import datetime as dt
from decimal import Decimal

import pytest

from starforge.lake import Lake
from starforge.operators.incremental import fact_increment
from starforge.plans import gold
from starforge.plans.silver import refresh_silver_date

D = [dt.date(2026, 3, d) for d in (1, 2, 3)]
LOAD = "ingestion_date date, _loaded_at timestamp_ntz, _input_file_name string"
ORDERS = "id bigint, customer_id bigint, ordered_at string, status string, " + LOAD
ITEMS = "id bigint, order_id bigint, product_id bigint, quantity int, price decimal(10,2), " + LOAD


def at(d, h=1):
    return dt.datetime.combine(d, dt.time(h))


def source(spark):
    orders = [
        (10, 1, "2026-02-28 10:00:00", "pending", D[0], at(D[0]), "o"),
        (11, 2, "2026-02-28T12:00:00", "approved", D[0], at(D[0]), "o"),
        (12, None, "bad time", "shipped", D[0], at(D[0]), "o"),
        (11, 2, "2026-02-28T12:00:00", "shipped", D[1], at(D[1]), "o"),  # later status: never reloaded
        (13, 3, "2026-02-27 09:00:00", "pending", D[1], at(D[1]), "o"),  # late order, before the mark
        (14, 4, "2026-03-01 08:00:00", None, D[1], at(D[1]), "o"),  # no lines, still moves the mark
        (15, 5, "2026-03-02 08:00:00", "PENDING ", D[2], at(D[2]), "o"),
        (15, 5, "2026-03-02 08:00:00", "PENDING ", D[2], at(D[2]), "o"),  # exact repeat
    ]
    items = [
        (100, 10, 7, 2, Decimal("5.00"), D[0], at(D[0]), "i"),
        (101, 11, 8, 1, Decimal("-1.00"), D[0], at(D[0]), "i"),
        (102, 12, 7, 1, Decimal("3.00"), D[0], at(D[0]), "i"),
        (103, 10, None, 0, None, D[1], at(D[1]), "i"),  # arrives after its order loaded
        (104, 13, 9, 1, Decimal("2.00"), D[1], at(D[1]), "i"),
        (105, 15, 9, 3, Decimal("1.50"), D[2], at(D[2]), "i"),
        (106, 99, 9, 3, Decimal("1.50"), D[2], at(D[2]), "i"),  # orphan line
    ]
    return {
        "shop_orders": spark.createDataFrame(orders, ORDERS),
        "order_items": spark.createDataFrame(items, ITEMS),
    }


def replay():
    """Expected appended rows and marks, by hand from the rules."""
    rows = [
        (10, 1, dt.datetime(2026, 2, 28, 10), "pending", 7, 2, Decimal("5.00"), D[0]),
        (11, 2, dt.datetime(2026, 2, 28, 12), "approved", 8, 1, Decimal("-1.00"), D[0]),
        (15, 5, dt.datetime(2026, 3, 2, 8), "PENDING ", 9, 3, Decimal("1.50"), D[2]),
    ]
    marks = [
        (D[0], dt.datetime(2026, 2, 28, 12), 2, 2),
        (D[1], dt.datetime(2026, 3, 1, 8), 1, 0),
        (D[2], dt.datetime(2026, 3, 2, 8), 1, 1),
    ]
    return rows, marks


def run(spark, lake, src, days, stop_after_append=None):
    for d in days:
        refresh_silver_date(spark, lake, src.__getitem__, d, tables=("shop_orders", "order_items"))
        orders = lake.read_newest(spark, "silver", "shop_orders", at_or_before=d)
        items = lake.read_newest(spark, "silver", "order_items", at_or_before=d)

        def stop(day=d):
            if day == stop_after_append:
                raise RuntimeError("stopped")

        gold.load_fact_date(spark, lake, d, orders, items, after_append=stop)


def test_fact_and_marks_match_replay(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    run(spark, lake, source(spark), D)
    want_rows, want_marks = replay()
    assert sorted(tuple(r) for r in gold.read_fact(spark, lake).collect()) == sorted(want_rows)
    assert sorted(tuple(r) for r in gold.read_checkpoints(spark, lake).collect()) == sorted(want_marks)


def test_stop_between_append_and_checkpoint_does_not_duplicate(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    src = source(spark)
    with pytest.raises(RuntimeError):
        run(spark, lake, src, D, stop_after_append=D[0])
    with pytest.raises(gold.IncompleteRunError):
        gold.read_watermark(spark, lake, before=D[1])
    run(spark, lake, src, D)
    want_rows, _ = replay()
    assert sorted(tuple(r) for r in gold.read_fact(spark, lake).collect()) == sorted(want_rows)


def test_missed_lines_reasons(spark, tmp_path):
    from pyspark.sql import functions as F

    from starforge.functions import parse_order_time
    from starforge.operators.incremental import marks_with_previous, missed_lines
    from starforge.operators.versions import latest_per_key, per_extract_state

    lake = Lake(str(tmp_path / "lake"))
    src = source(spark)
    run(spark, lake, src, D)
    o, i = src["shop_orders"], src["order_items"]
    states = per_extract_state(o).select("id", "ingestion_date", parse_order_time(F.col("_state.ordered_at")).alias("ordered_at"))
    now = latest_per_key(o).select("id", parse_order_time("ordered_at").alias("ordered_at"))
    lines = latest_per_key(i).join(now.select(F.col("id").alias("order_id")), "order_id").select(
        F.col("id").alias("line_id"), "order_id")
    first = i.groupBy(F.col("id").alias("line_id")).agg(F.min("ingestion_date").alias("first_date"))
    got = sorted(tuple(r) for r in missed_lines(states, marks_with_previous(gold.read_checkpoints(spark, lake)), lines, first, now).collect())
    assert got == [(102, 12, "no_time"), (103, 10, "late_line"), (104, 13, "late_order")]


def test_few_new_orders_leave_the_lines_where_they_are(spark):
    orders = spark.range(5).selectExpr("id", "id customer_id", "timestamp_ntz'2026-01-01' ordered_at", "'new' status")
    items = spark.range(100).selectExpr("id", "id % 10 order_id", "id product_id", "1 quantity", "cast(1 as decimal(10,2)) price")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        few = fact_increment(orders, items, few=True)
        assert few.count() == fact_increment(orders, items).count() == 50
        assert "hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
