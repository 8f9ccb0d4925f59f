"""Streaming jobs: final state against SQL over the whole tables, restarts, and late lines."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, normalize, spark_rows
from starforge.lake import new_lake
from starforge.plans.gold import read_fact
from starforge.sources.shop import read_table
from starforge.streaming import arrivals
from starforge.streaming import fact as fact_stream
from starforge.streaming import revenue as revenue_stream
from starforge.streaming import silver as silver_stream


def _check(df, source, sql):
    cols, want = duckdb_rows(source, sql)
    assert list(df.columns) == list(cols)
    assert normalize(spark_rows(df)) == normalize(want)


def test_silver_merge_rows_equal_batch_cleaning(spark, data_root):
    """Small batches in any order end with the same rows as cleaning the whole table at once."""
    source = os.path.join(data_root, "odd")
    lake = new_lake(spark, "t-silver")
    df = read_table(spark, source, "customers")
    path = arrivals.arrival_path(lake, "customers")
    arrivals.write_in_pieces(df, path, 5)
    # Newest loads first: every later batch is older than what silver already holds.
    arrivals.write_in_pieces(df.where(F.col("_loaded_at") > F.lit(dt.datetime(2026, 6, 26))), path, 2)
    silver_stream.run_merges(spark, lake, {"customers": (path, df.schema)}, max_files=1)
    got = silver_stream.read_silver(spark, lake, "customers").select("id", "name", "email", "_loaded_at")
    from starforge.operators.cleaning import clean_table

    want = clean_table(df, "customers").select("id", "name", "email", "_loaded_at")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def _lines_schema():
    return "id bigint, order_id bigint, product_id bigint, quantity int, price decimal(10,2), ingestion_date date"


def test_hourly_revenue_drops_only_lines_later_than_the_watermark(spark):
    lake = new_lake(spark, "t-hourly")
    # Made-up orders and lines for the test; order 3 is a day older than the others.
    orders = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5, 10, 15)), (2, dt.datetime(2026, 1, 5, 10, 45)), (3, dt.datetime(2026, 1, 4, 9, 0)),
         (4, dt.datetime(2026, 1, 5, 11, 5)), (5, None)],
        "id bigint, ordered_at timestamp_ntz",
    )
    day1, day2 = dt.date(2026, 1, 6), dt.date(2026, 1, 7)
    lines = spark.createDataFrame(
        [
            (10, 1, 7, 2, Decimal("5.00"), day1),
            (11, 2, 7, 1, Decimal("2.50"), day1),
            (11, 2, 7, 1, Decimal("2.50"), day1),  # the same line loaded twice
            (12, 5, 7, 1, Decimal("9.00"), day1),  # order without a readable time
            (13, 4, 8, 3, Decimal("1.00"), day2),
            (14, 3, 8, 1, Decimal("4.00"), day2),  # a day older than the watermark allows
            (15, 99, 8, 1, Decimal("4.00"), day2),  # no such order
        ],
        _lines_schema(),
    )
    path = arrivals.arrival_path(lake, "order_items")
    schema = lines.drop("ingestion_date").schema.add("ingestion_date", "date")
    for d in (day1, day2):
        arrivals.arrive_date(spark, lines, path, d)
        query = revenue_stream.start_hourly_revenue(
            spark, lake, spark.readStream.schema(schema).parquet(path), orders, lateness="1 hour"
        )
        query.awaitTermination()
    got = {
        (r.hour_start, r.revenue, r.lines, r.units)
        for r in revenue_stream.current_hourly_revenue(spark, lake).collect()
    }
    assert got == {
        (dt.datetime(2026, 1, 5, 10), Decimal("12.50"), 2, 3),
        (dt.datetime(2026, 1, 5, 11), Decimal("3.00"), 1, 3),
    }


def test_a_date_in_two_batches_and_a_replay_of_two_dates(spark):
    lake = new_lake(spark, "t-fact-batches")
    day1, day2 = dt.date(2026, 1, 6), dt.date(2026, 1, 7)
    # Made-up orders and lines for the test.
    order = lambda i, d: (i, 1, f"2026-01-0{i} 10:00:00", "approved", dt.datetime.combine(d, dt.time()), "f", d)
    line = lambda i, d: (i, i, 7, 1, Decimal("5.00"), dt.datetime.combine(d, dt.time()), "f", d)
    orders = "id bigint, customer_id bigint, ordered_at string, status string, _loaded_at timestamp_ntz, _input_file_name string, ingestion_date date"
    lines = "id bigint, order_id bigint, product_id bigint, quantity int, price decimal(10,2), _loaded_at timestamp_ntz, _input_file_name string, ingestion_date date"
    merge = fact_stream.merge_lines(spark, lake)
    append = fact_stream.merge_orders_and_append(spark, lake)
    merge(spark.createDataFrame([line(1, day1), line(2, day1), line(3, day2)], lines), 0)
    append(spark.createDataFrame([order(1, day1)], orders), 0)
    append(spark.createDataFrame([order(2, day1)], orders), 1)
    both = spark.createDataFrame([order(2, day1), order(3, day2)], orders)
    append(both, 2)
    append(both, 2)
    merge(spark.createDataFrame([line(3, day2), (4, 3, 8, 1, Decimal("1.00"), dt.datetime(2026, 1, 7), "f", day2)], lines), 1)
    got = sorted((r.order_id, r.product_id, r.load_date) for r in read_fact(spark, lake).collect())
    assert got == [(1, 7, day1), (2, 7, day1), (3, 7, day2), (3, 8, day2)]


def test_hours_are_cut_on_the_order_time_in_any_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        lake = new_lake(spark, "t-hourly-zone")
        orders = spark.sql("SELECT 1L AS id, timestamp_ntz'2026-01-05 10:15:00' AS ordered_at")
        lines = spark.createDataFrame([(10, 1, 7, 2, Decimal("5.00"), dt.date(2026, 1, 6))], _lines_schema())
        path = arrivals.arrival_path(lake, "order_items")
        arrivals.arrive_date(spark, lines, path, dt.date(2026, 1, 6))
        revenue_stream.start_hourly_revenue(spark, lake, spark.readStream.schema(lines.schema).parquet(path), orders).awaitTermination()
        assert [r.hour_start for r in revenue_stream.current_hourly_revenue(spark, lake).collect()] == [dt.datetime(2026, 1, 5, 10)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
