"""The sales fact appended from streamed orders and order lines.

Orders and order lines arrive one extract date at a time, each as new files of its own stream.
The lines stream merges each micro-batch into silver order lines; the orders stream merges into
silver orders and then runs the fact load for the batch's extract date: order lines of orders
newer than the stored watermark are appended to `fact_sales/load_date=<d>/`, then the new
watermark is stored for d. The stream commits the batch only after both writes, so a stop
anywhere, even between the append and the watermark write, replays the batch: the append
overwrites its own date folder and the watermark is written again, with the same rows.

A date may arrive in several micro-batches, and a micro-batch may hold several dates or repeat what
an interrupted one had written already. Rows are therefore merged into the silver snapshot of their
date and of every later one, the newest load of an id wins, and the fact runs of these dates are
repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge.lake import Lake, stored
from starforge.operators.cleaning import clean_table
from starforge.operators.merge import upsert_newer
from starforge.plans.gold import CHECKPOINTS, load_fact_date
from starforge.plans.silver import run_time


def batch_dates(batch: DataFrame) -> list[dt.date]:
    """The extract dates in a micro-batch, ascending; only these few values reach the driver."""
    return [r["ingestion_date"] for r in batch.select("ingestion_date").distinct().orderBy("ingestion_date").collect()]


def merge_into_silver(spark: SparkSession, lake: Lake, batch: DataFrame, table: str) -> list[dt.date]:
    """Merge a micro-batch into the snapshots of its dates and of later ones; returns these dates, ascending."""
    arrived = batch_dates(batch)
    if not arrived:
        return []
    later = [d for d in lake.snapshot_dates(spark, "silver", table) if d > arrived[0]]
    dates = sorted({*arrived, *later})
    for d in dates:
        rows = clean_table(batch.where(F.col("ingestion_date") <= F.lit(d)), table, updated_at=run_time(d))
        merged = upsert_newer(lake.read_newest(spark, "silver", table, at_or_before=d), rows, ["id"])
        # The snapshot to write may be the one that was read.
        lake.write_snapshot(stored(merged, "merged"), "silver", table, d)
    return dates


def merge_lines(spark: SparkSession, lake: Lake):
    def run(batch: DataFrame, batch_id: int) -> None:
        dates = merge_into_silver(spark, lake, batch, "order_items")
        loaded = lake.snapshot_dates(spark, "gold", CHECKPOINTS)
        for d in (d for d in loaded if dates and d >= dates[0]):
            _load_date(spark, lake, d)

    return run


def _load_date(spark: SparkSession, lake: Lake, d: dt.date, after_append: Callable[[], None] | None = None) -> None:
    orders, items = (lake.read_newest(spark, "silver", t, at_or_before=d) for t in ("shop_orders", "order_items"))
    load_fact_date(spark, lake, d, orders, items, after_append)


def merge_orders_and_append(spark: SparkSession, lake: Lake, after_append: Callable[[dt.date], None] | None = None):
    def run(batch: DataFrame, batch_id: int) -> None:
        for d in merge_into_silver(spark, lake, batch, "shop_orders"):
            _load_date(spark, lake, d, None if after_append is None else (lambda: after_append(d)))

    return run


def _start(spark: SparkSession, lake: Lake, name: str, path: str, schema: T.StructType, handler) -> StreamingQuery:
    return (
        spark.readStream.schema(schema)
        .parquet(path)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", lake.table_path("stream_checkpoints", name))
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )


def append_available(
    spark: SparkSession,
    lake: Lake,
    orders_path: str,
    orders_schema: T.StructType,
    items_path: str,
    items_schema: T.StructType,
    after_append: Callable[[dt.date], None] | None = None,
) -> None:
    """Process every arrived file: order lines first, so each fact run sees its date's lines.

    `after_append` is called between a date's fact append and its watermark write.
    """
    for name, path, schema, handler in (
        ("fact_lines", items_path, items_schema, merge_lines(spark, lake)),
        ("fact_orders", orders_path, orders_schema, merge_orders_and_append(spark, lake, after_append)),
    ):
        query = _start(spark, lake, name, path, schema, handler)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
