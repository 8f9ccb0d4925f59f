"""Revenue per hour of order time from two streams: order lines and orders, in whichever order they arrive.

A line waits for its order and an order for its lines, both for as long as `patience` allows between
their load times. A line that is loaded again within it counts once.

Both streams are read as one, so that a micro-batch holds what arrived of either. Each batch stores its rows,
and joins its lines with all orders and the lines still waiting with its orders. Rows that wait are thus kept in
Parquet files, not in the memory of the executors, and a batch reads only those that its own rows can meet.
The watermark is the newest load time less `patience`: rows that arrive later than that may find
no partner any more.

The lines that found their order are added up per hour, in a folder for each batch, which a repeated batch
replaces. The revenue of an hour is the total over all batches, so a line that comes late still reaches its hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from starforge.functions import ntz_literal
from starforge.lake import Lake, exists
from starforge.streaming.revenue import LAYER

_SUMS = "hour_start timestamp_ntz, revenue decimal(38,2), lines bigint, units bigint"


def _arrivals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Both streams as one; orders without a time and lines without an order are left out, as they never meet."""
    left = lines.where(F.col("order_id").isNotNull()).select(
        F.lit("lines").alias("kind"), "order_id", F.col("_loaded_at").alias("loaded"), "id", "quantity", "price"
    )
    right = orders.where(F.col("ordered_at").isNotNull()).select(
        F.lit("orders").alias("kind"), F.col("id").alias("order_id"), F.col("_loaded_at").alias("loaded"), "ordered_at"
    )
    return left.unionByName(right, allowMissingColumns=True)


def matched_lines(lines: DataFrame, orders: DataFrame, patience: str) -> DataFrame:
    """(id, loaded, ordered_at, quantity, price) of each line with an order loaded within `patience` of it.

    Where several versions of a line or of its order meet, those loaded first count.
    """
    wait = F.expr(f"interval {patience}")
    times = orders.select("order_id", "ordered_at", F.col("loaded").alias("order_loaded"))
    near = F.col("order_loaded").between(F.col("loaded") - wait, F.col("loaded") + wait)
    both = lines.join(times, "order_id").where(near)
    first = Window.partitionBy("id").orderBy("loaded", "order_loaded", "ordered_at", "order_id", "quantity", "price")
    ranked = both.withColumn("_rank", F.row_number().over(first)).where("_rank = 1")
    return ranked.select("id", "loaded", "ordered_at", "quantity", "price")


def _hourly_sums(matched: DataFrame) -> DataFrame:
    return matched.groupBy(F.date_trunc("hour", "ordered_at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def _match_batch(lake: Lake, patience: str):
    arrived, waiting, matched, sums = (lake.table_path(LAYER, t) for t in ("arrived", "waiting", "matched", "sums"))
    wait = F.expr(f"interval {patience}")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        span = Observation("span")
        seen = batch.observe(span, F.min("loaded").cast("string").alias("oldest"), F.max("loaded").cast("string").alias("newest"))
        seen.write.mode("overwrite").partitionBy("kind").parquet(f"{arrived}/batch={batch_id}")
        oldest, newest = span.get["oldest"], span.get["newest"]

        def stored(path: str, schema) -> DataFrame:
            """What earlier batches stored and this one's rows can still meet."""
            rows = spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
            return rows if oldest is None else rows.where(F.col("loaded") >= ntz_literal(oldest) - wait)

        both = spark.read.schema(batch.schema).parquet(f"{arrived}/batch={batch_id}")
        lines, orders = (both.where(F.col("kind") == kind) for kind in ("lines", "orders"))
        lines = lines.select("id", "order_id", "loaded", "quantity", "price")
        orders = orders.select("order_id", "loaded", "ordered_at")
        if batch_id:
            before = F.col("batch") < batch_id
            held = stored(arrived, StructType([*batch.schema.fields, StructField("batch", LongType())])).where(before & (F.col("kind") == "orders"))
            late = stored(f"{waiting}/batch={batch_id - 1}", lines.schema)
            counted = stored(matched, "id long, loaded timestamp_ntz, batch long").where(before)
            again = counted.join(lines.select("id"), "id", "left_semi").select("id")
            lines = lines.join(again, "id", "left_anti").select(*lines.columns).unionByName(late)
            orders = orders.unionByName(held.select(*orders.columns))
        found = f"{matched}/batch={batch_id}"
        matched_lines(lines, orders, patience).write.mode("overwrite").parquet(found)
        new = spark.read.parquet(found)
        _hourly_sums(new).write.mode("overwrite").parquet(f"{sums}/batch={batch_id}")
        left = lines.join(new.select("id"), "id", "left_anti").select(*lines.columns)
        if newest is not None:
            left = left.where(F.col("loaded") >= ntz_literal(newest) - wait - wait)
        left.write.mode("overwrite").parquet(f"{waiting}/batch={batch_id}")

    return run


def start_matched_revenue(
    lake: Lake, lines: DataFrame, orders: DataFrame, patience: str = "7 days", available_now: bool = True
) -> StreamingQuery:
    """Keep the hourly sums of `lake` up to date; a restarted query goes on where the last one stopped.

    `lines` and `orders` are streams with `_loaded_at`; `orders` has a parsed ordered_at.
    """
    writer = (
        _arrivals(lines, orders)
        .writeStream.outputMode("append")
        .foreachBatch(_match_batch(lake, patience))
        .option("checkpointLocation", lake.table_path("stream_checkpoints", "matched_revenue"))
        .queryName("matched_revenue")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def matched_hourly_revenue(spark: SparkSession, lake: Lake) -> DataFrame:
    """(hour_start, hour_end, revenue, lines, units) of every hour with a line so far."""
    path = lake.table_path(LAYER, "sums")
    sums = spark.read.schema(_SUMS).parquet(path) if exists(spark, path) else spark.createDataFrame([], _SUMS)
    total = sums.groupBy("hour_start").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )
    return total.select("hour_start", (F.col("hour_start") + F.expr("interval 1 hour")).alias("hour_end"), "revenue", "lines", "units")
