"""Revenue per hour of order time, kept up to date from streamed order lines.

Each arriving order line is joined with its order's time, and lines are summed per one-hour
event-time window. An event-time watermark bounds the state: a line whose order time is older
than the newest order time seen minus the allowed lateness no longer changes its hour and is
left out, and each line id counts once within that lateness, so a reload of a line is not
counted twice. Order times have no zone, and hours are cut on them as they are. Windows are emitted in update mode; each micro-batch's updated hours are kept in
their own folder and the newest value of every hour is the current figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import ntz_literal
from starforge.lake import Lake, exists

LAYER = "hourly_revenue"


def as_utc(time: Column) -> Column:
    """The instant that a zone-free time names in UTC. Watermarks need an instant, and hours must not
    depend on the session's zone."""
    return F.concat(time.cast("string"), F.lit("Z")).cast("timestamp")


def _from_utc(instant: Column) -> Column:
    return ntz_literal("1970-01-01 00:00:00") + F.make_dt_interval(secs=F.unix_seconds(instant))


def hourly_revenue(lines: DataFrame, orders: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Windowed revenue over a stream of order lines; `orders` holds id and a parsed ordered_at."""
    timed = lines.join(
        orders.select(F.col("id").alias("order_id"), as_utc(F.col("ordered_at")).alias("event_time")),
        "order_id",
    ).where(F.col("event_time").isNotNull())
    return (
        timed.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.sum(F.col("quantity") * F.col("price")).cast("decimal(38,2)").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
        )
        .select(
            _from_utc(F.col("window.start")).alias("hour_start"),
            _from_utc(F.col("window.end")).alias("hour_end"),
            "revenue",
            "lines",
            "units",
        )
    )


def write_updates(lake: Lake):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{lake.table_path(LAYER, 'updates')}/batch={batch_id}"
        )

    return run


def start_hourly_revenue(
    spark: SparkSession,
    lake: Lake,
    lines_stream: DataFrame,
    orders: DataFrame,
    lateness: str = "2 days",
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        hourly_revenue(lines_stream, orders, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(write_updates(lake))
        .option("checkpointLocation", lake.table_path("stream_checkpoints", "hourly_revenue"))
        .queryName("hourly_revenue")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_hourly_revenue(spark: SparkSession, lake: Lake) -> DataFrame:
    """The newest emitted value of every hour."""
    path = lake.table_path(LAYER, "updates")
    if not exists(spark, path):
        return spark.createDataFrame(
            [], "hour_start timestamp_ntz, hour_end timestamp_ntz, revenue decimal(38,2), lines bigint, units bigint"
        )
    updates = spark.read.parquet(path)
    newest = Window.partitionBy("hour_start").orderBy(F.col("batch").desc())
    return (
        updates.withColumn("_rank", F.row_number().over(newest))
        .where("_rank = 1")
        .select("hour_start", "hour_end", "revenue", "lines", "units")
    )
