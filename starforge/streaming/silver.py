"""Silver kept current from bronze read as a stream.

Each micro-batch is reduced to its newest row per id, cleaned with the table's rules and merged
into silver on id: a batch row replaces the stored row only when its load time is not older, so
batches may come in any size and order and an older load never overwrites a newer one.

Silver is stored as one snapshot per micro-batch (`silver_stream/<table>/batch=<n>/`), built
from the newest complete snapshot of an earlier batch. A batch that is replayed after a restart
rebuilds its own snapshot from the same inputs, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge.lake import Lake, is_complete, list_dirs
from starforge.model import TABLES
from starforge.operators.cleaning import clean_table
from starforge.operators.merge import upsert_newer

LAYER = "silver_stream"


def snapshot_batches(spark: SparkSession, lake: Lake, table: str) -> list[int]:
    base = lake.table_path(LAYER, table)
    out = []
    for name in list_dirs(spark, base):
        if name.startswith("batch=") and is_complete(spark, f"{base}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_silver(spark: SparkSession, lake: Lake, table: str, before_batch: int | None = None) -> DataFrame | None:
    """The newest complete silver snapshot, optionally of a batch before `before_batch`."""
    batches = snapshot_batches(spark, lake, table)
    if before_batch is not None:
        batches = [b for b in batches if b < before_batch]
    if not batches:
        return None
    return spark.read.parquet(f"{lake.table_path(LAYER, table)}/batch={batches[-1]}")


def merge_batch(spark: SparkSession, lake: Lake, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch of bronze rows into the table's silver snapshot."""
    newest = clean_table(batch, table)
    prior = read_silver(spark, lake, table, before_batch=batch_id)
    merged = upsert_newer(prior, newest, ["id"], "_loaded_at")
    merged.write.mode("overwrite").parquet(f"{lake.table_path(LAYER, table)}/batch={batch_id}")


def batch_merger(spark: SparkSession, lake: Lake, table: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            merge_batch(spark, lake, table, batch, batch_id)

    return run


def start_merge(
    spark: SparkSession,
    lake: Lake,
    table: str,
    source_path: str,
    schema: T.StructType,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the bronze Parquet files under `source_path` into the table's silver."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (
        reader.parquet(source_path)
        .writeStream.foreachBatch(batch_merger(spark, lake, table))
        .option("checkpointLocation", lake.table_path("stream_checkpoints", f"silver_{table}"))
        .queryName(f"silver_merge_{table}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_merges(
    spark: SparkSession,
    lake: Lake,
    sources: dict[str, tuple[str, T.StructType]],
    max_files: int | None = None,
) -> None:
    """Merge everything available for each table, the tables' streams running side by side."""
    running = [start_merge(spark, lake, t, path, schema, max_files) for t, (path, schema) in sources.items()]
    for query in running:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def silver_summary(spark: SparkSession, lake: Lake, tables: Sequence[str] = TABLES) -> DataFrame:
    """Per table: distinct ids in silver and the newest load time it holds."""
    frames = []
    for t in tables:
        df = read_silver(spark, lake, t)
        if df is not None:
            frames.append(
                df.agg(
                    F.count_distinct("id").alias("row_count"),
                    F.max("_loaded_at").alias("max_loaded_at"),
                ).select(F.lit(t).alias("table_name"), "row_count", "max_loaded_at")
            )
    if not frames:
        return spark.createDataFrame([], "table_name string, row_count bigint, max_loaded_at timestamp_ntz")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
