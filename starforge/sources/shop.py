"""Read the shop's source tables as delivered: one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """All delivered rows of a table: every extracted version, with its load columns."""
    return spark.read.parquet(table_path(source_dir, table))


def extract_dates(spark: SparkSession, source_dir: str, tables=("shop_orders",)) -> list:
    """The extract dates present in the given tables, ascending.

    Only the distinct dates reach the driver: one per extract.
    """
    frames = [read_table(spark, source_dir, t).select("ingestion_date") for t in tables]
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other)
    rows = df.distinct().where("ingestion_date IS NOT NULL").orderBy("ingestion_date").collect()
    return [r.ingestion_date for r in rows]
