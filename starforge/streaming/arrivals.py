"""Folders that streams watch: rows of a table arriving as new Parquet files.

A backfill replays a table's history through the streaming path by writing it into a watched
folder, either in pieces ordered by load time or one extract date at a time. The rows are the
table's own; nothing is added or dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.lake import Lake, exists


def arrival_path(lake: Lake, table: str) -> str:
    return lake.table_path("arrivals", table)


def write_in_pieces(df: DataFrame, path: str, pieces: int) -> None:
    """Write a table as about `pieces` files, each a range of load times, for a stream to replay."""
    df.repartitionByRange(pieces, "_loaded_at", "id").write.mode("append").parquet(path)


def arrive_date(spark: SparkSession, df: DataFrame, path: str, d: dt.date) -> bool:
    """Make the rows of extract date d arrive in `path` (its own sub-folder); once per date.

    Returns False when the date had already arrived. The sub-folder is named for the date, so a
    file stream over `path` reads it as the partition column `ingestion_date`.
    """
    target = f"{path}/ingestion_date={d.isoformat()}"
    if exists(spark, f"{target}/_SUCCESS"):
        return False
    day = df.where(F.col("ingestion_date") == F.lit(d)).drop("ingestion_date")
    day.write.mode("overwrite").parquet(target)
    return True
