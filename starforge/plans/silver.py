"""Silver: per extract date, each table's bronze slice reduced, cleaned and upserted into a snapshot."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.buckets import WAITING_ROWS, merge_into_buckets
from starforge.lake import Lake, new_lake
from starforge.model import TABLES
from starforge.operators.cleaning import clean_table
from starforge.sources.shop import extract_dates, read_table

log = logging.getLogger(__name__)

#: Tables whose extracts are merged side by side.
TABLES_AT_ONCE = 5

Bronze = Callable[[str], DataFrame]


class StaleDateError(ValueError):
    """Raised when a run date is older than state that was already written."""


def run_time(d: dt.date) -> dt.datetime:
    """The single time stamped on everything a run for extract date d writes: d 00:00:00."""
    return dt.datetime.combine(d, dt.time())


def newest_silver(spark: SparkSession, lake: Lake, tables: Sequence[str]) -> dt.date | None:
    dates = [lake.newest(spark, "silver", t) for t in tables]
    dates = [d for d in dates if d is not None]
    return max(dates) if dates else None


def refresh_silver_date(
    spark: SparkSession,
    lake: Lake,
    bronze: Bronze,
    d: dt.date,
    tables: Sequence[str] = TABLES,
    updated_at: dt.datetime | None = None,
    rules: Mapping[str, Mapping] | None = None,
) -> dict[str, str]:
    """Upsert the bronze rows of extract date d into each table's silver snapshot.

    The slice is the table's rows with ingestion_date = d (a partition filter on the scan). Its
    latest row per id, cleaned, replaces the silver row of the same id; other silver rows stay.
    The result is stored as the table's snapshot for d, built from the newest snapshot strictly
    before d, so a rerun of d yields the same rows. A small slice is stored beside the id buckets, a large
    one in those that hold a row of it; the snapshot shares all other files with earlier ones. An empty slice
    writes nothing. A date older than the newest snapshot of any of the tables is rejected before anything is written.
    Returns the snapshot paths written.
    """
    newest = newest_silver(spark, lake, tables)
    if newest is not None and d < newest:
        raise StaleDateError(f"extract date {d} is older than the newest silver snapshot {newest}")
    stamp = updated_at or run_time(d)

    def refresh(table: str) -> str | None:
        batch = bronze(table).where(F.col("ingestion_date") == F.lit(d))

        def clean(rows: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
            return clean_table(rows, table, updated_at=stamp, rules=None if rules is None else rules.get(table, {}), keys=keys)

        if merge_into_buckets(
            spark, lake, "silver", table, d, clean(batch), ids=batch.select("id"), waiting=WAITING_ROWS, versions=batch, newest=clean
        ):
            return lake.snapshot_path("silver", table, d)
        log.info("silver %s: no rows for %s, left unchanged", table, d)
        return None

    # Tables do not depend on each other, and small ones leave most of the cluster idle.
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        written = dict(zip(tables, pool.map(refresh, tables)))
    return {table: path for table, path in written.items() if path is not None}


def silver_counts(spark: SparkSession, lake: Lake, tables: Sequence[str] = TABLES, at_or_before=None) -> DataFrame:
    """table_name and row_count (distinct ids) of each table's newest silver snapshot."""
    frames = []
    for table in tables:
        snap = lake.read_newest(spark, "silver", table, at_or_before=at_or_before)
        if snap is not None:
            frames.append(snap.agg(F.lit(table).alias("table_name"), F.count_distinct("id").alias("row_count")))
    if not frames:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_bronze(spark: SparkSession, source_dir: str) -> Bronze:
    """The delivered source tables, which already carry the bronze load columns, as bronze."""
    return lambda table: read_table(spark, source_dir, table)


def build_silver(
    spark: SparkSession, source_dir: str, lake: Lake, tables: Sequence[str] = TABLES, before: dt.date | None = None
) -> list[dt.date]:
    """Refresh silver for every extract date of the tables, or those before a date, in ascending order."""
    dates = [d for d in extract_dates(spark, source_dir, tables) if before is None or d < before]
    bronze = source_bronze(spark, source_dir)
    for d in dates:
        refresh_silver_date(spark, lake, bronze, d, tables)
    return dates


def refresh_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver for all ten tables after every extract date: distinct ids per table."""
    lake = new_lake(spark, "silver")
    build_silver(spark, source_dir, lake)
    return silver_counts(spark, lake)


MERGED_DATE = dt.date(2026, 6, 27)


def silver_bucket_merge(spark: SparkSession, source_dir: str, d: dt.date = MERGED_DATE, count: int | None = None) -> DataFrame:
    """Silver orders after the extract of date d is merged into those of earlier dates, bucket by bucket."""
    lake = new_lake(spark, "bucket-merge")
    build_silver(spark, source_dir, lake, ("shop_orders",), before=d)
    batch = read_table(spark, source_dir, "shop_orders").where(F.col("ingestion_date") == F.lit(d))
    merge_into_buckets(spark, lake, "silver", "shop_orders", d, clean_table(batch, "shop_orders", run_time(d)), batch.select("id"), count=count)
    merged = lake.read_newest(spark, "silver", "shop_orders")
    if merged is None:
        merged = clean_table(batch, "shop_orders")
    return merged.select("id", "customer_id", "ordered_at", "status", "ingestion_date")


SILVER_BUCKET_MERGE_SQL = r"""SELECT id, customer_id,
  CASE WHEN regexp_full_match(ordered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_cast(replace(ordered_at, 'T', ' ') AS TIMESTAMP) END AS ordered_at, status, ingestion_date
FROM shop_orders WHERE ingestion_date <= DATE '2026-06-27'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1"""
