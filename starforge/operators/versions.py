"""Versioned rows: pick the latest version per key, rebuild a state as of a date, diff states.

Source tables deliver one row per extracted version of a source row. The latest version of
an id is its row with the greatest load time; rows sharing id and load time are copies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.model import LOAD_COLUMNS

_UNORDERABLE = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)


def _tie_breakers(df: DataFrame, used: Sequence[str]) -> list[Column]:
    return [
        F.col(f.name).desc_nulls_last()
        for f in df.schema.fields
        if f.name not in used and not isinstance(f.dataType, _UNORDERABLE)
    ]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("id",),
    order_by: str = "_loaded_at",
    tie_break: bool = False,
) -> DataFrame:
    """One row per key: the one with the greatest `order_by`, all columns unchanged.

    Rows equal in key and `order_by` are reload copies, so any of them is the same row, and only
    the key and `order_by` are referenced: a later projection still prunes the scan to the columns
    it uses. With `tie_break`, ties are also broken on every other column, so the winner does not
    depend on partitioning even for inputs whose ties are not copies; that reads every column.
    `row_number() == 1` lets Spark apply a partial group limit before the shuffle, so reload
    copies are dropped map-side and a key reloaded many times never sends more than one row per
    map task.
    """
    order = [F.col(order_by).desc_nulls_last()]
    if tie_break:
        order += _tie_breakers(df, [*keys, order_by])
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop(
        "_version_rank"
    )


def state_as_of(df: DataFrame, as_of: dt.date, keys: Sequence[str] = ("id",)) -> DataFrame:
    """The latest version of each key among rows extracted on or before `as_of`.

    The date filter reaches the Parquet scan, so later extracts are skipped.
    """
    return latest_per_key(df.where(F.col("ingestion_date") <= F.lit(as_of)), keys)


def differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs null-safely (null against a value is a difference)."""
    cond = F.lit(False)
    for a, b in zip(left, right, strict=True):
        cond = cond | ~a.eqNullSafe(b)
    return cond


def per_extract_state(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per (key, extract date) holding the key's state as of that date.

    The state only changes on dates where the key has rows, so these rows are the whole
    history. Columns: key, ingestion_date, `_state` (struct of business columns), `_prev`
    (the state as of the previous date the key appeared, or null), `_day_row` (the row of
    that date with the greatest load time).
    """
    business = [c for c in df.columns if c not in LOAD_COLUMNS]
    payload = F.struct(*[F.col(c) for c in business])
    # The per-day reduction shuffles on (key, date) after a map-side limit, so a hot key sends
    # at most one row per date and map task; the windows below then shuffle only those rows.
    per_day = latest_per_key(df, [key, "ingestion_date"])
    by_key = Window.partitionBy(key).orderBy("ingestion_date")
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    return per_day.select(
        key,
        "ingestion_date",
        payload.alias("_day_row"),
        F.max_by(payload, F.col("_loaded_at")).over(running).alias("_state"),
        F.max_by(payload, F.col("_loaded_at")).over(earlier).alias("_prev"),
    )


def _struct_differs(df: DataFrame, left: str, right: str) -> Column:
    fields = [f.name for f in df.schema[left].dataType.fields]
    return differs([F.col(f"{left}.{f}") for f in fields], [F.col(f"{right}.{f}") for f in fields])


def change_feed(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Ids inserted or updated at each extract date, relative to the previous extract's state.

    Returns table_name, ingestion_date, id, change ('insert' or 'update'). Values compare raw
    and null-safely; a reload copy with equal values is no change.
    """
    states = per_extract_state(df, key)
    return (
        states.where(F.col("_prev").isNull() | _struct_differs(states, "_state", "_prev"))
        .select(
            F.lit(table_name).alias("table_name"),
            "ingestion_date",
            F.col(key).alias("id"),
            F.when(F.col("_prev").isNull(), "insert").otherwise("update").alias("change"),
        )
    )


def load_audit(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Per extract date: rows, loads, distinct ids, exact repeats and changed ids.

    changed_ids counts ids whose row of that date (greatest load time) differs null-safely in
    a business column from the id's latest row of an earlier date; new ids do not count.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    volumes = counted.groupBy("ingestion_date").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("_loaded_at").alias("loads"),
        F.count_distinct(key).alias("distinct_ids"),
    )
    states = per_extract_state(df, key)
    changed = (
        states.where(F.col("_prev").isNotNull() & _struct_differs(states, "_day_row", "_prev"))
        .groupBy("ingestion_date")
        .agg(F.count(F.lit(1)).alias("changed_ids"))
    )
    return volumes.join(changed, "ingestion_date", "left").select(
        F.lit(table_name).alias("table_name"),
        "ingestion_date",
        F.col("rows").cast("bigint").alias("rows"),
        "loads",
        "distinct_ids",
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.coalesce("changed_ids", F.lit(0)).cast("bigint").alias("changed_ids"),
    )
