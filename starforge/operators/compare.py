"""Tables compared as collections of rows, whatever the order of rows and files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: list[str]) -> Column:
    """128 bits that stand for a row's values; null differs from every value."""
    values = [x for c in columns for x in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit("second"), *values).alias("b"))


def compare_tables(table_name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: the number of rows on each side, and of those that find no equal row on the other.

    Equal rows pair off one to one, so repeats count. Both sides need the same columns and types. Only
    digests are shuffled, and repeated rows are counted before.
    """
    sides = [
        df.select(row_digest(left.columns).alias("row"), F.lit(int(df is left)).alias("l"), F.lit(int(df is not left)).alias("r"))
        for df in (left, right)
    ]
    counts = sides[0].union(sides[1]).groupBy("row").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    only = [total(F.greatest(F.col(a) - F.col(b), F.lit(0))) for a, b in ("lr", "rl")]
    return counts.agg(
        F.lit(table_name).alias("table_name"), total("l").alias("left_rows"), total("r").alias("right_rows"),
        only[0].alias("only_left"), only[1].alias("only_right"),
    ).withColumn("is_equal", (F.col("only_left") == 0) & (F.col("only_right") == 0))
