"""Keyed merges of a batch into a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Source rows replace target rows with the same key, nulls included; new keys are added.

    `source` must hold one row per key. The target keeps its other rows. With no target the
    source is the result. Target columns missing from the source become null.
    """
    if target is None:
        return source
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def upsert_newer(
    target: DataFrame | None, source: DataFrame, keys: Sequence[str] = ("id",), order_by: str = "_loaded_at"
) -> DataFrame:
    """Like `upsert`, but a source row wins only when its `order_by` is not older than the target's.

    Used for streamed batches, which may arrive in any order.
    """
    if target is None:
        return source
    s = source.alias("s")
    t = target.alias("t")
    cond = [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys]
    joined = s.join(t, cond, "full_outer")
    source_wins = F.col(f"t.{keys[0]}").isNull() | (
        F.col(f"s.{keys[0]}").isNotNull() & (F.col(f"s.{order_by}") >= F.col(f"t.{order_by}"))
    )
    columns = target.columns
    return joined.select(
        *[F.when(source_wins, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    )
