"""Silver cleaning: one row per id, then per-table rules as column -> expression mappings.

Rules never filter rows: a value the rule cannot read becomes null and the row stays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import normalize_email, parse_order_time, to_money
from starforge.operators.versions import latest_per_key

Rule = Callable[[Column], Column]

# Per-table cleaning rules; tables not listed pass unchanged.
CLEANING_RULES: dict[str, dict[str, Rule]] = {
    "customers": {"email": normalize_email},
    "products": {"price": to_money},
    "shop_orders": {"ordered_at": parse_order_time},
}


def apply_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    present = {c: rule(F.col(c)) for c, rule in rules.items() if c in df.columns}
    return df.withColumns(present) if present else df


def clean_table(
    df: DataFrame,
    table: str,
    updated_at: dt.datetime | None = None,
    rules: Mapping[str, Rule] | None = None,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Latest version per id, the table's cleaning rules, and optionally an `_updated_at` stamp."""
    cleaned = apply_rules(latest_per_key(df, keys), CLEANING_RULES.get(table, {}) if rules is None else rules)
    if updated_at is not None:
        from starforge.functions import ntz_literal

        cleaned = cleaned.withColumn("_updated_at", ntz_literal(updated_at))
    return cleaned


def clean_orders(orders: DataFrame) -> DataFrame:
    """Latest order versions with the order time parsed."""
    return clean_table(orders, "shop_orders")
