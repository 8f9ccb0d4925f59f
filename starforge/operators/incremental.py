"""Incremental loading of the sales fact behind a high-water mark.

Each run appends the lines of orders whose order time is strictly later than the stored mark,
then moves the mark to the latest time among those orders, whether they have lines or not.
Orders at or before the mark (late orders), lines that arrive after their order was loaded, and
later status changes are never loaded; `missed_lines` lists them so they can be repaired.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import ntz_literal
from starforge.model import INITIAL_WATERMARK
from starforge.operators.sales import FACT_COLUMNS, build_fact

FACT_SCHEMA = (
    "order_id bigint, customer_id bigint, ordered_at timestamp_ntz, status string, "
    "product_id bigint, quantity int, price decimal(10,2)"
)
CHECKPOINT_SCHEMA = "ingestion_date date, watermark timestamp_ntz, new_orders bigint, lines_appended bigint"


def initial_watermark() -> dt.datetime:
    return dt.datetime.fromisoformat(INITIAL_WATERMARK)


def after_watermark(orders: DataFrame, mark: dt.datetime, time_column: str = "ordered_at") -> DataFrame:
    """Orders strictly later than the mark; a null time never passes."""
    return orders.where(F.col(time_column) > ntz_literal(mark))


def new_orders_summary(new_orders: DataFrame, time_column: str = "ordered_at") -> tuple[int, dt.datetime | None]:
    """How many new orders there are and the latest order time among them (one small job)."""
    row = new_orders.agg(F.count(F.lit(1)).alias("n"), F.max(time_column).alias("mark")).first()
    return int(row["n"]), row["mark"]


def fact_increment(new_orders: DataFrame, items: DataFrame, few: bool = False) -> DataFrame:
    """The fact rows of one run: current lines of the new orders, with the order's attributes.

    With `few`, the orders are sent to the lines, and the lines stay where they are.
    """
    return build_fact(F.broadcast(new_orders) if few else new_orders, items).select(*FACT_COLUMNS)


def next_watermark(mark: dt.datetime, new_mark: dt.datetime | None) -> dt.datetime:
    return mark if new_mark is None else max(mark, new_mark)


def missed_lines(
    order_states: DataFrame,
    marks: DataFrame,
    lines: DataFrame,
    line_first_dates: DataFrame,
    orders_now: DataFrame,
) -> DataFrame:
    """Sales lines that no run of the watermark load appended, with the reason.

    `order_states` has one row per (order id, extract date) on which the order's state changed:
    `id`, `ingestion_date`, `ordered_at` (the state's parsed time). `marks` has one row per
    extract date with `ingestion_date` and `previous_mark`, the mark before that run. An order is
    loaded on a state date when its time there is after the previous mark; since the mark only
    grows, no other date can load it. A line is loaded when its order was loaded on or after the
    first extract date holding the line.

    `lines` are the current sales lines (`line_id`, `order_id`), `line_first_dates` gives each line
    id's first extract date and `orders_now` the current order times (`id`, `ordered_at`).
    The marks table has one row per extract date, so it is broadcast.
    """
    loads = (
        order_states.join(F.broadcast(marks), "ingestion_date")
        .where(F.col("ordered_at") > F.col("previous_mark"))
        .select(F.col("id").alias("order_id"), F.col("ingestion_date").alias("load_date"))
    )
    per_line = (
        lines.join(line_first_dates, "line_id")
        .join(loads, "order_id", "left")
        .groupBy("line_id", "order_id")
        .agg(
            F.max(F.col("load_date") >= F.col("first_date")).alias("_loaded"),
            F.max(F.col("load_date") < F.col("first_date")).alias("_loaded_before"),
        )
    )
    now = orders_now.select(F.col("id").alias("order_id"), F.col("ordered_at").alias("_time"))
    return (
        per_line.where(~F.coalesce(F.col("_loaded"), F.lit(False)))
        .join(now, "order_id", "left")
        .select(
            "line_id",
            "order_id",
            F.when(F.col("_time").isNull(), "no_time")
            .when(F.coalesce(F.col("_loaded_before"), F.lit(False)), "late_line")
            .otherwise("late_order")
            .alias("reason"),
        )
    )


def marks_with_previous(checkpoints: DataFrame) -> DataFrame:
    """Add each run's previous mark (the initial mark for the first run) to the checkpoint rows."""
    w = Window.orderBy("ingestion_date")
    return checkpoints.select(
        "ingestion_date",
        F.coalesce(F.lag("watermark").over(w), ntz_literal(INITIAL_WATERMARK)).alias("previous_mark"),
    )
