"""Gold: the star schema built per extract date from silver, and the jobs that read it.

One run for date d rebuilds `dim_date` from silver orders, applies one type-2 step to
`dim_customer` and `dim_product`, appends the lines of orders later than the stored mark to
`fact_sales` and then stores the new mark. The fact partition of d is written before the mark
of d, and both are overwritten by a retry of d, so a stop between them never duplicates lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.buckets import WAITING_ROWS, merge_into_buckets
from starforge.functions import normalize_email, parse_order_time, to_money
from starforge.lake import COMPRESSION, Lake, is_complete, list_dirs, new_lake, withdraw
from starforge.model import CUSTOMER_TRACKED, PRODUCT_DIM_COLUMNS, PRODUCT_TRACKED
from starforge.operators import quality
from starforge.operators.incremental import (
    CHECKPOINT_SCHEMA,
    FACT_SCHEMA,
    after_watermark,
    fact_increment,
    initial_watermark,
    marks_with_previous,
    missed_lines,
    new_orders_summary,
    next_watermark,
)
from starforge.operators.metrics import sales_by_version
from starforge.operators.sales import date_dimension, sales_lines
from starforge.operators.scd2 import current_versions, scd2_changes, scd2_history, scd2_step, versions_valid_at
from starforge.operators.versions import latest_per_key, per_extract_state
from starforge.plans.silver import StaleDateError, build_silver, run_time
from starforge.sources.shop import read_table

GOLD_TABLES = ("dim_date", "dim_customer", "dim_product", "fact_sales")
GOLD_SOURCES = ("customers", "products", "shop_orders", "order_items")
FACT_TABLE = "fact_sales"
CHECKPOINTS = "checkpoints/fact_sales"
REPAIRS = "fact_repairs"
#: New orders up to this number are sent to the lines, so that all lines need not be shuffled for a few orders.
BROADCAST_ORDERS = 1_000_000
#: Lines that a task adds up per order and product.
SUMMED_LINES = 500_000


class IncompleteRunError(RuntimeError):
    """Raised when stored state shows an earlier run that did not finish."""


# --- the fact watermark ----------------------------------------------------------------------


def read_checkpoints(spark: SparkSession, lake: Lake, at_or_before: dt.date | None = None) -> DataFrame:
    """Every stored checkpoint row (one per completed run), possibly up to a date."""
    df = lake.read_partitions(spark, "gold", CHECKPOINTS, "as_of", at_or_before=at_or_before, schema=None)
    if df is None:
        return spark.createDataFrame([], CHECKPOINT_SCHEMA)
    return df.select(*[c.split()[0] for c in CHECKPOINT_SCHEMA.split(", ")])


def read_watermark(spark: SparkSession, lake: Lake, before: dt.date) -> dt.datetime:
    """The mark stored by the newest complete run before `before`; the initial mark when none ran.

    A stored checkpoint that cannot be read raises: it is never taken as a reset. A fact
    partition without its checkpoint means an earlier run stopped half-way; it must be retried
    first, so that run is reported instead of loading its orders twice.
    """
    checkpoints = lake.snapshot_dates(spark, "gold", CHECKPOINTS)
    partitions = lake.snapshot_dates(spark, "gold", FACT_TABLE, "load_date")
    unfinished = sorted(set(p for p in partitions if p < before) - set(checkpoints))
    if unfinished:
        raise IncompleteRunError(f"the fact run of {unfinished[0]} stopped before its checkpoint; rerun it first")
    earlier = [c for c in checkpoints if c < before]
    if not earlier:
        return initial_watermark()
    row = lake.read_snapshot(spark, "gold", CHECKPOINTS, earlier[-1]).first()
    if row is None or row["watermark"] is None:
        raise IncompleteRunError(f"the checkpoint of {earlier[-1]} holds no watermark")
    return row["watermark"]


def load_fact_date(
    spark: SparkSession,
    lake: Lake,
    d: dt.date,
    orders: DataFrame | None,
    items: DataFrame | None,
    after_append: Callable[[], None] | None = None,
) -> dict:
    """One incremental fact run for extract date d; returns the checkpoint row it stored.

    `after_append` is called between the fact write and the checkpoint write (for monitoring).
    """
    mark = read_watermark(spark, lake, before=d)
    new_count, new_mark = (0, None)
    appended = 0
    if orders is not None:
        new = after_watermark(orders, mark)
        new_count, new_mark = new_orders_summary(new)
        repaired = repaired_lines(spark, lake)
        if items is not None and repaired is not None:
            items = items.join(repaired.select(F.col("line_id").alias("id")), "id", "left_anti")
        if new_count and items is not None:
            counter = Observation(f"fact_{d.isoformat()}")
            rows = fact_increment(new, items, few=new_count <= BROADCAST_ORDERS).observe(counter, F.count(F.lit(1)).alias("rows"))
            rows.write.mode("overwrite").parquet(lake.snapshot_path("gold", FACT_TABLE, d, "load_date"), compression=COMPRESSION)
            appended = int(counter.get["rows"])
    if after_append is not None:
        after_append()
    checkpoint = {
        "ingestion_date": d,
        "watermark": next_watermark(mark, new_mark),
        "new_orders": new_count,
        "lines_appended": appended,
    }
    spark.createDataFrame([checkpoint], CHECKPOINT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        lake.snapshot_path("gold", CHECKPOINTS, d)
    )
    return checkpoint


def repair_folders(spark: SparkSession, lake: Lake) -> list[tuple[str, dt.date]]:
    """(path, load date) of every complete repair of the fact."""
    base = lake.table_path("gold", REPAIRS)
    found = [(f"{base}/{day}/{run}", dt.date.fromisoformat(day.partition("=")[2])) for day in list_dirs(spark, base) for run in list_dirs(spark, f"{base}/{day}")]
    return [(path, d) for path, d in found if is_complete(spark, path)]


def repaired_lines(spark: SparkSession, lake: Lake, at_or_before: dt.date | None = None) -> DataFrame | None:
    """Lines that repairs appended to the fact, with line_id, reason and load_date; None without any."""
    paths = [path for path, d in repair_folders(spark, lake) if at_or_before is None or d <= at_or_before]
    if not paths:
        return None
    return spark.read.option("basePath", lake.table_path("gold", REPAIRS)).parquet(*paths).drop("repair")


def read_fact(spark: SparkSession, lake: Lake, at_or_before: dt.date | None = None) -> DataFrame:
    """The fact rows appended by completed runs (those with a checkpoint) and repairs, with load_date."""
    done = set(lake.snapshot_dates(spark, "gold", CHECKPOINTS))
    partitions = [p for p in lake.snapshot_dates(spark, "gold", FACT_TABLE, "load_date") if p in done]
    if at_or_before is not None:
        partitions = [p for p in partitions if p <= at_or_before]
    columns = [c.split()[0] for c in FACT_SCHEMA.split(", ")]
    if partitions:
        base = lake.table_path("gold", FACT_TABLE)
        paths = [f"{base}/load_date={p.isoformat()}" for p in partitions]
        fact = spark.read.option("basePath", base).parquet(*paths).select(*columns, "load_date")
    else:
        fact = spark.createDataFrame([], FACT_SCHEMA + ", load_date date")
    repaired = repaired_lines(spark, lake, at_or_before)
    return fact if repaired is None else fact.unionByName(repaired.select(*columns, "load_date"))


# --- one gold run ----------------------------------------------------------------------------


def _silver(spark: SparkSession, lake: Lake, table: str, d: dt.date) -> DataFrame | None:
    return lake.read_newest(spark, "silver", table, at_or_before=d)


def refresh_dimension(
    spark: SparkSession, lake: Lake, table: str, d: dt.date, silver: DataFrame, source: Callable[[DataFrame], DataFrame],
    key: str, tracked: Sequence[str], as_of: dt.datetime,
) -> None:
    """One type-2 run of a dimension, which is kept in id buckets: only keys that change are written.

    Silver rows from extracts before the last run cannot differ from the dimension. Those of that run's own
    date can, since silver may have been refreshed again after it.
    """
    before = lake.newest(spark, "gold", table, before=d)
    if before is None:
        batch = scd2_step(None, source(silver), key, tracked, as_of)
    else:
        recent = source(silver.where(F.col("ingestion_date") >= F.lit(before)) if "ingestion_date" in silver.columns else silver)
        prior = lake.read_snapshot(spark, "gold", table, before)
        batch = scd2_changes(prior, recent, key, tracked, as_of, few=recent.count() <= WAITING_ROWS)
    if not merge_into_buckets(spark, lake, "gold", table, d, batch, key=key, waiting=WAITING_ROWS):
        withdraw(spark, lake.snapshot_path("gold", table, d))  # of an earlier run of d, which did change keys


def customer_source(silver_customers: DataFrame) -> DataFrame:
    return silver_customers.select(F.col("id").alias("customer_id"), "name", "email")


def product_source(silver_products: DataFrame) -> DataFrame:
    return silver_products.select(F.col("id").alias("product_id"), *PRODUCT_DIM_COLUMNS)


def newest_gold(spark: SparkSession, lake: Lake) -> dt.date | None:
    dates = [lake.newest(spark, "gold", t) for t in ("dim_date", "dim_customer", "dim_product", CHECKPOINTS)]
    dates = [d for d in dates if d is not None]
    return max(dates) if dates else None


def build_gold_date(
    spark: SparkSession,
    lake: Lake,
    d: dt.date,
    as_of: dt.datetime | None = None,
    after_append: Callable[[], None] | None = None,
) -> dict:
    """One gold run for extract date d on the silver snapshots at or before d."""
    newest = newest_gold(spark, lake)
    if newest is not None and d < newest:
        raise StaleDateError(f"extract date {d} is older than the newest gold run {newest}")
    as_of = as_of or run_time(d)
    orders = _silver(spark, lake, "shop_orders", d)
    customers, products = (_silver(spark, lake, t, d) for t in ("customers", "products"))
    runs = []
    if orders is not None:
        runs.append(lambda: lake.write_snapshot(date_dimension(orders), "gold", "dim_date", d))
    if customers is not None:
        runs.append(lambda: refresh_dimension(
            spark, lake, "dim_customer", d, customers, customer_source, "customer_id", CUSTOMER_TRACKED, as_of))
    if products is not None:
        runs.append(lambda: refresh_dimension(
            spark, lake, "dim_product", d, products, product_source, "product_id", PRODUCT_TRACKED, as_of))
    # Dimensions do not depend on each other, and small ones leave most of the cluster idle.
    with ThreadPoolExecutor(3) as pool:
        for done in [pool.submit(run) for run in runs]:
            done.result()
    return load_fact_date(spark, lake, d, orders, _silver(spark, lake, "order_items", d), after_append)


def gold_counts(spark: SparkSession, lake: Lake, at_or_before: dt.date | None = None) -> DataFrame:
    """table_name, row_count and current_rows of the four gold tables."""
    frames = []
    for table in ("dim_date", "dim_customer", "dim_product"):
        snap = lake.read_newest(spark, "gold", table, at_or_before=at_or_before)
        if snap is None:
            continue
        current = F.count_if(F.col("is_current")) if "is_current" in snap.columns else F.count(F.lit(1))
        frames.append(snap.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                               current.alias("current_rows")))
    fact = read_fact(spark, lake, at_or_before)
    frames.append(fact.agg(F.lit(FACT_TABLE).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                           F.count(F.lit(1)).alias("current_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", F.col("row_count").cast("bigint"), F.col("current_rows").cast("bigint"))


def gate_report(spark: SparkSession, lake: Lake, d: dt.date) -> DataFrame:
    """The four fact checks on gold as it stands after run d, written as that run's report."""
    fact = read_fact(spark, lake, at_or_before=d)
    customers = lake.read_newest(spark, "gold", "dim_customer", at_or_before=d)
    products = lake.read_newest(spark, "gold", "dim_product", at_or_before=d)
    empty_c = spark.createDataFrame([], "customer_id bigint, is_current boolean")
    empty_p = spark.createDataFrame([], "product_id bigint, is_current boolean")
    report = quality.quality_report(
        fact,
        current_versions(customers if customers is not None else empty_c),
        current_versions(products if products is not None else empty_p),
    )
    lake.write_snapshot(report.coalesce(1), "gold", "quality_report", d)
    return lake.read_snapshot(spark, "gold", "quality_report", d).select("check", "violations", "passed")


# --- registered jobs -------------------------------------------------------------------------


def gold_lake(spark: SparkSession, source_dir: str, tables: Sequence[str]) -> tuple[Lake, list[dt.date]]:
    lake = new_lake(spark, "gold")
    dates = build_silver(spark, source_dir, lake, tables)
    for d in dates:
        build_gold_date(spark, lake, d)
    return lake, dates


def fact_lake(spark: SparkSession, source_dir: str) -> tuple[Lake, list[dt.date]]:
    """Silver orders and lines plus the incremental fact runs, for every extract date."""
    lake = new_lake(spark, "fact")
    dates = build_silver(spark, source_dir, lake, ("shop_orders", "order_items"))
    for d in dates:
        load_fact_date(spark, lake, d, _silver(spark, lake, "shop_orders", d), _silver(spark, lake, "order_items", d))
    return lake, dates


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver and gold for every extract date; row counts of the four gold tables."""
    lake, _ = gold_lake(spark, source_dir, GOLD_SOURCES)
    return gold_counts(spark, lake)


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality report on gold after the last extract date, whether or not the gate let it pass."""
    lake, dates = gold_lake(spark, source_dir, GOLD_SOURCES)
    try:
        return enforce(gate_report(spark, lake, dates[-1]))
    except quality.QualityGateError as failure:
        return failure.report


def enforce(report: DataFrame) -> DataFrame:
    """Raise `QualityGateError` when any check of a report failed; else return the report."""
    failed = [r["check"] for r in report.where(~F.col("passed")).select("check").collect()]
    if failed:
        raise quality.QualityGateError(f"quality checks failed: {', '.join(failed)}", report)
    return report


def incremental_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rows the watermark-based fact appended over the extract dates, with their load_date."""
    lake, _ = fact_lake(spark, source_dir)
    return read_fact(spark, lake)


def fact_watermarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract date: the mark after the run, the new orders and the lines appended."""
    lake, _ = fact_lake(spark, source_dir)
    return read_checkpoints(spark, lake)


def missed_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales lines that no run of the watermark load appended, with the reason."""
    lake, _ = fact_lake(spark, source_dir)
    return missed_in(spark, source_dir, lake)


def missed_in(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    """(line_id, order_id, reason) of the current sales lines that the watermark runs of a lake never appended."""
    raw_orders = read_table(spark, source_dir, "shop_orders")
    raw_items = read_table(spark, source_dir, "order_items")
    states = per_extract_state(raw_orders, "id").select(
        "id", "ingestion_date", parse_order_time(F.col("_state.ordered_at")).alias("ordered_at")
    )
    orders_now = latest_per_key(raw_orders).select("id", parse_order_time("ordered_at").alias("ordered_at"))
    items_now = latest_per_key(raw_items)
    lines = items_now.join(orders_now.select(F.col("id").alias("order_id")), "order_id").select(
        F.col("id").alias("line_id"), "order_id"
    )
    first = raw_items.groupBy(F.col("id").alias("line_id")).agg(F.min("ingestion_date").alias("first_date"))
    return missed_lines(states, marks_with_previous(read_checkpoints(spark, lake)), lines, first, orders_now)


def _customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2_history(
        read_table(spark, source_dir, "customers"), "customer_id", CUSTOMER_TRACKED,
        rules={"email": normalize_email}, columns=("name", "email"),
    )


def _product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return scd2_history(
        read_table(spark, source_dir, "products"), "product_id", PRODUCT_TRACKED,
        rules={"price": to_money}, columns=PRODUCT_DIM_COLUMNS,
    )


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each historical version of a product sold, to see what a change of price, name or text did."""
    items = read_table(spark, source_dir, "order_items")
    # A task adds up its lines per order and product in memory, where almost every line is a sum of its own.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-items.count() // SUMMED_LINES))
    fact = sales_lines(read_table(spark, source_dir, "shop_orders"), items, tasks)
    return sales_by_version(fact, _product_history(spark, source_dir))


def _written(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    lake = new_lake(spark, table)
    path = lake.table_path("gold", table)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scd2_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-2 customer dimension after every extract, rebuilt in one pass and written."""
    return _written(spark, _customer_history(spark, source_dir), "dim_customer")


def scd2_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type-2 product dimension after every extract, rebuilt in one pass and written."""
    return _written(spark, _product_history(spark, source_dir), "dim_product")


DIMENSION_AS_OF_TIME = dt.datetime(2026, 6, 27, 12, 0, 0)


def dimension_as_of(spark: SparkSession, source_dir: str, at: dt.datetime = DIMENSION_AS_OF_TIME) -> DataFrame:
    """The customer version valid at time `at`, one per customer that existed then."""
    return versions_valid_at(_customer_history(spark, source_dir), at).select(
        "customer_id", "name", "email", "start_date"
    )


def _fact_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_fact(spark, source_dir)


def check_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_keys(_fact_checks(spark, source_dir))


def check_orphan_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = current_versions(_customer_history(spark, source_dir))
    return quality.orphans(_fact_checks(spark, source_dir), dim, "customer_id")


def check_orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = current_versions(_product_history(spark, source_dir))
    return quality.orphans(_fact_checks(spark, source_dir), dim, "product_id")


def check_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.value_ranges(_fact_checks(spark, source_dir))


def invalid_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed prices and order times the cleaning rules cannot read; offenders are quarantined.

    The counts are observed on the quarantine write itself, so the latest versions are computed
    once: every row passes the observation, only unreadable ones are written.
    """
    checks = (
        ("products", "price", to_money),
        ("shop_orders", "ordered_at", parse_order_time),
    )
    frames = [
        quality.unreadable_values(latest_per_key(read_table(spark, source_dir, t)).select("id", c), t, c, rule)
        for t, c, rule in checks
    ]
    flagged = frames[0].unionByName(frames[1])
    metrics = []
    for t, c, _ in checks:
        mine = (F.col("table_name") == t) & (F.col("column_name") == c)
        metrics += [
            F.count_if(mine).alias(f"{t}.{c}.rows"),
            F.count_if(mine & F.col("null_raw")).alias(f"{t}.{c}.null_raw"),
            F.count_if(mine & F.col("unparseable")).alias(f"{t}.{c}.unparseable"),
        ]
    observed = Observation("invalid_values")
    lake = new_lake(spark, "quarantine")
    path = lake.table_path("quarantine", "invalid_values")
    flagged.observe(observed, *metrics).where(F.col("unparseable")).select(
        "table_name", "column_name", "id", "raw_value"
    ).write.mode("overwrite").parquet(path)
    got = observed.get
    rows = [(t, c, got[f"{t}.{c}.rows"], got[f"{t}.{c}.null_raw"], got[f"{t}.{c}.unparseable"]) for t, c, _ in checks]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, rows bigint, null_raw bigint, unparseable bigint"
    )


# --- reference SQL ---------------------------------------------------------------------------

# The state of each id on every extract date where it has rows: its latest version loaded on or
# before that date.
_STATES_SQL = """{name} AS (
  SELECT k.d, t.* FROM (SELECT DISTINCT id AS kid, ingestion_date AS d FROM {table}) k
  JOIN {table} t ON t.id = k.kid AND t.ingestion_date <= k.d
  QUALIFY row_number() OVER (PARTITION BY k.kid, k.d ORDER BY t._loaded_at DESC) = 1
)"""

_ORDER_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "THEN try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) END"
)

SCD2_CUSTOMERS_SQL = f"""WITH {_STATES_SQL.format(name="st", table="customers")},
s AS (SELECT id, d, name, lower(trim(email, ' ')) AS email FROM st),
c AS (SELECT *, lag(name) OVER w AS pn, lag(email) OVER w AS pe, row_number() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY id ORDER BY d)),
v AS (SELECT id, name, email, CAST(d AS TIMESTAMP) AS start_date FROM c
      WHERE rn = 1 OR name IS DISTINCT FROM pn OR email IS DISTINCT FROM pe),
e AS (SELECT *, lead(start_date) OVER (PARTITION BY id ORDER BY start_date) AS end_date FROM v)
SELECT id AS customer_id, name, email, end_date IS NULL AS is_current, start_date, end_date FROM e"""

_PRICE_SQL = r"""CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN try_cast(try_cast(txt AS DECIMAL(38,10)) AS DECIMAL(10,2))
            WHEN regexp_full_match(txt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+')
              THEN try_cast(try_cast(try_cast(txt AS DOUBLE) AS DECIMAL(38,10)) AS DECIMAL(10,2)) END"""

SCD2_PRODUCTS_SQL = rf"""WITH {_STATES_SQL.format(name="st", table="products")},
s AS (SELECT id, d, name, description, {_PRICE_SQL} AS price, stock, category_id
      FROM (SELECT *, regexp_replace(price, '^\s+|\s+$', '', 'g') AS txt FROM st)),
c AS (SELECT *, lag(name) OVER w AS pn, lag(description) OVER w AS pd, lag(price) OVER w AS pp,
             row_number() OVER w AS rn
      FROM s WINDOW w AS (PARTITION BY id ORDER BY d)),
v AS (SELECT id, name, description, price, stock, category_id, CAST(d AS TIMESTAMP) AS start_date FROM c
      WHERE rn = 1 OR name IS DISTINCT FROM pn OR description IS DISTINCT FROM pd OR price IS DISTINCT FROM pp),
e AS (SELECT *, lead(start_date) OVER (PARTITION BY id ORDER BY start_date) AS end_date FROM v)
SELECT id AS product_id, name, description, price, stock, category_id, end_date IS NULL AS is_current,
       start_date, end_date FROM e"""

SALES_BY_PRODUCT_VERSION_SQL = f"""WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY start_date) = 1 AS opening FROM ({SCD2_PRODUCTS_SQL})
), s AS (
  SELECT i.order_id, i.product_id, i.quantity, i.price, {_ORDER_TIME_SQL.format(c="o.ordered_at")} AS t
  FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1) i
  JOIN (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1) o ON o.id = i.order_id
)
SELECT v.product_id, v.start_date, v.end_date, v.price AS list_price, count(DISTINCT s.order_id) AS orders,
       sum(s.quantity) AS items, CAST(sum(s.quantity * s.price) AS DECIMAL(38,2)) AS revenue
FROM v LEFT JOIN s ON s.product_id = v.product_id AND (v.opening OR s.t >= v.start_date)
  AND s.t IS NOT NULL AND (v.end_date IS NULL OR s.t < v.end_date)
GROUP BY ALL"""

DIMENSION_AS_OF_SQL = f"""SELECT customer_id, name, email, start_date FROM ({SCD2_CUSTOMERS_SQL})
WHERE start_date <= TIMESTAMP '2026-06-27 12:00:00'
  AND (end_date IS NULL OR TIMESTAMP '2026-06-27 12:00:00' < end_date)"""

# The watermark in closed form: after run d it is the greatest order time among the order states
# of extract dates on or before d, so an order is new exactly on a state date where its time
# beats the mark of the run before; the lines appended are the line states of that date.
_FACT_ROWS_SQL = f"""runs AS (
  SELECT DISTINCT ingestion_date AS d FROM (SELECT ingestion_date FROM shop_orders UNION ALL
                                            SELECT ingestion_date FROM order_items)
),
{_STATES_SQL.format(name="ost", table="shop_orders")},
os AS (SELECT id, d, customer_id, status, {_ORDER_TIME_SQL.format(c="ordered_at")} AS t FROM ost),
marks AS (
  SELECT r.d, coalesce(max(os.t), TIMESTAMP '1900-01-01 00:00:00') AS mark
  FROM runs r LEFT JOIN os ON os.d <= r.d GROUP BY r.d
),
prev AS (
  SELECT d, mark, coalesce(lag(mark) OVER (ORDER BY d), TIMESTAMP '1900-01-01 00:00:00') AS previous_mark
  FROM marks
),
events AS (SELECT os.* FROM os JOIN prev ON prev.d = os.d WHERE os.t > prev.previous_mark),
cand AS (SELECT DISTINCT e.id AS oid, e.d, i.id AS lid FROM events e
         JOIN order_items i ON i.order_id = e.id AND i.ingestion_date <= e.d),
ls AS (SELECT c.oid, c.d, i.* FROM cand c JOIN order_items i ON i.id = c.lid AND i.ingestion_date <= c.d
       QUALIFY row_number() OVER (PARTITION BY c.oid, c.d, c.lid ORDER BY i._loaded_at DESC) = 1),
fact AS (
  SELECT e.id AS order_id, e.customer_id, e.t AS ordered_at, e.status, ls.product_id, ls.quantity, ls.price,
         e.d AS load_date, ls.id AS line_id
  FROM events e JOIN ls ON ls.oid = e.id AND ls.d = e.d AND ls.order_id = e.id
)"""

INCREMENTAL_FACT_SQL = f"""WITH {_FACT_ROWS_SQL}
SELECT order_id, customer_id, ordered_at, status, product_id, quantity, price, load_date FROM fact"""

FACT_WATERMARKS_SQL = f"""WITH {_FACT_ROWS_SQL},
n AS (SELECT d, count(*) AS new_orders FROM events GROUP BY d),
l AS (SELECT load_date AS d, count(*) AS lines_appended FROM fact GROUP BY load_date)
SELECT prev.d AS ingestion_date, prev.mark AS watermark, coalesce(n.new_orders, 0) AS new_orders,
       coalesce(l.lines_appended, 0) AS lines_appended
FROM prev LEFT JOIN n ON n.d = prev.d LEFT JOIN l ON l.d = prev.d"""

CHECK_NULL_KEYS_SQL = f"""WITH {_FACT_ROWS_SQL}
SELECT count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR customer_id IS NULL) AS violations
FROM fact"""

CHECK_VALUE_RANGES_SQL = f"""WITH {_FACT_ROWS_SQL}
SELECT count(*) FILTER (WHERE quantity <= 0 OR price < 0) AS violations FROM fact"""

CHECK_ORPHAN_CUSTOMERS_SQL = f"""WITH {_FACT_ROWS_SQL}
SELECT count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM customers))
  AS violations FROM fact"""

CHECK_ORPHAN_PRODUCTS_SQL = f"""WITH {_FACT_ROWS_SQL}
SELECT count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT id FROM products))
  AS violations FROM fact"""

MISSED_LATE_LINES_SQL = f"""WITH {_FACT_ROWS_SQL},
lo AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
li AS (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
first_seen AS (SELECT id, min(ingestion_date) AS first_date FROM order_items GROUP BY id),
sales AS (SELECT li.id AS line_id, lo.id AS order_id, {_ORDER_TIME_SQL.format(c="lo.ordered_at")} AS t
          FROM li JOIN lo ON li.order_id = lo.id)
SELECT s.line_id, s.order_id,
       CASE WHEN s.t IS NULL THEN 'no_time'
            WHEN EXISTS (SELECT 1 FROM events e WHERE e.id = s.order_id AND e.d < f.first_date) THEN 'late_line'
            ELSE 'late_order' END AS reason
FROM sales s JOIN first_seen f ON f.id = s.line_id
WHERE NOT EXISTS (SELECT 1 FROM events e WHERE e.id = s.order_id AND e.d >= f.first_date)"""

FACT_REPAIR_SQL = f"""SELECT m.line_id, m.reason, o.id AS order_id, o.customer_id,
       {_ORDER_TIME_SQL.format(c="o.ordered_at")} AS ordered_at, o.status, i.product_id, i.quantity, i.price
FROM ({MISSED_LATE_LINES_SQL}) m
JOIN (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1) i ON i.id = m.line_id
JOIN (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1) o ON o.id = i.order_id"""

INVALID_VALUE_REPORT_SQL = rf"""WITH
p AS (SELECT *, regexp_replace(price, '^\s+|\s+$', '', 'g') AS txt FROM products
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1),
o AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY _loaded_at DESC) = 1)
SELECT 'products' AS table_name, 'price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE price IS NULL) AS null_raw,
       count(*) FILTER (WHERE price IS NOT NULL AND ({_PRICE_SQL}) IS NULL) AS unparseable
FROM p
UNION ALL
SELECT 'shop_orders', 'ordered_at', count(*), count(*) FILTER (WHERE ordered_at IS NULL),
       count(*) FILTER (WHERE ordered_at IS NOT NULL AND ({_ORDER_TIME_SQL.format(c="ordered_at")}) IS NULL)
FROM o"""


# --- layout jobs -----------------------------------------------------------------------------


def compact_table(spark: SparkSession, source_dir: str, target_bytes: int | None = None) -> DataFrame:
    """The sales fact, stored as many small files per load date, rewritten into few large files."""
    from starforge.lake import data_files
    from starforge.operators.layout import DEFAULT_TARGET_BYTES, compact, files_per_partition

    lake, _ = fact_lake(spark, source_dir)
    base = lake.table_path("gold", FACT_TABLE)
    sizes = {
        d.isoformat(): sum(b for _, b in data_files(spark, f"{base}/load_date={d.isoformat()}"))
        for d in lake.snapshot_dates(spark, "gold", FACT_TABLE, "load_date")
    }
    files = files_per_partition(sizes, target_bytes or DEFAULT_TARGET_BYTES)
    fact = read_fact(spark, lake)
    keyed = fact.withColumn("_part", F.col("load_date").cast("string"))
    out = lake.table_path("gold", "fact_sales_compacted")
    compact(keyed, "_part", files).drop("_part").write.mode("overwrite").partitionBy("load_date").parquet(out)
    return spark.read.parquet(out).select(*fact.columns)


def zorder_fact(spark: SparkSession, source_dir: str, num_files: int = 16) -> DataFrame:
    """The sales fact clustered on customer_id and product_id together, in about `num_files` files."""
    from starforge.operators.layout import zorder

    lake, _ = fact_lake(spark, source_dir)
    fact = read_fact(spark, lake)
    out = lake.table_path("gold", "fact_sales_zordered")
    zorder(fact, ["customer_id", "product_id"], num_files).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*fact.columns)
