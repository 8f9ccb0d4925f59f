"""Relational sources and sinks over JDBC: table discovery, parallel extracts, publishing, seeding.

Everything here is generic over a JDBC URL and the caller's connection options (user, password,
driver, SSL and timeout settings); no credentials are assumed. Reads are split into key ranges so
that one large table is extracted by many tasks at once, each over its own connection.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows each extract task reads; a table gets ceil(rows / this) key ranges.
ROWS_PER_PARTITION = 1_000_000

# Upper bound on concurrent connections one extract or publish opens against the database.
MAX_CONNECTIONS = 64

# The serving copy's default timeouts, in seconds: connect, socket read and login.
PUBLISH_TIMEOUTS = {"connectTimeout": "60", "socketTimeout": "120", "loginTimeout": "60"}


class NoTablesError(LookupError):
    """Raised when a schema holds no base tables to extract."""


def quote_identifier(name: str, quote: str = '"') -> str:
    """Quote a table or column name for SQL, doubling any quote inside it."""
    return quote + name.replace(quote, quote * 2) + quote


def qualified_name(table: str, schema: str | None = None, quote: str = '"') -> str:
    return f"{quote_identifier(schema, quote)}.{quote_identifier(table, quote)}" if schema else quote_identifier(table, quote)


def base_tables_query(schema: str) -> str:
    """Catalog query for the base tables of one schema, views excluded."""
    literal = schema.replace("'", "''")
    return (
        "SELECT table_name FROM information_schema.tables "
        f"WHERE table_schema = '{literal}' AND table_type = 'BASE TABLE'"
    )


def _reader(spark: SparkSession, url: str, options: Mapping[str, str]):
    return spark.read.format("jdbc").option("url", url).options(**dict(options))


def discover_tables(spark: SparkSession, url: str, schema: str, options: Mapping[str, str]) -> list[str]:
    """The names of one schema's base tables, sorted; an empty list is an error.

    Only the catalog's table names reach the driver, a list bounded by the schema's size.
    """
    names = (
        _reader(spark, url, options)
        .option("query", base_tables_query(schema))
        .load()
        .select(F.col("table_name").cast("string"))
        .distinct()
        .orderBy("table_name")
        .collect()
    )
    tables = [r.table_name for r in names]
    if not tables:
        raise NoTablesError(f"schema {schema!r} has no base tables")
    return tables


def key_ranges(low: int | None, high: int | None, rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Number of key ranges for an extract of `rows` rows whose key spans [low, high].

    At least one, at most `MAX_CONNECTIONS`, never more than the distinct keys the span can hold.
    """
    if low is None or high is None or rows <= 0:
        return 1
    wanted = math.ceil(rows / rows_per_partition)
    return max(1, min(wanted, MAX_CONNECTIONS, high - low + 1))


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str],
    schema: str | None = None,
    split_by: str | None = "id",
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Every row and column of one source table, read in parallel key ranges.

    The key's bounds and the row count come from one aggregate query pushed to the database;
    the table is then read as `numPartitions` ranges of `split_by`. The bounds only shape the
    ranges: rows outside them still land in the first or last range, so nothing is lost. With no
    split column, or a table without rows, it is one read.
    """
    name = qualified_name(table, schema)
    if split_by is None:
        return _reader(spark, url, options).option("dbtable", name).load()
    key = quote_identifier(split_by)
    bounds = (
        _reader(spark, url, options)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi, COUNT(*) AS n FROM {name}")
        .load()
        .first()
    )
    lo, hi, n = bounds["lo"], bounds["hi"], int(bounds["n"] or 0)
    parts = key_ranges(None if lo is None else int(lo), None if hi is None else int(hi), n, rows_per_partition)
    if parts == 1:
        return _reader(spark, url, options).option("dbtable", name).load()
    return (
        _reader(spark, url, options)
        .option("dbtable", name)
        .option("partitionColumn", split_by)
        .option("lowerBound", str(int(lo)))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(parts))
        .load()
    )


def current_rows(df: DataFrame) -> DataFrame:
    """Rows whose `is_current` is true; a table without that column passes whole."""
    return df.where(F.col("is_current")) if "is_current" in df.columns else df


def publish_options(options: Mapping[str, str], connections: int = 8) -> dict[str, str]:
    """The caller's options with the default timeouts filled in and the connection count capped."""
    out = {**PUBLISH_TIMEOUTS, **dict(options)}
    out.setdefault("numPartitions", str(min(connections, MAX_CONNECTIONS)))
    out.setdefault("batchsize", "10000")
    return out


def publish_tables(tables: Mapping[str, DataFrame], url: str, options: Mapping[str, str]) -> None:
    """Replace each named database table with the current rows of its DataFrame, one by one.

    `numPartitions` bounds the concurrent insert connections; Spark coalesces to it before writing.
    """
    props = publish_options(options)
    for name, df in tables.items():
        current_rows(df).write.format("jdbc").option("url", url).option("dbtable", name).options(**props).mode(
            "overwrite"
        ).save()


def table_has_rows(spark: SparkSession, url: str, table: str, options: Mapping[str, str]) -> bool:
    """Whether a database table holds at least one row; the question is pushed down as EXISTS."""
    query = f"SELECT CASE WHEN EXISTS (SELECT 1 FROM {quote_identifier(table)}) THEN 1 ELSE 0 END AS has_rows"
    return bool(_reader(spark, url, options).option("query", query).load().first()["has_rows"])


def load_if_empty(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    url: str,
    options: Mapping[str, str],
    guard: str = "shop_orders",
    order: Sequence[str] | None = None,
) -> bool:
    """Bulk-append the tables into the database unless the guard table already has rows.

    The guard table is written last, so a load that stops half-way is retried in full next time.
    Nulls are written as nulls. Returns whether anything was loaded.
    """
    if table_has_rows(spark, url, guard, options):
        return False
    names = list(order) if order is not None else sorted(tables)
    names = [n for n in names if n != guard] + ([guard] if guard in tables else [])
    props = {"batchsize": "10000", **dict(options)}
    for name in names:
        tables[name].write.format("jdbc").option("url", url).option("dbtable", name).options(**props).mode(
            "append"
        ).save()
    return True
