"""Tables kept in buckets of ids, so that an upsert writes only the buckets it touches.

An id belongs to one bucket for good, by its hash. A snapshot holds the buckets that its run wrote and a
list that says where every bucket's current files are, most of them in folders of earlier snapshots.
Files are never changed, and the list is written last: readers see the state before the run or after it.

Even a small batch may touch every bucket. Its rows can therefore wait in a folder beside the buckets, until
they are too many to be held by every task of a reader; only then do they move into the buckets.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.lake import COMPRESSION, Buckets, Lake, list_dirs
from starforge.operators.merge import upsert

#: Rows a bucket of a new table gets on average, and the least number of buckets.
BUCKET_ROWS = 250_000
LEAST_BUCKETS = 8
#: Rows that may wait beside the buckets of a table; readers broadcast their ids.
WAITING_ROWS = 2_000_000


def bucket_of(key: str, count: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")


def merge_into_buckets(
    spark: SparkSession, lake: Lake, layer: str, table: str, d: dt.date, batch: DataFrame, ids: DataFrame | None = None,
    key: str = "id", count: int | None = None, waiting: int = 0,
    versions: DataFrame | None = None, newest: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
) -> list[int]:
    """Upsert `batch` into the table's newest snapshot before `d`, stored as that of `d`; the buckets concerned.

    `batch` holds one row per key, which replaces the stored row of that key entirely. `ids` may give the
    keys of the batch more cheaply than the batch itself, repeats included. `count` is the number of buckets
    of a new table, by default one for each BUCKET_ROWS rows; a table keeps its number. A snapshot that is
    not in buckets yet is dealt into them. An empty batch writes nothing. Batches of up to `waiting` rows
    are stored beside the buckets, and those before them move into the buckets once they are more together.

    `versions` may hold the rows that `batch` is made from, and `newest` the function that makes it, given them
    and the columns that tell keys apart. The rows of a new table are then dealt into buckets first and reduced
    there, so that they travel once, unless keys with very many versions would overfill a bucket.
    """
    ids = batch if ids is None else ids
    before = lake.newest(spark, layer, table, before=d)
    buckets = None if before is None else lake.read_buckets(spark, layer, table, before)
    old = None
    if buckets is not None:
        count = buckets.count
    else:
        old = None if before is None else lake.read_snapshot(spark, layer, table, before)
        count = count or max(LEAST_BUCKETS, -(-(ids if old is None else old).count() // BUCKET_ROWS))
    sizes = _bucket_sizes(ids, key, count)
    if not sizes:
        return []
    folder = f"as_of={d.isoformat()}/data-{uuid.uuid4().hex}"
    newer = None if buckets is None else lake.read_waiting_rows(spark, layer, table, buckets)
    if buckets is not None and sum(sizes.values()) <= waiting:
        if newer is not None and buckets.waiting_rows + sum(sizes.values()) > waiting:
            touched = sorted(_bucket_sizes(newer, key, count))
            rows = lake.read_bucket_rows(spark, layer, table, buckets, touched)
            kept = rows.join(F.broadcast(newer.select(key)), key, "left_anti")
            buckets = _dealt(spark, lake, layer, table, kept.unionByName(newer), f"{folder}/buckets", key, touched, buckets, count)
            newer = None
        counter = Observation("waiting")
        rows = upsert(newer, batch, [key]).observe(counter, F.count(F.lit(1)).alias("rows"))
        rows.write.parquet(f"{lake.table_path(layer, table)}/{folder}/waiting", compression=COMPRESSION)
        schema = StructType([*buckets.schema.fields, *(f for f in rows.schema.fields if f.name not in buckets.schema.names)])
        lake.write_buckets(spark, layer, table, d, Buckets(count, buckets.folders, schema, f"{folder}/waiting", counter.get["rows"], key))
        return sorted(sizes)
    touched = sorted(sizes)
    if before is None and versions is not None and max(sizes.values()) <= 4 * BUCKET_ROWS:
        dealt = versions.withColumn("_bucket", bucket_of(key, count)).repartition(len(touched), "_bucket")
        buckets = _written(spark, lake, layer, table, newest(dealt, ["_bucket", key]), folder, None, count)
        lake.write_buckets(spark, layer, table, d, buckets)
        return touched
    if newer is not None:
        batch = upsert(newer, batch, [key])
        touched = sorted({*touched, *_bucket_sizes(newer, key, count)})
    if buckets is not None:
        old = lake.read_bucket_rows(spark, layer, table, buckets, touched)
    elif old is not None:
        touched = list(range(count))
    merged = upsert(old, batch, [key])
    buckets = _dealt(spark, lake, layer, table, merged, folder, key, touched, buckets, count)
    lake.write_buckets(spark, layer, table, d, buckets)
    return sorted(b for b, place in buckets.folders.items() if place.startswith(folder))


def _bucket_sizes(ids: DataFrame, key: str, count: int) -> dict[int, int]:
    """How many rows fall into each bucket that gets any."""
    found = ids.groupBy(bucket_of(key, count).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    return {r["bucket"]: r["n"] for r in found.collect()}


def _dealt(
    spark: SparkSession, lake: Lake, layer: str, table: str, rows: DataFrame, folder: str, key: str, touched: list[int],
    buckets: Buckets | None, count: int,
) -> Buckets:
    """The bucket list after all rows of the touched buckets were written to `folder`."""
    dealt = rows.withColumn("_bucket", bucket_of(key, count)).repartition(len(touched), "_bucket")
    return _written(spark, lake, layer, table, dealt, folder, buckets, count)


def _written(
    spark: SparkSession, lake: Lake, layer: str, table: str, dealt: DataFrame, folder: str, buckets: Buckets | None, count: int
) -> Buckets:
    """The bucket list after `dealt`, whose rows lie together by `_bucket`, was written to `folder`."""
    path = f"{lake.table_path(layer, table)}/{folder}"
    dealt.write.partitionBy("_bucket").parquet(path, compression=COMPRESSION)
    written = sorted(int(name.partition("=")[2]) for name in list_dirs(spark, path))
    folders = dict(buckets.folders) if buckets is not None else {}
    folders |= {b: f"{folder}/_bucket={b}" for b in written}
    return Buckets(count, folders, dealt.drop("_bucket").schema)
