"""Where the pipeline keeps its state: plain Parquet folders, one per table and run date.

Layout under a lake root::

    landing/<table>/ingestion_date=<d>/       CSV, replaced by a rerun of the date
    landing/manifests/ingestion_date=<d>/     one JSON document
    bronze/<table>/ingestion_date=<d>/load_id=<id>/   one folder per load, appended
    silver/<table>/as_of=<d>/                 the rows written by run d, and a list of every id bucket's files
    gold/dim_date/as_of=<d>/                  full snapshot
    gold/<dimension>/as_of=<d>/               like silver: the keys changed by run d, history included
    gold/fact_sales/load_date=<d>/            the rows appended by run d only
    gold/checkpoints/fact_sales/as_of=<d>/    the watermark after run d, one row
    gold/quality_report/as_of=<d>/            the gate's report after run d

A folder counts only once Spark's `_SUCCESS` marker is in it, so a write that stopped half-way
is never read. A folder may also hold numbered state files, of which the last one counts: `_buckets-<n>`
lists where the files of each bucket are, and `_withdrawn-<n>` means that the snapshot counts no more.
A stage for date d reads upstream snapshots at or before d and its own prior state
strictly before d, and overwrites only its own d folders: it never overwrites what it reads, and a
retry produces the same rows.

Only folder names and file sizes are listed on the driver; table data never goes there.
"""

from __future__ import annotations

import datetime as dt
import gc
import json
import os
import re
import tempfile
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"
#: How the tables of a lake are compressed: a third smaller than by default, for little more work.
COMPRESSION = "zstd"
STATE_FILE = re.compile(r"_(buckets|withdrawn)-(\d+)")


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints, where jobs keep their working tables.

    The cluster's `spark.checkpoint.dir` is used when set. Only a local session without one gets a
    fresh folder of its own, which then also becomes its checkpoint folder; on a cluster, where
    machines do not share their temporary folders, a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="starforge-")
    spark.sparkContext.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def new_lake(spark: SparkSession, name: str = "lake") -> Lake:
    """A fresh, empty lake under the session's shared working folder."""
    return Lake(f"{work_root(spark)}/starforge/{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """`df` written once to a new folder under the shared working folder, and read back.

    Later reads start from these files: the plan before them is not run again, not even when an
    executor is lost, and a join on a hot key sees a plain scan that adaptive execution can split.
    """
    path = f"{work_root(df.sparkSession)}/starforge/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    back._stored_path = path
    return back


def drop_stored(df: DataFrame) -> None:
    """Delete the files behind a result of `stored` that nothing will read again."""
    fs, p = _fs(df.sparkSession, df._stored_path)
    fs.delete(p, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    It deletes them once the driver collects the objects behind them, which a driver with much free
    memory may put off for the length of a job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder was written to the end and not withdrawn since."""
    names = file_names(spark, path)
    return SUCCESS in names and _last_state(names)[1] != "withdrawn"


def withdraw(spark: SparkSession, path: str) -> None:
    """Let a folder count no more, until it is written again; its files stay."""
    if is_complete(spark, path):
        write_text(spark, f"{path}/_withdrawn-{_last_state(file_names(spark, path))[0] + 1}", "")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path`; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, bytes) of the data files directly in a folder, markers and hidden files left out."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isFile() and not name.startswith(("_", ".")):
            out.append((s.getPath().toString(), int(s.getLen())))
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text document (a manifest) through the cluster's file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small text document."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text document unless there is one already; whether it was created."""
    fs, p = _fs(spark, path)
    try:
        out = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def last_change(spark: SparkSession, path: str) -> float:
    """When a file was last written, in seconds since 1970."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getModificationTime() / 1000


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all files directly in a folder, markers included; empty when it does not exist."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def _last_state(names: list[str]) -> tuple[int, str]:
    """(number, kind) of the state file that counts; (0, "") without any."""
    found = [m for m in map(STATE_FILE.fullmatch, names) if m]
    return max(((int(m[2]), m[1]) for m in found), default=(0, ""))


def _partition_values(names: list[str], column: str) -> list[str]:
    prefix = f"{column}="
    return [n[len(prefix):] for n in names if n.startswith(prefix)]


@dataclass(frozen=True)
class Buckets:
    """Where the current rows of a table in buckets are: each bucket's folder, relative to the table.

    Rows in the folder `waiting`, if any, are newer than the buckets, and replace the rows there that have
    the same `key`. There are few of them, `waiting_rows`.
    """

    count: int
    folders: dict[int, str]
    schema: StructType
    waiting: str | None = None
    waiting_rows: int = 0
    key: str = "id"


@dataclass(frozen=True)
class Lake:
    root: str

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def snapshot_path(self, layer: str, table: str, d: dt.date, column: str = "as_of") -> str:
        return f"{self.table_path(layer, table)}/{column}={d.isoformat()}"

    def snapshot_dates(
        self, spark: SparkSession, layer: str, table: str, column: str = "as_of"
    ) -> list[dt.date]:
        """Dates of the complete snapshots of a table, ascending."""
        base = self.table_path(layer, table)
        dates = []
        for value in _partition_values(list_dirs(spark, base), column):
            if is_complete(spark, f"{base}/{column}={value}"):
                dates.append(dt.date.fromisoformat(value))
        return sorted(dates)

    def newest(
        self,
        spark: SparkSession,
        layer: str,
        table: str,
        at_or_before: dt.date | None = None,
        before: dt.date | None = None,
        column: str = "as_of",
    ) -> dt.date | None:
        dates = self.snapshot_dates(spark, layer, table, column)
        if at_or_before is not None:
            dates = [d for d in dates if d <= at_or_before]
        if before is not None:
            dates = [d for d in dates if d < before]
        return dates[-1] if dates else None

    def read_snapshot(
        self, spark: SparkSession, layer: str, table: str, d: dt.date, column: str = "as_of"
    ) -> DataFrame:
        buckets = self.read_buckets(spark, layer, table, d, column)
        if buckets is not None:
            rows = self.read_bucket_rows(spark, layer, table, buckets, sorted(buckets.folders))
            newer = self.read_waiting_rows(spark, layer, table, buckets)
            if newer is None:
                return rows
            return rows.join(F.broadcast(newer.select(buckets.key)), buckets.key, "left_anti").select(*rows.columns).unionByName(newer)
        return spark.read.parquet(self.snapshot_path(layer, table, d, column))

    def read_buckets(self, spark: SparkSession, layer: str, table: str, d: dt.date, column: str = "as_of") -> Buckets | None:
        """The bucket list of a snapshot; None if the snapshot is stored in one piece."""
        path = self.snapshot_path(layer, table, d, column)
        number, kind = _last_state(file_names(spark, path))
        if kind != "buckets":
            return None
        state = json.loads(read_text(spark, f"{path}/_buckets-{number}"))
        folders = {int(b): folder for b, folder in state["folders"].items()}
        waiting = state.get("waiting") or {}
        return Buckets(state["count"], folders, StructType.fromJson(state["schema"]), **waiting)

    def snapshot_folders(self, spark: SparkSession, layer: str, table: str, d: dt.date) -> list[str]:
        """The folders that hold the files of a snapshot's rows."""
        buckets = self.read_buckets(spark, layer, table, d)
        if buckets is None:
            return [self.snapshot_path(layer, table, d)]
        places = [*buckets.folders.values(), *([buckets.waiting] if buckets.waiting else [])]
        return [f"{self.table_path(layer, table)}/{place}" for place in places]

    def read_bucket_rows(self, spark: SparkSession, layer: str, table: str, buckets: Buckets, chosen: list[int]) -> DataFrame:
        """The rows of the chosen buckets; others are not opened."""
        base = self.table_path(layer, table)
        paths = [f"{base}/{buckets.folders[b]}" for b in chosen if b in buckets.folders]
        return spark.read.schema(buckets.schema).parquet(*paths) if paths else spark.createDataFrame([], buckets.schema)

    def read_waiting_rows(self, spark: SparkSession, layer: str, table: str, buckets: Buckets) -> DataFrame | None:
        """The rows that wait beside the buckets; None without any."""
        if buckets.waiting is None:
            return None
        return spark.read.schema(buckets.schema).parquet(f"{self.table_path(layer, table)}/{buckets.waiting}")

    def write_buckets(self, spark: SparkSession, layer: str, table: str, d: dt.date, buckets: Buckets, column: str = "as_of") -> None:
        """Store a snapshot's bucket list, by which readers see all of a change or nothing of it."""
        path = self.snapshot_path(layer, table, d, column)
        names = file_names(spark, path)
        state = {"count": buckets.count, "folders": buckets.folders, "schema": buckets.schema.jsonValue()}
        if buckets.waiting is not None:
            state["waiting"] = {"waiting": buckets.waiting, "waiting_rows": buckets.waiting_rows, "key": buckets.key}
        text = json.dumps(state)
        if not create_text(spark, f"{path}/_buckets-{_last_state(names)[0] + 1}", text):
            raise RuntimeError(f"another writer changed {path}")
        if SUCCESS not in names:
            write_text(spark, f"{path}/{SUCCESS}", "")

    def read_newest(
        self,
        spark: SparkSession,
        layer: str,
        table: str,
        at_or_before: dt.date | None = None,
        before: dt.date | None = None,
    ) -> DataFrame | None:
        d = self.newest(spark, layer, table, at_or_before=at_or_before, before=before)
        return None if d is None else self.read_snapshot(spark, layer, table, d)

    def write_snapshot(self, df: DataFrame, layer: str, table: str, d: dt.date, column: str = "as_of") -> str:
        path = self.snapshot_path(layer, table, d, column)
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        return path

    def read_partitions(
        self,
        spark: SparkSession,
        layer: str,
        table: str,
        column: str,
        at_or_before: dt.date | None = None,
        schema: str | None = None,
    ) -> DataFrame | None:
        """The complete partitions of an appended table, with the partition column restored."""
        dates = self.snapshot_dates(spark, layer, table, column)
        if at_or_before is not None:
            dates = [d for d in dates if d <= at_or_before]
        if not dates:
            return None
        base = self.table_path(layer, table)
        reader = spark.read.option("basePath", base)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[f"{base}/{column}={d.isoformat()}" for d in dates])
