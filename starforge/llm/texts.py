"""Small helpers shared by the corpus operators: reading tables, words, and Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that a Python task handles at once; one longer text is a batch of its own.
BATCH_BYTES = 4 << 20

#: Blanks between words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text (runs without ASCII blanks) as an array; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANKS}]+"), "")


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of `column`."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, n in enumerate(sizes):
            if total and total + n > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < len(sizes):
            yield batch.slice(start)


def map_texts(
    df: DataFrame, column: str, schema: str, function: Callable[[pa.RecordBatch], pa.RecordBatch | list], size: int = BATCH_BYTES
) -> DataFrame:
    """`function` on batches of bounded text size; it returns a record batch, or the arrays of `schema` in order."""
    names = [f.name for f in _parsed(df, schema)]

    def run(batches):
        for batch in small_batches(batches, column, size):
            out = function(batch)
            yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_arrays(out, names)

    return df.mapInArrow(run, schema)


def _parsed(df: DataFrame, schema: str):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(schema).fields


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; empty for null."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]
