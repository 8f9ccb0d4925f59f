"""Token sequences of fixed length packed from whole documents, by the sum-of-squares rule.

Documents are encoded and only those longer than a sequence are cut. The pieces are then packed in
rounds. In each round every task packs its own share: longest piece first, each goes where the
squared counts of open bins per residual gap become smallest, and a new bin is opened only when no
open one has room. Bins that a task leaves open are the items of the next round, which needs far
fewer tasks; the last round is one share. A share has at most PIECES_PER_TASK items, so no task's
memory grows with the corpus, and the waste is about one bin a share before the later rounds fill it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.lake import stored
from starforge.llm.bpe import read_vocabulary
from starforge.llm.subwords import encode_bytes
from starforge.llm.texts import map_texts

PIECES_PER_TASK = 100_000


def token_pieces(df: DataFrame, vocabulary: str, capacity: int, end_id: int = 0, text: str = "text") -> DataFrame:
    """The other columns of `df`, with a row per piece: piece (from 0), start, length and ids (binary).

    A text's ids are those of the byte-level vocabulary plus `end_id`; ids are little-endian 32-bit
    integers. Only texts of more than `capacity` ids are cut, into full pieces after a first one that
    may be shorter. A null or empty text is the end id alone. Columns named like the new ones are left out.
    """
    document = df.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    others = [c for c in df.columns if c not in (text, "piece", "start", "length", "ids")]
    end = np.array([end_id], "<i4").tobytes()

    def run(batch: pa.RecordBatch) -> list:
        row, piece, start, length, ids = [], [], [], [], []
        texts = pc.fill_null(batch.column(text), "").to_pylist()
        for i, encoded in enumerate(encode_bytes(document.value, texts, plain=False)):
            found = encoded.tobytes() + end
            total = len(found) // 4
            borders = [0, *range(total % capacity or capacity, total + 1, capacity)]
            for k, (a, b) in enumerate(zip(borders, borders[1:])):
                row.append(i)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                ids.append(found[4 * a : 4 * b])
        own = batch.select(others).take(pa.array(row, pa.int64()))
        new = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64())]
        return [*own.columns, *new, pa.array(ids, pa.binary())]

    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others]
    schema = ", ".join([*kinds, "piece int", "start long", "length long", "ids binary"])
    return map_texts(df.select(*others, text), text, schema, run)


def fill_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item, packed longest first by the sum-of-squares rule."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    open_bins = np.zeros(capacity + 1, np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for item in np.argsort(-lengths, kind="stable"):
        size = int(lengths[item])
        here = open_bins[size:capacity]
        gap = capacity
        if here.any():
            # moving a bin from gap g to g - size changes the sum of squares by 2 * (n[g - size] - n[g]) + 2
            change = 2 * (open_bins[: capacity - size] - here) + 2
            change[0] -= 1  # a bin filled to the brim is counted no more
            change[here == 0] = np.iinfo(np.int64).max
            gap = size + int(change.argmin())
        if gap == capacity:
            chosen, made = made, made + 1
        else:
            chosen = members[gap].pop()
            open_bins[gap] -= 1
        if gap > size:
            members[gap - size].append(chosen)
            open_bins[gap - size] += 1
        bins[item], offsets[item] = chosen, capacity - gap
    return bins, offsets


def _pack_shares(items: DataFrame, capacity: int, level: int) -> tuple[DataFrame, int]:
    """`items` with their bin and place in it, packed in as many shares as their number needs."""
    shares = -(-items.count() // PIECES_PER_TASK) or 1

    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).combine_chunks()
            bins, places = fill_bins(table.column("length").to_numpy(), capacity)
            first = (level << 56) | (TaskContext.get().partitionId() << 32)
            table = table.append_column("bin", pa.array(first + bins)).append_column("place", pa.array(places))
            yield from table.to_batches()

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema]
    packed = items.repartition(shares).mapInArrow(run, ", ".join([*kinds, "bin long", "place long"]))
    return stored(packed, "packed"), shares


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with sequence_id and offset: sequences of at most `capacity`, filled from 0 without gaps.

    Needs a column `length` from 1 to `capacity`, null nowhere. Every other column passes through, apart
    from sequence_id, offset, bin and place, which are replaced. Repeated rows are packed each on its own.
    """
    items = stored(pieces.drop("sequence_id", "offset", "bin", "place"), "pieces")
    packed, shares = _pack_shares(items, capacity, 0)
    level, moves = 0, None
    last = packed
    while shares > 1:
        level += 1
        sizes = last.groupBy(F.col("bin").alias("item")).agg(F.sum("length").alias("length"))
        last, following = _pack_shares(stored(sizes.where(F.col("length") < capacity), "open"), capacity, level)
        step = last.select("item", F.col("bin").alias("to"), F.col("place").alias("ahead"))
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("item").alias("to"), F.col("to").alias("end"), F.col("ahead").alias("more"))
            moves = moves.join(later, "to", "left").select(
                "item", F.coalesce("end", "to").alias("to"), (F.col("ahead") + F.coalesce("more", F.lit(0))).alias("ahead")
            )
        shares = following if following < shares else 1
    if moves is None:
        return packed.withColumnsRenamed({"bin": "sequence_id", "place": "offset"})
    moved = packed.join(moves, packed["bin"] == moves["item"], "left")
    return moved.select(
        *(packed[c] for c in items.columns),
        F.coalesce(moves["to"], packed["bin"]).alias("sequence_id"),
        (packed["place"] + F.coalesce(moves["ahead"], F.lit(0))).alias("offset"),
    )
