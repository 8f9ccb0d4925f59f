"""Near-duplicate vectors by cosine, from products of tiles of int8 codes.

Each vector is scaled to length one and rounded to int8 with a step of its own. The length of what
rounding took away bounds how far any cosine computed from codes can be off: for errors e and f it is
at most e + f + e * f. A tile of codes against another is one matrix product; pairs whose cosine plus
bound stays below the threshold are done, pairs above it by more than the bound are links, and only the
few between are computed again from the full vectors in double precision.

Equal vectors are compared once and weighted by their number. Vectors are dealt into blocks of bounded
size, and every pair of blocks is one row of work, so memory is bounded and work spreads over as many
tasks as there are pairs of blocks. A tile returns, per vector, its number of links and one link to the
smallest vector it is joined with there; pairs are never listed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from starforge.lake import stored
from starforge.operators.components import connected_components

#: Vectors of a block, on average, and rows of a tile that are worked on at once, so that tiles full of links need little memory.
BLOCK = 4096
STRIP = 256


def codes_of(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(unit vectors, int8 codes, steps) such that codes * steps is near the unit vectors."""
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.sqrt(np.einsum("ij,ij->i", unit, unit))[:, None]
    steps = np.abs(unit).max(1) / 127
    return unit, np.rint(unit / steps[:, None]).astype(np.int8), steps


def tile_links(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of `a` have a cosine of at least `threshold` with which rows of `b`, as booleans."""
    unit_a, codes_a, steps_a = codes_of(a)
    unit_b, codes_b, steps_b = codes_of(b)
    error_a = np.linalg.norm(unit_a - codes_a * steps_a[:, None], axis=1)
    error_b = np.linalg.norm(unit_b - codes_b * steps_b[:, None], axis=1)
    rounding = 4e-7 * a.shape[1]  # of the single-precision product
    near_a = codes_a.astype(np.float32) * steps_a[:, None].astype(np.float32)
    near_b = (codes_b.astype(np.float32) * steps_b[:, None].astype(np.float32)).T
    widest = error_a.max() + error_b.max() + error_a.max() * error_b.max() + rounding
    links = np.zeros((len(a), len(b)), bool)
    for top in range(0, len(a), STRIP):
        product = near_a[top : top + STRIP] @ near_b
        row, column = np.nonzero(product >= threshold - widest)
        e, f = error_a[top + row], error_b[column]
        bound = e + f + e * f + rounding
        cosine = product[row, column]
        sure = cosine - bound >= threshold
        links[top + row[sure], column[sure]] = True
        unsure = np.flatnonzero(~sure & (cosine + bound >= threshold))
        for part in np.array_split(unsure, len(unsure) // 65536 + 1):
            exact = np.einsum("ij,ij->i", unit_a[top + row[part]], unit_b[column[part]])
            links[top + row[part], column[part]] = exact >= threshold
    return links


def smallest_joined(links: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of `links`, the smallest id it is joined with over links of this tile."""
    own_a, own_b = ids_a.copy(), ids_b.copy()
    rows, columns = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
    inner = links[np.ix_(rows, columns)]
    a, b = ids_a[rows], ids_b[columns]
    most = np.iinfo(np.int64).max
    strips = [slice(top, top + STRIP) for top in range(0, len(rows), STRIP)]
    while len(rows):
        new_b = b
        for s in strips:
            new_b = np.minimum(new_b, np.where(inner[s], a[s, None], most).min(0))
        new_a = np.minimum(a, np.concatenate([np.where(inner[s], new_b, most).min(1) for s in strips]))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    own_a[rows], own_b[columns] = a, b
    return own_a, own_b


def _usable(vector) -> F.Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return finite & F.exists(vector, lambda x: x != 0)


def similar_vectors(df: DataFrame, threshold: float = 0.9, vector: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row.

    Rows link if the cosine of their vectors, in double precision, is at least `threshold`; n_links
    counts a row's links, and component_id is the smallest vec_id reachable over links. Vectors that are
    null, all zero or hold null or non-finite numbers link with nothing, nor do vectors of different
    length with each other, nor rows without an id. Rows that repeat an id and a vector link too.
    """
    # Single precision, where vectors come in it, holds the same numbers in half the memory; tiles compute in double.
    single = df.schema[vector].dataType == ArrayType(FloatType(), df.schema[vector].dataType.containsNull)
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<float>" if single else "array<double>").alias("vector"))
    usable = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    distinct = stored(
        usable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    found = stored(_tiles(distinct, threshold), "tile-links")
    labels = connected_components(found.select(F.col("id").alias("src"), F.col("joined").alias("dst")))
    counts = found.groupBy("id").agg(F.sum("links").alias("others"))
    classes = stored(
        distinct.join(counts, "id", "left")
        .join(labels, F.col("id") == F.col("node"), "left")
        .select(
            "vector",
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("label", "id").alias("component_id"),
        ),
        "vector-classes",
    )
    known = F.when(F.col("vec_id").isNotNull(), F.col("vector")).alias("key")
    joined = rows.select("vec_id", known).join(classes, F.col("key") == F.col("vector"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _tiles(distinct: DataFrame, threshold: float) -> DataFrame:
    blocks = -(-distinct.count() // BLOCK) or 1
    numbered = distinct.select(
        F.size("vector").alias("width"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        F.struct("id", "copies", "vector").alias("row"),
    )
    packed = stored(numbered.groupBy("width", "block").agg(F.collect_list("row").alias("rows")), "vector-blocks")
    left = packed.select("width", F.col("block").alias("i"), F.col("rows").alias("a"), F.explode(F.sequence("block", F.lit(blocks - 1))).alias("j"))
    right = packed.select("width", F.col("block").alias("j"), F.col("rows").alias("b"))
    cells = left.join(right, ["width", "j"]).select("i", "j", "a", "b")

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                yield _tile(batch.slice(k, 1), threshold)

    return cells.repartition(max(1, blocks * (blocks + 1) // 2)).mapInArrow(run, "id long, links long, joined long")


def _side(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = column.flatten()
    ids, copies, vectors = (rows.field(i) for i in range(3))
    return ids.to_numpy(), copies.to_numpy(), vectors.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1)


def _linked_copies(links: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each row of `links`, the copies of all that it is linked with."""
    kind = np.float32 if copies.sum() < 1 << 24 else np.int64
    copies = copies.astype(kind)
    return np.concatenate([links[top : top + STRIP].astype(kind) @ copies for top in range(0, len(links), STRIP)])


def _tile(cell: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    ids_a, copies_a, a = _side(cell.column("a"))
    ids_b, copies_b, b = _side(cell.column("b"))
    links = tile_links(a, b, threshold)
    same = cell.column("i")[0] == cell.column("j")[0]
    if same:
        np.fill_diagonal(links, False)
    joined_a, joined_b = smallest_joined(links, ids_a, ids_b)
    count_a = _linked_copies(links, copies_b)
    parts = [(ids_a, count_a, joined_a)]
    if not same:
        count_b = _linked_copies(links.T, copies_a)
        parts.append((ids_b, count_b, joined_b))
    ids, counts, joined = (np.concatenate(x) for x in zip(*parts))
    linked = counts > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[linked]), pa.array(counts[linked].astype(np.int64)), pa.array(joined[linked])], ["id", "links", "joined"]
    )
