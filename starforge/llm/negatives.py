"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives.

Scores are exact integer inner products. Anchors that point the same way form clusters. No anchor of a
cluster can score higher with a row than the row's length times the cosine of the angle by which the row
lies outside the cluster's cone. Rows are sorted by this bound once for each cluster, and all its
anchors walk the same list. An anchor stops where the bound falls below the last score it still needs,
so what it leaves unseen provably cannot matter.

Rows are dealt into shares of bounded size, each with lists of its own, and every anchor visits every
share. A task holds one share and one cluster of anchors at a time; the best of all shares are merged by
Spark. Only the centres of clusters, a fixed number of them, are sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.lake import stored

#: Rows of a share on average, and rows of its list that are scored at once.
SHARE = 1 << 16
STRIP = 1024
#: Clusters that anchors are dealt into, anchors of a cluster handled together, and anchors its centres are learned from.
CLUSTERS = 64
MEMBERS = 256
SAMPLED = 8192


def centres_of(vectors: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of `clusters` directions at most, by spherical k-means from evenly chosen first ones."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = unit[np.linspace(0, len(unit) - 1, min(clusters, len(unit))).astype(int)]
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def upper_bounds(rows: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For each row, the most that any member of length one could score with it, rounded up a little."""
    lengths = np.linalg.norm(rows, axis=1)
    sizes = np.linalg.norm(members, axis=1)
    unit = members[sizes > 0] / sizes[sizes > 0, None]
    centre = unit.sum(0)
    if not np.linalg.norm(centre) > 1e-6 * max(len(unit), 1):
        return lengths * (1 + 1e-9)
    centre /= np.linalg.norm(centre)
    width = np.arccos(np.clip((unit @ centre).min(), -1, 1))
    angle = np.arccos(np.clip(rows @ centre / np.maximum(lengths, 1e-300), -1, 1))
    # arccos is off by up to 1e-7 near 0 and pi
    return lengths * np.minimum(np.cos(np.maximum(angle - width - 1e-6, 0)) + 1e-9, 1 + 1e-9)


def best_of(query: np.ndarray, score: np.ndarray, row: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The (query, score, row) of the first `k` of each query: highest scores first, ties by smallest id."""
    order = np.lexsort((ids[row], -score, query))
    query, score, row = query[order], score[order], row[order]
    chosen = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[chosen], score[chosen], row[chosen]


def walk(
    rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, members: np.ndarray, member_ids: np.ndarray,
    member_labels: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, score, row) of the first `k` rows of each query, found along one list of rows.

    Query i is member i with scores from low[i] to high[i]. Rows must have the member's label if `same`,
    else another one, and another id.
    """
    bounds = upper_bounds(rows, members)
    order = np.argsort(-bounds, kind="stable")
    sizes = np.linalg.norm(members, axis=1)
    active = np.arange(len(members))
    needed = low.astype(np.float64).copy()
    found = (np.empty(0, np.int64), np.empty(0, np.float64), np.empty(0, np.int64))
    for start in range(0, len(order), STRIP):
        most = sizes[active] * bounds[order[start]]
        active = active[most >= needed[active]]
        if not len(active):
            break
        strip = order[start : start + STRIP]
        scores = members[active] @ rows[strip].T
        fits = (member_labels[active, None] == labels[strip]) == same
        fits &= (scores >= needed[active, None]) & (scores <= high[active, None]) & (member_ids[active, None] != ids[strip])
        hit, place = np.nonzero(fits)
        if not len(hit):
            continue
        found = best_of(*(np.concatenate(x) for x in zip(found, (active[hit], scores[hit, place], strip[place]))), ids, k)
        query, counts = np.unique(found[0], return_counts=True)
        full = counts == k
        needed[query[full]] = np.maximum(needed[query[full]], found[1][np.cumsum(counts)[full] - 1])
    return found


def _in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """Rows that follow each other with the same (share, width, part), as arrays."""
    held, key = [], None

    def whole() -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(held)
        arrays = {c: table.column(c).to_numpy() for c in ("id", "label", "low", "high")}
        flat = table.column("vector").combine_chunks().flatten().to_numpy()
        return arrays | {"vector": np.floor(256 * flat).reshape(len(table), key[1])}

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("share", "width", "part")], 1)
        borders = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for i, j in zip(borders, borders[1:]):
            if held and tuple(keys[i]) != key:
                yield key, whole()
                held = []
            key = tuple(keys[i].tolist())
            held.append(batch.slice(i, j - i))
    if held:
        yield key, whole()


def _visit(rows: DataFrame, anchors: DataFrame, shares: int, same: bool, k: int) -> DataFrame:
    """(anchor, high, id, score): the first `k` rows of each anchor and upper limit in each share of the rows."""
    share = F.pmod(F.xxhash64("id"), F.lit(shares)).cast("int").alias("share")
    none = F.lit(0).cast("long")
    listed = rows.select(share, "width", F.lit(-1).cast("long").alias("part"), "id", "label", none.alias("low"), none.alias("high"), "vector")
    visits = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "width", "part", "id", "label", "low", "high", "vector")

    def run(batches):
        share, width, rows = None, None, None
        for key, group in _in_batches(batches):
            if key[2] < 0:
                share, width, rows = *key[:2], group
            elif key[:2] == (share, width):
                query, score, row = walk(
                    rows["vector"], rows["id"], rows["label"], group["vector"], group["id"], group["label"], group["low"], group["high"], same, k
                )
                columns = [group["id"][query], group["high"][query], rows["id"][row], score.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "high", "id", "score"])

    dealt = listed.unionByName(visits).repartition(shares, "share").sortWithinPartitions("share", "width", "part")
    found = stored(dealt.mapInArrow(run, "anchor long, high long, id long, score long"), "visited-shares")
    first = F.row_number().over(Window.partitionBy("anchor", "high").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", first).where(F.col("rank") <= k)


def _clustered(anchors: DataFrame) -> DataFrame:
    """`anchors` with the number of a part: up to about MEMBERS anchors of one width that point the same way."""
    sample = anchors.orderBy(F.xxhash64("id")).limit(SAMPLED).select("width", "vector").toPandas()
    centres = {w: centres_of(np.stack(g["vector"]).astype(np.float64), CLUSTERS) for w, g in sample.groupby("width")}
    sent = anchors.sparkSession.sparkContext.broadcast(centres)

    def run(batches):
        for batch in batches:
            widths = batch.column("width").to_numpy()
            cluster = np.zeros(len(widths), np.int32)
            for width in np.unique(widths).tolist():
                if width in sent.value:
                    rows = np.flatnonzero(widths == width)
                    vectors = batch.column("vector").take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), width)
                    cluster[rows] = (vectors @ sent.value[width].T).argmax(1)
            yield batch.append_column("cluster", pa.array(cluster))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in anchors.schema)
    dealt = stored(anchors.mapInArrow(run, f"{kinds}, cluster int"), "anchor-clusters")
    sizes = dealt.groupBy("width", "cluster").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("parts"))
    part = F.col("cluster") + F.lit(CLUSTERS) * F.pmod(F.xxhash64("id"), F.col("parts"))
    return stored(dealt.join(sizes, ["width", "cluster"]).select(*anchors.columns, part.alias("part")), "anchor-parts")


def hard_negatives(
    df: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
    vector: str = "embedding", vec_id: str = "vec_id", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Each component x counts as floor(256 * x); a score is the inner product of two rows. An anchor's positives
    are its first other rows of the same label, and of each positive the negatives are the first rows of other
    labels that score at most as high with the anchor, and at least `least_percent` hundredths of it. Higher
    scores come first, ties by the smaller id.

    `is_anchor` is a condition on the columns of `df`. Rows with a null id, label or vector, an empty vector,
    or a null or non-finite component take no part, nor do rows so long that scores would not be exact
    (components of 370,000 and more). Rows that repeat an id count once, with the smallest label and vector.
    Only vectors of equal length are compared.
    """
    numbers = F.col(vector).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    exact = F.aggregate(numbers, F.lit(0.0), lambda sum, x: sum + (F.abs(x) * 256 + 1) * (F.abs(x) * 256 + 1)) < F.lit(2.0**53)
    usable = df.select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), numbers.alias("vector"), is_anchor.alias("anchor")
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite & exact)
    one = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    rows = stored(one.select("id", "row.label", "row.vector", "row.anchor", F.size("row.vector").alias("width")), "scored-rows")
    shares = max(-(-rows.count() // SHARE), 4 * df.sparkSession.sparkContext.defaultParallelism)
    anchors = _clustered(rows.where("anchor").select("id", "label", "width", "vector"))
    # Equal rows of a label score alike with every anchor, so beyond the smallest ids none is ever among the first.
    copy = F.row_number().over(Window.partitionBy("label", "vector").orderBy("id"))
    listed = stored(rows.withColumn("copy", copy).where(F.col("copy") <= max(positives, negatives) + 1).drop("copy", "anchor"), "listed-rows")
    limit = (1 << 53) - 1
    free = anchors.withColumns({"low": F.lit(-limit), "high": F.lit(limit)})
    liked = stored(_visit(listed, free, shares, True, positives).select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("high")), "positives")
    # 100 * negative >= least_percent * positive; a negative positive score leaves nothing between the limits
    low = F.expr(f"({int(least_percent)} * high + 99) div 100")
    bounded = anchors.join(liked.where("high >= 0").select(F.col("anchor").alias("id"), "high").distinct(), "id").withColumn("low", low)
    near = _visit(listed, bounded, shares, False, negatives).withColumnRenamed("id", "negative_id")
    return liked.join(near, ["anchor", "high"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", F.col("high").alias("positive_score"), F.col("score").alias("negative_score")
    )
