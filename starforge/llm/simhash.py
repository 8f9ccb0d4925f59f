"""Near-duplicate documents by SimHash fingerprints and an inverted index over their bytes.

A fingerprint is eight bytes. Two that differ in at most b bits differ in at most b bytes, so at
least 8 - b bytes are equal at equal positions. The index lists fingerprints by positional bytes, and
only pairs whose tally of shared positional bytes reaches that guaranteed minimum have their bits
compared. Lists for single bytes would each hold one fingerprint in 256, and their pairs would grow
with the square of the corpus. The index therefore lists by several positional bytes at once: a small
family of position sets, chosen so that any 8 - b positions contain one of them. A list then holds
fingerprints with those bytes in common, and no pair that can qualify is missed.

Equal fingerprints are indexed once. Long lists are cut into blocks, and each pair of blocks is a
group of its own, so a task never holds an unbounded list; what leaves a group is a spanning forest of
its links, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.lake import free_shuffles, stored
from starforge.llm.texts import as_bytes, map_texts
from starforge.operators.components import connected_components

#: Fingerprints of one list that a group compares with each other; longer lists are cut.
BLOCK = 10_000


def fingerprints_of(texts: list[bytes], shingle: int) -> np.ndarray:
    """SimHash of each text's word shingles, ASCII letters in lower case; 0 without a word."""
    hashes, counts = [], []
    for text in texts:
        words = text.lower().split()
        n = max(len(words) - shingle + 1, 1) if words else 0
        counts.append(n)
        if n <= 1:
            hashes += [xxhash.xxh64_intdigest(b" ".join(words), 42)] * n
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = [0, *ends[: n - 1].tolist()]
        stops = (ends[shingle - 1 :] - 1).tolist()
        hashes += [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)]
    out = np.zeros(len(texts), np.uint64)
    each = np.array(hashes, np.uint64)
    end = 0
    for i, n in enumerate(counts):
        ones = np.zeros(64, np.int64)
        for a in range(end, end + n, 1 << 16):
            part = each[a : min(a + (1 << 16), end + n)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        end += n
        out[i] = np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0]
    return out


def position_sets(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any positions that must agree contain at least one of them."""
    agree = 8 - max_bits
    if not 0 <= max_bits < 8:
        raise ValueError("bytes guarantee a match only below 8 differing bits")
    size = max(1, agree - 1)
    open_sets = {frozenset(c) for c in combinations(range(8), agree)}
    chosen = []
    while open_sets:
        best = max(combinations(range(8), size), key=lambda c: sum(set(c) <= s for s in open_sets))
        chosen.append(best)
        open_sets = {s for s in open_sets if not set(best) <= s}
    return chosen


def linked(group: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that join, group by group, all rows linked by fingerprints within `max_bits` bits.

    Rows of a group are adjacent. Row i is compared with i + 1, then i + 2, and so on to the end of its
    group; pairs that are joined already are passed over, so fewer pairs are returned than rows.
    """
    ends = np.searchsorted(group, group, "right")
    root = np.arange(len(group))
    left, right = [], []
    rows, step = np.arange(len(group)), 1
    while True:
        rows = rows[rows + step < ends[rows]]
        if not len(rows):
            return np.array(left, np.int64), np.array(right, np.int64)
        apart = rows[root[rows] != root[rows + step]]
        differing = values[apart] ^ values[apart + step]
        shared_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        apart = apart[shared_bytes >= 8 - max_bits]
        differing = values[apart] ^ values[apart + step]
        joined = False
        for i in apart[np.bitwise_count(differing) <= max_bits].tolist():
            a, b = _root(root, i), _root(root, i + step)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
                joined = True
        while joined:
            above = root[root]
            joined = bool((above != root).any())
            root = above
        step += 1


def _root(root: np.ndarray, i: int) -> int:
    while root[i] != i:
        i = int(root[i])
    return i


def _links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst): links between the ids of `fingerprints` (fingerprint, id) that join what is near."""
    sets = position_sets(max_bits)
    masks = [int.from_bytes(bytes(255 if p in s else 0 for p in range(8)), "little", signed=True) for s in sets]
    lists = F.array(
        *(F.struct(F.lit(i).alias("set"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks))
    )
    postings = fingerprints.select("id", "fingerprint", F.inline(lists))
    lengths = postings.groupBy("set", "bytes").agg(F.count(F.lit(1)).alias("n"))
    long_lists = stored(
        lengths.where(F.col("n") > BLOCK).select("set", "bytes", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")),
        "long-lists",
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    blocks = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    cells = postings.join(long_lists, ["set", "bytes"], "left").select(
        "id", "fingerprint", "set", "bytes", F.coalesce(own, F.lit(0)).alias("own"), blocks.alias("other")
    )
    key = F.xxhash64("set", "bytes", F.least("own", "other"), F.greatest("own", "other")).alias("cell")

    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            ids = table.column("id").to_numpy()
            left, right = linked(
                table.column("cell").to_numpy(), table.column("fingerprint").to_numpy().view(np.uint64), max_bits
            )
            yield pa.RecordBatch.from_arrays([pa.array(ids[left]), pa.array(ids[right])], ["src", "dst"])

    sorted_cells = cells.select("id", "fingerprint", key).repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(run, "src long, dst long")


def near_duplicates(
    df: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) of every row.

    component_id is the smallest doc_id reachable over fingerprints that differ in at most `max_bits`
    bits. Null and empty texts have fingerprint 0, linked like any other. A row with a null id takes the
    component of the documents it is near to, or null if all of them lack an id. Rows that repeat an id
    count as one document.
    """
    rows = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))

    def run(batch: pa.RecordBatch) -> list:
        found = fingerprints_of(as_bytes(batch.column("text")), shingle)
        return [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))]

    marked = stored(map_texts(rows, "text", "doc_id long, text_hash long, fingerprint long", run), "fingerprints")
    firsts = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    # Fingerprints are linked as such, since those that only rows without an id hold link others too.
    labels = connected_components(_links(firsts.select("fingerprint", F.col("fingerprint").alias("id")), max_bits))
    grouped = stored(
        firsts.join(labels, firsts["fingerprint"] == labels["node"], "left").select(
            "fingerprint", "id", F.coalesce("label", "fingerprint").alias("label")
        ),
        "grouped-fingerprints",
    )
    smallest = stored(grouped.groupBy("label").agg(F.min("id").alias("component_id")), "smallest-ids")
    members = stored(grouped.join(smallest, "label").select("fingerprint", "component_id"), "members")
    free_shuffles(df.sparkSession)
    return marked.join(members, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def keep_one_each(df: DataFrame, shingle: int = 4, max_bits: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`df` with one row of each group of near-duplicates: that of the smallest doc_id.

    Of rows that repeat this id one stays. Rows without an id stay only where no row of their group has one,
    one for each different text.
    """
    groups = near_duplicates(df, shingle, max_bits, text, doc_id)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    chosen = kept.groupBy("doc_id", F.when(F.col("doc_id").isNull(), F.col("text_hash")).alias("own")).agg(
        F.min("text_hash").alias("text_hash")
    )
    key = F.struct(F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"))
    keys = stored(chosen.select(F.struct(F.col("doc_id").alias("id"), "text_hash").alias("_kept")), "kept-documents")
    return df.withColumn("_kept", key).join(keys, "_kept", "left_semi").dropDuplicates(["_kept"]).drop("_kept")
