"""How two tokenizers cut the same texts: which tokens overlap, end together and belong together.

A text's tokens are rows of a sparse matrix with a column per byte. The product of one vocabulary's
matrix with the other's, transposed, holds for each two tokens the number of bytes they share. Matrices
with a column per group, the stretches between places where both vocabularies end a token, give the
tokens that close the same group: these end together and are the links. Matrices are plain arrays in
compressed rows, multiplied row by row.

Links of all texts are then counted by their pair of ids, which tells how usual a link is. Counts of
frequent pairs travel to all tasks, a fixed number of them; those of other pairs are joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.lake import stored
from starforge.llm.bpe import read_vocabulary
from starforge.llm.subwords import byte_tokens, encode_bytes, encode_pieces, piece_tokens
from starforge.llm.texts import as_bytes, map_texts

#: Most frequent pairs whose counts every task holds.
FREQUENT_PAIRS = 1 << 18
#: Bytes whose matrix products are made at once; groups are never cut.
STRETCH_BYTES = 1 << 18
#: Text bytes handled at once: matrices take many times as much memory as texts.
ALIGNED_BYTES = 1 << 19


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has the columns `columns[ends[i]:ends[i + 1]]`, in rising order."""

    ends: np.ndarray
    columns: np.ndarray


def transposed(matrix: Rows, n_columns: int) -> Rows:
    rows = np.repeat(np.arange(len(matrix.ends) - 1), np.diff(matrix.ends))
    order = np.argsort(matrix.columns, kind="stable")
    return Rows(np.append(0, np.cumsum(np.bincount(matrix.columns, minlength=n_columns))), rows[order])


def product(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of the non-zero entries of left times right, in order.

    Each row of `left` gathers the rows of `right` that its columns name, and adds up what falls together.
    """
    sizes = (right.ends[1:] - right.ends[:-1])[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.ends) - 1), np.diff(left.ends)), sizes)
    shift = right.ends[left.columns] - (np.cumsum(sizes) - sizes)
    columns = right.columns[np.repeat(shift, sizes) + np.arange(len(rows))]
    step = (rows[1:] > rows[:-1]) | (columns[1:] > columns[:-1])
    if not (step | ((rows[1:] == rows[:-1]) & (columns[1:] == columns[:-1]))).all():
        order = np.lexsort((columns, rows))
        rows, columns = rows[order], columns[order]
        step = (rows[1:] > rows[:-1]) | (columns[1:] > columns[:-1])
    first = np.flatnonzero(np.append(True, step)) if len(rows) else np.empty(0, np.int64)
    return rows[first], columns[first], np.diff(np.append(first, len(rows)))


def incidence(ends: np.ndarray) -> Rows:
    """Tokens by bytes, from the place where each token ends."""
    return Rows(np.append(0, ends), np.arange(ends[-1] if len(ends) else 0))


def closing(ends: np.ndarray, borders: np.ndarray) -> Rows:
    """Tokens by groups, with a one where the token is its group's last; `borders` are the groups' ends."""
    closes = np.isin(ends, borders, assume_unique=True)
    return Rows(np.append(0, np.cumsum(closes)), np.searchsorted(borders, ends[closes]))


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token of a, token of b, shared bytes) of all tokens that share a byte, in stretches of whole groups."""
    found, start = [], 0
    while start < (borders[-1] if len(borders) else 0):
        stop = borders[max(np.searchsorted(borders, start + STRETCH_BYTES, "right") - 1, np.searchsorted(borders, start, "right"))]
        first = [np.searchsorted(ends, start, "right") for ends in (ends_a, ends_b)]
        last = [np.searchsorted(ends, stop, "right") for ends in (ends_a, ends_b)]
        a, b = (incidence(ends[i:j] - start) for ends, i, j in zip((ends_a, ends_b), first, last))
        rows, columns, shared = product(a, transposed(b, int(stop - start)))
        found.append((rows + first[0], columns + first[1], shared))
        start = stop
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _joined(ids: list[np.ndarray], tokens: pa.Array) -> tuple[np.ndarray, np.ndarray, memoryview, np.ndarray]:
    """All ids in a row, the number of each text's, their bytes joined, and where each token's bytes end there."""
    flat = np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int64)
    spelled = tokens.take(pa.array(flat))
    ends = np.frombuffer(spelled.buffers()[1], np.int64)[: len(flat) + 1]
    return flat, np.fromiter(map(len, ids), np.int64, len(ids)), memoryview(spelled.buffers()[2] or b"").cast("B"), ends[1:]


def _same(texts: list[bytes], counts: np.ndarray, data: memoryview, ends: np.ndarray) -> np.ndarray:
    """Which texts, a space put before them, are spelled by their tokens."""
    borders = np.append(0, ends)[np.append(0, np.cumsum(counts))].tolist()
    return np.array([bool(t) and data[i:j] == b" " + t for t, i, j in zip(texts, borders, borders[1:])], bool)


def _per_text(row: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(row, minlength=n).astype(np.int64)


def _group_texts(a, b, ends_a, ends_b, borders, row_of_group, n, names) -> pa.Array:
    """Each text's groups as `a1,a2|b1;a3|b2,b3`."""
    group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
    size = len(names) // 4
    kind = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = borders[group_a] == ends_a, borders[group_b] == ends_b
    before_a = np.searchsorted(group_b, group_a)  # tokens of b in earlier groups
    before_b = np.searchsorted(group_a, group_b, "right")  # tokens of a up to this group
    kind[np.arange(len(a)) + before_a] = a + np.where(last_a, size, 0)
    kind[np.arange(len(b)) + before_b] = b + np.where(last_b, 3 * size, 2 * size)
    written = names.take(pa.array(kind))
    ends = np.append(0, np.frombuffer(written.buffers()[1], np.int64)[1 : len(kind) + 1])
    tokens = np.searchsorted(ends_a, borders, "right") + np.searchsorted(ends_b, borders, "right")
    stop = np.zeros(n + 1, np.int64)
    np.maximum.at(stop, row_of_group + 1, ends[tokens])
    stop = np.maximum.accumulate(stop).tolist()
    data = memoryview(written.buffers()[2] or b"")
    return pa.array([bytes(data[i : max(i, j - 1)]) for i, j in zip(stop, stop[1:])], pa.binary()).cast(pa.string())


def align_tokens(df: DataFrame, vocabulary: str, pieces: str, text: str = "text") -> DataFrame:
    """The other columns of `df` with n_a, n_b, n_groups, n_links, n_overlaps, groups, pairs and held.

    `vocabulary` is the path of a byte-level `tokenizers` file (a), `pieces` that of a `sentencepiece` model
    (b). Both encode the text with a space before it, names of special tokens being ordinary text. groups
    lists the ids between places where both end a token, as `a1,a2|b1;a3|b2,b3`; n_links counts tokens that
    end together, n_overlaps those that share a byte. pairs holds each different pair of linked ids once, as
    a * (number of pieces) + b, and held how often. A text that is null, empty, or not spelled by its tokens
    has none: zeros, an empty string and empty arrays. Columns named like the new ones are left out.
    """
    session = df.sparkSession
    document = session.sparkContext.broadcast(read_vocabulary(vocabulary))
    with open(pieces, "rb") as f:
        model = session.sparkContext.broadcast(f.read())
    new = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "n_overlaps": "long", "groups": "string",
           "pairs": "array<long>", "held": "array<int>"}
    others = [c for c in df.columns if c != text and c not in new]
    names: list[pa.Array] = []

    def tables() -> list[pa.Array]:
        if not names:
            spelled = [byte_tokens(document.value), piece_tokens(model.value)]
            size = max(map(len, spelled))
            written = [f"{i}{mark}" for mark in ",|,;" for i in range(size)]
            names.extend([*(pa.array(s, pa.large_binary()) for s in spelled), pa.array(written, pa.large_string())])
        return names

    def run(batch: pa.RecordBatch) -> list:
        tokens_a, tokens_b, written = tables()
        texts = as_bytes(batch.column(text))
        decoded = [t.decode() for t in texts]
        n = len(texts)
        a, n_a, data_a, ends_a = _joined(encode_bytes(document.value, [f" {t}" for t in decoded]), tokens_a)
        b, n_b, data_b, ends_b = _joined(encode_pieces(model.value, decoded), tokens_b)
        same = _same(texts, n_a, data_a, ends_a) & _same(texts, n_b, data_b, ends_b)
        rows = []
        for ids, counts, ends in ((a, n_a, ends_a), (b, n_b, ends_b)):
            row = np.repeat(np.arange(n), counts)
            kept = same[row]
            lengths = np.diff(ends, prepend=0)[kept]
            rows.append((ids[kept], row[kept], np.cumsum(lengths)))
        (a, row_a, ends_a), (b, row_b, ends_b) = rows
        borders = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = closing(ends_a, borders), closing(ends_b, borders)
        link_a, link_b, _ = product(last_a, transposed(last_b, len(borders)))
        shared_a, _, _ = overlaps(ends_a, ends_b, borders)
        row_of_group = row_a[np.searchsorted(ends_a, borders)]
        row_of_link = row_a[link_a]
        keys = np.sort(row_of_link << 40 | a[link_a] * len(tokens_b) + b[link_b])
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        ends = pa.array(np.append(0, np.cumsum(_per_text(keys[first] >> 40, n))), pa.int32())
        held = np.diff(np.append(first, len(keys))).astype(np.int32)
        return [
            *(batch.column(c) for c in others),
            *(pa.array(_per_text(r, n)) for r in (row_a, row_b, row_of_group, row_of_link, row_a[shared_a])),
            _group_texts(a, b, ends_a, ends_b, borders, row_of_group, n, written),
            pa.ListArray.from_arrays(ends, pa.array(keys[first] & ((1 << 40) - 1))),
            pa.ListArray.from_arrays(ends, pa.array(held)),
        ]

    schema = ", ".join([*(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others), *(f"{c} {t}" for c, t in new.items())])
    return map_texts(df.select(*others, text), text, schema, run, ALIGNED_BYTES)


def pair_counts(aligned: DataFrame, n_pieces: int) -> DataFrame:
    """(pair, n, best): how many links hold each pair of ids, and whether no other pair of its piece has more."""
    links = aligned.select(F.explode(F.arrays_zip("pairs", "held")).alias("link"))
    counts = stored(links.groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.held").alias("n")), "pair-counts")
    piece = F.pmod("pair", F.lit(n_pieces)).alias("piece")
    highest = counts.groupBy(piece).agg(F.max("n").alias("highest"))  # a row per piece of the vocabulary at most
    joined = counts.select("pair", "n", piece).join(F.broadcast(highest), "piece")
    return stored(joined.select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pair-ranks")


def rate_links(aligned: DataFrame, pieces: str) -> DataFrame:
    """A result of `align_tokens` with n_best and count_sum in place of pairs and held.

    count_sum adds up, over a text's links, how many links of all texts hold the same pair of ids; n_best
    counts the links whose pair is the most frequent of its piece, ties included.
    """
    with open(pieces, "rb") as f:
        n_pieces = len(piece_tokens(f.read()))
    rest = [c for c in aligned.columns if c not in ("pairs", "held", "n_best", "count_sum")]
    # Rows are numbered as they are stored, once, so that repeated rows and a lost executor do no harm.
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = pair_counts(rows, n_pieces)
    frequent = stored(counts.orderBy(F.desc("n"), "pair").limit(FREQUENT_PAIRS), "frequent-pairs")
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "held")).alias("link")).select("_row", "link.pairs", "link.held")
    known = links.join(F.broadcast(frequent), F.col("pairs") == F.col("pair"), "left")
    sums = [F.sum(F.col("held") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("held"))).alias("n_best")]
    others = known.where("pair IS NULL").select("_row", "pairs", "held").join(counts, F.col("pairs") == F.col("pair"))
    parts = [part.groupBy("_row").agg(*sums) for part in (known.where("pair IS NOT NULL"), others)]
    total = parts[0].union(parts[1]).groupBy("_row").agg(F.sum("count_sum").alias("_sum"), F.sum("n_best").alias("_best"))
    return rows.join(total, "_row", "left").select(
        *rest, F.coalesce("_best", F.lit(0)).alias("n_best"), F.coalesce("_sum", F.lit(0)).alias("count_sum")
    )
