"""Passages that repeat across documents, cut from all but the first document that holds them.

A passage is a window of `width` consecutive words. Equal windows hash alike (Rabin-Karp), and Spark
counts in which documents each hash starts. Hashing is cheap, moving a hash per word is not, so the
windows that cannot repeat are left out first, without losing any that does: each window is keyed by
the smallest hash among its 16-word parts, equal windows have equal keys, and about one key in
eighteen words is new. Only windows whose key is seen in two documents are counted. Of a document,
the windows already found in one with a smaller id merge into maximal intervals of words to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.lake import free_shuffles, stored
from starforge.llm.texts import as_bytes, map_texts
from starforge.llm.windows import sliding_minimum, window_hashes, word_hashes, word_spans

PART_WORDS = 16


def _windows(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, key, text number, first word) of every window that lies in one text."""
    data, begin, _, text = word_spans(texts)
    words = word_hashes(data, begin)
    hashes = window_hashes(words, width)
    part = min(PART_WORDS, width)
    keys = sliding_minimum(window_hashes(words, part), width - part + 1)[: len(hashes)]
    first = np.searchsorted(text, np.arange(len(texts)))
    whole = text[width - 1 :] == text[: len(hashes)]
    at = np.arange(len(hashes)) - first[text[: len(hashes)]] if len(hashes) else np.empty(0, np.int64)
    return hashes[whole], keys[whole], text[: len(hashes)][whole], at[whole]


def repeated_windows(df: DataFrame, width: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(document, starts): first words, ascending, of a document's windows that a smaller doc_id holds too.

    `document` is a struct of the id and a hash of the text, so rows that repeat an id stay apart. Rows
    with a null id neither lose words nor count as a holder. Documents that lose nothing have no row.
    """
    named = df.select(_document(text, doc_id), F.col(text).alias("text")).where(F.col("document.id").isNotNull())

    def keys_of(batch: pa.RecordBatch) -> list:
        _, keys, number, _ = _windows(as_bytes(batch.column("text")), width)
        ends = np.searchsorted(number, np.arange(batch.num_rows + 1))
        parts = [np.unique(keys[a:b]).view(np.int64) for a, b in zip(ends, ends[1:])]
        offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        flat = pa.array(np.concatenate([np.empty(0, np.int64), *parts]))
        return [batch.column("document"), pa.ListArray.from_arrays(pa.array(offsets), flat)]

    kind = named.schema["document"].dataType.simpleString()
    held = stored(map_texts(named, "text", f"document {kind}, keys array<long>", keys_of), "window-keys")
    each = held.select("document", F.explode("keys").alias("key"))
    ids = each.groupBy("key").agg(F.min("document.id").alias("low"), F.max("document.id").alias("high"))
    shared = stored(ids.where("low < high").select("key"), "shared-keys")
    wanted = stored(each.join(shared, "key").groupBy("document").agg(F.collect_list("key").alias("keys")), "wanted-keys")
    free_shuffles(df.sparkSession)

    def windows_of(batch: pa.RecordBatch) -> list:
        hashes, keys, number, at = _windows(as_bytes(batch.column("text")), width)
        ends = np.searchsorted(number, np.arange(batch.num_rows + 1))
        kept = np.zeros(len(keys), bool)
        for i, own in enumerate(batch.column("keys")):
            part = slice(ends[i], ends[i + 1])
            kept[part] = np.isin(keys[part], own.values.to_numpy().view(np.uint64))
        rows = batch.column("document").take(pa.array(number[kept]))
        return [rows, pa.array(hashes[kept].view(np.int64)), pa.array(at[kept].astype(np.int32))]

    windows = stored(
        map_texts(named.join(wanted, "document"), "text", f"document {kind}, hash long, start int", windows_of),
        "windows",
    )
    free_shuffles(df.sparkSession)
    holders = windows.groupBy("hash").agg(F.min("document.id").alias("first"), F.max("document.id").alias("last"))
    repeated = stored(holders.where("first < last").select("hash", "first"), "repeated-windows")
    later = windows.join(repeated, "hash").where(F.col("document.id") > F.col("first"))
    found = stored(later.groupBy("document").agg(F.sort_array(F.collect_list("start")).alias("starts")), "repeats")
    free_shuffles(df.sparkSession)
    return found


def _document(text: str, doc_id: str):
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash")).alias("document")


def removal_intervals(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal intervals of words, end exclusive, that the windows at the ascending `starts` cover."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > width)
    firsts = starts[np.concatenate([[0], breaks + 1])]
    lasts = starts[np.concatenate([breaks, [len(starts) - 1]])]
    return [(int(a), int(b) + width) for a, b in zip(firsts, lasts)]


def remove_repeats(df: DataFrame, width: int = 50, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`df` with n_words, n_removed and the words kept, joined by one space, in place of the column `text`.

    A word is removed if a window of `width` words that covers it also starts in a document with a
    smaller id; windows are judged on the input. A null text has no words and becomes empty. Columns
    named n_words, n_removed, document or starts are replaced; all others pass through.
    """
    others = [c for c in df.columns if c not in (text, "n_words", "n_removed", "document", "starts")]
    whole = df.select(*others, F.col(text), _document(text, doc_id))
    found = repeated_windows(df, width, text, doc_id)
    joined = whole.join(found, "document", "left").select(*others, text, "starts")

    def run(batch: pa.RecordBatch) -> list:
        n_words, n_removed, kept = [], [], []
        for content, starts in zip(as_bytes(batch.column(text)), batch.column("starts")):
            words = content.split()
            n_words.append(len(words))
            if starts.is_valid:
                for a, b in reversed(removal_intervals(starts.values.to_numpy(), width)):
                    del words[a:b]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        new = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        return [*(batch.column(c) for c in others), *new]

    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others]
    schema = ", ".join([*kinds, "n_words long", "n_removed long", f"`{text}` string"])
    return map_texts(joined, text, schema, run)
