"""How likely texts are: by the counts of their words, and by a self-attention model over subword ids.

Counts of words are taken over all texts to learn from, and give those of subword ids. The most frequent
ids are a class each, the others share the remaining classes. The model predicts the class of the next id
from the ids before it; the counts say how likely the id is within its class. Both learn from every text
they are given; the model has a fixed size.

The model learns in rounds. In each, every task starts from the same weights and trains on its own share of
the windows, and the mean of all results starts the next round. Means are taken by groups of tasks in
several steps, so that the driver receives a fixed number of results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.lake import stored
from starforge.llm.attention import WINDOW, Weights, log_chances, new_weights, train, windows_of
from starforge.llm.bpe import read_vocabulary
from starforge.llm.subwords import byte_level_encoding, encode_bytes
from starforge.llm.texts import as_bytes, map_texts, small_batches

#: Most frequent words whose counts every task holds; those of other words are joined.
FREQUENT_WORDS = 1 << 18
#: Different words that a task counts before it hands them on.
COUNTED_WORDS = 1 << 19
#: Classes of ids, and how many of these hold more than one id.
CLASSES = 1024
SHARED_CLASSES = 128
#: One text in so many trains the model (1: all of them), in so many rounds; a task of a round trains on so many windows.
TRAINED = 1
ROUNDS = 4
TASK_WINDOWS = 8192
#: Results that are averaged at once.
AVERAGED = 16


def split_words(text: bytes) -> list[bytes]:
    """The words of a text, with A-Z in small letters."""
    return text.lower().split()


def word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) over all texts. The empty word stands for the end of a text."""

    def batch_of(counts: Counter) -> pa.RecordBatch:
        words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in small_batches(iter([batch]), "text"):
                for t in as_bytes(part.column("text")):
                    counts.update(split_words(t))
                counts[b""] += part.num_rows
                if len(counts) > COUNTED_WORDS:
                    yield batch_of(counts)
                    counts = Counter()
        yield batch_of(counts)

    found = df.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")
    return stored(found.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


class Classes:
    """The class of each id, and the natural logarithm of its share of the class."""

    def __init__(self, counts: np.ndarray):
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        own = CLASSES - SHARED_CLASSES
        self.of = np.where(rank < own, rank, own + rank % SHARED_CLASSES).astype(np.int16)
        weight = counts + 1.0  # ids not seen yet are possible as well
        total = np.bincount(self.of, weight, CLASSES)
        self.log_share = np.log(weight / np.maximum(total, 1)[self.of])
        self.shares = np.maximum(total, 1) / np.maximum(total, 1).sum()


def _id_counts(words: DataFrame, document, size: int, end: int) -> np.ndarray:
    """How often each id occurs in the texts that `words` counts; a number per id of the vocabulary."""

    def run(batch: pa.RecordBatch) -> list:
        texts, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
        ids = [x if t else np.array([end]) for t, x in zip(texts, encode_bytes(document.value, [f" {t}" for t in texts]))]
        total = np.bincount(np.concatenate(ids), np.repeat(n, list(map(len, ids))), size) if ids else np.zeros(size)
        used = np.flatnonzero(total)
        return [pa.array(used.astype(np.int32)), pa.array(total[used].astype(np.int64))]

    counts = map_texts(words, "word", "id int, n long", run).groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size)
    out[counts.column("id").to_numpy()] = counts.column("n").to_numpy()
    return out


def _encoded(document: str, texts: list[list[bytes]], end: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts in a row, number of each text's); each ends with `end`."""
    ids = encode_bytes(document, [(b" " + b" ".join(words) if words else b"").decode() for words in texts])
    lengths = np.array([len(i) + 1 for i in ids], np.int64)
    flat = np.full(lengths.sum(), end, np.int64)
    inside = np.ones(len(flat), bool)
    inside[np.cumsum(lengths) - 1] = False
    flat[inside] = np.concatenate([np.empty(0, np.uint32), *ids])
    return flat, lengths


def _before(ids: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """What comes before each id; a text starts after the end of another."""
    before = np.append(end, ids[:-1])
    before[np.cumsum(lengths) - lengths] = end
    return before


def _mean(results: DataFrame, tasks: int) -> np.ndarray | None:
    """The mean of the weights that tasks return as (n, weights), weighted by n; none if there are no results."""

    def run(batches):
        n, total = 0, None
        for batch in batches:
            for k, w in zip(batch.column("n").to_pylist(), batch.column("weights").to_pylist()):
                part = np.frombuffer(w, np.float32) * np.float64(k)
                n, total = n + k, part if total is None else total + part
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([(total / n).astype(np.float32).tobytes()])], ["n", "weights"])

    while tasks > AVERAGED:
        tasks = -(-tasks // AVERAGED)
        results = results.repartition(tasks).mapInArrow(run, "n long, weights binary")
    last = results.toArrow()
    merged = list(run(last.to_batches()))
    return np.frombuffer(merged[0].column("weights")[0].as_py(), np.float32) if merged else None


def _flat(w: Weights) -> bytes:
    return b"".join(w[name].astype(np.float32).tobytes() for name in sorted(w))


def _unflat(data: np.ndarray, like: Weights) -> Weights:
    out, start = {}, 0
    for name in sorted(like):
        out[name] = data[start : start + like[name].size].reshape(like[name].shape).copy()
        start += like[name].size
    return out


def train_model(texts: DataFrame, document, classes, end: int, text: str = "text") -> Weights:
    """Weights learned from all `texts`; `document` and `classes` are broadcast."""

    def cut(batch: pa.RecordBatch) -> list:
        ids, lengths = _encoded(document.value, [split_words(t) for t in as_bytes(batch.column("text"))], end)
        # Texts follow each other, so that short ones fill whole windows as well.
        kinds = classes.value.of[np.append(end, ids)]
        starts = np.arange(0, len(ids) - WINDOW + 1, WINDOW)
        if len(ids) > WINDOW and len(ids) % WINDOW:
            starts = np.append(starts, len(ids) - WINDOW)
        rows = [kinds[s : s + WINDOW + 1].tobytes() for s in starts.tolist()]
        return [pa.array(rows, pa.binary()), pa.array(np.arange(len(rows)) % ROUNDS, pa.int32())]

    windows = stored(map_texts(texts.select(F.col(text).alias("text")), "text", "ids binary, round int", cut), "training-windows")
    w = new_weights(classes.value.shares)
    sizes = {r["round"]: r["n"] for r in windows.groupBy("round").agg(F.count(F.lit(1)).alias("n")).collect()}
    for turn in range(ROUNDS):
        tasks = -(-sizes.get(turn, 0) // TASK_WINDOWS)
        if not tasks:
            continue
        start = texts.sparkSession.sparkContext.broadcast(w)

        def learn(batches):
            rows = [r for b in batches for r in b.column("ids").to_pylist()]
            for i in range(0, len(rows), 2 * TASK_WINDOWS):
                part = rows[i : i + 2 * TASK_WINDOWS]
                seen = np.frombuffer(b"".join(part), np.int16).reshape(-1, WINDOW + 1)
                learned = _flat(train(start.value, seen[:, :-1], seen[:, 1:].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array([len(part)]), pa.array([learned])], ["n", "weights"])

        results = windows.where(F.col("round") == turn).select("ids").repartition(tasks).mapInArrow(learn, "n long, weights binary")
        w = _unflat(_mean(results, tasks), w)
    return w


def score_texts(df: DataFrame, learned: Column, vocabulary: str, text: str = "text") -> DataFrame:
    """The other columns of `df` with n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words of a text, A-Z in small letters, and its end. Texts for which `learned` holds are
    counted: train_tokens is the number of their tokens, n_known that of a text's tokens found among them.
    base_score adds up log10((c + 1) / (tokens + different tokens + 1)) for a text's tokens, each counted c
    times. score is the log10 probability that the self-attention model gives the text as ids of the
    byte-level `vocabulary`. A null text is empty: its end is its only token. With nothing to learn from,
    base scores are 0 and all ids are about equally likely. Columns named like the new ones are left out.
    """
    session = df.sparkSession
    content = read_vocabulary(vocabulary)
    encoding = byte_level_encoding(content)
    size, end = encoding.n_vocab, encoding.n_vocab - 1
    document = session.sparkContext.broadcast(content)
    training = df.where(learned)
    counts = word_counts(training, text)
    n, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    classes = session.sparkContext.broadcast(Classes(_id_counts(counts, document, size, end)))
    chosen = training.where(F.pmod(F.xxhash64(*(c for c in df.columns if c != text), text), F.lit(TRAINED)) == 0)
    weights = session.sparkContext.broadcast(train_model(chosen, document, classes, end, text))
    top = counts.orderBy(F.col("word") != "", F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    logs = np.log10(top.column("n").to_numpy() + 1.0).tolist()
    frequent = session.sparkContext.broadcast(dict(zip(top.column("word").cast(pa.binary()).to_pylist(), logs)))
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in df.columns if c != text and c not in new]

    def run(batch: pa.RecordBatch) -> list:
        known = frequent.value
        texts = [split_words(t) for t in as_bytes(batch.column(text))]
        found = [np.fromiter(map(known.get, words, repeat(0.0)), float, len(words)) for words in texts]
        final = known.get(b"", 0.0)
        rare = [Counter(w for w, x in zip(words, f.tolist()) if not x) if len(words) and not f.all() else {} for words, f in zip(texts, found)]
        ends = pa.array(np.cumsum([0, *map(len, rare)]), pa.int32())
        words = pa.array([w.decode() for r in rare for w in r], pa.string())
        held = pa.array([k for r in rare for k in r.values()], pa.int32())
        ids, lengths = _encoded(document.value, texts, end)
        return [
            *(batch.column(c) for c in others),
            pa.array([len(words) + 1 for words in texts], pa.int64()),
            pa.array([int(np.count_nonzero(f)) + (final > 0) for f in found], pa.int64()),
            pa.array([float(f.sum()) + final for f in found], pa.float64()),
            pa.array(text_scores(weights.value, classes.value, ids, lengths, end)),
            pa.ListArray.from_arrays(ends, words),
            pa.ListArray.from_arrays(ends, held),
        ]

    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others]
    schema = ", ".join([*kinds, "n_tokens long, n_known long, base_score double, score double, _words array<string>, _held array<int>"])
    # Rows are numbered as they are stored, once, so that repeated rows and a lost executor do no harm.
    scored = map_texts(df.select(*others, text), text, schema, run).withColumn("_row", F.monotonically_increasing_id())
    scored = stored(scored, "scored-texts")
    rare = scored.select("_row", F.explode(F.arrays_zip("_words", "_held")).alias("r")).select("_row", F.col("r._words").alias("word"), "r._held")
    more = rare.join(counts, "word").groupBy("_row").agg(
        F.sum("_held").alias("_known"), F.sum(F.col("_held") * F.log10(F.col("n") + 1)).alias("_logs")
    )
    base = F.col("base_score") + F.coalesce("_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(log10(n + different + 1))
    return scored.join(more, "_row", "left").select(
        *others, "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )


def text_scores(w: Weights, classes: Classes, ids: np.ndarray, lengths: np.ndarray, end: int) -> np.ndarray:
    """log10 probability of each text, given as its ids in a row."""
    if not len(lengths):
        return np.empty(0)
    kinds, before = classes.of[ids], classes.of[_before(ids, lengths, end)]
    places, scored = windows_of(lengths)
    logs = classes.log_share[ids]
    for i in range(0, len(places), 8192):
        part, chosen = places[i : i + 8192], scored[i : i + 8192]
        logs[part[chosen]] += log_chances(w, before[part], kinds[part], chosen)
    return np.add.reduceat(logs, np.cumsum(lengths) - lengths) / np.log(10)
