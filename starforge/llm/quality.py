"""Document quality by a regularised quadratic discriminant on statistics of the text.

Good and poor documents each get a normal distribution over the transformed statistics. Its covariance
is shrunk towards its own diagonal, which keeps it well conditioned with few labels. The score compares
how likely a document's statistics are under either distribution. With the Cholesky factor of each
covariance inverted once, that is two small matrix products a batch. Statistics are computed once, in a
single pass over the texts; learning and scoring both read them from storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.lake import stored
from starforge.llm.texts import as_bytes, map_texts

_KIND = np.zeros(256, np.int64)
_KIND[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
_KIND[list(b"0123456789")] = 2
_KIND[list(b".,;:'\"-()?")] = 3
_KIND[list(b"!")] = 4
_KIND[list(b"#*$%&|<>@^~=+_/\\{}[]")] = 5
_KIND[list(b" \t\r\x0b\x0c")] = 6
_KIND[list(b"\n")] = 7
_KIND[128:] = 8

N_STATISTICS = 13


def statistics_of(text: bytes) -> list[float]:
    """Logs of lengths and of shares: bytes of each kind, repeated words, different words, word lengths."""
    kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=9)
    words = text.split()
    n = len(words)
    size = max(len(text), 1)
    repeats = sum(map(eq, words, words[1:]))
    longest = max(map(len, words), default=0)
    return [
        np.log1p(n),
        np.log1p(len(text) / (n + 1)),
        *np.log(kinds[1:] / size + 1e-3).tolist(),
        np.log(repeats / (n + 1) + 1e-2),
        np.log((len(set(words)) + 1) / (n + 1) ** 0.9),
        np.log1p(longest),
    ]


def document_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """`df` with `statistics` (array of double) in place of the column `text`; a null text counts as empty."""
    others = [c for c in df.columns if c not in (text, "statistics")]

    def run(batch: pa.RecordBatch) -> list:
        found = np.array([statistics_of(t) for t in as_bytes(batch.column(text))]).reshape(-1)
        ends = np.arange(0, len(found) + 1, N_STATISTICS, dtype=np.int32)
        return [*(batch.column(c) for c in others), pa.ListArray.from_arrays(pa.array(ends), pa.array(found))]

    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others]
    return map_texts(df.select(*others, text), text, ", ".join([*kinds, "statistics array<double>"]), run)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Means, inverted Cholesky factors, and log densities at the mean plus log shares, of classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    heights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Chance of class 1, from 0 to 1. Statistics depend on each other more than a normal distribution
        admits, so the log ratio is divided by their number; order and the side of 0.5 stay."""
        densities = [
            height - 0.5 * np.square((rows - mean) @ whitener.T).sum(1)
            for mean, whitener, height in zip(self.means, self.whiteners, self.heights)
        ]
        return 1 / (1 + np.exp(np.clip((densities[0] - densities[1]) / rows.shape[1], -500, 500)))


def learn(examples: DataFrame, shrinkage: float = 0.1) -> QuadraticDiscriminant | None:
    """The discriminant of `examples` (statistics, label 0 or 1), or None if a class has no row.

    Spark sums the products of statistics over all rows; only the sums, whose number does not depend
    on the rows, come to the driver. Rows with another label or none are left out.
    """

    def sums(batches):
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, N_STATISTICS)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            labels = batch.column("label").to_numpy()
            for label in (0, 1):
                own = rows[labels == label]
                if len(own):
                    i, j = np.indices((N_STATISTICS + 1,) * 2).reshape(2, -1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(i), label)), pa.array(i), pa.array(j), pa.array((own.T @ own).ravel())],
                        ["label", "i", "j", "total"],
                    )

    usable = examples.where(F.col("label").isin(0, 1)).select("statistics", F.col("label").cast("long").alias("label"))
    totals = usable.mapInArrow(sums, "label long, i long, j long, total double").groupBy("label", "i", "j").agg(F.sum("total").alias("total"))
    products = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for r in totals.collect():
        products[r.label, r.i, r.j] = r.total
    counts = products[:, 0, 0]
    if not counts.all():
        return None
    means = products[:, 0, 1:] / counts[:, None]
    whiteners, heights = [], []
    for total, count, mean in zip(products, counts, means):
        covariance = total[1:, 1:] / count - np.outer(mean, mean)
        diagonal = np.diag(np.diag(covariance))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + 1e-4 * np.eye(N_STATISTICS))
        whiteners.append(np.linalg.inv(factor))
        heights.append(np.log(count / counts.sum()) - np.log(np.diag(factor)).sum())
    return QuadraticDiscriminant(means, np.array(whiteners), np.array(heights))


def score_documents(
    df: DataFrame, labels: DataFrame, learn_from: Column | None = None, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """`df` with score (0 to 1) and predicted (1 from 0.5 on) in place of the column `text`.

    `labels` has the column `doc_id` and `label`; `learn_from` is a condition on the id that limits which
    labels are used. Only the text enters a score; null counts as empty. Without a label of each class
    every score is 0.5. Labels of unknown documents are ignored, repeated ones count as often as they occur.
    """
    kept = df.drop("score", "predicted", "statistics")
    described = stored(document_statistics(kept, text), "statistics")
    chosen = labels.select(doc_id, "label").where(F.lit(True) if learn_from is None else learn_from)
    model = learn(described.select(doc_id, "statistics").join(chosen, doc_id))
    others = [c for c in kept.columns if c != text]

    def run(batches):
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, N_STATISTICS)
            scores = model.scores(rows) if model else np.full(len(rows), 0.5)
            new = [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *new], [*others, "score", "predicted"])

    kinds = [f"`{c}` {kept.schema[c].dataType.simpleString()}" for c in others]
    return described.mapInArrow(run, ", ".join([*kinds, "score double", "predicted int"]))
