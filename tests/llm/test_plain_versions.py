"""Secrets and quality scores against plain versions that search every text and invert every covariance."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from starforge.llm.quality import score_documents, statistics_of
from starforge.llm.secrets import scan_secrets


def _plain_spans(text: str) -> list[tuple[str, int, int]]:
    assign = re.finditer(
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    found = [(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


def test_secrets_equal_those_of_plain_patterns(spark):
    # Texts glued together from pieces of credentials, all made up for this test.
    pieces = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "api-key", "=", ":", " ", "  ", "\n", "\t", '"', "'", "é", "ſ", "K", "😀",
              "abc", "abcdef", "a.b/c+d", "AKIA", "Z9" * 8, "0a" * 6, "f" * 12, "deadbeef" * 3, "0123456789", "-", "_", "the"]
    rng = random.Random(8)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(3000)] + ["", None, "token=" * 5000 + "x" * 9]
    df = spark.createDataFrame(list(enumerate(texts)), "repo long, text string").withColumn("owner", F.lit("o"))
    got = {r.repo: [(s.kind, s.start, s.end) for s in r.secrets if s.kind != "mixed"] for r in scan_secrets(df, "owner", "repo").collect()}
    assert sum(map(len, got.values())) > 1000
    assert got == {i: _plain_spans(t or "") for i, t in enumerate(texts)}


def test_scores_equal_those_of_a_plain_discriminant(spark):
    rng = random.Random(9)
    vocabularies = ["the river runs down slowly over old stones , 7".split(), "river BUY!! $$$ old | NOW 99 the ###".split()]
    rows = [(i, " ".join(rng.choices(vocabularies[i % 2] + vocabularies[0][:3], k=rng.randrange(5, 60)))) for i in range(240)] + [(500, None), (501, "")]
    labels = {i: int(i % 2 == 0) for i in range(160)}
    found = np.array([statistics_of((t or "").encode()) for _, t in rows])
    logs = []
    for label in (0, 1):
        own = found[[i for i, y in labels.items() if y == label]]
        covariance = np.cov(own.T, bias=True)
        covariance = 0.9 * covariance + 0.1 * np.diag(np.diag(covariance)) + 1e-4 * np.eye(len(covariance))
        apart = found - own.mean(0)
        distance = np.einsum("ij,jk,ik->i", apart, np.linalg.inv(covariance), apart)
        logs.append(np.log(len(own) / len(labels)) - 0.5 * (np.linalg.slogdet(covariance)[1] + distance))
    want = 1 / (1 + np.exp(np.clip((logs[0] - logs[1]) / found.shape[1], -500, 500)))
    known = spark.createDataFrame(list(labels.items()), "doc_id long, label int")
    got = {r.doc_id: r.score for r in score_documents(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert 0.05 < np.std(want)
    assert np.allclose([got[i] for i, _ in rows], want, atol=1e-6)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_documents(empty, known).count() == 0
