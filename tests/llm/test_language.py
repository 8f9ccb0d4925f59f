"""Text likelihoods: counts against a plain count, the model's gradients, its windows, and what it learns."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import language
from starforge.llm.attention import OVERLAP, WINDOW, gradients, log_chances, new_weights, windows_of
from starforge.llm.language import score_texts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Texts made up for these tests.
ODD = [None, "", " \n", "One one ONE", "only here", "Ünï Ü ü", "x" * 5000, "a b " * 3000, "<|endoftext|> one", "a\x00b\x0bc\x85d"]


def _scored(spark, texts, learned):
    rows = [(i, t, bool(k), 1, "w") for i, (t, k) in enumerate(zip(texts, learned))]
    df = spark.createDataFrame(rows, "doc_id long, text string, known boolean, n int, word string")
    return {r.doc_id: r for r in score_texts(df, F.col("known"), BYTES).collect()}


@pytest.mark.parametrize("frequent", [1 << 18, 2])
def test_base_score_equals_a_plain_count(spark, monkeypatch, frequent):
    monkeypatch.setattr(language, "FREQUENT_WORDS", frequent)
    learned = [i != 4 for i in range(len(ODD))]
    tokens = [(t or "").encode().lower().split() + [None] for t in ODD]
    counts = Counter(w for t, k in zip(tokens, learned) if k for w in t)
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    got = _scored(spark, ODD, learned)
    for i, words in enumerate(tokens):
        assert got[i].base_score == pytest.approx(sum(math.log10(counts[w] + 1) - total for w in words))
        assert (got[i].n_tokens, got[i].n_known) == (len(words), sum(w in counts for w in words))
        assert got[i].train_tokens == sum(counts.values())
        assert -math.inf < got[i].score < 0 and got[i].word == "w"


def test_nothing_to_learn_from_and_no_rows(spark):
    got = _scored(spark, ["one two", None], [False, False])
    assert [got[i].base_score for i in (0, 1)] == [0, 0]
    assert got[0].score < got[1].score < 0
    assert _scored(spark, ["a"], [True])[0].n_known == 2
    df = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(df, F.lit(True), BYTES).count() == 0


def test_model_learns_what_follows(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINED", 1)
    rng = random.Random(4)
    follows = {a: b for a, b in zip("red blue green black white".split(), "sun sea grass night snow".split())}
    texts = [" ".join(f"{a} {follows[a]}" for a in rng.choices(list(follows), k=100)) for _ in range(400)]
    turned = [" ".join(rng.sample(t.split(), 200)) for t in texts[:20]]
    got = _scored(spark, texts + turned, [i < 380 for i in range(420)])
    right = np.mean([got[i].score for i in range(380, 400)])
    wrong = np.mean([got[i].score for i in range(400, 420)])
    # Pairs chosen from five: half of the words carry log10(5) each, the others nothing.
    assert right > 1.6 * -100 * math.log10(5)
    assert wrong < 1.5 * right


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    w = {name: x.astype(float) for name, x in new_weights(np.full(64, 1 / 64), 5).items()}
    w |= {name: rng.normal(size=w[name].shape) for name in ("group", "member", "distance")}
    seen, following = rng.integers(0, 64, (2, 3, WINDOW))
    found = gradients(w, seen, following)[1]
    for name in w:
        place = tuple(rng.integers(0, n) for n in w[name].shape)
        sides = []
        for step in (1e-4, -1e-4):
            moved = {k: x.copy() for k, x in w.items()}
            moved[name][place] += step
            sides.append(gradients(moved, seen, following)[0])
        assert found[name][place] == pytest.approx((sides[0] - sides[1]) / 2e-4, rel=1e-3, abs=1e-7)


def test_windows_score_each_place_once_and_never_look_ahead():
    lengths = np.array([1, WINDOW - 1, WINDOW, WINDOW + 1, 1000, 2])
    places, scored = windows_of(lengths)
    assert sorted(places[scored].tolist()) == list(range(lengths.sum()))
    text = np.repeat(np.arange(len(lengths)), lengths)
    assert (text[places] == text[places[:, :1]]).all()
    assert ((places[:, 0] == (np.cumsum(lengths) - lengths)[text[places[:, 0]]]) | ~scored[:, :OVERLAP].any(1)).all()
    rng = np.random.default_rng(3)
    w = new_weights(np.full(64, 1 / 64)) | {"group": rng.normal(size=(32, 2)).astype(np.float32)}
    seen = rng.integers(0, 64, (2, WINDOW))
    seen[1, :20] = seen[0, :20]
    chances = log_chances(w, seen, np.zeros_like(seen), np.ones(seen.shape, bool)).reshape(2, -1)
    assert np.allclose(chances[0, :20], chances[1, :20], atol=1e-5) and not np.allclose(chances[0, 20:], chances[1, 20:], atol=1e-3)


def test_the_model_learns_from_every_text(spark, monkeypatch):
    seen, learn = [], language.train_model
    monkeypatch.setattr(language, "train_model", lambda texts, *a: seen.append(texts.count()) or learn(texts, *a))
    _scored(spark, [f"text {i}" for i in range(60)], [i < 50 for i in range(60)])
    assert seen == [50]
