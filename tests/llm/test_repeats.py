"""Repeated passages and SimHash groups against brute force on small texts made up for these tests."""

import random
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starforge.llm import simhash
from starforge.llm.simhash import fingerprints_of, keep_one_each, linked, near_duplicates, position_sets
from starforge.llm.substrings import remove_repeats


def _texts(seed=2):
    rng = random.Random(seed)
    make = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    shared = make(12)
    texts = [" ".join(make(rng.randrange(40))) for _ in range(40)]
    for _ in range(25):
        texts.append(" ".join(make(rng.randrange(9)) + shared[rng.randrange(3) :] + make(rng.randrange(9))))
    texts += texts[40:50] + ["a " * 40, "a " * 30, "", None, "  \n", "x\tb\ne  f"]
    for t in texts[:10]:
        words = (t or "").split()
        if len(words) > 20:
            words[5] = "changed"
            texts.append(" ".join(words))
    return texts


def _without_repeats(rows, width):
    held = {}
    words = {i: (t or "").encode().split() for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - width + 1):
            held.setdefault(tuple(words[i][k : k + width]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - width + 1) if held[tuple(own[k : k + width])] < i for j in range(width)}
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


@pytest.mark.parametrize("width", [6, 20])
def test_repeats_are_cut_from_later_documents(spark, width):
    rows = list(enumerate(_texts()))
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, starts string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(df, width).collect()}
    assert got == _without_repeats(rows, width)


def test_repeats_with_null_and_repeated_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, long), (3, long), (3, long), (3, "other " + long), (1, None), (5, long)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0), (1, 0), (3, 0), (3, 0), (3, 0), (5, 60)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _fingerprint(text, n=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits,block", [(4, 10_000), (6, 7)])
def test_simhash_groups_match_all_pairs(spark, monkeypatch, max_bits, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    texts = _texts(4)
    got = {r.doc_id: r for r in near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), max_bits=max_bits).collect()}
    prints = [_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits:
                    label[i] = min(label[i], label[j])
    for i, r in got.items():
        assert r.fingerprint % (1 << 64) == prints[i]
        assert r.component_id == label[i]


def test_position_sets_cover_what_must_agree():
    from itertools import combinations

    for bits in range(8):
        sets = position_sets(bits)
        assert all(any(set(s) <= set(c) for s in sets) for c in combinations(range(8), 8 - bits))
    assert len(position_sets(4)) <= 24


def test_links_within_groups_join_what_is_near():
    rng = np.random.default_rng(3)
    group = np.sort(rng.integers(0, 5, 300))
    values = rng.integers(0, 1 << 12, 300).astype(np.uint64)
    left, right = linked(group, values, 2)
    assert len(left) < 300 and (group[left] == group[right]).all()
    label = np.arange(300)
    want = np.arange(300)
    near = (np.bitwise_count(values[:, None] ^ values) <= 2) & (group[:, None] == group)
    for _ in range(300):
        want = np.where(near, want, 300).min(1)
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
    assert (label == want).all()


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "a b c d e"), (2, "A b c d e"), (2, "A b c d e"), (9, "other words in here"), (None, "a b c d e"), (None, "q r s t"), (7, None)]
    kept = keep_one_each(spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "n"]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "q r s t"), (2, "A b c d e"), (7, ""), (9, "other words in here")]


def test_rows_without_an_id_link_others(spark):
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(words[:i] + ["other"] * i + words[2 * i :]) for i in range(60)]
    prints = [int(p) for p in fingerprints_of([t.encode() for t in texts], 4)]
    near = lambda i, k: (prints[i] ^ prints[k]).bit_count() <= 4
    a, b, c = next(x for x in permutations(range(60), 3) if near(x[0], x[1]) and near(x[1], x[2]) and not near(x[0], x[2]) and prints[x[0]] != prints[x[1]] != prints[x[2]])
    df = spark.createDataFrame([(7, texts[a]), (None, texts[b]), (9, texts[c])], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(df).collect()] == [7] * 3
    assert [r.doc_id for r in keep_one_each(df).collect()] == [7]
