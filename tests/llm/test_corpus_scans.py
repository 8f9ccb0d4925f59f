"""Archives, vectors, quality scores and secrets on small rows made up for these tests."""

import base64
import gzip
import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import embeddings, warc
from starforge.llm.embeddings import similar_vectors, tile_links
from starforge.llm.quality import score_documents
from starforge.llm.secrets import find_candidates, redact_secrets, scan_secrets, spans_text
from starforge.llm.warc import _record, read_archives, write_archives


def test_pages_survive_the_archive(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_BYTES", 700)
    rng = random.Random(1)
    rows = [(i, f"http://a b/{i}", "".join(chr(rng.randrange(33, 900)) for _ in range(rng.randrange(300)))) for i in range(60)]
    rows += [(70, None, None), (69, "x", ""), (80, "x", rows[3][2]), (81, "x", rows[3][2]), (None, "x", rows[4][2]), (None, None, "only here")]
    got = read_archives(write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2))).collect()
    first = {}
    for i, _, html in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        own = first.get(html or "") == i
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((i, "response" if own else "revisit", None if own else first[html or ""], len(data), digest, data if own else None))
    key = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted((tuple(r) for r in got), key=key) == sorted(want, key=key)
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


def test_records_inside_a_payload_are_not_records(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(warc, "RANGE_BYTES", 300)
    digest = lambda b: base64.b32encode(hashlib.sha1(b).digest()).decode()
    member = lambda i, b: gzip.compress(_record("response", i, "u", b, digest(b), None), 0)  # stored as it is
    inner = b"".join(member(100 + i, b"inner %d" % i) for i in range(5))
    data = b"".join(member(i, b"page %d" % i + inner * (i % 2)) for i in range(6))
    (tmp_path / "a.warc.gz").write_bytes(data)
    archives = spark.createDataFrame([(str(tmp_path / "a.warc.gz"), len(data))], "path string, bytes long")
    assert sorted(r.page_id for r in read_archives(archives).collect()) == list(range(6))


@pytest.mark.parametrize("block", [4096, 40])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = np.float32(centres[rng.integers(0, 20, 150)] + 0.25 * rng.normal(size=(150, 16)))
    vectors[10] = vectors[11] = vectors[12] * 3
    values = [v.tolist() for v in vectors] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], []]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "vec_id long, embedding array<float>").withColumn("label", F.lit(1))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(150)
    for _ in range(150):
        label = np.where(near, label, 999).min(1)
    for r in similar_vectors(df).collect():
        i = r.vec_id
        want = (near[i].sum() - 1, label[i]) if i < 150 else (0, i)
        assert (r.n_links, r.component_id, r.kept) == (*want, want[1] == i)
    assert similar_vectors(df.limit(0)).count() == 0


def test_tiles_agree_with_double_precision_at_the_threshold():
    rng = np.random.default_rng(4)
    a = rng.normal(size=(60, 8))
    unit = a / np.linalg.norm(a, axis=1, keepdims=True)
    exact = unit @ unit.T
    for threshold in np.quantile(exact, [0.3, 0.6, 0.9]) + 1e-12:
        assert (tile_links(a, a, threshold) == (exact >= threshold)).all()


def test_quality_scores_tell_junk_from_prose(spark):
    rng = random.Random(5)
    prose = lambda: " ".join(rng.choice(["the", "river", "runs", "down", "slowly", "over", "old", "stones,"]) for _ in range(rng.randrange(30, 90)))
    junk = lambda: " ".join(rng.choice(["###", "BUY!!", "$$$", "|", "NOW"]) for _ in range(rng.randrange(30, 90)))
    rows = [(i, prose() if i % 3 else junk()) for i in range(300)] + [(1000, None), (1001, ""), (None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("old"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, label int")
    got = {r.doc_id: r for r in score_documents(df, labels).collect()}
    assert all(got[i].predicted == int(i % 3 > 0) for i in range(200, 300))
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == len(rows)
    assert {r.score for r in score_documents(df, labels.limit(0)).collect()} == {0.5}


# Credentials made up for these tests.
LIVE, SAMPLE = "qT7xLw92PzRkVb31MnYc8", "Ex4mpleKeyFromTheDocs0987"


def test_candidates_follow_their_patterns():
    text = f'é password : "hunter22" token=ab API_KEY=\'k.e-y_9\' AKIA{"Z9" * 8} AKIA12 {"0a" * 12} ſecret=abcdefg {LIVE}'
    found = [(rank, text[a:end], text[value:end]) for a, rank, end, value, _ in find_candidates(text)]
    assert found == [
        (0, 'password : "hunter22', "hunter22"), (0, "API_KEY='k.e-y_9", "k.e-y_9"),
        (1, "AKIA" + "Z9" * 8, "AKIA" + "Z9" * 8), (2, "0a" * 12, "0a" * 12), (3, LIVE, LIVE)]


@pytest.mark.parametrize("word", ["deadbeef" * 3, "f" * 32])
def test_hexadecimal_strings_without_a_digit_are_found(word):
    assert [f[:4] for f in find_candidates(f"see {word} there")] == [(4, 2, 4 + len(word), 4)]


def test_copied_examples_are_told_from_live_secrets(spark):
    rows = [(i, f"o{i}", f"see {SAMPLE} there") for i in range(4)]
    rows += [(9, "o1", f"my {LIVE} and token=abc123"), (10, "o1", f"again {LIVE}"), (11, None, None), (12, "o2", ""), (None, "o3", "token=abc123")]
    df = spark.createDataFrame(rows, "repo long, owner string, text string").withColumn("row", F.lit(0))
    got = sorted((-1 if r.repo is None else r.repo, r.s) for r in scan_secrets(df, "owner", "repo").select("repo", spans_text(F.col("secrets")).alias("s")).collect())
    assert got == [(-1, "assign:0:12"), (0, ""), (1, ""), (2, ""), (3, ""), (9, "mixed:3:24,assign:29:41"), (10, "mixed:6:27"), (11, ""), (12, "")]
    clean = {r.repo: r.text for r in redact_secrets(df, "owner", "repo").collect()}
    assert clean[9] == "my [removed] and token=[removed]" and clean[0] == f"see {SAMPLE} there" and clean[11] is None
    assert scan_secrets(df.limit(0), "owner", "repo").count() == 0


def test_a_tile_full_of_links_needs_little_memory():
    rng = np.random.default_rng(0)
    near = rng.normal(size=16) + rng.normal(size=(4096, 16)) * 0.05

    def side(first):
        vectors = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, 16), pa.int32()), pa.array(near.ravel()))
        rows = pa.StructArray.from_arrays([pa.array(np.arange(4096) * 2 + first), pa.array(np.ones(4096, np.int64)), vectors], ["id", "copies", "vector"])
        return pa.ListArray.from_arrays(pa.array([0, 4096], pa.int32()), rows)

    cell = pa.RecordBatch.from_arrays([pa.array([0]), pa.array([1]), side(0), side(1)], ["i", "j", "a", "b"])
    tracemalloc.start()
    try:
        found = embeddings._tile(cell, 0.9)
        assert tracemalloc.get_traced_memory()[1] < 150e6
    finally:
        tracemalloc.stop()
    assert set(found.column("joined").to_pylist()) == {0} and found.num_rows == 8192
