"""Quality rules, repeated lines and the whole pipeline on small texts made up for these tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from starforge.llm.rules import COUNTS, count_text, judge_documents, keep_good_documents


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice),
            len(re.findall("[A-Z]", text)), text.count("!"))


def test_counts_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice(["a ", "b ", "c\n", "\t", "é#", "Ä! ", " x "]) for _ in range(rng.randrange(90))) for _ in range(80)]
    texts += [None, "", "a b c d e f g h", "a b c d e f g h " * 2, "a " * 9, "a " * 30, "\n\n \n", "x\nx\n x\nx", "a b \U0001f600"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in df.select("i", *count_text(F.col("text"))).collect():
        assert tuple(r[c] for c in COUNTS) == _counts(texts[r.i]), texts[r.i]


def _corpus():
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(["river", "runs", "down", "slowly", "over", "old", "stones,", "and", "hills"]) + str(rng.randrange(9)) for _ in range(40))
    junk = lambda: re.sub(r"\d", "#", prose())
    return [(i, prose() if i % 3 else junk()) for i in range(300)]


def test_rules_learn_what_the_labels_show(spark):
    df = spark.createDataFrame([*_corpus(), (900, None), (None, "short")], "doc_id long, text string").withColumn("kept", F.lit(1))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(7, None), (None, 0)], "doc_id long, label int")
    got = {r.doc_id: r for r in judge_documents(df, labels).collect()}
    assert all(got[i].kept == (i % 3 > 0) for i in range(300))
    assert "symbols_per_word >=" in got[0].rejected_by and got[1].rejected_by is None
    assert got[900].base_failed and got[None].base_failed and len(got) == 302
    kept = keep_good_documents(df, labels)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 3}
    assert all(r.kept for r in judge_documents(df.where("doc_id < 300"), labels.limit(0)).collect())
