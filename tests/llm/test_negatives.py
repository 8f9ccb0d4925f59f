"""Hard negatives against all pairs compared by brute force, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm import negatives
from starforge.llm.negatives import hard_negatives, upper_bounds

SCHEMA = "vec_id long, embedding array<double>, label int, score int, part string"


def _rows():
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(5, 6))
    rows = [(i, (centres[i % 5] + rng.normal(size=6) * 0.3).tolist(), int(rng.integers(0, 3))) for i in range(400)]
    rows += [(400 + i, [1.0] * 6, i % 2) for i in range(60)]  # a group of copies
    rows += [(500, [0.0] * 6, 0), (510, [0.0] * 6, 1), (520, None, 1), (530, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1)]
    rows += [(540, [math.nan] * 6, 1), (550, [math.inf] * 6, 1), (560, [1.0] * 6, None), (570, [], 1), (580, [1e200] * 6, 1)]
    rows += [(590, [1.0, 2.0], 1), (591, [1.0, 2.0], 1), (592, [1.0, 1.9], 2), (None, [1.0] * 6, 1), (0, rows[0][1], rows[0][2])]
    return rows


def _expected(rows):
    usable = {
        i: (label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if i is not None and v and label is not None and all(x is not None and math.isfinite(x) and x < 1e100 for x in v)
    }
    out = set()
    for a in (i for i in usable if i % 10 == 0):
        scored = sorted(
            (-sum(x * y for x, y in zip(usable[a][1], v)), i, label) for i, (label, v) in usable.items() if i != a and len(v) == len(usable[a][1])
        )
        for p, positive, _ in [s for s in scored if s[2] == usable[a][0]][:5]:
            fits = [s for s in scored if s[2] != usable[a][0] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out |= {(a, positive, rank + 1, i, -p, -n) for rank, (n, i, _) in enumerate(fits[:5])}
    return out


@pytest.mark.parametrize("strip, members", [(1024, 256), (7, 3)])
def test_equals_brute_force(spark, monkeypatch, strip, members):
    monkeypatch.setattr(negatives, "STRIP", strip)
    monkeypatch.setattr(negatives, "MEMBERS", members)
    df = spark.createDataFrame([(*r, 1, "x") for r in _rows()], SCHEMA)
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(_rows())


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(df, F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold():
    rng = np.random.default_rng(2)
    for spread in (0, 0.01, 1, 100):
        members = np.floor(256 * (rng.normal(size=6) + spread * rng.normal(size=(30, 6))))
        rows = np.floor(256 * rng.normal(size=(500, 6)))
        most = (rows @ (members / np.linalg.norm(members, axis=1, keepdims=True)).T).max(1)
        assert (most <= upper_bounds(rows, members)).all()
