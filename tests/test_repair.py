"""Repairs, withdrawn extracts and comparisons, each against a lake that never needed them."""

import datetime as dt
import os
import time

import pytest
from starforge.operators.compare import compare_tables


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


def test_comparison_counts_repeats_and_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "2")], "x int, y string")
    right = spark.createDataFrame([(1, "a"), (None, "2"), (3, "c")], "x int, y string")
    assert tuple(compare_tables("t", left, right).first()) == ("t", 4, 3, 2, 1, False)
    assert tuple(compare_tables("t", right, left).first()) == ("t", 3, 4, 1, 2, False)
    assert tuple(compare_tables("t", left, left.repartition(3)).first()) == ("t", 4, 4, 0, 0, True)
    assert tuple(compare_tables("t", left.limit(0), left.limit(0)).first()) == ("t", 0, 0, 0, 0, True)
