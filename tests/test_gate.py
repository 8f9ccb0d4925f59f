"""The quality gate blocks what fails, and landing finds its rows wherever the driver runs."""

import datetime as dt
import time

import pytest

from starforge.functions import parse_order_time


def test_order_time_with_a_line_break_is_no_time(spark):
    df = spark.createDataFrame([("2025-01-31 10:20:30\n",), ("2025-01-31 10:20:30",)], "t string")
    assert [r[0] for r in df.select(parse_order_time("t")).collect()] == [None, dt.datetime(2025, 1, 31, 10, 20, 30)]
