import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starforge.functions import date_key, normalize_email, parse_order_time, period_start, round_ratio, to_money


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_to_money_reads_landed_prices(spark):
    cases = {
        "123.45": Decimal("123.45"),
        "  7.5 ": Decimal("7.50"),
        "1.005": Decimal("1.01"),
        "-0.004": Decimal("0.00"),
        "12,50": None,
        "n/a": None,
        "": None,
        "1e9": None,
        "1e3": Decimal("1000.00"),
        "99999999.99": Decimal("99999999.99"),
        "100000000": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, to_money, text) == want, text


def test_parse_order_time_accepts_space_or_t_only(spark):
    assert _one(spark, parse_order_time, "2025-01-31 10:20:30") == dt.datetime(2025, 1, 31, 10, 20, 30)
    assert _one(spark, parse_order_time, "2025-01-31T10:20:30") == dt.datetime(2025, 1, 31, 10, 20, 30)
    for bad in ("31/01/2025 10:20", "2025-02-30 10:00:00", "", "2025-01-31", None, " 2025-01-31 10:20:30"):
        assert _one(spark, parse_order_time, bad) is None, bad


def test_normalize_email_trims_spaces_but_keeps_tabs(spark):
    assert _one(spark, normalize_email, "  Ana@Example.COM ") == "ana@example.com"
    assert _one(spark, normalize_email, "a@b.c\t") == "a@b.c\t"
    assert _one(spark, normalize_email, None) is None


def test_date_key_and_periods(spark):
    d = dt.date(2024, 2, 29)
    assert _one(spark, date_key, d, "date") == 20240229
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 13, 0),)], "t timestamp_ntz")
    got = df.select(*[period_start("t", g).alias(g) for g in ("day", "week", "month", "quarter", "year")]).first()
    assert got["day"] == d and got["week"] == dt.date(2024, 2, 26) and got["month"] == dt.date(2024, 2, 1)
    assert got["quarter"] == dt.date(2024, 1, 1) and got["year"] == dt.date(2024, 1, 1)


def test_round_ratio_rounds_half_up_and_guards_zero(spark):
    df = spark.createDataFrame([(Decimal("10.05"), 2), (Decimal("1.00"), 0)], "n decimal(12,2), d bigint")
    got = [r[0] for r in df.select(round_ratio("n", "d")).collect()]
    assert got == [Decimal("5.03"), None]
