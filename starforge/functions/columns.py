"""Built-in column expressions for cleaning, dating and pricing.

All of them are JVM-side Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as landed text: sign, digits, optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An order time as landed text: ISO date, a space or T, then hours, minutes and seconds.
_ORDER_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Leading or trailing white space of any kind (spaces, tabs, line breaks).
_OUTER_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def normalize_email(c: Column | str) -> Column:
    """Lower-case and strip surrounding space characters; tabs and null stay."""
    return F.lower(F.trim(_col(c)))


def to_money(c: Column | str) -> Column:
    """Landed price text to decimal(10,2), rounded half up; unreadable or too large gives null."""
    text = F.regexp_replace(_col(c), _OUTER_SPACE, "")
    return F.when(text.rlike(_NUMBER), text.try_cast("decimal(10,2)"))


def parse_order_time(c: Column | str) -> Column:
    """Landed order time to timestamp_ntz: 'yyyy-MM-dd HH:mm:ss' or with T; else null."""
    text = _col(c)
    return F.when(text.rlike(_ORDER_TIME), text.try_cast("timestamp_ntz"))


def calendar_date(c: Column | str) -> Column:
    return F.to_date(_col(c))


def date_key(c: Column | str) -> Column:
    """yyyymmdd integer key of a date: 2024-02-29 gives 20240229."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(_col(c)), "month")


def period_start(c: Column | str, grain: str) -> Column:
    """First day of the day, week (Monday), month, quarter or year holding a time."""
    d = F.to_date(_col(c))
    if grain == "day":
        return d
    if grain == "week":
        return F.to_date(F.date_trunc("week", d))
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}")


def line_revenue(quantity: Column | str = "quantity", price: Column | str = "price") -> Column:
    """Quantity times the unit price paid; null when either is null. Exact decimal."""
    return _col(quantity) * _col(price)


def round_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """numerator / denominator rounded half up, as decimal(38, places); null on a zero denominator.

    The operands are narrowed first so that Spark keeps a wide scale in the quotient and the
    final rounding is not a double rounding.
    """
    num = _col(numerator).cast("decimal(25,2)")
    den = _col(denominator).cast("decimal(19,0)")
    return F.round(F.try_divide(num, den), places).cast(f"decimal(38,{places})")


def normalize_status(c: Column | str) -> Column:
    """Order status without surrounding white space, lower-cased; null stays null."""
    return F.lower(F.regexp_replace(_col(c), _OUTER_SPACE, ""))


def normalize_state(c: Column | str) -> Column:
    return F.upper(F.regexp_replace(_col(c), _OUTER_SPACE, ""))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def address_key(street: Column | str, zip_code: Column | str) -> Column:
    """Street lower-cased, trimmed and with inner white space collapsed, plus the zip digits.

    Null unless both parts are non-empty.
    """
    s = F.regexp_replace(F.regexp_replace(F.lower(_col(street)), _OUTER_SPACE, ""), r"\s+", " ")
    z = digits_only(zip_code)
    return F.when((F.length(s) > 0) & (F.length(z) > 0), F.concat_ws("|", s, z))
