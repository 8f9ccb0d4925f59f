"""Column expressions used by the cleaning rules, the star schema and the metrics."""

from starforge.functions.columns import (
    address_key,
    calendar_date,
    date_key,
    digits_only,
    line_revenue,
    month_start,
    normalize_email,
    normalize_state,
    normalize_status,
    ntz_literal,
    parse_order_time,
    period_start,
    round_ratio,
    to_money,
)

__all__ = [
    "address_key",
    "calendar_date",
    "date_key",
    "digits_only",
    "line_revenue",
    "month_start",
    "normalize_email",
    "normalize_state",
    "normalize_status",
    "ntz_literal",
    "parse_order_time",
    "period_start",
    "round_ratio",
    "to_money",
]
