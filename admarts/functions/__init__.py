"""Column-level helpers built from Spark's built-in functions."""

from admarts.functions.columns import (
    channel,
    is_paid,
    month_of,
    or_no_data,
    paid_flag,
    period_start,
    platform_share,
    round_half_up,
    safe_div,
    sum_or_zero,
)

__all__ = [
    "channel",
    "is_paid",
    "month_of",
    "or_no_data",
    "paid_flag",
    "period_start",
    "platform_share",
    "round_half_up",
    "safe_div",
    "sum_or_zero",
]
