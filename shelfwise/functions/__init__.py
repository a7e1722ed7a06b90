"""Column expressions shared by the reports: exact ratios, bands and date windows."""

from shelfwise.functions.exact import (
    pence,
    round_div,
    round_ratio,
    round_money,
    ratio_at_least,
    to_double,
)
from shelfwise.functions.bands import first_band, variance_flag
from shelfwise.functions.dates import in_last_days, on_or_before, week_start, days_before

__all__ = [
    "pence",
    "round_div",
    "round_ratio",
    "round_money",
    "ratio_at_least",
    "to_double",
    "first_band",
    "variance_flag",
    "in_last_days",
    "on_or_before",
    "week_start",
    "days_before",
]
