"""Column expressions shared by the warehouse jobs."""

from emporium.functions.money import to_money, to_total
from emporium.functions.text import is_status, normalised, text_length, title_case
from emporium.functions.times import TIME_FORMAT, calendar_days, parse_time, to_time

__all__ = [
    "TIME_FORMAT",
    "calendar_days",
    "is_status",
    "normalised",
    "parse_time",
    "text_length",
    "title_case",
    "to_money",
    "to_time",
    "to_total",
]
