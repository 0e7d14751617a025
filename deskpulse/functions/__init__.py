"""Column functions: time handling and text predicates, all built-in expressions."""

from deskpulse.functions.text import contains_keyword, is_filled, log_time_text
from deskpulse.functions.timeops import (
    day_start,
    event_day,
    event_hour,
    hour_label,
    micros_between,
    wall_clock_time,
)

__all__ = [
    "contains_keyword",
    "day_start",
    "event_day",
    "event_hour",
    "hour_label",
    "is_filled",
    "log_time_text",
    "micros_between",
    "wall_clock_time",
]
