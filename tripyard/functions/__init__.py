"""Column expressions shared by every layer."""

from tripyard.functions.rounding import (
    ratio,
    round_half_away,
    round_half_up,
)
from tripyard.functions.trips import (
    calendar_month,
    calendar_year,
    duration_minutes,
    duration_seconds,
    normalized_zero,
    percentage_of,
    surrogate_key,
)

__all__ = [
    "calendar_month",
    "calendar_year",
    "duration_minutes",
    "duration_seconds",
    "normalized_zero",
    "percentage_of",
    "ratio",
    "round_half_away",
    "round_half_up",
    "surrogate_key",
]
