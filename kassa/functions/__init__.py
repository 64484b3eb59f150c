"""Column expressions shared by the reports."""

from kassa.functions.measures import (
    WEEKDAY_LABELS,
    branch_type,
    day_of_week,
    hour_of_day,
    rounded_quantity,
    units,
    weekday_label,
)

__all__ = [
    "WEEKDAY_LABELS",
    "branch_type",
    "day_of_week",
    "hour_of_day",
    "rounded_quantity",
    "units",
    "weekday_label",
]
