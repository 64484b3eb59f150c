"""The measure and the time parts every report uses.

"Number of sales" always means units: a sale line's quantity rounded half away from zero to a
whole number, summed. Returns are negative and net off. Times are wall-clock times without a
time zone, so hours and weekdays do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short Russian weekday labels the weekday profile shows, Sunday (0) through Saturday (6).
WEEKDAY_LABELS = ("Вскр", "Пон", "Втор", "Сред", "Четв", "Пятн", "Суббо")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_quantity(quantity: str | Column = "quantity") -> Column:
    """Quantity rounded half away from zero (2.5 -> 3, -2.5 -> -3), still a decimal."""
    return F.round(_col(quantity), 0)


def units(quantity: str | Column = "quantity") -> Column:
    """A sale line's units as a whole number; NULL stays NULL."""
    return rounded_quantity(quantity).cast("bigint")


def hour_of_day(ts: str | Column = "sold_at") -> Column:
    """Wall-clock hour, 0 to 23."""
    return F.hour(_col(ts))


def day_of_week(ts: str | Column = "sold_at") -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(_col(ts)) - 1


def weekday_label(dow: str | Column = "dow", labels=WEEKDAY_LABELS) -> Column:
    """Label of a 0-based weekday number; NULL or out of range gives NULL."""
    return F.get(F.array(*[F.lit(x) for x in labels]), _col(dow))


def branch_type(name: str | Column = "branch_name", short: str | Column = "short_name") -> Column:
    """The kind of branch its full name gives before the short name, such as "Магазин",
    "Склад" or "Пункт выдачи"; the first word of the full name when the short name is missing,
    empty or not inside it after a prefix."""
    name, short = _col(name), _col(short)
    at = F.position(short, name)
    before = F.rtrim(F.substr(name, F.lit(1), at - 1))
    found = short.isNotNull() & (short != "") & (at > 1)
    return F.when(found, before).otherwise(F.substring_index(name, " ", 1))
