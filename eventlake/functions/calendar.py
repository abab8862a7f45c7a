"""Day-of-week helpers.  Spark's ``weekday`` numbers Monday 0 to Sunday 6."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_weekend(date: Column | str) -> Column:
    """True for Saturday and Sunday."""
    return F.weekday(_col(date)) >= 5


def part_of_week(date: Column | str) -> Column:
    """'weekend' for Saturday and Sunday, 'weekday' otherwise."""
    return F.when(is_weekend(date), F.lit("weekend")).otherwise(F.lit("weekday"))


def dow_order(date: Column | str) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(_col(date))


def dow_name(date: Column | str) -> Column:
    """English three-letter day name, Mon to Sun."""
    return F.date_format(_col(date), "EEE")
