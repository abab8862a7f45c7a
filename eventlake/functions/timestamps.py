"""Event times: parsing the feed's ``created_at`` text and cutting UTC dates and hours.

Accepted text is ``YYYY-MM-DD``, then ``T`` or one space, ``hh:mm:ss``, an
optional fraction of a second, then ``Z``, ``+hh:mm``, ``-hh:mm`` or nothing
(meaning UTC).  Anything else, impossible calendar dates included, is null.

UTC dates and hours are computed from epoch microseconds, so they do not depend
on the session time zone (``date_trunc`` and ``to_date`` do).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """The instant written in ``text``, or null when the text is not a valid event time.

    One regular-expression test checks the shape; the text is then put in one
    canonical form (a 'T' separator and an explicit zone, 'Z' when none is
    written) with plain string functions and converted by Spark's own
    string-to-timestamp cast, which rejects impossible dates and times.
    """
    text = _col(text)
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    canonical = F.concat(
        F.overlay(text, F.lit("T"), F.lit(11), F.lit(1)),
        F.when(has_zone, F.lit("")).otherwise(F.lit("Z")),
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), canonical.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(ts: Column | str) -> Column:
    """The UTC hour of day (0 to 23) of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")
