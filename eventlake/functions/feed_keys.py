"""Names of the feed's hourly files: ``YYYY-MM-DD-H.json.gz``.

The hour runs 0 to 23 and is written without a leading zero.  A name is a feed
key only when the whole name has that shape and the date is a real calendar date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_KEY_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(0|[1-9]|1\d|2[0-3])\.json\.gz\z"
_LEADING_HOUR = r"^\d{4}-\d{2}-\d{2}-(\d+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict_date(text: Column) -> Column:
    return F.try_to_date(text, "yyyy-MM-dd")


def file_date(source_file: Column | str) -> Column:
    """The calendar date a file name starts with, or null.

    The strict ``yyyy-MM-dd`` parse of the first ten characters accepts exactly
    a four-digit year, two-digit month and day, and a real date.
    """
    return _strict_date(F.substring(_col(source_file), 1, 10))


def file_hour(source_file: Column | str) -> Column:
    """The hour number after the date in a file name, or null."""
    s = _col(source_file)
    return F.when(s.rlike(_LEADING_HOUR), F.regexp_extract(s, _LEADING_HOUR, 1).cast("int"))


def parse_feed_key(key: Column | str) -> Column:
    """struct(is_feed_key, file_date, file_hour) for an object name."""
    k = _col(key)
    shaped = k.rlike(FEED_KEY_PATTERN)
    d = F.when(shaped, _strict_date(F.regexp_extract(k, FEED_KEY_PATTERN, 1)))
    valid = F.coalesce(shaped & d.isNotNull(), F.lit(False))
    return F.struct(
        valid.alias("is_feed_key"),
        F.when(valid, d).alias("file_date"),
        F.when(valid, F.regexp_extract(k, FEED_KEY_PATTERN, 2).cast("int")).alias("file_hour"),
    )


def feed_key(date: Column | str, hour: Column | str) -> Column:
    """The file name of an hour: date, unpadded hour, '.json.gz'."""
    return F.format_string("%s-%d.json.gz", F.date_format(_col(date), "yyyy-MM-dd"), _col(hour))
