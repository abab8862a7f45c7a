"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; none of them is a Python UDF.
"""

from eventlake.functions.bots import is_bot
from eventlake.functions.calendar import dow_name, dow_order, is_weekend, part_of_week
from eventlake.functions.display import delta_text, value_text
from eventlake.functions.feed_keys import feed_key, file_date, file_hour, parse_feed_key
from eventlake.functions.timestamps import parse_event_time, utc_date, utc_hour, utc_hour_of_day

__all__ = [
    "is_bot",
    "dow_name",
    "dow_order",
    "is_weekend",
    "part_of_week",
    "delta_text",
    "value_text",
    "feed_key",
    "file_date",
    "file_hour",
    "parse_feed_key",
    "parse_event_time",
    "utc_date",
    "utc_hour",
    "utc_hour_of_day",
]
