"""Hourly counts: events per UTC hour, event type and bot flag (the gold layer).

The aggregation is partial on the map side, so the shuffle carries at most one
row per (hour, type, bot) group and input task, however skewed the types or
accounts are.  Empty hours give no row; a null event type is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.timestamps import utc_date, utc_hour

GOLD_COLUMNS = ["hour_ts", "event_type", "is_bot", "event_count", "date"]


def hourly_counts(events: DataFrame) -> DataFrame:
    """Count typed events (``created_at``, ``event_type``, ``is_bot``) per UTC hour."""
    return (
        events.groupBy(utc_hour("created_at").alias("hour_ts"), "event_type", "is_bot")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .withColumn("date", utc_date("hour_ts"))
    )


def publishable(counts: DataFrame) -> DataFrame:
    """Hourly rows the served table accepts: a null event type breaks its not-null rule."""
    return counts.where(F.col("event_type").isNotNull())


def withheld(counts: DataFrame) -> DataFrame:
    """Hourly rows that cannot be published."""
    return counts.where(F.col("event_type").isNull())
