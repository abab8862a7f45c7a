"""The landing area: expected hourly files, what is missing, and what is there.

The expected files of a range are generated on executors from two
``sequence`` explodes (days times hours); the landing listing is narrowed to
the range's key span before any join, so a listing of years of objects costs a
filtered scan, not a full join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.feed_keys import feed_key, parse_feed_key
from eventlake.sources.feed_files import as_date


def dates_between(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive: ``(date)``."""
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"empty date range {s} .. {e}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def hour_manifest(spark: SparkSession, start: dt.date | str, end: dt.date | str,
                  base_url: str | None = None) -> DataFrame:
    """The 24 expected file keys of every day in the range: ``(date, hour, key[, url])``."""
    hours = dates_between(spark, start, end).select(
        "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    out = hours.select("date", F.col("hour").cast("int"), feed_key("date", "hour").alias("key"))
    if base_url is not None:
        out = out.withColumn("url", F.concat(F.lit(base_url.rstrip("/") + "/"), F.col("key")))
    return out


def _keys_in_span(objects: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    upper = (as_date(end) + dt.timedelta(days=1)).isoformat()
    return objects.where(
        (F.col("object_key") >= F.lit(as_date(start).isoformat())) & (F.col("object_key") < F.lit(upper))
    )


def pending_hours(manifest: DataFrame, objects: DataFrame, start: dt.date | str,
                  end: dt.date | str) -> DataFrame:
    """Expected keys with no object of exactly that name (an empty object counts as landed)."""
    landed = _keys_in_span(objects, start, end).select(F.col("object_key").alias("key"))
    return manifest.join(landed, "key", "left_anti").select("date", "hour", "key", *[
        c for c in manifest.columns if c not in ("date", "hour", "key")])


def bronze_listing_parse(objects: DataFrame) -> DataFrame:
    """Each object with whether it is an hourly feed file, and its date and hour if so."""
    parsed = parse_feed_key("object_key")
    return objects.select(
        "object_key",
        parsed["is_feed_key"].alias("is_feed_key"),
        parsed["file_date"].alias("file_date"),
        parsed["file_hour"].alias("file_hour"),
        "size_bytes",
    )


def hour_coverage(spark: SparkSession, objects: DataFrame, start: dt.date | str,
                  end: dt.date | str) -> DataFrame:
    """Per date of the range: hourly files landed, landed empty, and missing."""
    parsed = bronze_listing_parse(_keys_in_span(objects, start, end)).where("is_feed_key")
    per_day = parsed.groupBy(F.col("file_date").alias("date")).agg(
        F.count_distinct("file_hour").alias("landed_hours"),
        F.count_distinct(F.when(F.col("size_bytes") == 0, F.col("file_hour"))).alias("empty_hours"),
    )
    days = dates_between(spark, start, end)
    return days.join(per_day, "date", "left").select(
        "date",
        F.coalesce("landed_hours", F.lit(0)).cast("bigint").alias("landed_hours"),
        F.coalesce("empty_hours", F.lit(0)).cast("bigint").alias("empty_hours"),
        (F.lit(24) - F.coalesce("landed_hours", F.lit(0))).cast("bigint").alias("missing_hours"),
    )
