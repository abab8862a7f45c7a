"""Checks of the landing area against the hourly files a range should have."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import landing
from eventlake.plans.settings import MONTH_END, MONTH_START
from eventlake.sources import tables
from eventlake.plans import sql_fragments as q


def pending_hours(spark: SparkSession, tables_dir: str, start: dt.date | str = MONTH_START,
                  end: dt.date | str = MONTH_END) -> DataFrame:
    """Expected hourly files of the range that have not landed."""
    manifest = landing.hour_manifest(spark, start, end)
    return landing.pending_hours(manifest, tables.bronze_objects(spark, tables_dir), start, end)


def bronze_listing_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed object, classified as hourly feed file or not."""
    return landing.bronze_listing_parse(tables.bronze_objects(spark, tables_dir))


def hour_coverage(spark: SparkSession, tables_dir: str, start: dt.date | str = MONTH_START,
                  end: dt.date | str = MONTH_END) -> DataFrame:
    """Per day of the range: hourly files landed, landed empty and missing."""
    return landing.hour_coverage(spark, tables.bronze_objects(spark, tables_dir), start, end)


# Reference SQL (DuckDB) for the landing checks over the default range.
PENDING_HOURS_SQL = f"""WITH {q.days_between(MONTH_START, MONTH_END)},
manifest AS (SELECT date, CAST(unnest(generate_series(0, 23)) AS INTEGER) AS hour FROM days)
SELECT date, hour, strftime(date, '%Y-%m-%d') || '-' || CAST(hour AS VARCHAR) || '.json.gz' AS key
FROM manifest
WHERE strftime(date, '%Y-%m-%d') || '-' || CAST(hour AS VARCHAR) || '.json.gz'
      NOT IN (SELECT object_key FROM bronze_objects WHERE object_key IS NOT NULL)"""

BRONZE_LISTING_PARSE_SQL = f"""WITH {q.listing_parse()}
SELECT object_key, is_feed_key, CASE WHEN is_feed_key THEN d END AS file_date,
       CASE WHEN is_feed_key THEN h END AS file_hour, size_bytes
FROM parsed_objects"""

HOUR_COVERAGE_SQL = f"""WITH {q.days_between(MONTH_START, MONTH_END)}, {q.listing_parse()},
per_day AS (
  SELECT d AS date, count(DISTINCT h) AS landed, count(DISTINCT h) FILTER (WHERE size_bytes = 0) AS empty
  FROM parsed_objects WHERE is_feed_key GROUP BY d
)
SELECT days.date, CAST(coalesce(landed, 0) AS BIGINT) AS landed_hours,
       CAST(coalesce(empty, 0) AS BIGINT) AS empty_hours,
       CAST(24 - coalesce(landed, 0) AS BIGINT) AS missing_hours
FROM days LEFT JOIN per_day ON days.date = per_day.date"""
