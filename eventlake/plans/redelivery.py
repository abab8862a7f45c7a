"""Hourly files that were published again or late: bring their days up to date.

The publisher delivers a file whole, so its new lines take the place of all lines of
the first delivery.  Only the days of such files are cleaned, counted and loaded again.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.feed_keys import file_date
from eventlake.plans import sql_fragments as q
from eventlake.plans.batch import (
    CleanReport,
    Lake,
    clean_days,
    import_served_snapshot,
    load_days,
    replace_counts,
    stored_events,
)
from eventlake.session import configure, new_run_dir
from eventlake.sources import tables
from eventlake.sources.lake import dated, read_days

log = logging.getLogger(__name__)


@dataclass
class RedeliveryReport:
    files: int
    days: list[dt.date]
    clean: CleanReport
    withheld: int


def take_in_redelivered(first: DataFrame, again: DataFrame, lake: Lake) -> RedeliveryReport:
    """Rebuild the days of the files in ``again`` from the feed as it now stands.

    ``first`` has the raw rows of the first deliveries.  Events, quarantine and hourly
    counts of these days are replaced, then their served rows, in one step.  A day
    whose corrected files hold no valid event ends up empty.  Every step works out its
    result from the two feeds alone, so a run after a stop, or a second run, gives the
    same tables.
    """
    spark = again.sparkSession
    configure(spark)
    # One row per day of the files reaches Spark's driver.
    per_day = (again.select("source_file").distinct().groupBy(file_date("source_file").alias("day"))
               .agg(F.count(F.lit(1)).alias("files")).collect())
    days = sorted(r["day"] for r in per_day if r["day"])
    clean = clean_days(tables.with_redelivered(first, again), lake, days)
    replace_counts(stored_events(spark, lake, days), lake, days)
    load = load_days(dated(read_days(spark, lake.gold, schemas.GOLD), days), lake, days, require_every_day=False)
    report = RedeliveryReport(files=sum(r["files"] for r in per_day), days=days, clean=clean, withheld=load.withheld)
    log.info("redelivered files: %s", report)
    return report


def rerun_redelivered_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served table after the days of redelivered files were brought up to date."""
    lake = Lake(new_run_dir(spark, "redelivered"))
    import_served_snapshot(tables.fact_event_counts(spark, tables_dir), lake)
    take_in_redelivered(tables.archive_events(spark, tables_dir), tables.redelivered_lines(spark, tables_dir), lake)
    return read_days(spark, lake.served, schemas.FACT)


_CURRENT = q.CLASSIFIED.replace("FROM archive_events", "FROM current_feed")

RERUN_REDELIVERED_DAYS_SQL = f"""WITH {q.CURRENT_FEED}, {_CURRENT}, {q.ACCEPTED}, {q.FACT},
affected AS (SELECT DISTINCT {q.FILE_DATE} AS date FROM redelivered_lines),
rebuilt AS (SELECT * FROM accepted WHERE event_type IS NOT NULL AND date IN (SELECT date FROM affected WHERE date IS NOT NULL)),
{q.hourly_of('rebuilt')}
SELECT hour_ts, event_type, is_bot, event_count, date FROM fact
WHERE date NOT IN (SELECT date FROM affected WHERE date IS NOT NULL)
UNION ALL
SELECT hour_ts, event_type, is_bot, event_count, date FROM hourly"""
