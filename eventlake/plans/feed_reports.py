"""The dashboard's reports computed end to end from the raw feed.

The feed is cleaned (accepted rows only), rolled up into hourly counts and then
run through the same report operators as the served table, so the two paths
can be compared figure by figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import reports
from eventlake.functions.feed_keys import file_date
from eventlake.functions.timestamps import parse_event_time
from eventlake.operators.clean import accepted_events, is_accepted
from eventlake.operators.hourly import hourly_counts
from eventlake.sources import tables
from eventlake.plans import sql_fragments as q


def feed_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly counts of every accepted feed row (all files)."""
    return hourly_counts(accepted_events(tables.archive_events(spark, tables_dir)))


def feed_daily_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-bot accepted feed events per category and day."""
    return reports.daily_category_totals(
        feed_hourly_counts(spark, tables_dir), tables.event_kinds(spark, tables_dir)
    )


def feed_weekpart_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday and weekend daily averages per category, from the feed."""
    return reports.weekpart_average(feed_daily_category_totals(spark, tables_dir))


def feed_weekend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekend average and its percent change from weekdays, from the feed."""
    return reports.weekend_change(feed_weekpart_average(spark, tables_dir))


def feed_day_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average non-bot events per day for each category and weekday, from the feed."""
    return reports.day_of_week_profile(feed_daily_category_totals(spark, tables_dir))


def feed_weekpart_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's headline as a table: parts of the week by categories."""
    return reports.weekpart_pivot(feed_weekpart_average(spark, tables_dir), tables.categories(spark, tables_dir))


def feed_day_of_week_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's day-of-week profile as a table: days present by categories."""
    return reports.day_of_week_pivot(feed_day_of_week_profile(spark, tables_dir), tables.categories(spark, tables_dir))


def feed_label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-bot accepted feed events per display label, largest first."""
    return reports.label_totals(
        feed_hourly_counts(spark, tables_dir), tables.event_kinds(spark, tables_dir)
    )


def feed_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date of the cleaned feed, distinct days and weekend days.

    An accepted row's UTC date is its file's date by the acceptance rule, so the
    dates come from the file names and the event time is parsed only once, in
    the acceptance test.
    """
    raw = tables.archive_events(spark, tables_dir)
    accepted = raw.where(is_accepted(parse_event_time("created_at")))
    return reports.coverage_summary(accepted.select(file_date("source_file").alias("date")))


# Reference SQL (DuckDB) for the feed reports.

_FEED_DAILY = f"{q.CLASSIFIED}, {q.ACCEPTED}, {q.HOURLY}, {q.daily_totals('hourly')}"

FEED_DAILY_CATEGORY_TOTALS_SQL = f"WITH {_FEED_DAILY} SELECT * FROM daily"

FEED_WEEKPART_AVERAGE_SQL = f"WITH {_FEED_DAILY} {q.WEEKPART_FROM_DAILY}"

FEED_WEEKEND_CHANGE_SQL = f"WITH {_FEED_DAILY}, {q.WEEKEND_CHANGE_FROM_DAILY}"

FEED_DAY_OF_WEEK_PROFILE_SQL = f"WITH {_FEED_DAILY} {q.DOW_FROM_DAILY}"

FEED_LABEL_TOTALS_SQL = f"WITH {q.CLASSIFIED}, {q.ACCEPTED}, {q.HOURLY} {q.label_totals('hourly')}"

FEED_COVERAGE_SUMMARY_SQL = f"WITH {q.CLASSIFIED}, {q.ACCEPTED} {q.coverage('accepted')}"

FEED_WEEKPART_PIVOT_SQL = f"""WITH {_FEED_DAILY}, avgs AS ({q.WEEKPART_FROM_DAILY})
PIVOT avgs ON category USING first(avg_events_per_day) GROUP BY part_of_week ORDER BY part_of_week"""

FEED_DAY_OF_WEEK_PIVOT_SQL = f"""WITH {_FEED_DAILY}, profile AS ({q.DOW_FROM_DAILY})
PIVOT profile ON category USING first(avg_events) GROUP BY dow, dow_order ORDER BY dow_order"""
