"""Erase accounts from everything that a lake stores about single events, when people ask for it."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.feed_keys import file_date
from eventlake.operators.clean import refused_rows
from eventlake.operators.forget import account_names, erased_events, erased_lines
from eventlake.plans import sql_fragments as q
from eventlake.plans.batch import Lake, clean_job
from eventlake.plans.settings import FEED_END, FEED_START
from eventlake.session import configure, new_run_dir
from eventlake.sources import tables
from eventlake.sources.lake import archive_raw, dated, empty_days, read_archive, read_days, write_days

log = logging.getLogger(__name__)
ACCOUNTS = range(200_000_000, 200_000_010)


def _changed_days(rows: DataFrame, day: Column) -> dict[dt.date, int]:
    """Changed rows per day; one row per day reaches Spark's driver."""
    return {r["day"]: r["count"] for r in rows.where("changed").groupBy(day.alias("day")).count().collect()}


def forget(spark: SparkSession, lake: Lake, ids: Iterable[int], names: Iterable[str] = ()) -> dict[dt.date, int]:
    """Erase the accounts from events, quarantine and archived lines; returns changed events per date.

    Their names are those that archived lines show with the ids, and ``names`` (lower-case).
    Only days that name an account are written again, in place, so no older copy stays.
    Events and lines lie by day already, so they are written from where they are read, without a
    shuffle.  Hourly counts name nobody and stay as they are.

    The archive comes last, as its lines tell the names.  While it is written, the lake holds
    ids and names in a small table of their own.  So the next run after a stop still knows them
    all, and finishes the work.  Later runs of the clean job read the erased lines.  Not covered
    are landed gzip files and layers of a stream.
    """
    configure(spark)
    begun = read_days(spark, lake.erasures, schemas.ERASURE).collect()  # a few rows per account
    ids = sorted({*ids, *(r["actor_id"] for r in begun if r["actor_id"] is not None)})
    names = {*names, *(r["name"] for r in begun if r["name"] is not None)} | account_names(read_archive(spark, lake.archive), ids)
    noted = {r["date"] for r in begun}
    report: dict[dt.date, int] = {}
    for path, schema in ((lake.silver, schemas.SILVER), (lake.replayed, schemas.REPLAYED)):
        events = erased_events(read_days(spark, path, schema), ids, names)
        days = _changed_days(events, F.col("date"))
        if days:
            write_days(dated(events, list(days)).drop("changed"), path)
        report = {d: report.get(d, 0) + days.get(d, 0) for d in report | days}
    lines = erased_lines(read_archive(spark, lake.archive), ids, names)
    days = list(_changed_days(lines, file_date("source_file")))
    if days:
        lines = erased_lines(read_archive(spark, lake.archive, min(days), max(days)), ids, names)
        lines = lines.where(file_date("source_file").isin(days)).drop("changed")
        write_days(refused_rows(lines).hint("rebalance", "file_date"), lake.quarantine, "file_date")
        accounts = [(i, None, min(days)) for i in ids] + [(None, n, min(days)) for n in sorted(names)]
        write_days(spark.createDataFrame(accounts, schemas.ERASURE).coalesce(1), lake.erasures, "date", "append")
        noted.add(min(days))
        write_days(lines.withColumn("file_date", file_date("source_file")), lake.archive, "file_date")
    empty_days(spark, lake.erasures, schemas.ERASURE, sorted(noted))
    log.info("erased %d accounts: %s", len(ids), report)
    return report


def forget_accounts(spark: SparkSession, tables_dir: str, ids: Iterable[int] = ACCOUNTS, start=FEED_START, end=FEED_END) -> DataFrame:
    """The stored events of a range after the accounts were erased from its lake."""
    lake, feed = Lake(new_run_dir(spark, "forget")), tables.archive_events(spark, tables_dir)
    archive_raw(feed, lake.archive, start, end)
    clean_job(read_archive(spark, lake.archive), lake, start, end)
    forget(spark, lake, ids, account_names(feed, list(ids)))
    return read_days(spark, lake.silver, schemas.SILVER)


_PLAIN = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

FORGET_ACCOUNTS_SQL = f"""WITH {q.CLASSIFIED}, {q.ACCEPTED}, {q.ranged_accepted(FEED_START, FEED_END)},
names AS (SELECT DISTINCT {_PLAIN.format('actor.login')} AS name FROM archive_events
          WHERE actor.id BETWEEN {ACCOUNTS[0]} AND {ACCOUNTS[-1]} AND actor.login IS NOT NULL),
marked AS (SELECT *, coalesce(actor_id BETWEEN {ACCOUNTS[0]} AND {ACCOUNTS[-1]}, false)
                     OR coalesce({_PLAIN.format('actor_login')} IN (SELECT name FROM names), false) AS acted,
                  coalesce({_PLAIN.format("split_part(repo_name, '/', 1)")} IN (SELECT name FROM names), false) AS owned FROM ranged)
SELECT CASE WHEN NOT acted THEN id END AS id, created_at, event_type, CASE WHEN NOT acted THEN actor_login END AS actor_login,
       CASE WHEN NOT acted THEN actor_id END AS actor_id, CASE WHEN NOT owned THEN repo_name END AS repo_name, is_bot, date
FROM marked"""
