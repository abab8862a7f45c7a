"""Valid events that the clean job refused because they landed in another day's file.

Late lines are common: the publisher puts an event that it learns of late into the
hourly file it is writing.  The clean job must not let such a line rewrite another
day, so it quarantines it.  The replay brings these events back, each once and on its
own date, unless the day's own files have the same line.

Replayed events have a layer of their own beside silver, so a replay writes in
proportion to the late lines, not to the days they belong to.  Readers of stored events
(``batch.stored_events``) and the hourly counts take both layers.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.feed_keys import file_date
from eventlake.functions.timestamps import parse_event_time
from eventlake.operators.clean import in_file_dates, is_accepted, line_digest, misfiled_events, refused_rows
from eventlake.plans import sql_fragments as q
from eventlake.plans.batch import Lake, clean_job, replace_counts, stored_events
from eventlake.plans.settings import FEED_START, QUARANTINE_END
from eventlake.session import configure, new_run_dir
from eventlake.sources import tables
from eventlake.sources.lake import all_days, read_days, replace_days

log = logging.getLogger(__name__)


@dataclass
class ReplayReport:
    events: int
    days: list[dt.date]
    still_quarantined: int


def lost_events(raw: DataFrame) -> DataFrame:
    """Every different misfiled line that no accepted line equals, as an event with the digest of its ``line``.

    Only digests are compared, so no payload is shuffled, and a line repeated many
    times is reduced to one before the shuffle.
    """
    accepted = raw.where(is_accepted(parse_event_time("created_at"))).select(line_digest(raw).alias("line"))
    misfiled = misfiled_events(raw).groupBy("line").agg(F.first(F.struct("*")).alias("event")).select("event.*")
    return misfiled.join(accepted, "line", "left_anti").select([f.name for f in schemas.REPLAYED.fields])


def replay_misfiled(raw: DataFrame, lake: Lake) -> ReplayReport:
    """Replay the misfiled events of ``raw``, the whole feed, into a lake whose days have been cleaned.

    The replayed layer is worked out anew from the feed, so a second replay adds
    nothing and a run after a stop completes the first.  Then the replayed lines leave
    the quarantine and the hourly counts of all days concerned follow.
    """
    spark = raw.sparkSession
    configure(spark)
    before = all_days(spark, lake.replayed)
    found = new_run_dir(spark, "replay-found")
    lost_events(raw).write.parquet(found)
    events = spark.read.schema(schemas.REPLAYED).parquet(found)
    # Days that had replayed events and have none now are emptied; at most one row per day is collected.
    dates = {r["date"] for r in events.select("date").distinct().collect()}
    n = replace_days(events.hint("rebalance", "date"), lake.replayed, schemas.REPLAYED, sorted(set(before) - dates))
    replayed = read_days(spark, lake.replayed, schemas.REPLAYED)

    files = sorted(r["day"] for r in misfiled_events(raw).select(file_date("source_file").alias("day")).distinct().collect() if r["day"])
    refused = refused_rows(in_file_dates(raw, files), line_digest(raw).alias("line"))
    left = refused.join(replayed.select("line"), "line", "left_anti").drop("line")
    kept = {r["file_date"]: r["n"] for r in left.groupBy("file_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    replace_days(left.hint("rebalance", "file_date"), lake.quarantine, schemas.REJECT,
                 [d for d in files if d not in kept], "file_date")

    days = sorted({*before, *all_days(spark, lake.replayed)})
    replace_counts(stored_events(spark, lake, days), lake, days)
    report = ReplayReport(events=n, days=days, still_quarantined=sum(kept.values()))
    log.info("replay: %s", report)
    return report


def replay_misfiled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events that a replay adds to the cleaned feed."""
    lake = Lake(new_run_dir(spark, "replay"))
    raw = tables.archive_events(spark, tables_dir)
    clean_job(raw, lake, FEED_START, QUARANTINE_END)
    replay_misfiled(raw, lake)
    return read_days(spark, lake.replayed, schemas.REPLAYED).drop("line")


_LINE = "id, type, created_at, actor, repo, org, public, payload"

REPLAY_MISFILED_EVENTS_SQL = f"""WITH {q.CLASSIFIED},
lost AS (SELECT {_LINE} FROM classified WHERE reason = 'wrong_day'
         EXCEPT SELECT {_LINE} FROM classified WHERE reason IS NULL)
SELECT id, event_ts AS created_at, type AS event_type, actor.login AS actor_login, actor.id AS actor_id,
       repo.name AS repo_name, {q.is_bot('actor.login')} AS is_bot, CAST(event_ts AS DATE) AS date
FROM (SELECT *, {q.EVENT_TIME} AS event_ts FROM lost) x"""
