"""The daily batch: clean, aggregate and load, for one day or a backfill range.

Layers live under one lake root::

    <root>/silver      cleaned events, partitioned by date
    <root>/quarantine  refused raw rows with their reason, partitioned by file_date
    <root>/gold        hourly counts, partitioned by date
    <root>/served      the served fact table, partitioned by date
    <root>/withheld    hourly rows a load could not publish (null event type), by date
    <root>/replayed    events found in another day's file (see ``replay``), by date
    <root>/archive     raw rows as Parquet, by file date, when the feed is landed JSON
    <root>/erasures    accounts whose erasure has not ended yet (see ``forgetting``)

Silver and quarantine replace the date partitions of the range; gold, served and
withheld are published whole, in one step each.  So rerunning a range
(or restarting after a failure at any step) leaves the same tables, and a
range run equals the union of its single-day runs: a raw row is accepted only
when its event date is its file's date, so the days never overlap.

A clean run scans the raw rows three times, each time for a few narrow columns and
never for payloads: to count, to write the events and to write the quarantine.
Nothing is cached, so a backfill needs no memory in proportion to its range.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.bots import BOT_SUFFIX
from eventlake.operators import checks, landing
from eventlake.operators.clean import accepted_by_day, accepted_events, in_file_dates, in_file_days, refused_rows
from eventlake.operators.hourly import hourly_counts, publishable, withheld
from eventlake.operators.reports import daily_category_totals, weekend_change, weekpart_average
from eventlake.plans.settings import FEED_END, FEED_START
from eventlake.session import configure, new_run_dir
from eventlake.sources import tables
from eventlake.sources.feed_files import day_range
from eventlake.sources.lake import (
    dated,
    empty_days,
    outside,
    publish,
    read_days,
    replace_days,
    stored_at,
    stored_days,
)
from eventlake.plans import sql_fragments as q

log = logging.getLogger(__name__)


class MissingDaysError(RuntimeError):
    """A requested day has no rows to publish; nothing was changed."""


class ConstraintError(RuntimeError):
    """Rows to publish break a not-null rule of the served table; nothing was changed."""


@dataclass(frozen=True)
class Lake:
    """Locations of the lake layers under one root URI."""

    root: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def served(self) -> str:
        return f"{self.root}/served"

    @property
    def withheld(self) -> str:
        return f"{self.root}/withheld"

    @property
    def replayed(self) -> str:
        return f"{self.root}/replayed"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def erasures(self) -> str:
        return f"{self.root}/erasures"


@dataclass
class CleanReport:
    raw: int
    accepted: int
    rejected: int


@dataclass
class LoadReport:
    inserted: int
    deleted: int
    withheld: int
    withheld_by_rule: dict[str, int] = field(default_factory=dict)
    emptied_days: list[dt.date] = field(default_factory=list)


def clean_job(raw: DataFrame, lake: Lake, start, end, bot_suffix: str = BOT_SUFFIX,
              require_every_day: bool = False) -> CleanReport:
    """Clean the raw rows of the files dated ``start`` to ``end`` into silver and quarantine."""
    return clean_days(raw, lake, day_range(start, end), bot_suffix, require_every_day)


def clean_days(raw: DataFrame, lake: Lake, days: list[dt.date], bot_suffix: str = BOT_SUFFIX,
               require_every_day: bool = False) -> CleanReport:
    """Clean the raw rows of the files dated ``days`` into silver and quarantine.

    Afterwards these days hold exactly what their own files give: days left without
    events or refused rows are emptied, and events replayed from other files are taken
    back (replay them again).  With ``require_every_day`` the job raises
    ``MissingDaysError`` before writing anything when a day has no accepted row.
    """
    spark = raw.sparkSession
    configure(spark)
    rows = in_file_dates(raw, days)
    # At most one row per day reaches Spark's driver.
    counts = {r["file_date"]: r for r in accepted_by_day(rows).collect()}
    n_accepted = {d: counts[d]["accepted"] if d in counts else 0 for d in days}
    n_refused = {d: counts[d]["refused"] if d in counts else 0 for d in days}
    missing = [d for d in days if not n_accepted[d]]
    if require_every_day and missing:
        raise MissingDaysError(f"no accepted feed rows for {missing}")
    events, refused = accepted_events(rows, bot_suffix), refused_rows(rows)
    # A backfill's input tasks each hold many days; without regrouping every
    # task would write a file into every day.  The rebalance hint groups rows
    # by day while adaptive execution splits large days and merges small ones.
    if len(days) > 1:
        events, refused = events.hint("rebalance", "date"), refused.hint("rebalance", "file_date")
    replace_days(events, lake.silver, schemas.SILVER, missing)
    replace_days(refused, lake.quarantine, schemas.REJECT, [d for d in days if not n_refused[d]], "file_date")
    empty_days(spark, lake.replayed, schemas.REPLAYED, stored_days(spark, lake.replayed, days))
    accepted, rejected = sum(n_accepted.values()), sum(n_refused.values())
    report = CleanReport(raw=accepted + rejected, accepted=accepted, rejected=rejected)
    log.info("clean %s..%s: %s", days[0] if days else None, days[-1] if days else None, report)
    return report


def stored_events(spark: SparkSession, lake: Lake, days: list[dt.date]) -> DataFrame:
    """Events of ``days``: those of their own files and those replayed from other files."""
    names = [f.name for f in schemas.SILVER.fields]
    return reduce(DataFrame.unionByName, (
        dated(read_days(spark, path, schema), days).select(names)
        for path, schema in ((lake.silver, schemas.SILVER), (lake.replayed, schemas.REPLAYED))))


def _replace(new: DataFrame, path: str, schema, days: list[dt.date]) -> int:
    """Publish a small table with the rows of ``days`` replaced by ``new``; returns the new rows."""
    kept = outside(read_days(new.sparkSession, path, schema), days)
    names = [f.name for f in schema.fields]
    written = Observation()
    publish(kept.select(names).unionByName(new.select(names).observe(written, F.count(F.lit(1)).alias("rows"))), path)
    return int(written.get.get("rows", 0))


def aggregate_job(events: DataFrame, lake: Lake, start, end) -> int:
    """Roll the events of ``start`` to ``end`` up into hourly counts; returns the rows written."""
    return replace_counts(events, lake, day_range(start, end))


def replace_counts(events: DataFrame, lake: Lake, days: list[dt.date]) -> int:
    """Replace all gold rows of ``days`` with the hourly counts of ``events``, in one step.

    Days that have no events any more keep no rows.  Gold is small: at most
    hours x types x 2 rows a day.
    """
    n = _replace(hourly_counts(events), lake.gold, schemas.GOLD, days)
    log.info("gold rows written: %d", n)
    return n


def aggregate_days(spark: SparkSession, lake: Lake, start, end) -> int:
    """The aggregate job over the stored events of ``start`` to ``end`` (partition-pruned read)."""
    days = day_range(start, end)
    return replace_counts(stored_events(spark, lake, days), lake, days)


def import_served_snapshot(snapshot: DataFrame, lake: Lake) -> int:
    """Create the served table from a snapshot of it (e.g. an export of the serving
    database), keeping repeated rows.  Does nothing when the table already exists."""
    spark = snapshot.sparkSession
    if stored_at(spark, lake.served):
        return 0
    return publish(snapshot.select(*[f.name for f in schemas.FACT.fields]), lake.served)


def _of_days(counts: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows of ``days``, plus rows without a date (which the checks must see)."""
    return counts.where(F.col("date").isin(days) | F.col("date").isNull())


def check_new_rows(counts: DataFrame, days: list[dt.date], require_every_day: bool = True) -> LoadReport:
    """Check new hourly rows before a load, in one aggregation over at most one row per day.

    Raises ``ConstraintError`` for nulls no load can fix (anything but the event
    type, whose rows are withheld) and, with ``require_every_day``, ``MissingDaysError``
    when a day has no hourly row at all, i.e. no accepted feed row.  Days without
    rows to publish are returned in ``LoadReport.emptied_days``: the load leaves
    them without rows.
    """
    nulls = {c: F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in checks.FACT_NOT_NULL}
    per_day = counts.groupBy("date").agg(
        *nulls.values(), F.count_if(F.col("event_type").isNotNull()).alias("_publishable")
    ).collect()
    rules = {f"null_{c}": sum(r[f"null_{c}"] for r in per_day) for c in checks.FACT_NOT_NULL}
    fatal = {k: v for k, v in rules.items() if v and k != "null_event_type"}
    if fatal:
        raise ConstraintError(f"new rows break not-null rules: {fatal}")
    n_publishable = {r["date"]: r["_publishable"] for r in per_day}
    missing = [d for d in days if d not in n_publishable]
    if require_every_day and missing:
        raise MissingDaysError(f"no accepted feed rows for {missing}")
    n_withheld = rules["null_event_type"]
    if n_withheld:
        log.warning("withheld %d hourly rows with a null event type", n_withheld)
    return LoadReport(inserted=0, deleted=0, withheld=n_withheld, withheld_by_rule=rules,
                      emptied_days=[d for d in days if not n_publishable.get(d)])


def load_replace_job(counts: DataFrame, lake: Lake, start, end) -> LoadReport:
    """Replace the served rows of ``start`` to ``end`` with ``counts``, all in one step."""
    return load_days(counts, lake, day_range(start, end))


def load_days(counts: DataFrame, lake: Lake, days: list[dt.date], require_every_day: bool = True) -> LoadReport:
    """Replace the served rows of ``days`` with ``counts``, all in one step.

    The checks run first and a failed check changes nothing.  Then the whole table
    is written as a new version without the old rows of these days and with the new
    ones: readers see either all old rows or all new ones, and a stop changes nothing.
    Withheld rows are replaced likewise.  The new counts are small (one row per hour,
    type and bot flag) and are persisted, so the checks and the writes share one
    computation of them.
    """
    spark = counts.sparkSession
    configure(spark)
    # Persist before filtering: a filter on the derived date would otherwise be
    # pushed below the aggregation and re-evaluated on every raw row.
    cached = counts.persist(StorageLevel.MEMORY_AND_DISK)
    counts = _of_days(cached, days)
    try:
        report = check_new_rows(counts, days, require_every_day)
        if report.withheld or stored_at(spark, lake.withheld):
            _replace(withheld(counts), lake.withheld, schemas.FACT, days)
        report.deleted = dated(read_days(spark, lake.served, schemas.FACT), days).count()
        report.inserted = _replace(publishable(counts), lake.served, schemas.FACT, days)
    finally:
        cached.unpersist()
    log.info("load of %d days: %s", len(days), report)
    return report


def append_job(counts: DataFrame, lake: Lake, start, end) -> LoadReport:
    """Append ``counts`` to the served table without removing anything.

    A second run appends the same rows again, as a plain append load does.
    """
    configure(counts.sparkSession)
    cached = counts.persist(StorageLevel.MEMORY_AND_DISK)
    days = day_range(start, end)
    counts = _of_days(cached, days)
    try:
        spark = counts.sparkSession
        n_withheld = _replace(withheld(counts), lake.withheld, schemas.FACT, days)
        new = publishable(counts).select(*[f.name for f in schemas.FACT.fields])
        n = new.count()
        publish(read_days(spark, lake.served, schemas.FACT).unionByName(new), lake.served)
    finally:
        cached.unpersist()
    log.info("append %s..%s: %d rows appended, %d withheld", start, end, n, n_withheld)
    return LoadReport(inserted=n, deleted=0, withheld=n_withheld)


def hourly_counts_of_days(raw: DataFrame, start, end) -> DataFrame:
    """Fresh hourly counts of the accepted rows of the files dated ``start`` to ``end``."""
    return hourly_counts(accepted_events(in_file_days(raw, start, end)))


@dataclass
class BatchReport:
    pending_hours: list[str]
    clean: CleanReport
    gold_rows: int
    load: LoadReport


def run_batch(spark: SparkSession, raw: DataFrame, landing_objects: DataFrame, snapshot: DataFrame,
              lake: Lake, start, end) -> BatchReport:
    """The whole daily batch for a range: landing check, clean, aggregate, publish.

    Each step is idempotent, so a restart after a failure at any step reruns
    the chain and ends with the same tables.
    """
    configure(spark)
    manifest = landing.hour_manifest(spark, start, end)
    pending = [r["key"] for r in landing.pending_hours(manifest, landing_objects, start, end)
               .orderBy("key").collect()]
    if pending:
        log.warning("%d hourly files not landed yet: %s", len(pending), pending)
    clean = clean_job(raw, lake, start, end, require_every_day=True)
    gold_rows = aggregate_days(spark, lake, start, end)
    import_served_snapshot(snapshot, lake)
    load = load_replace_job(read_days(spark, lake.gold, schemas.GOLD, start, end), lake, start, end)
    return BatchReport(pending_hours=pending, clean=clean, gold_rows=gold_rows, load=load)


# ---------------------------------------------------------------------------
# The jobs as runnable queries over a tables folder.


def clean_events_days(spark: SparkSession, tables_dir: str, start=FEED_START,
                      end=FEED_END) -> DataFrame:
    """Daily clean job over a range of feed files; returns the stored events."""
    lake = Lake(new_run_dir(spark, "clean"))
    clean_job(tables.archive_events(spark, tables_dir), lake, start, end)
    return read_days(spark, lake.silver, schemas.SILVER, start, end)


def hourly_counts_days(spark: SparkSession, tables_dir: str, start=FEED_START,
                       end=FEED_END) -> DataFrame:
    """Daily aggregate job over a range of feed files; returns the stored hourly counts."""
    lake = Lake(new_run_dir(spark, "hourly"))
    raw = tables.archive_events(spark, tables_dir)
    aggregate_job(accepted_events(in_file_days(raw, start, end)), lake, start, end)
    return read_days(spark, lake.gold, schemas.GOLD, start, end)


def gold_constraint_check(spark: SparkSession, tables_dir: str, start=FEED_START,
                          end=FEED_END) -> DataFrame:
    """Not-null rules of the served table, checked on freshly built hourly counts."""
    counts = hourly_counts_of_days(tables.archive_events(spark, tables_dir), start, end)
    return checks.not_null_violations(counts)


def stage_row_counts(spark: SparkSession, tables_dir: str, start=FEED_START,
                     end=FEED_END) -> DataFrame:
    """Rows read or written by each stage of the batch: raw, accepted, rejected, hourly."""
    lake = Lake(new_run_dir(spark, "stages"))
    clean = clean_job(tables.archive_events(spark, tables_dir), lake, start, end)
    hourly = aggregate_days(spark, lake, start, end)
    rows = [("raw", clean.raw), ("accepted", clean.accepted), ("rejected", clean.rejected),
            ("hourly", hourly)]
    return spark.createDataFrame(rows, "stage string, n_rows bigint")


def _served_copy(spark: SparkSession, tables_dir: str, name: str) -> Lake:
    lake = Lake(new_run_dir(spark, name))
    import_served_snapshot(tables.fact_event_counts(spark, tables_dir), lake)
    return lake


def load_days_replace(spark: SparkSession, tables_dir: str, start=FEED_START,
                      end=FEED_END) -> DataFrame:
    """Daily load job: the served table after replacing the range with fresh counts."""
    lake = _served_copy(spark, tables_dir, "load")
    counts = hourly_counts_of_days(tables.archive_events(spark, tables_dir), start, end)
    load_replace_job(counts, lake, start, end)
    return read_days(spark, lake.served, schemas.FACT)


def append_days(spark: SparkSession, tables_dir: str, start=FEED_START,
                end=FEED_END) -> DataFrame:
    """Plain append load: the served table with fresh counts of the range added."""
    lake = _served_copy(spark, tables_dir, "append")
    counts = hourly_counts_of_days(tables.archive_events(spark, tables_dir), start, end)
    append_job(counts, lake, start, end)
    return read_days(spark, lake.served, schemas.FACT)


def daily_batch_run(spark: SparkSession, tables_dir: str, start=FEED_START,
                    end=FEED_END) -> DataFrame:
    """The whole batch for a range; returns the served table afterwards."""
    lake = Lake(new_run_dir(spark, "batch"))
    run_batch(
        spark,
        tables.archive_events(spark, tables_dir),
        tables.bronze_objects(spark, tables_dir),
        tables.fact_event_counts(spark, tables_dir),
        lake,
        start,
        end,
    )
    return read_days(spark, lake.served, schemas.FACT)


def refreshed_weekend_change(spark: SparkSession, tables_dir: str, start=FEED_START,
                             end=FEED_END) -> DataFrame:
    """The weekend headline as it reads after the load has replaced the feed days."""
    served = load_days_replace(spark, tables_dir, start, end)
    daily = daily_category_totals(served, tables.event_kinds(spark, tables_dir))
    return weekend_change(weekpart_average(daily))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs over their default range.

_RANGE = f"{q.CLASSIFIED}, {q.ACCEPTED}, {q.ranged_accepted(FEED_START, FEED_END)}"
_RANGE_HOURLY = f"{_RANGE}, {q.hourly_of('ranged')}"

CLEAN_EVENTS_DAYS_SQL = f"""WITH {_RANGE}
SELECT id, created_at, event_type, actor_login, actor_id, repo_name, is_bot, date FROM ranged"""

HOURLY_COUNTS_DAYS_SQL = f"WITH {_RANGE_HOURLY} SELECT * FROM hourly"

GOLD_CONSTRAINT_CHECK_SQL = f"""WITH {_RANGE_HOURLY}
SELECT 'null_hour_ts' AS rule, CAST(count(*) FILTER (WHERE hour_ts IS NULL) AS BIGINT) AS n_violations
FROM hourly
UNION ALL SELECT 'null_event_type', CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) FROM hourly
UNION ALL SELECT 'null_is_bot', CAST(count(*) FILTER (WHERE is_bot IS NULL) AS BIGINT) FROM hourly
UNION ALL SELECT 'null_event_count', CAST(count(*) FILTER (WHERE event_count IS NULL) AS BIGINT) FROM hourly
UNION ALL SELECT 'null_date', CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM hourly"""

STAGE_ROW_COUNTS_SQL = f"""WITH {_RANGE_HOURLY},
raw AS (SELECT * FROM classified WHERE {q.in_file_range(FEED_START, FEED_END)})
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows FROM raw
UNION ALL SELECT 'accepted', CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) FROM raw
UNION ALL SELECT 'rejected', CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) FROM raw
UNION ALL SELECT 'hourly', CAST(count(*) AS BIGINT) FROM hourly"""

_NEW_ROWS = f"{q.FACT}, {_RANGE_HOURLY}, new_rows AS (SELECT * FROM hourly WHERE event_type IS NOT NULL)"

_REPLACED = f"""SELECT hour_ts, event_type, is_bot, event_count, date FROM fact
WHERE date NOT BETWEEN DATE '{FEED_START}' AND DATE '{FEED_END}'
UNION ALL
SELECT hour_ts, event_type, is_bot, event_count, date FROM new_rows"""

LOAD_DAYS_REPLACE_SQL = f"WITH {_NEW_ROWS} {_REPLACED}"

DAILY_BATCH_RUN_SQL = LOAD_DAYS_REPLACE_SQL

APPEND_DAYS_SQL = f"""WITH {_NEW_ROWS}
SELECT hour_ts, event_type, is_bot, event_count, date FROM fact
UNION ALL
SELECT hour_ts, event_type, is_bot, event_count, date FROM new_rows"""

REFRESHED_WEEKEND_CHANGE_SQL = f"""WITH {_NEW_ROWS}, served AS ({_REPLACED}),
{q.daily_totals('served')}, {q.WEEKEND_CHANGE_FROM_DAILY}"""
