"""The whole pipeline for a date range, from the public feed to the served table.

``run_pipeline`` lands the missing hourly files (when a feed URL is given),
reads the range's landed files, and runs the batch: clean, aggregate and
publish, into the served Parquet table or, with a JDBC target, into a
relational database in one transaction.  Every step is idempotent, so a rerun
or a restart after a failure ends with the same tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.operators import landing
from eventlake.plans.batch import (
    BatchReport,
    Lake,
    MissingDaysError,
    check_new_rows,
    aggregate_days,
    clean_job,
    import_served_snapshot,
    load_replace_job,
)
from eventlake.operators.hourly import publishable
from eventlake.session import configure
from eventlake.sources.feed_files import day_range, read_feed
from eventlake.sources.fetch import fetch_hours
from eventlake.sources.jdbc import JdbcTarget, jdbc_replace_days
from eventlake.sources.landing import list_landing
from eventlake.sources.lake import archive_raw, read_archive, read_days

log = logging.getLogger(__name__)


@dataclass
class PipelineReport(BatchReport):
    fetched: int = 0


def run_pipeline(spark: SparkSession, landing_uri: str, lake_root: str, start, end,
                 base_url: str | None = None, served_snapshot: DataFrame | None = None,
                 jdbc: JdbcTarget | None = None, fetch_parallelism: int = 8,
                 **fetch_options) -> PipelineReport:
    """Fetch, clean, aggregate and publish the days ``start`` to ``end``.

    Without ``base_url`` nothing is downloaded and the pending hours are only
    reported.  ``served_snapshot`` seeds the served Parquet table on the first
    run; with ``jdbc`` the counts are published to that database instead.
    """
    configure(spark)
    lake = Lake(lake_root.rstrip("/"))
    manifest = landing.hour_manifest(spark, start, end, base_url=base_url)
    pending = landing.pending_hours(manifest, list_landing(spark, landing_uri, start, end),
                                    start, end)
    fetched = 0
    if base_url is not None:
        status = fetch_hours(pending, landing_uri, parallelism=fetch_parallelism, **fetch_options)
        fetched = status.where("status = 'landed'").count()
        still = []
    else:
        still = [r["key"] for r in pending.orderBy("key").collect()]
        if still:
            log.warning("%d hourly files not landed: %s", len(still), still)
    # Landed JSON is parsed once; the jobs read columns of the archive.
    archive_raw(read_feed(spark, landing_uri, start, end), lake.archive, start, end)
    raw = read_archive(spark, lake.archive, start, end)
    clean = clean_job(raw, lake, start, end, require_every_day=True)
    gold_rows = aggregate_days(spark, lake, start, end)
    gold = read_days(spark, lake.gold, schemas.GOLD, start, end)
    if jdbc is not None:
        report = check_new_rows(gold, day_range(start, end))
        report.deleted = jdbc_replace_days(spark, publishable(gold), jdbc, start, end)
        load = report
    else:
        if served_snapshot is not None:
            import_served_snapshot(served_snapshot, lake)
        load = load_replace_job(gold, lake, start, end)
    return PipelineReport(pending_hours=still, clean=clean, gold_rows=gold_rows, load=load,
                          fetched=fetched)


__all__ = ["run_pipeline", "PipelineReport", "MissingDaysError"]
