"""Repair of the served table: counts that were loaded more than once.

A load writes one row per hour, event type and bot flag.  Rows equal in every column
are one count loaded again, and each but one goes.  Rows of the same hour key that differ
in anything stay, since nothing tells which is right; they are reported.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.plans import sql_fragments as q
from eventlake.plans.batch import Lake, import_served_snapshot
from eventlake.session import configure, new_run_dir
from eventlake.sources import tables
from eventlake.sources.lake import publish, read_days

log = logging.getLogger(__name__)

HOUR_KEY = ["hour_ts", "event_type", "is_bot"]


@dataclass
class RepairReport:
    removed: dict[dt.date, int]
    differing_keys: int


def conflicting_counts(fact: DataFrame) -> DataFrame:
    """Hour keys with rows that differ in count or date, and how many different rows each has."""
    return (fact.distinct().groupBy(*HOUR_KEY).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1"))


def repair_served(spark: SparkSession, lake: Lake) -> RepairReport:
    """Keep one of each set of equal served rows; returns the rows removed per date.

    The repaired table is published in one step, so readers see no half repaired day
    and a stop changes nothing.  A table without repeats is left as it is.
    """
    configure(spark)
    served = read_days(spark, lake.served, schemas.FACT)
    repeats = served.groupBy(*served.columns).agg((F.count(F.lit(1)) - 1).alias("extra"))
    removed = {r["date"]: r["n"] for r in  # at most one row per date
               repeats.groupBy("date").agg(F.sum("extra").alias("n")).where("n > 0").collect()}
    if removed:
        publish(served.distinct(), lake.served)
    report = RepairReport(removed=removed, differing_keys=conflicting_counts(served).count())
    log.info("served table repaired: %s", report)
    return report


def repair_double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served table after its repair."""
    lake = Lake(new_run_dir(spark, "repair"))
    import_served_snapshot(tables.fact_event_counts(spark, tables_dir), lake)
    repair_served(spark, lake)
    return read_days(spark, lake.served, schemas.FACT)


REPAIR_DOUBLE_LOADS_SQL = f"WITH {q.FACT} SELECT DISTINCT hour_ts, event_type, is_bot, event_count, date FROM fact"
