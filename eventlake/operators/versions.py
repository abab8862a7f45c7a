"""Which stored versions of a table nobody needs any more."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deletable_versions(versions: DataFrame, holds: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Versions that are neither current nor in use at ``now`` (an instant; text needs a zone).

    The current version was committed last, ties going to the greatest id; a version
    that never was committed can't be current.  A version is in use while a hold on it
    has no end or ends later than ``now``; writers hold what they write, so an uncommitted
    version without a hold is a leftover.
    """
    published = versions.where("committed_at is not null")
    current = published.agg(F.max(F.struct("committed_at", "version_id"))["version_id"]).first()[0]
    open_holds = holds.where(F.col("held_until").isNull() | (F.col("held_until") > F.lit(now).cast("timestamp")))
    in_use = open_holds.select("version_id").distinct()  # so a version with very many holds costs no more
    return (versions.where(~F.col("version_id").eqNullSafe(F.lit(current))).join(in_use, "version_id", "left_anti")
            .select("version_id", "committed_at", "size_bytes"))
