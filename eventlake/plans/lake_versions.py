"""Upkeep of the served table's stored versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.versions import deletable_versions
from eventlake.sources import tables

NOW = "2025-03-31T00:00:00Z"


def lake_version_cleanup(spark: SparkSession, tables_dir: str, now: str = NOW) -> DataFrame:
    """Stored versions of the served table that may be deleted at ``now``."""
    return deletable_versions(tables.read_table(spark, tables_dir, "served_versions"),
                              tables.read_table(spark, tables_dir, "version_holds"), now)


LAKE_VERSION_CLEANUP_SQL = f"""SELECT version_id, timezone('UTC', committed_at) AS committed_at, size_bytes FROM served_versions v
WHERE version_id IS DISTINCT FROM (SELECT version_id FROM served_versions WHERE committed_at IS NOT NULL
                                   ORDER BY committed_at DESC, version_id DESC LIMIT 1)
  AND NOT EXISTS (SELECT 1 FROM version_holds h WHERE h.version_id = v.version_id
                  AND (held_until IS NULL OR held_until > TIMESTAMPTZ '{NOW}'))"""
