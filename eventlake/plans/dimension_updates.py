"""Maintaining the event-type dimension from proposed rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import checks, dimension
from eventlake.sources import tables
from eventlake.sources.dimension import read_dimension
from eventlake.sources.lake import next_version

log = logging.getLogger(__name__)


def dimension_insert_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension with every proposed new key added; existing rows unchanged.

    Proposals refused for a null key or category are reported in the log.
    """
    updates = tables.event_kind_updates(spark, tables_dir)
    refused = sorted(r["update_id"] for r in dimension.refused_proposals(updates).select("update_id").collect())
    if refused:
        log.warning("refused %d dimension proposals with a null key or category: %s", len(refused), refused)
    return dimension.dim_insert_missing(tables.event_kinds(spark, tables_dir), updates)


def apply_dimension_updates(spark: SparkSession, dim_path: str, updates: DataFrame) -> int:
    """Add the new keys of ``updates`` to the dimension stored at ``dim_path``; returns its rows.

    Existing rows win, so applying the same proposals again changes nothing.
    A dimension that is not stored yet starts from the seed rows.  The merged
    table is a new version beside the old one, which stays in force until the
    new one is complete; read it with ``read_dimension``.  The dimension has one
    row per event type, so it is written as a single file.
    """
    merged = dimension.dim_insert_missing(read_dimension(spark, dim_path), updates)
    merged.coalesce(1).write.parquet(next_version(spark, dim_path))
    return read_dimension(spark, dim_path).count()


def refused_proposals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proposals refused for a null key or a null category."""
    return dimension.refused_proposals(tables.event_kind_updates(spark, tables_dir))


def dimension_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null keys, null categories and repeated keys among the proposals."""
    return checks.dimension_constraint_check(tables.event_kind_updates(spark, tables_dir))


# Reference SQL (DuckDB) for the dimension maintenance.
DIMENSION_INSERT_MISSING_SQL = """WITH candidates AS (
  SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY proposed_at, update_id) AS rn
  FROM event_kind_updates u
  WHERE event_type IS NOT NULL AND category IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM event_kinds k WHERE k.event_type = u.event_type)
)
SELECT event_type, category, label FROM event_kinds
UNION ALL
SELECT event_type, category, label FROM candidates WHERE rn = 1"""

DIMENSION_CONSTRAINT_CHECK_SQL = """
SELECT 'null_event_type' AS rule,
       CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS n_violations
FROM event_kind_updates
UNION ALL SELECT 'null_category', CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT)
FROM event_kind_updates
UNION ALL SELECT 'repeated_event_type', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM event_kind_updates WHERE event_type IS NOT NULL GROUP BY event_type) g"""

REFUSED_PROPOSALS_SQL = """SELECT update_id, event_type, category, label,
       timezone('UTC', proposed_at) AS proposed_at
FROM event_kind_updates
WHERE event_type IS NULL OR category IS NULL"""
