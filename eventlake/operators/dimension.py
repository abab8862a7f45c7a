"""The event-type dimension: attaching it to counts and adding proposed types.

The dimension has one row per event type (a handful of rows), so Spark's
size-checked broadcast applies to every join with it: the planner broadcasts it
only while its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a shuffle join otherwise.  Keys match as exact text,
case-sensitive and untrimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_event_type(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows with their type's ``category`` and ``label``; unknown types drop out."""
    return fact.join(dim.select("event_type", "category", "label"), "event_type", "inner").select(
        *fact.columns, "category", "label"
    )


def unknown_types(rows: DataFrame, dim: DataFrame, type_col: str = "event_type") -> DataFrame:
    """Rows whose type is not a dimension key (null types included)."""
    keys = dim.select(F.col("event_type").alias("_dim_key")).where(F.col("_dim_key").isNotNull())
    return rows.join(keys, F.col(type_col) == F.col("_dim_key"), "left_anti")


def refused_proposals(updates: DataFrame) -> DataFrame:
    """Proposals that cannot enter the dimension: a null key or a null category."""
    return updates.where(F.col("event_type").isNull() | F.col("category").isNull())


def dim_insert_missing(dim: DataFrame, updates: DataFrame) -> DataFrame:
    """The dimension plus one row per proposed new key; existing rows are kept as they are.

    Among several proposals for the same new key the earliest ``proposed_at``
    wins, then the smallest ``update_id``.  The choice is a ``min`` over a
    struct, so it aggregates partially and needs no window or sort.
    """
    valid = updates.where(F.col("event_type").isNotNull() & F.col("category").isNotNull())
    new = valid.join(dim.select("event_type"), "event_type", "left_anti")
    chosen = new.groupBy("event_type").agg(
        F.min(F.struct("proposed_at", "update_id", "category", "label")).alias("_winner")
    )
    return dim.select("event_type", "category", "label").unionByName(
        chosen.select("event_type", "_winner.category", "_winner.label")
    )
