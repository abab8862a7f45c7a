"""The pipeline's tables stored as one Parquet dataset each under a folder.

``archive_events`` holds the raw feed rows as ``read_feed`` produces them,
``fact_event_counts`` the served hourly counts, ``event_kinds`` the event-type
dimension, ``event_kind_updates`` proposed dimension rows and
``bronze_objects`` a listing of the landing area.

The served counts and the dimension can also be read from a pipeline's lake: a
folder with a ``served`` table is taken for one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake import schemas
from eventlake.session import configure
from eventlake.sources.dimension import read_dimension
from eventlake.sources.lake import path_exists, read_days

SCHEMAS = {
    "archive_events": schemas.RAW,
    "fact_event_counts": schemas.FACT,
    "event_kinds": schemas.DIM,
    "event_kind_updates": schemas.DIM_UPDATE,
    "bronze_objects": schemas.LANDING_OBJECT,
    "redelivered_lines": schemas.RAW,
    "served_versions": schemas.TABLE_VERSION,
    "version_holds": schemas.VERSION_HOLD,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (columns it lacks read as null)."""
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_lake(spark: SparkSession, tables_dir: str) -> bool:
    return path_exists(spark, f"{tables_dir.rstrip('/')}/served")


def archive_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "archive_events")


def fact_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    if _is_lake(spark, tables_dir):
        return read_days(spark, f"{tables_dir.rstrip('/')}/served", schemas.FACT)
    return read_table(spark, tables_dir, "fact_event_counts")


def event_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    if _is_lake(spark, tables_dir):
        return read_dimension(spark, f"{tables_dir.rstrip('/')}/event_kinds")
    return read_table(spark, tables_dir, "event_kinds")


def event_kind_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_kind_updates")


def bronze_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_objects")


def categories(spark: SparkSession, tables_dir: str) -> list[str]:
    """The dimension's categories, which tell a pivot its columns before it runs."""
    return sorted(r["category"] for r in event_kinds(spark, tables_dir).select("category").distinct().collect())


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "redelivered_lines")


def with_redelivered(first: DataFrame, again: DataFrame) -> DataFrame:
    """Raw rows in which files delivered ``again`` take the place of their first delivery."""
    kept = first.join(again.select("source_file").distinct(), "source_file", "left_anti")
    return kept.select(*again.columns).unionByName(again)


def current_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as it now stands."""
    return with_redelivered(archive_events(spark, tables_dir), redelivered_lines(spark, tables_dir))
