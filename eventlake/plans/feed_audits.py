"""Feed-quality audits and the served-versus-feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import audits, payload_fields
from eventlake.operators.clean import flatten_events as flatten
from eventlake.sources import tables
from eventlake.plans import sql_fragments as q


def flatten_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row typed into the event columns, dropping nothing."""
    return flatten(tables.archive_events(spark, tables_dir))


def late_event_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed events filed under a different day, by file date and event date."""
    return audits.late_event_matrix(tables.archive_events(spark, tables_dir))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids on more than one raw row, and whether those rows are identical."""
    return audits.duplicate_event_ids(tables.archive_events(spark, tables_dir))


def unknown_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted event types the dimension lacks."""
    return audits.unknown_event_types(
        tables.archive_events(spark, tables_dir), tables.event_kinds(spark, tables_dir)
    )


def bot_flag_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login: the bot rule's verdict, events and distinct actor ids."""
    return audits.bot_flag_audit(tables.archive_events(spark, tables_dir))


def feed_hour_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and accepted rows per landed hourly file."""
    return audits.feed_hour_volume(
        tables.archive_events(spark, tables_dir), tables.bronze_objects(spark, tables_dir)
    )


def payload_field_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field inside event payloads with its kinds of value and first and last delivery day."""
    return payload_fields.payload_fields(tables.archive_events(spark, tables_dir))


def fact_gold_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served hour keys whose counts differ from counts rebuilt from the feed."""
    rebuilt = audits.rebuilt_counts(tables.archive_events(spark, tables_dir))
    return audits.fact_gold_reconcile(tables.fact_event_counts(spark, tables_dir), rebuilt)


# Reference SQL (DuckDB) for the audits.
FLATTEN_EVENTS_SQL = f"""WITH parsed AS (SELECT *, {q.EVENT_TIME} AS event_ts FROM archive_events)
SELECT CASE WHEN corrupt_record IS NULL THEN id END AS id,
       CASE WHEN corrupt_record IS NULL THEN event_ts END AS created_at,
       CASE WHEN corrupt_record IS NULL THEN type END AS event_type,
       CASE WHEN corrupt_record IS NULL THEN actor.login END AS actor_login,
       CASE WHEN corrupt_record IS NULL THEN actor.id END AS actor_id,
       CASE WHEN corrupt_record IS NULL THEN repo.name END AS repo_name,
       corrupt_record IS NULL AND {q.is_bot('actor.login')} AS is_bot,
       CASE WHEN corrupt_record IS NULL THEN CAST(event_ts AS DATE) END AS date
FROM parsed"""

LATE_EVENT_MATRIX_SQL = f"""WITH parsed AS (
  SELECT {q.FILE_DATE} AS file_date, {q.FILE_HOUR} AS file_hour, {q.EVENT_TIME} AS ts
  FROM archive_events WHERE corrupt_record IS NULL
)
SELECT file_date, CAST(ts AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(max((epoch(CAST(file_date AS TIMESTAMP) + to_hours(file_hour))
                 - epoch(date_trunc('hour', ts))) / 3600) AS BIGINT) AS max_lag_hours
FROM parsed
WHERE ts IS NOT NULL AND file_date IS NOT NULL AND CAST(ts AS DATE) <> file_date
GROUP BY ALL"""

DUPLICATE_EVENT_IDS_SQL = """SELECT id, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
       count(DISTINCT struct_pack(corrupt_record, id, type, created_at, actor, repo, org, public,
                                  payload)) = 1 AS identical
FROM archive_events
WHERE corrupt_record IS NULL AND id IS NOT NULL
GROUP BY id HAVING count(*) > 1"""

UNKNOWN_EVENT_TYPES_SQL = f"""WITH {q.CLASSIFIED}, {q.ACCEPTED}
SELECT event_type, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE is_bot) AS BIGINT) AS n_bot_events
FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM event_kinds k WHERE k.event_type = a.event_type)
GROUP BY event_type"""

BOT_FLAG_AUDIT_SQL = f"""SELECT actor.login AS login, {q.is_bot('actor.login')} AS is_bot,
       CAST(count(*) AS BIGINT) AS n_events, CAST(count(DISTINCT actor.id) AS BIGINT) AS n_actor_ids
FROM archive_events
WHERE corrupt_record IS NULL AND actor.login IS NOT NULL
GROUP BY ALL"""

FEED_HOUR_VOLUME_SQL = f"""WITH {q.CLASSIFIED}, {q.listing_parse()},
per_file AS (
  SELECT source_file, count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NULL) AS accepted_rows
  FROM classified GROUP BY source_file
)
SELECT o.object_key, o.size_bytes, CAST(coalesce(p.raw_rows, 0) AS BIGINT) AS raw_rows,
       CAST(coalesce(p.accepted_rows, 0) AS BIGINT) AS accepted_rows
FROM parsed_objects o LEFT JOIN per_file p ON p.source_file = o.object_key
WHERE o.is_feed_key"""

FACT_GOLD_RECONCILE_SQL = f"""WITH {q.FACT}, {q.CLASSIFIED}, {q.ACCEPTED}, {q.HOURLY},
rebuilt AS (SELECT * FROM hourly WHERE event_type IS NOT NULL),
served AS (
  SELECT hour_ts, event_type, is_bot, date, CAST(sum(event_count) AS BIGINT) AS fact_count
  FROM fact GROUP BY ALL
),
common AS (SELECT DISTINCT date FROM fact INTERSECT SELECT DISTINCT date FROM rebuilt),
s AS (SELECT * FROM served WHERE date IN (SELECT date FROM common)),
r AS (SELECT * FROM rebuilt WHERE date IN (SELECT date FROM common))
SELECT coalesce(s.hour_ts, r.hour_ts) AS hour_ts, coalesce(s.event_type, r.event_type) AS event_type,
       coalesce(s.is_bot, r.is_bot) AS is_bot, s.fact_count, r.event_count AS rebuilt_count
FROM s FULL OUTER JOIN r
  ON s.hour_ts = r.hour_ts AND s.event_type = r.event_type AND s.is_bot = r.is_bot
WHERE s.fact_count IS DISTINCT FROM r.event_count"""
