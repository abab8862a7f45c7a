"""Feed-quality audits over raw rows: late lines, repeated ids, unknown types,
bot-rule outcomes, per-file volumes, and served-versus-rebuilt differences.

Each audit aggregates on the map side before its shuffle; none collects a group's
rows in one place, so a hot account, repository or id costs no more than a
cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.bots import BOT_SUFFIX, is_bot
from eventlake.functions.feed_keys import file_date, file_hour, parse_feed_key
from eventlake.functions.timestamps import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    parse_event_time,
    utc_date,
)
from eventlake.operators.clean import accepted_events, is_accepted, line_digest
from eventlake.operators.dimension import unknown_types
from eventlake.operators.hourly import hourly_counts, publishable


def _parsed(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("corrupt_record").isNull())


def late_event_matrix(raw: DataFrame) -> DataFrame:
    """Well-formed rows filed under another day, per (file date, event date).

    ``max_lag_hours`` is the largest gap, in whole hours, from the start of the
    event's UTC hour to the start of the file's hour; negative when the event
    is later than its file.
    """
    ts = parse_event_time("created_at")
    rows = _parsed(raw).select(
        file_date("source_file").alias("file_date"),
        file_hour("source_file").alias("file_hour"),
        F.unix_micros(ts).alias("event_us"),
        utc_date(ts).alias("event_date"),
    ).where(F.col("event_us").isNotNull() & F.col("file_date").isNotNull())
    file_start_us = (
        F.unix_date("file_date").cast("bigint") * F.lit(MICROS_PER_DAY)
        + F.col("file_hour").cast("bigint") * F.lit(MICROS_PER_HOUR)
    )
    event_hour_us = F.col("event_us") - F.pmod(F.col("event_us"), F.lit(MICROS_PER_HOUR))
    lag = ((file_start_us - event_hour_us) / F.lit(MICROS_PER_HOUR)).cast("bigint")
    return (
        rows.where(F.col("file_date") != F.col("event_date"))
        .groupBy("file_date", "event_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(lag).alias("max_lag_hours"))
    )


def duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Ids that occur on two or more parsed rows.

    ``identical`` says whether all rows of an id agree in every column but
    ``source_file``.  One scan reduces each row's content to a digest; the smallest
    and largest digest of an id aggregate partially, so even a very frequent id
    never gathers its rows in one place.
    """
    return (
        _parsed(raw).where(F.col("id").isNotNull())
        .select("id", "source_file", line_digest(raw).alias("digest"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            (F.min("digest") == F.max("digest")).alias("identical"),
        )
        .where("n_rows > 1")
    )


def accepted_type_counts(raw: DataFrame, bot_suffix: str = BOT_SUFFIX) -> DataFrame:
    """Accepted rows per raw type value: ``(event_type, n_events, n_bot_events)``."""
    return (
        raw.where(is_accepted(parse_event_time("created_at")))
        .groupBy(F.col("type").alias("event_type"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(is_bot(F.col("actor.login"), bot_suffix)).alias("n_bot_events"),
        )
    )


def unknown_event_types(raw: DataFrame, dim: DataFrame) -> DataFrame:
    """Accepted type values the dimension lacks (exact text; null is one row).

    Types are counted first, so the anti-join runs over one row per distinct type.
    """
    return unknown_types(accepted_type_counts(raw), dim)


def bot_flag_audit(raw: DataFrame, bot_suffix: str = BOT_SUFFIX) -> DataFrame:
    """Per distinct login: the bot rule's verdict, its events and distinct actor ids."""
    return (
        _parsed(raw)
        .where(F.col("actor.login").isNotNull())
        .groupBy(F.col("actor.login").alias("login"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct(F.col("actor.id")).alias("n_actor_ids"),
        )
        .select("login", is_bot("login", bot_suffix).alias("is_bot"), "n_events", "n_actor_ids")
    )


def feed_hour_volume(raw: DataFrame, objects: DataFrame) -> DataFrame:
    """Raw and accepted rows per landed hourly file; files with no rows give zeros."""
    accepted = is_accepted(parse_event_time("created_at"))
    per_file = raw.groupBy(F.col("source_file").alias("object_key")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.coalesce(accepted, F.lit(False))).alias("accepted_rows"),
    )
    feed_files = objects.where(parse_feed_key("object_key")["is_feed_key"]).select(
        "object_key", "size_bytes"
    )
    return feed_files.join(per_file, "object_key", "left").select(
        "object_key",
        "size_bytes",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce("accepted_rows", F.lit(0)).cast("bigint").alias("accepted_rows"),
    )


def fact_gold_reconcile(fact: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Hour keys whose served and rebuilt counts differ, on dates both cover.

    ``rebuilt`` is publishable hourly counts of the feed.  Served repeats add up;
    a key missing on one side shows a null there.  Both sides are joined once;
    a window per date (at most hours x types x 2 rows a day, whatever the feed's
    volume) then keeps the dates present on both sides, so the raw feed behind
    ``rebuilt`` is scanned once.
    """
    key = ["hour_ts", "event_type", "is_bot"]
    served = fact.groupBy(*key, "date").agg(F.sum("event_count").cast("bigint").alias("fact_count"))
    fresh = rebuilt.select(*key, "date", F.col("event_count").alias("rebuilt_count"))
    both = served.join(fresh, [*key, "date"], "full_outer")
    day = Window.partitionBy("date")
    covered = (
        F.max(F.col("fact_count").isNotNull()).over(day)
        & F.max(F.col("rebuilt_count").isNotNull()).over(day)
    )
    return (
        both.withColumn("_covered", covered)
        .where(F.col("_covered") & ~F.col("fact_count").eqNullSafe(F.col("rebuilt_count")))
        .select(*key, "fact_count", "rebuilt_count")
    )


def rebuilt_counts(raw: DataFrame) -> DataFrame:
    """Publishable hourly counts of every accepted raw row."""
    return publishable(hourly_counts(accepted_events(raw)))
