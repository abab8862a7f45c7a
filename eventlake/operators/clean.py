"""Turning raw feed rows into typed events, and deciding which rows to accept.

A raw row is accepted when it parsed as JSON, its ``created_at`` is a valid
event time, and the UTC date of that instant is the date in the name of the
file it came from.  The last rule keeps a stray line of another day from
rewriting that day's partition when days are processed one at a time, and it
makes a multi-day run equal to the union of its single-day runs.

Refused rows get the first reason that applies: ``corrupt_json``,
``bad_timestamp`` or ``wrong_day``.  Accepted and refused rows always add up
to the input; nothing is dropped or deduplicated (repeated lines are counted
every time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.bots import BOT_SUFFIX, ERASED_BOT, is_bot
from eventlake.functions.feed_keys import file_date
from eventlake.functions.timestamps import parse_event_time, utc_date

CORRUPT_JSON = "corrupt_json"
BAD_TIMESTAMP = "bad_timestamp"
WRONG_DAY = "wrong_day"
REASONS = (CORRUPT_JSON, BAD_TIMESTAMP, WRONG_DAY)

SILVER_COLUMNS = ["id", "created_at", "event_type", "actor_login", "actor_id", "repo_name",
                  "is_bot", "date"]


def _silver_select(event_time: Column, bot_suffix: str) -> list[Column]:
    return [
        F.col("id"),
        event_time.alias("created_at"),
        F.col("type").alias("event_type"),
        F.nullif(F.col("actor.login"), F.lit(ERASED_BOT)).alias("actor_login"),
        F.col("actor.id").alias("actor_id"),
        F.col("repo.name").alias("repo_name"),
        is_bot(F.col("actor.login"), bot_suffix).alias("is_bot"),
        utc_date(event_time).alias("date"),
    ]


def flatten_events(raw: DataFrame, bot_suffix: str = BOT_SUFFIX) -> DataFrame:
    """Every raw row as one typed event row, dropping and deduplicating nothing.

    Unparseable times give a null ``created_at`` and ``date``; corrupt lines give
    nulls everywhere except ``is_bot``, which is false.
    """
    ok = F.col("corrupt_record").isNull()
    cols = _silver_select(parse_event_time("created_at"), bot_suffix)
    guarded = [
        (F.when(ok, c) if name != "is_bot" else (ok & c)).alias(name)
        for c, name in zip(cols, SILVER_COLUMNS)
    ]
    return raw.select(*guarded)


def refusal_reason(event_time: Column, source_file: Column | str = "source_file") -> Column:
    """The first reason a raw row is refused, or null when it is accepted."""
    fdate = file_date(source_file)
    return (
        F.when(F.col("corrupt_record").isNotNull(), F.lit(CORRUPT_JSON))
        .when(event_time.isNull(), F.lit(BAD_TIMESTAMP))
        .when(~utc_date(event_time).eqNullSafe(fdate), F.lit(WRONG_DAY))
    )


def is_accepted(event_time: Column, source_file: Column | str = "source_file") -> Column:
    """Accepted rows: parsed JSON, and the UTC date of a valid time equals the file's date.

    Equivalent to ``refusal_reason(...).isNull()`` inside a filter (a null on
    either side of the date comparison does not pass), but evaluates the time once.
    """
    return F.col("corrupt_record").isNull() & (utc_date(event_time) == file_date(source_file))


def in_file_days(raw: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Raw rows whose file name starts with a date from ``start`` to ``end`` inclusive.

    The string bounds on ``source_file`` reach the Parquet reader as pushed
    filters; the exact date test follows.
    """
    start_d, end_d = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    upper = (end_d + dt.timedelta(days=1)).isoformat()
    fdate = file_date("source_file")
    return raw.where(
        (F.col("source_file") >= F.lit(start_d.isoformat()))
        & (F.col("source_file") < F.lit(upper))
        & fdate.between(F.lit(start_d), F.lit(end_d))
    )


def in_file_dates(raw: DataFrame, days: list[dt.date]) -> DataFrame:
    """Raw rows of the files dated one of ``days``."""
    if not days:
        return raw.where(F.lit(False))
    return in_file_days(raw, min(days), max(days)).where(file_date("source_file").isin(days))


def accepted_by_day(raw: DataFrame) -> DataFrame:
    """Number of ``accepted`` and ``refused`` raw rows per date of their file."""
    ok = F.coalesce(is_accepted(parse_event_time("created_at")), F.lit(False))
    return raw.groupBy(file_date("source_file").alias("file_date")).agg(
        F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("refused"))


def line_digest(raw: DataFrame) -> Column:
    """256 bits that stand for a line's content: every column but the file it came in, nulls included."""
    content = F.struct(*[c for c in raw.columns if c != "source_file"])
    return F.unhex(F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256))


def accepted_events(raw: DataFrame, bot_suffix: str = BOT_SUFFIX) -> DataFrame:
    """Typed events of every accepted raw row (the silver layer)."""
    event_time = parse_event_time("created_at")
    return raw.where(is_accepted(event_time)).select(*_silver_select(event_time, bot_suffix))


def misfiled_events(raw: DataFrame) -> DataFrame:
    """Typed events of well-formed lines in another day's file, with ``source_file`` and the digest of the ``line``."""
    event_time = parse_event_time("created_at")
    misfiled = F.coalesce(refusal_reason(event_time) == WRONG_DAY, F.lit(False))
    return raw.where(misfiled).select(*_silver_select(event_time, BOT_SUFFIX), "source_file", line_digest(raw).alias("line"))


def refused_rows(raw: DataFrame, *extra: Column) -> DataFrame:
    """Every refused raw row with its reason and file date, and ``extra`` columns of it."""
    event_time = parse_event_time("created_at")
    reason = refusal_reason(event_time)
    parsed = F.col("corrupt_record").isNull()
    refused = ~F.coalesce(is_accepted(event_time), F.lit(False))
    return raw.where(refused).select(
        "source_file",
        F.when(parsed, F.col("id")).alias("id"),
        F.when(parsed, F.col("created_at")).alias("created_at"),
        reason.alias("reason"),
        file_date("source_file").alias("file_date"),
        *extra,
    )


def clean_events_days(raw: DataFrame, start: dt.date | str, end: dt.date | str,
                      bot_suffix: str = BOT_SUFFIX) -> DataFrame:
    """Accepted events of the files dated ``start`` to ``end``."""
    return accepted_events(in_file_days(raw, start, end), bot_suffix)


def reject_rows(raw: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Refused rows of the files dated ``start`` to ``end``, with their reason."""
    return refused_rows(in_file_days(raw, start, end)).select(
        "source_file", "id", "created_at", "reason"
    )


def reject_counts(raw: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Refused rows per file date and reason (only combinations that occur)."""
    return (
        refused_rows(in_file_days(raw, start, end))
        .groupBy("file_date", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
