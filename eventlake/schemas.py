"""Schemas of the datasets the pipeline reads and writes.

Raw feed rows keep the feed's nested layout; every other layer is flat.  The
raw schema is explicit so that no job pays for a schema-inference pass over the
feed and so that a field missing from a day's files reads as null instead of
failing analysis.
"""

from pyspark.sql import types as T

ACTOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("login", T.StringType()),
        T.StructField("display_login", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("avatar_url", T.StringType()),
    ]
)

REPO = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

ORG = T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())])

# Fields of one feed line, as the JSON reader parses them.  ``payload`` is kept
# as JSON text: its shape depends on the event type and no job looks inside it.
FEED_LINE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("actor", ACTOR),
        T.StructField("repo", REPO),
        T.StructField("org", ORG),
        T.StructField("public", T.BooleanType()),
        T.StructField("payload", T.StringType()),
    ]
)

# One row per line of a landed hourly file: the file it came from, the raw text
# when the line is not valid JSON, then the parsed fields.
RAW = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("corrupt_record", T.StringType()),
        *FEED_LINE.fields,
    ]
)

# Cleaned events (silver), partitioned by ``date``.
SILVER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("is_bot", T.BooleanType(), False),
        T.StructField("date", T.DateType()),
    ]
)

# Events brought back from another day's file: their columns, and the digest of their line.
REPLAYED = T.StructType([*SILVER.fields[:-1], T.StructField("line", T.BinaryType()), SILVER["date"]])

# Raw rows the clean step refuses, with the first reason that applies.
REJECT = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("file_date", T.DateType()),
    ]
)

# Hourly counts (gold) and the served fact table share this layout.
GOLD = T.StructType(
    [
        T.StructField("hour_ts", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("is_bot", T.BooleanType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)
FACT = GOLD

# Event-type dimension.
DIM = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

# Proposed dimension rows.
DIM_UPDATE = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("proposed_at", T.TimestampType()),
    ]
)

# Listing of the landing area: one row per stored object.
LANDING_OBJECT = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

# Stored versions of the served table; without ``committed_at`` the write hasn't ended.
TABLE_VERSION = T.StructType(
    [
        T.StructField("version_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

# Holds on versions; without ``held_until`` they last until released.
VERSION_HOLD = T.StructType(
    [
        T.StructField("hold_id", T.LongType()),
        T.StructField("version_id", T.LongType()),
        T.StructField("holder", T.StringType()),
        T.StructField("held_until", T.TimestampType()),
    ]
)

# Ids and names of accounts whose erasure has begun but not ended, one of the two in each row.
ERASURE = T.StructType(
    [
        T.StructField("actor_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

# Expected hourly files.
MANIFEST = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("key", T.StringType()),
    ]
)
