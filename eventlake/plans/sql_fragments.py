"""DuckDB SQL building blocks that state the pipeline's rules independently of Spark.

The reference SQL beside each query (``*_SQL`` constants) is built from these
fragments and runs in DuckDB over the same tables, registered as views under
their table names.  Tests compare every query with its reference SQL.
Timestamps come out as naive UTC ``TIMESTAMP`` values.
"""

# Instant of ``created_at`` as a naive UTC timestamp, or NULL when the text is
# not YYYY-MM-DD, 'T' or one space, hh:mm:ss, optional fraction, then Z, +hh:mm,
# -hh:mm or nothing (UTC).  Impossible dates give NULL through try_cast.
EVENT_TIME = r"""(CASE WHEN regexp_full_match(created_at,
      '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
  THEN try_cast(substr(created_at, 1, 10) || ' '
                || regexp_extract(created_at, '^.{11}(\d{2}:\d{2}:\d{2}(\.\d+)?)', 1) AS TIMESTAMP)
       - to_minutes(CAST(CASE WHEN regexp_matches(created_at, '[+-]\d{2}:\d{2}$')
             THEN (CASE WHEN substr(created_at, -6, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(created_at, -5, 2) AS INTEGER) * 60
                     + CAST(substr(created_at, -2, 2) AS INTEGER))
             ELSE 0 END AS BIGINT))
  END)"""

# Date at the start of a file name.
FILE_DATE = r"try_cast(regexp_extract(source_file, '^(\d{4}-\d{2}-\d{2})', 1) AS DATE)"

# Hour after the date in a file name.
FILE_HOUR = r"try_cast(regexp_extract(source_file, '^\d{4}-\d{2}-\d{2}-(\d+)', 1) AS INTEGER)"

# The literal bot rule on a login expression.
def is_bot(login: str) -> str:
    return f"coalesce(ends_with({login}, '[bot]'), false)"


FEED_KEY = r"\d{4}-\d{2}-\d{2}-(0|[1-9]|1\d|2[0-3])\.json\.gz"

# Every raw row with its parsed time, file date and refusal reason (NULL = accepted).
CLASSIFIED = f"""classified AS (
  SELECT *,
    CASE WHEN corrupt_record IS NOT NULL THEN 'corrupt_json'
         WHEN event_ts IS NULL THEN 'bad_timestamp'
         WHEN CAST(event_ts AS DATE) IS DISTINCT FROM file_date THEN 'wrong_day' END AS reason
  FROM (SELECT *, {EVENT_TIME} AS event_ts, {FILE_DATE} AS file_date FROM archive_events) r
)"""

# The feed as it now stands: files delivered again replace their first delivery.
CURRENT_FEED = """current_feed AS (
  SELECT * FROM archive_events WHERE source_file NOT IN (SELECT source_file FROM redelivered_lines)
  UNION ALL BY NAME SELECT * FROM redelivered_lines)"""

# Accepted rows as typed events.
ACCEPTED = f"""accepted AS (
  SELECT id, event_ts AS created_at, type AS event_type, actor.login AS actor_login,
         actor.id AS actor_id, repo.name AS repo_name, {is_bot('actor.login')} AS is_bot,
         CAST(event_ts AS DATE) AS date, file_date
  FROM classified WHERE reason IS NULL
)"""

def hourly_of(source: str) -> str:
    """CTE ``hourly``: counts of a typed-event CTE per UTC hour, type and bot flag
    (null types are their own group)."""
    return f"""hourly AS (
  SELECT date_trunc('hour', created_at) AS hour_ts, event_type, is_bot,
         CAST(count(*) AS BIGINT) AS event_count,
         CAST(date_trunc('hour', created_at) AS DATE) AS date
  FROM {source} GROUP BY ALL
)"""


HOURLY = hourly_of("accepted")

# Served table with hour_ts as naive UTC.
FACT = """fact AS (
  SELECT timezone('UTC', hour_ts) AS hour_ts, event_type, is_bot, event_count, date
  FROM fact_event_counts
)"""


def in_file_range(start, end) -> str:
    """Predicate on ``file_date`` for an inclusive range of dates."""
    return f"file_date BETWEEN DATE '{start}' AND DATE '{end}'"


def ranged_accepted(start, end) -> str:
    """CTE ``ranged``: accepted rows of the files dated ``start`` to ``end``."""
    return f"ranged AS (SELECT * FROM accepted WHERE {in_file_range(start, end)})"


def listing_parse() -> str:
    """CTE ``parsed_objects``: landing objects with feed-key verdict, date and hour."""
    return rf"""parsed_objects AS (
  SELECT object_key, size_bytes,
         coalesce(regexp_full_match(object_key, '{FEED_KEY}')
                  AND try_cast(substr(object_key, 1, 10) AS DATE) IS NOT NULL, false) AS is_feed_key,
         try_cast(substr(object_key, 1, 10) AS DATE) AS d,
         try_cast(regexp_extract(object_key, '^\d{{4}}-\d{{2}}-\d{{2}}-(\d+)', 1) AS INTEGER) AS h
  FROM bronze_objects
)"""


def days_between(start, end) -> str:
    """CTE ``days``: every date from ``start`` to ``end`` inclusive."""
    return f"""days AS (
  SELECT CAST(unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS DATE) AS date
)"""


def daily_totals(source: str) -> str:
    """CTE ``daily``: non-bot events of known types per category and date from a fact-shaped CTE."""
    return f"""daily AS (
  SELECT k.category, f.date, CAST(sum(f.event_count) AS BIGINT) AS daily_events
  FROM {source} f JOIN event_kinds k ON f.event_type = k.event_type
  WHERE f.is_bot = false
  GROUP BY k.category, f.date
)"""


WEEKPART_FROM_DAILY = """SELECT category,
       CASE WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'weekday' END AS part_of_week,
       CAST(round(avg(daily_events)) AS BIGINT) AS avg_events_per_day
FROM daily GROUP BY ALL"""

WEEKEND_CHANGE_FROM_DAILY = f"""avgs AS ({WEEKPART_FROM_DAILY}),
wide AS (
  SELECT category,
         max(avg_events_per_day) FILTER (WHERE part_of_week = 'weekday') AS weekday_avg,
         max(avg_events_per_day) FILTER (WHERE part_of_week = 'weekend') AS weekend_avg
  FROM avgs GROUP BY category
),
pct AS (
  SELECT *, CASE WHEN weekday_avg IS NULL OR weekend_avg IS NULL OR weekday_avg = 0 THEN NULL
                 ELSE CAST(round_even(100.0 * (weekend_avg - weekday_avg) / weekday_avg, 0) AS BIGINT)
            END AS pct_change
  FROM wide
)
SELECT category, weekday_avg, weekend_avg, pct_change,
       format('{{:,}}', weekend_avg) || '/day' AS value_text,
       CAST(pct_change AS VARCHAR) || '%' AS delta_text
FROM pct"""

DOW_FROM_DAILY = """SELECT strftime(date, '%a') AS dow, CAST(isodow(date) - 1 AS INTEGER) AS dow_order,
       category, CAST(round(avg(daily_events)) AS BIGINT) AS avg_events
FROM daily GROUP BY ALL ORDER BY dow_order, category"""


def label_totals(source: str) -> str:
    return f"""SELECT k.label, CAST(sum(f.event_count) AS BIGINT) AS events
FROM {source} f JOIN event_kinds k ON f.event_type = k.event_type
WHERE f.is_bot = false
GROUP BY k.label ORDER BY events DESC"""


def coverage(source: str) -> str:
    return f"""SELECT min(date) AS d0, max(date) AS d1,
       CAST(count(DISTINCT date) AS BIGINT) AS n_days,
       CAST(count(DISTINCT date) FILTER (WHERE isodow(date) >= 6) AS BIGINT) AS n_weekend
FROM {source}"""
