"""Reports over the served fact table and the event-type dimension.

These answer the dashboard's question (how does non-bot activity differ
between weekdays and weekends, for mechanical and human-social event types)
straight from the served hourly counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import checks, dimension, reports
from eventlake.sources import tables
from eventlake.plans import sql_fragments as q


def _fact_dim(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.fact_event_counts(spark, tables_dir), tables.event_kinds(spark, tables_dir)


def enrich_event_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served rows with category and label; rows of unknown types drop out."""
    fact, dim = _fact_dim(spark, tables_dir)
    return dimension.enrich_event_type(fact, dim)


def daily_category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-bot served events per category and date."""
    return reports.daily_category_totals(*_fact_dim(spark, tables_dir))


def weekpart_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline: average non-bot events per day, per category, weekdays against weekends."""
    return reports.weekpart_average(daily_category_totals(spark, tables_dir))


def weekend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: weekend average and its percent change from weekdays, with display text."""
    return reports.weekend_change(weekpart_average(spark, tables_dir))


def weekpart_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline as a table: parts of the week by categories."""
    return reports.weekpart_pivot(weekpart_average(spark, tables_dir), tables.categories(spark, tables_dir))


def day_of_week_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average non-bot events per day for each category and day of the week, Monday first."""
    return reports.day_of_week_profile(daily_category_totals(spark, tables_dir))


def day_of_week_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-of-week profile as a table: days present by categories."""
    return reports.day_of_week_pivot(day_of_week_profile(spark, tables_dir), tables.categories(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average non-bot events per category, part of the week and UTC hour of day."""
    return reports.hour_of_day_profile(*_fact_dim(spark, tables_dir))


def seasonal_variation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity by month, with the change from the month and the year before."""
    return reports.seasonal_variation(daily_category_totals(spark, tables_dir))


def label_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time non-bot served events per display label, largest first."""
    return reports.label_totals(*_fact_dim(spark, tables_dir))


def coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last served date, distinct days and distinct weekend days."""
    return reports.coverage_summary(tables.fact_event_counts(spark, tables_dir))


def fact_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null columns, repeated hour keys and unknown types in the served table."""
    return checks.fact_constraint_check(*_fact_dim(spark, tables_dir))


# Reference SQL (DuckDB) stating what each report returns; tests compare the
# reports with it.

ENRICH_EVENT_TYPE_SQL = f"""WITH {q.FACT}
SELECT f.hour_ts, f.event_type, f.is_bot, f.event_count, f.date, k.category, k.label
FROM fact f JOIN event_kinds k ON f.event_type = k.event_type"""

DAILY_CATEGORY_TOTALS_SQL = f"WITH {q.daily_totals('fact_event_counts')} SELECT * FROM daily"

WEEKPART_AVERAGE_SQL = f"WITH {q.daily_totals('fact_event_counts')} {q.WEEKPART_FROM_DAILY}"

WEEKEND_CHANGE_SQL = f"WITH {q.daily_totals('fact_event_counts')}, {q.WEEKEND_CHANGE_FROM_DAILY}"

DAY_OF_WEEK_PROFILE_SQL = f"WITH {q.daily_totals('fact_event_counts')} {q.DOW_FROM_DAILY}"

LABEL_TOTALS_SQL = q.label_totals("fact_event_counts")

COVERAGE_SUMMARY_SQL = q.coverage("fact_event_counts")

FACT_CONSTRAINT_CHECK_SQL = """
SELECT 'null_hour_ts' AS rule, CAST(count(*) FILTER (WHERE hour_ts IS NULL) AS BIGINT) AS n_violations
FROM fact_event_counts
UNION ALL SELECT 'null_event_type', CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) FROM fact_event_counts
UNION ALL SELECT 'null_is_bot', CAST(count(*) FILTER (WHERE is_bot IS NULL) AS BIGINT) FROM fact_event_counts
UNION ALL SELECT 'null_event_count', CAST(count(*) FILTER (WHERE event_count IS NULL) AS BIGINT) FROM fact_event_counts
UNION ALL SELECT 'null_date', CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM fact_event_counts
UNION ALL SELECT 'repeated_key', CAST(coalesce(sum(n - 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM fact_event_counts GROUP BY hour_ts, event_type, is_bot) g
UNION ALL SELECT 'unknown_event_type', CAST(count(*) AS BIGINT) FROM fact_event_counts f
  WHERE f.event_type IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM event_kinds k WHERE k.event_type = f.event_type)"""

WEEKPART_PIVOT_SQL = f"""WITH {q.daily_totals('fact_event_counts')}, avgs AS ({q.WEEKPART_FROM_DAILY})
PIVOT avgs ON category USING first(avg_events_per_day) GROUP BY part_of_week ORDER BY part_of_week"""

DAY_OF_WEEK_PIVOT_SQL = f"""WITH {q.daily_totals('fact_event_counts')}, profile AS ({q.DOW_FROM_DAILY})
PIVOT profile ON category USING first(avg_events) GROUP BY dow, dow_order ORDER BY dow_order"""

HOUR_OF_DAY_PROFILE_SQL = f"""WITH {q.FACT},
hourly AS (
  SELECT k.category, f.date, CAST(hour(f.hour_ts) AS INTEGER) AS hour, sum(f.event_count) AS events
  FROM fact f JOIN event_kinds k ON f.event_type = k.event_type
  WHERE f.is_bot = false
  GROUP BY ALL
)
SELECT category, CASE WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'weekday' END AS part_of_week,
       hour, CAST(round(avg(events)) AS BIGINT) AS avg_events
FROM hourly GROUP BY ALL ORDER BY category, part_of_week, hour"""

SEASONAL_VARIATION_SQL = f"""WITH {q.FACT}, {q.daily_totals('fact')},
months AS (SELECT category, CASE WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'weekday' END AS part_of_week,
                  CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS n_days,
                  CAST(round(avg(daily_events)) AS BIGINT) AS a
           FROM daily GROUP BY ALL)
SELECT n.category, n.part_of_week, n.month, n.n_days, n.a AS avg_events_per_day,
       CAST(round_even(100.0 * (n.a - m.a) / nullif(m.a, 0), 0) AS BIGINT) AS pct_month_before,
       CAST(round_even(100.0 * (n.a - y.a) / nullif(y.a, 0), 0) AS BIGINT) AS pct_year_before
FROM months n
LEFT JOIN months m ON m.category = n.category AND m.part_of_week = n.part_of_week AND m.month = n.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.category = n.category AND y.part_of_week = n.part_of_week AND y.month = n.month - INTERVAL 1 YEAR"""
