"""Reports on accounts and repositories, from the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import people, weekend_driven
from eventlake.operators.clean import accepted_events
from eventlake.plans import sql_fragments as q
from eventlake.session import new_run_dir
from eventlake.sources import tables


def trending_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's ten repositories that drew stars from the most people."""
    return people.trending_repositories(accepted_events(tables.archive_events(spark, tables_dir)))


def weekend_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether weekend activity comes from the people of the weekdays or from others."""
    return people.weekend_contributors(accepted_events(tables.archive_events(spark, tables_dir)),
                                       tables.event_kinds(spark, tables_dir))


def undeclared_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that look like automation without declaring it, and what they add to the human figures."""
    return people.undeclared_bots(accepted_events(tables.archive_events(spark, tables_dir)),
                                  tables.event_kinds(spark, tables_dir))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def weekend_driven_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which repositories are busier on weekends than chance explains, and which are not.

    Probabilities have twelve significant digits; further ones depend on the order of the sum.
    """
    counts = _stored(weekend_driven.weekend_counts(accepted_events(tables.archive_events(spark, tables_dir))), "weekend-counts")
    found = weekend_driven.weekend_driven(_stored(weekend_driven.weekend_tests(counts), "weekend-tests"))
    return found.withColumn("p_value", F.format_string("%.11e", "p_value").cast("double"))


TRENDING_REPOSITORIES_SQL = f"""WITH {q.CLASSIFIED}, {q.ACCEPTED},
stars AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week, repo_name, CAST(count(DISTINCT actor_id) AS BIGINT) AS n_people
          FROM accepted WHERE event_type = 'WatchEvent' AND NOT is_bot AND actor_id IS NOT NULL AND repo_name IS NOT NULL
          GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY week ORDER BY n_people DESC) AS place FROM stars)
SELECT r.week, r.repo_name, r.place, r.n_people, coalesce(b.n_people, 0) AS n_people_before
FROM ranked r LEFT JOIN stars b ON b.repo_name = r.repo_name AND b.week = r.week - 7
WHERE r.place <= 10"""

WEEKEND_CONTRIBUTORS_SQL = f"""WITH {q.CLASSIFIED}, {q.ACCEPTED},
accounts AS (SELECT category, actor_id, count(*) AS n, count(*) FILTER (WHERE isodow(date) >= 6) AS w
             FROM accepted JOIN event_kinds USING (event_type) WHERE NOT is_bot AND actor_id IS NOT NULL GROUP BY ALL)
SELECT category, CASE WHEN w = 0 THEN 'weekday_only' WHEN w = n THEN 'weekend_only' ELSE 'both' END AS active_on,
       count(*) AS n_accounts, CAST(sum(n) AS BIGINT) AS n_events, CAST(sum(w) AS BIGINT) AS n_weekend_events
FROM accounts GROUP BY ALL"""

WEEKEND_DRIVEN_REPOSITORIES_SQL = f"""WITH {q.CLASSIFIED}, {q.ACCEPTED},
repos AS (SELECT repo_name, count(*) AS n_events, count(*) FILTER (WHERE isodow(date) >= 6) AS n_weekend_events
          FROM accepted WHERE NOT is_bot AND repo_name IS NOT NULL GROUP BY ALL),
whole AS (SELECT sum(n_weekend_events) / sum(n_events) AS share FROM repos),
tests AS (SELECT repos.*, CASE WHEN n_weekend_events = 0 OR share = 1 THEN 1.0 ELSE list_sum(list_transform(
            range(n_weekend_events, n_events + 1), lambda i: exp(lgamma(n_events + 1) - lgamma(i + 1) - lgamma(n_events - i + 1)
            + i * ln(share) + (n_events - i) * ln(1 - share)))) END AS p_value FROM repos, whole),
ranked AS (SELECT *, count(*) OVER (ORDER BY p_value) AS within, count(*) OVER () AS n FROM tests)
SELECT repo_name, n_events, n_weekend_events, CAST(printf('%.11e', ranked.p_value) AS DOUBLE) AS p_value,
       ranked.p_value <= coalesce((SELECT max(p_value) FROM ranked WHERE p_value <= 0.05 * within / n), -1) AS is_weekend_driven
FROM ranked"""
