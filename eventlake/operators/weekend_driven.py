"""Which repositories are busier on weekends than chance explains.

A repository's weekend events are tested against the weekend share of all events
(binomial test); among many repositories some look unusual by chance, so the
Benjamini-Hochberg rule sets the limit for all of them together.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.binomial import at_least
from eventlake.functions.calendar import is_weekend

#: Accepted share of false findings among the repositories found.
FALSE_DISCOVERIES = 0.05


def weekend_counts(events: DataFrame) -> DataFrame:
    """Events and weekend events per repository, without declared bots."""
    return (events.where(~F.col("is_bot") & F.col("repo_name").isNotNull()).groupBy("repo_name")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(is_weekend("date")).alias("n_weekend_events")))


def weekend_tests(counts: DataFrame) -> DataFrame:
    """``counts`` with ``p_value``, the probability of as many weekend events or more by chance.

    ``counts`` is read twice and should be stored.
    """
    n, weekend = counts.agg(F.sum("n_events"), F.sum("n_weekend_events")).first()
    share = weekend / n if n else 0.0

    @F.pandas_udf("double")
    def p_value(n_weekend: pd.Series, n_events: pd.Series) -> pd.Series:
        known: dict = {}  # most repositories have few events, so the same two counts come again and again
        return pd.Series([known[x] if x in known else known.setdefault(x, at_least(*x, share))
                          for x in zip(n_weekend.tolist(), n_events.tolist())], dtype="float64")

    return counts.withColumn("p_value", p_value("n_weekend_events", "n_events"))


def discovery_limit(tests: DataFrame, rate: float = FALSE_DISCOVERIES) -> float:
    """Largest p-value that counts as a finding when ``rate`` of the findings may be false.

    The rule asks for the largest limit that is at most ``rate`` times the share of tests
    within it.  Starting from ``rate``, the limit falls to what the tests within it allow
    until it holds, so the p-values never have to be sorted.
    """
    total, limit, before = tests.count(), rate, None
    while total:
        within = tests.where(F.col("p_value") <= limit).count()
        if within == before:
            break
        before, limit = within, rate * within / total
    return limit


def weekend_driven(tests: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``tests`` with ``is_weekend_driven``; they are read several times and should be stored."""
    return tests.withColumn("is_weekend_driven", F.col("p_value") <= F.lit(discovery_limit(tests, rate)))
