"""Table checks that mirror a database's constraints, reported instead of raised.

Each check returns one row per rule, ``(rule, n_violations)``, zero counts
included, computed in a single aggregation pass (plus one grouped pass for key
uniqueness).  Callers decide whether a violation stops a load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FACT_NOT_NULL = ["hour_ts", "event_type", "is_bot", "event_count", "date"]
FACT_KEY = ["hour_ts", "event_type", "is_bot"]


def _rules_frame(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per rule from a one-row frame of counts."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("rule"), value.alias("n_violations"))
                  for name, value in rules])
    ).alias("r")
    return df.select(stacked).select("r.rule", F.col("r.n_violations").cast("bigint").alias("n_violations"))


def _null_counts(df: DataFrame, columns: list[str]) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns]


def not_null_violations(df: DataFrame, columns: list[str] = FACT_NOT_NULL) -> DataFrame:
    """``null_<column>`` rules: rows with that column null."""
    counts = df.agg(*_null_counts(df, columns))
    return _rules_frame(counts, [(f"null_{c}", F.col(f"null_{c}")) for c in columns])


def repeated_key_count(df: DataFrame, key: list[str]) -> DataFrame:
    """One-row frame: over key groups, the sum of (group size - 1)."""
    groups = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("repeated"))


def fact_constraint_check(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Null columns, repeated hour keys and types the dimension lacks, in the served table."""
    keys = dim.select(F.col("event_type").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    flagged = fact.join(keys, fact["event_type"] == keys["_k"], "left").select(
        *fact.columns, F.col("_k").isNull().alias("_unknown")
    )
    counts = flagged.agg(
        *_null_counts(flagged, FACT_NOT_NULL),
        F.count_if(F.col("event_type").isNotNull() & F.col("_unknown")).alias("unknown"),
    )
    rules = [(f"null_{c}", F.col(f"null_{c}")) for c in FACT_NOT_NULL]
    rules.append(("unknown_event_type", F.col("unknown")))
    repeated = repeated_key_count(fact, FACT_KEY)
    return _rules_frame(counts, rules).unionByName(
        _rules_frame(repeated, [("repeated_key", F.col("repeated"))])
    )


def dimension_constraint_check(updates: DataFrame) -> DataFrame:
    """Null keys, null categories and repeated keys among proposed dimension rows."""
    counts = updates.agg(
        F.count_if(F.col("event_type").isNull()).alias("null_event_type"),
        F.count_if(F.col("category").isNull()).alias("null_category"),
    )
    repeated = repeated_key_count(updates.where(F.col("event_type").isNotNull()), ["event_type"])
    return _rules_frame(
        counts,
        [("null_event_type", F.col("null_event_type")), ("null_category", F.col("null_category"))],
    ).unionByName(_rules_frame(repeated, [("repeated_event_type", F.col("repeated"))]))


def constraint_violations(df: DataFrame, not_null: list[str], unique: list[str] | None = None
                          ) -> DataFrame:
    """Generic table check: ``null_<column>`` for each not-null column and, with a key,
    ``repeated_<key>`` counting rows beyond the first of each key value."""
    out = not_null_violations(df, not_null)
    if unique:
        name = "repeated_" + "_".join(unique)
        keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in unique]))
        out = out.unionByName(_rules_frame(repeated_key_count(keyed, unique),
                                           [(name, F.col("repeated"))]))
    return out
