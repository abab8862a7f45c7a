"""The weekday/weekend reports over hourly counts.

All reports take a fact-shaped frame (``hour_ts, event_type, is_bot,
event_count, date``) and the event-type dimension, so they run the same on
the served table, on freshly built gold, or on counts rebuilt from the raw
feed.  The rules they share:

* bot rows are left out (``coverage_summary`` is the exception);
* types match the dimension exactly, unknown types drop out;
* counts are summed per category and date first, then averaged over the dates
  present: a date with no rows for a category is absent, not zero;
* averages round half away from zero (6.5 gives 7); the weekend change is
  computed from the rounded averages and rounds half to even (-12.5 gives -12).

Every aggregation here runs over at most one row per (category, date), so the
heavy lifting is the first grouped sum, which aggregates partially on the map
side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.calendar import dow_name, dow_order, is_weekend, part_of_week
from eventlake.functions.display import delta_text, value_text
from eventlake.functions.timestamps import utc_hour_of_day
from eventlake.operators.dimension import enrich_event_type


def non_bot(fact: DataFrame) -> DataFrame:
    """Rows of human accounts only."""
    return fact.where(F.col("is_bot") == F.lit(False))


def _rounded_mean(col: str) -> F.Column:
    return F.round(F.avg(col), 0).cast("bigint")


def daily_category_totals(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Non-bot events per category and date: ``(category, date, daily_events)``."""
    per_type = (
        non_bot(fact)
        .groupBy("event_type", "date")
        .agg(F.sum("event_count").alias("daily_events"))
    )
    return (
        enrich_event_type(per_type, dim)
        .groupBy("category", "date")
        .agg(F.sum("daily_events").cast("bigint").alias("daily_events"))
    )


def weekpart_average(daily: DataFrame) -> DataFrame:
    """Mean daily total per category on weekdays and on weekend days."""
    return daily.groupBy("category", part_of_week("date").alias("part_of_week")).agg(
        _rounded_mean("daily_events").alias("avg_events_per_day")
    )


def weekend_change(averages: DataFrame) -> DataFrame:
    """Per category: both averages, the weekend's whole-percent change, and display text."""
    per_category = averages.groupBy("category").agg(
        F.max(F.when(F.col("part_of_week") == "weekday", F.col("avg_events_per_day")))
        .alias("weekday_avg"),
        F.max(F.when(F.col("part_of_week") == "weekend", F.col("avg_events_per_day")))
        .alias("weekend_avg"),
    )
    wd, we = F.col("weekday_avg"), F.col("weekend_avg")
    pct = F.when(
        wd.isNotNull() & we.isNotNull() & (wd != 0),
        F.bround(F.lit(100.0) * (we - wd) / wd, 0).cast("bigint"),
    )
    return per_category.select(
        "category", "weekday_avg", "weekend_avg", pct.alias("pct_change")
    ).select("*", value_text("weekend_avg").alias("value_text"),
             delta_text("pct_change").alias("delta_text"))


def weekpart_pivot(averages: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """One row per part of the week, one column per category."""
    return (
        averages.groupBy("part_of_week")
        .pivot("category", categories)
        .agg(F.first("avg_events_per_day"))
        .orderBy("part_of_week")
    )


def day_of_week_profile(daily: DataFrame) -> DataFrame:
    """Mean daily total per day of the week and category, Monday first."""
    return (
        daily.groupBy(
            dow_name("date").alias("dow"), dow_order("date").alias("dow_order"), "category"
        )
        .agg(_rounded_mean("daily_events").alias("avg_events"))
        .select("dow", F.col("dow_order").cast("int"), "category", "avg_events")
        .orderBy("dow_order", "category")
    )


def day_of_week_pivot(profile: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """One row per day of the week present, one column per category; missing cells are null."""
    return (
        profile.groupBy("dow", "dow_order")
        .pivot("category", categories)
        .agg(F.first("avg_events"))
        .orderBy("dow_order")
    )


def hour_of_day_profile(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Mean non-bot events per category, part of the week and UTC hour of day.

    Counts are summed per (category, date, hour) first and averaged over the
    dates on which that category has events in that hour, rounded half away
    from zero, the same way the daily averages are formed.
    """
    per_type = (
        non_bot(fact)
        .groupBy("event_type", "date", utc_hour_of_day("hour_ts").alias("hour"))
        .agg(F.sum("event_count").alias("events"))
    )
    hourly = (
        enrich_event_type(per_type, dim)
        .groupBy("category", "date", "hour")
        .agg(F.sum("events").alias("events"))
    )
    return (
        hourly.groupBy("category", part_of_week("date").alias("part_of_week"), "hour")
        .agg(_rounded_mean("events").alias("avg_events"))
        .select("category", "part_of_week", F.col("hour").cast("int"), "avg_events")
        .orderBy("category", "part_of_week", "hour")
    )


def seasonal_variation(daily: DataFrame) -> DataFrame:
    """Mean daily total per category, part of the week and calendar month, against earlier months.

    The changes, in whole percent rounded half to even, compare with the month before
    and the same month of the year before; null where that month is absent or 0.
    """
    key = ["category", "part_of_week", "month"]
    months = daily.groupBy("category", part_of_week("date").alias("part_of_week"), F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), _rounded_mean("daily_events").alias("avg_events_per_day"))

    def earlier(n: int, name: str) -> DataFrame:
        return months.select("category", "part_of_week", F.add_months("month", n).alias("month"),
                             F.col("avg_events_per_day").alias(name))

    def change(name: str) -> F.Column:
        now, then = F.col("avg_events_per_day"), F.col(name)
        return F.when(then != 0, F.bround(F.lit(100.0) * (now - then) / then, 0)).cast("bigint")

    return (months.join(earlier(1, "month_before"), key, "left").join(earlier(12, "year_before"), key, "left")
            .select(*key, "n_days", "avg_events_per_day", change("month_before").alias("pct_month_before"),
                    change("year_before").alias("pct_year_before")))


def label_totals(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """All-time non-bot events per display label, largest first; equal labels merge."""
    per_type = non_bot(fact).groupBy("event_type").agg(F.sum("event_count").alias("events"))
    return (
        enrich_event_type(per_type, dim)
        .groupBy("label")
        .agg(F.sum("events").cast("bigint").alias("events"))
        .orderBy(F.desc("events"), F.asc_nulls_last("label"))
    )


def coverage_summary(dated: DataFrame) -> DataFrame:
    """First and last date, number of distinct dates and of distinct weekend dates.

    Dates are made distinct first (partially, per task), so the final one-row
    aggregate reads at most one row per date and task.  Empty input gives one
    row of nulls and zeros.
    """
    days = dated.select("date").where(F.col("date").isNotNull()).distinct()
    return days.agg(
        F.min("date").alias("d0"),
        F.max("date").alias("d1"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(is_weekend("date")).alias("n_weekend"),
    )
