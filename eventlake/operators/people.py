"""Who is behind the events: stars per repository, weekday and weekend people, undeclared automation.

All take accepted events (silver columns).  Accounts are actor ids, whatever their
logins.  Each step reduces an account or repository to partial sums on every task
before the shuffle, and no task sorts the events of one, so one that has a third of all
rows costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.calendar import is_weekend
from eventlake.functions.timestamps import MICROS_PER_HOUR
from eventlake.operators.dimension import enrich_event_type

STAR = "WatchEvent"
TOP = 10


def human(events: DataFrame) -> DataFrame:
    """Events of accounts that don't declare themselves bots and have an id."""
    return events.where(~F.col("is_bot") & F.col("actor_id").isNotNull())


def weekly_stars(events: DataFrame) -> DataFrame:
    """Number of different people who starred a repository, per week (its Monday)."""
    stars = human(events).where((F.col("event_type") == STAR) & F.col("repo_name").isNotNull())
    monday = F.date_sub("date", F.weekday("date"))
    return (stars.select(monday.alias("week"), "repo_name", "actor_id").distinct()
            .groupBy("week", "repo_name").agg(F.count(F.lit(1)).alias("n_people")))


def trending_repositories(events: DataFrame, top: int = TOP) -> DataFrame:
    """Repositories with place ``top`` or better in a week, and their people of the week before.

    ``place`` is 1 plus the number of repositories with more people; ties share it.  Only
    the different numbers of people of a week are ranked, never its repositories.
    """
    stars = weekly_stars(events)
    more = Window.partitionBy("week").orderBy(F.desc("n_people")).rowsBetween(Window.unboundedPreceding, -1)
    places = (stars.groupBy("week", "n_people").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("place", F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).where(F.col("place") <= top))
    before = stars.select(F.date_add("week", 7).alias("week"), "repo_name", F.col("n_people").alias("before"))
    return (stars.join(places.drop("n"), ["week", "n_people"]).join(before, ["week", "repo_name"], "left")
            .select("week", "repo_name", "place", "n_people", F.coalesce("before", F.lit(0)).cast("long").alias("n_people_before")))


def weekend_contributors(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Accounts and events per category and part of the week on which the accounts are active in it."""
    per_type = human(events).groupBy("actor_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_weekend("date")).alias("n_weekend"))
    accounts = (enrich_event_type(per_type, dim).groupBy("category", "actor_id")
                .agg(F.sum("n").alias("n"), F.sum("n_weekend").alias("n_weekend")))
    active_on = (F.when(F.col("n_weekend") == 0, "weekday_only").when(F.col("n_weekend") == F.col("n"), "weekend_only")
                 .otherwise("both"))
    return accounts.groupBy("category", active_on.alias("active_on")).agg(
        F.count(F.lit(1)).alias("n_accounts"), F.sum("n").alias("n_events"), F.sum("n_weekend").alias("n_weekend_events"))


# Signs of automation.  By chance an account's active minutes spread evenly over the hour, and
# their chi-square is about 59, however long its sessions are; a job that starts every hour
# reaches that many times the number of hours.
MIN_HOURS, CHI_SQUARE = 24, 360
# People rest; an account that is active in nearly every hour of three days or more doesn't.
RESTLESS_HOURS, RESTLESS_SHARE = 72, 0.95
# Spellings of a bot's name that the exact rule for declared bots does not take.
BOT_NAME = r"(?i)(\[bot\]\s*|[-_](ro)?bot)$"


def account_rhythm(events: DataFrame) -> DataFrame:
    """Per account: hours with events, share of active hours from the first to the last, and the
    chi-square of its active minutes over the minutes of an hour."""
    micros = F.unix_micros("created_at")
    hour = F.floor(micros / F.lit(MICROS_PER_HOUR))
    minute = F.floor(F.pmod(micros, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_HOUR // 60)).cast("int")
    # One row per account and hour, with a bit for each minute that has an event.
    hours = events.groupBy("actor_id", hour.alias("hour")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), minute)).alias("minutes"))
    held = F.array(*[F.sum(F.getbit("minutes", F.lit(i)).cast("long")) for i in range(60)])
    total = lambda value: F.aggregate("held", F.lit(0.0), lambda s, x: s + value(x.cast("double")))
    return (hours.groupBy("actor_id").agg(F.count(F.lit(1)).alias("n_hours"), (F.max("hour") - F.min("hour") + 1).alias("span"), held.alias("held"))
            .select("actor_id", "n_hours", (F.col("n_hours") / F.col("span")).alias("active_share"),
                    (60 * total(lambda x: x * x) / total(lambda x: x) - total(lambda x: x)).alias("chi_square")))


def _signs() -> Column:
    return F.concat_ws(
        ",", F.when((F.col("n_hours") >= MIN_HOURS) & (F.col("chi_square") > CHI_SQUARE), "fixed_minutes"),
        F.when((F.col("n_hours") >= RESTLESS_HOURS) & (F.col("active_share") >= RESTLESS_SHARE), "never_rests"),
        F.when(F.col("login").rlike(BOT_NAME), "bot_name"))


def undeclared_bots(events: DataFrame, dim: DataFrame) -> DataFrame:
    """Accounts that count as people but act or are named like automation, per category of their events.

    ``signs`` says why; ``human_share`` is the part of the category's human events that
    come from the account.
    """
    people = human(events)
    per_type = people.groupBy("actor_id", "event_type").agg(F.count(F.lit(1)).alias("n"), F.max("actor_login").alias("login"))
    per_category = (enrich_event_type(per_type, dim).groupBy("category", "actor_id")
                    .agg(F.sum("n").alias("n_events"), F.max("login").alias("login")))
    totals = per_category.groupBy("category").agg(F.sum("n_events").alias("total"))
    names = per_type.groupBy("actor_id").agg(F.max("login").alias("login"))
    suspects = account_rhythm(people).join(names, "actor_id").withColumn("signs", _signs()).where("signs != ''")
    return (per_category.drop("login").join(suspects, "actor_id").join(totals, "category")
            .select("actor_id", "login", "signs", "n_hours", F.round("active_share", 4).alias("active_share"),
                    F.round("chi_square", 1).alias("chi_square"), "category", "n_events",
                    (F.col("n_events") / F.col("total")).alias("human_share")))
