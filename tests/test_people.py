"""Reports on accounts and repositories over small made-up events."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventlake import schemas
from eventlake.operators import people, reports

DIM = [("PushEvent", "mechanical", "Pushes"), ("WatchEvent", "human-social", "Stars")]


def events(spark, rows):
    """Made-up events from (time, type, actor id, login, repository)."""
    full = [(None, t, kind, login, actor, repo, False, t.date()) for t, kind, actor, login, repo in rows]
    return spark.createDataFrame(full, schemas.SILVER)


def test_ties_at_place_ten_all_stay(spark):
    monday = dt.datetime(2025, 3, 10, 9)
    people_of = {f"r{i:02}": 20 - min(i, 9) for i in range(14)}  # places 1 to 9, then five at place 10
    rows = [(monday, "WatchEvent", a, "x", repo) for repo, n in people_of.items() for a in range(n) for _ in range(2)]
    rows += [(monday + dt.timedelta(days=7), "WatchEvent", a, "x", repo) for repo, n in (("r13", 1), ("new", 2)) for a in range(n)]
    rows += [(monday, "WatchEvent", None, None, "r00"), (monday, "PushEvent", 99, "x", "r00")]
    found = {(r["week"].day, r["repo_name"]): tuple(r)[2:] for r in people.trending_repositories(events(spark, rows)).collect()}
    expected = {(10, repo): (min(i, 9) + 1, n, 0) for i, (repo, n) in enumerate(people_of.items())}
    assert found == expected | {(17, "new"): (1, 2, 0), (17, "r13"): (2, 1, 11)}


def test_automatic_accounts_are_found_and_busy_people_left_alone(spark):
    r, start = random.Random(4), dt.datetime(2025, 3, 3)
    at = lambda hours, minute=0.0: start + dt.timedelta(hours=hours, minutes=minute)
    rows = [(at(h, 7 + r.random()), "PushEvent", 1, "sync", "a") for h in range(0, 300, 3)]  # every third hour at minute 7
    rows += [(at(h, r.random() * 60), "PushEvent", 2, "tireless", "a") for h in range(100)]  # every hour, day and night
    rows += [(at(5), "WatchEvent", 3, "Runner[BOT]", "a")]
    for day in range(28):  # eight hours a day in long sessions, and somebody who only comes at nine
        rows += [(at(24 * day + 9 + r.random() * 8), "PushEvent", 4, "busy", "a") for _ in range(60)]
        first = 24 * day + r.random() * 14
        rows += [(at(first, m), "PushEvent", 5, "sessions", "a") for m in range(45)]
    found = {(x["actor_id"], x["signs"]): x["human_share"] for x in
             people.undeclared_bots(events(spark, rows), spark.createDataFrame(DIM, schemas.DIM)).collect()}
    assert set(found) == {(1, "fixed_minutes"), (2, "never_rests"), (3, "bot_name")}
    assert found[3, "bot_name"] == 1.0 and found[2, "never_rests"] == pytest.approx(100 / (200 + 28 * 105))


def test_seasons_across_missing_months_and_a_new_year(spark):
    rows = [("mechanical", dt.date(2023, 12, 4), 200), ("mechanical", dt.date(2024, 1, 2), 225), ("mechanical", dt.date(2024, 1, 3), 0),
            ("mechanical", dt.date(2024, 12, 2), 175), ("mechanical", dt.date(2025, 2, 3), 9)]
    found = reports.seasonal_variation(spark.createDataFrame(rows, "category string, date date, daily_events long"))
    assert {(r["month"].year, r["month"].month): tuple(r)[3:] for r in found.collect()} == {
        (2023, 12): (1, 200, None, None), (2024, 1): (2, 113, -44, None), (2024, 12): (1, 175, None, -12), (2025, 2): (1, 9, None, None)}
