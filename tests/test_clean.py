"""Cleaning raw rows: accepted rows, refusal reasons and hourly counts on hand-built lines."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from eventlake.operators.clean import clean_events_days, flatten_events, reject_counts, reject_rows
from eventlake.operators.hourly import hourly_counts
from rows import raw_frame, raw_row

F9, F10 = "2025-01-15-9.json.gz", "2025-01-15-10.json.gz"

# Made-up feed lines covering the edge cases of the clean rules.
LINES = [
    raw_row(F9, "1", "PushEvent", "2025-01-15T09:00:00Z", "ann", 1, "org/app"),
    raw_row(F9, "2", "PushEvent", "2025-01-15T09:59:59Z", "ann", 1, "org/app"),
    raw_row(F9, "2", "PushEvent", "2025-01-15T09:59:59Z", "ann", 1, "org/app"),
    raw_row(F9, "3", "PushEvent", "2025-01-15T09:30:00Z", "ci[bot]", 2, "org/app"),
    raw_row(F9, "4", "PushEvent", "2025-01-15T09:31:00Z", "ci[BOT]", 3, "org/app"),
    raw_row(F9, "5", "WatchEvent", "2025-01-15T09:32:00Z", actor=False, repo_name="org/app"),
    raw_row(F9, "6", "UnlistedEvent", "2025-01-15T09:33:00Z", "robot", 4, "org/app"),
    raw_row(F9, "7", "PushEvent", "2025-01-14T23:59:59Z", "ann", 1, "org/app"),
    raw_row(F9, corrupt="{broken"),
    raw_row(F10, "8", "PushEvent", "2025-01-15T10:00:00Z", "ann", 1, "org/app"),
    raw_row(F10, "9", "PushEvent", "junk", "ann", 1, "org/app"),
    raw_row(F10, "10", "PushEvent", None, "ann", 1),
]


def test_accepted_and_refused_rows(spark):
    raw = raw_frame(spark, LINES)
    silver = clean_events_days(raw, "2025-01-15", "2025-01-15")
    refused = reject_rows(raw, "2025-01-15", "2025-01-15")
    assert silver.count() == 8
    assert Counter(r["reason"] for r in refused.collect()) == {
        "wrong_day": 1, "corrupt_json": 1, "bad_timestamp": 2}
    assert silver.count() + refused.count() == raw.count()
    no_repo = silver.where("id = '10'").collect()
    assert no_repo == []
    watch = silver.where("id = '5'").collect()[0]
    assert watch["actor_login"] is None and watch["is_bot"] is False
    counts = {(r["file_date"], r["reason"]): r["n_rows"]
              for r in reject_counts(raw, "2025-01-15", "2025-01-15").collect()}
    assert counts[(dt.date(2025, 1, 15), "bad_timestamp")] == 2


def test_hourly_counts_of_edge_cases(spark):
    raw = raw_frame(spark, LINES)
    gold = hourly_counts(clean_events_days(raw, "2025-01-15", "2025-01-15"))
    got = {(r["hour_ts"].hour, r["event_type"], r["is_bot"]): r["event_count"] for r in gold.collect()}
    assert got == {
        (9, "PushEvent", False): 4,
        (9, "PushEvent", True): 1,
        (9, "WatchEvent", False): 1,
        (9, "UnlistedEvent", False): 1,
        (10, "PushEvent", False): 1,
    }
    assert sum(got.values()) == clean_events_days(raw, "2025-01-15", "2025-01-15").count()
    assert {r["date"] for r in gold.collect()} == {dt.date(2025, 1, 15)}


def test_flatten_drops_nothing(spark):
    raw = raw_frame(spark, LINES)
    flat = flatten_events(raw).collect()
    assert len(flat) == len(LINES)
    corrupt = [r for r in flat if r["id"] is None]
    assert len(corrupt) == 1 and corrupt[0]["is_bot"] is False and corrupt[0]["date"] is None
    junk = [r for r in flat if r["id"] == "9"][0]
    assert junk["created_at"] is None and junk["date"] is None
    late = [r for r in flat if r["id"] == "7"][0]
    assert late["date"] == dt.date(2025, 1, 14)


def test_files_outside_the_range_are_ignored(spark):
    raw = raw_frame(spark, LINES + [raw_row("2025-01-16-0.json.gz", "11", "PushEvent",
                                            "2025-01-16T00:10:00Z", "ann", 1)])
    assert clean_events_days(raw, "2025-01-15", "2025-01-15").where("id = '11'").count() == 0
    assert clean_events_days(raw, "2025-01-16", "2025-01-16").count() == 1
