"""The whole pipeline over a feed of gzip files served from a local folder."""

from __future__ import annotations

import gzip
import json
import os
from collections import Counter

import pytest

from eventlake import schemas
from eventlake.plans.batch import Lake, MissingDaysError
from eventlake.plans.pipeline import run_pipeline
from eventlake.sources.lake import read_days
from rows import fact_frame, fact_row


def _line(i, day, hour, login, type_="PushEvent", minute=5):
    return json.dumps({"id": str(i), "type": type_, "created_at": f"{day}T{hour:02d}:{minute:02d}:00Z",
                       "actor": {"id": i % 7, "login": login}, "repo": {"name": "org/app"},
                       "payload": {"size": i}})


def _make_feed(folder, days):
    """A made-up feed: every hour of each day holds a few lines, one misfiled and one broken."""
    os.makedirs(folder, exist_ok=True)
    lines_by_key = {}
    i = 0
    for day in days:
        for hour in range(24):
            lines = []
            for k in range(3):
                i += 1
                login = "ci[bot]" if k == 2 else f"user{k}"
                lines.append(_line(i, day, hour, login, "WatchEvent" if k == 1 else "PushEvent"))
            if hour == 5:
                lines.append("{broken")
            if hour == 0:
                i += 1
                lines.append(_line(i, "2025-01-01", 23, "late"))
            key = f"{day}-{hour}.json.gz"
            with gzip.open(os.path.join(folder, key), "wt") as f:
                f.write("\n".join(lines) + "\n")
            lines_by_key[key] = lines
    return lines_by_key


def test_pipeline_from_feed_to_served(spark, workdir):
    feed = os.path.join(workdir, "feed")
    _make_feed(feed, ["2025-01-15", "2025-01-16"])
    landing_uri = "file://" + os.path.join(workdir, "landing")
    snapshot = fact_frame(spark, [fact_row("2025-01-15", 1, "PushEvent", False, 999),
                                  fact_row("2025-01-14", 1, "PushEvent", False, 5)])
    report = run_pipeline(spark, landing_uri, os.path.join(workdir, "lake"), "2025-01-15",
                          "2025-01-16", base_url="file://" + feed, served_snapshot=snapshot,
                          sleep=lambda s: None)
    assert report.fetched == 48
    assert report.clean.accepted == 48 * 3 and report.clean.rejected == 2 + 2
    assert report.load.deleted == 1
    lake = Lake(os.path.join(workdir, "lake"))
    served = Counter(map(tuple, read_days(spark, lake.served, schemas.FACT).collect()))
    assert served[tuple(fact_row("2025-01-14", 1, "PushEvent", False, 5))] == 1
    assert served[tuple(fact_row("2025-01-15", 1, "PushEvent", False, 999))] == 0
    assert served[tuple(fact_row("2025-01-15", 9, "PushEvent", True, 1))] == 1
    assert sum(r[3] * n for r, n in served.items() if str(r[4]) != "2025-01-14") == 48 * 3
    again = run_pipeline(spark, landing_uri, os.path.join(workdir, "lake"), "2025-01-15",
                         "2025-01-16", base_url="file://" + feed, sleep=lambda s: None)
    assert again.fetched == 0
    assert Counter(map(tuple, read_days(spark, lake.served, schemas.FACT).collect())) == served


def test_pipeline_stops_on_a_day_without_files(spark, workdir):
    feed = os.path.join(workdir, "feed")
    _make_feed(feed, ["2025-01-15"])
    landing_uri = "file://" + os.path.join(workdir, "landing")
    lake = Lake(os.path.join(workdir, "lake"))
    with pytest.raises(MissingDaysError):
        run_pipeline(spark, landing_uri, lake.root, "2025-01-15", "2025-01-16")
    assert read_days(spark, lake.served, schemas.FACT).count() == 0
