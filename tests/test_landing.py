"""Landing area: manifest, pending hours, listing, downloads and reading landed files."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import os

import pytest

from eventlake import schemas
from eventlake.operators.landing import hour_manifest, pending_hours
from eventlake.sources.fetch import RetryPolicy, download_with_retries, fetch_hours
from eventlake.sources.landing import list_landing


def _write_gz(path, lines):
    with gzip.open(path, "wt", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")


def test_manifest_and_pending(spark, workdir):
    manifest = hour_manifest(spark, "2025-01-15", "2025-01-15", base_url="https://feed.example")
    keys = [r["key"] for r in manifest.orderBy("hour").collect()]
    assert len(keys) == 24 and keys[0] == "2025-01-15-0.json.gz" and keys[5] == "2025-01-15-5.json.gz"
    landed = spark.createDataFrame(
        [("2025-01-15-0.json.gz", 0, dt.datetime(2025, 1, 15)),
         ("2025-01-15-10.json.gz", 5, dt.datetime(2025, 1, 15)),
         ("2025-01-15-01.json.gz", 5, dt.datetime(2025, 1, 15)),
         ("2025-01-15-2.json.gz.part", 5, dt.datetime(2025, 1, 15))],
        schemas.LANDING_OBJECT,
    )
    pending = pending_hours(manifest, landed, "2025-01-15", "2025-01-15")
    got = {r["hour"] for r in pending.collect()}
    assert len(got) == 22 and 1 in got and 2 in got and 0 not in got and 10 not in got
    assert pending.columns == ["date", "hour", "key", "url"]


def test_listing_of_missing_folder_is_empty(spark, workdir):
    assert list_landing(spark, os.path.join(workdir, "nothing-here")).count() == 0


def _feed_folder(workdir):
    feed = os.path.join(workdir, "feed")
    os.makedirs(feed)
    # Made-up feed lines; the second file holds a broken line and one without a repo.
    _write_gz(os.path.join(feed, "2025-01-15-9.json.gz"), [
        json.dumps({"id": "1", "type": "PushEvent", "created_at": "2025-01-15T09:00:00Z",
                    "actor": {"id": 1, "login": "ann"}, "repo": {"name": "org/app"},
                    "payload": {"ignored": True}}),
        json.dumps({"id": "2", "type": "WatchEvent", "created_at": "2025-01-15T09:05:00Z",
                    "actor": {"id": 2, "login": "ci[bot]"}, "repo": {"name": "org/app"}}),
    ])
    _write_gz(os.path.join(feed, "2025-01-15-10.json.gz"), [
        "{broken",
        json.dumps({"id": "3", "type": "PushEvent", "created_at": "2025-01-15T10:00:00Z",
                    "actor": {"id": 1, "login": "ann"}}),
    ])
    return feed


def test_fetch_lands_identical_bytes_and_skips_landed(spark, workdir):
    feed = _feed_folder(workdir)
    landing = os.path.join(workdir, "landing")
    manifest = hour_manifest(spark, "2025-01-15", "2025-01-15").where("hour IN (9, 10)")
    pending = pending_hours(manifest, list_landing(spark, "file://" + landing), "2025-01-15",
                            "2025-01-15")
    status = fetch_hours(pending, "file://" + landing, base_url="file://" + feed, parallelism=2,
                         sleep=lambda s: None)
    assert {r["status"] for r in status.collect()} == {"landed"}
    for key in ("2025-01-15-9.json.gz", "2025-01-15-10.json.gz"):
        with open(os.path.join(feed, key), "rb") as a, open(os.path.join(landing, key), "rb") as b:
            assert a.read() == b.read()
    listing = list_landing(spark, "file://" + landing)
    assert pending_hours(manifest, listing, "2025-01-15", "2025-01-15").count() == 0
    again = fetch_hours(manifest, "file://" + landing, base_url="file://" + feed, sleep=lambda s: None)
    assert {r["status"] for r in again.collect()} == {"already_landed"}


class Flaky:
    """A fetch that fails a given number of times per URL before delegating."""

    def __init__(self, failures):
        self.failures = failures

    def __call__(self, url, timeout):
        from eventlake.sources.fetch import open_url

        marker = url.replace("file://", "") + ".attempts"
        n = int(open(marker).read()) if os.path.exists(marker) else 0
        with open(marker, "w") as f:
            f.write(str(n + 1))
        if n < self.failures:
            raise OSError("feed unavailable")
        return open_url(url, timeout)


def test_fetch_retries_then_succeeds(spark, workdir):
    feed = _feed_folder(workdir)
    landing = os.path.join(workdir, "landing")
    waits = []
    manifest = hour_manifest(spark, "2025-01-15", "2025-01-15").where("hour = 9")
    status = fetch_hours(manifest, "file://" + landing, base_url="file://" + feed, parallelism=1,
                         fetch=Flaky(4), sleep=waits.append).collect()
    assert status[0]["attempts"] == 5 and status[0]["status"] == "landed"
    with open(os.path.join(feed, "2025-01-15-9.json.gz"), "rb") as a, \
            open(os.path.join(landing, "2025-01-15-9.json.gz"), "rb") as b:
        assert a.read() == b.read()


def test_fetch_gives_up_after_five_attempts(spark, workdir):
    feed = _feed_folder(workdir)
    landing = os.path.join(workdir, "landing")
    manifest = hour_manifest(spark, "2025-01-15", "2025-01-15").where("hour = 9")
    with pytest.raises(Exception):
        fetch_hours(manifest, "file://" + landing, base_url="file://" + feed, parallelism=1,
                    fetch=Flaky(100), sleep=lambda s: None)
    assert not os.path.exists(os.path.join(landing, "2025-01-15-9.json.gz"))
    leftovers = os.listdir(landing) if os.path.isdir(landing) else []
    assert [f for f in leftovers if f.endswith(".json.gz")] == []


def test_body_cut_short_is_fetched_again(workdir):
    class Body(io.BytesIO):
        headers = {"Content-Length": "6"}

    bodies = [Body(b"abc"), Body(b"abcdef")]
    target = os.path.join(workdir, "target")
    got = download_with_retries("made-up", lambda: open(target, "wb"), RetryPolicy(),
                                lambda url, timeout: bodies.pop(0), lambda s: None)
    assert got == (6, 2)
    with open(target, "rb") as f:
        assert f.read() == b"abcdef"


def test_retry_waits_are_clamped():
    policy = RetryPolicy()
    assert [policy.wait(n) for n in range(1, 6)] == [2.0, 4.0, 8.0, 16.0, 30.0]


def test_listing_keys_are_relative_to_the_landing_folder(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(os.path.join(landing, "old"))
    for rel in ("2025-01-15-1.json.gz", "old/2025-01-15-2.json.gz"):
        with open(os.path.join(landing, rel), "wb") as f:
            f.write(b"x")
    keys = sorted(r["object_key"] for r in list_landing(spark, "file://" + landing).collect())
    assert keys == ["2025-01-15-1.json.gz", "old/2025-01-15-2.json.gz"]
    manifest = hour_manifest(spark, "2025-01-15", "2025-01-15")
    pending = pending_hours(manifest, list_landing(spark, "file://" + landing), "2025-01-15",
                            "2025-01-15")
    assert {r["hour"] for r in pending.collect()} == set(range(24)) - {1}


def test_listing_a_range_lists_only_its_days(spark, workdir):
    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    for name in ("2025-01-14-23.json.gz", "2025-01-15-0.json.gz", "2025-01-15-01.json.gz",
                 "2025-01-16-5.json.gz", "2025-01-15-3.json.gz.part"):
        with open(os.path.join(landing, name), "wb") as f:
            f.write(b"x")
    keys = sorted(r["object_key"] for r in
                  list_landing(spark, "file://" + landing, "2025-01-15", "2025-01-15").collect())
    assert keys == ["2025-01-15-0.json.gz", "2025-01-15-01.json.gz", "2025-01-15-3.json.gz.part"]
    assert list_landing(spark, "file://" + landing, "2025-02-01", "2025-02-02").count() == 0


def test_archive_round_trip_and_pruning(spark, small_tables, workdir):
    from collections import Counter

    from eventlake.sources import tables
    from eventlake.sources.lake import archive_raw, read_archive

    raw = tables.archive_events(spark, small_tables)
    path = os.path.join(workdir, "archive")
    n = archive_raw(raw, path, "2025-03-03", "2025-03-31")
    assert n == raw.count()
    back = read_archive(spark, path)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, raw.collect()))
    week = read_archive(spark, path, "2025-03-10", "2025-03-16")
    want = raw.where(raw.source_file.substr(1, 10).between("2025-03-10", "2025-03-16"))
    assert Counter(map(tuple, week.collect())) == Counter(map(tuple, want.collect()))
    from test_plans import plan

    assert "2025-03-10" in [l for l in plan(week).splitlines() if l.startswith("PartitionFilters")][0]


def test_key_with_a_line_break_is_no_feed_file(spark):
    from eventlake.functions.feed_keys import parse_feed_key

    keys = spark.createDataFrame([("2025-03-04-9.json.gz",), ("2025-03-04-9.json.gz\n",)], "k string")
    assert [r[0] for r in keys.select(parse_feed_key("k")["is_feed_key"]).collect()] == [True, False]
