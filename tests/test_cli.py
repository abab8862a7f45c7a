"""The command line runs a report and writes it."""

from __future__ import annotations

import os

from eventlake.__main__ import main


def test_report_to_parquet(spark, small_tables, workdir):
    out = os.path.join(workdir, "weekend_change")
    assert main(["report", "weekend_change", "--tables", small_tables, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert {r["category"] for r in rows} == {"mechanical", "human-social"}


def test_stream_once_over_landed_files(spark, workdir):
    import gzip
    import json

    from eventlake import schemas
    from eventlake.sources.lake import read_days

    landing = os.path.join(workdir, "landing")
    os.makedirs(landing)
    # Made-up feed lines.
    with gzip.open(os.path.join(landing, "2025-01-15-9.json.gz"), "wt") as f:
        for i in range(3):
            f.write(json.dumps({"id": str(i), "type": "PushEvent",
                                "created_at": f"2025-01-15T09:0{i}:00Z",
                                "actor": {"id": 1, "login": "ann"}}) + "\n")
    lake = os.path.join(workdir, "lake")
    assert main(["stream", "--landing", "file://" + landing, "--lake", lake,
                 "--checkpoints", os.path.join(workdir, "ckpt"), "--once", "--publish"]) == 0
    gold = read_days(spark, os.path.join(lake, "stream/gold"), schemas.GOLD).collect()
    assert [r["event_count"] for r in gold] == [3]
    assert read_days(spark, os.path.join(lake, "served"), schemas.FACT).count() == 1
    assert read_days(spark, os.path.join(lake, "stream/silver"), schemas.SILVER).count() == 3


def test_pipeline_then_report_on_its_lake(spark, workdir):
    import gzip
    import json

    landing, lake = os.path.join(workdir, "landing"), os.path.join(workdir, "lake")
    os.makedirs(landing)
    # Made-up feed lines: one event on a Friday, three on a Saturday.
    for day, n in (("2025-01-17", 1), ("2025-01-18", 3)):
        with gzip.open(os.path.join(landing, f"{day}-9.json.gz"), "wt") as f:
            for i in range(n):
                f.write(json.dumps({"id": f"{day}{i}", "type": "PushEvent", "created_at": f"{day}T09:00:00Z",
                                    "actor": {"id": 1, "login": "ann"}}) + "\n")
    assert main(["pipeline", "--landing", "file://" + landing, "--lake", lake,
                 "--start", "2025-01-17", "--end", "2025-01-18"]) == 0
    out = os.path.join(workdir, "report")
    assert main(["report", "weekpart_average", "--lake", lake, "--output", out]) == 0
    got = {(r["category"], r["part_of_week"]): r["avg_events_per_day"] for r in spark.read.parquet(out).collect()}
    assert got == {("mechanical", "weekday"): 1, ("mechanical", "weekend"): 3}
