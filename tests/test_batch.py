"""The batch jobs: reruns, failures that change nothing, and ranges versus single days."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from eventlake import schemas
from eventlake.functions.timestamps import parse_event_time
from eventlake.operators.clean import accepted_events, is_accepted
from eventlake.operators.hourly import hourly_counts
from eventlake.plans.batch import (
    ConstraintError,
    Lake,
    MissingDaysError,
    aggregate_days,
    append_job,
    clean_job,
    hourly_counts_of_days,
    import_served_snapshot,
    load_replace_job,
    run_batch,
)
from eventlake.sources import tables
from eventlake.sources.lake import read_days
from rows import fact_frame, fact_row, raw_frame, raw_row


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _feed(spark):
    # Made-up feed lines over two days, with a misfiled line and a corrupt one.
    return raw_frame(spark, [
        raw_row("2025-01-14-9.json.gz", "1", "PushEvent", "2025-01-14T09:00:00Z", "ann", 1),
        raw_row("2025-01-14-9.json.gz", "2", "WatchEvent", "2025-01-14T09:10:00Z", "bo", 2),
        raw_row("2025-01-15-9.json.gz", "3", "PushEvent", "2025-01-15T09:00:00Z", "ann", 1),
        raw_row("2025-01-15-9.json.gz", "4", "PushEvent", "2025-01-14T23:59:59Z", "ann", 1),
        raw_row("2025-01-15-9.json.gz", "5", None, "2025-01-15T09:40:00Z", "ci[bot]", 3),
        raw_row("2025-01-15-10.json.gz", corrupt="{broken"),
    ])


def test_clean_rerun_keeps_other_days(spark, workdir):
    lake = Lake(workdir)
    raw = _feed(spark)
    clean_job(raw, lake, "2025-01-14", "2025-01-14")
    day14 = _rows(read_days(spark, lake.silver, schemas.SILVER, "2025-01-14", "2025-01-14"))
    report = clean_job(raw, lake, "2025-01-15", "2025-01-15")
    assert report.raw == 4 and report.accepted == 2 and report.rejected == 2
    assert _rows(read_days(spark, lake.silver, schemas.SILVER, "2025-01-14", "2025-01-14")) == day14
    again = clean_job(raw, lake, "2025-01-15", "2025-01-15")
    assert again == report
    assert read_days(spark, lake.silver, schemas.SILVER).count() == 4
    reasons = Counter(r["reason"] for r in read_days(spark, lake.quarantine, schemas.REJECT,
                                                     partition_col="file_date").collect())
    assert reasons == {"wrong_day": 1, "corrupt_json": 1}


def test_range_equals_union_of_days(spark, workdir):
    raw = _feed(spark)
    ranged, single = Lake(f"{workdir}/range"), Lake(f"{workdir}/days")
    clean_job(raw, ranged, "2025-01-14", "2025-01-15")
    aggregate_days(spark, ranged, "2025-01-14", "2025-01-15")
    for day in ("2025-01-14", "2025-01-15"):
        clean_job(raw, single, day, day)
        aggregate_days(spark, single, day, day)
    for layer in ("silver", "gold"):
        schema = schemas.SILVER if layer == "silver" else schemas.GOLD
        assert _rows(read_days(spark, getattr(ranged, layer), schema)) == _rows(
            read_days(spark, getattr(single, layer), schema))


def test_session_zone_does_not_change_output(spark, workdir):
    raw = raw_frame(spark, [
        raw_row("2025-01-15-23.json.gz", "1", "PushEvent", "2025-01-15T23:30:00Z", "ann", 1),
        raw_row("2025-01-15-23.json.gz", "2", "PushEvent", "2025-01-16T00:30:00+01:00", "ann", 1),
    ])
    utc = _rows(hourly_counts(accepted_events(raw)).selectExpr("unix_micros(hour_ts)", "date",
                                                               "event_count"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = _rows(hourly_counts(accepted_events(raw)).selectExpr("unix_micros(hour_ts)", "date",
                                                                     "event_count"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
    assert sum(n for (_, _, n), k in utc.items() for _ in range(k)) == 2


def _served(spark, lake, rows):
    import_served_snapshot(fact_frame(spark, rows), lake)


def test_load_twice_gives_one_copy(spark, workdir):
    lake = Lake(workdir)
    old = [fact_row("2025-01-15", 9, "PushEvent", False, 99), fact_row("2025-01-15", 9, "PushEvent", False, 99),
           fact_row("2025-01-13", 9, "PushEvent", False, 5)]
    _served(spark, lake, old)
    counts = hourly_counts_of_days(_feed(spark), "2025-01-15", "2025-01-15")
    first = load_replace_job(counts, lake, "2025-01-15", "2025-01-15")
    after_first = _rows(read_days(spark, lake.served, schemas.FACT))
    second = load_replace_job(counts, lake, "2025-01-15", "2025-01-15")
    assert first.deleted == 2 and first.inserted == 1 and first.withheld == 1
    held = read_days(spark, lake.withheld, schemas.GOLD).collect()
    assert len(held) == 1 and held[0]["event_type"] is None and held[0]["is_bot"] is True
    assert second.deleted == first.inserted
    assert _rows(read_days(spark, lake.served, schemas.FACT)) == after_first
    assert Counter({k: v for k, v in after_first.items() if k[4] == dt.date(2025, 1, 13)}) == Counter(
        {tuple(old[2]): 1})


def test_load_of_a_day_without_rows_changes_nothing(spark, workdir):
    lake = Lake(workdir)
    _served(spark, lake, [fact_row("2025-01-16", 9, "PushEvent", False, 7)])
    before = _rows(read_days(spark, lake.served, schemas.FACT))
    counts = hourly_counts_of_days(_feed(spark), "2025-01-15", "2025-01-16")
    with pytest.raises(MissingDaysError):
        load_replace_job(counts, lake, "2025-01-15", "2025-01-16")
    assert _rows(read_days(spark, lake.served, schemas.FACT)) == before


def test_null_hour_blocks_the_load(spark, workdir):
    lake = Lake(workdir)
    _served(spark, lake, [fact_row("2025-01-15", 9, "PushEvent", False, 7)])
    before = _rows(read_days(spark, lake.served, schemas.FACT))
    bad = spark.createDataFrame([(None, "PushEvent", False, 1, dt.date(2025, 1, 15))], schemas.GOLD)
    with pytest.raises(ConstraintError):
        load_replace_job(bad, lake, "2025-01-15", "2025-01-15")
    assert _rows(read_days(spark, lake.served, schemas.FACT)) == before


def test_append_adds_every_time(spark, workdir):
    lake = Lake(workdir)
    _served(spark, lake, [fact_row("2025-01-15", 9, "PushEvent", False, 7)])
    counts = hourly_counts_of_days(_feed(spark), "2025-01-15", "2025-01-15")
    first = append_job(counts, lake, "2025-01-15", "2025-01-15")
    append_job(counts, lake, "2025-01-15", "2025-01-15")
    assert first.inserted == 1 and first.withheld == 1
    assert read_days(spark, lake.served, schemas.FACT).count() == 3


def test_batch_restart_gives_same_tables(spark, small_tables, workdir):
    raw = tables.archive_events(spark, small_tables)
    objects = tables.bronze_objects(spark, small_tables)
    snapshot = tables.fact_event_counts(spark, small_tables)
    lake = Lake(workdir)
    report = run_batch(spark, raw, objects, snapshot, lake, "2025-03-03", "2025-03-05")
    first = {layer: _rows(read_days(spark, getattr(lake, layer), schema))
             for layer, schema in (("silver", schemas.SILVER), ("gold", schemas.GOLD),
                                   ("served", schemas.FACT))}
    run_batch(spark, raw, objects, snapshot, lake, "2025-03-03", "2025-03-05")
    again = {layer: _rows(read_days(spark, getattr(lake, layer), schema))
             for layer, schema in (("silver", schemas.SILVER), ("gold", schemas.GOLD),
                                   ("served", schemas.FACT))}
    assert first == again
    assert report.clean.raw == report.clean.accepted + report.clean.rejected
    silver_rows = sum(first["silver"].values())
    gold_events = sum(r[3] * n for r, n in first["gold"].items())
    assert silver_rows == gold_events == report.clean.accepted


def test_batch_fails_before_writing_when_a_day_is_empty(spark, small_tables, workdir):
    raw = tables.archive_events(spark, small_tables)
    lake = Lake(workdir)
    with pytest.raises(MissingDaysError):
        run_batch(spark, raw, tables.bronze_objects(spark, small_tables),
                  tables.fact_event_counts(spark, small_tables), lake, "2025-04-01", "2025-04-01")
    assert read_days(spark, lake.silver, schemas.SILVER).count() == 0
    assert read_days(spark, lake.served, schemas.FACT).count() == 0


def test_day_with_only_withheld_rows_is_emptied(spark, workdir):
    lake = Lake(workdir)
    _served(spark, lake, [fact_row("2025-01-15", 9, "PushEvent", False, 7),
                          fact_row("2025-01-16", 9, "PushEvent", False, 3),
                          fact_row("2025-01-17", 9, "PushEvent", False, 1)])
    # Made-up feed: the 16th has only an event without a type.
    raw = raw_frame(spark, [
        raw_row("2025-01-15-9.json.gz", "1", "PushEvent", "2025-01-15T09:00:00Z", "ann", 1),
        raw_row("2025-01-16-9.json.gz", "2", None, "2025-01-16T09:00:00Z", "ann", 1),
    ])
    report = load_replace_job(hourly_counts_of_days(raw, "2025-01-15", "2025-01-16"), lake,
                              "2025-01-15", "2025-01-16")
    assert report.emptied_days == [dt.date(2025, 1, 16)] and report.deleted == 2
    served = _rows(read_days(spark, lake.served, schemas.FACT))
    assert served == Counter({tuple(fact_row("2025-01-15", 9, "PushEvent", False, 1)): 1,
                              tuple(fact_row("2025-01-17", 9, "PushEvent", False, 1)): 1})


def test_stopped_write_leaves_the_table_as_it_was(spark, odd_tables, workdir):
    lake = Lake(workdir)
    snapshot = tables.fact_event_counts(spark, odd_tables)
    os.makedirs(os.path.join(lake.served, "version-00000001-stopped", "date=2025-03-01"))
    assert import_served_snapshot(snapshot, lake) == snapshot.count()
    os.makedirs(os.path.join(lake.served, "version-00000003-stopped", "_temporary"))
    assert _rows(read_days(spark, lake.served, schemas.FACT)) == _rows(snapshot)


def test_corrected_file_leaves_no_stale_quarantine(spark, odd_tables, workdir):
    lake = Lake(workdir)
    raw = tables.archive_events(spark, odd_tables)
    day = "2025-03-04"
    assert clean_job(raw, lake, day, day).rejected > 0
    held = spark.read.parquet(lake.quarantine)
    assert held.count() > 0
    clean_job(raw.where(is_accepted(parse_event_time("created_at"))), lake, day, day)
    assert read_days(spark, lake.quarantine, held.schema, day, day, "file_date").count() == 0


def test_corrected_file_leaves_no_stale_event(spark, workdir):
    lake = Lake(workdir)
    clean_job(_feed(spark), lake, "2025-01-14", "2025-01-15")
    # The only file of the 14th comes again with nothing but a broken line.
    corrected = raw_frame(spark, [raw_row("2025-01-14-9.json.gz", corrupt="{broken")])
    report = clean_job(corrected, lake, "2025-01-14", "2025-01-14")
    assert report.accepted == 0 and report.rejected == 1
    assert {r["date"] for r in read_days(spark, lake.silver, schemas.SILVER).collect()} == {dt.date(2025, 1, 15)}


def test_backfill_caches_nothing(spark, workdir, monkeypatch):
    from pyspark.sql import DataFrame

    def refuse(*args, **kwargs):
        raise AssertionError("cached")

    monkeypatch.setattr(type(_feed(spark)), "persist", refuse)
    monkeypatch.setattr(DataFrame, "persist", refuse)
    assert clean_job(_feed(spark), Lake(workdir), "2025-01-14", "2025-01-15").accepted == 4
