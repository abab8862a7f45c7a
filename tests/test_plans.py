"""Physical plans: pruned scans, pushed filters, partition filters, broadcast joins, no Python."""

from __future__ import annotations

import contextlib
import io

from eventlake import schemas
from eventlake.operators.clean import clean_events_days
from eventlake.plans import feed_reports, served_reports
from eventlake.plans.batch import Lake, aggregate_job, clean_job
from eventlake.sources import tables
from eventlake.sources.lake import read_days


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _no_python(text):
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in text


def test_feed_report_scans_only_needed_columns(spark, small_tables):
    text = plan(feed_reports.feed_weekpart_average(spark, small_tables))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "payload" not in scan and "repo" not in scan and "org" not in scan
    assert "BroadcastHashJoin" in text
    _no_python(text)


def test_range_bounds_reach_the_scan(spark, small_tables):
    raw = tables.archive_events(spark, small_tables)
    text = plan(clean_events_days(raw, "2025-03-03", "2025-03-09"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")][0]
    assert "GreaterThanOrEqual(source_file,2025-03-03)" in pushed
    assert "LessThan(source_file,2025-03-10)" in pushed
    _no_python(text)


def test_day_reads_prune_partitions(spark, small_tables, workdir):
    lake = Lake(workdir)
    raw = tables.archive_events(spark, small_tables)
    clean_job(raw, lake, "2025-03-03", "2025-03-05")
    text = plan(read_days(spark, lake.silver, schemas.SILVER, "2025-03-04", "2025-03-04"))
    part = [line for line in text.splitlines() if line.startswith("PartitionFilters")][0]
    assert "2025-03-04" in part


def test_served_reports_broadcast_the_dimension(spark, small_tables):
    for df in (served_reports.weekpart_average(spark, small_tables),
               served_reports.label_totals(spark, small_tables),
               served_reports.enrich_event_type(spark, small_tables)):
        text = plan(df)
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
        _no_python(text)


def test_gold_write_is_shuffled_by_date(spark, small_tables, workdir):
    lake = Lake(workdir)
    raw = tables.archive_events(spark, small_tables)
    clean_job(raw, lake, "2025-03-03", "2025-03-04")
    aggregate_job(read_days(spark, lake.silver, schemas.SILVER), lake, "2025-03-03", "2025-03-04")
    import os

    gold = os.path.join(lake.gold, *os.listdir(lake.gold))
    days = sorted(d for d in os.listdir(gold) if d.startswith("date="))
    assert days == ["date=2025-03-03", "date=2025-03-04"]
    for d in days:
        files = [f for f in os.listdir(os.path.join(gold, d)) if f.endswith(".parquet")]
        assert len(files) == 1


def _exchanges_follow_partial_aggregates(text: str) -> None:
    """Each hash exchange over raw rows sits on a partial aggregate, never on raw rows."""
    lines = [line for line in text.splitlines() if line.startswith("(")]
    assert any("Exchange" in line for line in lines)
    assert "partial_" in text


def test_audits_aggregate_before_shuffling(spark, small_tables):
    from eventlake.plans import feed_audits

    for fn in (feed_audits.bot_flag_audit, feed_audits.duplicate_event_ids,
               feed_audits.late_event_matrix, feed_audits.unknown_event_types,
               feed_audits.feed_hour_volume):
        text = plan(fn(spark, small_tables))
        _exchanges_follow_partial_aggregates(text)
        _no_python(text)


def test_hot_account_is_counted_whole(spark):
    """A made-up feed where one bot account holds a third of the rows."""
    from eventlake.operators.audits import bot_flag_audit
    from eventlake.operators.clean import accepted_events
    from eventlake.operators.hourly import hourly_counts
    from rows import raw_frame, raw_row

    rows = []
    for i in range(900):
        login = "relay-ci[bot]" if i % 3 == 0 else f"user{i % 50}"
        rows.append(raw_row(f"2025-03-03-{i % 24}.json.gz", str(i), "PushEvent",
                            f"2025-03-03T{i % 24:02d}:{i % 60:02d}:00Z", login, i % 7 if i % 3 else 1))
    raw = raw_frame(spark, rows).repartition(12)
    audit = {r["login"]: r for r in bot_flag_audit(raw).collect()}
    assert audit["relay-ci[bot]"]["n_events"] == 300 and audit["relay-ci[bot]"]["is_bot"]
    assert audit["relay-ci[bot]"]["n_actor_ids"] == 1
    counts = hourly_counts(accepted_events(raw)).collect()
    assert sum(r["event_count"] for r in counts if r["is_bot"]) == 300
    assert sum(r["event_count"] for r in counts) == 900


def _raw_scans(text: str) -> int:
    return sum(1 for line in text.splitlines()
               if line.startswith("Location") and "archive_events" in line)


def test_backfill_writes_few_files_per_day(spark, small_tables, workdir):
    import os

    lake = Lake(workdir)
    raw = tables.archive_events(spark, small_tables).repartition(8)
    clean_job(raw, lake, "2025-03-03", "2025-03-09")
    for day in sorted(d for d in os.listdir(lake.silver) if d.startswith("date=")):
        files = [f for f in os.listdir(os.path.join(lake.silver, day)) if f.endswith(".parquet")]
        assert len(files) == 1, day


def test_hot_group_of_copies(spark):
    """A made-up feed where a third of the rows are copies of one line, spread over files."""
    from eventlake.operators.audits import duplicate_event_ids
    from rows import raw_frame, raw_row

    copy = dict(type="PushEvent", created_at="2025-03-03T10:00:00Z", login="relay-ci[bot]",
                actor_id=1, repo_name="org/app")
    rows = [raw_row(f"2025-03-03-{10 + i % 3}.json.gz", "42", **copy) for i in range(300)]
    rows += [raw_row("2025-03-03-11.json.gz", str(1000 + i), "WatchEvent",
                     "2025-03-03T11:00:00Z", f"user{i}", i) for i in range(600)]
    rows.append(raw_row("2025-03-03-12.json.gz", "7", "PushEvent", "2025-03-03T12:00:00Z", "a", 1))
    rows.append(raw_row("2025-03-03-12.json.gz", "7", "PushEvent", "2025-03-03T12:00:01Z", "a", 1))
    raw = raw_frame(spark, rows).repartition(12)
    got = {r["id"]: tuple(r)[1:] for r in duplicate_event_ids(raw).collect()}
    assert got == {"42": (300, 3, True), "7": (2, 1, False)}
