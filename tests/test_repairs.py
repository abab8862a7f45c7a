"""Jobs that mend stored tables: redelivered files, misfiled events and double loads."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from eventlake import schemas
from eventlake.plans import redelivery, replay, served_repair
from eventlake.plans.batch import Lake, clean_job, import_served_snapshot
from eventlake.sources import lake as storage
from eventlake.sources.lake import read_days
from rows import fact_frame, fact_row, raw_frame, raw_row

DAY14, DAY15, DAY16 = "2025-01-14", "2025-01-15", "2025-01-16"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _tables(spark, lake):
    layers = {"silver": schemas.SILVER, "replayed": schemas.REPLAYED, "gold": schemas.GOLD, "served": schemas.FACT,
              "withheld": schemas.FACT}
    found = {name: _rows(read_days(spark, getattr(lake, name), schema)) for name, schema in layers.items()}
    return found | {"quarantine": _rows(read_days(spark, lake.quarantine, schemas.REJECT, partition_col="file_date"))}


def _first(spark):
    # Made-up feed: the file of the 14th is half broken, an event of the 15th has no type, the 16th has one event.
    return raw_frame(spark, [
        raw_row(f"{DAY14}-9.json.gz", "1", "PushEvent", f"{DAY14}T09:00:00Z", "ann", 1),
        raw_row(f"{DAY14}-9.json.gz", corrupt="{broken"),
        raw_row(f"{DAY15}-9.json.gz", "2", None, f"{DAY15}T09:00:00Z", "bo", 2),
        raw_row(f"{DAY15}-10.json.gz", "3", "PushEvent", f"{DAY15}T10:00:00Z", "bo", 2),
        raw_row(f"{DAY16}-9.json.gz", "4", "PushEvent", f"{DAY16}T09:00:00Z", "bo", 2),
    ])


def _again(spark):
    # Made-up corrections: the 14th is mended, the 16th has only a broken line now, an hour of the 15th is new.
    return raw_frame(spark, [
        raw_row(f"{DAY14}-9.json.gz", "1", "PushEvent", f"{DAY14}T09:00:00Z", "ann", 1),
        raw_row(f"{DAY14}-9.json.gz", "5", "WatchEvent", f"{DAY14}T09:30:00Z", "cy", 3),
        raw_row(f"{DAY15}-11.json.gz", "6", "PushEvent", f"{DAY15}T11:00:00Z", "bo", 2),
        raw_row(f"{DAY16}-9.json.gz", corrupt="{broken"),
    ])


def _loaded(spark, root):
    lake = Lake(root)
    clean_job(_first(spark), lake, DAY14, DAY16)
    import_served_snapshot(fact_frame(spark, [fact_row("2025-01-13", 9, "PushEvent", False, 5)] * 2
                                      + [fact_row(d, 9, "PushEvent", False, 99) for d in (DAY14, DAY15, DAY16)]), lake)
    return lake


def _stop_at_write(monkeypatch, n):
    """Make the ``n``-th write of a layer fail, as when a job is stopped there."""
    write, seen = storage.write_days, []

    def stopping(*args, **kwargs):
        seen.append(1)
        if len(seen) == n:
            raise RuntimeError("stopped")
        return write(*args, **kwargs)

    monkeypatch.setattr(storage, "write_days", stopping)


def test_redelivered_days_follow_their_corrected_files(spark, workdir):
    lake = _loaded(spark, workdir)
    report = redelivery.take_in_redelivered(_first(spark), _again(spark), lake)
    assert (report.files, len(report.days), report.withheld) == (3, 3, 1)
    served = Counter({tuple(fact_row("2025-01-13", 9, "PushEvent", False, 5)): 2})
    served.update(tuple(fact_row(*r)) for r in [
        (DAY14, 9, "PushEvent", False, 1), (DAY14, 9, "WatchEvent", False, 1),
        (DAY15, 10, "PushEvent", False, 1), (DAY15, 11, "PushEvent", False, 1)])
    found = _tables(spark, lake)
    assert found["served"] == served
    assert sorted(r[0] for r in found["silver"]) == ["1", "2", "3", "5", "6"]
    assert [r[0] for r in found["quarantine"]] == [f"{DAY16}-9.json.gz"]
    redelivery.take_in_redelivered(_first(spark), _again(spark), lake)
    assert _tables(spark, lake) == found


@pytest.mark.parametrize("step", [1, 2, 3, 4, 5])
def test_redelivery_stopped_at_any_write_is_completed_by_the_next_run(spark, workdir, monkeypatch, step):
    whole, stopped = _loaded(spark, f"{workdir}/a"), _loaded(spark, f"{workdir}/b")
    redelivery.take_in_redelivered(_first(spark), _again(spark), whole)
    with monkeypatch.context() as m:
        _stop_at_write(m, step)
        with pytest.raises(RuntimeError, match="stopped"):
            redelivery.take_in_redelivered(_first(spark), _again(spark), stopped)
    redelivery.take_in_redelivered(_first(spark), _again(spark), stopped)
    assert _tables(spark, stopped) == _tables(spark, whole)


def _late(spark):
    # Made-up late lines: one twice, one that its own day has too, one like it but for the account, one of a day without files.
    return raw_frame(spark, [
        raw_row(f"{DAY14}-9.json.gz", "1", "PushEvent", f"{DAY14}T09:00:00Z", "ann", 1),
        raw_row(f"{DAY15}-0.json.gz", "1", "PushEvent", f"{DAY14}T09:00:00Z", "ann", 1),
        raw_row(f"{DAY15}-0.json.gz", "1", "PushEvent", f"{DAY14}T09:00:00Z", "ann", 7),
        raw_row(f"{DAY15}-0.json.gz", "2", "PushEvent", f"{DAY14}T23:00:00Z", "bo", 2),
        raw_row(f"{DAY15}-1.json.gz", "2", "PushEvent", f"{DAY14}T23:00:00Z", "bo", 2),
        raw_row(f"{DAY15}-1.json.gz", "3", "PushEvent", "2025-01-02T23:00:00Z", "bo", 2),
        raw_row(f"{DAY15}-1.json.gz", "4", "PushEvent", "never", "bo", 2),
    ])


@pytest.mark.parametrize("step", [None, 1, 2, 3])
def test_misfiled_events_are_replayed_once(spark, workdir, monkeypatch, step):
    lake = Lake(workdir)
    clean_job(_late(spark), lake, DAY14, DAY15)
    if step:
        with monkeypatch.context() as m:
            _stop_at_write(m, step)
            with pytest.raises(RuntimeError, match="stopped"):
                replay.replay_misfiled(_late(spark), lake)
    report = replay.replay_misfiled(_late(spark), lake)
    found = _tables(spark, lake)
    assert report.events == 3 and report.days == [dt.date(2025, 1, 2), dt.date(2025, 1, 14)]
    assert sorted((r[0], r[4]) for r in found["replayed"]) == [("1", 7), ("2", 2), ("3", 2)]
    assert {(r[0].day, r[0].hour): r[3] for r in found["gold"]} == {(2, 23): 1, (14, 9): 2, (14, 23): 1}
    # The line that its own day has, and the one without a time, stay refused.
    assert sorted(r[1] for r in found["quarantine"]) == ["1", "4"]
    replay.replay_misfiled(_late(spark), lake)
    assert _tables(spark, lake) == found


def test_cleaning_a_day_takes_its_replays_back(spark, workdir):
    lake = Lake(workdir)
    clean_job(_late(spark), lake, DAY14, DAY15)
    replay.replay_misfiled(_late(spark), lake)
    clean_job(_late(spark), lake, DAY14, DAY14)
    assert {r[7] for r in _tables(spark, lake)["replayed"]} != set()
    assert all(r["date"].day == 2 for r in read_days(spark, lake.replayed, schemas.REPLAYED).collect())


def test_double_loads_are_repaired_once(spark, workdir):
    lake = Lake(workdir)
    one, other = fact_row(DAY14, 9, "PushEvent", False, 5), fact_row(DAY14, 9, "PushEvent", False, 6)
    import_served_snapshot(fact_frame(spark, [one, one, one, other, fact_row(DAY15, 9, "PushEvent", False, 5),
                                              fact_row(DAY15, 9, "pushEvent", False, 5)]), lake)
    report = served_repair.repair_served(spark, lake)
    assert report.removed == {dt.date(2025, 1, 14): 2} and report.differing_keys == 1
    after, place = _tables(spark, lake)["served"], storage.stored_at(spark, lake.served)
    assert after == Counter(after.keys()) and len(after) == 4
    assert served_repair.repair_served(spark, lake).removed == {}
    assert storage.stored_at(spark, lake.served) == place
