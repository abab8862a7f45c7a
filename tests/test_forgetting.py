"""Erasure of accounts from a small lake of made-up lines, also after a stop at each write."""

from __future__ import annotations

import pytest

from eventlake import schemas
from eventlake.plans import forgetting
from eventlake.plans.batch import Lake, clean_job
from eventlake.sources.lake import archive_raw, read_archive, read_days

DAYS = ("2025-03-03", "2025-03-04")


def line(i, day, actor, login, repo, payload="{}", corrupt=None, created=None):
    """A made-up raw line."""
    return (f"{day}-1.json.gz", corrupt, f"e{i}", "PushEvent", created or f"{day}T01:00:00Z", (actor, login, login, "u", "a"),
            (i, repo, "u"), None, True, payload)


LINES = [
    line(1, DAYS[0], 7, "Ann-Ray", "ann-ray/home"), line(2, DAYS[1], 7, "annray[bot]", "x/y"), line(3, DAYS[1], None, "ANN-RAY", "x/y"),
    line(4, DAYS[0], 8, "bob", "Ann-ray/home"), line(5, DAYS[1], 8, "bob", "bob/ann-ray"), line(6, DAYS[1], 8, "bob", "x/y", '{"to": "ann-ray"}'),
    line(7, DAYS[0], 7, "Ann-Ray", "x/y", created="never"), line(8, DAYS[0], None, None, None, None, '{"login": "Ann-Ray"'), line(9, DAYS[0], 9, None, None)]


def stored(spark, lake):
    rows = lambda df: sorted(map(repr, df.collect()))
    return (rows(read_days(spark, lake.silver, schemas.SILVER)), rows(read_days(spark, lake.quarantine, schemas.REJECT, partition_col="file_date")),
            rows(read_archive(spark, lake.archive)))


def new_lake(spark, path):
    lake = Lake(str(path))
    archive_raw(spark.createDataFrame(LINES, schemas.RAW), lake.archive, *DAYS)
    clean_job(read_archive(spark, lake.archive), lake, *DAYS)
    return lake


def test_erasure_is_whole_lasting_and_restartable(spark, tmp_path, monkeypatch):
    lake = new_lake(spark, tmp_path / "whole")
    report = forgetting.forget(spark, lake, [7])
    assert {str(d): n for d, n in report.items()} == {DAYS[0]: 2, DAYS[1]: 2}
    done = stored(spark, lake)
    text = "\n".join(map("\n".join, done)).lower()
    assert "annray" not in text and text.count("ann-ray") == 2  # bob's own repository is called so, in two layers
    assert [len(part) for part in done] == [7, 2, 9] and sum("is_bot=True" in r for r in done[0]) == 1
    clean_job(read_archive(spark, lake.archive), lake, *DAYS)
    assert stored(spark, lake) == done
    assert forgetting.forget(spark, lake, [7, 12345]) == {} and stored(spark, lake) == done

    write = forgetting.write_days
    for stop in range(4):  # events, quarantine, accounts, archive
        lake, left = new_lake(spark, tmp_path / f"stop{stop}"), [stop]

        def failing(*args):
            if not left[0]:
                raise RuntimeError("stopped")
            left[0] -= 1
            return write(*args)

        monkeypatch.setattr(forgetting, "write_days", failing)
        with pytest.raises(RuntimeError, match="stopped"):
            forgetting.forget(spark, lake, [7])
        monkeypatch.setattr(forgetting, "write_days", write)
        forgetting.forget(spark, lake, [7])
        assert stored(spark, lake) == done


def test_stored_days_are_written_again_once_and_without_a_shuffle(spark, tmp_path, monkeypatch):
    lake, write, plans = new_lake(spark, tmp_path), forgetting.write_days, []

    def recorded(df, path, *args):
        plans.append((path, df._jdf.queryExecution().optimizedPlan().toString()))
        return write(df, path, *args)

    monkeypatch.setattr(forgetting, "write_days", recorded)
    forgetting.forget(spark, lake, [7])
    assert [path for path, _ in plans] == [lake.silver, lake.quarantine, lake.erasures, lake.archive]
    assert not [path for path, plan in plans if path in (lake.silver, lake.archive) and "Repartition" in plan]


@pytest.mark.parametrize("day", DAYS)
def test_erasure_ends_after_a_stop_between_days_of_the_archive(spark, tmp_path, monkeypatch, day):
    whole, lake, write = new_lake(spark, tmp_path / "whole"), new_lake(spark, tmp_path / "part"), forgetting.write_days
    forgetting.forget(spark, whole, [7])

    def one_day(df, path, *args):
        write(df.where(f"file_date = '{day}'") if path == lake.archive else df, path, *args)
        if path == lake.archive:
            raise RuntimeError("stopped")

    monkeypatch.setattr(forgetting, "write_days", one_day)
    with pytest.raises(RuntimeError, match="stopped"):
        forgetting.forget(spark, lake, [7])
    monkeypatch.setattr(forgetting, "write_days", write)
    assert not read_days(spark, lake.erasures, schemas.ERASURE).isEmpty()
    forgetting.forget(spark, lake, [])  # any later run ends it
    assert stored(spark, lake) == stored(spark, whole)
    assert read_days(spark, lake.erasures, schemas.ERASURE).isEmpty()
