"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from eventlake import schemas


def raw_row(source_file, id=None, type=None, created_at=None, login=None, actor_id=None,
            repo_name=None, corrupt=None, actor=True):
    actor_struct = (actor_id, login, login, None, None) if actor else None
    repo = (None, repo_name, None) if repo_name is not None else None
    return (source_file, corrupt, id, type, created_at, actor_struct, repo, None, True, None)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW)


def fact_row(day: str, hour: int, event_type: str, is_bot: bool, count: int):
    d = dt.date.fromisoformat(day)
    return (dt.datetime(d.year, d.month, d.day, hour), event_type, is_bot, count, d)


def fact_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.FACT)
