"""Erasing accounts from raw lines and typed events without changing any count.

Names compare as whole text in which A to Z equal a to z.  An erased event keeps its
time, type and bot flag; what tells who acted, or whose repository it was, becomes null.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.bots import ERASED_BOT, is_bot

ERASED_TEXT = "(erased)"


def _plain(name: Column) -> Column:
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def _any(*tests: Column) -> Column:
    """Whether a test is true; unknown counts as false."""
    return F.greatest(F.lit(False), *tests)


def account_names(raw: DataFrame, ids: list[int]) -> set[str]:
    """Every name that raw lines show with one of the account ids (a few per account)."""
    logins = raw.where(F.col("actor.id").isin(ids)).select(_plain(F.col("actor.login")).alias("name")).distinct()
    return {r["name"] for r in logins.collect() if r["name"] is not None}


def _owned(repo_name: str, names: set[str]) -> Column:
    return _plain(F.substring_index(repo_name, "/", 1)).isin(list(names))


def erased_events(events: DataFrame, ids: list[int], names: set[str]) -> DataFrame:
    """Typed events after the erasure, with ``changed`` for those that named an account."""
    acted = _any(F.col("actor_id").isin(ids), _plain(F.col("actor_login")).isin(list(names)))
    owned = _any(_owned("repo_name", names))
    seen = [F.col(c).isNotNull() for c in ("id", "actor_login", "actor_id")]
    gone = {c: F.when(~acted, F.col(c)) for c in ("id", "actor_login", "actor_id")} | {"repo_name": F.when(~owned, F.col("repo_name"))}
    return events.select(*[gone.get(c, F.col(c)).alias(c) for c in events.columns], ((acted & _any(*seen)) | owned).alias("changed"))


def erased_lines(raw: DataFrame, ids: list[int], names: set[str]) -> DataFrame:
    """Raw lines after the erasure, with ``changed`` for those that named an account.

    Cleaning them gives what ``erased_events`` makes of the cleaned lines before.  Payloads
    and unreadable lines that mention a name go as a whole; a line stays unreadable.
    """
    acted = _any(F.col("actor.id").isin(ids), _plain(F.col("actor.login")).isin(list(names)))
    owned = _any(_owned("repo.name", names))
    member = _any(_plain(F.col("org.login")).isin(list(names)))
    words = "|".join(re.escape(n) for n in sorted(names) if n)
    mentions = lambda c: _any(F.col(c).rlike(rf"(?i)(?<![A-Za-z0-9-])(?:{words})(?![A-Za-z0-9-])")) if words else F.lit(False)
    nobody = F.struct(F.lit(None).cast("long").alias("id"), F.when(is_bot(F.col("actor.login")), ERASED_BOT).alias("login"),
                      *[F.lit(None).cast("string").alias(c) for c in ("display_login", "url", "avatar_url")])
    new = {
        "id": F.when(~acted, F.col("id")),
        "actor": F.when(acted, nobody).otherwise(F.col("actor")),
        "repo": F.when(~owned, F.col("repo")),
        "org": F.when(~member, F.col("org")),
        "payload": F.when(~(acted | owned | mentions("payload")), F.col("payload")),
        "corrupt_record": F.when(mentions("corrupt_record"), ERASED_TEXT).otherwise(F.col("corrupt_record")),
    }
    changed = acted | owned | member | mentions("payload") | mentions("corrupt_record")
    return raw.select(*[new.get(c, F.col(c)).alias(c) for c in raw.columns], changed.alias("changed"))
