"""The bot rule: an account is a bot when its login ends with a literal suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix the feed gives to automation accounts; the test is case-sensitive and
# untrimmed, so "a[BOT]", "a-robot", "a[bot]x" and "a[bot] " are not bots.
BOT_SUFFIX = "[bot]"
#: Stands in raw lines for the name of an erased bot, so that its events still count as a bot's.
ERASED_BOT = "(erased)[bot]"


def is_bot(login: Column | str, suffix: str = BOT_SUFFIX) -> Column:
    """True exactly when ``login`` ends with ``suffix``; a null login is not a bot."""
    login = F.col(login) if isinstance(login, str) else login
    return F.coalesce(login.endswith(F.lit(suffix)), F.lit(False))
