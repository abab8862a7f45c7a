"""Display text for the headline figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_text(per_day: Column | str) -> Column:
    """A daily figure as '1,234/day'; null stays null."""
    per_day = F.col(per_day) if isinstance(per_day, str) else per_day
    return F.concat(F.format_number(per_day, 0), F.lit("/day"))


def delta_text(pct: Column | str) -> Column:
    """A whole percentage as '-12%' or '7%' (no plus sign); null stays null."""
    pct = F.col(pct) if isinstance(pct, str) else pct
    return F.concat(pct.cast("string"), F.lit("%"))
