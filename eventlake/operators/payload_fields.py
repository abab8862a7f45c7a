"""The fields inside event payloads, to notice when the feed changes its format."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.feed_keys import file_date

#: Fields that a task sums up before it passes their counts on.
MOST_FIELDS = 100_000


class _Members(list):
    """An object's members as (name, value) pairs, so that repeated names stay."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Numbers are only told from other values, never read, so their size does not matter.
_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_int=len, parse_float=len, parse_constant=_refuse)
_KINDS = {_Members: "object", list: "array", str: "string", int: "number", bool: "boolean", type(None): "null"}


def places(payload: str) -> set[tuple[str, str]]:
    """Path and kind of every value in a payload; ``$`` and ``invalid`` if it is not JSON.

    So is JSON that is nested deeper than the parser can follow (thousands of levels).
    """
    try:
        left = [("$", _DECODER.decode(payload))]
    except (ValueError, RecursionError):
        return {("$", "invalid")}
    found = set()
    while left:
        path, value = left.pop()
        kind = _KINDS[type(value)]
        found.add((path, kind))
        if kind == "object":
            left += [(f"{path}.{name}", member) for name, member in value]
        elif kind == "array":
            left += [(f"{path}[]", element) for element in value]
    return found


def payload_fields(raw: DataFrame) -> DataFrame:
    """Per event type, path and kind of value: rows that have it, and its first and last file date.

    Counts every raw row with a payload, refused and repeated ones too.  Tasks sum up
    their rows before the shuffle.  Half characters in names become U+FFFD.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, int] = {}
        for batch in batches:
            for kind, day, payload in zip(*(c.to_pylist() for c in batch.columns)):
                for place in places(payload):
                    key = (kind, day, *place)
                    sums[key] = sums.get(key, 0) + 1
                if len(sums) > MOST_FIELDS:
                    yield as_rows(sums)
                    sums = {}
        yield as_rows(sums)

    def as_rows(sums: dict[tuple, int]) -> pa.RecordBatch:
        types, days, paths, kinds = zip(*sums) if sums else ((), (), (), ())
        paths = [p.encode("utf-16", "surrogatepass").decode("utf-16", "replace") for p in paths]
        return pa.record_batch([pa.array(types, pa.string()), pa.array(days, pa.date32()), pa.array(paths, pa.string()),
                                pa.array(kinds, pa.string()), pa.array(sums.values(), pa.int64())],
                               ["event_type", "day", "path", "kind", "n"])

    return (raw.where("payload is not null").select("type", file_date("source_file").alias("day"), "payload")
            .mapInArrow(count, "event_type string, day date, path string, kind string, n long")
            .groupBy("event_type", "path", "kind")
            .agg(F.sum("n").alias("n_rows"), F.min("day").alias("first_date"), F.max("day").alias("last_date")))
