"""Fields of payloads, over small made-up payloads, some of them broken on purpose."""

from __future__ import annotations

import datetime as dt

import pytest

from eventlake.operators import payload_fields
from eventlake.operators.payload_fields import places


@pytest.mark.parametrize("payload, expected", [
    ('{"a": [{"b": 1}, {"b": null}, 2.5e3], "a": "x"}', {
        ("$", "object"), ("$.a", "array"), ("$.a", "string"), ("$.a[]", "object"), ("$.a[]", "number"), ("$.a[].b", "number"), ("$.a[].b", "null")}),
    (' [true, []] ', {("$", "array"), ("$[]", "boolean"), ("$[]", "array")}),
    ('{"\\u0061.b": 1, "a": {"b": 2}, "": 0}', {("$", "object"), ("$.a.b", "number"), ("$.a", "object"), ("$.", "number")}),
    ("1" * 5000, {("$", "number")}),
    *[(bad, {("$", "invalid")}) for bad in ("", "NaN", "[-Infinity]", "{'a': 1}", "[1,]", "01", '"\t"', "{} {}", "[" * 200_000)],
])
def test_places(payload, expected):
    assert places(payload) == expected


def test_rows_are_counted_once_per_field(spark, monkeypatch):
    monkeypatch.setattr(payload_fields, "MOST_FIELDS", 3)
    rows = [("2025-03-04-1.json.gz", "A", '{"x": [1, 2]}'), ("2025-03-03-1.json.gz", "A", '{"x": [3]}'), ("notes", "A", '{"x": 1}'),
            ("2025-03-03-1.json.gz", None, "oops"), ("2025-03-05-1.json.gz", "A", None), ("notes", "B", '{"\\ud800": 1}')]
    rows += rows[:1]
    found = payload_fields.payload_fields(spark.createDataFrame(rows, "source_file string, type string, payload string"))
    third, fourth = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
    assert {tuple(r) for r in found.collect()} == {
        ("A", "$", "object", 4, third, fourth), ("A", "$.x", "array", 3, third, fourth), ("A", "$.x[]", "number", 3, third, fourth),
        ("A", "$.x", "number", 1, None, None), (None, "$", "invalid", 1, third, third),
        ("B", "$", "object", 1, None, None), ("B", "$.�", "number", 1, None, None)}
