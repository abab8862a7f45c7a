"""Column functions on hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlake.functions import (
    delta_text,
    dow_name,
    dow_order,
    is_bot,
    parse_event_time,
    parse_feed_key,
    part_of_week,
    utc_date,
    utc_hour,
    value_text,
)

# Event-time texts made up for the test, valid ones and deliberately malformed ones.
TIMES = [
    ("2025-03-05T09:12:44Z", dt.datetime(2025, 3, 5, 9, 12, 44)),
    ("2025-03-05T09:12:44+05:30", dt.datetime(2025, 3, 5, 3, 42, 44)),
    ("2025-03-05T23:12:44-03:00", dt.datetime(2025, 3, 6, 2, 12, 44)),
    ("2025-03-05 09:12:44", dt.datetime(2025, 3, 5, 9, 12, 44)),
    ("2025-03-05T09:12:44.387Z", dt.datetime(2025, 3, 5, 9, 12, 44, 387000)),
    ("2025-03-05T09:12:44", dt.datetime(2025, 3, 5, 9, 12, 44)),
    ("2025-02-30T10:00:00Z", None),
    ("2025-03-05T24:00:00Z", None),
    ("2025-03-05  09:12:44", None),
    ("03/05/2025 10:00", None),
    ("20250305", None),
    ("", None),
    ("unknown", None),
    ("yesterday", None),
    (None, None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "s string")
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got == [want for _, want in TIMES]


def test_parse_event_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2025-03-05 23:30:00",), ("2025-03-05T23:30:00+01:00",)], "s string")
    before = df.select(utc_date(parse_event_time("s")), utc_hour(parse_event_time("s"))).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        during = df.select(
            utc_date(parse_event_time("s")),
            F.unix_micros(utc_hour(parse_event_time("s"))),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in before] == [dt.date(2025, 3, 5), dt.date(2025, 3, 5)]
    assert [r[0] for r in during] == [dt.date(2025, 3, 5), dt.date(2025, 3, 5)]
    hour_2330 = int(dt.datetime(2025, 3, 5, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert during[0][1] == hour_2330
    from eventlake.functions import utc_hour_of_day

    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = [r[0] for r in df.select(utc_hour_of_day(parse_event_time("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours == [23, 22]


def test_bot_rule_is_literal(spark):
    logins = ["a[bot]", "a[BOT]", "a[Bot]", "a-robot", "a[bot]x", "a[bot] ", "[bot]", None, "robot"]
    df = spark.createDataFrame([(x,) for x in logins], "login string")
    got = [r[0] for r in df.select(is_bot("login")).collect()]
    assert got == [True, False, False, False, False, False, True, False, False]


def test_feed_keys(spark):
    # Object names made up for the test, including stray and malformed ones.
    keys = [
        ("2025-03-07-5.json.gz", True, dt.date(2025, 3, 7), 5),
        ("2025-03-07-0.json.gz", True, dt.date(2025, 3, 7), 0),
        ("2025-03-07-23.json.gz", True, dt.date(2025, 3, 7), 23),
        ("2025-03-07-05.json.gz", False, None, None),
        ("2025-03-12-24.json.gz", False, None, None),
        ("2025-03-09-3.json.gz.part", False, None, None),
        ("2025-02-30-3.json.gz", False, None, None),
        ("_landing/README.txt", False, None, None),
        ("2025-03-07-5.JSON.GZ", False, None, None),
    ]
    df = spark.createDataFrame([(k[0],) for k in keys], "k string")
    got = [tuple(r[0]) for r in df.select(parse_feed_key("k")).collect()]
    assert got == [k[1:] for k in keys]


def test_calendar_and_display(spark):
    days = [dt.date(2025, 3, 3) + dt.timedelta(days=i) for i in range(7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(dow_name("d"), dow_order("d"), part_of_week("d")).collect()
    assert [r[0] for r in got] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    assert [r[1] for r in got] == list(range(7))
    assert [r[2] for r in got] == ["weekday"] * 5 + ["weekend"] * 2
    nums = spark.createDataFrame([(1234, -12), (7, 7), (None, None), (1234567, 0)], "v bigint, p bigint")
    texts = nums.select(value_text("v"), delta_text("p")).collect()
    assert [tuple(r) for r in texts] == [("1,234/day", "-12%"), ("7/day", "7%"), (None, None),
                                         ("1,234,567/day", "0%")]


def test_cluster_settings_scale_with_cores():
    from eventlake.session import cluster_settings

    s = cluster_settings(4000)
    assert s["spark.sql.shuffle.partitions"] == "12000"
    assert s["spark.sql.files.maxPartitionBytes"] == "128m"
    assert s["spark.sql.session.timeZone"] == "UTC"


def test_object_store_settings():
    from eventlake.session import s3a_settings

    # Endpoint and keys made up for the test.
    s = s3a_settings("https://objects.example:9000", "key-id", "key-secret")
    assert s["spark.hadoop.fs.s3a.endpoint"] == "https://objects.example:9000"
    assert s["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "true"
    plain = s3a_settings("http://objects.example:9000", "key-id", "key-secret", tls=False)
    assert plain["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
