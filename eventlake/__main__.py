"""Command line: ``spark-submit -m eventlake ...`` or ``python -m eventlake ...``.

    python -m eventlake pipeline --landing s3a://landing --lake s3a://lake/events \\
        --start 2025-03-03 --end 2025-03-30 [--feed-url https://...] [--snapshot path]
    python -m eventlake report weekend_change --tables /data/tables [--output path]
    python -m eventlake report weekend_change --lake s3a://lake/events
    python -m eventlake stream --landing s3a://landing --lake s3a://lake/events \
        --checkpoints s3a://lake/_checkpoints [--publish] [--once]

``pipeline`` runs the daily batch for a range (fetch when a feed URL is given,
clean, aggregate, publish into the lake's served table).  ``report`` runs one
report or job of ``eventlake.plans`` over a tables folder, or a report on served
counts over the pipeline's lake, and shows or writes it.
``stream`` cleans and counts hourly files as they land, continuously (or once
over what has landed, with ``--once``); with ``--publish`` each touched day is
also replaced in the served table.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from contextlib import nullcontext
from dataclasses import asdict

from pyspark.sql import SparkSession

from eventlake.plans import (
    batch,
    continuous,
    dimension_updates,
    feed_audits,
    feed_reports,
    lake_versions,
    landing_checks,
    people_reports,
    quarantine,
    redelivery,
    replay,
    served_repair,
    served_reports,
)
from eventlake.plans.batch import Lake
from eventlake.plans.pipeline import run_pipeline
from eventlake.session import configure
from eventlake.sources.jdbc import JdbcTarget
from eventlake.sources.versions import held
from eventlake.streaming.clean_stream import start_clean_stream
from eventlake.streaming.hourly_stream import start_hourly_stream
from eventlake.streaming.sources import feed_file_stream

REPORT_MODULES = [served_reports, feed_reports, feed_audits, quarantine, landing_checks,
                  dimension_updates, batch, continuous, people_reports, redelivery, replay,
                  served_repair, lake_versions]


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventlake")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("pipeline", help="fetch, clean, aggregate and publish a date range")
    p.add_argument("--landing", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--start", required=True)
    p.add_argument("--end", required=True)
    p.add_argument("--feed-url")
    p.add_argument("--snapshot", help="Parquet snapshot that seeds the served table")
    p.add_argument("--jdbc-url", help="publish to this database instead of the served table")
    p.add_argument("--jdbc-table", default="fact_event_counts")
    p.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE",
                   help="connection property such as user=loader or driver=org.postgresql.Driver")
    p.add_argument("--jdbc-properties-file",
                   help="file of KEY=VALUE lines (keeps the password off the command line)")
    r = sub.add_parser("report", help="run one report over a tables folder")
    r.add_argument("name")
    place = r.add_mutually_exclusive_group(required=True)
    place.add_argument("--tables", help="folder of Parquet tables")
    place.add_argument("--lake", help="lake of the pipeline, for reports on served counts")
    r.add_argument("--output", help="write the result as Parquet here instead of showing it")
    r.add_argument("--start", help="first date, for jobs over a date range")
    r.add_argument("--end", help="last date, for jobs over a date range")
    st = sub.add_parser("stream", help="clean and count landed files continuously")
    st.add_argument("--landing", required=True)
    st.add_argument("--lake", required=True)
    st.add_argument("--checkpoints", required=True)
    st.add_argument("--publish", action="store_true", help="replace touched days in served")
    st.add_argument("--once", action="store_true", help="process what has landed, then stop")
    st.add_argument("--max-files-per-trigger", type=int, default=24)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s %(message)s")

    spark = configure(SparkSession.builder.appName(f"eventlake-{args.command}").getOrCreate())
    if args.command == "pipeline":
        snapshot = spark.read.parquet(args.snapshot) if args.snapshot else None
        jdbc = None
        if args.jdbc_url:
            items = list(args.jdbc_property)
            if args.jdbc_properties_file:
                with open(args.jdbc_properties_file, encoding="utf-8") as fh:
                    items += [line.strip() for line in fh if "=" in line and not line.startswith("#")]
            props = dict(item.split("=", 1) for item in items)
            jdbc = JdbcTarget(args.jdbc_url, args.jdbc_table, props)
        report = run_pipeline(spark, args.landing, args.lake, args.start, args.end,
                              base_url=args.feed_url, served_snapshot=snapshot, jdbc=jdbc)
        print(json.dumps(asdict(report), default=str))
    elif args.command == "stream":
        lake = Lake(args.lake.rstrip("/"))
        source = lambda: feed_file_stream(spark, args.landing, args.max_files_per_trigger)
        # Streams write folders per batch, so they have their own layers.
        own = Lake(f"{lake.root}/stream")
        queries = [start_clean_stream(source(), own.silver, own.quarantine,
                                      f"{args.checkpoints}/clean", available_now=args.once)]
        queries.append(start_hourly_stream(source(), own.gold, f"{args.checkpoints}/hourly",
                                           served_path=lake.served if args.publish else None,
                                           available_now=args.once))
        for query in queries:
            query.awaitTermination()
    else:
        fn = _report(args.name)
        params = inspect.signature(fn).parameters
        kwargs = {k: getattr(args, k) for k in ("start", "end")
                  if getattr(args, k) is not None and k in params}
        # A stream may publish and clean up while the report runs.
        with held(spark, f"{args.lake.rstrip('/')}/served") if args.lake else nullcontext():
            df = fn(spark, args.tables or args.lake, **kwargs)
            if args.output:
                df.write.mode("overwrite").parquet(args.output)
            else:
                df.show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
