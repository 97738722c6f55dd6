"""Run one job, or the live ingest, from the command line.

    python -m eventlens list
    python -m eventlens run daily_kpis --root /data/archive --out /data/reports/daily_kpis
    python -m eventlens run metrics_top_n --root /data/archive --param dimension=event_type --param duration=1h
    python -m eventlens ingest --folder /data/landing --tables /data/live
    python -m eventlens ingest --broker host:9092 --topic app-events --tables /data/live --trigger-seconds 10

Without ``--out`` the first rows are printed. ``--param name=value`` passes a
job parameter (numbers are converted; everything else stays text). ``ingest``
keeps both metrics tables and the dead letters current until one of them stops,
and goes on where it stopped when started again.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from eventlens.plans import jobs
from eventlens.sources.stream import archive_stream, broker_stream
from eventlens.streaming.ingest import IngestTables, run_ingest

_SUFFIX = "_job"


def available() -> dict:
    return {
        name[: -len(_SUFFIX)]: fn
        for name, fn in vars(jobs).items()
        if name.endswith(_SUFFIX) and callable(fn) and not name.startswith("_")
    }


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the archived tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    live = sub.add_parser("ingest", help="keep metrics and dead letters current from one message source")
    source = live.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="folder in which message files arrive")
    source.add_argument("--broker", help="host:port of a Kafka broker")
    live.add_argument("--topic", default="app-events")
    live.add_argument("--tables", required=True, help="folder for the tables and their checkpoints")
    live.add_argument("--trigger-seconds", type=float, default=30)
    live.add_argument("--once", action="store_true", help="end when all messages there have been read")
    args = parser.parse_args(argv)

    if args.command == "ingest":
        spark = SparkSession.builder.appName("eventlens-ingest").getOrCreate()
        messages = archive_stream(spark, args.folder) if args.folder else broker_stream(spark, args.broker, args.topic)
        run_ingest(messages, IngestTables(args.tables), args.trigger_seconds, args.once, copies=bool(args.folder))
        return

    registry = available()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"eventlens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
