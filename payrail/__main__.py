"""Command-line entry point.

    python -m payrail route  --card PATH --wallet PATH --out DIR
    python -m payrail stream --card DIR --wallet DIR --out DIR --checkpoint DIR [--once] [--unsequenced]
    python -m payrail answer --from DIR --totals PATH --counts PATH --out DIR
    python -m payrail query NAME --root DATA_ROOT --out DIR [--staged DIR]
    python -m payrail list

``route`` runs the batch routing job, ``stream`` the resumable stream job,
``answer`` answers lookup requests from the tables that a stream job keeps,
``query`` writes one query's result as Parquet, ``list`` prints the queries.
The Spark session comes from the environment (spark-submit or local defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def available_queries() -> dict:
    from payrail.plans import queries as Q
    from payrail.plans import record_queries as RQ
    from payrail.plans import stream_queries as SQ

    found = {}
    for module in (Q, RQ, SQ):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    found["assign_record_time"] = found.pop("assign_record_time_query")
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="payrail")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("route", help="run the batch routing job")
    r.add_argument("--card", required=True)
    r.add_argument("--wallet", required=True)
    r.add_argument("--out", required=True)
    s = sub.add_parser("stream", help="run the stream job")
    s.add_argument("--card", required=True)
    s.add_argument("--wallet", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    s.add_argument("--unsequenced", action="store_true", help="the feeds have no seq to order them by")
    s.add_argument("--trigger", default="30 seconds")
    a = sub.add_parser("answer", help="answer lookup requests from a stream job's tables")
    a.add_argument("--from", dest="job", required=True, help="the stream job's output folder")
    a.add_argument("--totals", required=True)
    a.add_argument("--counts", required=True)
    a.add_argument("--out", required=True)
    q = sub.add_parser("query", help="write one query's result as Parquet")
    q.add_argument("name")
    q.add_argument("--root", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--staged", default=None)
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_queries().items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0

    spark = SparkSession.builder.appName(f"payrail-{args.command}").getOrCreate()
    if args.command == "route":
        from payrail.plans.routing_job import run_routing_job

        run_routing_job(spark, args.card, args.wallet, args.out)
    elif args.command == "stream":
        from payrail.streaming.job import run_stream_job, start_minutes, start_stream_job

        if args.once:
            run_stream_job(spark, args.card, args.wallet, args.out, args.checkpoint,
                           sequenced=not args.unsequenced)
        else:
            start_minutes(spark, args.out, args.checkpoint, available_now=False, processing_time=args.trigger)
            start_stream_job(spark, args.card, args.wallet, args.out, args.checkpoint,
                             available_now=False, processing_time=args.trigger,
                             sequenced=not args.unsequenced)
            spark.streams.awaitAnyTermination()
    elif args.command == "answer":
        from payrail.config import prepare_session
        from payrail.plans.live_lookups import answer_requests

        requests = [prepare_session(spark).read.parquet(path) for path in (args.totals, args.counts)]
        answer_requests(spark, args.job, *requests).write.mode("overwrite").parquet(args.out)
    else:
        queries = available_queries()
        if args.name not in queries:
            print(f"unknown query {args.name}; see `python -m payrail list`", file=sys.stderr)
            return 2
        fn = queries[args.name]
        kwargs = {"staged": args.staged} if args.staged and "staged" in inspect.signature(fn).parameters else {}
        fn(spark, args.root, **kwargs).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
