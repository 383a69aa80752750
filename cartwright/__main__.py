"""Command line: run a retail job by name.

    python -m cartwright JOB --input TABLE=PATH[:FORMAT[:SEP]] ... --output PATH
                         [--format F] [--compression C] [--sep S] [--mode M] [--param K=V ...]
    python -m cartwright JOB --input ... --explain      (print the physical plan only)
    python -m cartwright stream_order_feed --input SOURCE --output TARGET --checkpoint DIR
                         [--trigger "1 minute" | --available-now]
    python -m cartwright report NAME --tables SRC --output PATH [--format F] [--param K=V ...]
    python -m cartwright --list
"""

from __future__ import annotations

import argparse
import json

from cartwright.plans.exports import JOBS


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwright", description="Run a retail job by name.")
    parser.add_argument("job", nargs="?", help="job name (see --list), or 'report'")
    parser.add_argument("report", nargs="?", help="report name, after 'report'")
    parser.add_argument("--tables", help="report: folder of <table>.parquet files, or catalog:<database>")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--input", action="append", default=[], metavar="TABLE=PATH[:FORMAT[:SEP]]")
    parser.add_argument("--output", metavar="PATH", help="output folder, or table name for --format table")
    parser.add_argument("--format", dest="output_format")
    parser.add_argument("--compression")
    parser.add_argument("--sep")
    parser.add_argument("--mode", choices=["overwrite", "errorifexists"])
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--explain", action="store_true", help="print the physical plan and exit")
    parser.add_argument("--checkpoint", help="stream_order_feed: folder holding the stream's progress")
    parser.add_argument("--trigger", default="1 minute", help="stream_order_feed: processing-time trigger")
    parser.add_argument("--available-now", action="store_true",
                        help="stream_order_feed: process what has arrived, then stop")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {job.doc} Reads {', '.join(job.tables)}.")
        print("stream_order_feed: Continuously append parsed order-feed JSON files to a Parquet folder.")
        from cartwright.plans.registry import report_names
        print("reports (run with 'report NAME --tables ...'): " + ", ".join(report_names()))
        return 0
    if args.job == "report":
        return _report(parser, args)
    if args.job == "stream_order_feed":
        return _stream(parser, args)
    if not args.output and not args.explain:
        parser.error("--output is required")
    from cartwright.plans.registry import plan_by_name, run_by_name
    from cartwright.session import build_session

    spark = build_session(f"cartwright-{args.job}", args.master)
    inputs = dict(item.split("=", 1) for item in args.input)
    params = {k: _value(v) for k, v in (item.split("=", 1) for item in args.param)}
    if args.explain:
        plan_by_name(spark, args.job, inputs, params).explain("formatted")
        return 0
    run_by_name(spark, args.job, inputs, args.output, args.output_format, args.compression,
                args.sep, args.mode, params)
    print(f"{args.job}: wrote {args.output}")
    return 0


def _report(parser: argparse.ArgumentParser, args) -> int:
    if not args.report or not args.tables or not args.output:
        parser.error("report needs a report name, --tables and --output")
    from cartwright.plans.registry import run_report
    from cartwright.session import build_session

    spark = build_session(f"cartwright-{args.report}", args.master)
    params = {k: _value(v) for k, v in (item.split("=", 1) for item in args.param)}
    run_report(spark, args.report, args.tables, args.output, args.output_format or "parquet",
               args.compression, args.sep or ",", args.mode or "overwrite", params)
    print(f"{args.report}: wrote {args.output}")
    return 0


def _stream(parser: argparse.ArgumentParser, args) -> int:
    if len(args.input) != 1 or not args.output or not args.checkpoint:
        parser.error("stream_order_feed needs one --input, --output and --checkpoint")
    from cartwright.session import build_session
    from cartwright.streaming import start_order_feed_ingest

    spark = build_session("cartwright-stream_order_feed", args.master)
    source = args.input[0].split("=", 1)[-1]
    query = start_order_feed_ingest(spark, source, args.output, args.checkpoint,
                                    available_now=args.available_now, processing_time=args.trigger)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
