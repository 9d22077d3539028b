"""Command line: ``python -m rivulet <job> [options]`` launches a job on the active Spark configuration.

Streaming jobs run until stopped, or with ``--once`` until everything landed so far is processed.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from rivulet.operators.prices import DEFAULT_START, DEFAULT_TICKERS
from rivulet.session import configure
from rivulet.streaming import jobs, sources


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rivulet")
    sub = parser.add_subparsers(dest="job", required=True)

    def streaming(name: str, help_text: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
        p.add_argument("--once", action="store_true", help="process what has landed, then stop")
        p.add_argument("--max-files-per-trigger", type=int,
                       help="files per micro-batch, to bound each batch of a backfill; counts see each as one delivery")
        return p

    counts = streaming("windowed-counts", "messages per key per tumbling window, appended once per window")
    counts.add_argument("--log", required=True, help="folder of the message log")
    counts.add_argument("--table", required=True, help="counts table folder")
    counts.add_argument("--window-seconds", type=int, default=60)
    counts.add_argument("--lateness-seconds", type=int, default=5)
    counts.add_argument("--key", default="source")
    counts.add_argument("--on-error", choices=[jobs.FAIL, jobs.QUARANTINE], default=jobs.FAIL)
    counts.add_argument("--rejects", help="quarantine table folder")
    counts.add_argument("--legacy", action="store_true", help="write processing_time, key and count only")

    export = streaming("export-raw", "decode and type every message into the raw post table")
    export.add_argument("--log", required=True)
    export.add_argument("--table", required=True)
    export.add_argument("--on-error", choices=[jobs.FAIL, jobs.QUARANTINE], default=jobs.FAIL)
    export.add_argument("--rejects")

    ingest = streaming("ingest-feed", "publish feed posts holding the keyword to the message log")
    ingest.add_argument("--feed", required=True, help="folder of landed feed files")
    ingest.add_argument("--log", required=True)
    ingest.add_argument("--keyword", default="data", help="every word must occur as a whole word")
    ingest.add_argument("--text", action="store_true", help="the feed folder holds JSON-lines text files")

    snapshot = sub.add_parser("price-snapshot", help="pivot daily bars, stage CSV, replace the snapshot")
    snapshot.add_argument("--tables", required=True, help="folder holding daily_bars.parquet")
    snapshot.add_argument("--snapshot", required=True, help="snapshot table folder")
    snapshot.add_argument("--start", type=dt.date.fromisoformat, default=DEFAULT_START)
    snapshot.add_argument("--end", type=dt.date.fromisoformat, help="exclusive; default the run date")
    snapshot.add_argument("--tickers", default=",".join(DEFAULT_TICKERS))
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"rivulet-{args.job}").getOrCreate())
    if args.job == "price-snapshot":
        from rivulet.plans.prices import price_snapshot
        tickers = [t for t in args.tickers.split(",") if t]
        price_snapshot(spark, args.tables, args.snapshot, start=args.start, end=args.end, tickers=tickers)
        return
    trigger = {"availableNow": True} if args.once else None
    if args.job == "windowed-counts":
        log = sources.message_stream(spark, args.log, args.max_files_per_trigger)
        queries = jobs.start_windowed_counts(
            log, args.table, args.checkpoint, seconds=args.window_seconds, lateness_seconds=args.lateness_seconds,
            key=args.key, on_error=args.on_error, rejects_path=args.rejects, with_bounds=not args.legacy,
            trigger=trigger)
    elif args.job == "export-raw":
        log = sources.message_stream(spark, args.log, args.max_files_per_trigger)
        queries = jobs.start_export_raw(log, args.table, args.checkpoint, on_error=args.on_error,
                                        rejects_path=args.rejects, trigger=trigger)
    else:
        reader = sources.feed_text_stream if args.text else sources.feed_table_stream
        lines = reader(spark, args.feed, args.max_files_per_trigger)
        queries = [jobs.start_publish(lines, args.log, args.checkpoint, rule=args.keyword, trigger=trigger)]
    jobs.run_until_caught_up(queries)


if __name__ == "__main__":
    main()
