"""Command line: run a job or print a report.

    python -m courtline daily-refresh --feeds DIR --warehouse DIR
    python -m courtline load --feeds DIR --warehouse DIR [--season YYYY-YY]
    python -m courtline metrics --warehouse DIR
    python -m courtline outliers --warehouse DIR
    python -m courtline stream --feeds DIR --landing DIR --warehouse DIR --checkpoint DIR [--once]
    python -m courtline report NAME (--feeds DIR | --warehouse DIR) [--limit N]

With ``--warehouse`` a report shows what the last refresh, load or stream stored.

A scheduler runs these as plain ``python -m courtline ...`` (or through
``spark-submit`` of this module); the master and cluster settings come from
``spark-defaults.conf`` or the submitting environment.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import SparkSession

from courtline.plans import catalog, jobs, stored
from courtline.session import build_session
from courtline.sources import FeedPaths, Warehouse


def _reports(module: ModuleType) -> dict[str, Callable]:
    """The public functions that ``module`` itself defines, by name."""
    own = {name: f for name, f in vars(module).items() if getattr(f, "__module__", "") == module.__name__}
    return {name: f for name, f in sorted(own.items()) if callable(f) and not name.startswith("_")}


def _loaded(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse under ``root``, which must hold game logs: a mistyped path must not read as an empty one."""
    wh = Warehouse(spark, root)
    if not wh.exists("game_logs"):
        sys.exit(f"courtline: no game_logs are stored under {root}")
    return wh


FEED_REPORTS = _reports(catalog)
STORED_REPORTS = _reports(stored)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="courtline")
    sub = parser.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily-refresh", help="landed feeds to the six stored tables")
    daily.add_argument("--feeds", required=True)
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--run-tag")

    load = sub.add_parser("load", help="merge the landed feed into the warehouse's game_logs")
    load.add_argument("--feeds", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--season", help="merge this season's deliveries only, such as 2024-25")

    for name, what in (("metrics", "rolling stats and season summaries"), ("outliers", "hot and cold labels")):
        sub.add_parser(name, help=f"rebuild {what} from the stored tables").add_argument("--warehouse", required=True)

    stream = sub.add_parser("stream", help="continuous ingestion of landed files")
    stream.add_argument("--feeds", required=True, help="folder with raw_teams, raw_players and stored_game_logs")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--once", action="store_true", help="stop when caught up")

    report = sub.add_parser("report", help="print a query over a data folder or over the stored tables")
    report.add_argument("name", choices=sorted(FEED_REPORTS | STORED_REPORTS))
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--feeds")
    source.add_argument("--warehouse")
    report.add_argument("--limit", type=int, default=20)

    args = parser.parse_args(argv)
    if args.command == "report" and args.name not in (STORED_REPORTS if args.warehouse else FEED_REPORTS):
        parser.error(f"{args.name} is not a report over {'stored tables' if args.warehouse else 'feeds'}")
    spark = build_session(app_name=f"courtline-{args.command}")
    try:
        if args.command == "daily-refresh":
            jobs.daily_refresh(spark, FeedPaths(args.feeds), Warehouse(spark, args.warehouse), args.run_tag).show()
        elif args.command == "load":
            wh = Warehouse(spark, args.warehouse)
            report_row = jobs.load_game_logs(spark, FeedPaths(args.feeds), wh, season=args.season)
            report_row.to_frame(spark).show()
        elif args.command == "stream":
            from courtline.streaming import game_logs as log_stream

            feeds = FeedPaths(args.feeds)
            wh = Warehouse(spark, args.warehouse)
            if not wh.exists("players"):
                jobs.load_reference_data(spark, feeds, wh, cascade=False)
            previous = feeds.stored(spark) if not wh.exists("game_logs") else None
            query = log_stream.run_game_log_stream(
                spark, args.landing, wh, args.checkpoint, stored=previous, available_now=args.once
            )
            if not args.once:
                query.awaitTermination()
        elif args.command == "metrics":
            jobs.compute_metrics(spark, _loaded(spark, args.warehouse)).show()
        elif args.command == "outliers":
            print(jobs.detect_outliers(spark, _loaded(spark, args.warehouse)).rows, "players labelled")
        elif args.warehouse:
            STORED_REPORTS[args.name](_loaded(spark, args.warehouse)).show(args.limit, truncate=False)
        else:
            FEED_REPORTS[args.name](spark, args.feeds).show(args.limit, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
