"""Command-line entry points for ``spark-submit`` or ``python -m prefpairs``.

Every command exits with status 0 on success and non-zero when an argument is
missing (2) or any stage fails (1), so a scheduler can retry or alert.

Examples::

    python -m prefpairs build-pairs --tables /data/logs --out /data/pairs --day 20240306
    python -m prefpairs build-pairs --tables /data/logs --out /data/pairs --day 20240306 --from-lines --on-malformed fail
    python -m prefpairs build-pairs-from-text --click-log /logs/click --detail-log /logs/detail --web-log /logs/web \\
        --app-log /logs/app --blacklist /logs/blacklist --out /data/pairs --day 20240306
    python -m prefpairs backfill --tables /data/logs --out /data/pairs --first 20240301 --last 20240307
    python -m prefpairs clean-pairs --pairs /data/pairs --out /data/clean --day 20240307 --lookback 7
    python -m prefpairs traffic-table --tables /data/logs --table /data/qid_traffic
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


LOGS = ("click", "detail", "web", "app")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="prefpairs", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("build-pairs", help="job A: raw pairs of one day")
    b.add_argument("--tables", required=True, help="folder of the log tables")
    b.add_argument("--out", required=True, help="pairs root; the day goes to <out>/dt=<day>")
    b.add_argument("--day", required=True)
    b.add_argument("--num-files", type=int, default=None)
    b.add_argument("--from-lines", action="store_true", help="parse the raw tab-delimited lines")
    b.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")

    x = sub.add_parser("build-pairs-from-text", help="job A on logs stored as text under dt=<day>")
    for log in LOGS:
        x.add_argument(f"--{log}-log", required=True, help=f"root of the {log} log")
    x.add_argument("--blacklist", required=True, help="text file or folder of blacklisted users")
    x.add_argument("--out", required=True, help="pairs root; the day goes to <out>/dt=<day>")
    x.add_argument("--day", required=True)
    x.add_argument("--before", type=int, default=6, help="neighbour slots ahead of a click")
    x.add_argument("--after", type=int, default=2, help="neighbour slots behind a click")
    x.add_argument("--num-files", type=int, default=None)
    x.add_argument("--on-malformed", choices=["fail", "drop"], default="fail")

    f = sub.add_parser("backfill", help="job A for every day of a range, resumable")
    f.add_argument("--tables", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--first", required=True)
    f.add_argument("--last", required=True)
    f.add_argument("--force", action="store_true")

    c = sub.add_parser("clean-pairs", help="job B on stored pair days")
    c.add_argument("--pairs", required=True, help="root of stored pair days")
    c.add_argument("--out", required=True, help="root for the clean day")
    c.add_argument("--day", required=True)
    c.add_argument("--lookback", type=int, default=0, help="also read this many earlier days")

    t = sub.add_parser("traffic-table", help="stage and merge ten-minute web traffic by event day")
    t.add_argument("--tables", required=True)
    t.add_argument("--table", required=True, help="root of the staged and main tables")
    t.add_argument("--day", action="append", default=None, help="event day to refresh (repeatable)")
    return p


def run(argv: list[str]) -> int:
    args = _parser().parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName(f"prefpairs {args.command}").getOrCreate()
    try:
        from prefpairs.plans import jobs, traffic
        from prefpairs.sources.pairfiles import write_pairs_day

        if args.command == "build-pairs":
            if args.from_lines:
                jobs.build_pairs_from_lines(spark, args.tables, args.day, args.on_malformed, out_root=args.out)
            else:
                write_pairs_day(jobs.pairs_of_day(spark, args.tables, args.day), args.out, args.day, args.num_files)
        elif args.command == "build-pairs-from-text":
            jobs.write_pairs_from_text(spark, {log: getattr(args, f"{log}_log") for log in LOGS}, args.blacklist, args.out,
                                       args.day, args.on_malformed, args.before, args.after, args.num_files)
        elif args.command == "backfill":
            jobs.backfill_pairs_range(spark, args.tables, args.first, args.last, out_root=args.out,
                                      force=args.force).limit(0).collect()
        elif args.command == "clean-pairs":
            jobs.clean_stored_days(spark, args.pairs, args.out, args.day, args.lookback)
        elif args.command == "traffic-table":
            traffic.upsert_qid_traffic(spark, args.tables, table_root=args.table, days=args.day)
        return 0
    except Exception as exc:
        print(f"prefpairs {args.command} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if owned:
            spark.stop()


def main() -> None:
    sys.exit(run(sys.argv[1:]))
