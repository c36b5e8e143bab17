"""Run one job from the command line.

    python -m adsight list
    python -m adsight ingest displays /raw/displays.csv --feeds /data/feeds
    python -m adsight run top_ads --feeds /data/feeds [--show 20] [--save /out/top_ads --format parquet]

Jobs that write their own outputs (segmentations, the ETL, price repair,
streaming) also accept ``--output`` for the folder they write into.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adsight.jobs import JOBS
from adsight.plans.ingest import ingest_csv_feed, ingest_json_feed
from adsight.sources.schemas import TABLES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adsight")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--feeds", required=True, help="folder holding <feed>.parquet datasets")
    run.add_argument("--output", help="folder for the job's own outputs")
    run.add_argument("--earlier-run", help="output folder of a finished segmentation to report on, instead of a new one")
    run.add_argument("--checkpoints", help="shared folder for checkpoints; default: spark.checkpoint.dir of the configuration")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--save", help="also write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    ingest = sub.add_parser("ingest", help="convert a CSV or JSON-lines feed into the layout the jobs read")
    ingest.add_argument("feed", choices=sorted(TABLES))
    ingest.add_argument("source", help="file or folder of the feed")
    ingest.add_argument("--feeds", required=True, help="folder to write <feed>.parquet into")
    ingest.add_argument("--format", default="csv", choices=["csv", "json"])
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (inspect.getdoc(JOBS[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    from adsight.session import build_session
    from adsight.sources.sinks import write_csv, write_json_lines, write_parquet

    if args.command == "ingest":
        convert = {"csv": ingest_csv_feed, "json": ingest_json_feed}[args.format]
        convert(build_session("adsight-ingest"), args.source, args.feed, args.feeds)
        return 0

    spark = build_session(f"adsight-{args.job}", extra_conf={"spark.checkpoint.dir": args.checkpoints} if args.checkpoints else None)
    fn = JOBS[args.job]
    given = {"output_dir": args.output, "earlier_run": args.earlier_run}
    kwargs = {name: value for name, value in given.items() if value and name in inspect.signature(fn).parameters}
    result = fn(spark, args.feeds, **kwargs)
    if args.save:
        {"parquet": write_parquet, "csv": write_csv, "json": write_json_lines}[args.format](result, args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
