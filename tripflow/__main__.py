"""Command line: list the jobs, run one over a folder of tables, or run a stream job until stopped.

    python -m tripflow list
    python -m tripflow run trip_report_batch /data/trips --show 30
    python -m tripflow run trip_report_batch /data/trips --set min_start_lat=40.75 --set "started_after=2013-08-20 00:00:00"
    python -m tripflow run trip_report_batch /data/trips --set "exports=/data/exports/2013-*.csv"
    python -m tripflow run export_trip_report /data/exports --set min_start_lat=40.72 --set max_end_lon=-73.95
    python -m tripflow run avenue_duration_stats_stream /data/trips --set contains=Street --set "every=10 seconds"
    python -m tripflow live monitoring_points --state /data/monitoring --set topic=/data/topic --set model_path=/data/models/rider_type
    python -m tripflow live message_store --state /data/store --set text=bike-trips-text --set kafka.bootstrap.servers=broker:9092
    spark-submit --py-files tripflow.zip tripflow/__main__.py run score_rides /data/trips --out /data/out/scores

A job's result is shown (``--show``) or written as Parquet (``--out``,
replacing that folder).  ``--set`` gives a job's keyword arguments.

A live job goes on where the last run with its ``--state`` folder stopped.  ``--drain`` ends it
once it has taken in what is there, and ``--close`` then also closes the windows that are still
open, as for a topic that has ended.

The session comes from ``SparkSession.builder``, so master, memory and
``spark.checkpoint.dir`` come from the usual Spark settings.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name."""
    from tripflow.plans import geo, history, ingest, model, reports, streams, usage

    found: dict[str, Callable] = {}
    for module in (reports, ingest, streams, geo, model, usage, history):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def setting(text: str) -> tuple[str, float | str]:
    """``name=value`` as a pair; a value that is a number becomes one."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    try:
        return name, float(value)
    except ValueError:
        return name, value


def text_setting(text: str) -> tuple[str, str]:
    """``name=value`` as a pair of texts."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    return name, value


def run_live(parser: argparse.ArgumentParser, args: argparse.Namespace) -> int:
    from tripflow.plans.live import LIVE, run_until_stopped

    if args.job not in LIVE:
        parser.error(f"unknown live job {args.job!r}; there are {', '.join(sorted(LIVE))}")
    spark = SparkSession.builder.appName(f"tripflow {args.job}").getOrCreate()
    job = LIVE[args.job](spark, args.state, **dict(args.set))
    if args.drain:
        job.run_available(spark, close_open_windows=args.close)
    else:
        run_until_stopped(spark, job)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the tables (rides.parquet, ...)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result here as Parquet, replacing the folder")
    run.add_argument("--set", type=setting, action="append", default=[], metavar="NAME=VALUE", help="an argument of the job")
    live = sub.add_parser("live", help="run a stream job until it is stopped")
    live.add_argument("job")
    live.add_argument("--state", required=True, help="folder that keeps the job's tables and where it stopped")
    live.add_argument("--set", type=text_setting, action="append", default=[], metavar="NAME=VALUE", help="a setting of the job, or an option of the message bus")
    live.add_argument("--drain", action="store_true", help="end once all present messages are taken in")
    live.add_argument("--close", action="store_true", help="with --drain: close the open windows, as the topic has ended")
    args = parser.parse_args(argv)

    if args.command == "live":
        return run_live(parser, args)
    available = jobs()
    if args.command == "list":
        from tripflow.plans.live import LIVE

        print(*sorted(available), *(f"live {name}" for name in sorted(LIVE)), sep="\n")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m tripflow list'")
    spark = SparkSession.builder.appName(f"tripflow {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder, **dict(args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
