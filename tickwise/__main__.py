"""Command line: run a batch job over a data folder, or the stream processor.

    python -m tickwise list
    python -m tickwise run JOB DATA_DIR [--output PATH] [--format parquet|json|csv] [--show N]
    python -m tickwise stream ROOT --kafka SERVERS --topic TOPIC [--trigger "30 seconds"]
    python -m tickwise stream ROOT --landing FOLDER [--trigger available-now]

``run`` writes the job's whole result with the chosen format when
``--output`` is given (executors write in parallel), otherwise shows the
first rows.  A monitor run whose checks fail delivers its report and then ends
with 1, naming them.  ``stream`` runs raw trade landing and window-metric revisions
until either stops.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from tickwise.operators.checks import CheckFailed
from tickwise.plans import jobs
from tickwise.session import build_session


def batch_jobs() -> dict:
    """Every job of ``tickwise.plans.jobs`` taking ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def job_options(job, target: str | None) -> dict:
    """What a job run from the command line gets: the present time, failure on failed checks, and its target."""
    accepted = inspect.signature(job).parameters
    options = {"as_of": dt.datetime.now(dt.timezone.utc), "raise_on_failure": True}
    if target:
        options |= {"warehouse": target, "output": target}
    return {name: value for name, value in options.items() if name in accepted}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwise")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output")
    run.add_argument("--target", help="folder that a refresh, backfill or export replaces")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=20)
    stream = sub.add_parser("stream", help="run the stream processor")
    stream.add_argument("root")
    stream.add_argument("--kafka")
    stream.add_argument("--topic")
    stream.add_argument("--landing")
    stream.add_argument("--trigger", default="30 seconds")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(batch_jobs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    spark = build_session(streaming=args.command == "stream")
    if args.command == "run":
        available = batch_jobs()
        if args.job not in available:
            parser.error(f"unknown job {args.job}; see 'python -m tickwise list'")
        job = available[args.job]
        options = job_options(job, args.target)
        failure = None
        try:
            result = job(spark, args.data_dir, **options)
        except CheckFailed as error:  # its report is delivered first
            failure, result = error, error.report
        if args.output:
            result.write.mode("errorifexists").format(args.format).save(args.output)
        else:
            result.show(args.show, truncate=False)
        if failure:
            print(failure, file=sys.stderr)
        return 1 if failure else 0

    from tickwise.sources import topics
    from tickwise.streaming import jobs as stream_jobs
    if args.kafka:
        topic = topics.read_kafka_topic(spark, args.kafka, args.topic or "md.trades.v1")
    elif args.landing:
        topic = topics.read_landing_folder(spark, args.landing)
    else:
        parser.error("stream needs --kafka or --landing")
    drain = args.trigger == "available-now"
    stream_jobs.processor_job(topic, stream_jobs.StreamLayout(args.root), trigger=args.trigger,
                              drain=drain)
    return 0


if __name__ == "__main__":
    sys.exit(main())
