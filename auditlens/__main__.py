"""Run one job from the command line.

    python -m auditlens daily_usage /data/audit
    python -m auditlens group_tree /data/audit --out /data/reports/group_tree --format json

    python -m auditlens usage_report /data/audit --start 2024-03-01 --end 2024-04-01 --group revenue

Without ``--out`` the result is shown; with it, written as Parquet or JSON.  The
clock is the present time unless ``--as-of`` sets it.  Without ``--start`` a window
begins with the current local month, without ``--end`` it is open.
"""

from __future__ import annotations

import argparse
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from auditlens.functions.timezones import as_instant
from auditlens.jobs import accounts, events, feed, groups, history, hourly, quality, streams, usage
from auditlens.jobs.params import EXAMPLE, JobParams

JOB_MODULES = (events, usage, accounts, groups, hourly, history, quality, feed, streams)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


# The jobs that filter by group, and the options each takes.
FILTERS = {
    "group_match": ("group",),
    "group_exclude_pattern": ("without_group",),
    "group_exclude_any": ("without_groups",),
    "combined_filter": ("group", "without_group", "without_groups"),
    "filtered_count": ("group", "without_group", "without_groups"),
    "usage_report": ("group", "without_group", "without_groups"),
    "report_json_export": ("group", "without_group", "without_groups"),
}


def job_params(args: argparse.Namespace) -> JobParams:
    """Parameters with nothing left of the example's window, clock and filters."""
    now = args.as_of or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    without = args.without_group or tuple(args.without_groups or ()) or None
    return replace(
        EXAMPLE,
        start=args.start,
        end=args.end,
        as_of=now,
        lo=f"{args.start}T00:00:00Z" if args.start else None,
        hi=f"{args.end}T00:00:00Z" if args.end else None,
        forecast_from=as_instant(now).strftime("%Y-%m-%dT00:00:00Z"),
        group=args.group,
        without_group=args.without_group,
        without_groups=tuple(args.without_groups or ()),
        combined_group=args.group,
        combined_without=without,
        filtered_without=without,
        report_group=args.group,
        report_without=without,
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m auditlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, e.g. daily_usage, group_tree, dashboard")
    parser.add_argument("data_dir", help="folder holding audit_log.parquet and the other tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to show without --out")
    parser.add_argument("--start", help="first local date of the window")
    parser.add_argument("--end", help="local date that ends the window (exclusive)")
    parser.add_argument("--as-of", help="instant taken as now, e.g. 2024-12-20T12:00:00Z")
    parser.add_argument("--group", help="text to find in the group list")
    parser.add_argument("--without-group", help="text whose matches are left out")
    parser.add_argument("--without-groups", nargs="+", help="exact group names to leave out")
    args = parser.parse_args(argv)
    taken = FILTERS.get(args.job, ())
    for option in ("group", "without_group", "without_groups"):
        if getattr(args, option) and option not in taken:
            parser.error(f"{args.job} doesn't take --{option.replace('_', '-')}")
    if len(taken) == 1 and not getattr(args, taken[0]):
        parser.error(f"{args.job} needs --{taken[0].replace('_', '-')}")
    if args.without_group and args.without_groups:
        parser.error("give either --without-group or --without-groups")
    params = job_params(args)

    spark = SparkSession.builder.appName(f"auditlens {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir, params)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
