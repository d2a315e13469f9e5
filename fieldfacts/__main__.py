"""Command line for spark-submit.

    spark-submit -m fieldfacts daily-refresh <tables> <published-root>
    spark-submit -m fieldfacts wide-refresh <tables> <published-root>
    spark-submit -m fieldfacts export <job> <tables> <output-folder>
    spark-submit -m fieldfacts stream <observation|survey> <tables> <notifications> <published-root>

``daily-refresh`` rebuilds and replaces the project and status tables.
``wide-refresh`` replaces their wide forms, stored by day.
``export`` runs one batch job and publishes its result as a new table version.
``stream`` appends answer and evidence facts per notification and runs until stopped.
"""

from __future__ import annotations

import argparse
import sys

from fieldfacts.plans import (answers, catalog, estimates, evidence, facts, notifications, progress, projects,
                              quality, reports, rubric, status)
from fieldfacts.session import build_session
from fieldfacts.sources.sinks import replace_table
from fieldfacts.streaming import jobs as streams
from fieldfacts.streaming.sources import file_notifications

BATCH_MODULES = [answers, catalog, estimates, evidence, facts, notifications, progress, projects, quality, reports,
                 rubric, status]

REFRESHES = {"daily-refresh": status.run_daily_refresh, "wide-refresh": status.run_wide_refresh}


def batch_job(name: str):
    """The batch job function of that name."""
    for module in BATCH_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldfacts")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in REFRESHES:
        d = sub.add_parser(name)
        d.add_argument("tables")
        d.add_argument("published")
    e = sub.add_parser("export")
    e.add_argument("job")
    e.add_argument("tables")
    e.add_argument("output")
    s = sub.add_parser("stream")
    s.add_argument("kind", choices=sorted(streams.KINDS))
    s.add_argument("tables")
    s.add_argument("notifications")
    s.add_argument("published")
    s.add_argument("--files-per-trigger", type=int, default=streams.FILES_PER_TRIGGER)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command in REFRESHES:
        REFRESHES[args.command](spark, args.tables, args.published).show(truncate=False)
    elif args.command == "export":
        replace_table(batch_job(args.job)(spark, args.tables), args.output)
    else:
        messages = file_notifications(spark, args.notifications, args.files_per_trigger)
        streams.start_fact_stream(messages, args.kind, args.tables, args.published, available_now=False).awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
