"""Command line: run a load or show a report over a dataset folder.

    python -m shopfloor show department_performance /data/plant
    python -m shopfloor load-full /data/plant /warehouse/star
    python -m shopfloor show department_performance /warehouse/star
    python -m shopfloor load-incremental /data/plant /warehouse/star-incremental
    python -m shopfloor strict-load /data/plant /warehouse/star-strict

``show`` reads a feed folder, or a star that ``load-full`` stored.
``strict-load`` prints the rule report and exits with status 1, writing
nothing, when any declared constraint is broken.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shopfloor.plans import analyses, feed_checks, loading, reports
from shopfloor.session import configure
from shopfloor.sources import star_io
from shopfloor.sources.feed import Tables

JOB_MODULES = [reports, analyses, feed_checks, loading]


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopfloor")
    sub = parser.add_subparsers(dest="command", required=True)
    show = sub.add_parser("show", help="show the rows of a report or analysis job")
    show.add_argument("job")
    show.add_argument("folder")
    show.add_argument("--rows", type=int, default=20)
    for name in ("load-full", "load-incremental", "strict-load"):
        p = sub.add_parser(name)
        p.add_argument("folder")
        p.add_argument("out")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName("shopfloor").getOrCreate())
    if args.command == "show":
        if args.job in loading.FINAL_VIEWS and star_io.published(spark, args.folder):
            rows = loading.report_views(star_io.read_star(spark, args.folder))[args.job]
        else:
            rows = _job(args.job)(spark, args.folder)
        rows.show(args.rows, truncate=False)
        return 0
    tables = Tables(spark, args.folder)
    feed = tables.feed()
    if args.command == "load-full":
        print(loading.load_star_full_to(spark, feed, args.out).count(), "facts written")
        return 0
    if args.command == "load-incremental":
        masters = tables.masters()
        state = loading.load_star_incremental_to(spark, feed, masters, args.out)
        loading.incremental_report(feed, masters, loading.incremental_star(spark, state)).show(truncate=False)
        return 0
    try:
        print(loading.strict_load(spark, feed, args.out).count(), "facts written")
        return 0
    except loading.StrictLoadError as err:
        for row in err.report:
            print(f"{row['rule']:<12} {row['n_violations']:>10} {'passed' if row['passed'] else 'FAILED'}")
        print(err, file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
