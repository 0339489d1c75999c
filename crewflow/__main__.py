"""Command line: ``python -m crewflow NAME TABLES_DIR [--show N]`` or ``--list``."""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crewflow", description=__doc__)
    parser.add_argument("name", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    from crewflow.plans.registry import JOBS

    if args.list:
        for name, job in sorted(JOBS.items()):
            doc = (job.__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if not args.name or not args.tables_dir or args.name not in JOBS:
        parser.print_usage()
        return 2

    from crewflow.session import build_session

    spark = build_session(f"crewflow-{args.name}", master=args.master)
    JOBS[args.name](spark, args.tables_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
