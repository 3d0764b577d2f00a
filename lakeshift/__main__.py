"""Run one job from the command line.

    python -m lakeshift JOB DATA_DIR [--out PATH] [--show N]

JOB is the name of a job function in ``lakeshift.plans`` (for example ``flights_delay_summary``
or ``notebook_ansi_sites``); DATA_DIR is the folder of input tables. The result is written as
Parquet to ``--out`` when given, and its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ["flights", "ridership", "parity", "catalog", "evaluation", "notebooks",
                "migration"]


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"lakeshift.plans.{mod}")
        fn = getattr(m, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r} in lakeshift.plans")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    ap = argparse.ArgumentParser(prog="python -m lakeshift", description=__doc__,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job")
    ap.add_argument("data_dir")
    ap.add_argument("--out", help="write the result here as Parquet")
    ap.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = ap.parse_args(argv)
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"lakeshift-{args.job}").getOrCreate()
    df = find_job(args.job)(spark, args.data_dir)
    if isinstance(df, tuple):  # jobs that also return side reports lead with their result
        df = df[0]
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
