"""Run one clickfold job from the command line.

    python -m clickfold JOB TABLES_DIR [--out PATH] [--as-of "YYYY-MM-DD HH:MM:SS"] [--state-dir PATH] [--permanent-archive]

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to a folder that must not exist yet. Without ``--as-of`` the run clock
is the time now. With ``--state-dir``, a job that keeps state continues from
what its last call committed there, as a scheduled run must. Jobs are looked up
by name in the job modules.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from clickfold.plans import arrivals, counting, ingest, pages, reports, runs, scheduled, stored
from clickfold.plans.clock import RUN_CLOCK_CONF
from clickfold.session import configure
from clickfold.streaming import categories, rollup
from clickfold.streaming import ingest as stream_ingest

MODULES = (counting, ingest, scheduled, runs, arrivals, stored, pages, reports, rollup, categories, stream_ingest)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clickfold")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--as-of")
    parser.add_argument("--state-dir")
    parser.add_argument("--permanent-archive", action="store_true", default=None)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    options = {k: v for k, v in (("state_dir", args.state_dir), ("permanent_archive", args.permanent_archive)) if v is not None}
    if unknown := set(options) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} has no option {' or '.join(sorted(unknown))}")
    spark = configure(SparkSession.builder.appName(f"clickfold-{args.job}").getOrCreate())
    if args.as_of:
        spark.conf.set(RUN_CLOCK_CONF, args.as_of)
    result = job(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
