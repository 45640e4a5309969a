"""Run one job from the command line.

    python -m labelaudit JOB TABLES_DIR [--out PATH] [--show N]

Prints the first rows of the result, or writes it as parquet to ``--out``.
``python -m labelaudit --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from labelaudit.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv=None) -> int:
    ap = argparse.ArgumentParser(prog="python -m labelaudit")
    ap.add_argument("job", nargs="?")
    ap.add_argument("tables_dir", nargs="?")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        ap.error("give a job name (see --list) and a folder of tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        from labelaudit.session import local_session

        spark = local_session()
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
