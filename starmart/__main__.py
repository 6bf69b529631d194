"""Run one warehouse job from the command line.

    python -m starmart JOB DATA_DIR [--show N] [--output PATH] [--master URL]

``DATA_DIR`` holds the input tables as Parquet (``sale_report``,
``sale_report_updates``, ``state_lookup``).  The result is shown (``--show``)
or written as Parquet to ``--output``, replacing what is there.  ``--list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starmart import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, callable):
        if name.startswith("_") or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] in (["spark", "data_dir"], ["spark", "path"]):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starmart", description="Run one warehouse job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. build_sales_mart")
    parser.add_argument("data_dir", nargs="?", help="folder with the input Parquet tables, or the CSV file to load")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this folder instead")
    parser.add_argument("--master", default=None, help="Spark master when no session is running")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")

    from pyspark.sql import SparkSession

    from starmart.session import apply_recommended_conf, build_session, remove_intermediates

    active = SparkSession.getActiveSession()
    spark = active or build_session(master=args.master or "local[*]")
    apply_recommended_conf(spark)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    remove_intermediates(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
