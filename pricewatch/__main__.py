"""Run a named job from the command line.

    python -m pricewatch --list
    python -m pricewatch price_changes /data/tables                 # show rows
    python -m pricewatch price_alerts /data/tables --out /data/out  # write Parquet

On a cluster, submit this module with spark-submit; ``--master`` is only for
local runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pricewatch import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"])


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="pricewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with the input tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:24s} {doc}")
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")

    from pricewatch.session import build_session
    spark = build_session(args.master) if args.master else _cluster_session()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _cluster_session():
    from pyspark.sql import SparkSession

    from pricewatch.session import configure
    return configure(SparkSession.builder.appName("pricewatch").getOrCreate())


if __name__ == "__main__":
    sys.exit(main())
