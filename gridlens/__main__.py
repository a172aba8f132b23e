"""Run one job from the command line.

    python -m gridlens JOB SOURCE_FOLDER [--out FOLDER] [--show N] [--local CORES]

With ``--out`` the result is written as Parquet; otherwise its first rows are shown.
Under ``spark-submit`` the cluster's session is used; ``--local`` starts a local one.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gridlens import jobs
from gridlens.session import local_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and not name.endswith("_of")
                  and list(inspect.signature(fn).parameters) == ["spark", "root"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridlens", description="Run one outage or weather job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source", help="folder holding the published Parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--local", type=int, help="run on a local session with this many cores")
    args = parser.parse_args(argv)

    spark = local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
