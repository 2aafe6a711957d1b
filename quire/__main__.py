"""Run one job from the command line.

    python -m quire list
    python -m quire search.top_words /data/tables [--output /data/out/top_words] [--show 20]

The job reads its input tables from the given folder.  With ``--output`` the
result is written as Parquet; otherwise its first rows are printed.  The tables
and stream checkpoints that a job makes for itself lie below
``spark.checkpoint.dir`` and are removed at the end; a trained model stays there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quire import storage
from quire.jobs import available


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quire", description="Run a quire job.")
    parser.add_argument("job", help="job name such as search.top_words, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    jobs = available()
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see 'python -m quire list'")
    spark = SparkSession.builder.appName(f"quire {args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    try:
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    finally:
        storage.remove_working_data(spark)


if __name__ == "__main__":
    main()
