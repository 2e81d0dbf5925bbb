"""Run one job from the command line.

    python -m feederflow area_demand /data/grid --out /lake/gold/area_demand
    spark-submit --py-files feederflow.zip -m feederflow billing_by_area /data/grid --show 20

The job reads the five input tables from FOLDER (``<name>.parquet``); its
result is written as Parquet to ``--out`` (replacing what is there) or shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from feederflow import jobs


def available_jobs() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and name != "publish"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feederflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder", help="folder holding the five input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"feederflow-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
