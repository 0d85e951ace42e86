"""Run one job from the command line.

    python -m trendlens windowed.window_top_products /data/shop --show 20
    python -m trendlens streams.trending_products_stream /data/shop --out /data/out/counts

The job is named as ``<module>.<function>`` under ``trendlens.plans``; it is
called with ``(spark, data_dir)``.  ``--out`` writes the result as Parquet,
``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlens", description="Run one trendlens job.")
    parser.add_argument("job", help="<module>.<function> under trendlens.plans, e.g. windowed.window_top_products")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"trendlens.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"trendlens {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count(), "rows")


if __name__ == "__main__":
    main()
