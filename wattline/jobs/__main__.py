"""Run one job by name and print or save its result.

    python -m wattline.jobs NAME TABLES_DIR [--show N] [--out PATH]

Writing jobs put their output under ``spark.checkpoint.dir`` (see the README).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from wattline.jobs.catalog import QUERIES


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m wattline.jobs")
    parser.add_argument("name", choices=sorted(QUERIES))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    args = parser.parse_args()
    spark = (SparkSession.builder.appName(f"wattline-{args.name}")
             .config("spark.ui.enabled", "false").getOrCreate())
    df = QUERIES[args.name](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
