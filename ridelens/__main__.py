"""Run one job from the command line.

    spark-submit --py-files ridelens.zip ridelens/__main__.py kpi_change s3://bucket/rides --show 10
    python -m ridelens build_trip_cube /data/rides --out /data/derived/trip_cube
    python -m ridelens kpi_change /data/rides --cube /data/derived/trip_cube --boroughs Queens,Bronx --show 10

The job's result is shown (``--show``) and/or written as Parquet (``--out``).
Spark settings come from the usual spark-submit options or spark-defaults.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ridelens.plans import find_job
from ridelens.plans.workspace import Workspace


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridelens", description="Run one ridelens job over a tables folder.")
    parser.add_argument("job", help="job name, e.g. build_trip_cube or kpi_change")
    parser.add_argument("tables_dir", help="folder holding fhvhv_trips.parquet, taxi_zones.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet here (replacing what is there)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--cube", help="stored trip cube that a report reads instead of the raw trips")
    parser.add_argument("--boroughs", help="comma-separated boroughs that an operations or market report covers")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ridelens-{args.job}").getOrCreate()
    job, options = find_job(args.job), {}
    if args.cube or args.boroughs:
        if "ws" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes neither --cube nor --boroughs")
        boroughs = [b.strip() for b in args.boroughs.split(",")] if args.boroughs else None
        cube = spark.read.parquet(args.cube) if args.cube else None
        options["ws"] = Workspace(spark, args.tables_dir, cube=cube, boroughs=boroughs)
    result = job(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
