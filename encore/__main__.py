"""Command line: print or save a report, seed a store, or run the daily jobs for one day.

    python -m encore report top_tracks /data/listening
    python -m encore report personal_ranking /data/listening --out /reports/ranking
    python -m encore seed /warehouse/listening /data/listening
    python -m encore run-day /warehouse/listening /landing 2025-07-02

The Spark session comes from the environment (spark-submit or a local default); set
spark.checkpoint.dir to a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from encore import jobs, runs
from encore.sources import landed
from encore.store import Store, initialise_staging


def report_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "warehouse_of"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="print a report, or save it as Parquet with --out")
    rep.add_argument("name", choices=report_names())
    rep.add_argument("tables_dir")
    rep.add_argument("--out")
    rep.add_argument("--rows", type=int, default=20, help="rows to print")
    seed = sub.add_parser("seed", help="seed a store's staging table from staged_plays")
    seed.add_argument("store")
    seed.add_argument("tables_dir")
    day = sub.add_parser("run-day", help="ingest one UTC fetch day of landed pages and load the warehouse")
    day.add_argument("store")
    day.add_argument("landing_dir", help="folder with play_pages.parquet and top_track_pages.parquet")
    day.add_argument("day", help="YYYY-MM-DD")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"encore {args.command}").getOrCreate()
    if args.command == "report":
        df = getattr(jobs, args.name)(spark, args.tables_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    elif args.command == "seed":
        initialise_staging(Store(spark, args.store), landed.staged_plays(spark, args.tables_dir))
    else:
        loaded = runs.run_day(
            spark,
            Store(spark, args.store),
            landed.play_pages(spark, args.landing_dir),
            landed.top_track_pages(spark, args.landing_dir),
            args.day,
        )
        print(f"{args.day}: warehouse {'loaded' if loaded else 'not loaded (an ingest was rejected or missing)'}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
