"""encore: listening-history staging, warehouse and analytics on Spark.

Reports live in `encore.jobs` (one `(spark, tables_dir)` function per question), table-writing jobs
in `encore.runs`, streaming in `encore.streaming.landing`. `python -m encore --help` runs them from
the command line.
"""

__version__ = "0.1.0"
