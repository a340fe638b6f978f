"""Integrity checks on staging and the warehouse, and history the latest-wins model hides.

Parquet has no primary or foreign keys, and accepts nulls into required columns. These checks
return the violating rows instead, so a job can name them and refuse to publish.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.sequences import balanced_bucket, with_previous
from encore.plans.warehouse import Warehouse
from encore.session import checkpoint_dir


class ValidationError(RuntimeError):
    """Raised when a check finds violations; the message names them."""


def validate_warehouse(w: Warehouse) -> DataFrame:
    """Row counts of the play fact and the track dimension; each must be above zero."""
    counts = w.fact_play.agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit("fact_play")).unionByName(
        w.dim_track.agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit("dim_track"))
    )
    return counts.select("table_name", "row_count", (F.col("row_count") > 0).alias("passed"))


def require_valid(report: DataFrame) -> DataFrame:
    """Fail when any row of a validation report did not pass; returns the report otherwise.

    The report has one row per checked table, so collecting it is bounded.
    """
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise ValidationError(f"warehouse validation failed: {[r.asDict() for r in failed]}")
    return report


def require_empty(violations: DataFrame, what: str) -> None:
    """Fail when a check returned any violation; all of them are saved as a table that the error names."""
    if violations.isEmpty():
        return
    spark = violations.sparkSession
    saved = f"{checkpoint_dir(spark)}/violations-{uuid.uuid4().hex}"
    violations.write.parquet(saved)
    rows = spark.read.schema(violations.schema).parquet(saved)
    first = [r.asDict() for r in rows.take(20)]
    raise ValidationError(f"{what}: {rows.count()} violating rows, all saved in {saved}; the first are {first}")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (a primary-key check)."""
    return df.groupBy(*keys).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)


def null_required(df: DataFrame, table: str) -> DataFrame:
    """Rows of `table` with a null in a required column: (column_name, row as JSON)."""
    missing = F.array_compact(F.array(*(F.when(F.col(c).isNull(), c) for c in schemas.TABLES[table][2] if c in df.columns)))
    found = df.where(F.size(missing) > 0).select("*", F.explode(missing).alias("_missing"))
    return found.select(F.col("_missing").alias("column_name"), F.to_json(F.struct(*df.columns)).alias("row"))


def orphans(w: Warehouse) -> DataFrame:
    """Every row violating one of the four foreign keys: child, parent and the missing id."""
    tables = w.tables()
    out = None
    for child, col, parent, parent_col in schemas.FOREIGN_KEYS:
        missing = (
            tables[child]
            .where(F.col(col).isNotNull())
            .join(tables[parent].select(F.col(parent_col).alias(col)), col, "left_anti")
            .select(F.lit(child).alias("child_table"), F.lit(parent).alias("parent_table"), F.col(col).alias("key_value"))
        )
        out = missing if out is None else out.unionByName(missing)
    return out


def warehouse_violations(w: Warehouse) -> DataFrame:
    """Every key, not-null and foreign-key violation of a built warehouse, labelled, in one frame.

    Columns: check, table_name, detail. Running all checks as one plan costs one job.
    """
    parts = []
    for name, df in w.tables().items():
        _, key, _ = schemas.TABLES[name]
        dup = duplicate_keys(df, key).select(
            F.lit("duplicate_key").alias("check"), F.lit(name).alias("table_name"),
            F.to_json(F.struct(*key)).alias("detail"),
        )
        nulls = null_required(df, name).select(
            F.lit("null_required").alias("check"), F.lit(name).alias("table_name"),
            F.concat_ws(": ", "column_name", "row").alias("detail"),
        )
        parts += [dup, nulls]
    parts.append(
        orphans(w).select(
            F.lit("foreign_key").alias("check"), F.col("child_table").alias("table_name"),
            F.concat_ws(" -> ", "parent_table", "key_value").alias("detail"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_warehouse(w: Warehouse) -> None:
    """Key, not-null and foreign-key checks on a built warehouse; raises naming violations.

    `w.fact_play` may hold only the rows a load is about to insert.
    """
    require_empty(warehouse_violations(w), "warehouse integrity")


def track_name_variants(plays: DataFrame) -> DataFrame:
    """Track ids whose delivered name varies: the distinct names (code-point order) and row count.

    The aggregation keeps a set of distinct names per track, combined map-side, so its size follows
    the number of spellings, not the number of plays.
    """
    return (
        plays.groupBy("track_id")
        .agg(F.array_sort(F.collect_set("track.name")).alias("names"), F.count("*").alias("payloads"))
        .where(F.size("names") >= 2)
    )


def dim_track_history(plays: DataFrame, buckets: int | None = None) -> DataFrame:
    """Versions of each track's attributes with validity intervals (slowly changing, type 2).

    A version starts at a track's first payload and wherever the attribute tuple differs from the
    previous payload's (null equals null). The previous payload, and later the next version, is
    found per (track, balanced time bucket) with the bucket boundaries patched from a per-bucket
    table, so the hottest track is spread over many tasks instead of one.
    """
    tuple_ = F.struct(
        F.col("track.name").alias("track_name"),
        F.col("track.album.id").alias("album_id"),
        F.col("track.duration_ms").alias("duration_ms"),
        F.col("track.explicit").alias("explicit"),
    )
    rows = plays.select("track_id", "played_at", tuple_.alias("attrs"))
    rows = with_previous(
        rows, ["track_id"], ["played_at"], F.col("attrs"), balanced_bucket(rows, "played_at", buckets), "_prev"
    )
    starts = rows.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("attrs"))).select(
        "track_id", "played_at", "attrs", (-F.unix_micros("played_at")).alias("_back")
    )
    # A version ends where the track's next version starts: the previous start in reverse time
    # order, found with the same balanced scan (negated time, negated bucket) instead of a window
    # over each track's versions.
    ends = with_previous(
        starts, ["track_id"], ["_back"], F.col("played_at"), -balanced_bucket(starts, "played_at", buckets), "_next"
    )
    return ends.select(
        "track_id",
        F.col("played_at").alias("valid_from"),
        F.col("_next").alias("valid_to"),
        "attrs.*",
    )


def context_diffs(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Plays in both staging and the fact whose context differs (null equals null)."""
    s = staging.select(
        "played_at", "track_id",
        F.col("context_uri").alias("staged_context_uri"), F.col("context_type").alias("staged_context_type"),
    )
    f = fact.select(
        "played_at", "track_id",
        F.col("context_uri").alias("fact_context_uri"), F.col("context_type").alias("fact_context_type"),
    )
    same = F.col("staged_context_uri").eqNullSafe(F.col("fact_context_uri")) & F.col(
        "staged_context_type"
    ).eqNullSafe(F.col("fact_context_type"))
    return s.join(f, ["played_at", "track_id"]).where(~same).select(
        "played_at", "track_id", "staged_context_uri", "fact_context_uri", "staged_context_type", "fact_context_type"
    )


# Reference SQL (DuckDB), appended to `encore.plans.warehouse.WAREHOUSE_SQL`.
VALIDATE_WAREHOUSE_SQL = """
SELECT 'fact_play' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM fact_play
UNION ALL
SELECT 'dim_track', count(*), count(*) > 0 FROM dim_track
"""

ORPHANS_SQL = """
SELECT 'fact_play' AS child_table, 'dim_track' AS parent_table, f.track_id AS key_value
FROM fact_play f ANTI JOIN dim_track d ON f.track_id = d.track_id
UNION ALL
SELECT 'dim_track', 'dim_album', t.album_id
FROM dim_track t ANTI JOIN dim_album a ON t.album_id = a.album_id WHERE t.album_id IS NOT NULL
UNION ALL
SELECT 'bridge_track_artist', 'dim_track', b.track_id
FROM bridge_track_artist b ANTI JOIN dim_track t ON b.track_id = t.track_id
UNION ALL
SELECT 'bridge_track_artist', 'dim_artist', b.artist_id
FROM bridge_track_artist b ANTI JOIN dim_artist a ON b.artist_id = a.artist_id
"""

TRACK_NAME_VARIANTS_SQL = """
SELECT track_id, list_sort(list(DISTINCT track_name) FILTER (WHERE track_name IS NOT NULL)) AS names,
       count(*) AS payloads
FROM plays GROUP BY track_id HAVING count(DISTINCT track_name) >= 2
"""
