"""Jobs that write tables: ingest landed pages, load the warehouse, and run whole days.

Each job checks its input before the first write, writes with the rules in `encore.store`, and is
safe to rerun. Parsed inputs that several branches read are checkpointed to the cluster's shared
checkpoint folder, so each landed page and staged payload is parsed once per run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.time import utc_date
from encore.operators.merge import absent_rows
from encore.plans import dashboard, increment, ingest, quality, top_lists, warehouse
from encore.session import checkpoint_dir
from encore.sources.landed import unreadable
from encore.store import Store, read_dates, side_by_side, touched_dates, write_by_date


@dataclass(frozen=True)
class IngestResult:
    rows_processed: DataFrame  # batch_id, rows_processed (accepted batches)
    rejected: DataFrame  # rejected_batches rows
    touched_dates: DataFrame  # play_date_utc of every staged delivery (one row per date)


def ingest_play_pages(spark: SparkSession, store: Store, pages: DataFrame) -> IngestResult:
    """Stage every accepted batch of `pages`; rejected batches write nothing.

    A response that claims success but cannot be read stops the job before it writes anything.

    The parsed, checked items are checkpointed once; verdicts and deliveries both read that copy.
    Re-landed copies of a response are not removed from the pages (that would shuffle the raw
    text): they cannot change the merge, and the counts remove them on the item key.
    """
    checkpoint_dir(spark)
    quality.require_empty(unreadable(pages), "unreadable responses")
    checked = ingest.checked_items(ingest.play_items(pages, distinct=False)).checkpoint()
    rejected = ingest.rejected_batches(pages, checked).checkpoint()
    deliveries = ingest.normalize_plays(checked, rejected, keep_parse=True)
    dates = touched_dates(deliveries)
    existing = ingest.parsed_staging(store.read_dates("staged_plays", dates))
    merged = ingest.merge_staged_plays(existing, deliveries, keep_state=True)
    # Noted first: a play that is pending without need costs nothing, one that is not would never be loaded.
    store.append("pending_plays", deliveries.select("played_at", "track_id").distinct())
    store.replace_dates("staged_plays", merged)
    counts = ingest.delivered_keys(deliveries).groupBy("batch_id").agg(F.count("*").alias("rows_processed"))
    touched = spark.createDataFrame([(day,) for day in dates], "play_date_utc date")
    return IngestResult(rows_processed=counts, rejected=rejected, touched_dates=touched)


def ingest_top_track_pages(spark: SparkSession, store: Store, pages: DataFrame) -> DataFrame:
    """Append the ranked rows of accepted runs not yet appended; returns rows per run and time range.

    A response that claims success but cannot be read stops the job before it writes anything.
    """
    quality.require_empty(unreadable(pages), "unreadable responses")
    return _append_snapshots(spark, store, "top_track_snapshots", top_lists.snapshot_rows(pages))


def ingest_top_artist_pages(spark: SparkSession, store: Store, pages: DataFrame) -> DataFrame:
    """The same for top-artist responses; a run with an unreadable response is rejected like one with a failed one."""
    return _append_snapshots(spark, store, "top_artist_snapshots", top_lists.artist_snapshot_rows(pages))


def _append_snapshots(spark: SparkSession, store: Store, table: str, rows: DataFrame) -> DataFrame:
    checkpoint_dir(spark)
    new = top_lists.new_snapshot_rows(store.read(table), rows).checkpoint()
    store.append(table, new)
    return new.groupBy("batch_id", "time_range").agg(F.count("*").alias("rows"))


def load_warehouse(spark: SparkSession, store: Store, run_ts: str | Column) -> DataFrame:
    """Bring the warehouse up to date with staging, then report table sizes.

    Only plays staged since the last load are read (see `encore.plans.increment`), or all of staging if it was
    seeded since, or is kept by someone else. Every check runs before the first write: malformed payloads,
    duplicate keys, required columns and foreign keys. Tables are written parents first (album, artist, track, bridge,
    fact), so the foreign keys hold after each step. What changed is added to `load_changes` before that, except by
    the first load of all. Running a load again changes nothing.
    """
    _update_warehouse(spark, store, run_ts)
    return table_sizes(store)


def _update_warehouse(spark: SparkSession, store: Store, run_ts: str | Column) -> None:
    checkpoint_dir(spark)
    ts = (F.lit(run_ts) if isinstance(run_ts, str) else run_ts).cast("timestamp")
    pending = store.read("pending_plays").distinct().checkpoint()
    first = not store.exists("fact_play")
    whole = first or "staged_plays" in store.inputs or not pending.where("track_id is null").isEmpty()
    if whole:
        raw, fact = store.read("staged_plays", with_state=True), store.read("fact_play", with_state=True)
    else:
        dates = touched_dates(pending)
        raw, fact = (store.read_dates(table, dates) for table in ("staged_plays", "fact_play"))
        raw = raw.join(pending, ["played_at", "track_id"], "left_semi")
    # Read by every branch below: parsed or picked out once.
    staged = ingest.parsed_staging(raw).select("played_at", "track_id", "_p", "_reason").checkpoint()
    quality.require_empty(
        staged.where(F.col("_reason").isNotNull()).select("played_at", "track_id", F.col("_reason").alias("reason")),
        "malformed staged payloads",
    )
    plays = _plays(staged)
    found = warehouse.build_warehouse_from_plays(plays, run_ts, increment.ORDER)

    def merged(table: str) -> DataFrame:
        def rebuild(keys: DataFrame) -> DataFrame:
            everything = ingest.parsed_staging(store.read("staged_plays", with_state=True))
            built = warehouse.build_warehouse_from_plays(_plays(everything), run_ts, increment.ORDER)
            return getattr(built, table).join(keys, keys.columns, "left_semi")

        existing = store.read(table, with_state=True)
        fresh = getattr(found, table)
        if increment.ORDER not in existing.columns:
            existing = existing.withColumn(increment.ORDER, F.lit(None).cast(fresh.schema[increment.ORDER].dataType))
        return increment.merge(table, existing, fresh, None if whole else pending, rebuild)

    *merges, new_plays = side_by_side(
        spark,
        *(lambda table=table: merged(table) for table in increment.MAINTAINED),
        lambda: warehouse.new_fact_plays(fact, plays, run_ts).checkpoint(),
    )
    rows = dict(zip(increment.MAINTAINED, merges, strict=True))
    updated = {table: increment.as_table(table, rows[table], ts) for table in increment.MAINTAINED}
    # Fact rows never change once inserted and were checked then, so only this load's new rows are checked.
    quality.check_warehouse(warehouse.Warehouse(**{t: df.drop(increment.ORDER) for t, df in updated.items()}, fact_play=new_plays))
    if not first:
        changed = increment.as_changes("fact_play", new_plays, F.lit("insert"), ts)
        for table in increment.MAINTAINED:
            changed = changed.unionByName(increment.changes(table, rows[table], ts))
        _add_changes(store, changed, ts)
    store.publish_all(updated)
    store.append("fact_play", new_plays)
    if "staged_plays" not in store.inputs:
        store.overwrite("pending_plays", schemas.empty_table(spark, "pending_plays"))


def _plays(staged: DataFrame) -> DataFrame:
    return warehouse.plays_from_parsed(staged.select(F.lit(None).cast("string").alias("payload_json"), F.col("_p").alias("p")))


def _add_changes(store: Store, changed: DataFrame, run_ts: Column) -> None:
    """Add changes that an interrupted run of the same load did not already note."""
    known = store.read("load_changes").where(F.col("loaded_at") == run_ts)
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in known.columns if c != "change"]
    condition = same[0]
    for column in same[1:]:
        condition &= column
    store.append("load_changes", changed.alias("new").join(known.alias("known"), condition, "left_anti"))


def table_sizes(store: Store) -> DataFrame:
    """Row count of each published warehouse table."""
    out = None
    for name in ("dim_album", "dim_artist", "dim_track", "bridge_track_artist", "fact_play"):
        c = store.read(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def warehouse_of_store(store: Store) -> warehouse.Warehouse:
    return warehouse.Warehouse(*(store.read(n) for n in ("dim_album", "dim_artist", "dim_track", "bridge_track_artist", "fact_play")))


def recover_rejected_plays(spark: SparkSession, store: Store, pages: DataFrame) -> DataFrame:
    """Stage the sound plays that only rejected batches delivered, and set the failing items aside; returns what was added.

    Run it after the accepted batches are staged: a key that is staged already never changes. Failing items go to
    `quarantined_items` with their reasons. A rerun adds nothing to either table.
    """
    checkpoint_dir(spark)
    checked = ingest.checked_items(ingest.play_items(pages, distinct=False)).checkpoint()
    rejected = ingest.rejected_batch_ids(pages, checked).checkpoint()
    failing = ingest.failing_items(checked)
    store.append("quarantined_items", absent_rows(store.read("quarantined_items"), failing, ingest.ITEM_KEY).checkpoint())
    candidates = ingest.recoverable_plays(checked, rejected)
    existing = ingest.parsed_staging(store.read_dates("staged_plays", touched_dates(candidates)))
    new = absent_rows(existing, candidates, ingest.PLAY_KEY).checkpoint()
    store.append("pending_plays", new.select("played_at", "track_id").distinct())
    store.replace_dates("staged_plays", ingest.merge_staged_plays(existing, new, keep_state=True))
    return ingest.merge_staged_plays(schemas.empty_table(spark, "staged_plays"), new)


def publish_dashboard(store: Store, w: warehouse.Warehouse, states: DataFrame) -> DataFrame:
    """Write the totals that the dashboard reads, and return them as written."""
    store.publish("dashboard_totals", dashboard.totals(w, states))
    return store.read("dashboard_totals")


def fetch_days(pages: DataFrame) -> list[str]:
    """The UTC days on which pages were fetched, in order: one per daily run."""
    return sorted(r["day"].isoformat() for r in pages.select(utc_date("fetched_at").alias("day")).distinct().collect())


def by_fetch_day(store: Store, name: str, pages: DataFrame) -> Callable[[str], DataFrame]:
    """Sort landed pages into a folder for every fetch day, so that a run of many days reads each page with its day only."""
    path, spark = f"{store.root}/_landed/{name}", store.spark
    dated = pages.withColumn("fetch_day", utc_date("fetched_at"))
    write_by_date(dated, "fetch_day", path, "overwrite")
    return lambda day: read_dates(spark, path, "fetch_day", dated.schema, [date.fromisoformat(day)]).drop("fetch_day")


def run_day(
    spark: SparkSession, store: Store, play_pages: DataFrame, top_pages: DataFrame, day: str
) -> bool:
    """One daily run for a UTC fetch day: both ingests, then the load if both were accepted.

    Returns whether the warehouse was loaded. Rerunning a day after a stop gives the same tables.
    """
    plays = play_pages.where(utc_date("fetched_at") == F.lit(day).cast("date"))
    tops = top_pages.where(utc_date("fetched_at") == F.lit(day).cast("date"))

    def stage_plays() -> int | None:
        accepted = ingest_play_pages(spark, store, plays).rejected.isEmpty()
        # The load time travels as epoch microseconds, so no time zone is involved on the way.
        return plays.agg(F.unix_micros(F.max("fetched_at"))).first()[0] if accepted else None

    def append_top_tracks() -> bool:
        ingest_top_track_pages(spark, store, tops)
        pages, failed = tops.agg(F.count("*"), F.count_if(F.col("status_code") != 200)).first()
        return pages > 0 and failed == 0

    micros, tops_ok = side_by_side(spark, stage_plays, append_top_tracks)
    if micros is None or not tops_ok:
        return False
    _update_warehouse(spark, store, F.timestamp_micros(F.lit(micros)))
    quality.require_valid(quality.validate_warehouse(warehouse_of_store(store)))
    return True
