"""Reports and jobs over a folder of tables, one function per question, each `(spark, tables_dir)`.

`tables_dir` holds `play_pages.parquet`, `top_track_pages.parquet`, `top_artist_pages.parquet`, `staged_plays.parquet`,
`play_states.parquet` and `regional_charts.parquet`. Most functions only build a plan; rankings, sessions, streaks,
components and the writing jobs run jobs of their own first. The writing jobs fill a store of their own, seeded from `tables_dir`,
and return the table they wrote; `encore.runs` has the same jobs for a store that lasts. Warehouse questions work on the warehouse that a first load of the staged plays builds, stamped with `INITIAL_LOAD_TS`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import runs
from encore.functions.time import utc_date
from encore.plans import (
    analytics,
    approximate,
    collaboration,
    daily,
    ingest,
    listening,
    quality,
    regional,
    top_lists,
    warehouse,
)
from encore.session import checkpoint_dir
from encore.sources import landed
from encore.store import Store, initialise_staging, temporary_store
from encore.streaming import landing

# Load time of the first warehouse load over the staging table (the start of the landed history).
INITIAL_LOAD_TS = "2025-07-01T00:00:00Z"
# The listener's own time zone, for local calendar days.
LISTENER_TZ = "America/Sao_Paulo"


def _checked(spark: SparkSession, root: str, distinct: bool = False) -> DataFrame:
    """Checked items; `distinct` removes re-landed copies up front, which shuffles raw pages, so
    only reports that output item text ask for it (count reports remove copies on the item key)."""
    return ingest.checked_items(ingest.play_items(landed.play_pages(spark, root), distinct=distinct))


def _rejected(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rejected_batches(landed.play_pages(spark, root), _checked(spark, root))


def _deliveries(spark: SparkSession, root: str, distinct: bool = False) -> DataFrame:
    return ingest.normalize_plays(_checked(spark, root, distinct), _rejected(spark, root))


def _merge_input(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries for the staging merge: page copies are kept, as they cannot change the merge."""
    pages = landed.play_pages(spark, root)
    checked = ingest.checked_items(ingest.play_items(pages, distinct=False))
    return ingest.normalize_plays(checked, ingest.rejected_batch_ids(pages, checked))


def warehouse_of(spark: SparkSession, root: str) -> warehouse.Warehouse:
    """The warehouse a first load of the staged plays builds."""
    return warehouse.build_warehouse(landed.staged_plays(spark, root), INITIAL_LOAD_TS)


# Landed pages and staging -------------------------------------------------------------------------


def play_items(spark: SparkSession, root: str) -> DataFrame:
    """Raw items; a JSON null element is the text `null`."""
    return ingest.play_items(landed.play_pages(spark, root)).withColumn("item", F.coalesce("item", F.lit("null")))


def malformed_items(spark: SparkSession, root: str) -> DataFrame:
    return ingest.malformed_items(_checked(spark, root))


def rejected_batches(spark: SparkSession, root: str) -> DataFrame:
    return _rejected(spark, root)


def failed_pages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.failed_pages(landed.play_pages(spark, root), landed.top_track_pages(spark, root))


def duplicate_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.duplicate_landed_pages(landed.play_pages(spark, root), landed.top_track_pages(spark, root))


def normalize_plays(spark: SparkSession, root: str) -> DataFrame:
    return _deliveries(spark, root, distinct=True).drop("fetched_at")


def unreadable_pages(spark: SparkSession, root: str) -> DataFrame:
    return landed.unreadable_pages(
        landed.play_pages(spark, root), landed.top_track_pages(spark, root), landed.top_artist_pages(spark, root)
    )


def staging_after_ingest(spark: SparkSession, root: str) -> DataFrame:
    """What `ingest_recently_played` leaves in staging, as a plan that writes nothing."""
    return ingest.merge_staged_plays(landed.staged_plays(spark, root), _merge_input(spark, root))


def upsert_staged_plays(spark: SparkSession, root: str) -> DataFrame:
    pages = landed.play_pages(spark, root)
    rejected = _rejected(spark, root)
    return ingest.upsert_report(
        landed.staged_plays(spark, root), _deliveries(spark, root), ingest.accepted_batches(pages, rejected)
    )


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return ingest.duplicate_keys(_deliveries(spark, root))


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    return ingest.delivery_lag(_deliveries(spark, root))


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return ingest.null_violations(_checked(spark, root))


# Warehouse ---------------------------------------------------------------------------------------


def parse_plays(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.parse_plays(warehouse.parse_payloads(landed.staged_plays(spark, root)))


def dim_album(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_of(spark, root).dim_album


def dim_track(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_of(spark, root).dim_track


def dim_artist(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_of(spark, root).dim_artist


def bridge_track_artist(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_of(spark, root).bridge_track_artist


def fact_play(spark: SparkSession, root: str) -> DataFrame:
    return warehouse_of(spark, root).fact_play


# Analytics ---------------------------------------------------------------------------------------


def top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_track_names(warehouse_of(spark, root), 20)


def top_artists(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_artist_names(warehouse_of(spark, root), 10)


def plays_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.plays_per_day(warehouse_of(spark, root).fact_play)


def plays_per_day_local(spark: SparkSession, root: str) -> DataFrame:
    return analytics.plays_per_day(warehouse_of(spark, root).fact_play, LISTENER_TZ)


def track_preferences(spark: SparkSession, root: str) -> DataFrame:
    return analytics.track_preferences(warehouse_of(spark, root))


def personal_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.personal_ranking(warehouse_of(spark, root))


def artist_ranking(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_ranking(warehouse_of(spark, root))


def personal_ranking_by_name(spark: SparkSession, root: str) -> DataFrame:
    return analytics.personal_ranking_by_name(warehouse_of(spark, root))


def album_plays(spark: SparkSession, root: str) -> DataFrame:
    return analytics.album_plays(warehouse_of(spark, root))


def album_completion(spark: SparkSession, root: str) -> DataFrame:
    staged = landed.staged_plays(spark, root)
    return analytics.album_completion(
        warehouse.build_warehouse(staged, INITIAL_LOAD_TS), warehouse.album_track_totals(warehouse.parse_payloads(staged))
    )


def artist_discoveries(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_discoveries(warehouse_of(spark, root))


def plays_by_context(spark: SparkSession, root: str) -> DataFrame:
    return analytics.plays_by_context(warehouse_of(spark, root).fact_play)


def top_contexts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_contexts(warehouse_of(spark, root).fact_play, 10)


def explicit_share_per_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.explicit_share_per_month(warehouse_of(spark, root))


def listening_minutes_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.listening_minutes_per_day(warehouse_of(spark, root))


def plays_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return analytics.plays_per_hour(warehouse_of(spark, root).fact_play)


def monthly_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_top_tracks(warehouse_of(spark, root), 5)


def monthly_top_artists(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_top_artists(warehouse_of(spark, root), 5)


def artist_rank_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_rank_changes(warehouse_of(spark, root))


def track_discoveries(spark: SparkSession, root: str) -> DataFrame:
    return analytics.track_discoveries(warehouse_of(spark, root).fact_play)


def rolling_7day_plays(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rolling_7day_plays(warehouse_of(spark, root).fact_play)


def shared_track_names(spark: SparkSession, root: str) -> DataFrame:
    return analytics.shared_track_names(warehouse_of(spark, root))


def artist_first_plays(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_first_plays(warehouse_of(spark, root))


def plays_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return analytics.plays_by_genre(warehouse_of(spark, root), top_lists.artist_snapshot_rows(landed.top_artist_pages(spark, root)))


def artist_track_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.artist_track_counts(warehouse_of(spark, root))


# Top-track snapshots -----------------------------------------------------------------------------


def top_track_rank_history(spark: SparkSession, root: str) -> DataFrame:
    return top_lists.rank_history(landed.top_track_pages(spark, root))


def top_track_churn(spark: SparkSession, root: str) -> DataFrame:
    return top_lists.churn(landed.top_track_pages(spark, root))


def top_list_vs_plays(spark: SparkSession, root: str) -> DataFrame:
    return top_lists.top_list_vs_plays(landed.top_track_pages(spark, root), landed.staged_plays(spark, root))


# Quality and history -----------------------------------------------------------------------------


def validate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the loaded tables; fails if one is empty."""
    checkpoint_dir(spark)
    return quality.require_valid(quality.validate_warehouse(warehouse_of(spark, root)).checkpoint())


def orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphans(warehouse_of(spark, root))


def track_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.track_name_variants(warehouse.parse_payloads(landed.staged_plays(spark, root)))


def dim_track_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.dim_track_history(warehouse.parse_payloads(landed.staged_plays(spark, root)))


def fact_after_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """The fact that `daily_run` leaves, computed for all days at once by a plan that writes nothing."""
    return daily.daily_fact(
        landed.play_pages(spark, root), landed.top_track_pages(spark, root), landed.staged_plays(spark, root),
        INITIAL_LOAD_TS,
    )


def staging_fact_context_diffs(spark: SparkSession, root: str) -> DataFrame:
    return quality.context_diffs(staging_after_ingest(spark, root), fact_after_daily_runs(spark, root))


# Listening behaviour and estimates ---------------------------------------------------------------


def listening_sessions(spark: SparkSession, root: str) -> DataFrame:
    return listening.listening_sessions(warehouse_of(spark, root).fact_play)


def context_sessions(spark: SparkSession, root: str) -> DataFrame:
    return listening.context_sessions(warehouse_of(spark, root).fact_play)


def track_transitions(spark: SparkSession, root: str) -> DataFrame:
    return listening.track_transitions(warehouse_of(spark, root).fact_play)


def repeat_streaks(spark: SparkSession, root: str) -> DataFrame:
    return listening.repeat_streaks(warehouse_of(spark, root).fact_play)


def approx_play_gap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return listening.play_gap_quantiles(warehouse_of(spark, root).fact_play)


def approx_distinct_tracks_per_day(spark: SparkSession, root: str) -> DataFrame:
    return approximate.distinct_tracks_per_day(landed.staged_plays(spark, root))


def approx_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    return approximate.top_track_names(warehouse_of(spark, root), 20)


def hype_score(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hype_scores(warehouse_of(spark, root))


def artist_collab_components(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.artist_components(warehouse_of(spark, root))


# The listener and the country ---------------------------------------------------------------------


def heard_before_charts(spark: SparkSession, root: str) -> DataFrame:
    return regional.heard_before_charts(warehouse_of(spark, root), landed.regional_charts(spark, root))


def regional_trend_comparison(spark: SparkSession, root: str) -> DataFrame:
    return regional.regional_trends(warehouse_of(spark, root), landed.regional_charts(spark, root))


def artist_affinity(spark: SparkSession, root: str) -> DataFrame:
    return regional.artist_affinity(warehouse_of(spark, root), landed.regional_charts(spark, root))


def artist_state_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return regional.artist_state_heatmap(warehouse_of(spark, root), landed.play_states(spark, root))


# Jobs that write tables --------------------------------------------------------------------------


def ingest_recently_played(spark: SparkSession, root: str) -> DataFrame:
    """Stage the landed play pages into a table partitioned by play date."""
    with temporary_store(spark) as store:
        initialise_staging(store, landed.staged_plays(spark, root))
        runs.ingest_play_pages(spark, store, landed.play_pages(spark, root))
        return store.read("staged_plays").checkpoint()


def recover_rejected_plays(spark: SparkSession, root: str) -> DataFrame:
    """After the ingest, stage what only rejected batches delivered and quarantine their failing items."""
    with temporary_store(spark) as store:
        pages = landed.play_pages(spark, root)
        initialise_staging(store, landed.staged_plays(spark, root))
        runs.ingest_play_pages(spark, store, pages)
        return runs.recover_rejected_plays(spark, store, pages).checkpoint()


def ingest_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    with temporary_store(spark) as store:
        runs.ingest_top_track_pages(spark, store, landed.top_track_pages(spark, root))
        return store.read("top_track_snapshots").checkpoint()


def top_artist_snapshots(spark: SparkSession, root: str) -> DataFrame:
    with temporary_store(spark) as store:
        runs.ingest_top_artist_pages(spark, store, landed.top_artist_pages(spark, root))
        return store.read("top_artist_snapshots").checkpoint()


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the staged plays into a new warehouse and report its sizes."""
    with temporary_store(spark, inputs={"staged_plays": landed.table_path(root, "staged_plays")}) as store:
        return runs.load_warehouse(spark, store, INITIAL_LOAD_TS).checkpoint()


def _run_landed_days(spark: SparkSession, root: str, store: Store) -> None:
    """Load the staged plays, then run every landed day as the daily job does."""
    plays, tops = landed.play_pages(spark, root), landed.top_track_pages(spark, root)
    initialise_staging(store, landed.staged_plays(spark, root))
    runs.load_warehouse(spark, store, INITIAL_LOAD_TS)
    days = runs.fetch_days(plays.select("fetched_at").unionByName(tops.select("fetched_at")))
    plays_of, tops_of = runs.by_fetch_day(store, "play_pages", plays), runs.by_fetch_day(store, "top_track_pages", tops)
    for day in days:
        runs.run_day(spark, store, plays_of(day), tops_of(day), day)


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job for every landed day; returns the play fact that it wrote."""
    with temporary_store(spark) as store:
        _run_landed_days(spark, root, store)
        return store.read("fact_play").checkpoint()


def load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily job for every landed day; returns which warehouse rows each load added or changed."""
    with temporary_store(spark) as store:
        _run_landed_days(spark, root, store)
        changes = store.read("load_changes")
        return changes.select(utc_date("loaded_at").alias("load_date"), *changes.columns[1:]).checkpoint()


def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    with temporary_store(spark) as store:
        return runs.publish_dashboard(store, warehouse_of(spark, root), landed.play_states(spark, root)).checkpoint()


def _landed_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A landed table as a stream, whether it is one file or a folder of part files."""
    return landing.landed_stream(spark, landed.table_path(root, table) + "*")


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    with temporary_store(spark) as store:
        initialise_staging(store, landed.staged_plays(spark, root))
        landing.ingest_stream(spark, _landed_stream(spark, root, "play_pages"), store, f"{store.root}/_progress")
        return store.read("staged_plays").checkpoint()


def stream_plays_per_day(spark: SparkSession, root: str) -> DataFrame:
    with temporary_store(spark) as store:
        initialise_staging(store, landed.staged_plays(spark, root))
        landing.seed_plays_per_day(store)
        landing.plays_per_day_stream(spark, _landed_stream(spark, root, "play_pages"), store, f"{store.root}/_progress")
        return landing.read_plays_per_day(spark, store).checkpoint()


def stream_top_tracks(spark: SparkSession, root: str) -> DataFrame:
    with temporary_store(spark) as store:
        initialise_staging(store, landed.staged_plays(spark, root))
        landing.top_tracks_stream(spark, _landed_stream(spark, root, "play_pages"), store, f"{store.root}/_progress")
        return landing.read_top_tracks(spark, store, 20).checkpoint()


def ingest_top_tracks_stream(spark: SparkSession, root: str) -> DataFrame:
    with temporary_store(spark) as store:
        landing.ingest_top_tracks_stream(spark, _landed_stream(spark, root, "top_track_pages"), store, f"{store.root}/_progress")
        return store.read("top_track_snapshots").checkpoint()
