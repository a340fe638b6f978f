"""Landed recently-played pages to the staging table.

Flow: distinct 200 pages -> items (raw JSON text, ordered) -> one typed parse per item -> checks ->
accepted batches -> staging-shaped deliveries -> keyed merge into staging.

Every step before the merge is narrow (per page, per item); only batch verdicts aggregate, and they
produce one row per batch. The merge shuffles once on the play key `(played_at, track_id)`, which is
not skewed: even the hottest track spreads over its many instants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import items as I
from encore.functions.time import utc_date
from encore.sources.landed import distinct_pages, ok_pages

PLAY_KEY = list(schemas.STAGED_PLAYS_KEY)
# Identity of a landed item: a response landed twice yields the same keys twice.
ITEM_KEY = ["batch_id", "page_no", "position"]

# Order of deliveries: pre-existing staging rows (landed = 0) come before every landed item, landed
# items follow fetch order, then batch id, page and position inside the page.
DELIVERY = "struct<landed: int, fetched_at: timestamp, batch_id: string, page_no: int, position: int>"
# Lineage of a staged key: rows already staged (origin 0) keep theirs; otherwise the first batch.
LINEAGE = "struct<origin: int, ingested_at: timestamp, batch_id: string>"


def play_items(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per element of `data.items` on 200 pages; `item` is the element's JSON text.

    A JSON null element gives a null `item`; an empty or absent array gives no rows. With
    `distinct`, a response landed twice counts once, which costs a shuffle of the raw pages. The
    staging merge and batch verdicts do not need it (copies deliver identical items with identical
    order keys), so they pass `distinct=False` and skip that shuffle.
    """
    body = F.from_json("data", schemas.PAGE_BODY)
    ok = ok_pages(pages) if distinct else pages.where(F.col("status_code") == 200)
    return ok.select(
        "batch_id", "fetched_at", "page_no", F.posexplode(body["items"]).alias("position", "item")
    )


def checked_items(items: DataFrame) -> DataFrame:
    """Items with their typed parse `p`, the first failure `reason` (null when sound) and `usable`."""
    parsed = I.with_parsed(items, "item", schemas.PLAY_ITEM)
    return parsed.withColumn("reason", I.failure_reason(F.col("item"), F.col("p"))).withColumn(
        "usable", I.is_usable(F.col("p"))
    )


def malformed_items(checked: DataFrame) -> DataFrame:
    """Items that would make staging or the load fail, one reason each.

    Copies of a landed response are removed on the small item key, so `checked` need not come from
    de-duplicated pages (no shuffle of raw pages).
    """
    return checked.where(F.col("reason").isNotNull()).select(*ITEM_KEY, "reason").dropDuplicates(ITEM_KEY)


def rejected_batches(pages: DataFrame, checked: DataFrame) -> DataFrame:
    """Batches rejected whole: a non-200 response or a malformed item. One row per such batch.

    Counts treat a response landed twice as one; `checked` may include such copies.
    """
    failed = (
        distinct_pages(pages.where(F.col("status_code") != 200))
        .groupBy("batch_id")
        .agg(F.max("fetched_at").alias("fetched_at"), F.count_distinct("page_no").alias("failed_pages"))
        .withColumn("bad_items", F.lit(0).cast("bigint"))
    )
    bad = (
        checked.where(F.col("reason").isNotNull())
        .select("fetched_at", *ITEM_KEY)
        .dropDuplicates(ITEM_KEY)
        .groupBy("batch_id")
        .agg(F.max("fetched_at").alias("fetched_at"), F.count("*").alias("bad_items"))
        .withColumn("failed_pages", F.lit(0).cast("bigint"))
    )
    return (
        failed.unionByName(bad)
        .groupBy("batch_id")
        .agg(
            F.max("fetched_at").alias("fetched_at"),
            F.sum("failed_pages").cast("bigint").alias("failed_pages"),
            F.sum("bad_items").cast("bigint").alias("bad_items"),
        )
    )


def rejected_batch_ids(pages: DataFrame, checked: DataFrame) -> DataFrame:
    """Ids of batches to reject (a non-200 response or a malformed item), without counts."""
    failed = pages.where(F.col("status_code") != 200).select("batch_id")
    bad = checked.where(F.col("reason").isNotNull()).select("batch_id")
    return failed.unionByName(bad).distinct()


def batches(pages: DataFrame) -> DataFrame:
    """Every landed batch with its fetch time (one row per batch)."""
    return pages.groupBy("batch_id").agg(F.max("fetched_at").alias("fetched_at"))


def accepted_batches(pages: DataFrame, rejected: DataFrame) -> DataFrame:
    return batches(pages).join(rejected.select("batch_id"), "batch_id", "left_anti")


def normalize_plays(checked: DataFrame, rejected: DataFrame, keep_parse: bool = False) -> DataFrame:
    """Usable items of accepted batches in staging shape, duplicates kept.

    Columns: batch_id, fetched_at, page_no, position, played_at, track_id, context_type, context_uri,
    payload_json. `payload_json` is the item's own JSON text, so unknown fields and explicit nulls
    survive. `keep_parse` adds the typed parse `_p` and failure reason `_reason`, which the staging
    table stores so later loads need not parse the JSON again.
    """
    return _as_deliveries(checked.where(F.col("usable")).join(rejected.select("batch_id"), "batch_id", "left_anti"), keep_parse)


def recoverable_plays(checked: DataFrame, rejected: DataFrame) -> DataFrame:
    """Sound, usable items of rejected batches, like the deliveries of accepted ones (with their parse)."""
    sound = checked.where(F.col("usable") & F.col("reason").isNull())
    return _as_deliveries(sound.join(rejected.select("batch_id"), "batch_id", "left_semi"), keep_parse=True)


def failing_items(checked: DataFrame) -> DataFrame:
    """`malformed_items` with the item's text."""
    return checked.where(F.col("reason").isNotNull()).select(*ITEM_KEY, "reason", "item").dropDuplicates(ITEM_KEY)


def _as_deliveries(kept: DataFrame, keep_parse: bool) -> DataFrame:
    extra = [F.col("p").alias("_p"), F.col("reason").alias("_reason")] if keep_parse else []
    return kept.select(
        "batch_id",
        "fetched_at",
        "page_no",
        "position",
        I.played_at_instant(F.col("p.played_at")).alias("played_at"),
        F.col("p.track.id").alias("track_id"),
        F.col("p.context.type").alias("context_type"),
        F.col("p.context.uri").alias("context_uri"),
        F.col("item").alias("payload_json"),
        *extra,
    )


def parsed_staging(staged: DataFrame) -> DataFrame:
    """Staging rows with the typed parse `_p` and failure reason `_reason` of their payload.

    Rows that already carry them (written by the ingest) are returned as they are; otherwise the
    payload is parsed once here.
    """
    if "_p" in staged.columns and "_reason" in staged.columns:
        return staged
    parsed = I.with_parsed(staged, "payload_json", schemas.PLAY_ITEM, "_p")
    return parsed.withColumn("_reason", I.failure_reason(F.col("payload_json"), F.col("_p")))


def delivery_order(landed: Column, fetched_at: Column, batch_id: Column, page_no: Column, position: Column) -> Column:
    return F.struct(
        landed.cast("int").alias("landed"),
        fetched_at.alias("fetched_at"),
        batch_id.alias("batch_id"),
        page_no.cast("int").alias("page_no"),
        position.cast("int").alias("position"),
    )


def with_merge_state(existing: DataFrame) -> DataFrame:
    """Staging rows with their hidden merge columns, derived when the table lacks them."""
    if "_lineage" not in existing.columns:
        lineage = F.struct(F.lit(0).alias("origin"), F.col("ingested_at"), F.col("batch_id"))
        existing = existing.withColumn("_lineage", lineage.cast(LINEAGE))
    if "_delivery" not in existing.columns:
        delivery = delivery_order(F.lit(0), F.col("ingested_at"), F.col("batch_id"), F.lit(None), F.lit(None))
        existing = existing.withColumn("_delivery", delivery.cast(DELIVERY))
    return existing


def _content(df: DataFrame) -> Column:
    """What a later delivery replaces: context, payload and, when present, the payload's parse."""
    parse = [c for c in ("_p", "_reason") if c in df.columns]
    return F.struct("context_type", "context_uri", "payload_json", *parse).alias("_content")


def merge_staged_plays(existing: DataFrame, deliveries: DataFrame, keep_state: bool = False) -> DataFrame:
    """Merge normalized deliveries into staging by the key `(played_at, track_id)`.

    A key already staged keeps its batch_id and ingested_at and takes the context and payload of the
    last delivery in fetch order; a new key takes the first delivering batch as its lineage. The merge
    is one aggregation over the union, which makes it idempotent and independent of how deliveries
    are grouped into runs: replaying a landed file, or landing batches in several pieces, gives the
    same table. `keep_state` keeps the hidden `_lineage`/`_delivery` columns for writing back, and
    the stored parse `_p`/`_reason` when both sides carry it (see `parsed_staging`).
    """
    if not keep_state:
        existing = existing.drop("_p", "_reason")
        deliveries = deliveries.drop("_p", "_reason")
    incoming = deliveries.select(
        *PLAY_KEY,
        F.struct(F.lit(1).alias("origin"), F.col("fetched_at").alias("ingested_at"), F.col("batch_id")).cast(LINEAGE)
        .alias("_lineage"),
        _content(deliveries),
        delivery_order(F.lit(1), F.col("fetched_at"), F.col("batch_id"), F.col("page_no"), F.col("position"))
        .cast(DELIVERY)
        .alias("_delivery"),
    )
    merged = (
        with_merge_state(existing)
        .select(*PLAY_KEY, "_lineage", _content(existing), "_delivery")
        .unionByName(incoming)
        .groupBy(*PLAY_KEY)
        .agg(
            F.min("_lineage").alias("_lineage"),
            F.max_by("_content", "_delivery").alias("_content"),
            F.max("_delivery").alias("_delivery"),
        )
    )
    out = [
        F.col("_lineage.batch_id").alias("batch_id"),
        F.col("_lineage.ingested_at").alias("ingested_at"),
        *PLAY_KEY,
        F.col("_content.context_type").alias("context_type"),
        F.col("_content.context_uri").alias("context_uri"),
        F.col("_content.payload_json").alias("payload_json"),
    ]
    if keep_state:
        parse = [F.col(f"_content.{c}").alias(c) for c in ("_p", "_reason") if c in deliveries.columns]
        out += [*parse, F.col("_lineage"), F.col("_delivery"), utc_date("played_at").alias("play_date_utc")]
    return merged.select(*out)


def delivered_keys(deliveries: DataFrame) -> DataFrame:
    """One row per delivered item (copies of a landed response once), without the payload.

    Reports that only count deliveries use this, so the payload text never crosses a shuffle.
    """
    return deliveries.select("fetched_at", *ITEM_KEY, *PLAY_KEY, "context_uri").dropDuplicates(ITEM_KEY)


def upsert_report(existing: DataFrame, deliveries: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted batch, applied in fetch order: rows processed, distinct, new and updated keys.

    A key is new for the first batch (by fetched_at, then batch_id) that delivers it, unless it was
    staged before; every other batch that delivers it updates it. Batches without usable items get
    zeros.
    """
    per_batch_key = (
        delivered_keys(deliveries).groupBy("batch_id", "fetched_at", *PLAY_KEY).agg(F.count("*").alias("rows"))
    )
    first = per_batch_key.groupBy(*PLAY_KEY).agg(
        F.min(F.struct("fetched_at", "batch_id"))["batch_id"].alias("first_batch")
    )
    staged = existing.select(*PLAY_KEY).withColumn("was_staged", F.lit(True))
    flagged = (
        per_batch_key.join(first, PLAY_KEY)
        .join(staged, PLAY_KEY, "left")
        .withColumn(
            "is_new", F.col("was_staged").isNull() & (F.col("batch_id") == F.col("first_batch"))
        )
    )
    counts = flagged.groupBy("batch_id").agg(
        F.sum("rows").cast("bigint").alias("rows_processed"),
        F.count("*").alias("distinct_keys"),
        F.count_if("is_new").alias("new_keys"),
    )
    return (
        accepted.join(counts, "batch_id", "left")
        .select(
            "batch_id",
            "fetched_at",
            F.coalesce("rows_processed", F.lit(0)).cast("bigint").alias("rows_processed"),
            F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
            F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
        )
        .withColumn("updated_keys", (F.col("distinct_keys") - F.col("new_keys")).cast("bigint"))
    )


def duplicate_keys(deliveries: DataFrame) -> DataFrame:
    """Play keys delivered more than once within one batch, and whether their contexts differ."""
    return (
        delivered_keys(deliveries)
        .groupBy("batch_id", *PLAY_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("context_uri").alias("_values"),
            F.count_if(F.col("context_uri").isNull()).alias("_nulls"),
        )
        .where(F.col("copies") > 1)
        .select(
            "batch_id",
            *PLAY_KEY,
            "copies",
            # Null equals null: the copies differ when they hold two values, or a value and a null.
            ((F.col("_values") > 1) | ((F.col("_values") == 1) & (F.col("_nulls") > 0))).alias("contexts_differ"),
        )
    )


def delivery_lag(deliveries: DataFrame) -> DataFrame:
    """Per accepted batch: usable items, items older than a day at fetch time, oldest play."""
    late = F.col("played_at") < F.col("fetched_at") - F.expr("INTERVAL 24 HOURS")
    return delivered_keys(deliveries).groupBy("batch_id").agg(
        F.max("fetched_at").alias("fetched_at"),
        F.count("*").alias("items"),
        F.count_if(late).alias("late_items"),
        F.min("played_at").alias("oldest_played_at"),
    )


def null_violations(checked: DataFrame) -> DataFrame:
    """Entities that carry an id but no name; the warehouse's required name columns reject them."""
    base = checked.where(
        F.col("item").isNotNull() & F.col("p.track").isNotNull() & F.col("usable")
    ).select("batch_id", "page_no", "position", "p")
    track = base.where(F.col("p.track.name").isNull()).select(
        "batch_id", "page_no", "position", F.lit("track").alias("entity"),
        F.lit(None).cast("int").alias("artist_position"), F.col("p.track.id").alias("entity_id"),
    )
    album = base.where(I.non_empty(F.col("p.track.album.id")) & F.col("p.track.album.name").isNull()).select(
        "batch_id", "page_no", "position", F.lit("album").alias("entity"),
        F.lit(None).cast("int").alias("artist_position"), F.col("p.track.album.id").alias("entity_id"),
    )
    artist = (
        base.select("batch_id", "page_no", "position", F.posexplode("p.track.artists").alias("artist_position", "a"))
        .where(F.col("a").isNotNull() & I.non_empty(F.col("a.id")) & F.col("a.name").isNull())
        .select(
            "batch_id", "page_no", "position", F.lit("artist").alias("entity"),
            F.col("artist_position").cast("int"), F.col("a.id").alias("entity_id"),
        )
    )
    keys = [*ITEM_KEY, "entity", "artist_position"]
    return track.unionByName(album).unionByName(artist).dropDuplicates(keys)


def failed_pages(play: DataFrame, top: DataFrame) -> DataFrame:
    """Distinct landed responses, play or top-track, whose final status was not 200."""
    cols = ["source", "batch_id", "page_no", "time_range", "status_code"]
    tagged = play.withColumn("source", F.lit("play")).withColumn("time_range", F.lit(None).cast("string")).unionByName(
        top.withColumn("source", F.lit("top"))
    )
    return tagged.where(F.col("status_code") != 200).select(*cols).dropDuplicates(cols)


def duplicate_landed_pages(play: DataFrame, top: DataFrame) -> DataFrame:
    """Responses landed in more than one row, and whether all those rows are identical."""
    ident = ["source", "batch_id", "page_no", "time_range"]
    tagged = play.withColumn("source", F.lit("play")).withColumn("time_range", F.lit(None).cast("string")).unionByName(
        top.withColumn("source", F.lit("top"))
    )
    version = F.struct("fetched_at", "status_code", "data")
    return (
        tagged.groupBy(*ident)
        .agg(F.count("*").alias("copies"), F.count_distinct(version).alias("_versions"))
        .where(F.col("copies") > 1)
        .select(*ident, "copies", (F.col("_versions") == 1).alias("identical"))
    )


# Reference SQL (DuckDB) over the landed tables.
FAILED_PAGES_SQL = """
SELECT DISTINCT 'play' AS source, batch_id, page_no, CAST(NULL AS VARCHAR) AS time_range, status_code
FROM play_pages WHERE status_code <> 200
UNION
SELECT DISTINCT 'top', batch_id, page_no, time_range, status_code
FROM top_track_pages WHERE status_code <> 200
"""

DUPLICATE_LANDED_PAGES_SQL = """
WITH tagged AS (
    SELECT 'play' AS source, batch_id, page_no, CAST(NULL AS VARCHAR) AS time_range, fetched_at, status_code, data
    FROM play_pages
    UNION ALL
    SELECT 'top', batch_id, page_no, time_range, fetched_at, status_code, data FROM top_track_pages
)
SELECT source, batch_id, page_no, time_range, count(*) AS copies,
       count(DISTINCT (fetched_at, status_code, data)) = 1 AS identical
FROM tagged GROUP BY source, batch_id, page_no, time_range HAVING count(*) > 1
"""
