"""Plain-Python versions of the jobs, used only to check the Spark jobs.

They read the tables with DuckDB, parse every response with Python's `json` module and apply
batches and days one after another, in fetch order, exactly as the jobs' rules describe. The Spark
jobs compute the same results set-based, so agreement checks both the JSON handling and the claim
that the set-based merges equal sequential application.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import os
import re

import duckdb

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")
T0 = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def micros(ts: dt.datetime) -> int:
    return calendar.timegm(ts.utctimetuple()) * 1_000_000 + ts.microsecond


def parse_instant(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    frac = re.search(r"\.(\d+)", text)
    base = re.sub(r"\.\d+", "", text).replace("Z", "+00:00")
    try:
        ts = dt.datetime.fromisoformat(base)
    except ValueError:
        return None
    us = int((frac.group(1) + "000000")[:6]) if frac else 0
    return micros(ts) + us


def valid_date(text: str) -> bool:
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return False
    try:
        dt.date.fromisoformat(text)
        return True
    except ValueError:
        return False


def load(folder: str, name: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rel = con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cols = [d[0] for d in rel.description]
    rows = []
    for r in rel.fetchall():
        row = dict(zip(cols, r))
        for k, v in row.items():
            if isinstance(v, dt.datetime):
                row[k] = micros(v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc))
        rows.append(row)
    return rows


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = tuple(sorted(r.items()))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def items_of(data: str):
    body = json.loads(data)
    return (body.get("items") or []) if isinstance(body, dict) else []


def reason(item) -> str | None:
    """First failure of a play item, following the documented order."""
    if item is None:
        return "null_item"
    if "track" in item and item["track"] is None:
        return "null_track"
    t = item.get("track") if isinstance(item.get("track"), dict) else {}
    if not item.get("played_at") or not t.get("id"):
        return None
    if parse_instant(item["played_at"]) is None:
        return "bad_played_at"
    if "album" in t and t["album"] is None:
        return "null_album"
    if "artists" in t and t["artists"] is None:
        return "null_artists"
    artists = t.get("artists") or []
    if any(a is None for a in artists):
        return "null_artist_entry"
    album = t.get("album") or {}
    if album.get("id") == "":
        return "empty_album_id"
    if (
        t.get("name") is None
        or (album.get("id") and album.get("name") is None)
        or any(a.get("id") and a.get("name") is None for a in artists)
    ):
        return "missing_name"
    if album.get("id") and (
        album.get("release_date") == ""
        or (
            album.get("release_date_precision") == "day"
            and album.get("release_date") is not None
            and not valid_date(album["release_date"])
        )
    ):
        return "bad_release_date"
    return None


def usable(item) -> bool:
    if not isinstance(item, dict):
        return False
    t = item.get("track") if isinstance(item.get("track"), dict) else {}
    return bool(item.get("played_at")) and bool(t.get("id"))


def play_items(folder: str) -> list[dict]:
    out = []
    for p in distinct(load(folder, "play_pages")):
        if p["status_code"] != 200:
            continue
        for pos, it in enumerate(items_of(p["data"])):
            out.append({**{k: p[k] for k in ("batch_id", "fetched_at", "page_no")}, "position": pos, "item": it})
    return out


def rejected(folder: str) -> dict[str, dict]:
    pages = distinct(load(folder, "play_pages"))
    out: dict[str, dict] = {}
    failed: dict[str, set] = {}
    for p in pages:
        if p["status_code"] != 200:
            failed.setdefault(p["batch_id"], set()).add(p["page_no"])
            out.setdefault(p["batch_id"], {"fetched_at": p["fetched_at"], "failed_pages": 0, "bad_items": 0})
    for b, s in failed.items():
        out[b]["failed_pages"] = len(s)
    for it in play_items(folder):
        if reason(it["item"]) is not None:
            out.setdefault(it["batch_id"], {"fetched_at": it["fetched_at"], "failed_pages": 0, "bad_items": 0})
            out[it["batch_id"]]["bad_items"] += 1
    return out


def deliveries(folder: str) -> list[dict]:
    """Usable items of accepted batches, in (fetched_at, batch_id, page_no, position) order."""
    rej = rejected(folder)
    rows = []
    for it in play_items(folder):
        if it["batch_id"] in rej or not usable(it["item"]):
            continue
        item = it["item"]
        ctx = item.get("context") if isinstance(item.get("context"), dict) else {}
        rows.append(
            {
                "batch_id": it["batch_id"],
                "fetched_at": it["fetched_at"],
                "page_no": it["page_no"],
                "position": it["position"],
                "played_at": parse_instant(item["played_at"]),
                "track_id": item["track"]["id"],
                "context_type": ctx.get("type"),
                "context_uri": ctx.get("uri"),
                "payload": item,
            }
        )
    rows.sort(key=lambda r: (r["fetched_at"], r["batch_id"], r["page_no"], r["position"]))
    return rows


def initial_staging(folder: str) -> dict[tuple, dict]:
    return {
        (r["played_at"], r["track_id"]): {
            "batch_id": r["batch_id"],
            "ingested_at": r["ingested_at"],
            "context_type": r["context_type"],
            "context_uri": r["context_uri"],
            "payload": json.loads(r["payload_json"]),
        }
        for r in load(folder, "staged_plays")
    }


def apply(state: dict, rows: list[dict]) -> None:
    """Upsert deliveries one by one: existing keys keep their lineage, content is replaced."""
    for r in rows:
        key = (r["played_at"], r["track_id"])
        content = {"context_type": r["context_type"], "context_uri": r["context_uri"], "payload": r["payload"]}
        if key in state:
            state[key].update(content)
        else:
            state[key] = {"batch_id": r["batch_id"], "ingested_at": r["fetched_at"], **content}


def staging_after_ingest(folder: str) -> dict[tuple, dict]:
    state = initial_staging(folder)
    apply(state, deliveries(folder))
    return state


def upsert_report(folder: str) -> dict[str, tuple]:
    state = {k: True for k in initial_staging(folder)}
    by_batch: dict[str, list] = {}
    for r in deliveries(folder):
        by_batch.setdefault(r["batch_id"], []).append(r)
    pages = distinct(load(folder, "play_pages"))
    fetched = {p["batch_id"]: p["fetched_at"] for p in pages}
    rej = rejected(folder)
    out = {}
    for b in sorted((b for b in fetched if b not in rej), key=lambda b: (fetched[b], b)):
        rows = by_batch.get(b, [])
        keys = {(r["played_at"], r["track_id"]) for r in rows}
        new = {k for k in keys if k not in state}
        out[b] = (fetched[b], len(rows), len(keys), len(new), len(keys) - len(new))
        for k in keys:
            state[k] = True
    return out


def payload_fact(folder: str) -> dict[tuple, tuple]:
    fact = {}
    for r in load(folder, "staged_plays"):
        p = json.loads(r["payload_json"])
        if not usable(p):
            continue
        ctx = p.get("context") if isinstance(p.get("context"), dict) else {}
        fact[(parse_instant(p["played_at"]), p["track"]["id"])] = (ctx.get("type"), ctx.get("uri"), micros(T0))
    return fact


def utc_day(us: int) -> int:
    return us // 86_400_000_000


def landed_days(folder: str):
    """Stage every landed day in order; yields the day, staging after it, and the load time if it loads."""
    staging, rej, dels = initial_staging(folder), rejected(folder), deliveries(folder)
    play_batches: dict[int, dict[str, int]] = {}
    for p in distinct(load(folder, "play_pages")):
        play_batches.setdefault(utc_day(p["fetched_at"]), {})[p["batch_id"]] = p["fetched_at"]
    top_runs: dict[int, dict[str, bool]] = {}
    for t in load(folder, "top_track_pages"):
        runs = top_runs.setdefault(utc_day(t["fetched_at"]), {})
        runs[t["batch_id"]] = runs.get(t["batch_id"], True) and t["status_code"] == 200
    for day in sorted(set(play_batches) | set(top_runs)):
        batches, runs = play_batches.get(day, {}), top_runs.get(day, {})
        for b in sorted(batches, key=lambda b: (batches[b], b)):
            if b not in rej:
                apply(staging, [r for r in dels if r["batch_id"] == b])
        both = bool(batches) and all(b not in rej for b in batches) and bool(runs) and all(runs.values())
        yield day, staging, max(batches.values()) if both else None


def daily_fact(folder: str) -> dict[tuple, tuple]:
    """Run every landed day in order: ingest plays and top tracks, load only if both accepted."""
    fact = payload_fact(folder)
    for _, staging, loaded_at in landed_days(folder):
        if loaded_at:
            for k, v in staging.items():
                if k not in fact:
                    fact[k] = (v["context_type"], v["context_uri"], loaded_at)
    return fact


def warehouse_rows(staging: dict[tuple, dict]) -> dict[tuple, tuple]:
    """All rows that staging gives, keyed (table, track, artist, album, played_at), with their attributes; later plays win."""
    rows: dict[tuple, tuple] = {}
    for (played_at, track_id), staged in sorted(staging.items()):
        t = staged["payload"]["track"]
        album = t.get("album") if isinstance(t.get("album"), dict) else {}
        rows["dim_track", track_id, None, None, None] = (
            t.get("name"), album.get("id"), *(t.get(c) for c in ("duration_ms", "explicit", "track_number", "disc_number", "is_local")))
        if album.get("id"):
            day = album.get("release_date") if album.get("release_date_precision") == "day" else None
            rows["dim_album", None, None, album["id"], None] = (album.get("name"), day, album.get("release_date_precision"))
        for position, artist in enumerate(t.get("artists") or []):
            if artist and artist.get("id"):
                rows["dim_artist", None, artist["id"], None, None] = (artist.get("name"),)
                rows["bridge_track_artist", track_id, artist["id"], None, None] = (position,)
    return rows


def load_changes(folder: str) -> list[tuple]:
    """Every row that a daily load adds or changes: day, table, kind, key."""
    known = warehouse_rows(initial_staging(folder))
    fact = set(payload_fact(folder))
    out = []
    for day, staging, loaded_at in landed_days(folder):
        if loaded_at:
            for key, value in warehouse_rows(staging).items():
                if known.get(key) != value:
                    out.append((day, key[0], "update" if key in known else "insert", *key[1:]))
                known[key] = value
            for played_at, track_id in set(staging) - fact:
                out.append((day, "fact_play", "insert", track_id, None, None, played_at))
            fact |= set(staging)
    return out


def is_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def unreadable(folder: str) -> set[tuple]:
    return {
        (source, p["batch_id"], p["page_no"], p["time_range"], p["fetched_at"])
        for source, table in (("play", "play_pages"), ("top", "top_track_pages"), ("top_artist", "top_artist_pages"))
        for p in load(folder, table)
        if p["status_code"] == 200 and p["data"] and not is_object(p["data"])
    }


def artist_rows(folder: str) -> list[tuple]:
    """Ranked rows of accepted top-artist runs, with each item."""
    pages = load(folder, "top_artist_pages")
    bad = {p["batch_id"] for p in pages if p["status_code"] != 200 or (p["data"] and not is_object(p["data"]))}
    return [
        (p["batch_id"], p["fetched_at"], p["time_range"], rank, item["id"], item)
        for p in distinct(pages)
        if p["batch_id"] not in bad and p["data"]
        for rank, item in enumerate(items_of(p["data"]), 1)
        if item and item.get("id")
    ]


def recovered(folder: str) -> dict[tuple, dict]:
    """Sound items of rejected batches whose keys staging lacks after the ingest."""
    rej, staged, out = rejected(folder), staging_after_ingest(folder), {}
    found = [r for r in play_items(folder) if r["batch_id"] in rej and usable(r["item"]) and reason(r["item"]) is None]
    for r in sorted(found, key=lambda r: (r["fetched_at"], r["batch_id"], r["page_no"], r["position"])):
        item, context = r["item"], r["item"].get("context") or {}
        key = (parse_instant(item["played_at"]), item["track"]["id"])
        if key not in staged:
            first = out.get(key, {"batch_id": r["batch_id"], "ingested_at": r["fetched_at"]})
            out[key] = {**first, "context_type": context.get("type"), "context_uri": context.get("uri"), "payload": item}
    return out


def top_rows(folder: str) -> list[tuple]:
    pages = load(folder, "top_track_pages")
    bad = {p["batch_id"] for p in pages if p["status_code"] != 200}
    out = []
    for p in distinct(pages):
        if p["batch_id"] in bad:
            continue
        for pos, it in enumerate(items_of(p["data"])):
            tid = it.get("id") if isinstance(it, dict) else None
            if tid:
                out.append((p["batch_id"], p["fetched_at"], p["time_range"], pos + 1, tid))
    return out


def ordered_fact(fact_keys) -> list[tuple]:
    return sorted(fact_keys)


def sessions(fact_keys, gap_us: int = 30 * 60 * 1_000_000) -> list[tuple]:
    rows = ordered_fact(fact_keys)
    out, cur = [], None
    for t, track in rows:
        if cur is None or t - cur["end"] > gap_us:
            if cur:
                out.append((cur["start"], cur["end"], cur["plays"], len(cur["tracks"])))
            cur = {"start": t, "end": t, "plays": 0, "tracks": set()}
        cur["end"] = t
        cur["plays"] += 1
        cur["tracks"].add(track)
    if cur:
        out.append((cur["start"], cur["end"], cur["plays"], len(cur["tracks"])))
    return out


def streaks(fact_keys, min_plays: int = 3) -> list[tuple]:
    rows = ordered_fact(fact_keys)
    out, i = [], 0
    while i < len(rows):
        j = i
        while j + 1 < len(rows) and rows[j + 1][1] == rows[i][1]:
            j += 1
        if j - i + 1 >= min_plays:
            out.append((rows[i][1], rows[i][0], rows[j][0], j - i + 1))
        i = j + 1
    return out


def gaps(fact_keys) -> list[float]:
    rows = ordered_fact(fact_keys)
    return sorted((b[0] - a[0]) / 1e6 for a, b in zip(rows, rows[1:]))


def components(nodes, pairs) -> dict[str, str]:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def track_history(folder: str) -> list[tuple]:
    """Versions of (name, album id, duration, explicit) per track, from staged payloads in time order."""
    per_track: dict[str, list] = {}
    for r in load(folder, "staged_plays"):
        p = json.loads(r["payload_json"])
        if not usable(p):
            continue
        t = p["track"]
        album = t.get("album") if isinstance(t.get("album"), dict) else {}
        attrs = (t.get("name"), album.get("id"), t.get("duration_ms"), t.get("explicit"))
        per_track.setdefault(t["id"], []).append((parse_instant(p["played_at"]), attrs))
    out = []
    for tid, rows in per_track.items():
        rows.sort(key=lambda x: x[0])
        starts = [rows[0]] + [b for a, b in zip(rows, rows[1:]) if a[1] != b[1]]
        for i, (ts, attrs) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((tid, ts, nxt, *attrs))
    return out
