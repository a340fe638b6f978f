"""Keyed merge primitives for Parquet tables, which have no MERGE statement.

All three are set-based. "Latest per key" is an aggregation (`max_by`), not a `row_number` window:
an aggregation is combined partially on the map side, so a hot key (one track can hold a tenth of
all plays) is collapsed before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Column, columns: Sequence[str], order_name: str | None = None
) -> DataFrame:
    """One row per key: the values of `columns` from the row with the greatest `order`.

    `order` must be unique within a key (add tie-breakers to it); rows with a null order are ignored.
    Whole rows are taken from the winner, so a null in the winner stays null. Each column is its
    own `max_by` over the same total order, so all pick the same row, and a column no later step
    reads is pruned from the aggregation instead of being carried through the shuffle. `order_name`
    adds the winner's order.
    """
    kept = [F.max(order).alias(order_name)] if order_name else []
    return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in columns], *kept)


def absent_rows(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not in `existing` (insert-if-absent)."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def replace_by_key(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert that replaces whole rows: incoming rows win, existing rows without a match are kept.

    `incoming` must already hold one row per key (see `latest_per_key`).
    """
    kept = existing.join(incoming.select(*keys), list(keys), "left_anti")
    return incoming.unionByName(kept.select(*incoming.columns))
