"""Artists grouped into collaboration clusters: connected components of co-credited artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.components import connected_components, star_edges
from encore.plans.warehouse import Warehouse


def artist_components(w: Warehouse) -> DataFrame:
    """Per artist id: the least artist id of its component and the component's size.

    Artists credited on a common track are linked. Each track links its artists to the track's least
    artist id (a star), so a track with k artists adds k - 1 edges, never k^2 pairs.
    """
    edges = star_edges(w.bridge_track_artist.select("track_id", "artist_id"), "track_id", "artist_id")
    labels = connected_components(w.dim_artist.select(F.col("artist_id").alias("id")), edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )
