"""Landed responses read the same from JSON lines as from Parquet."""

from __future__ import annotations

import os

from encore.plans import ingest
from encore.sources import landed
from tests.compare import same_rows, spark_rows


def test_json_lines_landing_round_trip(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    pages = landed.play_pages(spark, folder)
    out = os.path.join(scratch, "landing-json")
    pages.write.mode("overwrite").json(out)
    again = landed.read_pages(spark, out, fmt="json")
    assert same_rows(spark_rows(again), spark_rows(pages))
    staged = landed.staged_plays(spark, folder)

    def merged(p):
        checked = ingest.checked_items(ingest.play_items(p, distinct=False))
        deliveries = ingest.normalize_plays(checked, ingest.rejected_batch_ids(p, checked))
        return spark_rows(ingest.merge_staged_plays(staged, deliveries))

    assert same_rows(merged(again), merged(pages))
