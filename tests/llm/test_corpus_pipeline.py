"""Stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_unlabelled_documents_stay(spark):
    rows = [(0, "plain words", None), (1, "été", None), (2, "12 34", None), (3, "", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1}


def test_one_row_of_each_group_stays(spark):
    """Made-up rows: three documents given twice, a copy under another id, blank texts, and one id with two texts."""
    words = [" ".join(f"{letter}{n}" for n in range(30)) for letter in "abcd"]
    rows = [(i, t) for i, t in enumerate(words[:3])] * 2 + [(7, words[0]), (8, None), (8, None), (9, ""), (10, words[3]), (10, "other")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([*enumerate(words[:3]), (8, None), (9, ""), (10, words[3]), (10, "other")])


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = " ".join(f"q{n}" for n in range(20))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(0, f"see {item} here"), (1, "clean words"), (2, None)], "doc_id int, text string")
    kept = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}


def test_sources_are_mixed_and_sharded(spark):
    rows = [(i, "one two three four", "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    taken = Counter(r.source for r in mixed.collect())
    # Weights of 5 and 2 share 160 words of 4 a document.
    assert mixed.columns == docs.columns and abs(taken["a"] - 40 * 5 / 7) <= 2 and abs(taken["b"] - 40 * 2 / 7) <= 2
    sharded = corpus_pipeline.assign_shards(spark, docs, "")
    assert sharded.count() == 40 and set(docs.columns) < set(sharded.columns)
