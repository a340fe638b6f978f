"""Licence scan against a plain search for phrases, and on texts built from licences."""

from __future__ import annotations

import random

from encore.llm import licences
from encore.llm.licence_texts import LICENCE_TEXTS


def scan(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, named string").repartition(2)
    return licences.find_licences(docs, **options).orderBy("doc_id").collect()


def test_phrases_equal_a_plain_search(spark):
    words = ["MIT", "license", "Apache", "general", "public", "the", "é", "x9"]
    pick = random.Random(3)
    texts = [" ,-\n"[pick.randrange(4)].join(pick.choices(words, k=pick.randrange(60))) for _ in range(200)]
    for text, row in zip(texts, scan(spark, texts), strict=True):
        found = text.lower().replace(",", " ").replace("-", " ").split()
        wanted = sorted(
            (label, i, i + len(phrase.split()))
            for phrase, label in licences.PHRASES.items()
            for i in range(len(found))
            if found[i : i + len(phrase.split())] == phrase.split()
        )
        assert [tuple(x) for x in row.named] == wanted
        assert row.n_words == len(found)


def test_whole_and_changed_licences_are_spans(spark):
    mit = LICENCE_TEXTS["MIT"][0]
    words = mit.split()
    changed = words[:40] + ["some", "other", "words"] + words[44:]
    half = words[: len(words) // 2]
    rows = scan(spark, ["before it " + mit + " after", " ".join(changed), " ".join(half), mit * 3, "plain words about the software"])
    assert [(s.label, s.low) for s in rows[0].spans] == [("MIT", 2)] and rows[0].spans[0].covered == 1
    assert [s.label for s in rows[1].spans] == ["MIT"] and 0.9 < rows[1].spans[0].covered < 1
    assert rows[2].spans == [] and rows[4].spans == []
    assert [s.label for s in rows[3].spans] == ["MIT"] * 3


def test_every_licence_text_is_found_in_itself(spark):
    texts = [(label, x) for label, all_ in LICENCE_TEXTS.items() for x in all_]
    for (label, _), row in zip(texts, scan(spark, [x for _, x in texts]), strict=True):
        assert (label, 0, row.n_words, 1.0) in [tuple(s) for s in row.spans]


def test_odd_texts(spark):
    rows = scan(spark, [None, "", "mit", "license", "mit license " * 20_000])
    assert [r.n_words for r in rows] == [0, 0, 1, 1, 40_000]
    assert [len(r.named) for r in rows] == [0, 0, 0, 0, 20_000]
    assert licences.find_licences(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
