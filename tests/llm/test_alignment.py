"""Token alignment against a plain version that looks at every text and every pair of tokens on its own."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.llm import alignment

TEXTS = [
    "The quick brown fox doesn't jump, it walks.  Twice!\n\n  And again…",
    "The quick brown fox",
    "Überraschung: naïve café — 12345 67,89 日本語 🎉🎉",
    "<|endoftext|> and <s> are plain text",
    " leading and trailing ",
    "tab\tand no-break space 　wide",
    "ab" * 3000,
    " " * 50 + "x",
    "a ▁ sign that the second tokenizer changes",
    "",
    None,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plainly(texts: dict[int, str | None], files) -> dict[int, tuple]:
    """Groups of whole texts by comparing the sets of both sides' token ends."""
    with_ = alignment.load(*(open(f, "rb").read() for f in files))
    links, out = {}, {}
    for key, text in texts.items():
        links[key], out[key] = Counter(), (0, 0, 0, 0, "")
        if not text:
            continue
        sides = []
        for ids, bytes_of in ((with_.a.encode(" " + text, add_special_tokens=False).ids, with_.a_bytes), (with_.b.encode(text), with_.b_bytes)):
            end, tokens = 0, []
            for i in ids:
                end += len(bytes_of[i].as_py())
                tokens.append((end, i))
            sides.append((tokens, b"".join(bytes_of[i].as_py() for i in ids)))
        (a, a_text), (b, b_text) = sides
        if not a_text == b_text == (" " + text).encode():
            continue
        groups, start = [], 0
        for end in sorted({e for e, _ in a} & {e for e, _ in b}):
            groups.append([[i for e, i in side if start < e <= end] for side in (a, b)])
            start = end
        for x, y in groups:
            links[key].update((i, j) for i in x for j in y)
        listed = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out[key] = (len(a), len(b), len(groups), links[key].total(), hashlib.sha256(listed.encode()).hexdigest())
    held = Counter(pair for found in links.values() for pair in found)
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    return {
        key: (*out[key][:4], sum(n for p, n in found.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in found.items()), out[key][4])
        for key, found in links.items()
    }


def test_equals_a_plain_version_on_odd_texts(spark, files, monkeypatch):
    texts = dict(enumerate(TEXTS))
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id bigint, text string, pairs string").repartition(3)
    found = alignment.align_tokens(docs, *files).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found}
    assert got == plainly(texts, files)
    assert got[8] == got[9] == got[10] == (0, 0, 0, 0, 0, 0, "")
    assert got[6][0] > 0


def test_repeated_rows_count_each_and_null_keys_stay(spark, files):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one")], "doc_id bigint, text string")
    rows = alignment.align_tokens(docs, *files).orderBy("doc_id", "n_a").collect()
    assert [r.doc_id for r in rows] == [None, 1, 1]
    assert rows[1] == rows[2] and rows[1].count_sum == 3 + 2


def test_empty_table_gives_an_empty_result(spark, files):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.align_tokens(docs, *files).where(F.lit(True)).collect() == []
