"""The quality model with its production settings, on made-up texts whose faults are in their style."""

from __future__ import annotations

import random

from encore.llm import quality


def test_poor_style_is_told_from_good_texts(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(30_000)]
    rows = []
    for i in range(1600):
        text = rng.choices(words, k=rng.choice([20, 60, 200]))
        if i % 4 == 0:  # a sign after every word, capitals, or one word over and over
            text = [[f"{w}$$$" for w in text], [w.upper() for w in text], [text[0]] * len(text)][i // 4 % 3]
        rows.append((i, " ".join(text), 0 if i % 4 == 0 else 1 + i % 2))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, rating int")
    model = quality.train(docs.select("doc_id", "text"), docs.where("doc_id < 1200").select("doc_id", "rating"))
    rated = {r.doc_id: r.tail_probability >= 0.5 for r in quality.rate(docs, model, 1).collect()}
    held = [(rated[i], rating > 0) for i, _, rating in rows if i >= 1200]
    for good in (False, True):
        right = [selected == good for selected, wanted in held if wanted == good]
        assert sum(right) >= 0.9 * len(right), f"{'good' if good else 'poor'} texts: {sum(right)} of {len(right)} right"
