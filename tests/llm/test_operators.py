"""Each operator against a plain version of its rule, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import decontamination, embeddings, language, mixing, privacy, quality, repeats, sharding, shingles, toxicity

SCHEMA = "doc_id bigint, text string, source string, score string"


def made_up(seed: int, count: int, words: int = 60) -> list[str]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(5, words))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, a shared passage, one very long text, blank and null ones."""
    base = made_up(1, 12)
    passage = " ".join(made_up(2, 12))
    near = [re.sub(r"^\S+", f"new{i}", base[3]) for i in range(45)]
    return [*base, base[0], base[0].upper(), *near, f"x {passage} y", f"{passage} ü", passage * 30, "", None, "one", "one", " \n "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, texts, empty):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert shingles.near_duplicates(empty).count() == 0


def test_similar_sets_share_enough_signatures():
    rng = np.random.default_rng(3)
    for size in (1, 3, 4, 7, 8, 15, 16, 40, 127, 300, 1100):
        a = np.unique(rng.integers(0, 2**63, size, np.uint64))
        for gone in range(0, size // 5 + 1, max(1, size // 20)):
            added = rng.integers(0, 2**63, 2000, np.uint64)
            for extra in range(0, size // 4 + 1, max(1, size // 20)):
                b = np.unique(np.concatenate([a[gone:], added[:extra]]))
                common = len(a) - gone
                if 100 * common < 80 * (len(a) + len(b) - common):
                    continue
                found = [shingles.signatures(s, s % np.uint64(2) == 0, 0.8) for s in (a, b)]
                both = np.intersect1d(*found)
                assert any((both & np.uint64(255) == n).sum() >= n for n in np.unique(both & np.uint64(255))), (size, gone, extra)


def test_near_duplicates_in_large_groups(spark):
    """Made-up versions of one text, more and less changed, so that many pairs lie close to the threshold."""
    rng = random.Random(8)
    base = " ".join(made_up(7, 6)).split()
    versions = []
    for n in range(400):
        words = list(base)
        for place in rng.sample(range(len(words)), n % 8):
            words[place] = rng.choice(["left", "out", f"new{n}"])
        versions.append(words)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in versions]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(a & b)
            if label[i] != label[j] and 100 * both >= 80 * (len(a) + len(b) - both):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(versions)], "doc_id bigint, text string")
    assert len(set(label)) > 20
    assert {r.doc_id: r.component_id for r in shingles.near_duplicates(docs).collect()} == dict(enumerate(label))


def test_parities_never_exceed_the_difference():
    rng = np.random.default_rng(2)
    for size in (1, 9, 150, 5000):
        a = np.unique(rng.integers(0, 2**63, size, np.uint64))
        b = np.unique(np.append(a[size // 4 :], rng.integers(0, 2**63, size // 3, np.uint64)))
        bits = int(np.bitwise_count((shingles.parities(a) ^ shingles.parities(b)).view(np.uint64)).sum())
        assert bits <= len(np.setxor1d(a, b))


def test_remove_repeats(docs, texts, empty):
    length = 100
    data = [(t or "").encode() for t in texts]
    starts: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            starts[d[i : i + length]] = starts.get(d[i : i + length], 0) + 1
    want = {}
    for n, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if d else 0
        want[n] = (len(d), int(gone.sum()), spans, bytes(np.frombuffer(d, np.uint8)[~gone[:-1]]))
    got = repeats.remove_repeats(docs, length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert repeats.remove_repeats(empty, length).count() == 0


def test_find_leaks(spark, docs, texts, empty):
    items = spark.createDataFrame([(1, texts[5]), (2, "words that no text holds at all"), (3, None), (4, "")], "item_id int, text string")
    wrapped = docs.withColumn("text", F.when(F.col("doc_id") == 7, F.concat(F.lit("ab cd "), F.lit(texts[5].upper()), F.lit(" ef"))).otherwise(F.col("text")))
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(wrapped, items).collect()} == {(5, 1), (7, 1)}
    assert decontamination.find_leaks(empty, items).count() == decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_find_leaks_of_items_cut_short(spark):
    """A made-up item of 40 words, of which texts hold the first or the last 80 %, or only the first half."""
    words = [f"w{n}" for n in range(40)]
    parts = [words[:32], words[8:], words[:20]]
    docs = spark.createDataFrame([(i, f"before {' '.join(w)} after") for i, w in enumerate(parts)], "doc_id int, text string")
    items = spark.createDataFrame(
        [(1, " ".join(words), " ".join(words[:30]), " ".join(words[30:])), (2, "other words", "other words", None)],
        "item_id int, text string, question string, answer string",
    )
    found = decontamination.find_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id, r.answer_share) for r in found} == {(0, 1, None), (1, 1, None)}
    answered = decontamination.find_leaks(docs, items, item_text="question", item_answer="answer").collect()
    assert {(r.doc_id, r.item_id) for r in answered} == {(1, 1)}


def test_near_duplicate_embeddings(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((300, 16))
    near = centres[:40] + 0.05 * rng.standard_normal((40, 16))
    group = centres[0] + 0.1 * rng.standard_normal((700, 16))
    vectors = [v.tolist() for v in (*centres, *near, *group)] + [(centres[1] * 3).tolist(), centres[2].tolist(), None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = list(enumerate(vectors))
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    sound = np.array(vectors[:-5])
    sound /= np.linalg.norm(sound, axis=1, keepdims=True)
    links = sound @ sound.T >= 0.9
    want = links.sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(sound))])
    assert len(got) == len(rows) and (found <= want).all() and found.sum() >= 0.98 * want.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(sound), len(rows)))


def test_mix(spark, docs, empty):
    weights = spark.createDataFrame([("s0", 5), ("s1", 2), ("s2", 1), (None, 1)], "source string, weight int")
    rows = mixing.repetitions(docs.withColumn("size", mixing.word_count(F.col("text"))), mixing.plan_mix(docs, weights)).collect()
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 3 * own[0].source_size == 3 * sum(r["size"] for r in own)
        assert abs(sum(r.repetitions * r["size"] for r in own) - target) <= max(r["size"] for r in own) / 2 + 1
        assert all(0 <= r.repetitions <= 3 for r in own)
    mix = mixing.mixed(docs, mixing.plan_mix(docs, weights))
    assert mix.columns == docs.columns and mix.count() == sum(r.repetitions for r in rows)
    assert mixing.mixed(empty, mixing.plan_mix(empty, weights)).count() == 0


def test_sharding(spark, docs):
    names = [f"s{i}" for i in range(7)]
    size = sharding.prime_from(700)
    before, after = sharding.slot_owners(names, size), sharding.slot_owners(names[:-1], size)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert np.mean([a != b for a, b in zip(before, after, strict=True) if a != 6]) < 0.25
    placed = sharding.assign(docs.unionByName(docs), names)
    assert placed.count() == 2 * docs.count()
    assert placed.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).where("n > 1").count() == 0


def test_personal_data(spark):
    # Made-up people, addresses and numbers; the card number is a published test number.
    lines = ["Write Quintus at q.rufus@mail.example.org ", "call +1 (555) 010-9999", "10.0.0.1 and 999.1.1.1", "4111 1111 1111 1111", None, ""]
    lines += [f"{w} Quintus q.rufus@mail.example.org {w}" for w in made_up(9, 4, 6)] + ["a plain text"] * 20
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string"))
    rows = {r.doc_id: r for r in found.withColumn("clean", privacy.sanitised(F.col("text"), F.col("spans"))).collect()}
    assert [[(s.kind, s.start, s.end) for s in rows[i].spans] for i in range(6)] == [
        [("term", 6, 13), ("email", 17, 41)], [("phone", 5, 22)], [("ip", 0, 8)], [("card", 0, 19)], [], []
    ]
    assert rows[0].clean == "Write  at [email] " and rows[20].clean == "a plain text"


def test_terms_that_reveal_personal_data(spark):
    """Made-up people and addresses: a name far from the address, in three texts with it and one without."""
    filler = made_up(20, 700)
    lines = [f"Quintus {filler[0]} q.rufus@mail.example.org", f"q.rufus@mail.example.org {filler[1]} Quintus", f"Quintus {filler[2]} q.rufus@mail.example.org", f"{filler[3]} Quintus"]
    # One text and its copy hold another address; their words are no evidence.
    lines += [f"Livia {filler[4]} l.drusa@mail.example.org"] * 2 + filler[5:]
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string"))
    terms = {(r.doc_id, s.value) for r in found.collect() for s in r.spans if s.kind == "term"}
    assert terms == {(i, "quintus") for i in range(4)}


def test_toxicity_by_words_of_few_documents(spark):
    """Made-up texts, a tenth of them toxic by two of 24 made-up words; each such word stands in few documents."""
    rng = random.Random(11)
    rows = [(i, t, int(i % 10 == 0)) for i, t in enumerate(made_up(10, 2000, 60))]
    rows = [(i, " ".join([*t.split(), *rng.sample([f"vile{n}" for n in range(24)], 2)]) if bad else t, bad) for i, t, bad in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 1500").select("doc_id", "toxic"))
    found = {r.doc_id for r in toxicity.score(docs, model).where("doc_id >= 1500 and score >= 0.5").collect()}
    toxic = {i for i, _, bad in rows if bad and i >= 1500}
    assert len(found & toxic) >= 0.9 * len(toxic) and len(found - toxic) <= 2


def test_classifiers(spark, empty):
    rng = random.Random(4)
    plain = made_up(6, 300, 30)
    marked = [f"{t} vile {t}" if rng.random() < 0.4 else t for t in plain]
    docs = spark.createDataFrame([*enumerate(marked), (900, None), (901, ""), (902, "12 34")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int("vile" in t), 2 - 2 * int("vile" in t)) for i, t in enumerate(marked)], "doc_id bigint, toxic int, rating int")
    model = toxicity.train(docs, labels.where("doc_id < 200"), l1=0.5)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == ("vile" in t) for i, t in enumerate(marked) if i >= 200]) > 0.95
    assert len(scores) == 303 and scores[900] == scores[901] < 0.5
    assert {r.score for r in toxicity.score(docs, toxicity.train(empty, labels)).collect()} == {0.0}

    rated = {r.doc_id: r for r in quality.rate(docs, quality.train(docs, labels.where("doc_id < 200"), epochs=10), 1).collect()}
    assert np.mean([(rated[i].tail_probability >= 0.5) == ("vile" not in t) for i, t in enumerate(marked) if i >= 200]) > 0.8
    assert quality.rate(docs, quality.train(empty, labels), 1).where("expected_grade is null").count() == 303

    tongues = spark.createDataFrame([(i, t, "x") for i, t in enumerate(plain)] + [(i + 300, t.translate(str.maketrans("abcdef", "uvwxyz")), "y") for i, t in enumerate(plain)], "doc_id bigint, text string, lang string")
    known = language.train(tongues.where("doc_id % 3 != 0"))
    told = language.predict(tongues, known).join(tongues, "doc_id")
    assert told.where("lang_pred = lang and doc_id % 3 = 0").count() > 190
    assert {r.lang_pred for r in language.predict(docs.where("doc_id >= 900"), known).collect()} == {"und"}
    assert {r.lang_pred for r in language.predict(docs, language.train(tongues.limit(0))).collect()} == {"und"}
