"""Near-duplicate texts: an exact join of shingle sets by Jaccard similarity.

Two texts are linked if their sets of five-word shingles have a Jaccard similarity of at least the
threshold. Candidates come from a partition of the universe of shingles: sets of a similar size (a size
band) are cut into the same segments by a hash of each shingle. Two similar sets of sizes a and b differ
in at most (a + b)(1 - t)/(1 + t) shingles, so all but as many segments agree entirely, and each agreeing
segment gives both sets an equal signature.

* Allocation by cost: a band has more segments than may differ, and every set leaves out the surplus ones
  that would bring the most false candidates: empty segments, then those made up of frequent shingles
  alone. Both sets order signatures alike, so the cheapest one that they share is always kept by both.
* Every set keeps a few signatures more than it must. Two similar sets then share that many more, so a pair
  that shares fewer, as unrelated texts with a common passage do, is no candidate. How many signatures a
  pair must share stands in the lowest bits of the signature itself.
* Small sets may differ in one shingle only. They use a single segment with its one-deletion
  neighbourhood: the whole set, and the set without each of its shingles.

Every candidate pair is verified on the full sets. Within a group of texts that share a signature, all are
first compared with one of them, which joins most copies at once. In large groups that are still apart, all
are then compared with a random one for each signature, some times over. Only texts that remain apart are
compared with each other, in large groups only if short summaries of both sets allow that they are similar.
So no group of copies is expanded into all its pairs, and no link between components is missed. Sets are
held as 64-bit hashes; texts with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import text
from encore.llm.scratch import Scratch, broadcast_if_small, use_checkpoints
from encore.operators.components import linked_components

WIDTH = 5
# A shingle is frequent if at least this share of all texts hold it, counted over runs of this many
# neighbouring texts. So there are at most (mean set size / share) frequent shingles, however many texts.
FREQUENT_SHARE = 0.002
COMPARED_TEXTS = 2000
# Surplus segments as a share of those that may differ, and the least number of them.
SURPLUS, LEAST_SURPLUS = 0.4, 4
# Signatures that a set keeps beyond the least number, as a share of those that may differ.
EXTRA, MOST_EXTRA = 0.1, 200
# Up to this many keys (some 50 MB), the documents whose sets are needed are picked by a broadcast.
BROADCAST_KEYS = 1_000_000
# Groups of more nodes than this are joined by random comparisons first, in at most so many rounds, and only as
# long as a round settles this share of what is apart. What stays apart is compared in full either way.
LARGE_GROUP, ROUNDS, WORTHWHILE = 40, 2, 0.1
# So many signatures of a set in large groups are listed beside it; lists of up to so many sets (some 30 MB) are broadcast.
HEADS, BROADCAST_HEADS = 16, 100_000
# Words of 64 parities that tell how much two sets differ at least.
PARITIES = 16
# Each size band reaches from one power of this to the next.
BAND = 2.0


def shingle_sets(block: text.Block, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; shorter texts have their whole word sequence as one."""
    found = text.words(block)
    counts = np.diff(found.bounds)
    h = text.mix(found.hashes)
    span = max(0, len(h) - width + 1)
    joined = np.zeros(span, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + h[k : k + span]
    joined = text.mix(joined)
    sets = []
    for start, count in zip(found.bounds[:-1].tolist(), counts.tolist(), strict=True):
        if count >= width:
            sets.append(np.unique(joined[start : start + count - width + 1]))
        elif count:
            places = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
            sets.append(text.mix(text.mix(h[start : start + count] + places).sum(keepdims=True)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def set_node(shingles: np.ndarray) -> int:
    """One number for a whole set: equal sets have equal numbers."""
    spread = text.mix(shingles ^ np.uint64(0x2545F4914F6CDD1D))
    return int(text.mix(np.atleast_1d(spread.sum(dtype=np.uint64) + np.uint64(len(shingles)))).view(np.int64)[0])


def describe_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set size and node (null without words), and now and then what `common_shingles` finds."""
    held: list[np.ndarray] = []
    for block in text.blocks(batches):
        sets = shingle_sets(block)
        held += sets
        nodes = [set_node(s) if len(s) else None for s in sets]
        values, counts = common_shingles(held)
        held = [] if len(held) >= COMPARED_TEXTS else held
        pairs = pa.StructArray.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])
        at = np.append(np.zeros(len(sets), np.int32), len(pairs)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                block.rows.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes, pa.int64()),
                pa.ListArray.from_arrays(pa.array(at), pairs),
            ],
            ["key", "n_shingles", "node", "common"],
        )


def common_shingles(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that at least `FREQUENT_SHARE` of enough neighbouring texts hold, and how many texts do."""
    if len(sets) < COMPARED_TEXTS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    often = counts >= FREQUENT_SHARE * len(sets)
    return values[often], counts[often]


def may_differ(a: float, b: float, threshold: float) -> int:
    """Most shingles that only one of two sets of sizes `a` and `b` can hold if they are similar."""
    return int((a + b) * (1 - threshold) / (1 + threshold) + 1e-9)


def needing(count: int, keys: np.ndarray) -> np.ndarray:
    """Signatures of which a pair must share `count`."""
    return keys & ~np.uint64(255) | np.uint64(count)


def signatures(shingles: np.ndarray, frequent: np.ndarray, threshold: float) -> np.ndarray:
    """The signatures of one set, at least one of which any similar set has too."""
    n = len(shingles)
    band = int(np.log(n) / np.log(BAND) + 1e-9)
    out = []
    # A set meets larger ones in their band, if it can be similar to the smallest of them.
    for b in (band, band + 1):
        largest = np.ceil(BAND ** (b + 1)) - 1
        if b > band and n / threshold < np.ceil(BAND**b) - 1e-9:
            break
        tag = np.uint64((b + 1) * 0x9E3779B97F4A7C15 % 2**64)
        differ = may_differ(n, min(largest, n / threshold), threshold)
        most = may_differ(largest, largest, threshold)
        spread = text.mix(shingles ^ tag)
        if most <= 1:
            whole = spread.sum(dtype=np.uint64)
            out.append(needing(1, text.mix((np.append(whole - spread, whole) if most else np.atleast_1d(whole)) ^ tag)))
            continue
        segments = most + 1 + max(LEAST_SURPLUS, int(SURPLUS * most))
        at = (spread % np.uint64(segments)).astype(np.int64)
        order = np.argsort(at, kind="stable")
        begins = np.searchsorted(at[order], np.arange(segments))
        sums = np.append(np.uint64(0), np.cumsum(spread[order], dtype=np.uint64))
        sizes = np.diff(np.append(begins, n))
        keys = text.mix(sums[begins + sizes] - sums[begins] + np.arange(segments, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F) ^ tag)
        rare = np.bincount(at[~frequent], minlength=segments)
        # Costliest last: empty segments, then those without a rare shingle; ties by the signature itself.
        cost = np.where(sizes == 0, 2, np.where(rare == 0, 1, 0))
        extra = min(MOST_EXTRA, max(1, int(EXTRA * most)))
        out.append(needing(1 + extra, keys[np.lexsort((keys, cost))[: differ + 1 + extra]]))
    return np.concatenate(out)


def signature_rows(batches: Iterator[pa.RecordBatch], common, threshold: float) -> Iterator[pa.RecordBatch]:
    """A row (signature, node) for every signature of every text."""
    frequent = common.value
    for block in text.blocks(batches):
        sets = [s for s in shingle_sets(block) if len(s)]
        if not sets:
            continue
        together = np.concatenate(sets)
        known = np.split(np.isin(together, frequent), np.cumsum([len(s) for s in sets])[:-1])
        found = [signatures(s, k, threshold) for s, k in zip(sets, known, strict=True)]
        nodes = np.repeat(np.array([set_node(s) for s in sets], np.int64), [len(f) for f in found])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(nodes)], ["signature", "node"])


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of `PARITIES` x 64 parts of the universe holds an odd number of the set's shingles, as bits.

    Each shingle that only one of two sets holds changes one bit, so the sets differ in at least as many
    shingles as their bits do.
    """
    part = (text.mix(shingles ^ np.uint64(0x8CB92BA72F3D8DD7)) % np.uint64(64 * PARITIES)).astype(np.int64)
    return np.packbits(np.bincount(part, minlength=64 * PARITIES) % 2 == 1).view(np.int64)


def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's node with its whole set, the set's size and its parities."""
    for block in text.blocks(batches):
        sets = shingle_sets(block)
        nodes = pa.array([set_node(s) for s in sets], pa.int64())
        held = pa.array([s.tobytes() for s in sets], pa.binary())
        sizes = pa.array([len(s) for s in sets], pa.int64())
        odd = pa.array([parities(s) for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([nodes, held, sizes, odd], ["node", "held", "n", "odd"])


def similar(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """The pairs whose whole sets reach the threshold, compared in whole numbers of a hundredth."""
    percent = round(threshold * 100)
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("a_held"), batch.column("b_held"), strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * both >= percent * (len(a) + len(b) - both))
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", column: str = "text") -> DataFrame:
    """One row per row of `docs`: the key, `n_shingles`, and `component_id`, the least key linked to it.

    Links are transitive. Null texts and texts without words have an empty set, are linked with nothing
    and are their own component, as is a row whose text has no similar one. Repeated keys and texts are
    fine: rows with equal sets are linked. An empty table gives an empty result. Columns other than the
    key and the text are ignored.
    """
    spark = docs.sparkSession
    use_checkpoints(spark)
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("key"), F.col(column).alias("text"))
    with Scratch(spark) as scratch:
        described = scratch.save(texts.mapInArrow(describe_sets, f"key {kind}, n_shingles bigint, node bigint, common array<struct<shingle: bigint, n: bigint>>"), "described")
        counted = described.select(F.explode("common").alias("c")).groupBy("c.shingle").agg(F.sum("c.n").alias("n"))
        common = counted.where(F.col("n") >= FREQUENT_SHARE * described.count()).select("shingle").toPandas()
        common = spark.sparkContext.broadcast(np.sort(common["shingle"].to_numpy(np.int64).view(np.uint64)))

        signed = texts.select("text").mapInArrow(
            partial(signature_rows, common=common, threshold=threshold), "signature bigint, node bigint"
        )
        group = Window.partitionBy("signature")
        shared = signed.select("signature", "node", F.min("node").over(group).alias("hub"), F.max("node").over(group).alias("top"))
        shared = scratch.save(shared.where(F.col("hub") < F.col("top")).drop("top").distinct(), "shared_by_any")
        need = F.col("signature").bitwiseAND(255)
        able = shared.groupBy("node", need.alias("need")).count().where("count >= need").select("node").distinct()
        shared = scratch.save(shared.join(able, "node", "left_semi"), "shared")

        keys = described.groupBy("node").agg(F.min("key").alias("key"))
        wanted = scratch.save(keys.join(able, "node", "left_semi").select("key"), "wanted")
        sets = texts.join(broadcast_if_small(wanted, BROADCAST_KEYS), "key", "left_semi").select("text")
        sets = scratch.save(sets.mapInArrow(full_sets, "node bigint, held binary, n bigint, odd array<bigint>").dropDuplicates(["node"]), "sets")

        def candidates(pairs: DataFrame) -> DataFrame:
            return pairs.groupBy("src", "dst", need.alias("need")).count().where("count >= need").select("src", "dst").distinct()

        def verified(pairs: DataFrame, name: str) -> DataFrame:
            a = sets.select(F.col("node").alias("src"), F.col("held").alias("a_held"))
            b = sets.select(F.col("node").alias("dst"), F.col("held").alias("b_held"))
            pairs = pairs.join(a, "src").join(b, "dst").select("src", "dst", "a_held", "b_held")
            return scratch.save(pairs.mapInArrow(partial(similar, threshold=threshold), "src bigint, dst bigint"), name)

        to_hub = shared.where("node != hub").select(F.col("hub").alias("src"), F.col("node").alias("dst"), "signature")

        def joined(links: DataFrame, name: str) -> DataFrame:
            return scratch.save(linked_components(links).withColumnRenamed("id", "node"), name)

        def with_parts(links: DataFrame) -> DataFrame:
            """New links together with one for each node that earlier ones joined to its component."""
            return links.unionByName(parts.select(F.col("component").alias("src"), F.col("node").alias("dst")))

        def still_apart(groups: DataFrame, name: str) -> DataFrame:
            """Groups whose nodes are not all linked yet, with each node's component and the group's size."""
            known = groups.select("signature", "node").join(parts, "node", "left")
            known = known.withColumn("part", F.coalesce("component", "node"))
            mixed = known.groupBy("signature").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size"))
            return scratch.save(known.join(mixed.where("low < high").select("signature", "size"), "signature"), name)

        parts = joined(verified(candidates(to_hub), "hub_links"), "hub_parts")
        apart = still_apart(shared, "apart")
        for turn in range(ROUNDS):
            large = apart.where(F.col("size") > LARGE_GROUP)
            if large.isEmpty():
                break
            chance = F.xxhash64("node", "signature", F.lit(turn))
            hubs = large.groupBy("signature").agg(F.min_by(F.struct("node", "part"), chance).alias("hub"))
            pairs = large.join(hubs, "signature").where("part != hub.part")
            pairs = pairs.select(F.least("node", "hub.node").alias("src"), F.greatest("node", "hub.node").alias("dst")).distinct()
            parts = joined(with_parts(verified(pairs, f"random_links_{turn}")), f"random_parts_{turn}")
            before, apart = apart.count(), still_apart(apart, f"apart_{turn}")
            if apart.count() > (1 - WORTHWHILE) * before:
                break
        # Similar sets share `need` signatures, so they still meet if both leave out all but one of so many, the largest groups first.
        costliest = F.row_number().over(Window.partitionBy("node", need).orderBy(F.desc("size"), F.desc("signature")))
        apart = scratch.save(apart.withColumn("place", costliest).where(F.col("place") >= need), "apart_reduced")
        # In large groups a pair is compared once, where both list the same signature first, and only if the
        # parities of the two sets allow that they are similar.
        crowded = apart.where(F.col("size") > LARGE_GROUP).select("node").distinct()
        heads = F.slice(F.sort_array(F.collect_list("signature")), 1, HEADS).alias("heads")
        listed = apart.join(crowded, "node", "left_semi").groupBy("node").agg(heads).join(sets.drop("held"), "node")
        listed = broadcast_if_small(scratch.save(listed, "listed"), BROADCAST_HEADS)
        left, right = (
            apart.join(listed, "node", "left").select("signature", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "part", "n", "odd", "heads")))
            for side in ("src", "dst")
        )
        percent = round(threshold * 100)
        differ = sum((F.bit_count(F.col("src_odd")[i].bitwiseXOR(F.col("dst_odd")[i])) for i in range(PARITIES)), F.lit(0))
        allowed = differ * (100 + percent) <= (F.col("src_n") + F.col("dst_n")) * (100 - percent)
        first = F.coalesce(F.array_min(F.array_intersect("src_heads", "dst_heads")), "signature") == F.col("signature")
        rest = left.join(right, "signature").where("src_node < dst_node and src_part != dst_part")
        rest = rest.where(F.coalesce(allowed, F.lit(True)) & first).select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"))
        final = joined(with_parts(verified(rest.distinct(), "other_links")), "final_parts")
        nodes = keys.where("node is not null").join(final, "node", "left")
        nodes = nodes.withColumn("component", F.coalesce("component", "node"))
        least = nodes.groupBy("component").agg(F.min("key").alias("component_id"))
        nodes = nodes.join(least, "component").select("node", "component_id")
        found = described.join(nodes, "node", "left")
        return found.select(
            F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
        ).checkpoint()
