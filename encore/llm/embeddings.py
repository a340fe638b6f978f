"""Near duplicates among embeddings, by randomised-rotation binary codes.

Every vector is brought to length 1 and turned by random rotations; the signs of its coordinates are its
code. With the code comes one stored factor, the inner product of the turned vector with its own code:
dividing a code's inner product with another vector by it gives an unbiased estimate of the two vectors'
cosine, with an error bound that follows from the factor. Pairs whose bound stays below the threshold are
settled by the estimate; the others are computed exactly, in double precision.

Which pairs are looked at at all is decided by the codes too: the leading bits of several independent
rotations put each vector into one bucket per rotation, and vectors are compared if they share a bucket. The
number of rotations follows from the number of bits, so that a pair right at the threshold is missed with
a chance of at most `miss`, and closer pairs far more rarely; there is no limit to a vector's partners.
Large buckets are cut into chunks, and each pair of chunks is a task's work of its own.

Equal vectors are one node that counts as often as it occurs, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch, use_checkpoints
from encore.operators.components import linked_components

# Vectors that a bucket holds on average, and that a chunk of a larger bucket holds.
BUCKET_ROWS = 500
CHUNK_ROWS = 500
# The estimate's error bound in standard deviations.
DEVIATIONS = 5.0


def rotations(size: int, count: int, seed: int) -> np.ndarray:
    """`count` random orthogonal matrices."""
    made = np.random.default_rng(seed).standard_normal((count, size, size))
    q, r = np.linalg.qr(made)
    return q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None, :]


def plan_buckets(rows: int, threshold: float, miss: float) -> tuple[int, int]:
    """Bits per bucket and number of rotations for so many vectors."""
    bits = max(3, round(log2(max(1, rows / BUCKET_ROWS))))
    together = (1 - acos(threshold) / pi) ** bits
    return bits, ceil(log(miss) / log(1 - together))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.9, *, miss: float = 0.002, seed: int = 7, key: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """One row per row of `vectors`: the key, `n_links`, `component_id` and `kept`.

    `n_links` counts the other vectors with a cosine of at least `threshold`, `component_id` is the least
    key that can be reached over links, and `kept` marks the row with that key.

    Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing. Vectors of
    different lengths link only with their like. Keys should be unique. An empty table gives an empty
    result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    use_checkpoints(spark)
    numbers = F.col(column).cast("array<double>")
    sound = F.size(numbers) > 0
    sound &= F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound &= F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("key"), F.when(F.coalesce(sound, F.lit(False)), numbers).alias("v"))
    with Scratch(spark) as scratch:
        nodes = rows.where("v is not null").groupBy("v").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
        nodes = scratch.save(nodes, "nodes")
        found = None
        for row in nodes.groupBy(F.size("v").alias("size")).count().collect():  # one row per vector length
            part = _compare(nodes.where(F.size("v") == row["size"]), row["size"], row["count"], threshold, miss, seed, scratch)
            found = part if found is None else found.unionByName(part)
        if found is None:
            return rows.select(
                F.col("key").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component_id"), F.lit(True).alias("kept")
            )
        counts = found.groupBy("node").agg(F.sum("links").alias("links"))
        edges = found.select(F.col("node").alias("src"), F.col("least").alias("dst"))
        parts = linked_components(edges).withColumnRenamed("id", "node")
        nodes = nodes.join(counts, "node", "left").join(parts, "node", "left")
        result = rows.join(nodes, "v", "left").select(
            F.col("key").alias(key),
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("bigint").alias("n_links"),
            F.coalesce("component", "node", "key").alias("component_id"),
        )
        return result.withColumn("kept", F.col(key) == F.col("component_id")).checkpoint()


def _compare(nodes: DataFrame, size: int, rows: int, threshold: float, miss: float, seed: int, scratch: Scratch) -> DataFrame:
    """For vectors of one length: links found per node (several rows each), and the least node linked with it."""
    bits, turns = plan_buckets(rows, threshold, miss)
    bits = min(bits, size, 15)
    key_type = nodes.schema["node"].dataType.simpleString()
    shared = nodes.sparkSession.sparkContext.broadcast(rotations(size, turns, seed))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = 1 << np.arange(bits)
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _matrix(batch.column("v"))
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
            codes = np.stack([(unit @ r[:, :bits] > 0) @ places for r in shared.value], axis=1).astype(np.int16)
            as_lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(kind)
                        for x, kind in ((unit, pa.list_(pa.float64())), (codes, pa.list_(pa.int16())))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), *as_lists], ["node", "copies", "unit", "codes"])

    coded = nodes.select("node", "copies", "v").mapInArrow(
        encode, f"node {key_type}, copies bigint, unit array<double>, codes array<smallint>"
    )
    coded = scratch.save(coded, f"coded-{size}")
    placed = coded.select("*", F.posexplode("codes").alias("turn", "bucket"))
    # A bucket of more than one chunk's size sends each row to every pair of chunks that its own belongs to.
    sizes = placed.groupBy("turn", "bucket").count().select("turn", "bucket", F.ceil(F.col("count") / CHUNK_ROWS).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("node", "turn"), F.col("chunks")).cast("int")
    tasks = (
        placed.join(sizes, ["turn", "bucket"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("turn", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "copies", "unit", "codes")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)).combine_chunks()
        turn, i, j = (table.column(c)[0].as_py() for c in ("turn", "i", "j"))
        node, copies, own = (table.column(c).combine_chunks() for c in ("node", "copies", "own"))
        copies, own = np.asarray(copies), np.asarray(own)
        unit, codes = (_matrix(table.column(c).combine_chunks()) for c in ("unit", "codes"))
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        if not len(left) or not len(right):
            return
        turned = unit @ shared.value[turn]
        signs = np.where(turned > 0, 1.0, -1.0)
        root = np.sqrt(size)
        factor = (signs * turned).sum(axis=1) / root
        error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / np.sqrt(max(1, size - 1))
        estimate = signs[left] @ turned[right].T / root / factor[left, None]
        a, b = np.nonzero(estimate + error[left, None] >= threshold)
        a, b = left[a], right[b]
        if i == j:
            a, b = a[a < b], b[a < b]
        # A pair counts in the first turn that puts both into one bucket.
        earlier = (codes[a, :turn] == codes[b, :turn]).any(axis=1)
        a, b = a[~earlier], b[~earlier]
        near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
        a, b = a[near], b[near]
        if not len(a):
            return
        n = len(node)
        links = np.bincount(a, copies[b], minlength=n) + np.bincount(b, copies[a], minlength=n)
        # Rows in order of their keys, so the least label is the least key; labels spread over links until they settle.
        order = np.asarray(pa.compute.sort_indices(node))
        label = np.empty(n, np.int64)
        label[order] = np.arange(n)
        while True:
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
            label = np.minimum(label, label[order[label]])
            if (label == before).all():
                break
        met = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [node.take(pa.array(met)), pa.array(links[met].astype(np.int64)), node.take(pa.array(order[label[met]]))], ["node", "links", "least"]
        )

    found = tasks.groupBy("turn", "bucket", "i", "j").applyInArrow(link, f"node {key_type}, links bigint, least {key_type}")
    return scratch.save(found, f"links-{size}")
