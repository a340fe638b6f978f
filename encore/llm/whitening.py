"""Whitening of embeddings: their principal components, scaled so that each has a deviation of 1.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows X. Each step multiplies X by a
vector (Xv, one number per row) and the result by X's transpose (Xᵀu, one number per dimension); both happen in one
pass over the rows, which stay where they are. The short vectors v are reorthogonalised against all earlier ones.
So are the long vectors u: each is X times a short vector, which is kept in place of it, and the inner products that
this takes are known from the earlier passes. The singular vectors of the small bidiagonal matrix give the
components, and its singular values their deviations.

Rows enter as whole numbers, so sums and deviations are exact and do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch, use_checkpoints

# Entries are rounded down to this part of 1.
STEPS = 64
# Larger entries would not fit into exact sums.
LARGEST = 2.0**30
# Vectors in a block of rows that is multiplied at once.
BLOCK_ROWS = 8192
# A component counts as found when its error is below this share of the largest deviation.
PRECISION = 1e-14


def as_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Vectors as whole numbers without the shift, many of them in one binary value."""
    for batch in batches:
        for low in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(low, BLOCK_ROWS)
            x = np.floor(np.asarray(part.column("v").flatten()).reshape(-1, size) * STEPS)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary())], ["block"])


def sums_of(blocks: DataFrame, size: int, product: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """`product` of every block of rows, added up place by place; a pass over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column("block"):
                found = product(np.frombuffer(block.as_buffer()).reshape(-1, size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "value"])

    sums = blocks.mapInArrow(partial, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    rows = sums.collect()  # one row per place, whatever the number of vectors
    out = np.zeros(max((r["place"] for r in rows), default=-1) + 1, np.int64 if kind == "bigint" else np.float64)
    for row in rows:
        out[row["place"]] = row["value"]
    return out


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, wanted: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (as rows) and singular values of a matrix known by its products.

    `multiply(p)` returns the squared length of u = Xp, and Xᵀu.
    """
    v = np.random.default_rng(seed).standard_normal(size)
    v /= np.linalg.norm(v)
    vs, ps, ws, alphas, betas = [v], [], [], [], []
    while True:
        # u = Xv minus its parts along the earlier u, written as X times p.
        p = vs[-1].copy()
        for _ in range(2):
            for earlier, w in zip(ps, ws, strict=True):
                p -= earlier * (w @ p)
        square, w = multiply(p)
        alpha = np.sqrt(square)
        scale = max([alpha, *alphas])
        if alpha <= PRECISION * scale or not scale:
            break
        ps.append(p / alpha)
        ws.append(w / alpha)
        alphas.append(alpha)
        rest = ws[-1] - alpha * vs[-1]
        for _ in range(2):
            for earlier in vs:
                rest -= earlier * (earlier @ rest)
        beta = np.linalg.norm(rest)
        small = np.diag(alphas) + np.diag(betas, 1)
        left, deviations, right = np.linalg.svd(small)
        errors = beta * np.abs(left[-1, :wanted])
        if len(vs) == size or beta <= PRECISION * scale or (len(vs) >= wanted and (errors <= PRECISION * scale).all()):
            break
        betas.append(beta)
        vs.append(rest / beta)
    if not alphas:
        return np.zeros((0, size)), np.zeros(0)
    return (right @ np.array(vs[: len(alphas)]))[:wanted], deviations[:wanted]


def whiten(
    vectors: DataFrame, components: int = 32, *, seed: int = 7, key: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """One row per vector and component: the key, `component` from 1 on, and `whitened`.

    Also in every row: `n`, the number of vectors; `deviation`, the sum over dimensions of (n * x - sum of x) squared for
    x = floor(64 * entry), null where that exceeds a bigint; `explained`, the component's share of the whole variance; and `identity_error`,
    the largest difference between the covariance of all `whitened` numbers and the identity matrix.

    Vectors that are null, empty or hold null, non-finite or enormous (over 2**30) entries are left out, as are vectors
    whose length is not the most frequent one (the smaller, if two are). Components without variance are left out,
    so equal vectors alone give an empty result, as does an empty table. Repeated rows each count. Other columns are ignored.
    """
    spark = vectors.sparkSession
    use_checkpoints(spark)
    numbers = F.col(column).cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST)) & (F.size(numbers) > 0)
    rows = vectors.select(F.col(key).alias("key"), numbers.alias("v")).where(sound)
    result_type = f"key {vectors.schema[key].dataType.simpleString()}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], result_type).withColumnRenamed("key", key)
    size, n = lengths["size"], lengths["count"]
    rows = rows.where(F.size("v") == size)
    with Scratch(spark) as scratch:
        blocks = scratch.save(rows.select("v").mapInArrow(lambda batches: as_blocks(batches, size), "block binary"), "blocks")
        sums = sums_of(blocks, size, lambda x: x.astype(np.int64).sum(axis=0), "bigint")
        mean = sums / n
        trace = sums_of(blocks, size, lambda x: np.square(x - mean).sum(axis=0)).sum() / n

        def multiply(p: np.ndarray) -> tuple[float, np.ndarray]:
            def product(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                u = centred @ p
                return np.append(u @ u, u @ centred)

            found = sums_of(blocks, size, product)
            return found[0], found[1:]

        found, deviations = bidiagonalise(multiply, size, components, seed)
        spreads = deviations / np.sqrt(n)
        scaled = (found / spreads[:, None]).T
        count = len(spreads)

        def covariance(x: np.ndarray) -> np.ndarray:
            z = (x - mean) @ scaled
            return (z.T @ z).ravel()

        error = float(np.abs(sums_of(blocks, size, covariance).reshape(count, count) / n - np.eye(count)).max()) if count else 0.0
    explained = spreads**2 / trace if count else spreads

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows if count else 0, BLOCK_ROWS):
                part = batch.slice(low, BLOCK_ROWS)
                x = np.floor(np.asarray(part.column("v").flatten()).reshape(-1, size) * STEPS)
                rows = len(x)
                fits = np.square(n * (x - mean)).sum(axis=1) < 2.0**62
                difference = n * np.where(fits[:, None], x, 0).astype(np.int64) - sums
                deviation = pa.array(np.square(difference).sum(axis=1), mask=~fits)
                each = pa.array(np.repeat(np.arange(rows), count))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(each),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                        pa.array(np.full(rows * count, n)),
                        deviation.take(each),
                        pa.array(((x - mean) @ scaled).ravel()),
                        pa.array(np.tile(explained, rows)),
                        pa.array(np.full(rows * count, error)),
                    ],
                    ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(project, result_type).withColumnRenamed("key", key)
