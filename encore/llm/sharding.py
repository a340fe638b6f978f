"""Sharding by a lookup table that the shards fill in turns.

Every shard has a preference order over the slots of a table of prime size: it starts at its own slot
and steps by its own stride, which visits all slots as the size is prime. The shards take turns, each
claiming its next free slot. They so end up with equally many slots, within one, and adding or removing
a shard leaves most slots with their owner. A row's key is hashed to a slot; the table is small by
construction (about `slots_per_shard` rows per shard) and is broadcast, so placement takes constant time
and no shuffle.

Cases: rows with equal keys share a shard. A row whose key is null is placed by a hash of all its
columns, so that such rows spread out. Texts play no part. An empty table gives an empty result. An
existing column with the name of the new one is replaced.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def prime_from(n: int) -> int:
    """The least prime that is at least `n`."""
    n = max(2, n)
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def slot_owners(shards: Sequence[str], size: int) -> list[int]:
    """For each slot of a table of prime `size`, the number of the shard that claimed it."""
    at = [zlib.crc32(f"start {name}".encode()) % size for name in shards]
    stride = [zlib.crc32(f"stride {name}".encode()) % (size - 1) + 1 for name in shards]
    owners = [-1] * size
    for claim in range(size):
        shard = claim % len(shards)
        while owners[at[shard]] >= 0:
            at[shard] = (at[shard] + stride[shard]) % size
        owners[at[shard]] = shard
    return owners


def lookup_table(spark: SparkSession, shards: Sequence[str], slots_per_shard: int = 100) -> DataFrame:
    """Columns `slot` and `shard` (its number in `shards`), one row per slot."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need names, each a different one")
    owners = slot_owners(shards, prime_from(slots_per_shard * len(shards)))
    listed = F.split(F.lit(",".join(map(str, owners))), ",")
    return spark.range(1).select(F.posexplode(listed).alias("slot", "shard")).select("slot", F.col("shard").cast("int"))


def assign(
    docs: DataFrame, shards: Sequence[str], key: str = "doc_id", name: str = "shard", slots_per_shard: int = 100
) -> DataFrame:
    """All rows of `docs` with the number of their shard in a last column."""
    table = lookup_table(docs.sparkSession, shards, slots_per_shard)
    size = prime_from(slots_per_shard * len(shards))
    kept = [c for c in docs.columns if c != name]
    place = F.when(F.col(key).isNull(), F.xxhash64(*docs.columns)).otherwise(F.xxhash64(key))
    packed = docs.select(F.struct(*kept).alias("_row"), F.pmod(place, F.lit(size)).cast("int").alias("slot"))
    return packed.join(F.broadcast(table), "slot").select("_row.*", F.col("shard").alias(name))
