"""Assign rows to shards using a permutation-based lookup table (Maglev hashing).

Each shard has its own preference order over the slots of a prime-sized table, and shards claim
their first free slot in round-robin order. Slot counts differ by at most one, and adding or
removing a shard reassigns few slots among the other shards.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkside.llm.frames import join_lookup

TABLE_SLOTS = 65_537
MAX_TABLE_SLOTS = 2_000_003


def with_shard(
    df: DataFrame, key: Column, shards: Iterable[int], slots: int = TABLE_SLOTS
) -> DataFrame:
    """Add a `shard` column by hashing each row's `key` to a table slot, without a shuffle.

    Only the lookup table is broadcast; it has `slots` rows regardless of input size. Use a prime of
    at least 100 times the number of shards to keep them balanced within 1%.

    Equal keys map to the same shard, as do all null keys, so use a high-cardinality key.
    All rows and columns are preserved, except that an existing `shard` column is replaced.
    """
    shard_by_slot = F.split(
        F.lit(",".join(map(str, build_slot_table(shards, slots)))), ","
    ).cast("array<int>")
    one_row = df.sparkSession.range(1, numPartitions=1)
    lookup_table = one_row.select(F.posexplode(shard_by_slot).alias("slot", "shard"))
    slot = F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")
    return join_lookup(
        df, {"slot": slot}, F.broadcast(lookup_table), shard=F.col("shard")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard` to a new `path`. Large shards span several files."""
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def build_slot_table(shards: Iterable[int], slots: int = TABLE_SLOTS) -> list[int]:
    """Return the shard assigned to each slot. The order of `shards` does not affect the result."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_TABLE_SLOTS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(
            f"slots must be a prime of at most {MAX_TABLE_SLOTS}, not {slots}"
        )
    if not 1 <= len(shards) <= slots:
        raise ValueError(f"there must be from 1 to {slots} shards")

    shard_by_slot: dict[int, int] = {}
    preferences = {shard: _preferences(shard, slots) for shard in shards}
    for shard in islice(cycle(shards), slots):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def _preferences(shard: int, slots: int) -> Iterator[int]:
    """Return a shard's slot permutation. With a prime `slots`, any step visits each slot once."""
    digest = sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
