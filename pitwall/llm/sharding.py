"""Shard assignment by consistent hashing with a Maglev lookup table (Eisenbud et al., NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized table, and shards claim their first free
slot in round-robin order. Slot counts therefore differ by at most one, and adding or removing a shard reassigns
few other rows. The table depends only on the shards, never on the data. Assigning a row takes a hash and a lookup
in the broadcast table, with no shuffle and no Python on the executors.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Limits the size of the broadcast lookup table.
MAX_SLOTS = 2**20


class ShardTable:
    """Slot-to-shard lookup table. Keep `num_slots` fixed when shards change, and at about 100 per shard or more."""

    def __init__(self, shards: Iterable[int], num_slots: int = 65_537) -> None:
        shards = sorted(set(shards))
        if not 2 <= num_slots <= MAX_SLOTS or any(
            num_slots % factor == 0 for factor in range(2, math.isqrt(num_slots) + 1)
        ):
            raise ValueError(
                f"slots must be a prime of at most {MAX_SLOTS}, not {num_slots}"
            )
        if not 1 <= len(shards) <= num_slots:
            raise ValueError(
                f"There must be between 1 and {num_slots} shards, not {len(shards)}"
            )
        preferences = {shard: _slot_preferences(shard, num_slots) for shard in shards}
        slot_to_shard: dict[int, int] = {}
        for shard in islice(cycle(shards), num_slots):
            slot_to_shard[
                next(slot for slot in preferences[shard] if slot not in slot_to_shard)
            ] = shard
        self.owners = [slot_to_shard[slot] for slot in range(num_slots)]

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with one (slot, shard) row per slot."""
        owners = F.split(F.lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        return spark.range(1, numPartitions=1).select(
            F.posexplode(owners).alias("slot", "shard")
        )


def assign_shards(docs: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add `slot` and `shard` columns to `docs`, replacing any existing columns with those names.

    Assignment depends only on the `key` column, so texts may be null, empty or of any length. Rows with equal keys
    share a shard, as do all rows with a null key. Empty input returns no rows.
    """
    slot = F.pmod(F.xxhash64(docs[key].cast("string")), F.lit(len(table.owners))).cast(
        "int"
    )
    with_slot = docs.withColumn("slot", slot).drop("shard")
    lookup = table.rows(docs.sparkSession)
    return with_slot.join(
        F.broadcast(lookup), with_slot["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(
    docs: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> None:
    """Write `docs` as Parquet to a new `path`, partitioned by shard. Large shards are split across tasks."""
    assign_shards(docs, table, key).drop("slot").hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def _slot_preferences(shard: int, num_slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. The table size is prime, so any stride visits each slot exactly once."""
    seed = int.from_bytes(hashlib.sha256(str(shard).encode()).digest())
    offset = seed % num_slots
    stride = seed // num_slots % (num_slots - 1) + 1
    return ((offset + i * stride) % num_slots for i in range(num_slots))
