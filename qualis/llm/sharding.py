"""Placing rows on shards through a permutation-filled lookup table.

Each shard ranks all slots of a prime-sized table by its own permutation.  The
shards take turns, each claiming the free slot it ranks highest, until the
table is full.  Shards so hold nearly equal numbers of slots, and adding or
removing one moves few slots of the others.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537
MAX_SLOTS = 1_048_583


def _number(name: str, salt: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{salt}:{name}".encode(), digest_size=8).digest(), "big")


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the owning shard for each slot; ``slots`` must be a prime.

    The order of ``shards`` does not matter: shards take turns by name.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and distinct")
    if not len(shards) <= slots <= MAX_SLOTS or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be a prime from the number of shards to {MAX_SLOTS}")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at = {i: _number(shards[i], "offset") % slots for i in turns}
    skip = {i: _number(shards[i], "skip") % (slots - 1) + 1 for i in turns}
    owner, free = [-1] * slots, slots
    while True:
        for i in turns:
            slot = at[i]
            while owner[slot] >= 0:
                slot = (slot + skip[i]) % slots
            owner[slot], at[i], free = i, (slot + skip[i]) % slots, free - 1
            if not free:
                return np.array(owner)


def place(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the hash of ``key``.

    The lookup table has ``slots`` narrow rows whatever the input, so it is
    broadcast and each row is placed by one probe without a shuffle.  Equal
    keys share a shard; null keys share one too.  Columns named ``slot`` or
    ``shard`` are replaced.  An empty table stays empty.
    """
    owner = lookup_table(shards, slots)
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(owner.tolist())], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    kept = [c for c in rows.columns if c not in ("slot", "shard")]
    return rows.withColumn("slot", slot).drop("shard").join(F.broadcast(table), "slot", "left").select(*kept, "slot", "shard")
