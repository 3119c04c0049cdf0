"""Consistent placement of rows on shards through a permutation-filled table.

Every shard has its own order of preference over the slots of a prime-sized
table, and the shards take turns claiming the best slot still free. Each shard
ends up with an equal share of the slots (give or take one), and removing a
shard moves hardly any row between the others. The table depends on the shard
names alone, so any run, on any cluster, places a row in the same shard.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.llm.columns import constant_array

SLOTS = 65_537
MAX_SLOTS = 1_000_003


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n**0.5) + 1))


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its position in ``shards``) that owns each slot."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if not _is_prime(slots) or not len(shards) <= slots <= MAX_SLOTS:
        raise ValueError(f"slots must be a prime from the number of shards to {MAX_SLOTS}")
    places, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8], "big") % slots)
        steps.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1 if slots > 2 else 1)
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[places[shard]] >= 0:
            places[shard] = (places[shard] + steps[shard]) % slots
        owner[places[shard]] = shard
    return owner


def place_rows(
    df: DataFrame, key: str, shards: list[str], fallback: str | None = None, slots: int = SLOTS
) -> DataFrame:
    """(key, slot, shard) for every row of ``df``.

    The slot is a hash of ``key``; a null key is placed by the hash of column
    ``fallback`` instead, so that rows without a key still spread. Equal keys
    always share a shard. The lookup table has ``slots`` rows (a million at
    most), whatever the number of rows placed, and is broadcast. Other columns
    of ``df`` are ignored; an empty table gives an empty result.
    """
    spark = df.sparkSession
    owners = F.posexplode(constant_array(fill_slots(shards, slots), "int")).alias("slot", "owner")
    names = F.from_json(F.lit(json.dumps(shards)), "array<string>")
    table = spark.range(1).select(owners).select("slot", F.get(names, F.col("owner")).alias("shard"))
    hashed = F.xxhash64(df[key])
    if fallback is not None:
        hashed = F.when(df[key].isNull(), F.xxhash64(df[fallback])).otherwise(hashed)
    placed = df.select(df[key].alias(key), F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(key, "slot", "shard")

