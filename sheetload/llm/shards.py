"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of
prime size. The shards take turns, each claiming the free slot it likes
best, until the table is full. Shares stay even, and adding or removing a
shard moves few rows beyond its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Number of slots; a prime far above the number of shards. It bounds the broadcast table.
SLOTS = 65_537


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that holds each slot.

    ``slots`` must be prime and at least the number of shards; names must
    differ.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need at least one name and no name twice")
    if slots < len(shards) or slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be a prime number, not below the number of shards")
    seeds = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(s[:8], "big") % slots for s in seeds]
    skip = [int.from_bytes(s[8:16], "big") % (slots - 1) + 1 for s in seeds]
    table, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % slots
            table[place[shard]] = shard
            left -= 1
    return table


def with_shard(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with the columns ``slot`` and ``shard`` after all others.

    A row's slot is the hash of its ``keys``; the table of ``slots`` rows is
    broadcast, so no row moves. Give keys that tell rows apart: rows with
    equal keys share a shard. Null keys hash like any value. Columns that
    are already called ``slot`` or ``shard`` are replaced.
    """
    spark = rows.sparkSession
    held = ",".join(map(str, slot_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    table = spark.range(1).select(F.posexplode(F.split(F.lit(held), ",")).alias("slot", "_shard")).select(
        "slot", F.get(names, F.col("_shard").cast("int")).alias("shard"))
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")
    return rows.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot").select(
        *(c for c in rows.columns if c not in ("slot", "shard")), "slot", "shard")


def write_shards(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], path: str, slots: int = SLOTS) -> None:
    """Write ``rows`` as Parquet with one folder per shard under ``path``.

    Rows are dealt to tasks by shard. Adaptive execution splits large shards
    over several tasks and lets small ones share a task, so the number of
    files follows the data. An empty table gives an empty folder.
    """
    with_shard(rows, keys, shards, slots).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
