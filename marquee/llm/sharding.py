"""Stable placement of rows on weighted shards.

A lookup table with a prime number of slots is filled by the shards in turn:
each claims the next free slot of its own permutation of the table. A row's key is
hashed to a slot, and the slot names the shard. Shards get equal numbers of slots
(to within one), and adding or removing a shard moves few rows besides its own.

The table has a fixed size, whatever the data, so it is broadcast and placement is
one hash lookup inside the scan.

Rows with a null key are placed like any other, by the hash of null. Equal keys share
a shard. A column named ``slot`` or ``shard`` in the input is replaced.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_table(shards: list[str], size: int) -> list[int]:
    """For each slot the index of its shard. ``size`` must be a prime above the number of shards."""
    if size <= len(shards) or any(size % d == 0 for d in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime larger than the number of shards")
    at = [zlib.crc32(f"{s}/offset".encode()) % size for s in shards]
    step = [zlib.crc32(f"{s}/skip".encode()) % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(df: DataFrame, key: str, shards: list[str], size: int = 65_537) -> DataFrame:
    """Add ``slot`` and ``shard`` (the shard's name) to every row."""
    spark = df.sparkSession
    slots = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(lookup_table(shards, size))], "slot int, shard string")
    placed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(slots), "slot")


def write_shards(df: DataFrame, path: str, key: str, shards: list[str], size: int = 65_537) -> None:
    """Write ``df`` as Parquet with one folder per shard.

    Rows are range-partitioned by shard and slot: every task writes one or two
    shards, large shards are split over several files of even size, and the number of
    files doesn't multiply with the number of input splits.
    """
    placed = assign_shards(df, key, shards, size)
    placed.repartitionByRange("shard", "slot").write.partitionBy("shard").parquet(path)
