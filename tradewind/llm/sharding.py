"""Placement of documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size; the shards take turns claiming their next free slot.  The table is then
filled evenly, and adding or removing a shard moves few slots besides those it
gains or loses.  A document's slot is a hash of its id, so placing it is one
lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

#: Slots of the table; a prime, well over a hundred times the shards of a usual job.
TABLE_SIZE = 65_537
SHARDS = 64


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot.

    ``size`` must be a prime, so that every step length visits all slots, and
    at least the number of shards.  Names must differ.
    """
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shards must have distinct names, at least one and at most one per slot")
    if size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError(f"the table size must be a prime, not {size}")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    wanted = [int.from_bytes(d[:8]) % size for d in digests]
    steps = [int.from_bytes(d[8:16]) % (size - 1) + 1 for d in digests]
    owner = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while owner[wanted[shard]] >= 0:
            wanted[shard] = (wanted[shard] + steps[shard]) % size
        owner[wanted[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows of ``slot`` and ``shard``, one for each of ``size`` slots."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "shard")).withColumn("shard", F.col("shard").cast("int"))


def assign_shards(docs: DataFrame, shards: int | Sequence[str] = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """Add the column ``shard``: the index of the shard that holds the document.

    ``shards`` is a list of names, or a number of shards named by their index.
    The shard depends on ``doc_id`` alone: repeated ids stay together, and rows
    without an id share one slot.  All rows and columns are kept; a column named
    ``shard`` is replaced.  The broadcast side has exactly ``size`` rows.
    """
    names = [str(n) for n in range(shards)] if isinstance(shards, int) else shards
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(size)).cast("int")
    placed = docs.drop("shard").select(F.struct("*").alias("document"), slot.alias("slot"))
    return placed.join(F.broadcast(lookup_table(docs.sparkSession, names, size)), "slot").select("document.*", "shard")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root`` with the shard of every document."""
    return assign_shards(spark.read.parquet(f"{root}/documents.parquet"))
