"""Shards of nearly equal size from a contiguous partition of ordered groups.

Groups that must stay whole (here: equal texts) are ordered by a hash and cut
into runs, one per shard, so that the largest run is as small as possible. The
smallest feasible capacity is found by binary search: a capacity is feasible if
greedy filling needs no more shards than there are.

The search runs on sums over ranges of the hash, a bounded table at any size of
the input. Only where a cut can fall are ranges split further, until each is one
group, so the result is exactly that of searching over all groups.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.running import with_total_before
from postpulse.session import Workspace
from postpulse.sources.tables import read_table

FIRST_BITS, MORE_BITS = 14, 6
ROW_BYTES = 8


class Range(NamedTuple):
    """Groups whose hashes start with the same ``bits`` bits."""

    first: int
    bits: int
    size: int
    groups: int


def greedy_starts(totals: list[int], capacity: int, shards: int) -> list[int] | None:
    """Where each shard starts if all are filled up to ``capacity`` in turn; None if that takes too many.

    ``totals`` are running totals of the sizes, with 0 first.
    """
    starts, at = [], 0
    while at < len(totals) - 1:
        end = bisect_right(totals, totals[at] + capacity) - 1
        if end == at or len(starts) == shards:
            return None
        starts.append(at)
        at = end
    return starts


def smallest_capacity(totals: list[int], low: int, shards: int) -> int:
    """The smallest feasible capacity from ``low`` up."""
    high = max(low, totals[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if greedy_starts(totals, middle, shards) is not None else (middle + 1, high)
    return low


def ranges_with_cuts(totals: list[int], low: int, high: int, shards: int) -> set[int]:
    """The ranges in which a cut can fall for some capacity between ``low`` and ``high``."""
    found, least = set(), 0
    for cut in range(1, shards + 1):
        # Filling with whole ranges never gets further than filling with single groups.
        least = max(least, bisect_right(totals, totals[least] + low) - 1)
        most = bisect_right(totals, cut * high) - 1
        found.update(range(least, min(most, len(totals) - 2) + 1))
    return found


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The hashes at which the second and later shards start; ``groups`` has ``key`` (64 bits) and ``size``."""

    def ranges(rows: DataFrame, bits: int) -> list[Range]:
        prefix = F.shiftright("key", 64 - bits)
        sums = rows.groupBy(prefix.alias("prefix")).agg(F.min("key").alias("first"), F.sum("size").alias("size"), F.count("*").alias("groups"))
        return [Range(r["first"], bits, int(r["size"]), r["groups"]) for r in sums.collect()]

    largest = groups.agg(F.max("size")).first()[0] or 0
    known = sorted(ranges(groups, FIRST_BITS))
    while True:
        totals = [0, *accumulate(r.size for r in known)]
        low = max(largest, math.ceil(totals[-1] / shards), 1)
        capacity = smallest_capacity(totals, low, shards)
        coarse = [i for i in ranges_with_cuts(totals, low, capacity, shards) if known[i].groups > 1]
        if not coarse:
            return [known[i].first for i in greedy_starts(totals, capacity, shards)[1:]]
        split: dict[int, list[int]] = {}
        for i in coarse:
            split.setdefault(known[i].bits, []).append(known[i].first >> (64 - known[i].bits))
        gone = set(coarse)
        known = [r for i, r in enumerate(known) if i not in gone]
        for bits, prefixes in split.items():
            inside = groups.where(F.shiftright("key", 64 - bits).isin(prefixes))
            known += ranges(inside, min(64, bits + MORE_BITS))
        known.sort()


def assign_shards(groups: DataFrame, shards: int) -> Column:
    """The shard of a row by its ``key``, from 0.

    A group larger than an even share of what is left gets a shard of its own,
    so that it does not set the capacity of all others.
    """
    top = groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect() if shards > 1 else []
    left, alone = groups.agg(F.sum("size")).first()[0] or 0, []
    for row in top:
        if row["size"] * (shards - len(alone)) <= left:
            break
        alone.append(row["key"])
        left -= row["size"]
    rest = groups.where(~F.col("key").isin(alone)) if alone else groups
    shard = F.lit(len(alone))
    for start in minimax_cuts(rest, shards - len(alone)):
        shard = shard + (F.col("key") >= start).cast("int")
    for number, key in enumerate(alone):
        shard = F.when(F.col("key") == key, F.lit(number)).otherwise(shard)
    return shard.cast("int")


def shard_rows(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, to rows with a group ``key`` and a ``size``.

    Slots have no gaps and follow the order in which the rows are stored. An
    empty table gives an empty result.
    """
    space = Workspace(rows.sparkSession, "shards")
    held = space.store(rows.withColumn("_place", F.monotonically_increasing_id()))
    groups = space.store(held.groupBy("key").agg(F.sum("size").alias("size")))
    placed = held.withColumn("shard", assign_shards(groups, shards)).withColumn("_split", F.shiftright("_place", 33))
    space.drop(groups)
    return with_total_before(placed, ["shard"], "_split", ["_place"], F.lit(1), "slot").drop("_place", "_split")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Every document's shard, with equal texts together and shard sizes nearly equal.

    A document counts its UTF-8 bytes (a null text has none) and eight more.
    """
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    checksum = F.crc32(F.col("text").cast("binary"))
    rows = docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"), F.xxhash64("text").alias("key"))
    return shard_rows(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
