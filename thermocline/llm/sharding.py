"""Shards of nearly equal size by best-fit-decreasing bin packing of indivisible groups.

Rows that belong together (equal texts, say) are one group. Packing itself needs
every size in one place, so its input is bounded: groups above a small share of
a shard are packed as they are, the many smaller ones are first gathered by
hash into parcels. The number of units depends on the number of shards alone.
Only a group larger than a whole shard is divided, by row.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocline.llm.running import with_running_total
from thermocline.sources.session import materialize

#: Parcels of small groups for each shard; groups above a shard's share over this are packed alone.
UNITS_PER_SHARD = 200
#: A group may exceed the mean shard by this share before it is divided.
GROUP_SLACK = 0.1


class BinTree:
    """Open bins ordered by remaining room, in a balanced search tree (a treap)."""

    def __init__(self, seed: int = 0):
        self._root = None
        self._priority = random.Random(seed).random

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return [node[0], node[1], node[2], low], high
        low, high = self._split(node[2], key)
        return low, [node[0], node[1], high, node[3]]

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return [low[0], low[1], low[2], self._merge(low[3], high)]
        return [high[0], high[1], self._merge(low, high[2]), high[3]]

    def add(self, room: int, number: int) -> None:
        low, high = self._split(self._root, (room, number))
        self._root = self._merge(self._merge(low, [(room, number), self._priority(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the bin with the least room that still holds ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self._root = self._merge(low, rest)
        return node[0]


def pack(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size: largest first, each into the tightest bin with room, else a new one."""
    bins, tree, count = [0] * len(sizes), BinTree(), 0
    for at in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[at])
        if found is None:
            found, count = (max(capacity, sizes[at]), count), count + 1
        bins[at] = found[1]
        tree.add(found[0] - sizes[at], found[1])
    return bins


def pack_into(sizes: list[int], shards: int, tries: int = 12) -> list[int]:
    """Pack into at most ``shards`` bins, with the least capacity that a bisection finds."""
    if not sizes:
        return []
    low = max(max(sizes), math.ceil(sum(sizes) / shards))
    high = low + max(sizes)
    best = pack(sizes, low)
    if max(best) < shards:
        return best
    best = pack(sizes, high)
    for _ in range(tries):
        middle = (low + high) // 2
        bins = pack(sizes, middle)
        if max(bins) < shards:
            best, high = bins, middle
        else:
            low = middle
    return best


def shard_by_size(
    rows: DataFrame,
    shards: int,
    id_column: str,
    size_column: str,
    group_column: str,
    units_per_shard: int = UNITS_PER_SHARD,
    group_slack: float = GROUP_SLACK,
) -> DataFrame:
    """The rows plus ``shard`` (0 to shards - 1) and ``slot``, gapless from 0 in each shard.

    Rows with equal ``group_column`` (null is a group too) share a shard, unless
    their group exceeds a mean shard by more than ``group_slack``; then it is
    divided. A null size counts as 0. Input columns named ``shard`` or ``slot``
    are replaced. Repeated rows are placed one by one. Reruns agree.
    """
    size = F.coalesce(F.col(size_column), F.lit(0)).cast("long")
    hashed = rows.drop("shard", "slot").withColumn("_size", size).withColumn("_group", F.xxhash64(group_column))
    groups = materialize(hashed.groupBy("_group").agg(F.sum("_size").alias("group_size")))
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    share = max(1.0, total / shards)

    parcels = shards * units_per_shard
    # Fewer than `parcels` groups can be this large, so the broadcast is bounded.
    large = groups.where(F.col("group_size") > share / units_per_shard).withColumn(
        "pieces",
        F.when(
            F.col("group_size") > share * (1 + group_slack),
            F.ceil(F.col("group_size") / (share / units_per_shard)),
        ).otherwise(1),
    )
    parcel = F.pmod(F.col("_group"), F.lit(parcels))
    piece = F.pmod(F.xxhash64(F.col(id_column), F.lit("piece")), F.col("pieces"))
    united = (
        hashed.join(F.broadcast(large.select("_group", "pieces")), "_group", "left")
        .withColumn("_unit", F.when(F.col("pieces").isNull(), parcel).otherwise(F.col("_group")))
        .withColumn("_piece", F.when(F.col("pieces").isNull(), F.lit(-1)).otherwise(piece))
        .drop("pieces", "_group")
    )
    units = united.groupBy("_unit", "_piece").agg(F.sum("_size").alias("unit_size")).orderBy("_unit", "_piece").collect()
    bins = pack_into([unit["unit_size"] for unit in units], shards)
    placed = rows.sparkSession.createDataFrame(
        [(unit["_unit"], unit["_piece"], bin_) for unit, bin_ in zip(units, bins, strict=True)],
        "_unit long, _piece long, shard int",
    )
    sharded = united.join(F.broadcast(placed), ["_unit", "_piece"]).drop("_unit", "_piece", "_size")
    one = sharded.withColumn("_one", F.lit(1))
    return with_running_total(one, "shard", id_column, "_one", "slot").drop("_one")


def write_shards(rows: DataFrame, path: str) -> DataFrame:
    """Store placed rows, with all their columns, in one folder per shard; returns them as they are read back."""
    rows.write.partitionBy("shard").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
