"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard stands at many places of a ring (its virtual nodes), and a row belongs to the first node clockwise from
the hash of its group.  A shard takes no more rows than its share: what overflows continues clockwise to the next
shard with room.  So shards always end up equally full, rows of a group stay together unless a shard fills
up among them, and a change of the number of shards moves few rows.

Only counts decide where the ring overflows.  The rows are numbered in ring order, the rows at each point of the ring
are counted, and the filling of the shards is worked out on these counts; it comes down to ranges of row numbers,
which the rows look up.  A group of any size is thereby split as exactly as all others, and no task needs to see it whole.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm import ranks, store

POINTS = 1 << 16  # places on the ring


def ring(shards: int, nodes: int) -> list[tuple[int, int]]:
    """``(point, shard)`` of every virtual node in ring order.  More shards leave the nodes of the others in place."""
    if shards < 1 or nodes < 1 or 2 * shards * nodes > POINTS:
        raise ValueError(f"{shards} shards with {nodes} nodes each do not fit on a ring of {POINTS} points")
    taken: dict[int, int] = {}
    for shard in range(shards):
        for node in range(nodes):
            point = int.from_bytes(hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8]) % POINTS
            while point in taken:
                point = (point + 1) % POINTS
            taken[point] = shard
    return sorted(taken.items())


def fill(counts: dict[int, int], shards: int, nodes: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the rows go, by their numbers in ring order, if ``counts`` rows stand at each point.

    Gives ``(first point, last point, first row, row after the last, shard, first slot)``.  Every shard first takes rows that belong
    to its own nodes, then what overflowed elsewhere and reaches it first.
    """
    places = ring(shards, nodes)
    before = [0, *accumulate(counts.get(p, 0) for p in range(POINTS))]  # rows before each point
    total = before[-1]
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    slot, out = [0] * shards, []

    def take(first: int, last: int, shard: int) -> int:
        """Put rows from ``first`` on into a shard; gives the first row that found no room."""
        n = min(last - first, room[shard])
        if n:
            points = bisect_left(before, first + 1) - 1, bisect_left(before, first + n) - 1
            out.append((*points, first, first + n, shard, slot[shard]))
            room[shard] -= n
            slot[shard] += n
        return first + n

    left, start = [], 0
    arcs = [(point + 1, i) for i, (point, _) in enumerate(places)] + [(POINTS, 0)]  # behind the last node comes the first
    for end, node in arcs:
        first = take(before[start], before[end], places[node][1])
        left.append((first, before[end], node))
        start = end
    for first, last, node in left:
        while first < last:
            node = (node + 1) % len(places)
            first = take(first, last, places[node][1])
    return out


def assign(rows: DataFrame, shards: int, group: str, key: str, nodes: int = 64) -> DataFrame:
    """``rows`` with the ``shard`` (from 0) of each and its ``slot`` there (from 0, without gaps).

    Row counts of any two shards differ by one at most.  Rows with an equal ``group`` (NULL is a group too) share a shard
    as long as that has room.  ``key`` orders the rows of a group.  Repeated rows count each; existing
    columns called ``shard`` or ``slot`` are replaced; an empty table stays empty.
    """
    spark, keep = rows.sparkSession, [c for c in rows.columns if c not in ("shard", "slot")]
    placed = store.save(rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.xxhash64(group).alias("hash"),
                                    F.col(key).alias("key")), "ring-rows")
    placed = ranks.numbered(placed.withColumn("point", F.pmod("hash", F.lit(POINTS))), "nth", "point", "hash", "key")
    counts = {r.point: r["count"] for r in placed.groupBy("point").count().collect()}  # POINTS rows at most
    kind = "array<struct<low long, high long, first long, last long, shard int, slot long>>"
    names = ("low", "high", "first", "last", "shard", "slot")
    ranges = json.dumps([dict(zip(names, x)) for x in fill(counts, shards, nodes)])
    ranges = spark.range(1).select(F.inline(F.from_json(F.lit(ranges), kind)))
    ranges = ranges.select(F.explode(F.sequence("low", "high")).alias("point"), "first", "last", "shard", "slot")
    found = placed.join(F.broadcast(ranges), "point").where("nth >= first and nth < last")
    return found.select("row.*", "shard", (F.col("slot") + F.col("nth") - F.col("first")).alias("slot"))
