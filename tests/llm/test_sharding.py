"""Shards by a ring with bounded loads."""

from __future__ import annotations

from collections import Counter, defaultdict

from loadlens.llm import sharding


def test_ranges_fill_all_shards_equally_and_move_little():
    counts = {p: (p * 7919) % 5 for p in range(sharding.POINTS)} | {777: 60_000}  # one point with a third of all rows
    total = sum(counts.values())

    def shard_of_rows(shards: int) -> list[int]:
        out = [-1] * total
        for _, _, first, last, shard, _ in sharding.fill(counts, shards, 64):
            assert all(x == -1 for x in out[first:last])
            out[first:last] = [shard] * (last - first)
        return out

    before, after = shard_of_rows(10), shard_of_rows(11)
    sizes = Counter(before)
    assert set(sizes) == set(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < total / 3  # dealing by row number would move ten elevenths


def test_rows_keep_their_columns_and_groups(spark):
    rows = [(i, f"g{i % 40}" if i % 3 else "hot", i) for i in range(600)] + [(5, None, 0), (None, "g1", 0), (5, None, 0)]
    table = spark.createDataFrame(rows, "id long, content string, slot int")
    got = sharding.assign(table, 7, group="content", key="id").collect()
    assert Counter((r.id, r.content) for r in got) == Counter((i, c) for i, c, _ in rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        shards[r.content].add(r.shard)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} <= {86, 87}
    assert len(shards["hot"]) > 1 and sum(len(s) > 1 for g, s in shards.items() if g != "hot") <= 7
    assert sharding.assign(table.limit(0), 7, group="content", key="id").count() == 0
