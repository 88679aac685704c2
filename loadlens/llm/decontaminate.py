"""Benchmark passages inside documents, found even when they were edited.

An item of ``m`` characters that occurs with at most ``k`` edits shares at least
``m - q + 1 - k q`` of its character q-grams with the document, all of them on
nearby diagonals (document offset minus item offset).  Shared q-grams are
counted in diagonal bands that overlap by half, so that one band holds them
all; bands that reach the bound are verified by banded alignment.

Texts are compared as lower-case letters and digits with single spaces between
words, so changed punctuation, case and line breaks are no edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm import store, textcodes

Q = 10
BITS = 20
BLOCK_CHARS = 4_000_000  # benchmark characters that a task holds at a time


def edit_budget(length: int, rate: float) -> int:
    """Edits allowed in an item: ``rate`` of its length, but few enough for one q-gram to survive them; -1 below ``Q``."""
    return -1 if length < Q else min(int(rate * length), (length - Q) // Q)


def align(item: np.ndarray, region: np.ndarray, first: int, width: int, most: int) -> tuple[int, int]:
    """Fewest edits between ``item`` and any part of ``region``, and where that part ends.

    Only diagonals ``first .. first + width - 1`` (region offset minus item offset) are computed, and the
    alignment is given up, with ``most + 1`` edits, once every path needs more than ``most``.
    """
    big = len(item) + 1
    step = np.arange(width)
    padded = np.full(len(item) + width + 1, np.uint32(0xFFFFFFFF))  # region codes from diagonal ``first`` on
    lo, hi = max(0, first), min(len(region), first + len(padded))
    if hi > lo:
        padded[lo - first:hi - first] = region[lo:hi]
    at = first + step  # region characters used before each cell of row 0
    row = np.where((at >= 0) & (at <= len(region)), 0, big)
    for i, c in enumerate(item):
        skipped = row[1:] + 1  # an item character that the region lacks
        row = row + (padded[i:i + width] != c)
        np.minimum(row[:-1], skipped, out=row[:-1])
        row = np.minimum.accumulate(row - step) + step  # region characters that the item lacks run along the row
        if i < -first or first + width + i > len(region):
            row[(at + i + 1 < 0) | (at + i + 1 > len(region))] = big
        if i % 8 == 7 and row.min() > most:
            return most + 1, 0
    best = int(row.argmin())
    return int(row[best]), int(at[best] + len(item))


class PassageIndex:
    """Sorted q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple], rate: float):
        self.ids, self.codes, self.budget, grams, owner, offset = [], [], [], [], [], []
        for item_id, text in items:
            c = textcodes.fold(text)
            k = edit_budget(len(c), rate)
            if k >= 0:
                g = textcodes.qgrams(c, Q)
                grams.append(g)
                owner.append(np.full(len(g), len(self.ids)))
                offset.append(np.arange(len(g)))
                self.ids.append(item_id)
                self.codes.append(c)
                self.budget.append(k)
        self.budget = np.array(self.budget, int)
        self.length = np.array([len(c) for c in self.codes], int)
        self.bound = self.length - Q + 1 - self.budget * Q
        all_grams = np.concatenate(grams) if grams else np.empty(0, np.uint64)
        order = np.argsort(all_grams, kind="stable")
        self.owner = np.concatenate(owner)[order] if grams else order
        self.offset = np.concatenate(offset)[order] if grams else order
        self.grams, self.first, self.count = np.unique(all_grams[order], return_index=True, return_counts=True)
        self.filter = np.zeros(1 << BITS, bool)
        self.filter[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return ((grams * textcodes.seeds(1)[0]) >> np.uint64(64 - BITS)).astype(np.intp)

    def search(self, text: str) -> list[tuple]:
        """``(item, edits, start, end)`` of the best occurrence of each item found in ``text``."""
        if len(text) < Q or not len(self.grams):
            return []
        c, at = textcodes.fold_with_positions(text)
        g = textcodes.qgrams(c, Q)
        where = np.flatnonzero(self.filter[self._slot(g)]) if len(g) else np.empty(0, np.intp)
        if not len(where):
            return []
        place = np.minimum(np.searchsorted(self.grams, g[where]), len(self.grams) - 1)
        hit = self.grams[place] == g[where]
        where, place = where[hit], place[hit]
        n = self.count[place]
        posting = np.repeat(self.first[place] - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner = self.owner[posting]
        diagonal = np.repeat(where, n) - self.offset[posting] + self.length[owner]  # shifted to be positive
        half = self.budget[owner] + 1
        found: dict = {}
        for shift in (0, 1):  # bands of two halves; the second set starts one half later
            band = (diagonal // half + shift) // 2
            keys, shared = np.unique(owner * (1 << 40) + band, return_counts=True)
            own = keys >> 40
            for key in keys[shared >= self.bound[own]]:
                i, b = int(key >> 40), int(key & ((1 << 40) - 1))
                inside = (owner == i) & (band == b)
                if len(np.unique(self.offset[posting[inside]])) < self.bound[i]:
                    continue  # the same q-grams of the item, met again and again
                begin = int(np.bincount(diagonal[inside]).argmax()) - int(self.length[i])
                if begin >= 0 and np.array_equal(c[begin:begin + self.length[i]], self.codes[i]):
                    found[i] = (0, int(at[begin]), int(at[begin + self.length[i] - 1]) + 1)
                    continue
                width = int(self.budget[i]) + 1
                first = (2 * b - shift) * width - int(self.length[i])
                k = int(self.budget[i])
                begin = max(0, first - k)
                part = c[begin:first + 2 * width + k + int(self.length[i])]
                edits, end = align(self.codes[i], part, first - k - begin, 2 * width + 2 * k, k)
                if edits <= k and (i not in found or edits < found[i][0]):
                    back = align(self.codes[i][::-1], part[:end][::-1], -k, 2 * k + 1, k)  # from the end to the start
                    found[i] = (edits, int(at[begin + end - min(back[1], end)]), int(at[begin + end - 1]) + 1)
        return [(self.ids[i], *v) for i, v in sorted(found.items())]


def read_block(folder: str, block: int, rate: float) -> PassageIndex:
    """Index of one block of the items written below ``folder``; an empty one if no item fell into it."""
    fs, path = store.filesystem(f"{folder}/block={block}")
    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        return PassageIndex([], rate)
    rows = pq.read_table(path, filesystem=fs, partitioning=None).to_pylist()
    return PassageIndex(sorted(((r["id"], r["text"]) for r in rows), key=str), rate)


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text", rate: float = 0.08) -> DataFrame:
    """One row per document and benchmark item it contains: both keys, ``edits``, and the ``start`` and ``end`` of the
    passage in the document's text.

    An item counts as contained when at most ``rate`` of its characters have to be edited (see ``edit_budget`` for items of
    fewer than 40).  NULL and empty texts contain nothing, and items of fewer than ten letters, digits and spaces are never
    found.  The benchmark is written to the shared folder in blocks of about ``BLOCK_CHARS`` characters (or one item).  Tasks
    read it from there and hold one block at a time, so documents are read once however large it is.  Repeated items are
    reported once each.
    """
    items = benchmark.select(F.col(item_key).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_CHARS))
    folder = store.new_folder(docs.sparkSession, "passages")
    items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition("block").write.partitionBy(
        "block").parquet(folder)
    key_type, item_type = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = read_block(folder, 0, rate) if blocks == 1 else None
        for batch in batches:
            for b in range(blocks):
                block = index or read_block(folder, b, rate)
                hits = [(k, *hit) for k, t in zip(batch.key, batch.text) if t for hit in block.search(t)]
                yield pd.DataFrame(hits, columns=["key", "item", "edits", "start", "end"])

    found = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).where("text is not null").mapInPandas(
        search, f"key {key_type}, item {item_type}, edits int, start int, end int")
    return found.withColumnsRenamed({"key": key, "item": item_key})
