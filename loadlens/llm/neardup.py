"""Groups of near-duplicate documents.

Two documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; a group is what links connect.

1. Documents with the same shingle set form a class, of which one stands for all.
2. MinHash signatures are cut into bands; classes that agree in a whole band are
   candidates.  The number of bands follows from the threshold and the allowed
   chance to miss a pair that just reaches it.
3. Candidates are verified in order of cost.  Signatures are compared batch by
   batch, and a pair is dropped as soon as the posterior probability that it
   reaches the threshold falls below the chosen miss probability.  Survivors are
   verified exactly on the shingle sets of their whole texts.
4. Each member of a band bucket is first compared with the bucket's smallest
   class only.  The buckets whose members are then still in different groups are
   compared again, but only across groups, so a bucket of thousands of copies
   costs about as many comparisons as it has members.
5. Copies of one text that each differ in their own way can lie just below the
   threshold in great numbers.  What tells them apart is their rare shingles, so
   the second comparison takes only pairs that share one of these.  No other
   pair can be linked.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm import graph, store, textcodes

STEP = 32  # signature values compared between two looks at the posterior
ROWS = 8  # signature values per band
SLOTS = 1 << 23  # bits of a bitmap of ids
CHUNK = 128  # shingles hashed at a time, so that all their hashes fit a CPU's cache


def bands_for(threshold: float, miss: float) -> int:
    """Bands that a pair just at ``threshold`` all misses with a probability of at most ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - threshold ** ROWS))


@functools.cache
def least_matches(threshold: float, miss: float, size: int) -> tuple[int, ...]:
    """For each number of compared values, the matches below which a pair is dropped.

    With a uniform prior, ``m`` matches in ``n`` values leave the similarity a Beta(m + 1, n - m + 1)
    posterior; its mass above the threshold equals the chance of at most ``m`` successes in ``n + 1`` trials.
    """
    out = []
    for n in range(STEP, size + STEP, STEP):
        n = min(n, size)
        mass, m = 0.0, 0
        while m <= n:
            mass += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if mass >= miss:
                break
            m += 1
        out.append(m)
    return tuple(out)


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of each of ``size`` hash functions over a set; 32 bits are enough and much faster than 64."""
    factor = (textcodes.seeds(size, 5000) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), CHUNK):
        np.minimum(low, (values[at:at + CHUNK, None] * factor).min(0), out=low)
    return low.astype(np.uint64)


def _features(size: int, words: int, sketch: bool):
    """UDF from a text to its set's size and hash, and with ``sketch`` its signature and band keys."""
    @F.pandas_udf("n long, same binary" + ", signature binary, bands array<long>" * sketch)
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        import xxhash

        for texts in batches:
            rows = []
            for text in texts:
                s = textcodes.shingles(text, words)
                row = (len(s), xxhash.xxh3_128_digest(s.tobytes()))
                if sketch:
                    low = textcodes.mix(signature(s, size))
                    mixed = low.reshape(-1, ROWS) * textcodes.seeds(ROWS, 6000)
                    keys = textcodes.mix(mixed.sum(1, dtype=np.uint64) + textcodes.seeds(size // ROWS, 7000))
                    row += (low.astype(np.uint16).tobytes(), keys.view(np.int64))
                rows.append(row)
            yield pd.DataFrame(rows, columns=["n", "same", "signature", "bands"][:2 + 2 * sketch])

    return features


def _plausible(threshold: float, miss: float, size: int) -> Column:
    """Whether two signatures may belong to a pair that reaches the threshold."""
    least = least_matches(threshold, miss, size)

    @F.pandas_udf("boolean")
    def plausible(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, size) for s in (a, b))
        left, matches = np.arange(len(a)), np.zeros(len(a), int)
        for i, bound in enumerate(least):
            part = slice(i * STEP, (i + 1) * STEP)
            matches[left] += (x[left, part] == y[left, part]).sum(1)
            left = left[matches[left] >= bound]
        out = np.zeros(len(a), bool)
        out[left] = True
        return pd.Series(out)

    return plausible


def _similar(percent: int, words: int):
    """Whether the shingle sets of two texts reach the threshold, counted exactly."""
    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        of = functools.lru_cache(64)(lambda text: textcodes.shingles(text, words))  # hubs come in runs
        for a, b in batches:
            out = []
            for x, y in zip(a, b):
                s, t = of(x), of(y)
                shared = len(s) + len(t) - len(np.union1d(s, t))
                out.append(100 * shared >= percent * (len(s) + len(t) - shared))
            yield pd.Series(out, dtype=bool)

    return similar


def _shingle_sets(words: int):
    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: textcodes.shingles(text, words).view(np.int64))

    return sets


def _perhaps(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not among ``ids``, so that few others are shuffled to a join.

    The ids are hashed to a bitmap of ``SLOTS`` bits, whose words are few enough to broadcast however many ids there are.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6), F.expr(f"shiftleft(1L, int(pmod(xxhash64(id), {SLOTS}) % 64))")
    bits = ids.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return rows.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(bits), "_word").where(
        F.col("_bits").bitwiseAND(F.col("_bit")) != 0).drop("_word", "_bit", "_bits")


def _only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """One of the ``rows`` for each of the ``ids``.

    An inner join, since Spark moves a semi join below the one with the bitmap, where all rows are still there to be shuffled.
    """
    return _perhaps(rows, ids).join(ids.select("id").distinct(), "id").dropDuplicates(["id"])


def _across_groups(mixed: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different groups that share one of their rarest shingles early enough to reach the threshold.

    ``mixed`` holds ``(id, component)``, ``texts`` the texts of these ids.  Every set is ordered from its rarest shingle to its most
    frequent one.  Two sets of ``n`` and ``m`` shingles are linked only if they share at least ``o = percent / (100 + percent) * (n + m)``,
    and then the first one that they share has at least ``o - 1`` others behind it in both.
    """
    sets = texts.select("id", _shingle_sets(words)("text").alias("s")).select(
        "id", F.size("s").alias("n"), F.explode("s").alias("shingle"))
    shared = sets.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    held = sets.join(shared, "shingle")
    by_rarity = Window.partitionBy("id").orderBy("holders", "shingle")
    own = F.col("n") - F.count("*").over(Window.partitionBy("id"))  # shingles that no other text has come first
    placed = held.select("id", "n", "shingle", (own + F.row_number().over(by_rarity)).alias("place"))
    early = placed.where(F.col("place") <= F.floor(F.col("n") * (100 - percent) / 100) + 1)
    early = store.save(early.join(mixed, "id"), "rare-shingles")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("shingle", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "n", "place", "component")])

    smaller = early.where(F.col("place") <= F.floor(F.col("n") * (100 - percent) / (100 + percent)) + 1)
    least = f"{percent} * (n_x + n_y)"
    pairs = side(smaller, "x").join(side(early, "y"), "shingle").where(
        f"component_x <> component_y and (n_x < n_y or n_x = n_y and id_x < id_y) and 100 * n_x >= {percent} * n_y "
        f"and {100 + percent} * (1 + least(n_x - place_x, n_y - place_y)) >= {least}")
    return pairs.select(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).distinct().union(pairs.select("b").distinct()).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
                    miss: float = 1e-6) -> DataFrame:
    """``(key, n_shingles, component_id)`` of every document.

    Words are runs without ASCII white space, with A-Z as a-z.  Documents are linked when
    ``100 * |intersection| >= percent * |union|`` of their sets of distinct ``words``-word shingles; shorter texts
    are one shingle, and texts without words (or NULL) have none and are linked to nothing.  ``component_id`` is the
    smallest key among all documents that links reach, the document itself included.  Keys are expected
    to be unique whole numbers; copies of a key count as one node.
    """
    threshold = percent / 100
    size = ROWS * bands_for(threshold, miss)
    base = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    sets = store.save(base.select("id", _features(size, words, True)("text").alias("f")).select("id", "f.*"), "signatures")
    classes = sets.where("n > 0").groupBy("same").agg(F.min("id").alias("rep"))
    member = store.save(sets.where("n > 0").select("id", "same").join(classes, "same").select("id", "rep"), "classes")
    reps = member.where("id = rep").select("id").distinct()
    whole = sets.join(reps, "id", "left_semi")
    buckets = whole.select("id", F.explode("bands").alias("bucket"))
    crowded = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    held = store.save(buckets.join(crowded.select("bucket", "first"), "bucket"), "buckets")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs ``(a, b)`` that reach the threshold."""
        pairs = store.save(pairs.distinct(), "pairs")
        light = _perhaps(sets.select("id", "n", "signature"), _ends(pairs))
        a = light.withColumnsRenamed({"id": "a", "n": "na", "signature": "sa"})
        b = light.withColumnsRenamed({"id": "b", "n": "nb", "signature": "sb"})
        likely = store.save(
            pairs.join(a, "a").join(b, "b")
            .where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent)
            .where(_plausible(threshold, miss, size)("sa", "sb")).select("a", "b").distinct(), "likely-pairs")
        texts = store.save(_only(base, _ends(likely)), "candidate-texts")
        return store.save(
            likely.join(texts.withColumnsRenamed({"id": "a", "text": "ta"}), "a")
            .join(texts.withColumnsRenamed({"id": "b", "text": "tb"}), "b")
            .where(_similar(percent, words)("ta", "tb")).select("a", "b"), "links")

    links = verified(held.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")))
    found = graph.components(links)
    grouped = store.save(
        held.select("id", "bucket").join(found.withColumnRenamed("node", "id"), "id", "left")
        .select("id", "bucket", F.coalesce("component", "id").alias("component")), "grouped-buckets")
    several = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    mixed = store.save(grouped.join(several, "bucket", "left_semi").select("id", "component").distinct(), "mixed")
    more = verified(_across_groups(mixed, _only(base, mixed), words, percent))
    if not more.isEmpty():
        found = graph.components(links.unionByName(more))
    groups = member.join(found.withColumnsRenamed({"node": "rep", "component": "found"}), "rep", "left").select(
        "id", F.coalesce("found", "rep").alias("component_id"))
    return (sets.select("id", "n").join(groups.distinct(), "id", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
