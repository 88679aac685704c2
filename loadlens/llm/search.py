"""Exact BM25 top-k search with whole texts as queries.

Each task indexes its own documents as a shard.  Document counts, document frequencies and the average length are those
of the whole corpus, so scores of different shards are comparable and merging the shards' best rows is exact.

A shard skips documents by block-max WAND.  Documents lie in blocks, and every common term has its highest impact per
block.  What a query's rare terms add to each document, from their postings, plus the highest that its common terms can
add in the block, bounds the scores there; only blocks whose bound reaches the query's threshold are scored.

Thresholds come from growing samples.  The smallest sample is searched without any; its ``k``-th best row of a query is
one that the query's results in the next, ``GROWTH`` times larger sample can't fall below, and so on up to all documents.
Shards return only rows that reach the threshold: about ``GROWTH * k`` for a query, however many shards there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm import store, textcodes

K1, B = 1.2, 0.75
SHARD_POSTINGS = 6_000_000  # a task's shard is closed there, about 200 MB
TERMS_HELD = 3_000_000
QUERY_TERMS = 1 << 17  # of the queries taken through a shard together
CELLS = 8_000_000  # of a table or of scores held at once
COMMON = 16  # a term is common if at least one in so many documents has it
BLOCK = 32  # documents that share a bound
MARGIN = 1e-6  # sums in another order differ by less
GROWTH = 4  # of each sample to the next
SMALLEST = 4096  # documents of the first sample at most, and of a task's part of the others


def _counted(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(textcodes.words(text) if text else np.empty(0, np.uint64), return_counts=True)


def _statistics(docs: DataFrame) -> DataFrame:
    """``(term, df, words)``: document frequencies; the row without a term has the numbers of documents and words."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, n, words = [], 0, 0, 0

        def flush() -> pd.DataFrame:
            term, df = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"term": term.view(np.int64), "df": df, "words": 0})

        for batch in batches:
            for text in batch.text:
                term, tf = _counted(text)
                if len(term):
                    held.append(term)
                    size, n, words = size + len(term), n + 1, words + int(tf.sum())
                    if size > TERMS_HELD:
                        yield flush()
                        held, size = [], 0
        if held:
            yield flush()
        yield pd.DataFrame({"term": pd.array([None], "Int64"), "df": [n], "words": [words]})

    return docs.mapInPandas(count, "term long, df long, words long").groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("words").alias("words"))


class Shard:
    """Inverted index of some documents, in blocks of similar ones."""

    def __init__(self, ids: list, terms: list[np.ndarray], counts: list[np.ndarray], average: float):
        sizes = np.array([len(t) for t in terms])
        length = np.array([c.sum() for c in counts], float)
        doc = np.repeat(np.arange(len(ids)), sizes)
        term, tf = np.concatenate(terms), np.concatenate(counts).astype(float)
        impact = tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[doc] / average))
        order = np.argsort(term, kind="stable")
        term, doc, self.impact = term[order], doc[order], impact[order]
        self.start = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1])))  # of each term's postings
        self.end = np.append(self.start[1:], len(term))
        self.term = term[self.start]
        df = self.end - self.start
        self.blocks = -(-len(ids) // BLOCK)
        common = np.argsort(-df, kind="stable")[:CELLS // (self.blocks * BLOCK)]
        common = common[df[common] * COMMON >= len(ids)]
        self.row = np.full(len(self.term), -1)  # of each common term in the table
        self.row[common] = np.arange(len(common))
        row, at = _ranges(self.start[common], self.end[common])
        place = _similar_together(len(ids), row, doc[at])
        self.doc = place[doc]
        self.ids = np.zeros(self.blocks * BLOCK, np.int64)
        self.ids[place] = ids
        self.table = np.zeros((self.blocks, BLOCK, len(common)))
        self.table[self.doc[at] // BLOCK, self.doc[at] % BLOCK, row] = self.impact[at]
        self.peak = self.table.max(1)

    def search(self, query: np.ndarray, term: np.ndarray, weight: np.ndarray, floor: np.ndarray, last: np.ndarray,
               k: int) -> tuple[np.ndarray, ...]:
        """Best ``k`` documents of each query as ``(query, doc id, score)``, without those that rank below its threshold.

        ``query`` numbers the queries from 0 in rising order, one entry per query term; ``floor`` and ``last`` have one
        entry per query, the score and id of its threshold.  Scores have single precision, so that equal documents have
        equal scores in whatever order their terms were summed.
        """
        place = np.minimum(np.searchsorted(self.term, term), len(self.term) - 1)
        here = self.term[place] == term
        query, place, weight = query[here], place[here], weight[here]
        found = []
        together = max(1, CELLS // len(self.ids))
        for first in range(0, len(floor), together):
            own = slice(*np.searchsorted(query, (first, first + together)))
            scores = self._scores(query[own] - first, place[own], weight[own], floor[first:first + together])
            found.append(_best(scores, self.ids, floor[first:first + together], last[first:first + together], k))
            found[-1][0][:] += first
        return tuple(np.concatenate(x) for x in zip(*found))

    def _scores(self, query: np.ndarray, place: np.ndarray, weight: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Scores by query and document; where a block can't reach the floor, only a part of them, below the floor."""
        row = self.row[place]
        common = row >= 0
        wanted = np.zeros((len(floor), self.peak.shape[1]))
        np.add.at(wanted, (query[common], row[common]), weight[common])
        query, place, weight = query[~common], place[~common], weight[~common]
        scores = np.zeros((len(floor), len(self.ids)))
        bounds = np.searchsorted(query, np.arange(len(floor) + 1))
        for i, score in enumerate(scores):
            rare = slice(bounds[i], bounds[i + 1])
            entry, at = _ranges(self.start[place[rare]], self.end[place[rare]])
            score += np.bincount(self.doc[at], self.impact[at] * weight[rare][entry], len(score))
        by_block = scores.reshape(len(floor), self.blocks, BLOCK)
        reach = by_block.max(2) + wanted @ self.peak.T >= floor[:, None] * (1 - MARGIN)
        for block in np.flatnonzero(reach.any(0)):
            asking = np.flatnonzero(reach[:, block])
            by_block[asking, block] += wanted[asking] @ self.table[block].T
        return scores


def _similar_together(n: int, row: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Places for ``n`` documents, those with the same most common terms next to each other."""
    top = row < 64
    has = np.zeros((n, 64), bool)
    has[doc[top], row[top]] = True
    place = np.empty(n, np.int64)
    place[np.argsort(np.packbits(has, axis=1).view(">u8")[:, 0], kind="stable")] = np.arange(n)
    return place


def _best(scores: np.ndarray, ids: np.ndarray, floor: np.ndarray, last: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(query, doc id, score)`` of each row's best ``k`` cells that don't rank below its threshold."""
    least = floor * (1 - MARGIN)
    crowded = np.flatnonzero(((scores > 0) & (scores >= least[:, None])).sum(1) > k)
    least[crowded] = np.maximum(least[crowded], np.partition(scores[crowded], -k, axis=1)[:, -k] * (1 - MARGIN))
    query, doc = np.nonzero((scores > 0) & (scores >= least[:, None]))
    value, key = scores[query, doc].astype(np.float32), ids[doc]
    edge = floor.astype(np.float32)[query]
    stays = (value > edge) | (value >= np.nextafter(edge, np.float32(0))) & (key <= last[query])
    query, value, key = query[stays], value[stays], key[stays]
    order = np.lexsort((key, -value, query))
    query = query[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], key[order][first], value[order][first].astype(float)


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges, and the range that each is from."""
    n = end - start
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(len(which)) + np.repeat(start - np.cumsum(n) + n, n)


def top_k(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "doc_id",
          query_text: str = "text", k: int = 10, terms: int | None = None) -> DataFrame:
    """The ``k`` best documents of every query: ``(query_id, rank, <key>, score)``.

    A query is all distinct terms of its whole text, or only the ``terms`` ones with the highest tf-idf weight if that
    is given; documents are scored by BM25 with all their terms.  Terms are runs without ASCII white space, A-Z as a-z.
    Equal scores rank by key.  Queries or documents without words, and queries whose terms no document has, give no rows.
    Keys are whole numbers; documents that share a key are ranked each for itself, and queries that share one are asked
    as one.  The queries lie in the shared folder, and tasks read them in blocks.
    """
    spark = docs.sparkSession
    base = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    statistics = store.save(_statistics(base), "term-statistics")
    total = statistics.where("term is null").first()
    n, average = (total.df, max(1.0, total.words / max(1, total.df))) if total else (0, 1.0)
    asked = queries.select(F.col(query_key).cast("long").alias("id"), F.col(query_text).cast("string").alias("text"))
    asked = store.save(_weighted(asked, statistics, n, terms), "queries")

    samples = [base]
    if n > SMALLEST:
        order = F.xxhash64("id")
        sample = store.save(base.where(F.pmod(order, F.lit(GROWTH)) == 0), "sample")
        size, share = n // GROWTH, GROWTH
        while True:
            samples.append(sample.where(F.pmod(order, F.lit(share)) == 0).coalesce(-(-size // SMALLEST)))
            if size <= SMALLEST:
                break
            size, share = size // GROWTH, share * GROWTH
    seeded = asked.withColumns({"floor": F.lit(0.0), "last": F.lit(0).cast("long")})
    while len(samples) > 1:
        best = _ranked(_search(samples.pop(), seeded, average, k), k)
        seeded = asked.join(_thresholds(best, k), "query_id", "left").fillna(0, ["floor", "last"])
    return _ranked(_search(base, seeded, average, k), k).select("query_id", "rank", F.col("id").alias(key), "score")


def _weighted(asked: DataFrame, statistics: DataFrame, n: int, terms: int | None) -> DataFrame:
    """``(query_id, terms)`` with the terms' weights."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for q, t in zip(batch.id, batch.text):
                term, tf = _counted(t)
                yield pd.DataFrame({"query_id": q, "term": term.view(np.int64), "tf": tf})

    idf = F.log1p((F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    chosen = (asked.mapInPandas(split, "query_id long, term long, tf long").join(statistics, "term")
              .withColumn("weight", idf))
    if terms is not None:
        best = Window.partitionBy("query_id").orderBy(F.desc(F.col("tf") * F.col("weight")), "term")
        chosen = chosen.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= terms)
    return chosen.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("terms"))


def _search(docs: DataFrame, seeded: DataFrame, average: float, k: int) -> DataFrame:
    """``(query_id, id, score)``: each shard's best ``k`` rows of every query that reach the query's threshold."""
    folder = store.new_folder(docs.sparkSession, "seeded-queries")
    seeded.select("query_id", F.col("terms.term").alias("term"), F.col("terms.weight").alias("weight"), "floor",
                  "last").write.parquet(folder)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, term, tf, size = [], [], [], 0
        for batch in batches:
            for i, t in zip(batch.id, batch.text):
                own, count = _counted(t)
                if len(own):
                    ids.append(i)
                    term.append(own)
                    tf.append(count)
                    size += len(own)
                if size > SHARD_POSTINGS:
                    yield from ask(Shard(ids, term, tf, average))
                    ids, term, tf, size = [], [], [], 0
        if ids:
            yield from ask(Shard(ids, term, tf, average))

    def ask(shard: Shard) -> Iterator[pd.DataFrame]:
        for names, sizes, term, weight, floor, last in _query_blocks(folder):
            own, doc, score = shard.search(np.repeat(np.arange(len(names)), sizes), term.view(np.uint64), weight, floor, last, k)
            yield pd.DataFrame({"query_id": names[own], "id": doc, "score": score})

    return docs.mapInPandas(search, "query_id long, id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)


def _thresholds(best: DataFrame, k: int) -> DataFrame:
    """``(query_id, floor, last)`` of the queries that have ``k`` rows: the lowest score and the largest id that has it.

    Another order of summing may move a score to the next number of single precision, so ids count there as well.
    """
    rows = best.groupBy("query_id").agg(F.min("score").alias("floor"), F.collect_list(F.struct("score", "id")).alias("rows"))
    lowest = F.filter("rows", lambda r: r.score <= F.col("floor") * (1 + 2 ** -22))
    return rows.where(F.size("rows") == k).select("query_id", "floor", F.array_max(lowest.id).alias("last"))


def _query_blocks(folder: str) -> Iterator[tuple[np.ndarray, ...]]:
    """The written queries in blocks of about ``QUERY_TERMS`` terms: ids, numbers of terms, terms, weights, thresholds."""
    fs, path = store.filesystem(folder)
    for info in fs.get_file_info(store.pafs.FileSelector(path)):
        if not info.path.endswith(".parquet"):
            continue
        held, size = [], 0
        for batch in pq.ParquetFile(info.path, filesystem=fs).iter_batches(16):
            term = batch.column("term")
            held.append((batch.column("query_id").to_numpy(), pc.list_value_length(term).to_numpy(), term.flatten().to_numpy(),
                         batch.column("weight").flatten().to_numpy(), batch.column("floor").to_numpy(),
                         batch.column("last").to_numpy()))
            size += len(held[-1][2])
            if size > QUERY_TERMS:
                yield tuple(np.concatenate(x) for x in zip(*held))
                held, size = [], 0
        if held:
            yield tuple(np.concatenate(x) for x in zip(*held))
