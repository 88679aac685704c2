"""Tokens of two tokenizers aligned on the bytes of the same text.

Both token sequences spell the same bytes.  Offsets where a token ends in both of them cut the sequences into the
smallest groups that correspond to each other; two tokens are linked where their bytes overlap.

Shared cuts are found by divide and conquer: from the middle of an interval on, each token end is looked up by bisection
among the other tokenizer's, and the first one that both have splits the interval in two.  An interval without a cut is
a group.  Neither tokenizer joins characters across a space that follows a visible character, so texts are taken
apart there, and each distinct part is tokenised and aligned once per task.

How often two token ids are linked is counted over the whole corpus.  Nearly all links belong to pairs so frequent that
tasks can hold their counts; the others are joined.
"""

from __future__ import annotations

import functools
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm import store

PARTS_HELD = 500_000  # distinct parts of texts that a task remembers, about 300 MB
TEXTS = 250  # aligned between two looks at that number
PAIRS_HELD = 2_000_000  # counts of pairs in a task's memory, about 40 MB

# What both tokenizers take for white space.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(rf" (?<=[^{_BLANK}] )(?!\Z)")  # a space behind a visible character, but not at the end


def shared_ends(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of the values that ``b`` has too; both rise strictly."""
    found: list[int] = []

    def search(low: int, high: int, b_low: int, b_high: int) -> None:
        while low < high:
            middle = (low + high) // 2
            for at in range(middle, high):
                place = bisect_left(b, a[at], b_low, b_high)
                if place < b_high and b[place] == a[at]:
                    if low < middle:
                        search(low, middle, b_low, place)
                    found.append(at)
                    low, b_low = at + 1, place + 1
                    break
            else:
                high = middle

    search(0, len(a), 0, len(b))
    return found


@functools.cache
def _characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Bytes that print as one Latin-1 character are that character; the others follow from code point 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}


class _Tokenizers:
    """A byte-level BPE vocabulary (A) and a sentence-piece one (B) with the bytes of every token."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=piece_bpe)
        self.a.encode_special_tokens = True
        byte = _characters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(map(byte.get, token)) if all(c in byte for c in token) else token.encode()
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.names = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        self.a_size, self.b_size = (np.array([len(x) for x in y]) for y in (self.a_bytes, self.b_bytes))


@functools.cache
def _tokenizers(byte_bpe: str, piece_bpe: str) -> _Tokenizers:
    return _Tokenizers(byte_bpe, piece_bpe)


class PartTable:
    """The aligned tokens of every distinct part of the texts seen so far.

    A part stands for its characters behind one space.  Its row in ``sizes`` has the numbers of A's and B's tokens and of
    groups, and whether its tokens fail to spell it; ``groups`` has the groups as text, and its links lie in ``pairs`` (A's id times the size of
    B's vocabulary plus B's id) between two of the ``bounds``.
    """

    def __init__(self, tokenizers: _Tokenizers):
        self.of = tokenizers
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes, self.pairs, self.bounds = np.empty((0, 4), int), np.empty(0, np.uint64), np.zeros(1, int)

    def learn(self, texts: list[list[str]]) -> None:
        """Add the parts of some texts."""
        new = list(set(chain.from_iterable(texts)).difference(self.known))
        if new and len(self.known) + len(new) > PARTS_HELD:
            self.forget()
            new = list(set(chain.from_iterable(texts)))
        if not new:
            return
        of = self.of
        a = [e.ids for e in of.a.encode_batch_fast([" " + w for w in new], add_special_tokens=False)]
        b = of.b.encode(new, num_threads=1)
        spelled = [(" " + w).encode("utf-8", "surrogatepass") for w in new]
        wrong = np.zeros(len(new), int)
        if not b"".join(spelled) == _joined(a, of.a_bytes) == _joined(b, of.b_bytes):
            for i, s in enumerate(spelled):
                if not s == _joined([a[i]], of.a_bytes) == _joined([b[i]], of.b_bytes):
                    a[i], b[i], spelled[i], wrong[i] = [], [], b"", 1
        a_ids, b_ids = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        a_end, b_end = np.cumsum(of.a_size[a_ids]), np.cumsum(of.b_size[b_ids])
        end = np.cumsum([len(s) for s in spelled])  # of the parts, in the text that they form together

        cut = np.array(shared_ends(a_end.tolist(), b_end.tolist()), int)
        b_cut = np.searchsorted(b_end, a_end[cut])
        names = [list(map(of.names.__getitem__, x.tolist())) for x in (a_ids, b_ids)]
        group, i, j = [], 0, 0
        for x, y in zip((cut + 1).tolist(), (b_cut + 1).tolist()):
            if x - i == y - j == 1:
                group.append(f"{names[0][i]}|{names[1][j]}")
            else:
                group.append(f"{','.join(names[0][i:x])}|{','.join(names[1][j:y])}")
            i, j = x, y
        last = np.searchsorted(a_end[cut], end, "right")
        first = np.append(0, last[:-1])
        self.groups += [";".join(group[x:y]) for x, y in zip(first.tolist(), last.tolist())]

        ends = np.union1d(a_end, b_end)  # two tokens overlap in one stretch between neighbouring ends
        links = a_ids[np.searchsorted(a_end, ends)] * len(of.b_bytes) + b_ids[np.searchsorted(b_end, ends)]
        self.bounds = np.append(self.bounds, len(self.pairs) + np.searchsorted(ends, end, "right"))
        self.pairs = np.append(self.pairs, links.astype(np.uint64))
        self.sizes = np.append(self.sizes, np.column_stack(([len(x) for x in a], [len(x) for x in b], last - first, wrong)), 0)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))

    def align(self, parts: list[str]) -> tuple:
        """``(n_a, n_b, n_groups, n_links, groups, pairs, times)`` of a text whose parts are known."""
        at = np.fromiter(map(self.known.__getitem__, parts), int, len(parts))
        n_a, n_b, n_groups, wrong = self.sizes[at].sum(0).tolist()
        if wrong or not parts:
            return 0, 0, 0, 0, "", b"", b""
        size = self.bounds[at + 1] - self.bounds[at]
        offset = np.arange(size.sum()) + np.repeat(self.bounds[at] - np.cumsum(size) + size, size)
        pairs, times = np.unique(self.pairs[offset], return_counts=True)
        narrow = np.uint32 if len(self.of.a_bytes) * len(self.of.b_bytes) < 1 << 32 else np.uint64
        return (n_a, n_b, n_groups, len(offset), ";".join(map(self.groups.__getitem__, at.tolist())),
                pairs.astype(narrow).tobytes(), times.astype(np.uint32).tobytes())


def _joined(tokens: list[list[int]], spelled: list[bytes]) -> bytes:
    return b"".join(map(spelled.__getitem__, chain.from_iterable(tokens)))


def _pairs(data: bytes, times: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = np.frombuffer(times, np.uint32).astype(np.int64)
    return np.frombuffer(data, np.uint32 if len(data) == len(times) else np.uint64).astype(np.int64), n


def align(docs: DataFrame, byte_bpe: str, piece_bpe: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its aligned tokens.

    ``byte_bpe`` (A) is a byte-level vocabulary file that gets the text behind a space, ``piece_bpe`` (B) a sentence-piece model that
    adds this space itself; every executor has both.  Columns: the key, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (ids like
    ``a1,a2|b1;a3|b2,b3``), and the distinct linked ``pairs`` of ids with their ``times`` as packed numbers, for ``rate``.
    Texts that are NULL, empty or not spelled exactly by both sequences have no tokens, groups or links.  Repeated keys
    are separate documents.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PartTable(_tokenizers(byte_bpe, piece_bpe))
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                own = batch.slice(at, TEXTS)
                texts = [_CUT.split(t) if t else [] for t in own.column(1).to_pylist()]
                table.learn(texts)
                columns = zip(*map(table.align, texts))
                types = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
                yield pa.record_batch([own.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names)

    names = ["key", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, "
                                "times binary").withColumnRenamed("key", key)


def _count(aligned: DataFrame) -> DataFrame:
    """``(pair, n)``: how many links of all documents hold each pair."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def summed() -> pd.DataFrame:
            pair, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for _, n in held]), len(pair))
            return pd.DataFrame({"pair": pair, "n": n.astype(np.int64)})

        for batch in batches:
            for x in map(_pairs, batch.pairs, batch.times):
                held.append(x)
                size += len(x[0])
                if size > 2 * PAIRS_HELD:
                    sums = summed()
                    if len(sums) > PAIRS_HELD:
                        yield sums
                        sums = sums[:0]
                    held, size = [(sums.pair.to_numpy(), sums.n.to_numpy())], len(sums)
        if held:
            yield summed()

    return aligned.select("pairs", "times").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def rate(aligned: DataFrame, piece_bpe: str, held: int = PAIRS_HELD) -> DataFrame:
    """``aligned`` with corpus-wide statistics of its links instead of ``pairs`` and ``times``.

    A pair's count is the number of links of all documents that hold it.  ``count_sum`` adds up the counts of a document's links;
    ``n_best`` is how many of them have the highest count among the pairs of their B token.  Tasks hold the
    counts of at most ``held`` pairs; documents' links to rarer ones are joined with the rest.
    """
    from sentencepiece import SentencePieceProcessor

    spark = aligned.sparkSession
    aligned = store.save(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    pieces = len(SentencePieceProcessor(model_file=piece_bpe))
    counts = store.save(_count(aligned).withColumn("b", F.col("pair") % pieces), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))  # no longer than the vocabulary
    counts = counts.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    pairs, links = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    least = 0 if pairs <= held else -(-links // held)  # no more than ``held`` pairs can be in so many links
    folder = store.new_folder(spark, "frequent-pairs")
    counts.where(F.col("n") >= least).write.parquet(folder)

    @F.pandas_udf("n_best long, count_sum long, rest array<struct<pair long, times long>>")
    def looked_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        fs, path = store.filesystem(folder)
        table = pq.read_table(path, filesystem=fs).sort_by("pair")
        known, n, best = (table.column(c).to_numpy() for c in ("pair", "n", "best"))
        for batch in batches:
            rows = []
            for pair, times in map(_pairs, *batch):
                at = np.searchsorted(known, pair)
                here = at < len(known)
                here[here] = known[at[here]] == pair[here]
                at, own = at[here], times[here]
                rest = [{"pair": p, "times": t} for p, t in zip(pair[~here].tolist(), times[~here].tolist())]
                rows.append((int(own[best[at]].sum()), int((own * n[at]).sum()), rest))
            yield pd.DataFrame(rows, columns=["n_best", "count_sum", "rest"])

    rated = aligned.withColumn("_rated", looked_up("pairs", "times")).drop("pairs", "times")
    keep = [c for c in rated.columns if c not in ("_row", "_rated")]
    if not least:
        return rated.select(*keep, "_rated.n_best", "_rated.count_sum")
    rated = store.save(rated, "rated")
    rare = rated.select("_row", F.inline("_rated.rest")).join(counts, "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("times") * F.col("n")).alias("_sum"))
    return rated.join(rare, "_row", "left").select(
        *keep, (F.col("_rated.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("_rated.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))
