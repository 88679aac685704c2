"""Documents drawn by importance, so that the sample resembles a target corpus.

Texts are bags of hashed word runs.  How much likelier a run's bucket is in the target than in the documents gives its
gain; a document's weight is the sum of its runs' gains, and random noise on the weights (the Gumbel
top-k trick) makes taking the highest scores a draw without replacement in proportion to importance.

Runs are hashed by their CRC-32.  Each task keeps an Aho-Corasick automaton of the distinct words it has read, bounded by a
delimiter on both sides, so that a scan of a text reports every word once, with the checksum and length that it
carries.  Checksums of adjacent words combine into those of longer runs without another look at the text.
Every text is scanned once; its runs' buckets are kept to be counted first and weighed afterwards.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm import ranks, store

WORDS_HELD = 400_000  # in a task's automaton, about 150 MB
PORTION = 8_000_000  # characters scanned between two additions to it
LENGTH = 32  # bits of a payload below the word's length

# Words are digits, letters and all characters beyond ASCII; A-Z count as a-z, the rest separates.
_FOLDED = bytes(b if b >= 0x80 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


class WordScanner:
    """Reports the words of texts by an automaton that grows with them."""

    def __init__(self):
        self.known: set[bytes] = set()
        self.automaton = None

    def scan(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text the payloads of its words in order: ``length << 32 | CRC-32``, both of the UTF-8 bytes."""
        import ahocorasick

        plain = [b" " + (t or "").encode("utf-8", "surrogatepass").translate(_FOLDED) + b" " for t in texts]
        words = set().union(*(p.split() for p in plain))
        new = words - self.known
        if len(self.known) + len(new) > WORDS_HELD or self.automaton is None:
            self.automaton, self.known, new = ahocorasick.Automaton(ahocorasick.STORE_ANY), set(), words
        if new:
            for w in new:  # one character per byte, so that lengths are those of the bytes
                self.automaton.add_word(f" {w.decode('latin-1')} ", len(w) << LENGTH | zlib.crc32(w))
            self.automaton.make_automaton()
            self.known |= new
        for p in plain:
            found = self.automaton.iter(p.decode("latin-1")) if self.known else ()
            yield np.fromiter(map(itemgetter(1), found), np.int64)


def portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``PORTION`` characters."""
    place = np.cumsum([len(t or "") for t in texts]) // PORTION
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(place)) + 1):
        yield [texts[i] for i in part]


@functools.cache
def _zero_bytes(power: int) -> tuple[int, ...]:
    """What ``2 ** power`` zero bytes make of each bit of a CRC-32 register."""
    if power:
        half = _zero_bytes(power - 1)
        return tuple(int(x) for x in _apply(half, np.array(half, np.int64)))
    return tuple(zlib.crc32(b"\0", 1 << i ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for i in range(32))


def _apply(columns: tuple[int, ...], crc: np.ndarray) -> np.ndarray:
    out = np.zeros_like(crc)
    for i, column in enumerate(columns):
        out ^= (crc >> i & 1) * column
    return out


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined texts, from those of their parts and the second part's length in bytes."""
    moved = first.copy()
    for power in range(int(length.max(initial=0)).bit_length()):
        on = (length >> power & 1).astype(bool)
        moved[on] = _apply(_zero_bytes(power), moved[on])
    return moved ^ second


def runs(payloads: np.ndarray, most: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``most`` consecutive words, joined by a space."""
    crc, length = payloads & 0xFFFFFFFF, payloads >> LENGTH
    out, longer = [crc], crc
    if most > 1:
        spaced = joined(np.full_like(crc, zlib.crc32(b" ")), crc, length)
        for n in range(1, min(most, len(crc))):
            longer = joined(longer[:-1], spaced[n:], length[n:] + 1)
            out.append(longer)
    return np.concatenate(out)


def _hashed(texts: DataFrame, words: int, buckets: int) -> DataFrame:
    """``(key, n_words, runs)`` of every ``(key, text)``: ``runs`` holds the buckets of the text's runs as packed integers."""
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("n_words long, runs binary")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = WordScanner()
        for batch in batches:
            rows = [(len(payloads), (runs(payloads, words) % buckets).astype(kind).tobytes())
                    for part in portions(list(batch)) for payloads in scanner.scan(part)]
            yield pd.DataFrame(rows, columns=["n_words", "runs"])

    return texts.select("key", scan("text").alias("found")).select("key", "found.*")


def _bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.runs), kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, np.int64)
    counts = hashed.select("runs").mapInPandas(count, "bucket long, n long")
    for r in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    size, t_all, s_all = len(target), int(target.sum()), int(corpus.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + size) / ((s + 1) * (t_all + size))))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def draw(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text", words: int = 2,
         buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """``(key, n_features, weight, score, rank)`` of every document; ``rank`` counts the drawn ones from 1, others have NULL.

    Features are the runs of 1 to ``words`` words.  Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, those with the highest scores, ties by the smaller key.  NULL and empty texts have no features and
    weight 0.  The noise depends on ``seed`` and the key only, so repeated keys share it; a NULL key counts as an empty one.
    An empty target favours no document for its words; an empty table gives no rows.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    wanted = target.select(F.lit(None).alias("key"), F.col(target_text).cast("string").alias("text"))
    hashed = store.save(_hashed(texts, words, buckets), "runs")
    gain = gains(_bucket_counts(_hashed(wanted, words, buckets), buckets), _bucket_counts(hashed, buckets))
    kind = np.min_scalar_type(buckets - 1)

    @F.pandas_udf("n_features long, weight long")
    def weigh(found: pd.Series) -> pd.DataFrame:
        rows = [(len(bucket), int(gain[bucket].sum())) for bucket in (np.frombuffer(r, kind) for r in found)]
        return pd.DataFrame(rows, columns=["n_features", "weight"], dtype=np.int64)

    weighed = store.save(hashed.select("key", "n_words", weigh("runs").alias("found")).select("key", "n_words", "found.*"), "weights")
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
                                       .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296)))
    scored = weighed.select("*", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("eligible"))
    scored = ranks.numbered(scored, "nth", F.desc("eligible"), F.desc("score"), "key")
    drawn = scored.where("eligible").count() * percent // 100
    rank = F.when(F.col("eligible") & (F.col("nth") < drawn), F.col("nth") + 1)
    return scored.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))
