"""Removal of lines that many documents share.

The lines to drop are kept in an index of numbers only: per shard of the
line-hash space, a minimal perfect hash gives each line its own place in two
arrays, one of fingerprints and one of document counts.  Documents look their
lines up in these arrays, so no line text is ever joined or shuffled.

Documents are split at ``\\n``.  A line's key is the line without ASCII white
space at both ends and with A-Z as a-z.  NULL and empty texts are one empty line.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm import store, textcodes

SPACE = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 1 << 20  # about 20 MB of arrays
CACHED_SHARDS = 8
LOAD = 1.5  # bits per key at each level of the minimal perfect hash


def _keys(line: bytes) -> tuple[int, int]:
    """Two independent 64-bit hashes of a line's key: its place and its fingerprint."""
    h = xxhash.xxh3_128_intdigest(line)
    return h & 0xFFFFFFFFFFFFFFFF, h >> 64


def _level_slots(h: np.ndarray, level: int, size: int) -> np.ndarray:
    return (textcodes.mix(h + textcodes.seeds(1, 50 + level)[0]) % np.uint64(size)).astype(np.int64)


def build_hash(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimal perfect hash of the distinct hashes ``h``: the bits of all levels and the size of each level.

    At each level the keys that have a slot to themselves stay there; the others go on to the next.
    A key's number is the count of set bits before its slot.
    """
    levels, sizes = [], []
    while len(h):
        size = max(1, int(len(h) * LOAD))
        slot = _level_slots(h, len(sizes), size)
        alone = np.bincount(slot, minlength=size) == 1
        levels.append(alone)
        sizes.append(size)
        h = h[~alone[slot]]
    return (np.concatenate(levels) if levels else np.empty(0, bool)), np.array(sizes, np.int64)


def look_up(bits: np.ndarray, rank: np.ndarray, sizes: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Number of each hash in the minimal perfect hash; -1, or any number, for hashes that were not in it."""
    out = np.full(len(h), -1, np.int64)
    left, start = np.arange(len(h)), 0
    for level, size in enumerate(sizes):
        if not len(left):
            break
        slot = start + _level_slots(h[left], level, size)
        found = bits[slot]
        out[left[found]] = rank[slot[found]]
        left, start = left[~found], start + size
    return out


def build_index(docs: DataFrame, text: str = "text", min_docs: int = 10) -> tuple[str, int]:
    """Write the index of all lines found in at least ``min_docs`` documents; its folder and number of shards.

    Each row of ``docs`` counts as a document; a line that repeats inside one counts once there.
    Map tasks count their own documents first, so a line that most documents hold costs one row per task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for value in batch.column(0):
                if (whole := value.as_buffer()) is not None:
                    lines = {k for x in whole.to_pybytes().split(b"\n") if (k := x.strip(SPACE).lower())}
                    hashes += map(xxhash.xxh3_128_digest, lines)
            found = np.frombuffer(b"".join(hashes), ">u8").reshape(-1, 2)
            both = np.ascontiguousarray(found[:, ::-1].astype(np.uint64))
            both, n = np.unique(both, axis=0, return_counts=True)
            yield pa.record_batch({"h": both[:, 0].view(np.int64) if len(both) else np.empty(0, np.int64),
                                   "print": both[:, 1].astype(np.uint64).view(np.int64), "n": n.astype(np.int64)})

    counted = (docs.select(F.col(text).cast("string")).where(F.length(text) > 0)
               .mapInArrow(count, "h long, print long, n long")
               .groupBy("h", "print").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs))
    shared = store.save(counted, "shared-lines")
    shards = max(1, math.ceil(shared.count() / KEYS_PER_SHARD))
    folder = store.new_folder(docs.sparkSession, "line-index")

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("h")
        h = rows.h.to_numpy().view(np.uint64)
        bits, sizes = build_hash(h)
        place = look_up(bits, np.cumsum(bits) - 1, sizes, h)
        prints, counts = np.empty(len(h), np.int64), np.empty(len(h), np.int64)
        prints[place], counts[place] = rows.print.to_numpy(), rows.n.to_numpy()
        return pd.DataFrame({"shard": [key[0]], "bits": [np.packbits(bits).tobytes()], "sizes": [sizes.tobytes()],
                             "prints": [prints.tobytes()], "counts": [counts.tobytes()]})

    (shared.withColumn("shard", F.pmod("h", F.lit(shards)))
     .groupBy("shard").applyInPandas(build, "shard long, bits binary, sizes binary, prints binary, counts binary")
     .write.partitionBy("shard").parquet(folder))
    return folder, shards


class _Index:
    """The shards of a written index, of which a task holds a few at a time."""

    def __init__(self, folder: str, shards: int):
        self.folder, self.shards, self.held = folder, shards, OrderedDict()

    def _shard(self, k: int):
        if k not in self.held:
            fs, path = store.filesystem(f"{self.folder}/shard={k}")
            files = [f.path for f in fs.get_file_info(store.pafs.FileSelector(path, allow_not_found=True))
                     if f.path.endswith(".parquet")]
            self.held[k] = None
            if files:
                row = pq.read_table(files[0], filesystem=fs, partitioning=None).to_pylist()[0]
                sizes = np.frombuffer(row["sizes"], np.int64)
                bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sizes.sum()).astype(bool)
                self.held[k] = (bits, np.cumsum(bits) - 1, sizes, np.frombuffer(row["prints"], np.int64),
                                np.frombuffer(row["counts"], np.int64))
            if len(self.held) > CACHED_SHARDS:
                self.held.popitem(last=False)
        self.held.move_to_end(k)
        return self.held[k]

    def counts(self, h: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """Document count of each line; 0 for lines that are not in the index."""
        out = np.zeros(len(h), np.int64)
        shard = h % self.shards  # of signed hashes, as pmod has it
        for k in np.unique(shard):
            if (held := self._shard(int(k))) is not None:
                at = np.flatnonzero(shard == k)
                bits, rank, sizes, stored, n = held
                place = look_up(bits, rank, sizes, h[at].view(np.uint64))
                hit = (place >= 0) & (stored[place] == prints[at])
                out[at[hit]] = n[place[hit]]
        return out


def drop_shared_lines(docs: DataFrame, text: str = "text", min_docs: int = 10) -> DataFrame:
    """``docs`` with every line removed whose key is in at least ``min_docs`` documents.

    All columns stay; the text is replaced, and ``n_lines`` (before) and ``n_dropped`` are added (columns of
    these names are replaced).  Lines with an empty key always stay.  A NULL text stays NULL and counts as
    one line; a document that loses all its lines keeps an empty text.
    """
    folder, shards = build_index(docs, text, min_docs)

    @F.pandas_udf("kept string, n_lines long, n_dropped long")
    def strip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = _Index(folder, shards)
        for texts in batches:
            lines = [(t or "").encode("utf-8", "surrogatepass").split(b"\n") for t in texts]
            keys = [x.strip(SPACE).lower() for own in lines for x in own]
            found = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").reshape(-1, 2).astype(np.uint64)
            n = index.counts(np.ascontiguousarray(found[:, 1]).view(np.int64),
                             np.ascontiguousarray(found[:, 0]).view(np.int64))
            drop = ((n >= min_docs) & np.fromiter(map(len, keys), np.int64, len(keys)).astype(bool)).tolist()
            at, rows = 0, []
            for own, whole in zip(lines, texts):
                gone = drop[at:at + len(own)]
                at += len(own)
                if any(gone):
                    whole = b"\n".join(x for x, g in zip(own, gone) if not g).decode("utf-8", "surrogatepass")
                rows.append((whole, len(own), sum(gone)))
            yield pd.DataFrame(rows, columns=["kept", "n_lines", "n_dropped"])

    others = [c for c in docs.columns if c not in (text, "n_lines", "n_dropped", "_stripped")]
    out = docs.withColumn("_stripped", strip(F.col(text).cast("string")))
    return out.select(*[F.col("_stripped.kept").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns
                        if c == text or c in others], "_stripped.n_lines", "_stripped.n_dropped")
