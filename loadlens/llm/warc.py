"""Deterministic WARC archives: written shard by shard in key order, and read back.

The same rows always give the same files, byte for byte, however Spark spreads the
work: shards are ranges of keys, cut by the payload bytes between sampled keys; records are sorted
by key inside a shard, and every header and digest is made anew from the payload.  A task
writes under a temporary name of its own and renames a finished file, so a repeated or
speculative task replaces a file by an equal one.  The manifest, a Parquet table written
last, lists the files that belong to the archive; readers take no others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import store

CELLS = 32  # of the key histogram per shard
SHARDS = 128  # at least, so that small archives are written in parallel too
SHARD_BYTES = 1 << 30  # payload per shard
FILE_BYTES = 256 << 20  # compressed size at which a new file begins
REVISIT_BYTES = 1000  # equal payloads from this size on are stored once
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, shard int, records long, first_key long, last_key long, bytes long, sha256 string"
RECORDS = ("key long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def record_id(key: int) -> str:
    """Record id of a key: a version-8 UUID that holds its 64 bits."""
    n = key & 0xFFFFFFFFFFFFFFFF
    return f"<urn:uuid:{uuid.UUID(int=(n >> 16) << 80 | 8 << 76 | (n >> 4 & 0xFFF) << 64 | 2 << 62 | n & 0xF)}>"


def key_of(record: str) -> int:
    """The key in a record id."""
    n = uuid.UUID(record.strip("<>")[9:]).int
    key = (n >> 80) << 16 | (n >> 64 & 0xFFF) << 4 | n & 0xF
    return key - (1 << 64) if key >> 63 else key


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of the record ``refers_to`` without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    url = None if url is None else "".join(url.split())
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", record_id(key)),
            ("WARC-Date", date), ("WARC-Target-URI", url or record_id(key)[1:-1]),
            ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", _digest(payload)),
            ("WARC-Block-Digest", _digest(block)), ("Content-Length", len(block))]
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", record_id(refers_to))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return gzip.compress(text.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n", 6, mtime=0)


class _ShardWriter:
    """Files of one shard, rolled by compressed size."""

    def __init__(self, folder: str, shard: int, file_bytes: int):
        self.fs, self.path = store.filesystem(folder)
        self.fs.create_dir(self.path, recursive=True)
        self.shard, self.file_bytes, self.count, self.out = shard, file_bytes, 0, None

    def write(self, key: int, data: bytes) -> Iterator[tuple]:
        if self.out is not None and self.size + len(data) > self.file_bytes:
            yield self.close()
        if self.out is None:
            self.name = f"{self.shard:06d}-{self.count:05d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.sha = self.fs.open_output_stream(self.temporary, compression=None), hashlib.sha256()
            self.records, self.size, self.first = 0, 0, key
        self.out.write(data)
        self.sha.update(data)
        self.records, self.size, self.last = self.records + 1, self.size + len(data), key

    def close(self) -> tuple:
        self.out.close()
        self.out, self.count = None, self.count + 1
        self.fs.move(self.temporary, f"{self.path}/{self.name}")
        return self.name, self.shard, self.records, self.first, self.last, self.size, self.sha.hexdigest()


def _sharded(rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """``rows`` dealt out by ``shard``: ranges of keys that hold about equal payload bytes."""
    total = payloads.agg(F.sum(F.length("payload"))).first()[0]
    if total is None:
        return rows.withColumn("shard", F.lit(0)).repartition(1)
    shards = max(SHARDS, -(-total // SHARD_BYTES))
    # The keys with the smallest hashes are an even sample, and the same one however the rows are spread.
    sample = payloads.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(CELLS * shards)
    borders = sorted({float(r.key) for r in sample.collect()})
    cells = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol="at", outputCol="cell")
    sizes = payloads.select(F.col("key").cast("double").alias("at"), F.length("payload").alias("size"))
    cell = sorted(cells.transform(sizes).groupBy("cell").agg(F.sum(F.col("size") + 500).alias("bytes")).collect())
    weight = np.array([c.bytes for c in cell], float)
    shard = ((np.cumsum(weight) - weight / 2) * shards / weight.sum()).astype(int)
    table = rows.sparkSession.createDataFrame([(c.cell, int(s)) for c, s in zip(cell, shard)], "cell double, shard int")
    joined = cells.transform(rows.withColumn("at", F.col("key").cast("double"))).join(F.broadcast(table), "cell")
    return joined.drop("at", "cell").repartition(int(shards), "shard")  # the table has a few rows per gigabyte


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
          date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a WARC record per row below ``folder``, which must be new, and return the manifest.

    The payload is the text in UTF-8 (or the bytes of a binary column); NULL is an empty one.  Keys are whole numbers;
    rows without one are left out, as records are named by it.
    Among records with equal payloads of at least ``REVISIT_BYTES`` that with the largest key is a response and
    the others are revisits of it.  A NULL or empty URL is replaced by the record's own id, and white space in URLs is
    dropped.  Rows that repeat are written again.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")).where("key is not null")
    large = rows.where(F.length("payload") >= REVISIT_BYTES).select("key", F.sha1("payload").alias("sha1"))
    kept = large.groupBy("sha1").agg(F.max("key").alias("kept"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(kept, "sha1").where("key < kept").select("key", "kept", "sha1").distinct()
    # A revisit's notice travels with the records and is sorted right before its own.
    both = rows.withColumns({"kept": F.lit(None).cast("long"), "sha1": F.lit(None).cast("string")}).unionByName(
        revisits, allowMissingColumns=True)
    both = _sharded(both, rows).sortWithinPartitions(
        "shard", "key", F.col("sha1").asc_nulls_last(), "url", "payload")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, done, notices = None, [], (None, {})
        for batch in batches:
            for s, k, u, data, kept_key, sha in zip(batch.shard.tolist(), batch.key.tolist(), batch.url, batch.payload,
                                                    batch.kept, batch.sha1):
                if notices[0] != k:
                    notices = (k, {})
                if sha is not None:
                    notices[1][sha] = int(kept_key)
                    continue
                if writer is None or writer.shard != s:
                    done += [writer.close()] if writer else []
                    writer = _ShardWriter(folder, s, file_bytes)
                data = bytes(data)
                refers = notices[1].get(hashlib.sha1(data).hexdigest()) if notices[1] else None
                done += writer.write(k, record(k, u, data, refers, date))
        done += [writer.close()] if writer else []
        yield pd.DataFrame(done, columns=[c.split()[0] for c in MANIFEST.split(", ")])

    # Doubles hold no 64-bit keys, so a missing one must not turn the column into doubles.
    both.withColumn("kept", F.col("kept").cast("string")).select("shard", "key", "url", "payload", "kept", "sha1").mapInPandas(
        run, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        head = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "surrogatepass").partition(":")
            head[name.strip().lower()] = value.strip()
        yield head, stream.read(int(head["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record does not end where its length says")


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of an archive that ``write`` finished: see ``RECORDS``.

    ``payload_bytes`` and ``payload_digest`` (lower-case hex SHA-1) are those of the full payload; for revisits, which
    hold none, they come from the record's headers.  A payload that does not fit its digest stops the job.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for name in batch.file:
                fs, path = store.filesystem(f"{folder}/{name}")
                rows, held = [], 0
                with fs.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for head, block in _records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
                        digest, revisit = head["warc-payload-digest"], head["warc-type"] == "revisit"
                        if not revisit and (_digest(payload) != digest or len(payload) != size):
                            raise ValueError(f"damaged payload in {name}: {head['warc-record-id']}")
                        uri = head["warc-target-uri"]
                        rows.append((key_of(head["warc-record-id"]), None if uri == head["warc-record-id"][1:-1] else uri,
                                     head["warc-type"], size, base64.b32decode(digest[5:]).hex(),
                                     key_of(head["warc-refers-to"]) if revisit else None,
                                     payload if payloads and not revisit else None))
                        held += len(payload) if payloads else 0
                        if len(rows) == 5000 or held > 32 << 20:
                            yield _frame(rows, names)
                            rows, held = [], 0
                yield _frame(rows, names)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, min(files.count(), 4096)), "file").mapInPandas(run, RECORDS)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    frame["refers_to"] = pd.array([r[5] for r in rows], dtype="Int64")
    return frame
