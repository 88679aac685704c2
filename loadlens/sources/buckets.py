"""Tables in key buckets, of which an upsert rewrites only the rows that it and the upserts before it changed.

A version of the table is a manifest: a small JSON file that names, for every bucket, the run that wrote its whole content
and the run that wrote the rows changed since, which take the place of those with the same keys.  A merge reads the buckets
of the batch's keys, writes their changed rows anew, and publishes a manifest that takes all other buckets over from the
version before.  Once the changed rows are half as many as the others, a merge writes whole buckets again, so the work of
many small merges grows with what they change and not with the table.  Earlier versions stay readable, nothing is overwritten, and a
run that stops before its manifest is published leaves no trace that readers see.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadlens.sources.sinks import list_names, open_folder

BUCKETS = 32
BROADCAST_KEYS = 1_000_000  # keys that are sent to every task to pick rows of the table; more are shuffled


class BucketedTable:
    """A table below ``root`` whose rows are dealt to ``buckets`` by a hash of ``keys``.

    The number of buckets is fixed with the first version; choose it so that one bucket is a few hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = BUCKETS):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), list(keys), buckets

    def versions(self) -> list[str]:
        """Published versions, oldest first."""
        return sorted(n.removesuffix(".json") for n in list_names(self.spark, f"{self.root}/manifests") if n.endswith(".json"))

    def manifest(self, version: str | None = None) -> dict | None:
        """``buckets`` (their number), ``schema`` and ``files`` (bucket to its one or two runs) of a version, the latest by default."""
        version = version or (self.versions() or [None])[-1]
        if version is None:
            return None
        fs, path = open_folder(self.spark, f"{self.root}/manifests/{version}.json")
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def read(self, version: str | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """Rows of a version, or only those of some ``buckets``."""
        manifest = self.manifest(version)
        if manifest is None:
            raise LookupError(f"no version of {self.root} is published")
        whole, changed = self._parts(manifest, buckets)
        return whole if changed is None else self._pick(whole, changed, "left_anti").unionByName(changed)

    def create(self, rows: DataFrame, version: str) -> None:
        """Publish ``rows`` as the first version."""
        self._write(rows, version, {"buckets": self.buckets, "schema": rows.schema.jsonValue(), "files": {}})

    def merge(self, batch: DataFrame, apply: Callable[[DataFrame, DataFrame], DataFrame], version: str) -> list[int]:
        """Publish a version with ``apply(stored rows, batch)`` for the batch's keys; gives the buckets that these lie in.

        ``apply`` gets the stored rows with the batch's keys, and must keep every key in its place, as upserts do.
        ``batch`` is read several times and should be a written table.
        """
        manifest = self.manifest()
        touched = [r[0] for r in batch.select(self._bucket(manifest["buckets"])).distinct().collect()]  # at most all buckets
        whole, changed = self._parts(manifest, touched)
        files = dict(manifest["files"])
        if changed is not None and changed.count() * 2 > whole.count():
            stored = self._pick(whole, changed, "left_anti").unionByName(changed)
            rows = apply(stored, batch)
            files = {b: runs for b, runs in files.items() if int(b) not in touched}
        else:
            stored = self._pick(whole, batch, "left_semi")
            if changed is not None:
                stored = self._pick(stored, changed, "left_anti").unionByName(self._pick(changed, batch, "left_semi"))
            rows = apply(stored, batch)
            if changed is not None:
                rows = self._pick(changed, batch, "left_anti").unionByName(rows)
        self._write(rows, version, {**manifest, "files": files})
        return sorted(touched)

    def _parts(self, manifest: dict, buckets: Sequence[int] | None) -> tuple[DataFrame, DataFrame | None]:
        """The whole content of the buckets as last written, and the rows changed since, if any."""
        schema = StructType.fromJson(manifest["schema"])
        runs = {b: r for b, r in manifest["files"].items() if buckets is None or int(b) in buckets}
        whole, changed = ([f"{self.root}/data/{r[i]}/bucket={b}" for b, r in runs.items() if len(r) > i] for i in (0, 1))
        read = self.spark.read.schema(schema).parquet
        return read(*whole) if whole else self.spark.createDataFrame([], schema), read(*changed) if changed else None

    def _pick(self, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
        """``rows`` with (``left_semi``) or without (``left_anti``) the keys of ``others``; they stay where they are if these are few."""
        keys = others.select(*self.keys)
        return rows.join(F.broadcast(keys) if others.count() <= BROADCAST_KEYS else keys, self.keys, how)

    def _bucket(self, n: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(n)).cast("int").alias("bucket")

    def _write(self, rows: DataFrame, version: str, manifest: dict) -> None:
        folder = f"{self.root}/data/{version}"
        rows.withColumn("bucket", self._bucket(manifest["buckets"])).repartition("bucket").write.partitionBy("bucket").parquet(folder)
        new = [n.removeprefix("bucket=") for n in list_names(self.spark, folder) if n.startswith("bucket=")]
        files = manifest["files"]
        text = json.dumps({**manifest, "files": {**files, **{b: [*files.get(b, [])[:1], version] for b in new}}})
        fs, draft = open_folder(self.spark, f"{self.root}/manifests/{version}.draft")
        stream = fs.create(draft, True)
        stream.write(bytearray(text.encode()))
        stream.close()
        fs.rename(draft, open_folder(self.spark, f"{self.root}/manifests/{version}.json")[1])  # readers see it whole or not at all
