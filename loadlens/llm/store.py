"""Intermediate tables and files in the folder that all executors share.

Writing a table and reading it back cuts its lineage: when an executor is
lost, only the work since the written table is repeated.
"""

from __future__ import annotations

import functools

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from loadlens import settings


def new_folder(spark: SparkSession, name: str) -> str:
    """Location of a fresh folder below ``spark.checkpoint.dir``; nothing is created yet."""
    return f"{settings.checkpoint_root(spark)}/loadlens-llm/{name}-{settings.run_id()}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@functools.cache
def _filesystem(scheme: str, authority: str):
    return pafs.FileSystem.from_uri(f"{scheme}://{authority}/")[0]


def filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system of ``uri`` and the path inside it, for use inside tasks.

    Takes local paths, ``file:`` in either spelling, and the remote stores that
    Arrow knows (``hdfs://``, ``s3a://``, ``gs://``).
    """
    if ":" not in uri.split("/", 1)[0]:
        return pafs.LocalFileSystem(), uri
    scheme, rest = uri.split(":", 1)
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    authority, _, path = rest.lstrip("/").partition("/")
    return _filesystem(scheme, authority), path if scheme in ("s3", "gs") and not authority else (
        f"{authority}/{path}" if scheme in ("s3", "gs") else f"/{path}")
