"""Declared-schema scans of the landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loadlens import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` below ``base``: ``name.parquet`` if present, else ``name``."""
    base = base.rstrip("/")
    if "://" in base and not base.startswith("file:"):
        return f"{base}/{name}.parquet"
    local = base[5:] if base.startswith("file:") else base
    if os.path.exists(f"{local}/{name}.parquet") or not os.path.exists(f"{local}/{name}"):
        return f"{base}/{name}.parquet"
    return f"{base}/{name}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan a landed table with its declared schema.

    Only the columns an operator uses are read: Catalyst prunes the rest at the
    Parquet scan, so the wide ``raw_json`` column costs nothing unless asked for.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables in one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
