"""From raw documents to training sequences.

``STAGES`` lists the steps in order.  Each is a function of ``(spark, docs, tables_folder)`` that works on all its
predecessor kept; what it returns is written and read back before the next one starts, so a lost executor repeats
one step at most.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import decontaminate, language, lines, neardup, packing, store

LEAST_SCORE = 0.2  # of the recognised language; real text is far above
SHARED_BY = 10  # documents that make a line boilerplate
TOKENIZER = "word_bpe_49k.json"


def recognised_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in a language the labelled documents teach; texts without letters go."""
    found = language.fit(docs).predict(F.col("text"))
    return docs.withColumn("_found", found).where(
        (F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_SCORE)).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the new text."""
    kept = lines.drop_shared_lines(docs, min_docs=SHARED_BY)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group whose five-word shingles are at least 80 % alike."""
    groups = neardup.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = store.save(decontaminate.find_passages(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of at most 2048 tokens, one row per piece of a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", recognised_language),
    ("line_dedup", without_shared_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``; the packed sequences."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store.save(stage(spark, docs, folder), f"stage-{name}")
    return docs
