"""The corpus operators applied to a folder of tables, one function of ``(spark, tables_folder)`` each.

Folders hold ``documents`` (``doc_id, text, lang, source, n_chars``), ``labels`` (``doc_id, quality, toxic``), ``pages``
(``page_id, url, html``) and ``benchmark`` (``item_id, text``) as Parquet.  The learning jobs set part of
the labelled rows aside by a checksum of ``doc_id`` and flag these rows as ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import (alignment, decontaminate, importance, language, lines, maintext, neardup, packing, quality,
                          search, sharding, store, toxicity, warc)

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their place and number of edits."""
    return decontaminate.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _labelled_scores(spark: SparkSession, folder: str, label: str, held_out: Column, fit) -> DataFrame:
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    return _labelled_scores(spark, folder, "toxic", _fold(5) == 0, toxicity.fit)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    return _labelled_scores(spark, folder, "quality", _fold(3) == 1, quality.fit)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the lines that at least ten documents share."""
    kept = lines.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth document, the ten documents that match its whole text best."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return search.top_k(docs, docs.where("doc_id % 50 = 0"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike; one of each group is kept."""
    found = neardup.near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as a WARC archive and list its records as read back."""
    archive = store.new_folder(spark, "archive")
    warc.write(_table(spark, folder, "pages"), archive)
    return warc.read(spark, archive, payloads=False).select(
        F.col("key").alias("page_id"), "url", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents as they lie in token sequences of at most 2048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", maintext.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 24 shards of equally many rows; copies of a text share a shard while it has room."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content"))
    return sharding.assign(docs, 24, group="content", key="doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its links are in the corpus."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    aligned = alignment.align(_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return alignment.rate(aligned.withColumn("groups_sha256", digest).drop("groups"), files[1])


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by how much its words resemble the benchmark, and a draw of a tenth by these weights."""
    return importance.draw(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), words=1)
