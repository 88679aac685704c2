"""Importance resampling against plain hashing of word runs."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadlens.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = ["The cat, the CAT; und die Kätzchen 42x", None, "", " .. ", "日本 語 a", "x" * 70_000 + " y\x85z\xa0 w", "a b c d e f g"]


def plain_runs(text: str | None, most: int) -> list[int]:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(w[i:i + n]).encode()) for n in range(1, most + 1) for i in range(len(w) - n + 1)]


@pytest.mark.parametrize("most", [1, 3])
def test_scanned_runs_have_the_checksums_of_their_text(most, monkeypatch):
    monkeypatch.setattr(importance, "WORDS_HELD", 12)  # so that the automaton starts anew in between
    scanner = importance.WordScanner()
    for texts in (TEXTS, TEXTS[::-1], TEXTS[:1]):
        got = [importance.runs(p, most).tolist() for p in scanner.scan(texts)]
        assert got == [plain_runs(t, most) for t in texts]


def test_draw_equals_a_plain_count(spark):
    texts = TEXTS + [f"{'apple pie' if i % 3 else 'steel beam'} {i % 7} and more of it" for i in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    target = spark.createDataFrame([("Apple pie",), (None,)], "text string")
    got = {r.doc_id: r for r in importance.draw(docs, target, words=2, buckets=50, percent=20, least_words=5).collect()}
    own = {i: [c % 50 for c in plain_runs(t, 2)] for i, t in enumerate(texts)}
    s, t = Counter(b for x in own.values() for b in x), Counter(c % 50 for c in plain_runs("Apple pie", 2))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)}
    assert {i: (r.n_features, r.weight) for i, r in got.items()} == {i: (len(x), sum(gain[b] for b in x)) for i, x in own.items()}
    able = sorted((i for i, x in enumerate(texts) if len(plain_runs(x, 1)) >= 5), key=lambda i: (-got[i].score, i))
    drawn = able[:len(able) * 20 // 100]
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: n for n, i in enumerate(drawn, 1)}
    assert np.mean([got[i].weight for i in drawn]) > np.mean([got[i].weight for i in able])
    assert importance.draw(docs.limit(0), target.limit(0)).count() == 0


def test_every_text_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        reads.add(1)
        return text

    docs = spark.range(40).select(F.col("id").alias("doc_id"), read(F.concat(F.lit("apple pie "), "id")).alias("text"))
    drawn = importance.draw(docs, spark.createDataFrame([("apple",)], "text string"), least_words=1)
    assert drawn.where("rank is not null").count() == 4
    assert reads.value == 40


def test_portions_keep_all_texts_in_order(monkeypatch):
    monkeypatch.setattr(importance, "PORTION", 10)
    texts = [None, "abc", "", "x" * 35, None, "abcdefg", "hij", "k"]
    parts = list(importance.portions(texts))
    assert sum(parts, []) == texts and len(parts) > 2
    assert list(importance.portions([])) == [[]]
