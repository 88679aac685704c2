"""Aligned tokens against tokenising and comparing whole texts."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import pytest

from loadlens.llm import alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "a", "  two  blanks ", "tab\t and\n\n  lines \r\n end\n", "It's 1234,5 <|endoftext|> <s>x</s> <0x0A>", "has ▁ inside",
         "日本語 テスト　全角 🙂🙂 é  x", "\x00 \x1c . \x1d", "q" * 3000, "It's 1234,5", "It's 1234,5"]


def plain(tokenizers, text: str | None) -> tuple:
    """``(n_a, n_b, groups, links)`` by walking over both sequences of the whole text."""
    if not text:
        return 0, 0, "", []
    a, b = tokenizers.a.encode(" " + text, add_special_tokens=False).ids, tokenizers.b.encode(text)
    x, y = ([own[i] for i in ids] for own, ids in ((tokenizers.a_bytes, a), (tokenizers.b_bytes, b)))
    if not (" " + text).encode() == b"".join(x) == b"".join(y):
        return 0, 0, "", []
    x, y = (list(itertools.accumulate(map(len, t))) for t in (x, y))
    cuts = [0, *sorted(set(x) & set(y))]
    groups = ["|".join(",".join(str(i) for i, e in zip(ids, ends) if low < e <= high) for ids, ends in ((a, x), (b, y)))
              for low, high in zip(cuts, cuts[1:])]
    links = [(i, j) for i, s, e in zip(a, [0, *x], x) for j, t, f in zip(b, [0, *y], y) if max(s, t) < min(e, f)]
    return len(a), len(b), ";".join(groups), links


def test_shared_ends_are_all_found():
    r = random.Random(3)
    for n in (0, 1, 2, 30, 400):
        a, b = (sorted(r.sample(range(500), n)) for _ in range(2))
        assert alignment.shared_ends(a, b) == [i for i, x in enumerate(a) if x in b]


@pytest.mark.parametrize("held", [alignment.PAIRS_HELD, 5])  # with 5, nearly all links are joined
def test_alignment_equals_whole_texts(spark, held, monkeypatch):
    monkeypatch.setattr(alignment, "TEXTS", 3)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int").coalesce(1)
    tokenizers = alignment._tokenizers(*FILES)
    wanted = [plain(tokenizers, t) for t in TEXTS]
    count = Counter(link for *_, links in wanted for link in links)
    most = defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: r for r in alignment.rate(alignment.align(docs, *FILES), FILES[1], held).collect()}
    for i, (n_a, n_b, groups, links) in enumerate(wanted):
        r = got[i]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (n_a, n_b, groups, len(links)), repr(TEXTS[i])
        assert (r.n_groups, r.count_sum) == (len(groups.split(";")) if groups else 0, sum(count[x] for x in links))
        assert r.n_best == sum(count[x] == most[x[1]] for x in links)
    assert alignment.rate(alignment.align(docs.limit(0), *FILES), FILES[1]).count() == 0
