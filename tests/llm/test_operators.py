"""The corpus operators on small rows built here, against plain versions; odd rows are in every table."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
from array import array

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loadlens.llm import decontaminate, language, lines, maintext, neardup, packing, quality, search, store, toxicity, warc

SCHEMA = "doc_id long, text string, signature string"  # an extra column whose name an operator uses itself


def words(seed: int, n: int, alphabet: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(alphabet) for _ in range(r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", "  \n ", "one two", "One  TWO", "word"] + [words(i, 40) for i in range(20)]
    texts += [words(3, 40) + " end", words(4, 3000), "\n".join(["Shared line", words(5, 9)]), " shared LINE \nown"]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs):
    rows = docs.collect()
    sets = {}
    for r in rows:
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, words=3, percent=85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_texts_that_no_pair_needs_are_dropped_before_the_shuffle(spark):
    rows = spark.range(1000).selectExpr("id", "repeat(cast(id AS string), 9) AS text")
    ids = spark.range(0, 1000, 100).union(spark.range(0, 1000, 500))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more ids than can be broadcast
    try:
        found = neardup._only(rows, ids)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")  # the outer join comes first
        assert sorted(r.id for r in found.collect()) == list(range(0, 1000, 100))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shared_lines_equal_a_plain_count(docs):
    rows = docs.collect()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    n = collections.Counter(k for r in rows for k in {key(x) for x in (r.text or "").split("\n")})
    got = {r.doc_id: r for r in lines.drop_shared_lines(docs, min_docs=2).collect()}
    for r in rows:
        own = (r.text or "").split("\n")
        kept = [x for x in own if not key(x) or n[key(x)] < 2]
        assert (got[r.doc_id].text or "", got[r.doc_id].n_dropped) == ("\n".join(kept), len(own) - len(kept))
    assert got[0].text is None and got[0].signature == "x"


@pytest.mark.parametrize("setting", [{}, {"terms": 10_000}])
def test_search_equals_scoring_every_document(docs, setting):
    rows = {r.doc_id: collections.Counter((r.text or "").lower().split()) for r in docs.collect()}
    rows = {i: c for i, c in rows.items() if c}
    df = collections.Counter(w for c in rows.values() for w in c)
    average = sum(c.total() for c in rows.values()) / len(rows)
    idf = {w: math.log1p((len(rows) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    found = collections.defaultdict(list)
    for r in search.top_k(docs, docs, k=5, **setting).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.score)
    assert set(found) == set(rows)
    for q, terms in rows.items():
        scores = [sum(idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / average)) for w in terms if w in c)
                  for c in rows.values()]
        assert found[q] == pytest.approx(sorted((s for s in scores if s), reverse=True)[:5])


def test_thresholds_from_samples_lose_no_result(spark, monkeypatch):
    rows = [(i, words(i % 150, 30 + i % 7) + " " + words(1000 + i % 11, 20)) for i in range(400)]  # copies tie, ids break ties
    rows += [(i, "same text in very many rows") for i in range(400, 600)] + [(600, None), (601, ""), (7, "a repeated key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    asked = docs.where("doc_id % 3 = 0")
    whole = sorted(search.top_k(docs, asked, k=4).collect())
    monkeypatch.setattr(search, "SMALLEST", 20)
    assert sorted(search.top_k(docs, asked, k=4).collect()) == whole
    ties = [r.doc_id for r in whole if r.query_id == 402]
    assert ties == [400, 401, 402, 403]
    assert search.top_k(docs.limit(0), asked).count() == search.top_k(docs, asked.limit(0)).count() == 0


def test_edited_passages_are_found_in_place(spark):
    item, other = words(100, 40), words(101, 40)
    edited = item[:50].upper() + "zz" + item[52:90] + item[92:]
    docs = spark.createDataFrame([(1, words(1, 50) + " " + edited + "\n" + words(2, 50)), (2, words(3, 99)), (3, None), (4, "")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "short")], "item_id long, text string")
    (hit,) = decontaminate.find_passages(docs, benchmark).collect()
    assert (hit.doc_id, hit.item_id) == (1, 7) and 0 < hit.edits <= 4
    assert docs.first().text[hit.start:hit.end] == edited


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    items = {i: words(200 + i, 30) for i in range(12)}
    docs = spark.createDataFrame([(i, words(i, 40) + " " + items[i] + " " + items[(i + 5) % 12]) for i in items],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    whole = sorted(decontaminate.find_passages(docs, benchmark).collect())
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 500)
    assert sorted(decontaminate.find_passages(docs, benchmark).collect()) == whole
    assert {(r.doc_id, r.item_id) for r in whole} == {(i, j) for i in items for j in (i, (i + 5) % 12)}
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0
    assert decontaminate.find_passages(docs.limit(0), benchmark).count() == 0


def test_a_far_key_leaves_the_shards_even(spark):
    pages = spark.range(5000).selectExpr("id AS page_id", "'u' AS url", "repeat('x', 100) AS html").union(
        spark.createDataFrame([(2**62, "far", "x"), (None, "no key", "x")], "page_id long, url string, html string"))
    files = warc.write(pages, store.new_folder(spark, "archive-test")).orderBy("first_key").collect()
    assert sum(f.records for f in files) == 5001 and max(f.records for f in files) < 200
    assert all(a.last_key < b.first_key for a, b in zip(files, files[1:]))
    assert warc.write(pages.limit(0), store.new_folder(spark, "archive-test")).count() == 0


def test_archive_round_trip_is_deterministic(spark):
    big = "é" * 600
    rows = [(5, "http://a/", big), (-3, None, big), (9, "http://b/", "x"), (2**62, "http://c/", "x"), (7, "u", None), (8, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [store.new_folder(spark, "archive-test") + str(i) for i in range(2)]
    first, second = (sorted(warc.write(p, f).collect()) for p, f in zip((pages, pages.orderBy("url").repartition(3)), folders))
    assert first == second
    got = {r.key: r for r in warc.read(spark, folders[0]).collect()}
    for key, url, html in rows:
        data = (html or "").encode()
        r = got[key]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert r.refers_to == (8 if key in (5, -3) else None)
        assert r.payload is None if r.refers_to else bytes(r.payload) == data


def test_pieces_cover_each_document_once():
    for length in (1, 63, 64, 2047, 2048, 2049, 5000):
        pieces = packing.cut(length, 2048)
        assert sum(pieces) == length and max(pieces) <= 2048
    packer, out = packing._Packer(2048, 0), []
    for i in range(300):
        for n in packing.cut(17 * i + 1, 2048):
            out += packer.add((n, i))
    out += packer.rest()
    assert sum(p[0] for p in out) == sum(17 * i + 1 for i in range(300))
    ends = collections.defaultdict(int)
    for n, _, sequence, offset in out:
        assert offset == ends[sequence]
        ends[sequence] += n
    assert max(ends.values()) <= 2048


def test_main_text_leaves_out_boilerplate():
    page = ("<html><head><title>t</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B"
            "</h1><p>Some   <b>long</b> text of the page.<p>End.<aside>More</aside></article><div id=comments>First!</div>"
            "<footer>(c)</footer>")
    assert maintext.main_text(page) == "A & B\n\nSome long text of the page.\n\nEnd."
    assert maintext.main_text(None) == maintext.main_text("") == maintext.main_text("<p") == ""


def test_main_text_keeps_short_parts_beside_long_ones():
    menu = "<div><a href=/a>Home</a> <a href=/b>News</a> <a href=/c>About</a></div>"
    long, short = [f"<p>{words(i, 60)}</p>" for i in range(30)], "<p>A short part.</p>"
    page = f"<body>{menu}<div><div><h1>Title</h1></div><section>{''.join(long)}</section><section>{short}</section></div>"
    text = maintext.main_text(page).split("\n\n")
    assert text == ["Title", *(words(i, 60) for i in range(30)), "A short part."]
    several = f"<article>{''.join(long)}</article><article>{short}</article>"
    assert maintext.main_text(several).endswith("\n\nA short part.")


def test_main_text_of_pages_whose_layout_has_marked_names():
    article = "<article class='post category-social'><p>The text.</p></article>"
    assert maintext.main_text(f"<div id=page class='site has-sidebar'>{article}<div class=cookie-notice>Ok?</div></div>") == "The text."
    assert maintext.main_text(f"<div class=widget>{article}<div class=ad>Buy</div></div>") == "The text."
    assert maintext.main_text(f"{article}<div id=comments><article>{words(1, 50)}</article></div>") == "The text."


def test_main_text_of_pages_with_left_out_tags():
    text = words(1, 30)
    assert maintext.main_text(f"<html><head><title>t</title><script>x</script><p>{text}</p>") == text
    assert maintext.main_text(f"<head><meta a=b><body><article>{text}</article>") == text
    assert maintext.main_text(f"<p>{text}</p><!-- oops <p>rest</p> <b>") == text


def test_dense_lines_tell_if_articles_are_the_content():
    teasers = "".join(f"<article><a href=/{i}>Read {i}</a></article>" for i in range(4))
    body = "".join(f"<p>{words(i, 60)}</p>" for i in range(5))
    assert maintext.main_text(f"<body><div>{body}</div><div>{teasers}</div>").startswith(words(0, 60))


def test_packed_texts_have_the_ids_of_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " ", "It's a TEST's ,x.", "ABC déjà <|endoftext|> x!", "12ab cd3\t\n\x00|", "don't. won't,", "ſ K İ", "日本 語。",
             words(1, 3000), words(2, 50) + "\u2003" + words(3, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found, ends = collections.defaultdict(bytes), collections.Counter()
    for r in packing.pack(docs, path).orderBy("doc_id", "start").collect():
        assert r.start * 4 == len(found[r.doc_id]) and len(r.ids) == 4 * r.length
        found[r.doc_id] += bytes(r.ids)
        ends[r.sequence_id] += r.length
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert found[i] == array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]).tobytes()
    assert max(ends.values()) <= 2048
    assert packing.pack(docs.limit(0), path).count() == 0


def test_words_are_tokenised_once_whatever_their_case_and_punctuation(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 60)  # old words go several times
    cache = packing.WordCache(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["H\u0331 h\u0331 ΟΔΟΣ ΟΔΟΣ. İ, İ!! Été... Don't'. x<|endoftext|>. <|ENDOFTEXT|> 12, ½?", *(words(i, 20) for i in range(9))]
    for _ in range(2):
        for text, ids in zip(texts, cache.ids(texts[:1]) + [cache.ids([t])[0] for t in texts[1:]]):
            assert ids == array("I", cache.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
    cache.ids(["été summer"])
    asked = []
    monkeypatch.setattr(cache, "_tokenise", lambda own, *_: asked.extend(own) or cache.known.update(dict.fromkeys(own, b"")))
    cache.ids(["ÉTÉ!!! Summer,"])
    assert set(asked) == {"!!!", ","}


def test_a_mark_behind_a_word_makes_no_other_word_of_it(monkeypatch):
    cache = packing.WordCache(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    asked, learn = [], cache._learn
    monkeypatch.setattr(cache, "_learn", lambda own: asked.append(own) or learn(own))
    text = "Été, warm; été. Warm!\nwarm.., 3. it's: été"
    assert cache.ids([text, "", " "]) == [array("I", cache.tokenizer.encode(t, add_special_tokens=False).ids).tobytes()
                                          for t in (text, "", " ")]
    assert asked == [{"été", "warm", "warm..,", "3.", "it's", ",", ";", ".", "!", ":", ""}]
    assert cache.ids([" ", ""]) == [b"", b""] and cache.ids([]) == []


def test_learned_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        found = table.select(language.fit(table).predict(F.col("text")).alias("f")).collect()
        assert {(r.f.lang, r.f.score) for r in found} <= {("und", 0)}
        labels = table.selectExpr("doc_id", "int(null) as quality")
        assert {r.s for r in table.select(quality.fit(table, labels).score(F.col("text")).alias("s")).collect()} <= {0.5}


def test_misspelled_terms_match_and_quotes_are_told():
    matcher = toxicity.Matcher(toxicity.build_automaton(["fool", "stupid", "brain*"]))
    kinds = [k for k, _ in matcher.matches("a stupid stupd stuupid st0pid fools brainless stud")]
    assert kinds == [2, 3, 3, 3, 4]
    assert matcher.matches('he said "stupid" twice')[0] == (2, True)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Learned from random words and invented terms: some rare, one mostly in copies of one text, one in several forms."""
    texts = [words(i, 12) for i in range(5200)]
    for term, first, n in (("zumpet", 0, 100), ("quibbet", 100, 10), ("dwomlik", 110, 10), ("blargon", 200, 40),
                           ("blargons", 240, 40), ("blargonic", 280, 40)):
        for i in range(first, first + n):
            texts[i] = f"{texts[i]} {term} {words(i + 9000, 3)}"
    rows = [(i, t, int(i < 1200)) for i, t in enumerate(texts)] + [(10_000 + i, texts[0], 1) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))


def test_rare_and_copied_terms_are_learned(toxicity_model):
    assert {"zumpet", "quibbet", "dwomlik"} <= set(toxicity_model.terms)


def test_misspelled_words_of_a_stem_match(toxicity_model):
    assert "blargon*" in toxicity_model.terms
    stem = 2 * toxicity_model.terms.index("blargon*")
    matcher = toxicity.Matcher(toxicity.build_automaton(toxicity_model.terms, toxicity_model.forms))
    kinds = [k for k, _ in matcher.matches("blargonish blragon blagons blargonic blrgonic largo")]
    assert kinds == [stem, stem + 1, stem + 1, stem, stem + 1]


def test_misspelled_rare_terms_add_up(spark, toxicity_model):
    texts = spark.createDataFrame([(0, "a quibet b"), (1, "a quibet b dwomlic"), (2, "a quibbet b")], "i int, text string")
    scores = [r.s for r in texts.orderBy("i").select(toxicity_model.score(F.col("text")).alias("s")).collect()]
    assert 0.03 < scores[0] < 0.5 < min(scores[1:])


def test_learned_operators_on_held_out_rows(spark):
    rows = [(i, words(i, 30, "abcde" if i % 2 else "vwxyz"), "p" if i % 2 else "q") for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, "p"), (901, "12 !", "q")], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 150"))
    got = {r.doc_id: r.f for r in docs.select("doc_id", model.predict(F.col("text")).alias("f")).collect()}
    assert all(got[i].lang == lang for i, _, lang in rows) and got[900].lang == got[901].lang == "und"

    junk = docs.withColumn("text", F.when(F.col("doc_id") % 4 == 0, F.upper("text")).otherwise(F.col("text")))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality")).where("doc_id < 150")
    scores = junk.select("doc_id", quality.fit(junk, labels).score(F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert all((r.s >= 0.5) == (r.doc_id % 4 != 0) for r in scores if r.doc_id < 900)


def test_rare_languages_are_learned(spark):
    rows = [(i, words(i, 20, "abcde" if i % 2 else "vwxyz"), "p" if i % 2 else "q") for i in range(3000)]
    rows += [(i, words(i, 20, "klmno"), "r") for i in range(3000, 3003)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, rows=60)
    rare = docs.where("lang = 'r'").select(model.predict(F.col("text")).alias("f")).collect()
    assert model.languages == ["p", "q", "r"] and all(r.f.lang == "r" for r in rare)


def test_chains_of_copies_just_around_the_threshold(spark):
    """Many copies, each with edits of its own, so that most pairs lie below the threshold and some just above."""
    r, text = random.Random(5), words(7, 120).split()
    rows = []
    for i in range(150):
        copy = list(text)
        for at in r.sample(range(120), r.choice([1, 2, 3, 4])):
            copy[at] = r.choice(["x", "y", f"own{i}"])
        rows.append((i, " ".join(copy)))
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in (t.split() for _, t in rows)]
    group = list(range(len(rows)))
    for a, s in enumerate(sets):
        for b in range(a):
            if 100 * len(s & sets[b]) >= 85 * len(s | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 150
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85).collect()
    assert {x.doc_id: x.component_id for x in found} == dict(enumerate(group))
