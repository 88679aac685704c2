"""Toxicity of texts from a learned lexicon, matched with spelling errors.

The terms are learned from labelled texts: words, and stems that several such words
share, which toxic texts use in many different places and clean texts hardly at all.
A trie of the terms is intersected with Levenshtein automata, which gives one
deterministic automaton that accepts every term with its allowed number of edits; all
words of a text run through it at once.

Every match is weighed by how strongly its term and kind (exact or misspelled) marks
toxic texts in the labelled rows, and by its context window: inside quotation marks it
counts as quoted, not as abuse, and adds only a part of its weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.llm import ridge, textcodes

FUZZY_LENGTH = 5  # shorter terms must match exactly
STEM_LENGTH = 4
STEM_WORDS = 3  # learned words that make their common beginning a stem
MIN_TEXTS = 4  # different toxic texts that a term must be in
MIN_CONTEXTS = 4  # different words before a term
BANDS = 6  # texts that share one of so many pairs of smallest word-pair hashes are copies
MIN_ODDS = math.log(50)
MISSPELLED_SHARE = 0.7  # part of its term's weight that a misspelled match has, unless clean texts have it too
WINDOW = 60  # characters searched for quotation marks on either side of a match
QUOTES = ('"', "“”„", "«»")
QUOTED_SHARE = 0.3  # part of its weight that a quoted match keeps
OTHER = 0  # symbol of all characters that no term has


@dataclass
class Automaton:
    """Words within the edit budget of a term. ``accept`` has the term and edits of each state, or -1."""

    symbols: dict[str, int]
    step: np.ndarray
    accept: np.ndarray  # 2 * term + (edits > 0) when a word ends in the state
    stem: np.ndarray  # the same as soon as the state is reached


def build_automaton(terms: list[str], forms: dict[str, int] | None = None) -> Automaton:
    """Determinise the terms' trie together with their Levenshtein automata.

    A term that ends in ``*`` is a stem: every word that begins with it matches, without edits.  Other
    terms match whole words, with one edit (insertion, deletion, substitution, swapped neighbours) from ``FUZZY_LENGTH``
    letters on.  ``forms`` are whole words that match in the same way but count as the term of the given number, so
    misspelled words of a stem are found too.
    When several terms match a word, one without edits wins, then the first.
    """
    symbols = {c: i + 1 for i, c in enumerate(sorted({c for t in [*terms, *(forms or {})] for c in t.rstrip("*")}))}
    children: list[dict[str, int]] = [{}]
    ends: list[dict[str, int]] = [{}]
    long = [False]  # whether the whole word that ends in each node may have edits
    reach = [0]  # longest whole-word term below each node: no edits where none may have them
    for term, number in [*((t, i) for i, t in enumerate(terms)), *(forms or {}).items()]:
        node, word = 0, term.rstrip("*")
        fuzzy = len(word) >= FUZZY_LENGTH and not term.endswith("*")
        reach[0] |= fuzzy
        for c in word:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                ends.append({})
                long.append(False)
                reach.append(0)
            node = children[node][c]
            reach[node] |= fuzzy
        long[node] |= fuzzy
        ends[node].setdefault("*" if term.endswith("*") else "$", number)

    # A state is a set of (node, edits); edits above 1 stand for a swap whose second letter, symbol edits - 1, is to come.
    def closed(states: set[tuple[int, int]]) -> frozenset:
        """With the states that skip one letter of the term."""
        more = {(n, 1) for node, e in states if e == 0 for n in children[node].values() if reach[n]}
        return frozenset(x for x in states | more if x[1] != 1 or (x[0], 0) not in states)

    start = closed({(0, 0)})
    known, todo, rows = {frozenset(): 0, start: 1}, [start], {0: [0] * (len(symbols) + 1)}
    names = {i: c for c, i in symbols.items()}
    while todo:
        state = todo.pop()
        near = {symbols[c] for node, e in state if e < 2 for c in children[node]} | {e - 1 for _, e in state if e > 1}
        near |= {symbols[c] for node, e in state if e == 0 for n in children[node].values() for c in children[n]}
        row = [0] * (len(symbols) + 1)
        for symbol in [OTHER, *sorted(near)]:
            after = set()
            for node, e in state:
                if e > 1:
                    if symbol == e - 1:
                        after.add((node, 1))
                    continue
                nxt = children[node].get(names.get(symbol, ""))
                if nxt is not None and (e == 0 or reach[nxt]):
                    after.add((nxt, e))
                if e == 0 and reach[node]:
                    after.add((node, 1))  # an extra letter in the word
                    for c, n in children[node].items():
                        if c != names.get(symbol) and reach[n]:
                            after.add((n, 1))
                            swapped = children[n].get(names.get(symbol, ""))
                            if swapped is not None and reach[swapped]:
                                after.add((swapped, symbols[c] + 1))
            target = closed(after)
            if target not in known:
                known[target] = len(known)
                todo.append(target)
            if symbol == OTHER:
                row = [known[target]] * len(row)  # as all letters that lead nowhere from here
            row[symbol] = known[target]
        rows[known[state]] = row
    accept, stem = np.full(len(known), -1), np.full(len(known), -1)
    for state, number in known.items():
        whole = [(e, ends[n]["$"]) for n, e in state if "$" in ends[n] and (e == 0 or e == 1 and long[n])]
        if whole:
            e, term = min(whole)
            accept[number] = 2 * term + e
        begun = [ends[n]["*"] for n, e in state if e == 0 and "*" in ends[n]]
        if begun:
            stem[number] = 2 * min(begun)
    return Automaton(symbols, np.array([rows[i] for i in range(len(known))], np.int32), accept, stem)


class Matcher:
    """Runs the words of a text through an automaton."""

    def __init__(self, automaton: Automaton):
        self.a = automaton
        self.classes = np.zeros(0x110000, np.int32)
        for c, i in automaton.symbols.items():
            self.classes[ord(c)] = i

    def matches(self, text: str) -> list[tuple[int, bool]]:
        """``(2 * term + misspelled, quoted)`` of every matching word."""
        c, at = textcodes.fold_with_positions(text)
        if not len(c):
            return []
        gap = np.flatnonzero(c == textcodes.SPACE)
        start, end = np.concatenate(([0], gap + 1)), np.concatenate((gap, [len(c)]))
        symbol = np.append(self.classes[c], 0)
        state, hit, word = np.ones(len(start), np.int32), np.full(len(start), -1), np.arange(len(start))
        place = start.copy()
        while len(word):
            done = place == end[word]
            if done.any():
                final = self.a.accept[state[done]]
                own = word[done]
                hit[own] = np.where((final >= 0) & ((final % 2 == 0) | (hit[own] < 0)), final, hit[own])
                word, state, place = word[~done], state[~done], place[~done]
            state = self.a.step[state, symbol[place]]
            begun = self.a.stem[state]
            if (begun >= 0).any():
                hit[word[begun >= 0]] = begun[begun >= 0]
            alive = state > 0
            word, state, place = word[alive], state[alive], place[alive] + 1
        return [(int(hit[w]), quoted(text, int(at[start[w]]), int(at[end[w] - 1]) + 1)) for w in np.flatnonzero(hit >= 0)]


def quoted(text: str, start: int, end: int) -> bool:
    """Whether quotation marks enclose ``text[start:end]`` within its line and ``WINDOW`` characters."""
    before = text[max(0, start - WINDOW):start].rpartition("\n")[2]
    after = text[end:end + WINDOW].partition("\n")[0]
    for marks in QUOTES:
        n = sum(before.count(m) for m in marks)
        if n % 2 and any(m in after for m in marks):
            return True
    return False


@dataclass
class ToxicityModel:
    """Learned terms with the weight of their exact and misspelled matches."""

    terms: list[str]
    weights: dict[int, float]
    prior: float
    forms: dict[str, int]  # words that stems stand for, with the number of the stem

    def score(self, text: Column) -> Column:
        """Probability-like toxicity of a text column, 0 to 1.

        Each term counts once, by its strongest match.  NULL, empty and unmatched texts get the same low score.
        """
        automaton, weights, prior = build_automaton(self.terms, self.forms), self.weights, self.prior

        @F.pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            matcher = Matcher(automaton)
            for texts in batches:
                yield pd.Series([_score(matcher.matches(t) if t else [], weights, prior) for t in texts], dtype=float)

        return scored(text)


def _score(matches: list[tuple[int, bool]], weights: dict[int, float], prior: float) -> float:
    best: dict[int, float] = {}
    for kind, is_quoted in matches:
        if kind in weights:
            w = weights[kind] * (QUOTED_SHARE if is_quoted else 1)
            best[kind >> 1] = max(best.get(kind >> 1, 0), w)
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, prior + sum(best.values())))))


def _words(text: str) -> list[str]:
    return "".join(map(chr, textcodes.fold(text))).split(" ")


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        rows: int = 16000) -> ToxicityModel:
    """Learn the terms and their weights from at most about ``rows`` labelled documents, a third of them toxic at most.

    ``labels`` has 1 for toxic texts and 0 for others; NULL labels and texts teach nothing.  Copies of a text, also
    slightly edited ones, count once.
    """
    toxic, clean = (ridge.labelled_sample(docs.where(F.col(text).isNotNull()), labels.where(F.col(label) == value), key, text,
                                          label, n).persist() for value, n in ((1, rows // 3), (0, rows - rows // 3)))
    try:
        toxic_texts, clean_texts = _distinct_texts(toxic), _distinct_texts(clean)
        n_toxic, n_clean = len(set(toxic_texts.values())), len(set(clean_texts.values()))

        def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = (_words(t) for batch in batches for t in batch.text)
            pairs = {(b, hash_of(a)) for words in own for a, b in zip(["", *words], words)}
            yield pd.DataFrame(list(pairs), columns=["word", "before"])

        contexts = {r.word: r["count"] for r in toxic.mapInPandas(neighbours, "word string, before long").distinct()
                    .groupBy("word").count().where((F.col("count") >= MIN_CONTEXTS) & (F.length("word") >= STEM_LENGTH - 1))
                    .collect()}
        candidates = set(contexts)
        beginnings = Counter(w[:n] for w in candidates for n in range(STEM_LENGTH, len(w) + 1))
        stems = {s + "*" for s, n in beginnings.items() if n >= STEM_WORDS}
        in_toxic, in_clean = (_term_counts(d, texts, candidates | stems)
                              for d, texts in ((toxic, toxic_texts), (clean, clean_texts)))
        marking = {t: n for t, n in in_toxic.items() if n >= MIN_TEXTS and _log_odds(n, n_toxic, in_clean[t], n_clean) >= MIN_ODDS}
        terms = _without_covered(marking)
        stem_numbers = {t[:-1]: i for i, t in enumerate(terms) if t.endswith("*")}
        forms = {w: stem_numbers[w[:n]] for w in sorted(marking) if not w.endswith("*") for n in range(len(w) + 1)
                 if w[:n] in stem_numbers}
        automaton = build_automaton(terms, forms)
        in_toxic, in_clean = (_match_counts(d, texts, automaton)
                              for d, texts in ((toxic, toxic_texts), (clean, clean_texts)))
        weights = {}
        for exact in range(0, 2 * len(terms), 2):
            weights[exact] = _log_odds(in_toxic[exact], n_toxic, in_clean[exact], n_clean)
            misspelled = exact + 1
            weights[misspelled] = MISSPELLED_SHARE * weights[exact]
            if in_clean[misspelled]:
                weights[misspelled] = min(weights[misspelled], _log_odds(in_toxic[misspelled], n_toxic, in_clean[misspelled], n_clean))
        weights = {k: w for k, w in weights.items() if w > 0 and weights[k & ~1] >= MIN_ODDS}
    finally:
        toxic.unpersist()
        clean.unpersist()
    return ToxicityModel(terms, weights, -MIN_ODDS * 0.9, forms)


def hash_of(word: str) -> int:
    """A fixed 32-bit hash of a word."""
    h = 2166136261
    for b in word.encode("utf-8", "surrogatepass"):
        h = (h ^ b) * 16777619 & 0xFFFFFFFF
    return h


def _log_odds(toxic: int, n_toxic: int, clean: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def _without_covered(terms: dict[str, int]) -> list[str]:
    """Terms that no other stem covers; a stem is as long as it can be without losing texts.

    ``terms`` has the number of toxic texts of each term.
    """
    stems: list[str] = []
    for t in sorted((t[:-1] for t in terms if t.endswith("*")), key=lambda t: (len(t), t)):
        if not t.startswith(tuple(stems)):
            longer = [u[:-1] for u in terms if u.endswith("*") and u.startswith(t) and terms[u] >= 0.95 * terms[t + "*"]]
            stems.append(max(longer, key=lambda u: (len(u), u)))
    return sorted([t for t in terms if not t.endswith("*") and not t.startswith(tuple(stems))] + [t + "*" for t in set(stems)])


def _distinct_texts(df: DataFrame) -> dict:
    """For the key of each sampled text, the number of its group of copies; near copies are told by min-hashes."""
    factors = textcodes.seeds(2 * BANDS, 5000)

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            least = []
            for t in batch.text:
                pairs = textcodes.shingles(t, 2)
                least.append(np.array([(pairs * f).min() for f in factors]) if len(pairs) else np.zeros(2 * BANDS, np.uint64))
            joined = [textcodes.mix(x[::2] * factors[0] + x[1::2]).view(np.int64).tolist() for x in least]
            yield pd.DataFrame({"key": batch.key, "bands": joined})

    rows = df.mapInPandas(bands, f"key {df.schema['key'].dataType.simpleString()}, bands array<long>").collect()
    group = list(range(len(rows)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    first: dict[tuple[int, int], int] = {}
    for i, row in enumerate(rows):
        for band in enumerate(row.bands):
            group[root(i)] = root(first.setdefault(band, i))
    return {row.key: root(i) for i, row in enumerate(rows)}


def _counts(df: DataFrame, texts: dict, found) -> Counter:
    """Number of different texts in which ``found(text)`` has each key; ``texts`` has the group of copies of each text."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = found()
        pairs = {(str(x), texts[k]) for batch in batches for k, t in zip(batch.key, batch.text) for x in search(t)}
        yield pd.DataFrame(list(pairs), columns=["found", "of"])

    return Counter({r.found: r["count"] for r in df.mapInPandas(count, "found string, of long").distinct()
                    .groupBy("found").count().collect()})


def _term_counts(df: DataFrame, texts: dict, terms: set[str]) -> Counter:
    def search():
        def of(text: str) -> set[str]:
            own = set(_words(text))
            return (own | {w[:n] + "*" for w in own for n in range(STEM_LENGTH, len(w) + 1)}) & terms
        return of
    return _counts(df, texts, search)


def _match_counts(df: DataFrame, texts: dict, automaton: Automaton) -> Counter:
    def search():
        matcher = Matcher(automaton)
        return lambda text: {kind for kind, _ in matcher.matches(text)}
    return Counter({int(k): n for k, n in _counts(df, texts, search).items()})
