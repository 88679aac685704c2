"""Token sequences of fixed capacity, packed by harmonic size classes.

Documents are tokenised and cut into pieces, and each piece is packed with
others of its own size class: class ``j`` holds lengths of at most ``capacity/j``
and always puts exactly ``j`` pieces into one sequence.  Long pieces are cut to
lengths that are exact fractions of the capacity (whole, half, quarter, ...), so
their sequences have no padding; only a document's short tail is packed with
others of nearly its own length.  A class never looks at other classes or at
other tasks, so every task packs its own documents and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALLEST_CUT = 64  # tokens; shorter tails are not cut further
CACHED_WORDS = 700_000  # up to about 140 MB in every Python worker, which keeps them for its next task
TOGETHER = 2000  # words tokenised as one text
MARK = "\x01"
TEXTS = 200  # whose new words are tokenised together
ROWS = 2000  # pieces per batch that a task returns

LETTERS = re.compile("[A-Za-zß-öø-ÿ]+")
ENDING = re.compile("[,.;:!?](?= )(?<=[a-zß-öø-ÿ].)")  # one mark behind a word, always a token of its own
JOINING = re.compile("[Σ\u0300-\u036f]")  # a letter's small form, or the one it makes with an accent, depends on these

_tokenizers: dict = {}


class WordCache:
    """Token ids of texts from a tokenizer that ignores case and never joins characters across blanks.

    Words repeat far more often than texts, so each is tokenised once and kept as bytes of
    little-endian 32-bit ids.  When the cache is full, words that were not used since it was half full go.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.known, self.older = Tokenizer.from_file(path), {}, {}
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # tokens that end a word
        for token, i in self.tokenizer.get_vocab().items():
            self.last[i] = token.endswith("</w>")
        self.mark = np.zeros_like(self.last)
        (mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark[mark] = True
        self.letters = Tokenizer(self.tokenizer.model)  # for small letters and blanks, which need no other steps
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.CharDelimiterSplit(" "), self.tokenizer.pre_tokenizer[1]])

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, without special tokens around them."""
        words = pc.split_pattern(pa.array(map(_plain, texts), pa.large_string()), " ")
        spelled = words.flatten().dictionary_encode()
        own = spelled.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(own))
        ids = pa.array(map(self.known.__getitem__, own), pa.large_binary()).take(spelled.indices)
        _, starts, data = ids.buffers()  # a text's words follow each other there
        starts = np.frombuffer(starts, np.int64)[words.offsets]
        return pa.Array.from_buffers(ids.type, len(texts), [None, pa.py_buffer(starts), data]).to_pylist()

    def _learn(self, words: set[str]) -> None:
        """Tokenise the words that are new."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS // 2:
            self.known, self.older, new = {}, self.known, words
        new = self._unknown(new)
        parts = {w: _parts(w) for w in new if not LETTERS.fullmatch(w)}
        unknown = self._unknown(set(chain.from_iterable(parts.values())).difference(self.known))
        unknown.update(new.difference(parts))
        # Letters alone are one word to the tokenizer too, so its word ends tell them apart; others get a mark behind them.
        plain = list(filter(LETTERS.fullmatch, unknown))
        self._tokenise(plain, " ", self.last)
        rest = unknown.difference(plain)
        marked = [p for p in rest if MARK not in p and "<|" not in p]
        self._tokenise(marked, f" {MARK} ", self.mark)
        for p in rest.difference(marked):
            self.known[p] = array("I", self.tokenizer.encode(p, add_special_tokens=False).ids).tobytes()
        for w, own in parts.items():
            if len(own) > 1:
                self.known[w] = self.known[own[0]] + self.known[own[1]]

    def _unknown(self, words: set[str]) -> set[str]:
        """The words that were not used lately either; the others are known again."""
        again = {w: self.older[w] for w in words if w in self.older}
        self.known.update(again)
        return words.difference(again)

    def _tokenise(self, words: list[str], between: str, last: np.ndarray) -> None:
        """Add words, many in one text; tokens that are ``last`` end them."""
        skip = 4 * len(between.split())  # bytes of the mark
        tokenizer = self.tokenizer if skip else self.letters
        for at in range(0, len(words), TOGETHER):
            own = words[at:at + TOGETHER]
            text = between.join([*own, ""])
            ids = tokenizer.encode_batch_fast([text if skip else text.lower()], add_special_tokens=False)[0].ids
            ids = np.array(ids, np.uint32)
            end = 4 * np.flatnonzero(last[ids]) + 4
            data, start = ids.tobytes(), np.append(0, end[:-1])
            self.known.update(zip(own, map(data.__getitem__, map(slice, start.tolist(), (end - skip).tolist()))))


def _plain(text: str) -> str:
    """Words and marks between blanks, in small letters unless these could give other tokens than the tokenizer's own."""
    if "<|" not in text and (text.isascii() or not JOINING.search(text)):
        text = text.lower()
    return ENDING.sub(r" \g<0>", text.replace("\n", " "))


def _parts(word: str) -> tuple[str, ...]:
    """A word and the punctuation behind it, which the tokenizer always cuts apart, so that more words share them."""
    own = word.rstrip(string.punctuation)
    last = own.lower()[-1:]
    return (own, word[len(own):]) if own != word and last.isalnum() and last < "\u0530" and "<|" not in word else (word,)


def cut(length: int, capacity: int, smallest: int = SMALLEST_CUT) -> list[int]:
    """Piece lengths of a document: whole capacities, then halves of halves, then a tail below ``smallest``."""
    whole, rest = divmod(length, capacity)
    pieces, size = [capacity] * whole, capacity
    while rest and size % 2 == 0 and size // 2 >= smallest:
        size //= 2
        if rest >= size:
            pieces.append(size)
            rest -= size
    while rest > size:  # a capacity that cannot be halved further
        pieces.append(size)
        rest -= size
    return pieces + [rest] * (rest > 0)


class _Packer:
    """Open sequences of one task, one per size class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.open = capacity, first_id, defaultdict(list)

    def add(self, piece: tuple) -> Iterator[tuple]:
        """Take ``(length, ...)``; gives the placed pieces of the class's sequence once that is full."""
        per_sequence = self.capacity // piece[0]
        own = self.open[per_sequence]
        own.append(piece)
        if len(own) == per_sequence:
            yield from self._close(own)
            self.open[per_sequence] = []

    def rest(self) -> Iterator[tuple]:
        """Place what is left in sequences of their own.

        Pieces of equal power-of-two lengths go out in power-of-two numbers, whose sequences need no
        padding; the tails of all classes share sequences from the longest to the shortest.
        """
        tails = []
        for per_sequence, own in sorted(self.open.items()):
            length = self.capacity // per_sequence
            if own and all(p[0] == length for p in own) and length & (length - 1) == 0:
                while own:
                    n = 1 << (len(own).bit_length() - 1)
                    yield from self._close(own[:n])
                    own = own[n:]
            else:
                tails += own
        taken, size = [], 0
        for piece in sorted(tails, key=lambda p: -p[0]):
            if size + piece[0] > self.capacity:
                yield from self._close(taken)
                taken, size = [], 0
            taken.append(piece)
            size += piece[0]
        if taken:
            yield from self._close(taken)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next_id, offset)
            offset += piece[0]
        self.next_id += 1


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    A document is the ids of its text by the tokenizer file ``tokenizer`` (a path that every executor
    has), then ``end_id``; NULL and empty texts are ``end_id`` alone.  One row per piece: the document's
    ``key``, ``start`` (its ids before the piece), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  Each id is in exactly one piece, and a sequence's pieces follow
    each other without gaps.  Repeated keys are packed as separate documents.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizers.setdefault(tokenizer, None) or WordCache(tokenizer)
        _tokenizers[tokenizer] = words
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36)
        end = array("I", [end_id]).tobytes()

        def placed() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, len(batch), TEXTS):
                    keys, texts = (c.to_pylist() for c in batch.slice(at, TEXTS).columns)
                    for own, ids in zip(keys, words.ids([t or "" for t in texts])):
                        ids += end
                        start, total = 0, len(ids) // 4
                        for n in cut(total, capacity):
                            yield from packer.add((n, own, start, ids[4 * start:4 * (start + n)], total))
                            start += n
            yield from packer.rest()

        names = ["length", key, "start", "ids", "doc_tokens", "sequence_id", "offset"]
        rows: list[tuple] = []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        id_type = None
        for row in placed():
            if id_type is None:
                id_type = pa.int64() if kind in ("bigint", "long") else pa.int32() if kind == "int" else pa.string()
            rows.append(row)
            if len(rows) == ROWS:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    key_column = F.col(key) if kind in ("bigint", "long", "int") else F.col(key).cast("string")
    key_type = kind if kind in ("bigint", "int") else "string"
    return docs.select(key_column.alias(key), F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"length long, `{key}` {key_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def padding(length: int, capacity: int) -> int:
    """Tokens that fill a sequence up: none at a power of two, else up to ``capacity``."""
    return 0 if length & (length - 1) == 0 else capacity - length
