"""Benchmark passages in documents, slight edits included.

Passages are compared word by word, without case and punctuation; in scripts without spaces each
character counts as a word. An item that may have k edits is
cut into k + 1 pieces. Edits can't touch all of them, so every passage within the limit holds a
piece as it is, and looking up the pieces finds the places to compare, at any length of item and
for any kind of edit. A place that lacks too many of the item's pairs of neighbouring words is
passed over (one edit breaks two pairs at most), and the exact edit distance decides on the rest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.texts import documents, keep_rows, map_texts
from narrata.sources.tables import read_table

#: A window matches an item if at most this share of the item's words is edited. Items of fewer than
#: five words thus have to match exactly.
MAX_EDITED = 0.2

#: Characters of benchmark text sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_CHARACTERS = 32 << 20

#: Words of text compared with items' pairs at once.
COMPARED_WORDS = 1 << 20

# Letters and signs of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
_UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
             "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\uff66-\uff9f"
             "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff")
_WORD = re.compile(r"\w+")
_WORD_OR_CHARACTER = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
# The first byte of every character from U+0800 on.
_LATER_SCRIPT = re.compile(rb"[\xe0-\xf4]")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes) -> list[str]:
    pattern = _WORD_OR_CHARACTER if _LATER_SCRIPT.search(text) else _WORD
    return pattern.findall(text.decode(errors="replace").lower())


def _runs(ids: np.ndarray, length: int) -> np.ndarray:
    """A key for each run of so many neighbouring words."""
    keys = np.zeros(max(0, len(ids) - length + 1), np.uint64)
    for at in range(length):
        keys = (keys + ids[at:at + len(keys)]) * _FACTOR
    return keys


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each row, ``count`` of them, row after row."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class KeySet:
    """Tells which keys may be among the given ones: all that are, and few others."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(16, (8 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[keys >> self.shift] = True

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self.table[keys >> self.shift]


@dataclass
class Pieces:
    """Pieces of one length: their keys in order, and for each the item and its first and last place there."""

    keys: np.ndarray
    item: np.ndarray
    first: np.ndarray
    last: np.ndarray
    among: KeySet = field(init=False)

    def __post_init__(self) -> None:
        order = np.lexsort((self.first, self.item, self.keys))
        keys, item = self.keys[order], self.item[order]
        new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (item[1:] != item[:-1])])
        self.keys, self.item, self.first = keys[new], item[new], self.first[order][new]
        self.last = self.last[order][np.r_[new[1:], len(order)] - 1]
        self.among = KeySet(self.keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place whose key is a piece's, and the piece."""
        at = np.flatnonzero(self.among(keys))
        first = np.searchsorted(self.keys, keys[at])
        count = np.searchsorted(self.keys, keys[at], side="right") - first
        return np.repeat(at, count), _spread(first, count)


def edit_distances(item: list[int], text: list[int], anchored: bool) -> list[int]:
    """For each word of the text, the edit distance between the item and the text up to that word:
    from the text's beginning if ``anchored``, else from wherever it is least.

    Myers' algorithm: a column of the distance table is kept as its steps up and down, in one bit
    for each word of the item.
    """
    places: dict[int, int] = {}
    for n, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << n
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance, distances = every, 0, len(item), []
    for word in text:
        same = places.get(word, 0)
        level = ((same & up) + up ^ up) | same
        more, less = (down | ~(level | up)) & every, up & level
        distance += bool(more & last) - bool(less & last)
        distances.append(distance)
        more, less, same = more << 1 | anchored, less << 1, same | down
        up, down = (less | ~(same | more)) & every, more & same & every
    return distances


@dataclass
class Benchmark:
    """Items prepared for the search. Small: it is sent to every task."""

    items: list[tuple[int | None, list[str]]]
    max_edited: float = MAX_EDITED
    vocabulary: dict[str, int] = field(init=False)

    def __post_init__(self) -> None:
        if not 0 <= self.max_edited < 1:
            raise ValueError("max_edited must be at least 0 and less than 1")
        self.items = [item for item in self.items if item[1]]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, own in self.items for w in own}), 1)}
        self.ids = [np.array([self.vocabulary[w] for w in own], np.uint32) for _, own in self.items]
        self.sizes = np.array([len(ids) for ids in self.ids], np.int64)
        self.edits = np.array([floor(self.max_edited * len(ids)) for ids in self.ids], np.int64)
        pieces: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for number, (ids, edits) in enumerate(zip(self.ids, self.edits.tolist())):
            length = len(ids) // (edits + 1)
            place = np.arange(edits + 1) * length
            pieces.setdefault(length, []).append((_runs(ids, length)[place], np.full(edits + 1, number), place, place))
        self.pieces = {length: Pieces(*map(np.concatenate, zip(*rows))) for length, rows in pieces.items()}
        self.pairs = KeySet(np.concatenate([np.zeros(0, np.uint64), *(
            self._own(_runs(ids, 2), number) for number, ids in enumerate(self.ids))]))

    @staticmethod
    def _own(pairs: np.ndarray, item: np.ndarray | int) -> np.ndarray:
        """Keys of pairs as those of one item."""
        return (pairs ^ np.asarray(item).astype(np.uint64)) * _FACTOR

    def search(self, texts: list[bytes]) -> list[tuple[int, int | None, int, int, int]]:
        """Matches as (text number, item_id, first word, number of words, edits).

        Of overlapping windows that match the same item, the closest counts.
        """
        look = self.vocabulary.get
        own = [np.array([look(w, 0) for w in words(text)], np.uint32) for text in texts]
        ends = np.cumsum([len(ids) for ids in own])
        if not self.items or not ends.size or not ends[-1]:
            return []
        ids, found = np.concatenate(own), []
        pairs = np.append(_runs(ids, 2), np.uint64(0))
        for length, pieces in self.pieces.items():
            for item, begin, end in self._alike(pairs, *self._places(pieces, _runs(ids, length), ends)):
                text = int(np.searchsorted(ends, begin, side="right"))
                before = begin - (int(ends[text - 1]) if text else 0)
                found += [(text, self.items[item][0], before + first, size, edits)
                          for first, size, edits in self._matches(item, ids[begin:end].tolist())]
        return found

    def _places(self, pieces: Pieces, keys: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items and the stretches of text, begin and end, that hold every match of them."""
        at, piece = pieces.find(keys)
        item = pieces.item[piece]
        text, edits = np.searchsorted(ends, at, side="right"), self.edits[item]
        begin = np.maximum(at - pieces.last[piece] - edits, np.r_[0, ends][text])
        end = np.minimum(at - pieces.first[piece] + self.sizes[item] + edits, ends[text])
        # Stretches of an item that overlap become one. Items are laid out one after the other for that.
        shift = item * (ends[-1] + 1)
        order = np.argsort(begin + shift, kind="stable")
        item, begin, shift = item[order], begin[order], shift[order]
        reach = np.maximum.accumulate(end[order] + shift)
        new = np.flatnonzero(np.r_[True, (begin + shift)[1:] >= reach[:-1]][:len(order)])
        return item[new], begin[new], (reach - shift)[np.r_[new[1:], len(order)][:len(new)] - 1]

    def _alike(self, pairs: np.ndarray, item: np.ndarray, begin: np.ndarray, end: np.ndarray):
        """The stretches with enough of their item's pairs."""
        size = end - begin
        part = np.cumsum(size) // COMPARED_WORDS
        for rows in np.split(np.arange(len(item)), np.flatnonzero(np.diff(part)) + 1):
            if rows.size:
                held = self.pairs(self._own(pairs[_spread(begin[rows], size[rows])], np.repeat(item[rows], size[rows])))
                count = np.add.reduceat(held, np.cumsum(size[rows]) - size[rows], dtype=np.int64)
                rows = rows[count >= self.sizes[item[rows]] - 1 - 2 * self.edits[item[rows]]]
                yield from zip(item[rows].tolist(), begin[rows].tolist(), end[rows].tolist())

    def _matches(self, number: int, text: list[int]):
        """First word, number of words and edits of each match of the item."""
        item, edits = self.ids[number].tolist(), int(self.edits[number])
        nearest = edit_distances(item[::-1], text[::-1], False)[::-1]  # of all windows that begin at a word
        taken = bytearray(len(text))
        for distance, first in sorted((d, n) for n, d in enumerate(nearest) if d <= edits):
            if 1 in taken[first:first + len(item) - distance]:  # no window at this distance is shorter
                continue
            size = edit_distances(item, text[first:first + len(item) + edits], True).index(distance) + 1
            if 1 not in taken[first:first + size]:
                taken[first:first + size] = b"\1" * size
                yield first, size, distance


def benchmark_blocks(benchmark: DataFrame, max_edited: float = MAX_EDITED) -> list[Benchmark]:
    """The items (item_id, text) in blocks small enough to send to every task. Null texts are left out."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, ceil(size / BLOCK_CHARACTERS))
    return [Benchmark([(row.item_id, words(row.text.encode())) for row in
                       items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n).orderBy("item_id", "text").collect()],
                      max_edited) for n in range(blocks)]


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edited: float = MAX_EDITED) -> DataFrame:
    """Benchmark passages in documents: doc_id, item_id, first_word, n_words, edits.

    A row for each place where at most ``max_edited`` of an item's words differ. Null and empty
    texts hold none, and repeated rows are reported again.
    """

    def search(block: Benchmark) -> DataFrame:
        def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
            rows = block.search(texts)
            text, *columns = zip(*rows) if rows else ((),) * 5
            return {"doc_id": batch.column(0).take(pa.array(text, pa.int32())),
                    **{name: pa.array(column, kind) for name, column, kind in zip(
                        ("item_id", "first_word", "n_words", "edits"), columns,
                        (pa.int64(), pa.int32(), pa.int32(), pa.int32()))}}

        return map_texts(docs.select("doc_id", "text"),
                         "doc_id long, item_id long, first_word int, n_words int, edits int", work)

    return reduce(DataFrame.unionAll, map(search, benchmark_blocks(benchmark, max_edited)))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, max_edited: float = MAX_EDITED) -> DataFrame:
    """The documents, columns unchanged, that hold no benchmark passage."""

    def clean(rows: DataFrame, block: Benchmark) -> DataFrame:
        def decide(texts: list[bytes]) -> np.ndarray:
            keep = np.ones(len(texts), bool)
            keep[[match[0] for match in block.search(texts)]] = False
            return keep

        return keep_rows(rows, "text", decide)

    return reduce(clean, benchmark_blocks(benchmark, max_edited), docs)


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return find_leaks(documents(spark, folder), read_table(spark, folder, "benchmark"))
