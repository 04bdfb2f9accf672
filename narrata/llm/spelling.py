"""Spelling variants: words of a corpus that are one edit apart, grouped under their commonest form.

One inserted, deleted or replaced letter changes a word's letter counts by at most two in all. So the
words of each length form a k-d tree over their letter counts, and a word looks for its neighbours
only in boxes within that distance: among words of its own length, where letters were replaced, and
of the next length, where one was inserted. What the boxes let through is compared letter by letter.

The upper levels of the trees deal the words out to tasks, the lower ones are built in each task. A
letter count is written as a run of bits, one for each time the letter occurs. The distance of two
words, or of a word and a box, is then the number of bits that differ. Counts stop at two bits, and
letters outside a-z share a few places; this can only bring words closer, so no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from narrata.session import discard, written

#: The letters that words are made of, as a regular expression writes them.
LETTERS = "[A-Za-zÀ-ÿ]"
LEAST_LETTERS = 5
LEAST_COUNT = 3

#: A word's form is a neighbour that occurs at least so many times as often.
FORM_RATIO = 2

#: Words that one task compares others with, and words in a leaf of its tree.
SHARD_WORDS = 16_384
LEAF_WORDS = 64

#: One edit changes the letter counts by this much at most.
REACH = 2

_BITS = 64
_SPELT = "word string, length int, n long, code long"
_DEALT = "block long, role int, word string, length int, n long, code long"
_NEAR = "word string, n_near long, best_n long, best string"


def word_counts(docs: DataFrame, letter: str = LETTERS, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the words of all texts, A-Z in lower case, that are long and frequent enough."""
    upper = "".join(map(chr, range(65, 91)))
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{letter}{{{least_letters},}}+"), F.lit(0))).alias("run"))
    # Counted as written first, so that letters are lowered once for each spelling and not each time.
    spelt = runs.groupBy("run").agg(F.count("*").alias("n"))
    return (spelt.groupBy(F.translate("run", upper, upper.lower()).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def letters(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix of code points."""
    return np.array(words).view(np.uint32).reshape(len(words), -1)


def letter_code(rows: np.ndarray) -> np.ndarray:
    """The letter counts of each word as bits: two places for each of a-z and of six groups of others."""
    kinds = np.where((rows >= 97) & (rows <= 122), rows - 97, 26 + rows % 6)
    code = np.zeros(len(rows), np.uint64)
    for kind in range(_BITS // 2):
        count = (kinds == kind).sum(axis=1)
        code |= ((count > 0) * np.uint64(1) + (count > 1) * np.uint64(2)) << np.uint64(2 * kind)
    return code


def _spelt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = np.array(batch.column(0).to_pylist(), object), batch.column(1).to_numpy()
        lengths = np.array([len(word) for word in words], np.int32)
        for length in np.unique(lengths):
            at = lengths == length
            code = letter_code(letters(words[at].tolist()))
            yield pa.RecordBatch.from_pydict({"word": pa.array(words[at], pa.string()), "length": lengths[at],
                                              "n": n[at], "code": code.view(np.int64)})


def shard_of(code: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """The path of a word through the upper levels of its length's tree: one bit for each level."""
    return sum(((code >> np.uint64(place)) & np.uint64(1)).astype(np.int64) << level
               for level, place in enumerate(places)) + np.zeros(len(code), np.int64)


def _levels(spelt: DataFrame) -> dict[int, tuple[int, ...]]:
    """For each word length, the letter counts that the upper levels of its tree split on: those that
    halve its words best. One small row for each length reaches the driver."""
    rows = spelt.groupBy("length").agg(F.count("*").alias("words"), F.array(
        *[F.sum(F.getbit("code", F.lit(place)).cast("long")) for place in range(_BITS)]).alias("held")).collect()
    chosen = {}
    for row in rows:
        depth = max(0, int(np.ceil(np.log2(row.words / SHARD_WORDS))))
        uneven = np.abs(np.array(row.held) / row.words - 0.5)
        chosen[row.length] = tuple(int(place) for place in np.argsort(uneven, kind="stable")[:min(depth, 20)])
    return chosen


def _dealt(spelt: DataFrame, levels: dict[int, tuple[int, ...]]) -> tuple[DataFrame, int]:
    """Each word at home in one block, and as a visitor in every block that its neighbours may be in.

    Roles: 0 home, 1 visitor of the same length, 2 visitor one letter shorter. Of two words of one
    length in different blocks, that of the lower block visits, so each pair meets once. A shard with
    many words is cut into several blocks.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, code = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for length in np.unique(lengths):
                shards, count = np.unique(shard_of(code[lengths == length], levels[length]), return_counts=True)
                yield pa.RecordBatch.from_pydict({"length": np.full(len(shards), length, np.int32), "shard": shards, "words": count})

    sizes = (spelt.select("length", "code").mapInArrow(places, "length int, shard long, words long")
             .groupBy("length", "shard").agg(F.sum("words").alias("words")).orderBy("length", "shard").collect())
    first, table = 0, {}
    for row in sizes:
        shards, starts, slices = table.setdefault(row.length, ([], [], []))
        slices.append(-(-row.words // SHARD_WORDS))
        shards.append(row.shard)
        starts.append(first)
        first += slices[-1]
    shards_of = {length: tuple(np.array(column) for column in columns) for length, columns in table.items()}

    def visits(part: pa.RecordBatch, home: np.ndarray, own: np.ndarray, length: int, role: int) -> Iterator[pa.RecordBatch]:
        shards, starts, slices = shards_of[length]
        for shard, start, count in zip(shards, starts, slices):
            near = np.bitwise_count(own ^ shard) <= REACH
            for block in range(start, start + count):
                at = np.flatnonzero(near & (home < block) if role == 1 else near)
                if len(at):
                    yield _placed(part.take(pa.array(at)), np.full(len(at), block), role)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                code = part.column(3).to_numpy().view(np.uint64)
                own = shard_of(code, levels[length])
                shards, starts, slices = shards_of[length]
                at = np.searchsorted(shards, own)
                home = starts[at] + part.column(4).to_numpy() % slices[at]
                part = part.select([0, 1, 2, 3])
                yield _placed(part, home, 0)
                yield from visits(part, home, own, length, 1)
                if length + 1 in shards_of:
                    yield from visits(part, home, shard_of(code, levels[length + 1]), length + 1, 2)

    return spelt.select("*", F.xxhash64("word").alias("mix")).mapInArrow(deal, _DEALT), first


def _placed(part: pa.RecordBatch, block: np.ndarray, role: int) -> pa.RecordBatch:
    names = ["block", "role", *part.schema.names]
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(np.full(part.num_rows, role, np.int32)), *part.columns], names)


class LetterTree:
    """A k-d tree over words of one length. Each node knows the least and the greatest letter counts
    below it, and splits on the count that halves its words best."""

    def __init__(self, code: np.ndarray) -> None:
        self.code = code
        self.root = self._node(np.arange(len(code)))

    def _node(self, at: np.ndarray) -> tuple:
        code = self.code[at]
        least, most = np.bitwise_and.reduce(code), np.bitwise_or.reduce(code)
        if len(at) > LEAF_WORDS and least != most:
            held = np.unpackbits(code.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            place = np.abs(held.mean(axis=0) - 0.5).argmin()
            left = held[:, place] == 0
            return least, most, self._node(at[left]), self._node(at[~left])
        return least, most, at

    def near(self, code: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (word asked for, member) whose letter counts are within reach."""
        open_nodes = [(self.root, np.arange(len(code)))]
        while open_nodes:
            (least, most, *below), who = open_nodes.pop()
            asked = code[who]
            who = who[np.bitwise_count((least & ~asked) | (asked & ~most)) <= REACH]
            if not len(who):
                continue
            if len(below) == 2:
                open_nodes += [(node, who) for node in below]
                continue
            for members in np.array_split(below[0], -(-len(below[0]) // LEAF_WORDS)):
                for some in np.array_split(who, -(-len(who) // SHARD_WORDS)):
                    a, b = np.nonzero(np.bitwise_count(code[some][:, None] ^ self.code[members]) <= REACH)
                    yield some[a], members[b]


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in each row of ``a`` and ``b`` differ by one replaced letter, or, where ``b``
    has one letter more, by that letter inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a block, how many of the words that it meets there are near it, and the
    commonest of them. Rows come by block, and a block's homes come first."""
    block, homes, tree, rows = None, [], None, None

    def grown() -> None:
        nonlocal tree, rows, homes
        if tree is None:
            homes = pa.Table.from_batches(homes).combine_chunks().to_batches()[0]
            tree, rows = LetterTree(homes.column(5).to_numpy().view(np.uint64)), letters(homes.column(2).to_pylist())

    def compare(guests: pa.RecordBatch, own: bool) -> Iterator[pa.RecordBatch]:
        asked = letters(guests.column(2).to_pylist())
        found = []
        for a, b in tree.near(guests.column(5).to_numpy().view(np.uint64)):
            if own:
                a, b = a[a < b], b[a < b]
            for some in np.array_split(np.arange(len(a)), -(-len(a) // (1 << 16)) or 1):
                right = one_edit(asked[a[some]], rows[b[some]])
                found.append((a[some][right], b[some][right]))
        if found:
            a, b = (np.concatenate(side) for side in zip(*found))
            yield from best(guests, homes, a, b)
            yield from best(homes, guests, b, a)

    def best(words: pa.RecordBatch, others: pa.RecordBatch, a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Words come in code-point order within a role, so of equal counts the first place wins.
        n = others.column(4).to_numpy()[b]
        order = np.lexsort((b, -n, a))
        a, first, count = np.unique(a[order], return_index=True, return_counts=True)
        if len(a):
            yield pa.RecordBatch.from_pydict({"word": words.column(2).take(pa.array(a)), "n_near": count, "best_n": n[order][first],
                                              "best": others.column(2).take(pa.array(b[order][first]))})

    for batch in batches:
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if keys[0, start] != block:
                if homes and tree is None:
                    grown()
                    yield from compare(homes, True)
                block, homes, tree = keys[0, start], [], None
            if keys[1, start] == 0:
                homes.append(part)
            else:
                if tree is None:
                    grown()
                    yield from compare(homes, True)
                yield from compare(part, False)
    if homes and tree is None:
        grown()
        yield from compare(homes, True)


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) of each of the words (word, n) that is one edit from another."""
    spelt = written(counts.select("word", "n").mapInArrow(_spelt, _SPELT), "spelt-words")
    dealt, blocks = _dealt(spelt, _levels(spelt))
    parts = (dealt.repartition(max(1, min(blocks, 10_000)), "block").sortWithinPartitions("block", "role", "word")
             .mapInArrow(_neighbours, _NEAR))
    first = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word")))
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first")).select(
        "word", "n_near", (-F.col("first.n")).alias("best_n"), F.col("first.word").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) by following each word's form to the last one.

    Counts at least double with each form, so the paths are short; each round halves what is left.
    """
    current = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        following = written(current.join(ahead, "root", "left")
                            .select("word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "word-roots")
        discard(current)
        current = following.select("word", "root")
        if not following.where("moved").limit(1).count():
            return current


def spelling_variants(docs: DataFrame, letter: str = LETTERS, least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, ratio: float = FORM_RATIO) -> DataFrame:
    """Every frequent word of the texts with its form, and the root that its forms lead to.

    Returns word, form, root, n, n_near and form_n. A word's form is the commonest word one edit away,
    of equally common ones the first in code-point order, if it is at least ``ratio`` times as common
    as the word; else null. The root is the word itself where there is no form. Only the column
    ``text`` is read; null and empty texts have no words, repeated rows count each time, and an empty
    table gives an empty result.
    """
    counts = written(word_counts(docs, letter, least_letters, least_count), "word-counts")
    formed = F.col("best_n") >= F.lit(ratio) * F.col("n")
    words = written(counts.join(near_words(counts), "word", "left").select(
        "word", F.when(formed, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best_n")).alias("form_n")), "word-forms")
    return words.join(_roots(words.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
