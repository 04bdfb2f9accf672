"""Hard negatives: for an anchor and a row like it, rows of other labels that score almost as high.

A row's score is its inner product with the anchor. Anchors are grouped into blocks of similar ones,
and each block is joined to a tree by its shortest edges. A row's score at an anchor can differ from
that at the anchor's parent by at most the edge's length times the row's norm. So a row is scored
again at an anchor only if that bound lets it into the window of scores that the anchor still looks for.

Anchors are a share of all rows, so no table holds them whole: their blocks are files in the shared
folder, and every task takes its rows past one block after the other. The tasks send on only the
best rows of each window.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from narrata.llm.near_vectors import finite
from narrata.llm.shared_files import open_file, write_file
from narrata.session import scratch_path, written

POSITIVES = 5
NEGATIVES = 5

#: A hard negative scores at least this percentage of the positive's score, and at most all of it.
LOW_PERCENT = 80

#: Anchors in a tree, rows that are compared with it at once, and numbers that a task holds of its rows.
BLOCK_ANCHORS = 1024
STRIP_ROWS = 4096
HELD_VALUES = 1 << 24

#: Below this share of rows to score again, they are picked out one by one.
FEW = 0.1

_FOUND = "anchor long, place int, node long, vec_id long, score double"


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shortest tree through the points: an order in which parents come first, level by level,
    each point's parent (by place in that order) and distance to it, and where levels start."""
    squares = (points * points).sum(axis=1)
    size = len(points)
    parent, nearest, depth = np.zeros(size, int), np.full(size, np.inf), np.zeros(size, int)
    nearest[0], joined = 0, np.zeros(size, bool)
    for _ in range(size):
        at = np.where(joined, np.inf, nearest).argmin()
        joined[at] = True
        depth[at] = depth[parent[at]] + 1 if at else 0
        gap = np.sqrt(np.maximum(squares + squares[at] - 2 * points @ points[at], 0))
        closer = ~joined & (gap < nearest)
        nearest[closer], parent[closer] = gap[closer], at
    order = np.argsort(depth, kind="stable")
    place = np.argsort(order)
    # Measured again: the short form above loses digits where two points almost meet.
    edges = np.linalg.norm(points - points[parent], axis=1)
    return order, place[parent[order]], edges[order], np.searchsorted(depth[order], np.arange(depth.max() + 2))


def _numbers(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _blocks(anchors: DataFrame, count: int, name: str) -> list[str]:
    """Write the anchors (node, label, vector, lows, highs) as files with a tree each; returns the files' addresses."""
    folder = scratch_path(anchors.sparkSession, name)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        lengths = np.array(rows.column(2).combine_chunks().value_lengths()) if rows else np.zeros(0, int)
        for length in np.unique(lengths):
            some = rows.filter(pa.array(lengths == length))
            for start in range(0, some.num_rows, BLOCK_ANCHORS):
                part = some.slice(start, BLOCK_ANCHORS).combine_chunks().to_batches()[0]
                vectors = _numbers(part.column(2), length)
                order, parent, edges, levels = spanning_tree(vectors)
                # Windows that an anchor lacks are empty.
                most = int(np.max(part.column(3).value_lengths()))
                windows = [np.array([row + [empty] * (most - len(row)) for row in part.column(place).to_pylist()], float)[order]
                           for place, empty in ((3, np.inf), (4, -np.inf))]
                np.savez(packed := io.BytesIO(), node=part.column(0).to_numpy()[order], label=part.column(1).to_numpy()[order],
                         vectors=vectors[order], parent=parent, edges=edges, levels=levels, lows=windows[0], highs=windows[1])
                yield pa.RecordBatch.from_pydict({"file": [write_file(folder, ".npz", packed.getvalue())]})

    # Vectors with the same signs in their first places are more alike than others.
    signs = F.array_join(F.transform(F.slice("vector", 1, 24), lambda x: F.when(x > 0, "1").otherwise("0")), "")
    dealt = anchors.repartitionByRange(max(1, -(-count // BLOCK_ANCHORS)), signs, "node")
    files = written(dealt.select("node", "label", "vector", "lows", "highs").mapInArrow(pack, "file string"), name)
    return sorted(row.file for row in files.collect())


class Search:
    """The best rows so far in each window of a block's anchors."""

    def __init__(self, block: dict[str, np.ndarray], same_label: bool, best: int) -> None:
        self.__dict__.update(block)
        self.same_label, self.best = same_label, best
        self.found = [(np.zeros(0, int), np.zeros(0), np.zeros(0, int), np.zeros(0, int)) for _ in self.lows.T]
        self.floors = np.full(self.lows.shape, -np.inf)
        self.norms = np.linalg.norm(self.vectors, axis=1)

    def scores(self, rows: np.ndarray, fits: np.ndarray) -> np.ndarray:
        """Scores at every anchor of the rows that may be in one of its windows; -inf for others."""
        size = np.linalg.norm(rows, axis=1)
        low, high, exact = (np.full((len(rows), len(self.node)), fill) for fill in (-np.inf, np.inf, -np.inf))
        least, most = np.maximum(self.lows / 100, self.floors).min(axis=1), self.highs.max(axis=1)
        for start, end in zip(self.levels, self.levels[1:]):
            level = slice(start, end)
            if start:
                # The slack covers rounding.
                reach = np.outer(size, self.edges[level] * (1 + 1e-9) + self.norms[level] * 1e-9)
                low[:, level], high[:, level] = low[:, self.parent[level]] - reach, high[:, self.parent[level]] + reach
            again = fits[:, level] & (high[:, level] >= least[level]) & (low[:, level] <= most[level])
            if start and again.mean() < FEW:
                row, anchor = np.nonzero(again)
                for i in range(0, len(row), 1 << 16):
                    a, b = row[i:i + (1 << 16)], anchor[i:i + (1 << 16)] + start
                    exact[a, b] = low[a, b] = high[a, b] = np.einsum("ij,ij->i", rows[a], self.vectors[b])
            else:
                score = rows @ self.vectors[level].T
                low[:, level] = high[:, level] = score
                exact[:, level] = np.where(again, score, -np.inf)
        return exact

    def add(self, rows: np.ndarray, labels: np.ndarray, nodes: np.ndarray, ids: np.ndarray) -> None:
        """Take in some rows, and raise the floors that later ones have to reach."""
        fits = ((labels[:, None] == self.label) == self.same_label) & (nodes[:, None] != self.node)
        scores = self.scores(rows, fits)
        for place, held in enumerate(self.found):
            low, high, floor = self.lows[:, place], self.highs[:, place], self.floors[:, place]
            row, anchor = np.nonzero((100 * scores >= low) & (scores <= high) & (scores >= floor) & (scores > -np.inf))
            anchor, score, id_, node = (np.concatenate(pair) for pair in zip(held, (anchor, scores[row, anchor], ids[row], nodes[row])))
            order = np.lexsort((node, id_, -score, anchor))
            first = np.searchsorted(anchor[order], anchor[order])
            rank = np.arange(len(order)) - first
            kept = order[rank < self.best]
            self.found[place] = anchor[kept], score[kept], id_[kept], node[kept]
            last = order[rank == self.best - 1]
            self.floors[anchor[last], place] = score[last]

    def result(self) -> Iterator[pa.RecordBatch]:
        for place, (anchor, score, id_, node) in enumerate(self.found):
            yield pa.RecordBatch.from_pydict({"anchor": self.node[anchor], "place": np.full(len(anchor), place, np.int32),
                                              "node": node, "vec_id": id_, "score": score})


def _best(rows: DataFrame, files: list[str], same_label: bool, best: int) -> DataFrame:
    """(anchor, place, node, vec_id, score, rank): the best rows in each window of every anchor."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.RecordBatch]] = {}

        def compare() -> Iterator[pa.RecordBatch]:
            tables = {length: pa.Table.from_batches(parts).combine_chunks().to_batches(STRIP_ROWS) for length, parts in held.items()}
            for file in files:
                with open_file(file) as source, np.load(io.BytesIO(source.read())) as packed:
                    found = Search(dict(packed), same_label, best)
                for part in tables.get(found.vectors.shape[1], []):
                    found.add(_numbers(part.column(3), found.vectors.shape[1]), part.column(2).to_numpy(), part.column(0).to_numpy(), part.column(1).to_numpy())
                yield from found.result()

        values = 0
        for batch in batches:
            lengths = batch.column(3).value_lengths().to_numpy()
            for length in np.unique(lengths):
                held.setdefault(int(length), []).append(batch.filter(pa.array(lengths == length)))
            values += int(lengths.sum())
            if values >= HELD_VALUES:
                yield from compare()
                held, values = {}, 0
        if held:
            yield from compare()

    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id", "node")
    return (rows.select("node", "vec_id", "label", "vector").mapInArrow(search, _FOUND)
            .select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= best))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low_percent: int = LOW_PERCENT) -> DataFrame:
    """Hard negatives for each anchor among the rows (vec_id, embedding, label).

    An anchor's positives are the best-scoring other rows of its label. For each of them, the result
    has the best rows of other labels that score from ``low_percent`` of the positive's score to all of
    it: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Of equal
    scores the smaller vec_id comes first. Rows with a null id or label, or without a finite vector, take
    no part; only vectors of equal length are compared; repeated rows count as rows of their own. Other
    columns are read only by ``is_anchor``.
    """
    rows = written(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")).select(
        F.monotonically_increasing_id().alias("node"), F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("chosen")), "labelled-vectors")
    anchors = rows.where("chosen")
    count = anchors.count()
    everything = anchors.select("*", F.array(F.lit(float("-inf"))).alias("lows"), F.array(F.lit(float("inf"))).alias("highs"))
    liked = written(_best(rows, _blocks(everything, count, "anchors"), True, positives), "positives")
    # Window number p of an anchor ends at the score of its positive number p + 1.
    windows = liked.groupBy(F.col("anchor").alias("node")).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("highs"))
    narrowed = anchors.join(windows, "node").select("*", F.transform("highs", lambda x: x * low_percent).alias("lows"))
    close = _best(rows, _blocks(narrowed, count, "anchor-windows"), False, negatives)
    named = liked.join(anchors.select(F.col("node").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor").select(
        "anchor", (F.col("rank") - 1).alias("place"), "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return close.join(named, ["anchor", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
