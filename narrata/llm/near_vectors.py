"""Near-duplicate embeddings: an exact join of all vectors within an angle of each other.

Angles obey the triangle inequality, and pivots put it to use. A dense group of vectors gets a ball
around a pivot, half the angle wide: its members are all linked, so they are counted and never
compared, however many copies there are. The other vectors fall into the cells of their nearest
pivots. A vector also visits the balls and cells beyond its own that may hold a vector within the
angle, and every cell and ball is then joined by itself.

How many cells a vector visits depends on the data. Vectors that form topics visit few. Vectors
spread evenly over many dimensions are all about as far from each other, so no exact method can
tell cells apart: they visit half of all cells, and the work grows with the square of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.components import connected_components
from narrata.session import written
from narrata.sources.tables import read_table

COSINE = 0.9

#: Vectors in a cell that one task holds while others visit; larger cells are cut up.
BLOCK_ROWS = 4096

#: Pivots are chosen from a sample of at most this many vectors, and numbers in all.
SAMPLE_ROWS, SAMPLE_VALUES = 8192, 1 << 22

#: A group gets a ball if the sample holds at least this many of its vectors.
BALL_SAMPLE = 4

#: Most cells, and most balls.
MOST_PIVOTS = 1024

#: Angles are widened by this much before cells are ruled out, and narrowed before pairs are taken as linked.
_SLACK = 1e-6

_DEALT = "block long, role int, node long, vector array<double>"
_FOUND = "a long, b long, links long"


def finite(vector: str) -> Column:
    """Whether the vector holds numbers, none of them missing or infinite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usable(vector: str) -> Column:
    """Whether the vector has a direction: finite, and not only zeros."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def directions(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares from overflowing
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def angles(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(rows @ pivots.T, -1, 1))


class Pivots:
    """Balls and cells over vectors of one length. Places 0 to ``balls`` - 1 are balls, the rest cells."""

    def __init__(self, sample: np.ndarray, cells: int, angle: float) -> None:
        """Balls go to the densest groups of the sample, cells to its first vectors outside them."""
        self.angle = angle
        near = np.concatenate([(angles(sample[i:i + 1024], sample) <= angle / 2).sum(axis=1) for i in range(0, len(sample), 1024)])
        free, balls = np.ones(len(sample), bool), []
        for i in np.argsort(-near, kind="stable"):
            if near[i] < BALL_SAMPLE or len(balls) == MOST_PIVOTS:
                break
            if free[i]:
                balls.append(i)
                free &= angles(sample, sample[i:i + 1])[:, 0] > angle / 2
        outside = np.flatnonzero(free)[:cells]
        self.balls = len(balls)
        self.at = sample[[*balls, *(outside if len(outside) else [0])]]

    def home(self, turned: np.ndarray) -> np.ndarray:
        """The ball that holds each vector, or else its nearest cell, from the angles to all pivots."""
        cell = self.balls + turned[:, self.balls:].argmin(axis=1)
        if not self.balls:
            return cell
        ball = turned[:, :self.balls].argmin(axis=1)
        return np.where(turned[:, :self.balls].min(axis=1) <= self.angle / 2 - _SLACK, ball, cell)

    def visits(self, rows: np.ndarray, turned: np.ndarray, home: np.ndarray, place: int, widest: float) -> np.ndarray:
        """Whether each vector visits the place, whose members are within ``widest`` of its pivot.

        Of two cells, or two balls, one visits the other, by turns; vectors of cells visit balls.
        """
        may = turned[:, place] <= widest + self.angle + _SLACK
        ahead = (home - place) % len(self.at)
        turn = (2 * ahead < len(self.at)) | ((2 * ahead == len(self.at)) & (home > place))
        if place < self.balls:
            return may & (home != place) & ((home >= self.balls) | turn)
        # Members of the place are nearer to its pivot than to the visitor's own. So the plane between
        # the two pivots lies between them and the visitor, and may be too far away.
        gap = np.linalg.norm(self.at[home] - self.at[place], axis=1)
        past = np.cos(turned[np.arange(len(home)), home]) - np.cos(turned[:, place])
        return may & (home != place) & (home >= self.balls) & turn & (past <= 2 * np.sin(self.angle / 2) * gap + _SLACK)


def _by_length(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = batch.column(column).value_lengths().to_numpy()
    for length in np.unique(lengths):
        yield int(length), batch.filter(pa.array(lengths == length))


def _pivots(rows: DataFrame, angle: float) -> dict[int, Pivots]:
    """Pivots for each vector length, from a bounded sample of the rows (node, vector)."""
    sizes = {row.length: row.rows for row in rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("rows")).collect()}
    chosen = {}
    for length, count in sizes.items():
        sample = (rows.where(F.size("vector") == length).orderBy(F.xxhash64("node")).select("vector")
                  .limit(max(BALL_SAMPLE, min(SAMPLE_ROWS, SAMPLE_VALUES // length))).toArrow())
        chosen[length] = Pivots(directions(sample.column(0).combine_chunks()), min(MOST_PIVOTS, -(-count // BLOCK_ROWS)), angle)
    return chosen


def _merge(top: np.ndarray, hits: np.ndarray, first: int) -> list[tuple[int, int]]:
    """Join the groups in ``top`` that the hits connect, and return the links that did so.

    Rows of ``hits`` are the members from ``first`` on, columns those from 0. A group is named by its
    least member. Every round joins each member to one of another group, so few rounds are needed.
    """
    def root(x: int) -> int:
        while top[x] != x:
            top[x] = x = top[top[x]]
        return x

    links = []
    while True:
        apart = hits & (top[first:first + len(hits), None] != top[None, :hits.shape[1]])
        guests, members = np.flatnonzero(apart.any(axis=1)), np.flatnonzero(apart.any(axis=0))
        if not len(guests):
            return links
        pairs = [*zip(guests + first, apart[guests].argmax(axis=1)), *zip(apart[:, members].argmax(axis=0) + first, members)]
        for a, b in pairs:
            x, y = root(a), root(b)
            if x != y:
                top[max(x, y)] = min(x, y)
                links.append((a, b))
        while (top[top] != top).any():
            top[:] = top[top]


def _links(rows: DataFrame, cosine: float) -> DataFrame:
    """What each place's join found: how many links a row has there (a, links), and enough of the
    links (a, b) to connect all that belong together."""
    angle = float(np.arccos(cosine))
    pivots = _pivots(rows, angle)

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch, 1):
                turned = angles(directions(part.column(1)), pivots[length].at)
                home = pivots[length].home(turned)
                yield pa.RecordBatch.from_pydict({"length": np.full(len(home), length, np.int32), "place": home, "node": part.column(0),
                                                  "turned": turned[np.arange(len(home)), home]})

    found = (rows.mapInArrow(homes, "length int, place long, node long, turned double").groupBy("length", "place")
             .agg(F.count("*").alias("rows"), F.max("turned").alias("widest"), F.min("node").alias("first"))
             .orderBy("length", "place").collect())
    places: dict[int, dict[int, tuple[int, int, float]]] = {}
    balls, blocks = {}, 0
    for row in found:
        slices = -(-row.rows // BLOCK_ROWS)
        places.setdefault(row.length, {})[row.place] = blocks, slices, row.widest
        if row.place < pivots[row.length].balls:
            balls |= {block: (row.rows, row.first) for block in range(blocks, blocks + slices)}
        blocks += slices

    def placed(part: pa.RecordBatch, at: np.ndarray, block: np.ndarray, role: int) -> pa.RecordBatch:
        part = part.take(pa.array(at))
        return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(np.full(len(at), role, np.int32)),
                                           part.column(0), part.column(1)], ["block", "role", "node", "vector"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, part in _by_length(batch, 1):
                over, unit = pivots[length], directions(part.column(1))
                turned = angles(unit, over.at)
                home, mix = over.home(turned), part.column(2).to_numpy()
                own = np.array([places[length][place][0] + value % places[length][place][1] for place, value in zip(home, mix)])
                yield placed(part, np.arange(len(home)), own, 0)
                for place, (start, slices, widest) in places[length].items():
                    guests = over.visits(unit, turned, home, place, widest)
                    for block in range(start, start + slices):
                        at = np.flatnonzero(guests | ((home == place) & (own < block)) if place >= over.balls else guests)
                        if len(at):
                            yield placed(part, at, np.full(len(at), block), 1)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, unit, nodes, top = None, [], None, None, None

        def links(a: np.ndarray, b: np.ndarray | None, count: np.ndarray | None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()) if b is not None else pa.nulls(len(a), pa.int64()),
                                               pa.array(count, pa.int64()) if count is not None else pa.nulls(len(a), pa.int64())], ["a", "b", "links"])

        def settle() -> Iterator[pa.RecordBatch]:
            """Join the members of the block with each other."""
            nonlocal unit, nodes, top
            unit, nodes = directions(pa.chunked_array([p.column(3) for p in parts]).combine_chunks()), np.concatenate([p.column(2) for p in parts])
            top = np.arange(len(nodes))
            if block in balls:
                rows, first = balls[block]
                top[:] = 0
                yield links(nodes, None, np.full(len(nodes), rows - 1))
                yield links(nodes, np.full(len(nodes), first), None)
                return
            for start in range(0, len(nodes), 1024):
                hits = unit[start:start + 1024] @ unit.T >= cosine
                hits[np.arange(len(hits)), start + np.arange(len(hits))] = False
                yield from tell(nodes[start:start + 1024], hits, start, False)

        def tell(guests: np.ndarray, hits: np.ndarray, first: int, both: bool) -> Iterator[pa.RecordBatch]:
            nonlocal top
            if not hits.any():
                return
            for who, count in [(guests, hits.sum(axis=1)), *([(nodes, hits.sum(axis=0))] if both else [])]:
                yield links(who[count > 0], None, count[count > 0])
            names = np.concatenate([nodes, guests]) if both else nodes
            joined = np.array(_merge(top, hits, first), np.int64).reshape(-1, 2)
            yield links(names[joined[:, 0]], names[joined[:, 1]], None)

        for batch in batches:
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if keys[0, start] != block:
                    if parts and unit is None:
                        yield from settle()
                    block, parts, unit = keys[0, start], [], None
                if keys[1, start] == 0:
                    parts.append(part)
                    continue
                if unit is None:
                    yield from settle()
                for i in range(0, part.num_rows, 1024):
                    some = part.slice(i, 1024)
                    top = np.concatenate([top[:len(nodes)], len(nodes) + np.arange(some.num_rows)])
                    yield from tell(some.column(2).to_numpy(), directions(some.column(3)) @ unit.T >= cosine, len(nodes), True)
        if parts and unit is None:
            yield from settle()

    mixed = rows.select("node", "vector", F.pmod(F.xxhash64("node"), F.lit(1 << 30)).alias("mix"))
    return (mixed.mapInArrow(deal, _DEALT).repartition(max(1, min(blocks, 10_000)), "block")
            .sortWithinPartitions("block", "role").mapInArrow(meet, _FOUND))


def group_near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Each row of (vec_id, embedding) with its links to vectors of at least this cosine.

    Returns vec_id, n_links (other rows linked directly), component_id (the smallest vec_id that links
    lead to, its own included) and kept (vec_id = component_id). Null vectors, vectors with null or
    non-finite numbers and vectors of zeros only are linked with nothing, and neither are vectors of
    different lengths. Repeated rows count as rows of their own. A row without an id takes part, and
    names its group only where no row has one. ``cosine`` must be above 0. Other columns are not read.
    """
    rows = written(vectors.select(F.monotonically_increasing_id().alias("node"), "vec_id",
                                  F.when(usable("embedding"), F.col("embedding").cast("array<double>")).alias("vector")), "vectors")
    found = written(_links(rows.where("vector IS NOT NULL").select("node", "vector"), cosine), "vector-links")
    counts = found.where("links IS NOT NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    component = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    grouped = written(rows.select("node", "vec_id").join(counts, "node", "left").join(component, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "node").alias("component")), "vector-groups")
    least = grouped.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return grouped.join(least, "component").select(
        "vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings, whatever their labels."""
    return group_near_vectors(read_table(spark, folder, "embeddings"))
