"""Near-duplicate vectors and hard negatives against plain searches over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from narrata.llm import hard_negatives as hard
from narrata.llm import near_vectors as near

SCHEMA = "vec_id long, embedding array<float>, label int, node string, vector string"
NAN, INF = float("nan"), float("inf")


def made_up(spread: int, groups: list[int], size: int = 12) -> list[list[float]]:
    """Vectors in all directions, groups of near copies, exact copies and longer versions of some."""
    pick = np.random.default_rng(5)
    rows = [*pick.normal(size=(spread, size))]
    for count in groups:
        middle = pick.normal(size=size)
        rows += [middle + pick.normal(size=size) * scale for scale in pick.choice([0, 0.02, 0.2, 0.35], count)]
    return [row.tolist() for row in [*rows, 3 * rows[0], rows[-1]]]


#: Vectors that link with nothing, and two of another length that link with each other.
ODD = [None, [], [0.0] * 12, [None] + [1.0] * 11, [NAN] + [1.0] * 11, [INF] + [1.0] * 11, [1.0, 0.0], [2.0, 0.1]]


def plain_groups(rows: list[tuple[int, list[float] | None]]) -> dict[int, tuple[int, int]]:
    def unit(vector):
        if not vector or None in vector or not np.isfinite(vector).all() or not any(vector):
            return None
        vector = np.array(vector, np.float32).astype(float)
        return vector / np.linalg.norm(vector)

    units = {i: unit(vector) for i, vector in rows}
    links = {i: [j for j, b in units.items() if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9]
             for i, a in units.items()}
    group = {}
    for i in sorted(links):
        waiting = [i] if i not in group else []
        while waiting:
            j = waiting.pop()
            if j not in group:
                group[j] = i
                waiting += links[j]
    return {i: (len(links[i]), group[i]) for i in links}


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_near_vectors_equal_a_plain_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near, "BLOCK_ROWS", block_rows)
    rows = list(enumerate([*ODD, *made_up(150, [60, 40, 9, 3, 2])]))
    frame = spark.createDataFrame([(i, vector, 0, "clash", "clash") for i, vector in rows], SCHEMA).repartition(3)
    found = near.group_near_vectors(frame).collect()
    assert {row.vec_id: (row.n_links, row.component_id) for row in found} == plain_groups(rows)
    assert len(found) == len(rows) and all(row.kept == (row.vec_id == row.component_id) for row in found)


def test_near_vectors_with_repeated_and_missing_ids(spark):
    frame = spark.createDataFrame([(5, [1.0, 2.0]), (5, [1.0, 2.0]), (None, [1.0, 2.0]), (None, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = sorted(((row.vec_id, row.n_links, row.component_id, row.kept) for row in near.group_near_vectors(frame).collect()), key=str)
    assert found == [(5, 2, 5, True), (5, 2, 5, True), (None, 0, None, True), (None, 2, 5, False)]
    assert near.group_near_vectors(frame.limit(0)).count() == 0


def plain_negatives(rows: list[tuple[int, list[int], int]]) -> set[tuple]:
    found = set()
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(np.dot(vector, other)), i, other_label) for i, other, other_label in rows if i != anchor and len(other) == len(vector))
        for positive, like, _ in [row for row in scored if row[2] == label][:5]:
            close = [row for row in scored if row[2] != label and 80 * -positive <= 100 * -row[0] <= 100 * -positive][:5]
            found |= {(anchor, like, rank + 1, i, -positive, -score) for rank, (score, i, _) in enumerate(close)}
    return found


@pytest.mark.parametrize("strip, block, few", [(4096, 1024, 0.1), (16, 8, 1.0)])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, strip, block, few):
    monkeypatch.setattr(hard, "STRIP_ROWS", strip)
    monkeypatch.setattr(hard, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard, "FEW", few)
    whole = [[int(4 * x) for x in vector] for vector in made_up(200, [40, 30, 5])] + [[0] * 12, [1, 2], [2, 2], [2, 1]]
    rows = [(i, vector, i % 3) for i, vector in enumerate(whole)]
    odd = [(1000 + i, vector, 1) for i, vector in enumerate(ODD) if vector is None or None in vector or len(vector) == 0 or not np.isfinite(vector).all()]
    odd += [(None, [1.0] * 12, 1), (2000, [1.0] * 12, None)]
    frame = spark.createDataFrame([(i, vector and [None if x is None else float(x) for x in vector], label, "clash", "clash")
                                   for i, vector, label in rows + odd], SCHEMA).repartition(3)
    found = [tuple(row) for row in hard.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert set(found) == plain_negatives(rows) and len(found) == len(set(found)) > 100
    assert hard.hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_tree_has_the_shortest_edges():
    points = np.array([[0.0, 0], [10, 0], [1, 0], [11, 0], [5, 0]])
    order, parent, edges, levels = hard.spanning_tree(points)
    assert order[0] == 0 and sorted(edges) == [0, 1, 1, 4, 5] and levels[0] == 0 and levels[-1] == 5
    assert all(parent[i] < i for i in range(1, 5))
