"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints within a few bits of each other are linked, and documents that links connect form a
group. Equal fingerprints are first merged into one row, so a text with millions of copies costs
one row. Of five blocks of a fingerprint's bits, two at least are equal in any pair within three
bits. The fingerprints are therefore dealt out by every pair of blocks, which brings each close
pair together in some shard, and a BK-tree over each shard finds the links. A shard is a small
share of all fingerprints. Trees stay in the task that built them: trees over a whole corpus have
no size bound that would allow a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.components import connected_components
from narrata.llm.texts import documents, extras_aside, map_texts
from narrata.session import written

SHINGLE_WORDS = 3
MAX_BITS = 3


def fingerprint(text: bytes, words_each: int = SHINGLE_WORDS) -> int:
    """The majority of the bits of all shingle hashes; zero for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(words_each, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), ">u8", len(words) - width + 1)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (as a signed long) and a hash of the text, for every document."""

    def work(batch: pa.RecordBatch, texts: list[bytes]) -> dict[str, object]:
        prints = np.array([fingerprint(text, words_each) for text in texts], np.uint64)
        return {"doc_id": batch.column(0), "fingerprint": prints.view(np.int64),
                "text_hash": np.array([xxhash.xxh64_intdigest(text, 42) for text in texts], np.uint64).view(np.int64)}

    return map_texts(docs.select("doc_id", "text"), "doc_id long, fingerprint long, text_hash long", work)


class BKTree:
    """Fingerprints as a tree whose edges carry the Hamming distance between child and parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while distance := (node[0] ^ value).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def near(self, value: int, radius: int) -> list[int]:
        """Members within the radius. By the triangle inequality only edges within the radius of
        the distance to their parent can lead there."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            member, children = open_nodes.pop()
            distance = (member ^ value).bit_count()
            if distance <= radius:
                found.append(member)
            if len(children) > 2 * radius + 1:
                open_nodes += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
            else:
                open_nodes += [child for d, child in children.items() if -radius <= d - distance <= radius]
        return found


def _shards(value: Column, radius: int) -> Column:
    """Keys under which a fingerprint meets every other within the radius.

    With radius + 2 blocks of bits, a pair within the radius has two blocks in common.
    """
    edges = np.linspace(0, 64, radius + 3).astype(int)
    blocks = [F.shiftrightunsigned(value, int(lo)).bitwiseAND(F.lit((1 << int(hi - lo)) - 1).cast("long"))
              for lo, hi in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(n), blocks[i], blocks[j])
                     for n, (i, j) in enumerate(combinations(range(len(blocks)), 2))))


def links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the radius of each other.

    Within a shard only links that join two parts still apart are returned: at most one less than
    it has members, never all pairs.
    """
    dealt = (prints.select("fingerprint").distinct()
             .select("fingerprint", F.explode(_shards(F.col("fingerprint"), radius)).alias("shard"))
             .repartition("shard").sortWithinPartitions("shard", "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, parent = None, BKTree(), {}

        def top(x: int) -> int:
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for batch in batches:
            pairs: list[tuple[int, int]] = []
            for value, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                value &= (1 << 64) - 1
                if key != shard:
                    shard, tree, parent = key, BKTree(), {}
                parent[value] = value
                for other in tree.near(value, radius):
                    a, b = top(value), top(other)
                    if a != b:
                        parent[b] = a
                        pairs.append((value, other))
                tree.add(value)
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": ends[:, 0].copy(), "b": ends[:, 1].copy()})

    return dealt.mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group.

    Returns doc_id, fingerprint, text_hash, component_id (the group's smallest doc_id) and
    ``kept`` (doc_id and text_hash of the one document that stands for the group). A null text
    counts as empty; texts without words have fingerprint zero and are linked like any other.
    Rows without an id take part, and stand for a group only where no row has one. Other columns
    are not read.
    """
    prints = written(fingerprints(docs, words_each), "fingerprints")
    component = connected_components(links(prints, radius))
    distinct = prints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
    named = distinct.join(component, distinct.fingerprint == component.node, "left").select(
        "fingerprint", "least", "first", F.coalesce("component", "fingerprint").alias("component"))
    groups = named.groupBy("component").agg(F.min("least").alias("component_id"), F.min("first").alias("kept"))
    by_print = named.select("fingerprint", "component").join(groups, "component").select(
        "fingerprint", "component_id", F.struct("kept.doc_id", "kept.text_hash").alias("kept"))
    # Written, so that a fingerprint with very many copies can be split in the join.
    return prints.join(written(by_print, "groups"), "fingerprint").select("doc_id", "fingerprint", "text_hash", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """The documents without those that another one of their group stands for, columns unchanged.

    Of rows that repeat both id and text, one stays.
    """
    kept = (group_near_duplicates(docs, words_each, radius).select("kept").distinct()
            .select(F.col("kept.doc_id").alias("_kept_id"), F.col("kept.text_hash").alias("_kept_hash")))
    plain, columns = extras_aside(docs, "doc_id", "text")
    marked = plain.withColumn("_text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    return (marked.join(kept, marked.doc_id.eqNullSafe(kept._kept_id) & (marked._text_hash == kept._kept_hash), "left_semi")
            .dropDuplicates(["doc_id", "_text_hash"]).select(*columns))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(documents(spark, folder)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
