"""Document fingerprints that stay close when a text is edited.

Hashed byte triplets are counted in buckets. Each bucket is written as the quartile that its count
falls in, two bits, beside the text's length on a log scale. Two digests are compared by a
difference that is bounded, so their likeness lies between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from narrata.llm.texts import documents, map_texts, slices
from narrata.session import written

BUCKETS = 256

#: Places, within five bytes, of the three that are hashed together.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))

_FACTORS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

#: Share of the difference that the lengths can make up.
LENGTH_SHARE = 0.1


def digest(text: bytes) -> bytes:
    """One byte for the length, then two bits for every bucket."""
    data = np.frombuffer(text.ljust(5, b"\0"), np.uint8).astype(np.uint32)
    first, second, third = (data * np.uint32(factor) for factor in _FACTORS)
    n, counts = len(data) - 4, np.zeros(BUCKETS, np.int64)
    for kind, (i, j, k) in enumerate(TRIPLETS):
        mixed = (first[i:i + n] ^ second[j:j + n] ^ third[k:k + n]) + np.uint32(kind)
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(24), minlength=BUCKETS)
    ranked = np.sort(counts)
    quartile = sum((counts > ranked[BUCKETS * q // 4 - 1]).astype(np.uint8) for q in (1, 2, 3))
    packed = quartile.reshape(-1, 4) @ np.array([64, 16, 4, 1], np.uint8)
    return bytes([min(255, round(8 * log(len(text) + 1)))]) + packed.astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """1 for equal digests, 0 for the largest difference there can be."""
    x, y = ((np.frombuffer(d, np.uint8)[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(int) for d in (a, b))
    return float(1 - (1 - LENGTH_SHARE) * np.abs(x - y).mean() / 3 - LENGTH_SHARE * min(1, abs(a[0] - b[0]) / 32))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hexadecimal) of every document. A null text counts as empty."""
    return map_texts(docs.select("doc_id", "text"), "doc_id long, fingerprint string", lambda batch, texts: {
        "doc_id": batch.column(0), "fingerprint": [digest(text).hex() for text in texts]})


_COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def _compare(doc_id: int | None, text: bytes, own: bytes, following: bytes, other: bytes) -> tuple:
    """The row for a document and the next one, given both texts and digests."""
    chars = text.decode(errors="surrogateescape")
    tail = len(chars) // 3
    start = following[:4 * tail].decode(errors="ignore")[:tail]
    edited = (chars[:len(chars) - tail] + start).encode(errors="surrogateescape")
    changed = digest(edited)
    return (doc_id, len(chars), sha256(edited).hexdigest(), own.hex(), changed.hex(),
            likeness(own, changed), likeness(own, other))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, an edited form of it, and the next document by falling doc_id.

    The edited form has the text's last third replaced by the start of the next text; after the
    last document comes the first. The rows are dealt out by ranges of doc_id and each task
    compares neighbours. The two documents at the ends of a range are written with their texts and
    matched across ranges afterwards. Rows without an id come last; equal ids follow each other by
    their text's hash.
    """
    schema = f"{_COMPARED}, part int, end string, text binary"
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int32(), pa.string(), pa.binary()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            for rows, texts in slices(batch):
                out = []
                for doc_id, text in zip(rows.column(0).to_pylist(), texts):
                    own = digest(text)
                    if last is None:
                        out.append((doc_id, *[None] * 6, part, "first", text))
                    else:
                        out.append((*_compare(*last, text, own), None, None, None))
                    last = (doc_id, text, own)
                if out:
                    yield as_batch(out)
        if last is not None:
            yield as_batch([(last[0], *[None] * 6, part, "last", last[1])])

    order = F.col("doc_id").desc_nulls_last()
    dealt = (docs.select("doc_id", "text").repartitionByRange(order)
             .sortWithinPartitions(order, F.xxhash64("text")))
    compared = written(dealt.mapInArrow(run, schema), "neighbours")
    inner = compared.where("end is null").select(*names[:7])

    first = compared.where("end = 'first'").select("part", F.col("text").alias("following"))
    last = compared.where("end = 'last'").select("part", "doc_id", "text")
    # One small row for each range: which range comes next.
    ranges = first.select("part")
    after = ranges.select("part", F.lead("part").over(Window.orderBy("part")).alias("next"))
    start = ranges.agg(F.min("part")).first()[0]
    pairs = (last.join(after, "part").select("doc_id", "text", F.coalesce("next", F.lit(start)).alias("part"))
             .join(first, "part").select("doc_id", "text", "following"))

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compare(doc_id, text, digest(text), following, digest(following))
                    for doc_id, text, following in zip(*(column.to_pylist() for column in batch.columns))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names[:7])

    return inner.unionAll(pairs.mapInArrow(join_ends, _COMPARED))


def neighbour_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike every document is to an edited form of itself and to the next document."""
    return compare_with_next(documents(spark, folder))
