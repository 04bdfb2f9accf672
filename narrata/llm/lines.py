"""Line deduplication with two Bloom filters.

A first pass enters every document's lines into two filters: one for lines seen once, one for
lines seen again. Most lines of a corpus are seen once, so they never leave their task. Only lines
in the second filter are shuffled, counted exactly by their text, and dropped where they repeat.
False positives of the filters cost some shuffling and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.texts import documents, slices
from narrata.session import written

#: Bits of a filter for each line of the corpus. Fuller filters suspect more lines.
BITS_PER_LINE = 16

#: Fewest and most bits of a filter. Every worker holds two of them: 128 MB at most.
FEWEST_BITS, MOST_BITS = 1 << 21, 1 << 29

#: Filters travel in pieces of this many bytes, which are merged in parallel.
PIECE = 1 << 18


def line_key(line: bytes) -> bytes:
    """What makes lines equal: no white space at the ends, A-Z in lower case."""
    return line.strip().lower()


def _places(keys: list[bytes], bits: int) -> np.ndarray:
    """Two bit positions for each key."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    return np.stack([hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) * np.uint64(31) & np.uint64(bits - 1)])


def _holds(packed: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((packed[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def _enter(packed: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(packed, (places >> np.uint64(3)).ravel(),
                     np.left_shift(1, (places & np.uint64(7)).ravel()).astype(np.uint8))


def filter_bits(docs: DataFrame) -> int:
    """The filter size, a power of two, that suits the number of lines."""
    breaks = F.octet_length("text") - F.octet_length(F.replace(F.col("text"), F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 0
    return min(MOST_BITS, max(FEWEST_BITS, 1 << (BITS_PER_LINE * lines - 1).bit_length()))


def repeated_filter(docs: DataFrame, bits: int) -> bytes:
    """The Bloom filter of lines found in more than one document."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for _, texts in slices(batch):
                keys = [key for text in texts for key in {line_key(line) for line in text.split(b"\n")} if key]
                places = _places(keys, bits)
                if not places.size:
                    continue
                _, first = np.unique(places[0] << np.uint64(32) | places[1], return_index=True)
                repeats = np.ones(len(keys), bool)
                repeats[first] = _holds(once, places[:, first])
                _enter(again, places[:, repeats])
                _enter(once, places[:, first])
        pack = zstandard.ZstdCompressor(level=1).compress
        for n, at in enumerate(range(0, bits // 8, PIECE)):
            if once[at:at + PIECE].any():
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array([n], pa.int32()),
                    "once": pa.array([pack(once[at:at + PIECE].tobytes())], pa.binary()),
                    "again": pa.array([pack(again[at:at + PIECE].tobytes())], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for piece, once, again in zip(*(column.to_pylist() for column in batch.columns)):
                once, again = (np.frombuffer(unpack(x), np.uint8) for x in (once, again))
                if piece in merged:
                    seen = merged[piece]
                    seen[1] |= again | (seen[0] & once)  # a line in two tasks has its bits in both
                    seen[0] |= once
                else:
                    merged[piece] = [once.copy(), again.copy()]
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array(list(merged), pa.int32()),
            "again": pa.array([seen[1].tobytes() for seen in merged.values()], pa.binary())})

    filters = docs.select("text").mapInArrow(build, "piece int, once binary, again binary")
    whole = bytearray(bits // 8)
    for row in filters.repartition("piece").mapInArrow(merge, "piece int, again binary").toLocalIterator():
        whole[row.piece * PIECE:row.piece * PIECE + len(row.again)] = row.again
    return bytes(whole)


def suspected_lines(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """Lines that the filter takes for repeated: doc_id, text_hash, line_no (from 0), key, and
    whether it is the document's first line with that key."""
    bits = bits or filter_bits(docs)
    known = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = np.frombuffer(known.value, np.uint8)
        for batch in batches:
            for part, texts in slices(batch):
                lines = [[line_key(line) for line in text.split(b"\n")] for text in texts]
                keys = [key for own in lines for key in own]
                suspect = np.flatnonzero(_holds(packed, _places(keys, bits)))
                row = np.repeat(np.arange(len(lines)), [len(own) for own in lines])[suspect]
                begin = np.r_[0, np.cumsum([len(own) for own in lines])[:-1]]
                met: set[tuple[int, bytes]] = set()
                out: tuple[list, ...] = ([], [], [], [])
                for r, at in zip(row.tolist(), suspect.tolist()):
                    if key := keys[at]:
                        for column, value in zip(out, (r, at - int(begin[r]), key, (r, key) not in met)):
                            column.append(value)
                        met.add((r, key))
                took = part.take(pa.array(out[0], pa.int32()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": took.column(0), "text_hash": took.column(2), "line_no": pa.array(out[1], pa.int32()),
                    "key": pa.array(out[2], pa.binary()), "first": pa.array(out[3], pa.bool_())})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, line_no int, key binary, first boolean")


def drop_repeated_lines(docs: DataFrame, least_documents: int = 2, least_length: int = 1,
                        keep_first: bool = True, bits: int | None = None) -> DataFrame:
    """Documents without the lines found in ``least_documents`` documents or more.

    Returns doc_id, text, n_lines (before) and n_dropped. Lines are compared by their key, and keys
    under ``least_length`` characters stay. With ``keep_first`` the line stays in its first place:
    the smallest doc_id, then the earliest line. A null or empty text is one empty line, and every
    row counts as a document of its own, repeated rows too. The filters have ``bits`` bits, by default as
    many as suit the number of lines; their size changes no result.
    """
    suspects = written(suspected_lines(docs, bits), "suspected-lines")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "line_no")
    # Written, so that the join below has plain shuffles on both sides: only such joins have their
    # heavy keys split, and one line may stand in a third of all documents.
    repeated = (suspects.groupBy("key").agg(F.sum(F.col("first").cast("int")).alias("n"), F.min(place).alias("at"))
                .where((F.col("n") >= least_documents) & (F.length(F.col("key").cast("string")) >= least_length)))
    dropped = suspects.join(written(repeated, "repeated-lines"), "key")
    if keep_first:
        dropped = dropped.where(place != F.col("at"))
    drops = (dropped.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
             .agg(F.collect_set("line_no").alias("_drops")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash"))
    joined = texts.join(drops, texts.doc_id.eqNullSafe(drops._id) & (texts.text_hash == drops._hash), "left")
    lines = F.split("text", "\n", -1)
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_drops")
    return joined.withColumn("_lines", lines).select(
        "doc_id",
        F.when(F.col("_drops").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")).alias("text"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_drops").isNull(), 0).otherwise(F.size("_drops")).cast("long").alias("n_dropped"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten documents or more share."""
    kept = drop_repeated_lines(documents(spark, folder), least_documents=10, keep_first=False)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
