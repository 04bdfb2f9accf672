"""Token ids of a corpus in compressed binary files that can be searched.

Documents are tokenised in ascending doc_id order and written as shards. A shard is one file: a
header, the documents' ids and token counts, and the token ids as a wavelet matrix, each part a
Zstandard frame. A shard answers which token stands where, how often a token occurs and where,
without its ids being unpacked.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from narrata.llm.shared_files import dealt_to_readers, open_file, write_file
from narrata.llm.texts import documents, slices
from narrata.llm.wavelet import WaveletMatrix
from narrata.session import scratch_path, small_batches, written

MAGIC = b"TOKWM1\0\0"

#: Token ids after which a shard ends.
SHARD_TOKENS = 2 << 20

#: The id written after every document.
END_ID = 1

#: Parts of words whose ids a worker remembers before it starts afresh.
REMEMBERED = 400_000

#: Longer texts are encoded in parts of about this many bytes, cut at white space.
PART_BYTES = 1 << 20

_SPACE = re.compile(rb"\s")

# A run of lower-case letters (ASCII or Latin-1 in UTF-8) or of marks, where nothing else is left of
# its word; any other word is taken whole.
_LETTERS = rb"(?:[a-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
_MARKS = rb"[.,;:!?*%&#$()]"
_PLAIN = re.compile(rb"%b|%b+" % (_LETTERS, _MARKS))
_PIECE = re.compile(rb"%b(?=%b*+(?:\s|\Z))|%b++(?=\s|\Z)|\S+" % (_LETTERS, _MARKS, _MARKS))


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    while len(text) - start > PART_BYTES and (space := _SPACE.search(text, start + PART_BYTES)):
        yield text[start:space.start()]
        start = space.start()
    yield text[start:]


class WordEncoder:
    """Encodes texts piece by piece and remembers the ids.

    Words repeat far more often than tokenisers are fast. The ids of a text are those of its words
    only if the tokeniser drops white space and never looks across it; likewise, the ids of a plain
    word don't depend on its case or on the marks after it only for some tokenisers. Both are tried
    on sample text first, and where they fail, texts or words are encoded whole.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.ids: dict[bytes, bytes] = {}
        self.added = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        whole, *parts = self._encode([b"\xc3\x89t\xc3\xa9, the\n\tWORD x:  Stra\xc3\x9fe!? ...a,", b"\xc3\x89t\xc3\xa9,", b"the",
                                      b"WORD", b"x:", b"Stra\xc3\x9fe!?", b"...a,"])
        self.by_word = whole == b"".join(parts)
        whole, *parts = self._encode([b"\xc3\xa9T\xc3\xa9,; Word. x*%&#$()!?:", b"\xc3\xa9t\xc3\xa9", b",;", b"word", b".", b"x", b"*%&#$()!?:"])
        self.by_piece = self.by_word and whole == b"".join(parts)
        vocabulary, suffix = self.tokenizer.get_vocab(), getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([text.decode(errors="replace") for text in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _encode_plain(self, pieces: list[bytes]) -> list[bytes]:
        """Plain pieces, many in one call where tokens show which ends a word."""
        if not self.ends.any():
            return self._encode(pieces)
        together = b"".join(self._encode([b" ".join(pieces[n:n + 64]) for n in range(0, len(pieces), 64)]))
        stops = (4 * (np.flatnonzero(self.ends[np.frombuffer(together, "<u4")]) + 1)).tolist()
        if len(stops) != len(pieces):
            return self._encode(pieces)
        return [together[start:stop] for start, stop in zip([0, *stops], stops)]

    def _pieces(self, text: bytes) -> list[bytes]:
        lowered = text.lower()  # A-Z only
        if not self.by_piece or any(token in lowered for token in self.added):
            return text.split()
        return _PIECE.findall(lowered)

    def _encode_pieces(self, texts: list[bytes]) -> list[bytes]:
        split = [self._pieces(text) for text in texts]
        if len(self.ids) >= REMEMBERED:
            self.ids.clear()
        unknown = set().union(*split).difference(self.ids)
        plain = [piece for piece in unknown if self.by_piece and _PLAIN.fullmatch(piece)]
        others = list(unknown.difference(plain))
        for new, encode in ((plain, self._encode_plain), (others, self._encode)):
            for n in range(0, len(new), 16384):
                self.ids.update(zip(new[n:n + 16384], encode(new[n:n + 16384])))
        return [b"".join(map(self.ids.__getitem__, pieces)) for pieces in split]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if not self.by_word:
            return self._encode(texts)
        short = iter(self._encode_pieces([text for text in texts if len(text) <= PART_BYTES]))
        return [next(short) if len(text) <= PART_BYTES else
                b"".join(self._encode_pieces([part])[0] for part in _parts(text)) for text in texts]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokeniser's definition, kept by a Python worker from task to task."""
    return WordEncoder(definition)


def pack_shard(doc_ids: list[int | None], counts: list[int], ids: np.ndarray) -> bytes:
    """A shard file's content."""
    bits = max(1, int(ids.max(initial=0)).bit_length())
    matrix = WaveletMatrix.build(ids.astype(np.uint16 if bits <= 16 else np.uint32), bits)
    compress = zstandard.ZstdCompressor(level=1).compress
    known = np.array([d is not None for d in doc_ids], np.uint8)
    parts = [np.array([d or 0 for d in doc_ids], "<i8"), known, np.array(counts, "<i8"), *matrix.planes]
    frames = [compress(part.tobytes()) for part in parts]
    header = json.dumps({"documents": len(doc_ids), "tokens": len(ids), "bits": bits,
                         "frames": [len(frame) for frame in frames]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *frames])


def unpack_shard(content: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """The documents' ids, their token counts, and the searchable token ids."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    at = 12 + struct.unpack_from("<I", content, 8)[0]
    header = json.loads(content[12:at])
    parts, unpack = [], zstandard.ZstdDecompressor().decompress
    for size in header["frames"]:
        parts.append(unpack(content[at:at + size]))
        at += size
    doc_ids, known, counts = (np.frombuffer(part, kind) for part, kind in zip(parts, ("<i8", np.uint8, "<i8")))
    planes = [np.frombuffer(part, np.uint8) for part in parts[3:]]
    return ([d if k else None for d, k in zip(doc_ids.tolist(), known)], counts,
            WaveletMatrix(header["tokens"], planes))


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Tokenise the documents into shard files under the folder, in ascending doc_id order.

    ``tokenizer`` is the path of a tokenizers file, read by the driver. Returns one row for each
    shard: file, start (tokens before it), n_documents and n_tokens. A null text has no tokens but
    the end id. Rows without a doc_id come first, and rows that share one follow each other by
    their text's hash.
    """
    definition = Path(tokenizer).read_text()
    small_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        doc_ids, held, tokens, encoder = [], [], 0, word_encoder(definition)

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            file = write_file(folder, ".tokens", pack_shard(doc_ids, [len(h) // 4 for h in held], ids))
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "file": [file],
                "n_documents": pa.array([len(doc_ids)], pa.int64()), "n_tokens": pa.array([len(ids)], pa.int64())})

        for batch in batches:
            for rows, texts in slices(batch):
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    tokens += len(ids) // 4 + 1
                    if tokens >= SHARD_TOKENS:
                        yield close()
                        number, doc_ids, held, tokens = number + 1, [], [], 0
        if doc_ids:
            yield close()

    order = F.col("doc_id").asc_nulls_first()
    dealt = docs.select("doc_id", "text").repartitionByRange(order).sortWithinPartitions(order, F.xxhash64("text"))
    shards = written(dealt.mapInArrow(run, "part int, number int, file string, n_documents long, n_tokens long"), "shards")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    return shards.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"),
                         "n_documents", "n_tokens")


def read_tokens(shards: DataFrame) -> DataFrame:
    """The documents of the shards: doc_id, start (tokens of all documents before it), n_tokens and
    ids (little-endian 32-bit integers, end id included)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                with open_file(name) as file:
                    doc_ids, counts, matrix = unpack_shard(file.read())
                ids, ends = memoryview(matrix.decode().astype("<u4").tobytes()), np.cumsum(counts)
                begins = ends - counts
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "start": pa.array(begins + start, pa.int64()),
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())})

    return dealt_to_readers(shards.select("file", "start"), "file").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids binary")


def find_token(shards: DataFrame, token: int) -> DataFrame:
    """Every place (counted over the whole corpus) where the token stands, looked up in the shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(column.to_pylist() for column in batch.columns)):
                with open_file(name) as file:
                    matrix = unpack_shard(file.read())[2]
                places = [start + matrix.select(token, n) for n in range(matrix.count(token))]
                yield pa.RecordBatch.from_pydict({"place": pa.array(places, pa.int64())})

    return dealt_to_readers(shards.select("file", "start"), "file").mapInArrow(run, "place long")


def tokenised(docs: DataFrame) -> DataFrame:
    """Write the documents' tokens, read them back, and return each document's place and checksum."""
    spark = docs.sparkSession
    shards = write_tokens(docs, scratch_path(spark, "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the corpus's token files."""
    return tokenised(documents(spark, folder))
