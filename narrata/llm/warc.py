"""WARC archives as seekable Zstandard bundles.

Records are grouped in frames that decompress independently. A seek table at the file's end, in the
Zstandard seekable format, gives every frame's size, and the record index gives each record's place
within its frame, so one record is read by decompressing one frame. Any Zstandard reader can
unpack a whole archive, as the seek table is a frame that readers skip.

Pages with equal payloads are stored once: one page gets a response record, the others a revisit
record that names it.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.llm.shared_files import dealt_to_readers, open_file, write_file
from narrata.session import scratch_path, written
from narrata.sources.tables import read_table

#: Uncompressed bytes after which a frame ends, and compressed bytes after which an archive ends.
FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 64 << 20

# The seekable format's constants: the skippable frame's magic number and the footer's.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "page_id long, archive string, frame int, start long, length long"


class BundleWriter:
    """Collects records into frames, and frames into one archive."""

    def __init__(self) -> None:
        self.frames: list[tuple[int, int]] = []
        self.packed: list[bytes] = []
        self.open: list[bytes] = []
        self.held = 0
        self.size = 0
        self._compress = zstandard.ZstdCompressor(level=3).compress

    def add(self, record: bytes) -> tuple[int, int]:
        """The record's frame number and its start within the frame."""
        if self.held >= FRAME_BYTES:
            self._close_frame()
        place = len(self.frames), self.held
        self.open.append(record)
        self.held += len(record)
        return place

    def _close_frame(self) -> None:
        frame = self._compress(b"".join(self.open))
        self.packed.append(frame)
        self.frames.append((len(frame), self.held))
        self.size += len(frame)
        self.open, self.held = [], 0

    def finish(self) -> bytes:
        if self.open:
            self._close_frame()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        footer = struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        return b"".join([*self.packed, struct.pack("<II", _SKIPPABLE, len(table) + len(footer)), table, footer])


class BundleReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, file) -> None:
        self.file = file
        size = file.size()
        file.seek(size - 9)
        count, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table at its end")
        file.seek(size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, whole in struct.iter_unpack("<II", file.read(8 * count)):
            self.frames.append((at, packed, whole))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, whole = self.frames[number]
        self.file.seek(at)
        return zstandard.ZstdDecompressor().decompress(self.file.read(packed), max_output_size=whole)


def _digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that names an equal page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date),
              ("WARC-Target-URI", " ".join((url or "").split())),
              ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
              ("Content-Type", "application/http;msgtype=response"),
              ("Content-Length", str(len(block)))]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(data: bytes, start: int = 0) -> Iterator[tuple[dict[str, str], bytes, int]]:
    """Each record's fields, the HTTP head's Content-Length included as ``Payload-Length``, its
    payload and the place where it ends."""
    while start < len(data):
        body = data.index(b"\r\n\r\n", start) + 4
        fields = dict(line.split(": ", 1) for line in data[start:body - 4].decode().split("\r\n")[1:])
        end = body + int(fields["Content-Length"])
        payload = data.index(b"\r\n\r\n", body, end) + 4
        fields["Payload-Length"] = data[body:payload].decode().rpartition("Content-Length: ")[2].strip()
        start = end + 4
        yield fields, data[payload:end], start


def _page(identifier: str) -> int | None:
    number = identifier.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the pages as archives under the folder and return the record index.

    Of pages whose payloads are equal and have ``least_bytes`` or more, the one with the largest
    page_id is the response and the others revisit it. A null page is an empty payload. Rows
    without a page_id revisit too, or are responses where no equal row has one; rows that repeat the
    largest page_id are each a response. The index has page_id, archive, frame, and start and
    length within the frame.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    original = (pages.select("page_id", F.sha1(payload).alias("digest")).groupBy("digest")
                .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers = F.when((F.octet_length("html") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("original")),
                    F.col("original"))
    # A payload shared by very many pages makes one key heavy. Adaptive execution splits it, if both
    # sides of the join are plain shuffles; hence the originals are written first.
    planned = known.join(written(original, "originals"), "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, index = BundleWriter(), []

        def close() -> pa.RecordBatch:
            archive = write_file(folder, ".warc.zst", bundle.finish())
            page, frame, start, length = zip(*index)
            return pa.RecordBatch.from_pydict({
                "page_id": pa.array(page, pa.int64()), "archive": pa.array([archive] * len(page), pa.string()),
                "frame": pa.array(frame, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64())})

        for batch in batches:
            for at in range(batch.num_rows):
                page_id, url, html, refers_to = (column[at].as_py() for column in batch.columns)
                record = make_record(page_id, url, html.encode(errors="surrogatepass"), refers_to, date)
                index.append((page_id, *bundle.add(record), len(record)))
                if bundle.size >= ARCHIVE_BYTES:
                    yield close()
                    bundle, index = BundleWriter(), []
        if index:
            yield close()

    return written(planned.mapInArrow(run, _INDEX), "warc-index")


def read_page(archive: str, frame: int, start: int) -> tuple[dict[str, str], bytes]:
    """One record by its entry in the index: its fields and its payload."""
    with open_file(archive) as file:
        fields, payload, _ = next(read_records(BundleReader(file).frame(frame), start))
    return fields, payload


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives named in the column ``archive``.

    Returns page_id, url, payload (null for revisits), payload_bytes and payload_digest (both of
    the full payload), record_type and refers_to. Length and digest are those of the payload as read;
    only revisits, which hold none, go by what their fields say.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                with open_file(archive) as file:
                    bundle = BundleReader(file)
                    for number in range(len(bundle.frames)):
                        yield _as_batch(list(read_records(bundle.frame(number))))

    each = dealt_to_readers(archives.select("archive").distinct(), "archive")
    return each.mapInArrow(run, "page_id long, url string, payload binary, payload_bytes long, "
                                "payload_digest string, record_type string, refers_to long")


def _as_batch(records: list[tuple[dict[str, str], bytes, int]]) -> pa.RecordBatch:
    heads = [fields for fields, _, _ in records]
    kinds = [fields["WARC-Type"] for fields in heads]
    payloads = [payload if kind == "response" else None for (_, payload, _), kind in zip(records, kinds)]
    return pa.RecordBatch.from_pydict({
        "page_id": pa.array([_page(f["WARC-Record-ID"]) for f in heads], pa.int64()),
        "url": pa.array([f["WARC-Target-URI"] for f in heads], pa.string()),
        "payload": pa.array(payloads, pa.binary()),
        "payload_bytes": pa.array([int(f["Payload-Length"]) if p is None else len(p) for f, p in zip(heads, payloads)], pa.int64()),
        "payload_digest": pa.array([f["WARC-Payload-Digest"].removeprefix("sha1:") if p is None else _digest(p)
                                    for f, p in zip(heads, payloads)], pa.string()),
        "record_type": pa.array(kinds, pa.string()),
        "refers_to": pa.array([_page(f["WARC-Refers-To"]) if "WARC-Refers-To" in f else None for f in heads], pa.int64())})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, then read back what each record says of its payload."""
    index = write_archives(read_table(spark, folder, "pages"), scratch_path(spark, "warc"))
    return read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
