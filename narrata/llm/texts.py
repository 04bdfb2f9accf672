"""Helpers shared by the corpus jobs: reading texts in Arrow batches and drawing labelled samples.

Jobs that need Python run it over Arrow batches inside Spark tasks. Texts are handled as UTF-8
bytes, a null text counts as empty, and a batch is worked through in slices so that memory stays
bounded by a slice however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from narrata.sources.tables import read_table

#: Texts are worked through in slices of about this many bytes.
SLICE_BYTES = 4 << 20

#: Characters that a classifier learns from in one labelled text. A longer text gives that many in
#: excerpts spread evenly over all of it.
LEARNT_CHARACTERS = 200_000
EXCERPTS = 50


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def extras_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """The table with all but the used columns renamed, and the columns that give it back.

    Names that a job gives to columns of its own then can't clash with the table's.
    """
    names = {name: f"extra {i}" for i, name in enumerate(docs.columns) if name not in used}
    return docs.withColumnsRenamed(names), [F.col(names.get(name, name)).alias(name) for name in docs.columns]


def column_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is empty."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive row ranges of the batch, each of about SLICE_BYTES, with their texts."""
    column = batch.column(batch.schema.get_field_index(text))
    lengths = pc.binary_length(column.cast(pa.large_binary())).to_pylist()
    start, held = 0, 0
    for i, length in enumerate(lengths):
        held += length or 0
        if held >= SLICE_BYTES or i == len(lengths) - 1:
            part = batch.slice(start, i + 1 - start)
            yield part, column_bytes(column.slice(start, i + 1 - start))
            start, held = i + 1, 0


def map_texts(rows: DataFrame, schema: str,
              work: Callable[[pa.RecordBatch, list[bytes]], dict[str, object]]) -> DataFrame:
    """Run ``work`` over slices of the rows; it returns the result's columns by name, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                yield pa.RecordBatch.from_pydict(work(part, texts))

    return rows.mapInArrow(run, schema)


def keep_rows(rows: DataFrame, text: str,
              decide: Callable[[list[bytes]], object]) -> DataFrame:
    """The rows, unchanged, whose text ``decide`` answers true for. No join and no shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, text):
                yield part.filter(pa.array(decide(texts), pa.bool_()))

    return rows.mapInArrow(run, rows.schema)


def remainder(doc_id: str, divisor: int):
    """crc32 of the id's decimal text, modulo the divisor: splits rows into stable folds."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def excerpts(text: Column) -> Column:
    """The text, or line by line EXCERPTS pieces of it, from its first to its last characters."""
    size = LEARNT_CHARACTERS // EXCERPTS
    pieces = F.transform(F.sequence(F.lit(0), F.lit(EXCERPTS - 1)), lambda i: F.substring(
        text, (i * (F.length(text) - size) / (EXCERPTS - 1)).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= LEARNT_CHARACTERS, text).otherwise(F.array_join(pieces, "\n"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, learn_from) -> tuple[list[tuple[bytes, int]], float]:
    """Texts and labels to fit a classifier on, at most ``rows`` of them, each label alike.

    The labels are ranked by a hash of their document, so the draw is repeatable, and only the
    chosen rows meet the texts. Rows without a label or an id are left out. Very long texts come as
    excerpts, which bounds what the driver receives.

    The more frequent label is thinned out more. The second result is what to add to log odds learnt
    from the sample to make them those of the whole table.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & learn_from)
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    counts = {row.label: row["count"] for row in usable.groupBy("label").count().collect()}
    thinned = [max(1.0, counts.get(value, 0) / (rows // 2)) for value in (0, 1)]
    ranked = [usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2)
              for value in (0, 1)]
    chosen = F.broadcast(ranked[0].unionAll(ranked[1]))
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
             .select("doc_id", excerpts(F.col("text")).alias("text"), "label").orderBy("doc_id", "text"))
    return [(row.text.encode(), row.label) for row in found.toLocalIterator()], log(thinned[1] / thinned[0])
