"""JSON-lines datasets: scanning numbered lines and writing records as text.

Line numbers of files read with Spark's text source are rebuilt at scale without a global
sort: each input split counts its lines, a prefix sum over the (small) table of splits gives
every split's first line number, and each row adds its offset inside the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from narrata.functions.text import is_blank, strip_ws
from narrata.operators.chat import ROLES
from narrata.session import num_partitions

# At most this many input splits are broadcast as a line-offset table (about 150 bytes each).
MAX_BROADCAST_SPLITS = 100_000

# Records after which a chat dataset starts another file. One task reads a compressed file.
FILE_RECORDS = 200_000


def scan_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines of a (file_name, line_no, line) table, stripped, as (file_name, line_no, value).

    Blank lines are dropped but keep consuming their numbers; invalid JSON is kept.
    """
    return (lines.where(~is_blank(F.col("line")))
            .select("file_name", "line_no", strip_ws(F.col("line")).alias("value")))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line) for every physical line of the text files under ``path``.

    Rows of one split are contiguous within a partition, so their monotonically increasing ids
    differ by their distance in the file. The per-split table has one row per input split.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("mid"))
    splits = (raw.groupBy("file_name", "block_start")
              .agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("first_mid")))
    w = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_name", "block_start", "first_mid",
                           F.coalesce(F.sum("n").over(w), F.lit(0)).alias("lines_before"))
    # One row per input split. When the number of splits is small enough (bounded by the
    # partitions plus the files, both known before running), the table is broadcast and the
    # text is never shuffled; otherwise Spark joins on the split key.
    partitions = num_partitions(raw)
    if partitions is not None and partitions + len(raw.inputFiles()) <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return (raw.join(splits, ["file_name", "block_start"])
            .select("file_name",
                    (F.col("lines_before") + F.col("mid") - F.col("first_mid") + 1).alias("line_no"),
                    "line"))


def read_chat(spark: SparkSession, path: str) -> DataFrame:
    """The contents of a written chat dataset: system_content, user_content and assistant_content."""
    records = spark.read.schema("messages array<struct<role string, content string>>").json(path)
    return records.select(*[F.get("messages", F.lit(i))["content"].alias(f"{role}_content") for i, role in enumerate(ROLES)])


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one column as UTF-8 text lines in gzip files, replacing earlier output at ``path``.

    Chat records repeat most of their wording, so compressed they take a small part of the space.
    Spark and most JSON-lines readers unpack the files as they read them.
    """
    (df.select(F.col(column).alias("value")).write.mode("overwrite")
     .options(compression="gzip", maxRecordsPerFile=FILE_RECORDS).text(path))


def write_ordered_text(df: DataFrame, column: str, order_by: str, path: str) -> None:
    """Write a bounded table (a report, a sample) as one text file in ``order_by`` order."""
    (df.repartition(1).sortWithinPartitions(order_by)
     .select(F.col(column).alias("value")).write.mode("overwrite").text(path))
